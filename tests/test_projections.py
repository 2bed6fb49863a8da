"""Projections act on exact column names; named-table SQL takes parameters."""

from __future__ import annotations

import os
import tempfile

import pytest

from sandgrid.operators.projections import (
    constant_column,
    drop_index_column,
    move_column,
    rename_columns,
    select_columns,
    sort_by,
)
from sandgrid.sources.catalog import replace_view, run_sql
from sandgrid.sources.rent_index_files import read_rent_index_files


def test_reshaping_keeps_exact_names(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], ["_c0", "name", "x"])
    assert drop_index_column(df).columns == ["name", "x"]
    assert move_column(df, "x", 1).columns == ["_c0", "x", "name"]
    assert rename_columns(df, {"x": "USD_EUR"}).columns == ["_c0", "name", "USD_EUR"]
    assert constant_column(df, "USD_AED", 3.673).first().USD_AED == 3.673
    with pytest.raises(ValueError):
        select_columns(df, ["name", "missing"])


def test_sort_puts_nulls_first(spark):
    df = spark.createDataFrame([(3.0,), (None,), (1.0,)], "Rent double")
    assert [r.Rent for r in sort_by(df, "Rent").collect()] == [None, 1.0, 3.0]


def test_named_table_sql_with_parameters(spark):
    df = spark.createDataFrame([("Dubai", 30000.0, 10.0), ("Dubai", 10000.0, 20.0), (None, 50000.0, None)],
                               "City string, Rent double, Rent_per_sqft double")
    replace_view(df, "rental_data")
    found = run_sql(spark, "SELECT Rent FROM rental_data WHERE Rent > :low ORDER BY Rent", {"low": 25000}).collect()
    assert [r.Rent for r in found] == [30000.0, 50000.0]


def test_index_files_stack_with_their_segment(spark):
    folder = tempfile.mkdtemp()
    # Made-up index files for the test, in the shipped layout.
    for seg, rent in (("apartments", 4500), ("villas", 8500)):
        os.makedirs(f"{folder}/{seg}")
        with open(f"{folder}/{seg}/part.csv", "w") as fh:
            fh.write("date,Year,Month,Average_Monthly_Rent_AED,Average_Annual_Rent_AED\r\n")
            fh.write(f"1/1/10,2010,January,{rent},{rent * 12}\r\n2/1/10,2010,February,{rent + 100},{(rent + 100) * 12}")
    out = read_rent_index_files(spark, {"apartments": f"{folder}/apartments", "villas": f"{folder}/villas"})
    rows = sorted((r.segment, r.Month, r.Average_Monthly_Rent_AED) for r in out.collect())
    assert rows == [("apartments", "February", 4600), ("apartments", "January", 4500),
                    ("villas", "February", 8600), ("villas", "January", 8500)]
