"""Typed CSV ingest: missing-value tokens, exact text, quoted breaks and a quarantine."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from sandgrid import schemas
from sandgrid.jobs import rentals, sales
from sandgrid.schemas import schema_of
from sandgrid.sources.csv_ingest import read_typed_csv
from sandgrid.sources.csv_records import read_csv_records
from sandgrid.sources.sinks import CSV_OPTIONS, read_csv, read_table, write_csv, write_labelled_csv
from sandgrid.sources.tables import read_rent_listings, read_valuations

from helpers import as_bag


def test_tokens_become_null_and_other_text_stays_exact(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "export.csv")
    # Made-up export rows for the test.
    with open(path, "w", newline="") as fh:
        fh.write('name,amount,rooms\n')
        fh.write('"NA",1.5,2\n')
        fh.write('"Nan",N/A,\n')
        fh.write('" x ""y"", z ",#N/A,3\n')
        fh.write('"line one\nline two",2.0,None\n')
        fh.write('bad,abc,1\n')
        fh.write('short\n')
    good, bad = read_typed_csv(spark, path, schema_of("name STRING, amount DOUBLE, rooms INT"))
    rows = sorted(map(tuple, good.collect()), key=repr)
    assert rows == sorted([(None, 1.5, 2), ("Nan", None, None), (' x "y", z ', None, 3), ("line one\nline two", 2.0, None)], key=repr)
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["bad_value:amount", "malformed"]


def test_labelled_export_reads_back(spark):
    df = spark.createDataFrame([(1, 'a,"b"\nc', 2.5), (3, None, None)], "row_label long, t string, x double")
    path = os.path.join(tempfile.mkdtemp(), "out")
    write_labelled_csv(df, path, "row_label")
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.startswith("part")][0]).readline()
    assert header.split(",")[0] in ("", '""') and header.strip().endswith("t,x")
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_cleaning_a_csv_export_gives_the_rows_of_the_parquet_table(spark, small_dir):
    out = tempfile.mkdtemp()
    write_csv(read_valuations(spark, f"{small_dir}/valuations.parquet"), f"{out}/valuations.csv")
    # A made-up record that is not a valuation.
    with open(f"{out}/valuations.csv/part-extra.csv", "w") as fh:
        fh.write(",".join(schemas.VALUATIONS.fieldNames()) + "\nno number" + "," * (len(schemas.VALUATIONS.fields) - 1) + "\n")
    got = sales.run_sales_pipeline(spark, f"{out}/valuations.csv", f"{out}/a")
    want = sales.run_sales_pipeline(spark, f"{small_dir}/valuations.parquet", f"{out}/b")
    for name in ("clean_sales", "sales_data", "avg_price_by_year_area"):
        assert as_bag(read_table(spark, got[name]).collect()) == as_bag(read_table(spark, want[name]).collect())
    assert [r.reason for r in read_table(spark, f"{out}/a/quarantine/valuations").collect()] == ["bad_value:procedure_id"]


def test_staging_a_csv_export_of_listings(spark, small_dir):
    out = tempfile.mkdtemp()
    write_csv(read_rent_listings(spark, f"{small_dir}/rent_listings.parquet"), f"{out}/listings.csv")
    got = read_table(spark, rentals.run_rental_staging(spark, f"{out}/listings.csv", f"{out}/a"))
    want = read_table(spark, rentals.run_rental_staging(spark, f"{small_dir}/rent_listings.parquet", f"{out}/b"))
    assert as_bag(got.collect()) == as_bag(want.collect())


_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "0",
                 "spark.sql.execution.arrow.maxRecordsPerBatch": "4"}


@pytest.fixture
def small_splits(spark):
    """Files are dealt to tasks in pieces of 700 bytes, and to Python in batches of 4 lines."""
    before = {name: spark.conf.get(name) for name in _SMALL_SPLITS}
    for name, value in _SMALL_SPLITS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_many_tasks_read_one_export_with_line_breaks_in_fields(spark, small_splits, end):
    # Made-up fields for the test, some of them badly quoted on purpose.
    fields = ['plain', '', '"quoted, with comma"', '"two\nlines"', '"""\n"""', '5" pipe', '"a"b', ' "x" ', '"' + "long\n" * 40 + '"',
              '"' + ",\n" * 30 + '"', '"\n"', '""', 'é', '"end" ', '"a" "b']
    pick = random.Random(5)
    records = [",".join([str(i), *pick.choices(fields, k=pick.choice([2, 2, 2, 2, 1, 3]))]) for i in range(150)]
    folder, plain = tempfile.mkdtemp(), tempfile.mkdtemp()
    for name, part in (("a.csv", records[:130]), ("b.csv", records[130:])):
        for target, line_end in ((folder, end), (plain, "\n")):
            with open(os.path.join(target, name), "w", newline="") as fh:
                fh.write(line_end.join(['id,"first\nfield",second', *part, ""]))
    columns = "id STRING, first STRING, second STRING, _bad STRING"
    options = CSV_OPTIONS | {"multiLine": "true", "columnNameOfCorruptRecord": "_bad"}
    want = spark.read.schema(columns).options(**options).csv(plain).collect()
    got = read_csv_records(spark, folder)
    rows = got.select(F.from_csv("value", columns, options).alias("r")).select("r.*").collect()
    assert len(rows) == 150 and as_bag(rows) == as_bag(want)
    good, _ = read_typed_csv(spark, os.path.join(folder, "a.csv"), schema_of("id INT, first STRING, second STRING"))
    assert good.select(F.spark_partition_id()).distinct().count() > 1
