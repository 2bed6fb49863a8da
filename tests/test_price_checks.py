"""The like-for-like price index and the outlier report on made-up sales."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from sandgrid.jobs import sales as sales_jobs
from sandgrid.plans.price_checks import mix_adjusted_price_index, sales_price_outliers

_SCHEMA = "procedure_id long, year int, area_name_en string, property_sub_type_en string, actual_area double, actual_worth double, worth_per_sqft double"


def _sales(spark, rows):
    """(year, district, area, worth) of flats, as the analysis table holds them."""
    full = [(i, year, place, "Flat", area, worth, worth / area if area and worth is not None else None) for i, (year, place, area, worth) in enumerate(rows)]
    return spark.createDataFrame(full, _SCHEMA)


def test_index_ignores_the_mix_and_starts_again_without_common_strata(spark):
    rows = [(2010, "A", 10.0, 100.0), (2010, "B", 10.0, 1000.0), (2010, "B", 0.0, 5.0),
            (2012, "A", 10.0, 120.0), (2012, "A", 10.0, 120.0), (2012, "A", 10.0, 120.0), (2012, "B", 10.0, 1200.0),
            (2013, "C", 10.0, 7.0), (2014, "C", 10.0, 14.0), (2014, "A", 10.0, 1.0)]
    got = [tuple(r) for r in mix_adjusted_price_index(_sales(spark, rows)).orderBy("year").collect()]
    want = [(2010, 2, None, 100.0), (2012, 4, 2, 120.0), (2013, 1, 0, 100.0), (2014, 2, 1, 200.0)]
    assert [row[:3] for row in got] == [row[:3] for row in want]
    assert [row[3] for row in got] == pytest.approx([row[3] for row in want])


def test_one_factor_on_every_worth_changes_nothing(spark, small_dir):
    analysis = sales_jobs.prepare_sales(spark, small_dir)
    scaled = analysis.withColumn("worth_per_sqft", F.col("worth_per_sqft") * 7.5)
    plain, other = ({r.year: r.price_index for r in mix_adjusted_price_index(df).collect()} for df in (analysis, scaled))
    assert len(plain) > 5 and plain == pytest.approx(other)


def test_outliers_with_zero_areas_and_repeated_rows(spark):
    usual = [(2020, "A", 10.0, 10.0 * price) for price in (98, 99, 100, 101, 102)] * 4
    odd = [(2020, "A", 10.0, 99_000.0)] * 2 + [(2020, "A", 0.0, 50.0), (2020, "A", 0.0, 0.0), (2020, "A", None, 50.0), (2021, "A", 0.0, -5.0)]
    got = sales_price_outliers(_sales(spark, usual + odd)).orderBy("procedure_id").collect()
    assert [r.worth_per_sqft for r in got] == [9900.0, 9900.0, math.inf, -math.inf]
    assert [r.lower_limit is None for r in got] == [False, False, False, True]
    assert got[0].lower_limit < 98 and 102 < got[0].upper_limit < 120
    assert sales_price_outliers(_sales(spark, [(2020, "A", 10.0, 10.1)] * 9)).collect() == []
