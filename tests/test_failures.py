"""Jobs fail loudly, naming the cause, on missing columns, missing series and duplicate months."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from sandgrid.jobs import rentals, sales
from sandgrid.plans import fx, rent_index
from sandgrid.sources.tables import MissingColumnsError, read_valuations
from sandgrid.sources.sinks import read_table


def test_a_missing_required_column_is_named(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(), "valuations.parquet")
    spark.read.parquet(os.path.join(small_dir, "valuations.parquet")).drop("actual_worth").write.parquet(path)
    with pytest.raises(MissingColumnsError, match="actual_worth"):
        read_valuations(spark, path)


def test_a_missing_series_is_named(spark):
    obs = spark.createDataFrame([("EXUSEU", dt.date(2020, 1, 1), 1.1, dt.date(2020, 2, 1))],
                                "series_id string, obs_date date, value double, vintage_date date")
    with pytest.raises(fx.MissingSeriesError, match="EXJPUS"):
        fx.fx_monthly(obs, start=dt.date(2020, 1, 1), end=dt.date(2020, 12, 1))
    partial = fx.fx_monthly(obs, start=dt.date(2020, 1, 1), end=dt.date(2020, 12, 1), on_missing="null").first()
    assert partial.USD_EUR == pytest.approx(1 / 1.1) and partial.USD_JPY is None and partial.Date == "1/1/20"


def test_a_duplicate_index_month_fails(spark):
    rows = [("villas", "1/1/20", 2020, "January", 100, 1200), ("villas", "1/1/20", 2020, "January", 101, 1212)]
    df = spark.createDataFrame(rows, "segment string, date string, Year int, Month string, "
                                     "Average_Monthly_Rent_AED long, Average_Annual_Rent_AED long")
    with pytest.raises(rent_index.DuplicateMonthError, match="villas"):
        rent_index.load_rent_index(df)


def test_pipeline_runs_write_every_table(spark, small_dir):
    out = tempfile.mkdtemp()
    s = sales.run_sales_pipeline(spark, os.path.join(small_dir, "valuations.parquet"), out)
    r = rentals.run_rental_pipeline(spark, os.path.join(small_dir, "rent_listings.parquet"), out)
    for path in list(s.values()) + list(r.values()):
        # Reading fails where no complete version of the table exists.
        assert read_table(spark, path).columns, path
    assert set(s) >= {"clean_sales", "incomplete_sales", "sales_rejects", "sales_data"}
    assert set(r) >= {"rental_data", "clean_rentals", "rental_null_profile", "city_rent_summary", "rental_rejects"}
