"""The command line lists the reports and writes one."""

from __future__ import annotations

import os
import tempfile

from sandgrid.__main__ import main, reports


def test_every_report_takes_a_session_and_a_folder():
    names = reports()
    assert {"clean_sales", "city_rent_summary", "fx_monthly", "stream_dedup_listings", "near_duplicate_listings"} <= set(names)
    assert "scraped_listings" not in names


def test_a_report_is_written_as_parquet(spark, small_dir):
    out = tempfile.mkdtemp()
    assert main(["report", "average_rent", "--source", small_dir, "--out", out]) == 0
    assert spark.read.parquet(os.path.join(out, "average_rent")).count() == 1
