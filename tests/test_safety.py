"""Tables survive failed writes, sessions need no preset folder, and no report depends on a prefix of its rows."""

from __future__ import annotations

import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from sandgrid.operators.approx import heavy_hitters
from sandgrid.sources.sinks import read_table, replace_table


def test_failed_replacement_keeps_the_old_table(spark):
    path = tempfile.mkdtemp() + "/table"
    replace_table(spark.range(5), path)
    with pytest.raises(Exception, match="broken"):
        replace_table(spark.range(3).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), path)
    assert read_table(spark, path).count() == 5
    replace_table(read_table(spark, path).filter("id < 2"), path)
    assert read_table(spark, path).count() == 2


def test_one_hot_value_before_many_rare_ones_still_fills_the_list(spark):
    values = spark.range(30_000).select(F.lit("hot").alias("a")).union(spark.range(30_000).select(F.concat(F.lit("r"), "id").alias("a")))
    assert heavy_hitters(values, "a", 20, "n").count() == 20


def test_jobs_run_in_a_session_without_a_checkpoint_folder(small_dir):
    code = f"""
from pyspark.sql import SparkSession
from sandgrid.jobs import rentals
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert rentals.clean_rentals(spark, {small_dir!r}).count() > 0
"""
    subprocess.run([sys.executable, "-c", code], check=True, capture_output=True, timeout=300)
