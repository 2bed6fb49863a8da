"""Merges into persistent stores: any batching and order gives the same table; reruns change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sandgrid.jobs import sales as sales_jobs
from sandgrid.jobs import stores
from sandgrid.plans import merges, sales
from sandgrid.schemas import schema_of
from sandgrid.sources import deliveries, sinks, snapshots
from sandgrid.sources.deliveries import DeliveryTable
from sandgrid.sources.tables import read_fx_obs, read_rent_listings_raw, read_valuations

from helpers import as_bag


def _bag(df):
    return as_bag(df.collect())


def test_fx_vintages_merge_in_any_batching(spark, small_dir):
    obs = read_fx_obs(spark, os.path.join(small_dir, "fx_obs.parquet"))
    one = f"{tempfile.mkdtemp()}/fx"
    stores.merge_fx_delivery(spark, obs, one)
    many = f"{tempfile.mkdtemp()}/fx"
    late, early = obs.where(F.col("vintage_date") >= dt.date(2019, 1, 1)), obs.where(F.col("vintage_date") < dt.date(2019, 1, 1))
    # newer first, then older, then a rerun
    assert [stores.merge_fx_delivery(spark, batch, many) for batch in (late, early, late)] == [1, 2, 3]
    assert _bag(stores.read_fx_store(spark, one)) == _bag(stores.read_fx_store(spark, many))


def test_an_older_vintage_never_replaces_a_newer_one(spark):
    new = spark.createDataFrame([("EXUSEU", dt.date(2020, 1, 1), 1.2, dt.date(2020, 3, 1))],
                                "series_id string, obs_date date, value double, vintage_date date")
    old = spark.createDataFrame([("EXUSEU", dt.date(2020, 1, 1), 1.1, dt.date(2020, 2, 1))], new.schema)
    store = f"{tempfile.mkdtemp()}/fx"
    for obs in (new, old):
        stores.merge_fx_delivery(spark, obs, store)
    row = stores.read_fx_store(spark, store).first()
    assert (row.value, row.vintage_date, row.vintages) == (1.2, dt.date(2020, 3, 1), 2)


def test_sales_upsert_keeps_one_row_per_id_for_any_batching(spark, small_dir):
    vals = read_valuations(spark, os.path.join(small_dir, "valuations.parquet"))
    store = f"{tempfile.mkdtemp()}/sales"
    for batch in (vals.where("procedure_id % 2 = 0"), vals, vals.where("procedure_id % 2 = 1")):
        stores.upsert_clean_sales(spark, batch, store)
    got = merges.SALES_TABLE.read(spark, store)
    want = sales.clean_sales(vals).dropDuplicates(["procedure_id"])
    assert got.count() == got.select("procedure_id").distinct().count()
    assert _bag(got) == _bag(want)


def test_listing_history_counts_a_batch_merged_twice_twice(spark, small_dir):
    raw = read_rent_listings_raw(spark, os.path.join(small_dir, "rent_listings.parquet"))
    store = f"{tempfile.mkdtemp()}/hist"
    stores.merge_listing_delivery(spark, raw, store)
    stores.merge_listing_delivery(spark, raw, store)
    got = merges.LISTING_TABLE.read(spark, store)
    assert got.agg(F.sum("times_seen")).first()[0] == 2 * raw.count()
    assert got.count() == merges.listing_batch(raw).count()


def test_publishing_replaces_only_the_years_in_the_input(spark, small_dir):
    path = f"{tempfile.mkdtemp()}/published"
    sales_jobs.publish_analysis(spark, os.path.join(small_dir, "valuations.parquet"), path)
    whole = sales_jobs.read_published(spark, path)
    years = sorted(r.year for r in whole.select("year").distinct().collect())
    one_year = whole.where(F.col("year") == years[0])
    sinks.publish_partitioned(one_year.limit(1), path, "year")
    again = sales_jobs.read_published(spark, path)
    assert again.where(F.col("year") == years[0]).count() == 1
    assert again.where(F.col("year") != years[0]).count() == whole.where(F.col("year") != years[0]).count()
    with pytest.raises(Exception, match="broken"):
        sinks.publish_partitioned(one_year.withColumn("area_id", F.raise_error(F.lit("broken")).cast("long")), path, "year")
    assert _bag(sales_jobs.read_published(spark, path)) == _bag(again)
    one = sales_jobs.read_published(spark, path, years[1])
    assert {r.year for r in one.select("year").distinct().collect()} == {years[1]}
    assert "PartitionFilters: [isnotnull(year" in one._jdf.queryExecution().executedPlan().toString()


def test_a_half_written_snapshot_is_ignored(spark):
    root = f"{tempfile.mkdtemp()}/store"
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert snapshots.write_next(df, root, None) == 1
    # A crashed writer leaves a folder without the commit marker.
    os.makedirs(snapshots.snapshot_path(root, 2))
    assert snapshots.latest_version(spark, root) == 1
    assert snapshots.read_latest(spark, root, df.schema).collect() == df.collect()


def test_listing_history_is_the_same_for_any_batching(spark, small_dir):
    raw = read_rent_listings_raw(spark, os.path.join(small_dir, "rent_listings.parquet"))
    whole = f"{tempfile.mkdtemp()}/hist"
    stores.merge_listing_delivery(spark, raw, whole)
    split = f"{tempfile.mkdtemp()}/hist"
    late, early = raw.where("scraped_at >= '2024-07-01'"), raw.where("scraped_at < '2024-07-01'")
    for batch in (late, early):
        stores.merge_listing_delivery(spark, batch, split)
    assert _bag(merges.LISTING_TABLE.read(spark, whole)) == _bag(merges.LISTING_TABLE.read(spark, split))


def test_a_compacted_store_reads_the_same_without_its_old_deliveries(spark):
    table = DeliveryTable(schema_of("k BIGINT, v STRING"), lambda rows: merges.latest_per_key(rows, ["k"]))
    root = f"{tempfile.mkdtemp()}/store"
    assert table.read(spark, root).count() == 0 and table.compact(spark, root) is None
    for rows in ([(1, "a"), (2, "b"), (None, "c")], [(2, None), (3, "d")]):
        table.append(spark.createDataFrame(rows, table.schema), root)
    want = as_bag([(1, "a"), (2, None), (None, "c"), (3, "d")])
    assert as_bag(map(tuple, table.read(spark, root).collect())) == want
    assert table.compact(spark, root) == 2
    assert as_bag(map(tuple, table.read(spark, root).collect())) == want
    assert all("/base/" in file for file in table.read(spark, root).inputFiles())
    table.append(spark.createDataFrame([(1, "z")], table.schema), root)
    assert {r.k: r.v for r in table.read(spark, root).collect()} == {1: "z", 2: None, None: "c", 3: "d"}


def test_overlapping_deliveries_are_all_kept(spark, monkeypatch):
    table = DeliveryTable(schema_of("k BIGINT, v STRING"), lambda rows: merges.latest_per_key(rows, ["k"]))
    root = f"{tempfile.mkdtemp()}/store"
    # Every writer looks for the last delivery before any other has finished.
    monkeypatch.setattr(deliveries, "latest_version", lambda spark, folder: None)
    numbers = [table.append(spark.createDataFrame([(k, "a")], table.schema), root) for k in range(3)]
    monkeypatch.undo()
    assert numbers == [1, 2, 3]
    assert sorted(r.k for r in table.read(spark, root).collect()) == [0, 1, 2]


def test_overlapping_publishes_are_all_kept(spark, monkeypatch):
    path, schema = f"{tempfile.mkdtemp()}/published", schema_of("v STRING, year INT")
    sinks.publish_partitioned(spark.createDataFrame([("a", 2020), ("b", 2021)], schema), path, "year")
    # The second publish looks for the manifest before the first one has written it.
    first_look = iter([None])
    monkeypatch.setattr(sinks, "latest_version", lambda spark, folder: next(first_look, snapshots.latest_version(spark, folder)))
    sinks.publish_partitioned(spark.createDataFrame([("c", 2021), ("d", 2022)], schema), path, "year")
    assert as_bag(map(tuple, sinks.read_partitioned(spark, path, schema).collect())) == as_bag([("a", 2020), ("c", 2021), ("d", 2022)])


def test_tables_published_together_change_together(spark):
    path = f"{tempfile.mkdtemp()}/tables"
    old, new = (spark.createDataFrame([(value,)], "v int") for value in (1, 2))
    sinks.publish_together({"a": old, "b": old}, path)
    with pytest.raises(Exception, match="broken"):
        sinks.publish_together({"a": new, "b": new.select(F.raise_error(F.lit("broken")).cast("int").alias("v"))}, path)
    assert [df.first().v for df in sinks.read_together(spark, path).values()] == [1, 1]
    sinks.publish_together({"a": new, "b": new}, path)
    assert {name: df.first().v for name, df in sinks.read_together(spark, path).items()} == {"a": 2, "b": 2}
