"""Merging deliveries into persistent tables.

Every merge here is order-independent and idempotent where the data says it should be:

* latest FX vintage per series and month: the newest vintage wins, an older one never replaces
  it, and the set of seen vintages is a set union, so reloading changes nothing;
* cleaned sales keyed by procedure id: copies of a record are identical, so an upsert that keeps
  one row per id gives the same table for any batching;
* listing history keyed by the advertisement's own columns: counts add up (a batch merged twice
  is a repeated delivery), first and last dates are minima and maxima.

A delivery is reduced to one row per key and appended; rows of several deliveries are brought
together when the table is read or compacted (:mod:`sandgrid.sources.deliveries`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandgrid.schemas import CLEAN_SALES, LISTING_COLUMNS, schema_of
from sandgrid.sources.deliveries import DELIVERY, DeliveryTable

FX_STORE = schema_of(
    "series_id STRING, obs_date DATE, value DOUBLE, vintage_date DATE, vintage_dates ARRAY<DATE>"
)

LISTING_HISTORY = schema_of(
    "Address STRING, Rent DOUBLE, Beds INT, Baths INT, Type STRING, Area_in_sqft DOUBLE, "
    "Rent_per_sqft DOUBLE, Rent_category STRING, Frequency STRING, Furnishing STRING, Purpose STRING, "
    "Location STRING, City STRING, Latitude DOUBLE, Longitude DOUBLE, times_seen BIGINT, "
    "first_posted STRING, last_posted STRING, last_scraped_at TIMESTAMP_NTZ"
)


def fx_batch(obs: DataFrame) -> DataFrame:
    """A delivery of observations reduced to one row per (series, month) in store form."""
    return obs.groupBy("series_id", "obs_date").agg(
        F.max_by("value", "vintage_date").alias("value"),
        F.max("vintage_date").alias("vintage_date"),
        F.array_sort(F.collect_set("vintage_date")).alias("vintage_dates"),
    )


def latest_vintages(rows: DataFrame) -> DataFrame:
    """Rows of several deliveries in store form merged: the newest vintage's value per (series, month).

    Of equal vintages the one delivered first stays.
    """
    order = F.when(F.col("vintage_date").isNotNull(), F.struct("vintage_date", -F.col(DELIVERY)))
    return rows.groupBy("series_id", "obs_date").agg(
        F.max_by("value", order).alias("value"),
        F.max("vintage_date").alias("vintage_date"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("vintage_dates")))).alias("vintage_dates"),
    )


def fx_store_view(store: DataFrame) -> DataFrame:
    """The store as published: value and vintage of the latest vintage, and the vintage count."""
    return store.select(
        "series_id", "obs_date", "value", "vintage_date", F.size("vintage_dates").cast("long").alias("vintages")
    )


def latest_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per ``key`` the row that was delivered last."""
    values = [c for c in rows.columns if c not in (*key, DELIVERY)]
    last = rows.groupBy(*key).agg(F.max_by(F.struct(*values), DELIVERY).alias("last"))
    return last.select(*key, "last.*")


def listing_batch(listings_raw: DataFrame) -> DataFrame:
    """A delivery of scraped rows reduced to one row per advertisement in history form."""
    return listings_raw.groupBy(*LISTING_COLUMNS).agg(
        F.count(F.lit(1)).alias("times_seen"),
        F.min("Posted_date").alias("first_posted"),
        F.max("Posted_date").alias("last_posted"),
        F.max("scraped_at").alias("last_scraped_at"),
    )


def add_sightings(rows: DataFrame) -> DataFrame:
    """History over several deliveries: sightings add up, first/last dates widen."""
    return rows.groupBy(*LISTING_COLUMNS).agg(
        F.sum("times_seen").alias("times_seen"),
        F.min("first_posted").alias("first_posted"),
        F.max("last_posted").alias("last_posted"),
        F.max("last_scraped_at").alias("last_scraped_at"),
    )


FX_TABLE = DeliveryTable(FX_STORE, latest_vintages)
SALES_TABLE = DeliveryTable(CLEAN_SALES, lambda rows: latest_per_key(rows, ["procedure_id"]))
LISTING_TABLE = DeliveryTable(LISTING_HISTORY, add_sightings)
