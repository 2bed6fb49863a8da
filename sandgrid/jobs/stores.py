"""Merge jobs: persistent stores that deliveries are merged into.

Each job appends a delivery to a store (see :mod:`sandgrid.sources.deliveries`) and returns the
store as it then stands. The registered runs merge the landed table into a store made for the run;
a team points ``store`` at its shared table instead, and compacts that now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sandgrid.jobs.sqlparts import CLEAN_SALES_COLUMNS, SALES_WITH, STAGED_COLUMN_LIST
from sandgrid.plans import merges, sales
from sandgrid.session import new_run_dir, table_path
from sandgrid.sources.tables import read_fx_obs, read_rent_listings_raw, read_valuations


def merge_fx_delivery(spark: SparkSession, obs: DataFrame, store: str) -> int:
    """Merge FX observations into the latest-vintage store at ``store``; returns the delivery's number."""
    return merges.FX_TABLE.append(merges.fx_batch(obs), store)


def read_fx_store(spark: SparkSession, store: str) -> DataFrame:
    """The FX store as published."""
    return merges.fx_store_view(merges.FX_TABLE.read(spark, store))


def fx_latest_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest published value per series and month, as kept by the merged FX store."""
    store = f"{new_run_dir(spark, 'fx_latest_vintage')}/fx_store"
    merge_fx_delivery(spark, read_fx_obs(spark, table_path(source_dir, "fx_obs")), store)
    return read_fx_store(spark, store)


FX_LATEST_VINTAGE_SQL = (
    "SELECT series_id, obs_date, first(CASE WHEN isnan(value) THEN NULL ELSE value END ORDER BY vintage_date DESC) "
    "AS value, max(vintage_date) AS vintage_date, count(DISTINCT vintage_date) AS vintages FROM fx_obs GROUP BY 1, 2"
)


def upsert_clean_sales(spark: SparkSession, valuations: DataFrame, store: str) -> int:
    """Clean a delivery of valuations and upsert it by ``procedure_id``; returns the delivery's number."""
    return merges.SALES_TABLE.append(sales.clean_sales(valuations).dropDuplicates(["procedure_id"]), store)


def upsert_sales_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales with one row per procedure id, as kept by the merged sales store."""
    store = f"{new_run_dir(spark, 'upsert_sales_clean')}/sales_store"
    upsert_clean_sales(spark, read_valuations(spark, table_path(source_dir, "valuations")), store)
    return merges.SALES_TABLE.read(spark, store)


UPSERT_SALES_CLEAN_SQL = (
    f"{SALES_WITH} SELECT DISTINCT ON (procedure_id) {CLEAN_SALES_COLUMNS} FROM clean"
)


def merge_listing_delivery(spark: SparkSession, listings_raw: DataFrame, store: str) -> int:
    """Merge a delivery of scraped rows into the listing-history store; returns the delivery's number."""
    return merges.LISTING_TABLE.append(merges.listing_batch(listings_raw), store)


def merge_listing_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per advertisement with its sighting history, as kept by the merged listing store."""
    store = f"{new_run_dir(spark, 'merge_listing_snapshots')}/listing_store"
    merge_listing_delivery(spark, read_rent_listings_raw(spark, table_path(source_dir, "rent_listings")), store)
    return merges.LISTING_TABLE.read(spark, store)


MERGE_LISTING_SNAPSHOTS_SQL = (
    f"SELECT {STAGED_COLUMN_LIST}, count(*) AS times_seen, min(Posted_date) AS first_posted, "
    f"max(Posted_date) AS last_posted, max(scraped_at) AS last_scraped_at FROM rent_listings "
    f"GROUP BY {STAGED_COLUMN_LIST}"
)
