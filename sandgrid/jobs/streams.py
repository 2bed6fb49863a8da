"""Streaming jobs over a folder of landed tables.

Each job streams one landed table through its pipeline until all available files are processed
(an ``availableNow`` trigger), in a checkpoint and target made for the run, and returns the
target's final content. A deployment runs the same pipelines from
:mod:`sandgrid.streaming.pipelines` on its landing folder with a continuous trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sandgrid import schemas
from sandgrid.jobs.rentals import CITY_RENT_SUMMARY_SQL, STAGE_RENTALS_SQL
from sandgrid.jobs.sales import AREA_MONTHLY_SALES_VOLUME_SQL, CLEAN_SALES_SQL
from sandgrid.jobs.sqlparts import STAGED_COLUMN_LIST
from sandgrid.functions.text import clean_text_sql
from sandgrid.session import new_run_dir
from sandgrid.streaming import pipelines as p


def listing_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed listings of ``source_dir`` as a file stream."""
    return p.read_stream(spark, source_dir, schemas.RENT_LISTINGS, "rent_listings.parquet")


def valuation_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed valuations of ``source_dir`` as a file stream."""
    return p.read_stream(spark, source_dir, schemas.VALUATIONS, "valuations.parquet")


def stream_stage_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged listings written by the streaming staging run over the landed listings."""
    run = new_run_dir(spark, "stream_stage_rentals")
    p.stage_rentals_stream(listing_stream(spark, source_dir), f"{run}/staged", f"{run}/checkpoint")
    return spark.read.schema(schemas.STAGED_RENTALS).parquet(f"{run}/staged")


STREAM_STAGE_RENTALS_SQL = STAGE_RENTALS_SQL


def stream_clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales written by the streaming cleaning run over the landed valuations."""
    run = new_run_dir(spark, "stream_clean_sales")
    p.clean_sales_stream(valuation_stream(spark, source_dir), f"{run}/clean", f"{run}/incomplete", f"{run}/checkpoint")
    return p.read_batches(spark, f"{run}/clean", schemas.CLEAN_SALES)


STREAM_CLEAN_SALES_SQL = CLEAN_SALES_SQL


def stream_listing_counts_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day, per-city advertisement counts kept by the streaming count, late rows included."""
    run = new_run_dir(spark, "stream_listing_counts_by_day")
    p.listing_counts_by_day_stream(listing_stream(spark, source_dir), f"{run}/counts", f"{run}/checkpoint")
    return p.read_result(spark, f"{run}/counts", p.DAY_COUNTS, p.DAY_COUNT_KEYS)


STREAM_LISTING_COUNTS_BY_DAY_SQL = (
    "SELECT CAST(date_trunc('day', scraped_at) AS TIMESTAMP) AS window_start, "
    "CAST(date_trunc('day', scraped_at) AS TIMESTAMP) + INTERVAL 1 DAY AS window_end, "
    f"{clean_text_sql('City')} AS City, count(*) AS listings FROM rent_listings GROUP BY 1, 2, 3"
)


def stream_dedup_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct advertisements with their first sighting, kept by the streaming de-duplication."""
    run = new_run_dir(spark, "stream_dedup_listings")
    p.dedup_listings_stream(listing_stream(spark, source_dir), f"{run}/listings", f"{run}/checkpoint")
    return p.read_result(spark, f"{run}/listings", p.FIRST_SEEN, p.FIRST_SEEN_KEYS)


STREAM_DEDUP_LISTINGS_SQL = (
    f"SELECT {STAGED_COLUMN_LIST}, min(scraped_at) AS first_scraped_at, min(Posted_date) AS first_posted "
    f"FROM rent_listings GROUP BY {STAGED_COLUMN_LIST}"
)


def stream_city_rent_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The city rent summary kept current by the streaming staging."""
    run = new_run_dir(spark, "stream_city_rent_summary")
    p.city_rent_summary_stream(listing_stream(spark, source_dir), f"{run}/summary", f"{run}/checkpoint")
    return p.read_result(spark, f"{run}/summary", p.CITY_SUMMARY, p.CITY_SUMMARY_KEYS)


STREAM_CITY_RENT_SUMMARY_SQL = CITY_RENT_SUMMARY_SQL


def stream_sales_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale counts and USD totals per district and month kept current by the streaming cleaning."""
    run = new_run_dir(spark, "stream_sales_monthly_volume")
    p.sales_monthly_volume_stream(valuation_stream(spark, source_dir), f"{run}/volume", f"{run}/checkpoint")
    return p.read_result(spark, f"{run}/volume", p.MONTHLY_VOLUME, p.MONTHLY_VOLUME_KEYS)


STREAM_SALES_MONTHLY_VOLUME_SQL = AREA_MONTHLY_SALES_VOLUME_SQL


def stream_ended_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advertisements not seen for 30 days, kept by the streaming record of sightings."""
    run = new_run_dir(spark, "stream_ended_listings")
    p.listing_stretches_stream(listing_stream(spark, source_dir), f"{run}/stretches", f"{run}/checkpoint")
    return p.read_ended_listings(spark, f"{run}/stretches")


STREAM_ENDED_LISTINGS_SQL = (
    f"WITH t AS (SELECT *, lag(scraped_at) OVER (PARTITION BY {STAGED_COLUMN_LIST} ORDER BY scraped_at) AS before FROM rent_listings), "
    "s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR scraped_at > before + INTERVAL 720 HOUR) OVER "
    f"(PARTITION BY {STAGED_COLUMN_LIST} ORDER BY scraped_at) AS stretch FROM t) "
    f"SELECT {STAGED_COLUMN_LIST}, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS sightings FROM s "
    f"GROUP BY {STAGED_COLUMN_LIST}, stretch HAVING max(scraped_at) < (SELECT max(scraped_at) FROM rent_listings) - INTERVAL 720 HOUR"
)
