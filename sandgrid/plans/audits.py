"""Run audits across the cleaning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandgrid.functions.dates import parse_date
from sandgrid.functions.numeric import CLEANING_AED_PER_USD, convert_currency
from sandgrid.operators.filters import in_values_or_null, not_equal_keep_null
from sandgrid.plans import rentals, sales
from sandgrid.schemas import LISTING_COLUMNS


def _stages(job: str, counts: DataFrame, stages: list[str]) -> DataFrame:
    long = counts.unpivot([], stages, "stage", "rows_count")
    return long.select(F.lit(job).alias("job"), "stage", F.col("rows_count").cast("long"))


def sales_stage_counts(valuations: DataFrame) -> DataFrame:
    """Rows at each sales-cleaning stage, from one pass with per-row stage flags."""
    no_land = not_equal_keep_null("property_type_en", sales.EXCLUDED_TYPE)
    scoped = sales.in_scope()
    incomplete = scoped & F.col("row_status_code").isin(list(sales.INCOMPLETE_STATUSES))
    clean = scoped & parse_date("instance_date").isNotNull()
    for c in sales.REQUIRED_COLUMNS:
        if c != "instance_date":
            clean = clean & F.col(c).isNotNull()
    counts = valuations.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(no_land).alias("no_land"),
        F.count_if(scoped).alias("in_scope"),
        F.count_if(incomplete).alias("incomplete"),
        F.count_if(clean).alias("clean"),
    )
    return _stages("sales", counts, ["input", "no_land", "in_scope", "incomplete", "clean"])


def rental_stage_counts(
    listings: DataFrame, rate: float = CLEANING_AED_PER_USD, min_rent: float = rentals.RENT_FLOOR
) -> DataFrame:
    """Rows at each rental-cleaning stage, from one pass and one grouping of identical rows."""
    staged = in_values_or_null("City", rentals.CITIES)
    floor = staged & F.coalesce(convert_currency("Rent", rate) >= F.lit(min_rent), F.lit(False))
    grouped = listings.groupBy(*LISTING_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.first(staged).alias("staged"), F.first(floor).alias("floor")
    )
    located = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    counts = grouped.agg(
        F.sum("n").alias("input"),
        F.sum(F.when(F.col("staged"), F.col("n")).otherwise(0)).alias("staged"),
        F.sum(F.when(F.col("floor"), F.col("n")).otherwise(0)).alias("rent_floor"),
        F.count_if(F.col("floor")).alias("distinct"),
        F.count_if(F.col("floor") & located).alias("clean"),
    )
    counts = counts.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts.columns])
    return _stages("rentals", counts, ["input", "staged", "rent_floor", "distinct", "clean"])


def cleaning_stage_counts(valuations: DataFrame, listings: DataFrame) -> DataFrame:
    """Row counts at every stage of the sales and rental cleaning."""
    return sales_stage_counts(valuations).unionByName(rental_stage_counts(listings))
