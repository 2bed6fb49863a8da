"""Rental listings: staging, cleaning, quarantine and the staged-table reports.

Staging drops the posting columns, turns AED into USD and deletes listings of other cities with
SQL ``NOT IN`` semantics (a null city stays; ``'dubai'`` goes). Cleaning then keeps rents from the
floor up, removes whole-row duplicates on the raw text (so reposts collapse but case variants do
not), needs coordinates, standardises seven text columns and derives rent per bed and bath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandgrid.functions.numeric import CLEANING_AED_PER_USD, convert_currency, per_count
from sandgrid.functions.text import clean_text
from sandgrid.operators.filters import at_least, delete_not_in, drop_columns, drop_null_rows, in_values_or_null
from sandgrid.operators.joins import broadcast_bounded
from sandgrid.operators.numbering import number_rows
from sandgrid.operators.profile import null_counts
from sandgrid.operators.projections import sort_by
from sandgrid.operators.replicate import replicate_rows
from sandgrid.schemas import CLEAN_RENTALS, LISTING_COLUMNS, POSTING_COLUMNS, STAGED_RENTALS

# City whose listings are analysed.
CITIES = ("Dubai",)
# Lowest yearly rent in USD of the mid-range and luxury listings studied.
RENT_FLOOR = 25_000.0
# Text columns standardised by the cleaning.
TEXT_COLUMNS = ("Type", "Furnishing", "Purpose", "Location", "City", "Frequency", "Rent_category")
# Number of lowest distinct rents inspected for suspicious values.
LOWEST_RENTS = 30

STAGED_COLUMNS = tuple(f.name for f in STAGED_RENTALS.fields)


def stage_rentals(
    listings: DataFrame, rate: float = CLEANING_AED_PER_USD, cities: Sequence[str] = CITIES
) -> DataFrame:
    """Raw listings (NaN read as null) to staged USD listings of the kept cities."""
    kept = drop_columns(listings, POSTING_COLUMNS)
    kept = kept.withColumns(
        {"Rent": convert_currency("Rent", rate), "Rent_per_sqft": convert_currency("Rent_per_sqft", rate)}
    )
    return delete_not_in(kept, "City", cities).select(*STAGED_COLUMNS)


def floor_and_dedupe(staged: DataFrame, min_rent: float = RENT_FLOOR) -> DataFrame:
    """Staged listings from the rent floor up, whole-row duplicates removed (nulls equal)."""
    return at_least(staged, "Rent", min_rent).dropDuplicates()


def finish_rentals(distinct: DataFrame) -> DataFrame:
    """Coordinates required, text standardised, rent per bed and per bath added."""
    located = drop_null_rows(distinct, ["Latitude", "Longitude"])
    texted = located.withColumns({c: clean_text(c) for c in TEXT_COLUMNS})
    out = texted.withColumns(
        {"Rent_per_bed": per_count("Rent", "Beds"), "Rent_per_bath": per_count("Rent", "Baths")}
    )
    return out.select(*[f.name for f in CLEAN_RENTALS.fields])


def clean_rentals(staged: DataFrame, min_rent: float = RENT_FLOOR) -> DataFrame:
    """Staged listings to distinct mid-range listings with standardised text."""
    return finish_rentals(floor_and_dedupe(staged, min_rent))


def rental_null_profile(staged: DataFrame, min_rent: float = RENT_FLOOR) -> DataFrame:
    """Null count per staged column after the rent floor and de-duplication."""
    return null_counts(floor_and_dedupe(staged, min_rent), STAGED_COLUMNS)


def city_rent_summary(staged: DataFrame) -> DataFrame:
    """Per city: listings, mean rent (0 dp), mean rent per sq ft (2 dp), min and max rent."""
    return staged.groupBy("City").agg(
        F.count(F.lit(1)).alias("num_listings"),
        F.round(F.avg("Rent"), 0).alias("avg_rent"),
        F.round(F.avg("Rent_per_sqft"), 2).alias("avg_rent_psf"),
        F.min("Rent").alias("min_rent"),
        F.max("Rent").alias("max_rent"),
    )


def rent_value_counts(staged: DataFrame) -> DataFrame:
    """Listings per distinct rent; all null rents form one row."""
    return staged.groupBy("Rent").agg(F.count(F.lit(1)).alias("Count"))


def lowest_rents(staged: DataFrame, limit: int = LOWEST_RENTS) -> DataFrame:
    """The ``limit`` lowest distinct rents (null first) with a sample listing and a count.

    The sample is the smallest row of the group compared column by column, nulls first. The
    lowest rents are found on the distinct rent values first; only their rows are then grouped.
    """
    lowest = (
        staged.select("Rent").distinct().orderBy(F.col("Rent").asc_nulls_first()).limit(limit)
    )
    lowest_b = broadcast_bounded(lowest, f"at most {limit} rents")
    rows = staged.join(lowest_b, on=staged["Rent"].eqNullSafe(lowest_b["Rent"]), how="left_semi")
    row = F.struct(*[F.col(c) for c in STAGED_COLUMNS])
    grouped = rows.groupBy("Rent").agg(F.min(row).alias("__sample"), F.count(F.lit(1)).alias("Count"))
    return sort_by(grouped.select(*[F.col("__sample")[c].alias(c) for c in STAGED_COLUMNS], "Count"), "Rent")


def rents_from_floor(staged: DataFrame, min_rent: float = RENT_FLOOR, partitions: int | None = None) -> DataFrame:
    """Staged listings from the rent floor up, numbered 1 to n by ascending rent."""
    kept = at_least(staged, "Rent", min_rent)
    numbered = number_rows(kept, [F.col("Rent").asc()], "rent_order", partitions)
    return numbered.select("rent_order", *STAGED_COLUMNS)


def average_rent(staged: DataFrame) -> DataFrame:
    """One row: the mean of non-null rents over all staged listings (no floor)."""
    return staged.agg(F.avg("Rent").alias("average_rent_per_year"))


def suspicious_rents(staged: DataFrame, min_rent: float = RENT_FLOOR) -> DataFrame:
    """Staged listings with a missing, zero or below-floor rent, with the reason."""
    rent = F.col("Rent")
    reason = (
        F.when(rent.isNull(), F.lit("missing"))
        .when(rent == 0, F.lit("zero"))
        .when(rent < min_rent, F.lit("below_floor"))
    )
    return staged.select(reason.alias("reason"), *STAGED_COLUMNS).where(F.col("reason").isNotNull())


def rental_rejects(
    listings: DataFrame,
    rate: float = CLEANING_AED_PER_USD,
    cities: Sequence[str] = CITIES,
    min_rent: float = RENT_FLOOR,
) -> DataFrame:
    """Every listing the rental cleaning drops, raw (AED), with the first rule it fails.

    Rules in order: ``city``, ``rent``, ``duplicate`` (all but one of each group of equal rows),
    ``coordinates``. Equal rows are counted once and their extra copies regenerated, so a
    heavily repeated listing costs one row in the shuffle.
    """
    raw = listings.select(*LISTING_COLUMNS)
    city_ok = in_values_or_null("City", cities)
    rent_ok = F.coalesce(convert_currency("Rent", rate) >= F.lit(min_rent), F.lit(False))
    early = raw.select(
        F.when(~city_ok, F.lit("city")).when(~rent_ok, F.lit("rent")).alias("reason"), *LISTING_COLUMNS
    ).where(F.col("reason").isNotNull())
    survivors = raw.where(city_ok & rent_ok)
    groups = survivors.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    # Each group of equal rows keeps one row; the others are duplicates. The kept row is rejected
    # too when it lacks coordinates. One pass over the groups emits all of them.
    missing = F.col("Latitude").isNull() | F.col("Longitude").isNull()
    emitted = groups.select(
        *LISTING_COLUMNS,
        missing.alias("__missing"),
        (F.col("__copies") - 1 + F.when(missing, 1).otherwise(0)).alias("__emit"),
    )
    copies = replicate_rows(emitted, "__emit", index="__copy")
    later = copies.select(
        F.when(F.col("__missing") & (F.col("__copy") == 1), F.lit("coordinates"))
        .otherwise(F.lit("duplicate"))
        .alias("reason"),
        *LISTING_COLUMNS,
    )
    return early.unionByName(later)


def numbered_clean_rentals(clean: DataFrame, partitions: int | None = None) -> DataFrame:
    """Cleaned listings numbered 1 to n by rent, then by every other column (nulls first)."""
    names = [f.name for f in CLEAN_RENTALS.fields]
    order = [F.col("Rent").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in names if c != "Rent"]
    numbered = number_rows(clean, order, "row_id", partitions)
    return numbered.select("row_id", *names)
