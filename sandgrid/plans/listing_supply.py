"""How long rental advertisements are online: supply per day and time on the market.

An advertisement is online from its first to its last day. Its rows are reduced to one row per
advertisement, these to starts and ends per district and day, and only those are ordered: a district has
at most one row per calendar day, however many advertisements it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandgrid.functions.text import clean_text
from sandgrid.schemas import LISTING_COLUMNS

# An advertisement has ended once it has not been seen for this long.
ENDED_AFTER_DAYS = 30
# A survival share within this distance of one half counts as one half.
_ROUNDING = 1e-9


def online_periods(listings_raw: DataFrame) -> DataFrame:
    """One row per advertisement (equal in all listing columns): ``Location``, ``first_day``, ``last_day``, ``last_seen``.

    The first day is the earliest posting or capture date, the last day that of the last capture. Posting
    dates that are no real dates are ignored.
    """
    posted = F.to_date(F.try_to_timestamp("Posted_date", F.lit("yyyy-MM-dd")))
    seen = listings_raw.groupBy(*LISTING_COLUMNS).agg(
        F.least(F.min(posted), F.min(F.to_date("scraped_at"))).alias("first_day"), F.max("scraped_at").alias("last_seen")
    )
    return seen.select("Location", "first_day", F.to_date("last_seen").alias("last_day"), "last_seen")


def _per_cleaned_district(rows: DataFrame, keys: list[str], sums: list[Column]) -> DataFrame:
    """``rows`` summed per raw spelling first, so that only the spellings are cleaned."""
    raw = rows.groupBy("Location", *keys).agg(*sums)
    values = [c for c in raw.columns if c not in ("Location", *keys)]
    return raw.groupBy(clean_text("Location").alias("Location"), *keys).agg(*[F.sum(c).alias(c) for c in values])


def live_listings_per_day(listings_raw: DataFrame) -> DataFrame:
    """Advertisements online per ``day`` and cleaned ``Location``, days without any left out."""
    starts_and_ends = F.explode(
        F.array(
            F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
            F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("change")),
        )
    )
    events = online_periods(listings_raw).select("Location", starts_and_ends.alias("event")).select("Location", "event.*")
    changes = _per_cleaned_district(events, ["day"], [F.sum("change").alias("change")])
    by_day = Window.partitionBy("Location").orderBy("day")
    levels = changes.select(
        "Location",
        "day",
        F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("live_listings"),
        F.lead("day").over(by_day).alias("next_day"),
    )
    days = F.explode(F.sequence("day", F.date_sub("next_day", 1)))
    return levels.where(F.col("live_listings") > 0).select(days.alias("day"), "Location", "live_listings")


def days_on_market_by_district(listings_raw: DataFrame, ended_after: int = ENDED_AFTER_DAYS) -> DataFrame:
    """Advertisements per district, those that ended, and the median days until one ends.

    Advertisements still online count as lasting at least as long as seen so far: the median is where the
    product of daily survival shares first reaches one half, null where it never does.
    """
    latest = F.broadcast(listings_raw.agg(F.max("scraped_at").alias("latest")))  # one row
    ended = F.col("last_seen") < F.col("latest") - F.expr(f"INTERVAL {int(ended_after)} DAYS")
    lasted = online_periods(listings_raw).join(latest).select(
        "Location", F.date_diff("last_day", "first_day").alias("days"), ended.cast("long").alias("ended")
    )
    by_days = _per_cleaned_district(lasted, ["days"], [F.count(F.lit(1)).alias("listings"), F.sum("ended").alias("ended")])
    up = Window.partitionBy("Location").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    longer = Window.partitionBy("Location").orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, 0)
    survived = F.col("at_risk") - F.col("ended")
    log_share = F.when(survived == 0, F.lit(float("-inf"))).otherwise(F.ln(survived / F.col("at_risk")))
    survival = by_days.withColumn("at_risk", F.sum("listings").over(longer)).withColumn("share", F.exp(F.sum(log_share).over(up)))
    halved = (F.col("ended") > 0) & (F.col("share") <= 0.5 + _ROUNDING)
    return survival.groupBy("Location").agg(
        F.sum("listings").alias("listings"),
        F.sum("ended").alias("ended"),
        F.min(F.when(halved, F.col("days"))).alias("median_days"),
    )


def join_stretches(stretches: DataFrame, ended_after: int = ENDED_AFTER_DAYS) -> DataFrame:
    """Stretches of one advertisement joined wherever at most ``ended_after`` days lie between them.

    Columns: the listing columns, ``first_seen``, ``last_seen`` and ``sightings``. Stretches may overlap and
    come in any order; joining some first and the rest later gives the same result.
    """
    in_order = Window.partitionBy(*LISTING_COLUMNS).orderBy("first_seen", "last_seen")
    reached = F.max("last_seen").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.col("first_seen") > reached + F.expr(f"INTERVAL {int(ended_after)} DAYS"))
    numbered = stretches.withColumn("__begins", begins.cast("int")).withColumn("__stretch", F.sum("__begins").over(in_order))
    return numbered.groupBy(*LISTING_COLUMNS, "__stretch").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("sightings").alias("sightings")
    ).drop("__stretch")


def listing_stretches(listings_raw: DataFrame, ended_after: int = ENDED_AFTER_DAYS) -> DataFrame:
    """For each advertisement the stretches of time in which it was seen without a longer break.

    Sightings are first counted per day, so an advertisement brings at most one row per day to its window.
    """
    daily = listings_raw.groupBy(*LISTING_COLUMNS, F.to_date("scraped_at").alias("__day")).agg(
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"), F.count(F.lit(1)).alias("sightings")
    )
    return join_stretches(daily.drop("__day"), ended_after)


def ended_stretches(stretches: DataFrame, ended_after: int = ENDED_AFTER_DAYS) -> DataFrame:
    """Joined ``stretches`` after which an advertisement was not seen for more than ``ended_after`` days."""
    latest = F.broadcast(stretches.agg(F.max("last_seen").alias("__latest")))  # one row
    ended = F.col("last_seen") < F.col("__latest") - F.expr(f"INTERVAL {int(ended_after)} DAYS")
    return join_stretches(stretches, ended_after).join(latest).where(ended).drop("__latest")
