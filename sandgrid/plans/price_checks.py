"""Sale prices against their peers: a like-for-like yearly index and outliers for review.

Peers are sales of one district and property sub-type in one year. Their medians and quartiles come
from one distributed ranking, so a busy district is spread over tasks; what follows has one row per
group of peers or per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandgrid.functions.numeric import safe_divide
from sandgrid.operators.joins import broadcast_if_small
from sandgrid.operators.numbering import exact_quantile, exact_quantiles
from sandgrid.session import checkpointed

_STRATUM = ("area_name_en", "property_sub_type_en")
# Width of the accepted range beyond the quartiles, in interquartile ranges.
OUTLIER_SPAN = 3.0
# Exceeding a limit by less than this part of it is taken for rounding.
_ROUNDING = 1e-9


def mix_adjusted_price_index(analysis: DataFrame) -> DataFrame:
    """Yearly index of the price per square foot that compares each district and sub-type with itself.

    Columns: ``year``, ``sales``, ``matched_strata`` and ``price_index`` (100 in the first year). A year is
    linked to the latest earlier year with sales by the mean log price change of the strata present in
    both, weighted by their sales; a year that shares no stratum with it starts again at 100.
    """
    priced = analysis.where(F.col("worth_per_sqft") > 0)
    strata = exact_quantile(priced, ["year", *_STRATUM], "worth_per_sqft", 0.5, "price", "sales").transform(checkpointed)
    # One row per year from here on, so windows over all of them stay small.
    years = strata.groupBy("year").agg(F.sum("sales").alias("sales"))
    years = years.withColumn("earlier", F.lag("year").over(Window.orderBy("year")))
    before = strata.select(F.col("year").alias("earlier"), *_STRATUM, F.col("price").alias("__price"), F.col("sales").alias("__sales"))
    weight = F.col("sales") + F.col("__sales")
    links = (
        strata.join(years.select("year", "earlier"), "year")
        .join(before, ["earlier", *_STRATUM])
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("matched"),
            (F.sum(weight * F.ln(F.col("price") / F.col("__price"))) / F.sum(weight)).alias("__link"),
        )
    )
    by_year = Window.orderBy("year")
    chained = years.join(links, "year", "left").withColumn("__start", F.count_if(F.col("__link").isNull()).over(by_year))
    since_start = Window.partitionBy("__start").orderBy("year")
    return chained.select(
        "year",
        "sales",
        F.when(F.col("earlier").isNotNull(), F.coalesce("matched", F.lit(0))).cast("long").alias("matched_strata"),
        (100 * F.exp(F.sum(F.coalesce("__link", F.lit(0.0))).over(since_start))).alias("price_index"),
    )


def sales_price_outliers(analysis: DataFrame, span: float = OUTLIER_SPAN) -> DataFrame:
    """Sales whose worth per square foot lies more than ``span`` interquartile ranges beyond their peers' quartiles.

    A sale without floor area has an infinite worth per square foot and is always listed. Infinite
    values don't count towards the quartiles; without finite ones the limits are null.
    """
    ratio = safe_divide("actual_worth", "actual_area", on_zero="inf")
    sales = analysis.withColumn("worth_per_sqft", F.nanvl(ratio, F.lit(None).cast("double"))).where(F.col("worth_per_sqft").isNotNull())
    peers = ["year", *_STRATUM]
    infinite = F.abs("worth_per_sqft") == float("inf")
    quartiles = exact_quantiles(sales.where(~infinite), peers, "worth_per_sqft", {"q1": 0.25, "q3": 0.75})
    margin = span * (F.col("q3") - F.col("q1"))
    limits = broadcast_if_small(
        quartiles.select(*peers, (F.col("q1") - margin).alias("lower_limit"), (F.col("q3") + margin).alias("upper_limit"))
    )

    def beyond(excess, limit: str):
        return (excess > 0) & (excess >= _ROUNDING * F.abs(limit))

    value = F.col("worth_per_sqft")
    outside = beyond(F.col("lower_limit") - value, "lower_limit") | beyond(value - F.col("upper_limit"), "upper_limit")
    return sales.join(limits, peers, "left").where(infinite | outside).select(
        "procedure_id", *peers, "actual_area", "actual_worth", "worth_per_sqft", "lower_limit", "upper_limit"
    )
