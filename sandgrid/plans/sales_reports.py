"""Reports over the sales analysis table (cleaned sales with a ``year``).

Every report is one grouped aggregation with a partial stage, so the hot district or year adds
one row per task to the shuffle. Rankings and period comparisons run on the aggregated rows
only, which number districts times years, never sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandgrid.operators.approx import approx_quantiles
from sandgrid.operators.numbering import exact_quantile

# Price bands of sale worth in USD: (name, lower bound inclusive), ascending.
PRICE_BANDS = (
    ("under_250k", None),
    ("250k_500k", 250_000),
    ("500k_1m", 500_000),
    ("1m_2m", 1_000_000),
    ("2m_5m", 2_000_000),
    ("5m_plus", 5_000_000),
)


def avg_price_by(analysis: DataFrame, *keys: str) -> DataFrame:
    """Mean USD worth per group of ``keys`` (repeated rows count each time)."""
    return analysis.groupBy(*keys).agg(F.avg("actual_worth").alias("average_sales_price"))


def avg_price_by_year_subtype(analysis: DataFrame) -> DataFrame:
    return avg_price_by(analysis, "year", "property_sub_type_en")


def avg_price_by_year_area(analysis: DataFrame) -> DataFrame:
    return avg_price_by(analysis, "year", "area_name_en")


def yearly_prices_by_grouping(analysis: DataFrame, groupings: Sequence[str] = ("property_sub_type_en", "area_name_en")) -> DataFrame:
    """Sales and mean USD worth per year and value of each grouping column, all groupings in one pass."""
    names = F.explode(F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).alias("name")) for g in groupings]))
    named = analysis.select("year", "actual_worth", names.alias("g"))
    return named.groupBy(F.col("g.grouping").alias("grouping"), "year", F.col("g.name").alias("name")).agg(
        F.count(F.lit(1)).alias("sales"), F.avg("actual_worth").alias("average_sales_price")
    )


def avg_worth_per_sqft_by_area_year(analysis: DataFrame) -> DataFrame:
    """Mean worth per square foot per (year, district) over rows that have one."""
    return (
        analysis.where(F.col("worth_per_sqft").isNotNull())
        .groupBy("year", "area_name_en")
        .agg(F.count(F.lit(1)).alias("sales_count"), F.avg("worth_per_sqft").alias("avg_worth_per_sqft"))
    )


def median_worth_per_sqft_by_subtype(analysis: DataFrame) -> DataFrame:
    """Exact median worth per square foot per (year, sub-type), computed by distributed ranking."""
    return exact_quantile(
        analysis, ["year", "property_sub_type_en"], "worth_per_sqft", 0.5, "median_worth_per_sqft", "sales_count"
    )


def yoy_price_change_by_subtype(averages: DataFrame) -> DataFrame:
    """Year-over-year change of the mean worth per sub-type; the previous year must be present."""
    w = Window.partitionBy("property_sub_type_en").orderBy("year").rangeBetween(-1, -1)
    prev = F.max("average_sales_price").over(w)
    out = averages.withColumn("previous_average", prev)
    return out.select(
        "year",
        "property_sub_type_en",
        "average_sales_price",
        "previous_average",
        (F.lit(100.0) * (F.try_divide(F.col("average_sales_price"), F.col("previous_average")) - 1)).alias("yoy_pct"),
    )


def top_areas_by_sales_per_year(analysis: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` districts by sale count in each year (ties broken by name), with USD totals."""
    counted = analysis.groupBy("year", "area_name_en").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("actual_worth").alias("total_worth")
    )
    w = Window.partitionBy("year").orderBy(F.col("sales_count").desc(), F.col("area_name_en").asc())
    ranked = counted.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("year", "rank", "area_name_en", "sales_count", "total_worth")


def area_monthly_sales_volume(analysis_month: DataFrame) -> DataFrame:
    """Sale count and USD total per (district, month)."""
    return analysis_month.groupBy("area_name_en", "month").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("actual_worth").alias("total_worth")
    )


def subtype_mix_by_year(analysis: DataFrame) -> DataFrame:
    """Share of each sub-type among the year's sales."""
    counted = analysis.groupBy("year", "property_sub_type_en").agg(F.count(F.lit(1)).alias("sales_count"))
    year_total = F.sum("sales_count").over(Window.partitionBy("year"))
    return counted.withColumn("share", F.col("sales_count") / year_total)


def price_band(worth: str = "actual_worth"):
    """Name of the price band a USD worth falls in."""
    c = F.col(worth)
    expr = None
    for name, lower in reversed(PRICE_BANDS):
        if lower is None:
            expr = expr.otherwise(F.lit(name))
        else:
            expr = F.when(c >= lower, F.lit(name)) if expr is None else expr.when(c >= lower, F.lit(name))
    return expr


def sales_price_bands(analysis: DataFrame) -> DataFrame:
    """Sales per year and price band."""
    return analysis.groupBy("year", price_band().alias("band")).agg(F.count(F.lit(1)).alias("sales_count"))


def sales_area_year_rollup(analysis: DataFrame) -> DataFrame:
    """Counts and mean worth per (district, year), per district, and overall."""
    rolled = analysis.rollup("area_name_en", "year").agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).alias("sales_count"),
        F.avg("actual_worth").alias("avg_worth"),
    )
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "area_name_en", "year", "sales_count", "avg_worth")


def approx_worth_quantiles_by_area(analysis: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of worth per square foot per district."""
    rows = analysis.where(F.col("worth_per_sqft").isNotNull())
    return approx_quantiles(rows, ["area_name_en"], "worth_per_sqft", [0.5, 0.9], ["p50", "p90"], "sales_count")
