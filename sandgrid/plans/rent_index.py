"""The monthly apartment and villa rent index.

The shipped index labels months as ``M/d/yy``, whose two-digit year loses the century, so the
month date is rebuilt from the ``Year`` and ``Month`` columns instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandgrid.functions.dates import month_from_name


class DuplicateMonthError(ValueError):
    """A segment has two index rows for one month."""


def load_rent_index(index: DataFrame, check_unique: bool = True) -> DataFrame:
    """Index rows with a real ``month`` date and the annual-to-monthly consistency flag."""
    loaded = index.select(
        "segment",
        month_from_name("Year", "Month").alias("month"),
        "Average_Monthly_Rent_AED",
        "Average_Annual_Rent_AED",
        (F.col("Average_Annual_Rent_AED") == F.col("Average_Monthly_Rent_AED") * 12).alias("annual_consistent"),
    )
    if check_unique:
        dupes = loaded.groupBy("segment", "month").count().where(F.col("count") > 1).limit(5).collect()
        if dupes:
            listed = ", ".join(f"{r['segment']} {r['month']}" for r in dupes)
            raise DuplicateMonthError(f"rent index has several rows for: {listed}")
    return loaded


def _month_index(c: str = "month"):
    return F.year(c) * 12 + F.month(c)


def rolling_average(loaded: DataFrame, months: int = 12) -> DataFrame:
    """Trailing ``months``-calendar-month mean rent per segment; null with fewer months."""
    w = Window.partitionBy("segment").orderBy(_month_index()).rangeBetween(-(months - 1), 0)
    used = F.count("Average_Monthly_Rent_AED").over(w)
    avg = F.avg("Average_Monthly_Rent_AED").over(w)
    return loaded.select("segment", "month", used.alias("months_used"), F.when(used >= months, avg).alias("avg_12m"))


def year_over_year(loaded: DataFrame) -> DataFrame:
    """Percentage change against the same segment twelve calendar months earlier."""
    w = Window.partitionBy("segment").orderBy(_month_index()).rangeBetween(-12, -12)
    prev = F.max("Average_Monthly_Rent_AED").over(w)
    pct = F.lit(100.0) * (F.try_divide(F.col("Average_Monthly_Rent_AED").cast("double"), prev.cast("double")) - 1)
    return loaded.select("segment", "month", pct.alias("yoy_pct"))
