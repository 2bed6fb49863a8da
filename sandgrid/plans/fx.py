"""Monthly USD exchange rates from downloaded series observations.

Observations arrive as one row per series, month and publication (vintage). The monthly table
takes the latest vintage per series and month and lines the eight series up side by side in a
single grouped aggregation (no chain of outer joins): one ``max_by`` per series, keyed by month.
Series quoted as USD per unit are inverted so every column reads "units per 1 USD", and the
fixed AED peg is added.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandgrid.functions.dates import format_short_date, month_name
from sandgrid.functions.numeric import FX_TABLE_AED_PER_USD, invert_rate
from sandgrid.operators.joins import broadcast_bounded
from sandgrid.operators.projections import constant_column, rename_columns, select_columns, sort_by

# Downloaded series and the FX table column each one fills, in table order.
SERIES = (
    ("EXUSEU", "USD_EUR"),
    ("EXUSUK", "USD_GBP"),
    ("EXJPUS", "USD_JPY"),
    ("EXCAUS", "USD_CAD"),
    ("EXSZUS", "USD_CHF"),
    ("EXUSAL", "USD_AUD"),
    ("EXINUS", "USD_INR"),
    ("EXCHUS", "USD_CNY"),
)
# Series quoted as USD per unit of the other currency.
INVERTED = ("USD_EUR", "USD_GBP", "USD_AUD")
# First month of the FX history.
DEFAULT_START = dt.date(2010, 1, 1)
RATE_COLUMNS = ("USD_AED",) + tuple(col for _, col in SERIES)
FX_COLUMNS = ("Date", "Year", "Month") + RATE_COLUMNS
# Currencies of the rate columns, in table order.
CURRENCIES = tuple(c.split("_", 1)[1] for c in RATE_COLUMNS)


class MissingSeriesError(ValueError):
    """A requested series has no observation in the date range."""


def default_end() -> dt.date:
    """First day of the current month."""
    today = dt.date.today()
    return today.replace(day=1)


def observations_in_range(
    obs: DataFrame, start: dt.date, end: dt.date, series: Sequence[tuple[str, str]] = SERIES
) -> DataFrame:
    """Observations of the requested series with ``obs_date`` in ``[start, end]``."""
    codes = [code for code, _ in series]
    return obs.where(F.col("series_id").isin(codes) & F.col("obs_date").between(F.lit(start), F.lit(end)))


def series_status(
    obs: DataFrame,
    start: dt.date,
    end: dt.date,
    series: Sequence[tuple[str, str]] = SERIES,
) -> DataFrame:
    """Per requested series: loaded or not, months with a value, first and last month."""
    spark = obs.sparkSession
    ranged = observations_in_range(obs, start, end, series)
    months = ranged.groupBy("series_id", F.trunc("obs_date", "month").alias("month")).agg(
        F.max_by("value", "vintage_date").alias("value"),
        F.min("obs_date").alias("first_obs"),
        F.max("obs_date").alias("last_obs"),
    )
    stats = months.groupBy("series_id").agg(
        F.count_if(F.col("value").isNotNull()).alias("months_with_value"),
        F.min("first_obs").alias("first_month"),
        F.max("last_obs").alias("last_month"),
    )
    requested = spark.createDataFrame(list(series), "series_id string, column_name string")
    joined = requested.join(broadcast_bounded(stats, "one row per requested series"), "series_id", "left")
    return joined.select(
        "series_id",
        "column_name",
        F.col("first_month").isNotNull().alias("loaded"),
        F.coalesce(F.col("months_with_value"), F.lit(0)).alias("months_with_value"),
        "first_month",
        "last_month",
    )


def check_series_loaded(
    obs: DataFrame, start: dt.date, end: dt.date, series: Sequence[tuple[str, str]] = SERIES
) -> None:
    """Raise :class:`MissingSeriesError` naming every requested series absent from the range."""
    present = {
        r["series_id"]
        for r in observations_in_range(obs, start, end, series).select("series_id").distinct().collect()
    }
    missing = [code for code, _ in series if code not in present]
    if missing:
        raise MissingSeriesError(f"no observations in {start}..{end} for series: {', '.join(missing)}")


def fx_monthly_wide(
    obs: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date | None = None,
    series: Sequence[tuple[str, str]] = SERIES,
    peg: float = FX_TABLE_AED_PER_USD,
    on_missing: str = "error",
) -> DataFrame:
    """The monthly FX table with its ``fx_month`` date, one row per month any series has a row.

    The date is not called ``month`` because column names ignore case and ``Month`` holds the name.

    ``on_missing='error'`` fails when a series has no row in range; ``'null'`` leaves its column null.
    """
    end = end or default_end()
    if on_missing == "error":
        check_series_loaded(obs, start, end, series)
    ranged = observations_in_range(obs, start, end, series).withColumn("fx_month", F.trunc("obs_date", "month"))
    picks = []
    for code, _ in series:
        mine = F.col("series_id") == code
        value = F.max_by(F.when(mine, F.col("value")), F.when(mine, F.col("vintage_date")))
        picks.append(value.alias(code))
    wide = rename_columns(ranged.groupBy("fx_month").agg(*picks), dict(series))
    wide = constant_column(wide, "USD_AED", float(peg))
    rates = {col: (invert_rate(col) if col in INVERTED else F.col(col)) for _, col in series}
    return wide.select(
        "fx_month",
        format_short_date("fx_month").alias("Date"),
        F.year("fx_month").cast("int").alias("Year"),
        month_name("fx_month").alias("Month"),
        "USD_AED",
        *[rates[c].alias(c) for c in RATE_COLUMNS[1:]],
    )


def fx_monthly(obs: DataFrame, **kwargs) -> DataFrame:
    """The monthly FX table, months ascending."""
    return select_columns(sort_by(fx_monthly_wide(obs, **kwargs), "fx_month"), FX_COLUMNS)


def rates_long(wide: DataFrame, currencies: Sequence[str] = CURRENCIES) -> DataFrame:
    """One row per (currency, month) of the monthly table: ``currency``, ``month``, ``Year``, ``rate``."""
    cols = [f"USD_{c}" for c in currencies]
    long = wide.select(F.col("fx_month").alias("month"), "Year", *cols).unpivot(["month", "Year"], cols, "__col", "rate")
    return long.select(F.substring("__col", 5, 3).alias("currency"), "month", "Year", "rate")


def _month_index(c: str = "month"):
    return F.year(c) * 12 + F.month(c)


def monthly_change(long: DataFrame) -> DataFrame:
    """Month-over-month percentage change per currency against the previous calendar month."""
    w = Window.partitionBy("currency").orderBy(_month_index()).rangeBetween(-1, -1)
    prev = F.max("rate").over(w)
    pct = F.lit(100.0) * (F.try_divide(F.col("rate"), prev) - 1)
    return long.select("currency", "month", "rate", pct.alias("pct_change"))


def rolling_volatility(long: DataFrame, months: int = 12) -> DataFrame:
    """Sample standard deviation of monthly log returns over trailing ``months`` calendar months."""
    prev_w = Window.partitionBy("currency").orderBy(_month_index()).rangeBetween(-1, -1)
    prev = F.max("rate").over(prev_w)
    ratio = F.try_divide(F.col("rate"), prev)
    with_ret = long.withColumn("__ret", F.when(ratio > 0, F.ln(ratio)))
    roll = Window.partitionBy("currency").orderBy(_month_index()).rangeBetween(-(months - 1), 0)
    used = F.count("__ret").over(roll)
    vol = F.stddev_samp("__ret").over(roll)
    return with_ret.select(
        "currency",
        "month",
        used.alias("returns_used"),
        F.when(used >= months, vol).alias("volatility"),
    )


def yearly_average(long: DataFrame) -> DataFrame:
    """Mean of the non-null monthly rates per currency and year."""
    return long.groupBy("currency", "Year").agg(
        F.avg("rate").alias("avg_rate"), F.count("rate").alias("months_with_rate")
    )


def rates_known_on(days: DataFrame, obs: DataFrame, series: Sequence[tuple[str, str]] = SERIES) -> DataFrame:
    """For each date of ``days`` (column ``day``) the rates that had been published by then, one column per currency.

    Of the observations published on or before the day, the latest observed month counts, in its latest
    version; missing and zero values don't count. Everything here has at most one row per calendar day
    or published observation.
    """
    columns = dict(series)
    published = obs.where(F.col("series_id").isin(list(columns)) & F.col("vintage_date").isNotNull() & (F.col("value") != 0))
    known = F.struct("obs_date", "vintage_date", "value")
    by_series = [F.max(F.when(F.col("series_id") == code, known)).alias(column) for code, column in series]
    versions = published.groupBy(F.col("vintage_date").alias("day")).agg(*by_series, F.lit(False).alias("__asked"))
    asked = days.select("day").where(F.col("day").isNotNull()).distinct().withColumn("__asked", F.lit(True))
    until_then = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = versions.unionByName(asked, allowMissingColumns=True).select(
        "day", "__asked", *[F.max(column).over(until_then)["value"].alias(column) for column in columns.values()]
    )
    rates = [(invert_rate(column) if column in INVERTED else F.col(column)).alias(column) for column in columns.values()]
    return best.where("__asked").select("day", *rates)
