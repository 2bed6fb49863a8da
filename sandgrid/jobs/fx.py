"""FX and rent-index jobs: each takes a Spark session and a folder of landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sandgrid.plans import fx as plan
from sandgrid.schemas import schema_of
from sandgrid.plans import rent_index
from sandgrid.session import new_run_dir, table_path
from sandgrid.sources import sinks
from sandgrid.sources.tables import read_fx_obs, read_rent_index_monthly

FX_SCHEMA = schema_of(
    "Date STRING, Year INT, Month STRING, USD_AED DOUBLE, USD_EUR DOUBLE, USD_GBP DOUBLE, USD_JPY DOUBLE, "
    "USD_CAD DOUBLE, USD_CHF DOUBLE, USD_AUD DOUBLE, USD_INR DOUBLE, USD_CNY DOUBLE"
)


def _obs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_fx_obs(spark, table_path(source_dir, "fx_obs"))


def fx_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly FX table with its month date, over the default range."""
    return plan.fx_monthly_wide(_obs(spark, source_dir))


def _rates(spark: SparkSession, source_dir: str, currencies=plan.CURRENCIES[1:]) -> DataFrame:
    return plan.rates_long(fx_wide(spark, source_dir), currencies)


def _index(spark: SparkSession, source_dir: str) -> DataFrame:
    return rent_index.load_rent_index(read_rent_index_monthly(spark, table_path(source_dir, "rent_index_monthly")))


def run_fx_history(
    spark: SparkSession,
    obs_path: str,
    csv_path: str,
    start: dt.date = plan.DEFAULT_START,
    end: dt.date | None = None,
) -> int:
    """The FX history run: build the monthly table, write it as a headed CSV, return its rows.

    The row count is taken from the written file, so it is what a reader of the file sees.

    Fails before writing when a requested series has no observation in the range.
    """
    table = plan.fx_monthly(read_fx_obs(spark, obs_path), start=start, end=end)
    sinks.write_csv(table, csv_path)
    return sinks.read_csv(spark, csv_path, FX_SCHEMA).count()


def fx_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly FX table as written to CSV by the FX history run."""
    path = f"{new_run_dir(spark, 'fx_monthly')}/usd_monthly_fx"
    run_fx_history(spark, table_path(source_dir, "fx_obs"), path)
    return sinks.read_csv(spark, path, FX_SCHEMA)


_CODES = ", ".join(f"'{code}'" for code, _ in plan.SERIES)
_END = plan.default_end().isoformat()
_START = plan.DEFAULT_START.isoformat()

FX_RANGE_CTE = (
    "o AS (SELECT series_id, obs_date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, vintage_date "
    f"FROM fx_obs WHERE series_id IN ({_CODES}) AND obs_date BETWEEN DATE '{_START}' AND DATE '{_END}'), "
    "lv AS (SELECT series_id, CAST(date_trunc('month', obs_date) AS DATE) AS month, "
    "first(value ORDER BY vintage_date DESC) AS value, min(obs_date) AS first_obs, max(obs_date) AS last_obs "
    "FROM o GROUP BY 1, 2)"
)


def _rate_sql(code: str, col: str) -> str:
    picked = f"max(value) FILTER (WHERE series_id = '{code}')"
    return f"1.0 / NULLIF({picked}, 0) AS {col}" if col in plan.INVERTED else f"{picked} AS {col}"


FX_WIDE_CTE = (
    f"{FX_RANGE_CTE}, fxw AS (SELECT month AS fx_month, strftime(month, '%-m/%-d/%y') AS Date, "
    "CAST(year(month) AS INTEGER) AS Year, "
    "strftime(month, '%B') AS Month, CAST(3.673 AS DOUBLE) AS USD_AED, "
    + ", ".join(_rate_sql(code, col) for code, col in plan.SERIES)
    + " FROM lv GROUP BY month)"
)

FX_MONTHLY_SQL = f"WITH {FX_WIDE_CTE} SELECT {', '.join(plan.FX_COLUMNS)} FROM fxw"


def fx_series_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per requested series: whether it loaded for the range and how many months have a value."""
    return plan.series_status(_obs(spark, source_dir), plan.DEFAULT_START, plan.default_end())


FX_SERIES_STATUS_SQL = (
    f"WITH {FX_RANGE_CTE}, req(series_id, column_name) AS (VALUES "
    + ", ".join(f"('{code}', '{col}')" for code, col in plan.SERIES)
    + "), s AS (SELECT series_id, count(*) FILTER (WHERE value IS NOT NULL) AS months_with_value, "
    "min(first_obs) AS first_month, max(last_obs) AS last_month FROM lv GROUP BY 1) "
    "SELECT req.series_id, column_name, first_month IS NOT NULL AS loaded, "
    "coalesce(months_with_value, 0) AS months_with_value, first_month, last_month "
    "FROM req LEFT JOIN s ON s.series_id = req.series_id"
)


def _long_sql(currencies) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS currency, fx_month AS month, Year, USD_{c} AS rate FROM fxw" for c in currencies
    )


def fx_monthly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month percentage change of each USD rate against the previous calendar month."""
    return plan.monthly_change(_rates(spark, source_dir))


FX_MONTHLY_CHANGE_SQL = (
    f"WITH {FX_WIDE_CTE}, r AS ({_long_sql(plan.CURRENCIES[1:])}) "
    "SELECT r.currency, r.month, r.rate, 100.0 * (r.rate / p.rate - 1) AS pct_change FROM r "
    "LEFT JOIN r p ON p.currency = r.currency AND p.month = CAST(r.month - INTERVAL 1 MONTH AS DATE)"
)


def fx_rolling_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve-month rolling standard deviation of monthly log returns per currency."""
    return plan.rolling_volatility(_rates(spark, source_dir))


FX_ROLLING_VOLATILITY_SQL = (
    f"WITH {FX_WIDE_CTE}, r AS ({_long_sql(plan.CURRENCIES[1:])}), "
    "ret AS (SELECT r.currency, r.month, CASE WHEN r.rate / p.rate > 0 THEN ln(r.rate / p.rate) END AS lr FROM r "
    "LEFT JOIN r p ON p.currency = r.currency AND p.month = CAST(r.month - INTERVAL 1 MONTH AS DATE)), "
    "w AS (SELECT currency, month, count(lr) OVER win AS returns_used, stddev_samp(lr) OVER win AS vol FROM ret "
    "WINDOW win AS (PARTITION BY currency ORDER BY month RANGE BETWEEN INTERVAL 11 MONTH PRECEDING AND CURRENT ROW)) "
    "SELECT currency, month, returns_used, CASE WHEN returns_used >= 12 THEN vol END AS volatility FROM w"
)


def fx_yearly_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of the monthly rates per currency and year."""
    return plan.yearly_average(_rates(spark, source_dir, plan.CURRENCIES))


FX_YEARLY_AVERAGE_SQL = (
    f"WITH {FX_WIDE_CTE}, r AS ({_long_sql(plan.CURRENCIES)}) "
    "SELECT currency, Year, avg(rate) AS avg_rate, count(rate) AS months_with_rate FROM r GROUP BY 1, 2"
)


def rent_index_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rent index with a real month date and the annual-to-monthly consistency flag."""
    return _index(spark, source_dir)


RENT_INDEX_CTE = (
    "ri AS (SELECT segment, CAST(strptime(CAST(Year AS VARCHAR) || '-' || Month || '-1', '%Y-%B-%d') AS DATE) AS month, "
    "Average_Monthly_Rent_AED, Average_Annual_Rent_AED, "
    "Average_Annual_Rent_AED = 12 * Average_Monthly_Rent_AED AS annual_consistent FROM rent_index_monthly)"
)

RENT_INDEX_LOAD_SQL = f"WITH {RENT_INDEX_CTE} SELECT * FROM ri"


def rent_index_rolling_12m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing twelve-month mean of the monthly index rent per segment."""
    return rent_index.rolling_average(_index(spark, source_dir))


RENT_INDEX_ROLLING_12M_SQL = (
    f"WITH {RENT_INDEX_CTE}, w AS (SELECT segment, month, count(*) OVER win AS months_used, "
    "avg(Average_Monthly_Rent_AED) OVER win AS a FROM ri WINDOW win AS (PARTITION BY segment ORDER BY month "
    "RANGE BETWEEN INTERVAL 11 MONTH PRECEDING AND CURRENT ROW)) "
    "SELECT segment, month, months_used, CASE WHEN months_used >= 12 THEN a END AS avg_12m FROM w"
)


def rent_index_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change of the monthly index rent per segment."""
    return rent_index.year_over_year(_index(spark, source_dir))


RENT_INDEX_YOY_SQL = (
    f"WITH {RENT_INDEX_CTE} SELECT r.segment, r.month, "
    "100.0 * (r.Average_Monthly_Rent_AED / p.Average_Monthly_Rent_AED - 1) AS yoy_pct FROM ri r "
    "LEFT JOIN ri p ON p.segment = r.segment AND p.month = CAST(r.month - INTERVAL 12 MONTH AS DATE)"
)
