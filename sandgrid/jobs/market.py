"""Cross-dataset jobs: rents and prices in other currencies, and rental yields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sandgrid.jobs import fx as fx_jobs
from sandgrid.jobs.fx import FX_WIDE_CTE, RENT_INDEX_CTE
from sandgrid.jobs.rentals import cleaned_listings
from sandgrid.jobs.sqlparts import (
    ANALYSIS_CTE,
    CLEAN_SALES_CTE,
    DISTINCT_CTE,
    LISTINGS_CTE,
    SCOPED_CTE,
    STAGED_CTE,
    VALUATIONS_CTE,
    clean_rentals_cte,
)
from sandgrid.plans import fx as fx_plan
from sandgrid.plans import market as plan
from sandgrid.plans import rentals, sales
from sandgrid.session import checkpointed, table_path
from sandgrid.sources.tables import read_fx_obs, read_rent_listings, read_valuations


def rent_index_in_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rent index in USD and eight other currencies, month by month."""
    return plan.rent_index_in_currencies(fx_jobs.rent_index_load(spark, source_dir), fx_jobs.fx_wide(spark, source_dir))


RENT_INDEX_IN_CURRENCIES_SQL = (
    f"WITH {FX_WIDE_CTE}, {RENT_INDEX_CTE}, j AS (SELECT ri.segment, ri.month, ri.Average_Monthly_Rent_AED, "
    "fxw.* EXCLUDE (Date, Year, Month) FROM ri JOIN fxw ON fxw.fx_month = ri.month) "
    + " UNION ALL ".join(
        f"SELECT segment, month, '{c}' AS currency, Average_Monthly_Rent_AED / USD_AED * "
        f"{'1.0' if c == 'USD' else 'USD_' + c} AS monthly_rent, "
        f"12 * (Average_Monthly_Rent_AED / USD_AED * {'1.0' if c == 'USD' else 'USD_' + c}) AS annual_rent FROM j"
        for c in plan.INDEX_CURRENCIES
    )
)


def sale_prices_in_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean yearly sale worth in ten currencies, each sale at its own month's rate."""
    valuations = read_valuations(spark, table_path(source_dir, "valuations"))
    analysis = sales.analysis_with_month(sales.clean_sales_with_date(valuations))
    return plan.sale_prices_in_currency(analysis, fx_jobs.fx_wide(spark, source_dir))


SALE_PRICES_IN_CURRENCY_SQL = (
    f"WITH {VALUATIONS_CTE}, {SCOPED_CTE}, {CLEAN_SALES_CTE}, {ANALYSIS_CTE}, {FX_WIDE_CTE}, "
    "j AS (SELECT analysis.year, analysis.actual_worth, fxw.* FROM analysis "
    "JOIN fxw ON fxw.fx_month = analysis.month), long AS ("
    + " UNION ALL ".join(
        f"SELECT year, '{c}' AS currency, actual_worth * {'1.0' if c == 'USD' else 'USD_' + c} AS w FROM j"
        for c in plan.SALE_CURRENCIES
    )
    + ") SELECT year, currency, count(*) AS sales_count, avg(w) AS avg_worth FROM long WHERE w IS NOT NULL "
    "GROUP BY 1, 2"
)


def gross_yield_by_district(spark: SparkSession, source_dir: str, sale_year: int = 2024) -> DataFrame:
    """Gross rental yield per district: mean rent per sq ft over mean sale worth per sq ft."""
    valuations = read_valuations(spark, table_path(source_dir, "valuations"))
    analysis = sales.prepare_sales(sales.clean_sales_with_date(valuations))
    listings = read_rent_listings(spark, table_path(source_dir, "rent_listings"))
    clean = rentals.clean_rentals(rentals.stage_rentals(listings))
    return plan.gross_yield_by_district(clean, analysis, sale_year)


GROSS_YIELD_BY_DISTRICT_SQL = (
    f"WITH {VALUATIONS_CTE}, {SCOPED_CTE}, {CLEAN_SALES_CTE}, {ANALYSIS_CTE}, {LISTINGS_CTE}, {STAGED_CTE}, "
    f"{DISTINCT_CTE}, {clean_rentals_cte('rclean')}, "
    "r AS (SELECT Location AS district, count(*) AS listings, avg(Rent / Area_in_sqft) AS rent_psf FROM rclean "
    "WHERE Area_in_sqft > 0 GROUP BY 1), "
    "s AS (SELECT area_name_en AS district, count(*) AS sales, avg(worth_per_sqft) AS worth_psf FROM analysis "
    "WHERE year = 2024 AND worth_per_sqft IS NOT NULL GROUP BY 1) "
    "SELECT district, listings, sales, rent_psf, worth_psf, 100.0 * rent_psf / NULLIF(worth_psf, 0) AS gross_yield_pct "
    "FROM r JOIN s USING (district)"
)


def listing_comparable_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each cleaned listing would sell for by comparable sales of 2024, and its gross rental yield."""
    valuations = read_valuations(spark, table_path(source_dir, "valuations"))
    analysis = sales.prepare_sales(sales.clean_sales_with_date(valuations))
    # Read twice: for the distinct sizes and for the report's rows.
    clean = cleaned_listings(spark, source_dir).transform(checkpointed)
    return plan.listing_comparable_sales(clean, analysis)


# Compares every listing with every sale of its district and kind.
LISTING_COMPARABLE_SALES_SQL = (
    f"WITH {VALUATIONS_CTE}, {SCOPED_CTE}, {CLEAN_SALES_CTE}, {ANALYSIS_CTE}, {LISTINGS_CTE}, {STAGED_CTE}, "
    f"{DISTINCT_CTE}, {clean_rentals_cte('rclean')}, homes AS (SELECT *, row_number() OVER () AS i FROM rclean), "
    "worths AS (SELECT i, count(*) AS comparables, median(actual_worth) AS worth FROM homes JOIN analysis ON year = 2024 "
    "AND area_name_en = Location AND property_sub_type_en = CASE WHEN Type = 'Apartment' THEN 'Flat' ELSE Type END "
    "AND abs(actual_area - Area_in_sqft) <= 100 GROUP BY i) "
    "SELECT Address, Location, Type, Area_in_sqft, Rent, coalesce(comparables, 0) AS comparables, worth AS estimated_worth, "
    "100.0 * Rent / NULLIF(worth, 0) AS gross_yield_pct FROM homes LEFT JOIN worths USING (i)"
)


def sale_prices_at_known_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned sale in eight currencies, at the exchange rates already published on its date."""
    valuations = read_valuations(spark, table_path(source_dir, "valuations"))
    return plan.sale_prices_at_known_rate(sales.clean_sales_with_date(valuations), read_fx_obs(spark, table_path(source_dir, "fx_obs")))


def _known_worth_sql(code: str, column: str) -> str:
    value = (
        f"(SELECT arg_max(value, {{o: obs_date, v: vintage_date}}) FROM fx_obs WHERE series_id = '{code}' "
        "AND vintage_date <= days.d AND value <> 0 AND NOT isnan(value))"
    )
    return f"{f'1.0 / {value}' if column in fx_plan.INVERTED else value} AS {column}"


SALE_PRICES_AT_KNOWN_RATE_SQL = (
    f"WITH {VALUATIONS_CTE}, {SCOPED_CTE}, {CLEAN_SALES_CTE}, days AS (SELECT DISTINCT d FROM clean), rates AS (SELECT d, "
    + ", ".join(_known_worth_sql(code, column) for code, column in fx_plan.SERIES)
    + " FROM days) SELECT procedure_id, instance_date, actual_worth, "
    + ", ".join(f"actual_worth * {column} AS worth_{column[-3:]}" for _, column in fx_plan.SERIES)
    + " FROM clean JOIN rates USING (d)"
)


def price_to_rent_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price-to-rent ratio of apartments and villas in each month of the rent index."""
    valuations = read_valuations(spark, table_path(source_dir, "valuations"))
    analysis = sales.analysis_with_month(sales.clean_sales_with_date(valuations))
    return plan.price_to_rent_by_month(analysis, fx_jobs.rent_index_load(spark, source_dir))


PRICE_TO_RENT_BY_MONTH_SQL = (
    f"WITH {VALUATIONS_CTE}, {SCOPED_CTE}, {CLEAN_SALES_CTE}, {ANALYSIS_CTE}, {RENT_INDEX_CTE}, "
    "m AS (SELECT CASE property_sub_type_en WHEN 'Flat' THEN 'apartments' WHEN 'Villa' THEN 'villas' END AS segment, month, "
    "count(*) AS sales, median(actual_worth) AS median_worth FROM analysis GROUP BY 1, 2) "
    "SELECT segment, month, coalesce(sales, 0) AS sales, median_worth, Average_Annual_Rent_AED / 3.67 AS annual_rent, "
    "median_worth / NULLIF(Average_Annual_Rent_AED / 3.67, 0) AS price_to_rent FROM ri LEFT JOIN m USING (segment, month)"
)
