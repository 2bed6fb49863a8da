"""The refresh of all dashboard tables: sales, rentals and exchange rates, published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandgrid.jobs import fx, rentals, sales
from sandgrid.session import checkpointed, new_run_dir, table_path
from sandgrid.plans import rentals as rental_plan
from sandgrid.plans import sales as sales_plan
from sandgrid.plans import sales_reports
from sandgrid.sources.sinks import publish_together, read_together
from sandgrid.sources.tables import read_valuations

# Published tables and the figure by which each is checked.
MAIN_FIGURES = {
    "clean_sales": "actual_worth",
    "incomplete_sales": "actual_worth",
    "avg_price_by_year_subtype": "average_sales_price",
    "avg_price_by_year_area": "average_sales_price",
    "clean_rentals": "Rent",
    "city_rent_summary": "num_listings",
    "lowest_rents": "Count",
    "average_rent": "average_rent_per_year",
    "fx_monthly": "USD_EUR",
}


def run_market_refresh(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Compute all dashboard tables from one delivery and publish them together at ``out_dir``.

    The cleaned sales and the staged listings are computed once and feed every table made from them.
    """
    valuations = read_valuations(spark, table_path(source_dir, "valuations"))
    dated = sales_plan.clean_sales_with_date(valuations).transform(checkpointed)
    analysis = sales_plan.prepare_sales(dated)
    staged = rentals.staged_listings(spark, source_dir).transform(checkpointed)
    tables = {
        "clean_sales": dated.drop(sales_plan.SALE_DATE_COLUMN),
        "incomplete_sales": sales_plan.incomplete_sales(sales_plan.with_parsed_dates(sales_plan.scope_sales(valuations))),
        "avg_price_by_year_subtype": sales_reports.avg_price_by_year_subtype(analysis),
        "avg_price_by_year_area": sales_reports.avg_price_by_year_area(analysis),
        "clean_rentals": rental_plan.clean_rentals(staged),
        "city_rent_summary": rental_plan.city_rent_summary(staged),
        "lowest_rents": rental_plan.lowest_rents(staged),
        "average_rent": rental_plan.average_rent(staged),
        "fx_monthly": fx.fx_monthly(spark, source_dir),
    }
    publish_together(tables, out_dir)


def published_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows and total of the main figure of each published table; null and NaN don't count."""
    totals = [
        table.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.sum(F.nanvl(F.col(MAIN_FIGURES[name]).cast("double"), F.lit(None).cast("double"))).alias("total"),
        )
        for name, table in read_together(spark, out_dir).items()
    ]
    return reduce(DataFrame.unionByName, totals)


def market_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all dashboard tables in one publish and report what was published."""
    out = new_run_dir(spark, "market_refresh")
    run_market_refresh(spark, source_dir, out)
    return published_totals(spark, out)


_TABLE_SQL = {
    "clean_sales": sales.CLEAN_SALES_SQL,
    "incomplete_sales": sales.INCOMPLETE_SALES_SQL,
    "avg_price_by_year_subtype": sales.AVG_PRICE_BY_YEAR_SUBTYPE_SQL,
    "avg_price_by_year_area": sales.AVG_PRICE_BY_YEAR_AREA_SQL,
    "clean_rentals": rentals.CLEAN_RENTALS_SQL,
    "city_rent_summary": rentals.CITY_RENT_SUMMARY_SQL,
    "lowest_rents": rentals.LOWEST_RENTS_SQL,
    "average_rent": rentals.AVERAGE_RENT_SQL,
    "fx_monthly": fx.FX_MONTHLY_SQL,
}

MARKET_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, sum(CAST({figure} AS DOUBLE)) "
    f"FILTER (WHERE NOT isnan(CAST({figure} AS DOUBLE))) AS total FROM ({_TABLE_SQL[name]}) AS {name}_rows"
    for name, figure in MAIN_FIGURES.items()
)
