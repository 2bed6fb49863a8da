"""Cross-dataset views: prices in other currencies, comparable sales and rental yields.

The FX table has one row per month, so it is bounded by the calendar; sales are first reduced to
one row per (year, month) before they meet it, so the join touches months, never sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandgrid.functions.numeric import CLEANING_AED_PER_USD, convert_currency, safe_divide
from sandgrid.operators.joins import broadcast_bounded
from sandgrid.operators.numbering import exact_quantile
from sandgrid.operators.range_medians import medians_within
from sandgrid.plans.fx import CURRENCIES, SERIES, rates_known_on
from sandgrid.plans.sales import SALE_DATE_COLUMN

# Currencies the rent index is stated in (USD first, then the table's others except AED).
INDEX_CURRENCIES = ("USD",) + tuple(c for c in CURRENCIES if c != "AED")
# Currencies sale prices are stated in.
SALE_CURRENCIES = ("USD",) + CURRENCIES
# Largest difference in floor area, in square feet, between a home and a comparable sale.
COMPARABLE_MARGIN = 100.0


def _rate(currency: str):
    return F.lit(1.0) if currency == "USD" else F.col(f"USD_{currency}")


def rent_index_in_currencies(loaded_index: DataFrame, fx_wide: DataFrame) -> DataFrame:
    """Monthly and annual index rents in USD and eight other currencies."""
    fx = broadcast_bounded(fx_wide.drop("Date", "Year", "Month"), "one row per month of the FX range")
    joined = loaded_index.join(fx, loaded_index["month"] == fx["fx_month"], "inner")
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("currency"),
                    (F.col("Average_Monthly_Rent_AED") / F.col("USD_AED") * _rate(c)).alias("monthly_rent"),
                )
                for c in INDEX_CURRENCIES
            ]
        )
    )
    out = joined.select("segment", "month", stacked.alias("r"))
    return out.select(
        "segment",
        "month",
        F.col("r.currency").alias("currency"),
        F.col("r.monthly_rent").alias("monthly_rent"),
        (F.col("r.monthly_rent") * 12).alias("annual_rent"),
    )


def sale_prices_in_currency(analysis_month: DataFrame, fx_wide: DataFrame) -> DataFrame:
    """Mean yearly sale worth in each currency, each sale converted at its own month's rate.

    Sales are summed per (year, month) first; the mean over sales of ``worth * rate`` equals the
    rate-weighted sum of the monthly totals over the count of sales whose month has a rate.
    """
    monthly = analysis_month.groupBy("year", "month").agg(
        F.sum("actual_worth").alias("__worth"), F.count(F.lit(1)).alias("__n")
    )
    fx = broadcast_bounded(
        fx_wide.select("fx_month", *[f"USD_{c}" for c in CURRENCIES]), "one row per month of the FX range"
    )
    joined = monthly.join(fx, monthly["month"] == fx["fx_month"], "inner")
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("currency"), _rate(c).alias("rate"))
                for c in SALE_CURRENCIES
            ]
        )
    )
    long = joined.select("year", "__worth", "__n", stacked.alias("r")).where(F.col("r.rate").isNotNull())
    agg = long.groupBy("year", F.col("r.currency").alias("currency")).agg(
        F.sum("__n").alias("sales_count"), F.sum(F.col("__worth") * F.col("r.rate")).alias("__total")
    )
    return agg.select("year", "currency", "sales_count", (F.col("__total") / F.col("sales_count")).alias("avg_worth"))


def gross_yield_by_district(clean_rentals: DataFrame, analysis: DataFrame, sale_year: int = 2024) -> DataFrame:
    """Gross yield per district: mean rent per sq ft over mean sale worth per sq ft."""
    rent = (
        clean_rentals.where(F.col("Area_in_sqft") > 0)
        .groupBy(F.col("Location").alias("district"))
        .agg(F.count(F.lit(1)).alias("listings"), F.avg(F.col("Rent") / F.col("Area_in_sqft")).alias("rent_psf"))
    )
    sale = (
        analysis.where((F.col("year") == sale_year) & F.col("worth_per_sqft").isNotNull())
        .groupBy(F.col("area_name_en").alias("district"))
        .agg(F.count(F.lit(1)).alias("sales"), F.avg("worth_per_sqft").alias("worth_psf"))
    )
    joined = rent.join(sale, "district", "inner")
    return joined.select(
        "district",
        "listings",
        "sales",
        "rent_psf",
        "worth_psf",
        (F.lit(100.0) * safe_divide("rent_psf", "worth_psf")).alias("gross_yield_pct"),
    )


def listing_comparable_sales(
    clean_rentals: DataFrame, analysis: DataFrame, sale_year: int = 2024, margin: float = COMPARABLE_MARGIN
) -> DataFrame:
    """Each cleaned listing with the number and median worth of comparable sales and its gross yield.

    Comparable are sales of ``sale_year`` in the same district, of the same kind and with a floor area at
    most ``margin`` square feet off. Listings without comparables stay, with 0 and nulls.
    """
    kind = F.when(F.col("Type") == "Apartment", F.lit("Flat")).otherwise(F.col("Type"))
    homes = clean_rentals.withColumn("__kind", kind)
    sales = analysis.where(F.col("year") == sale_year).select(
        F.col("area_name_en").alias("Location"),
        F.col("property_sub_type_en").alias("__kind"),
        F.col("actual_area").alias("Area_in_sqft"),
        "actual_worth",
    )
    keys = ["Location", "__kind"]
    worths = medians_within(homes, sales, keys, "Area_in_sqft", "actual_worth", margin, "comparables", "estimated_worth")
    return homes.join(worths, [*keys, "Area_in_sqft"], "left").select(
        "Address",
        "Location",
        "Type",
        "Area_in_sqft",
        "Rent",
        F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"),
        "estimated_worth",
        (F.lit(100.0) * safe_divide("Rent", "estimated_worth")).alias("gross_yield_pct"),
    )


def sale_prices_at_known_rate(clean_with_date: DataFrame, obs: DataFrame) -> DataFrame:
    """Each cleaned sale's worth in eight currencies at the rates already published on its date.

    A revision published later never changes the figures of an earlier sale. Without a published rate the
    worth is null.
    """
    rates = rates_known_on(clean_with_date.select(F.col(SALE_DATE_COLUMN).alias("day")), obs)
    rates = broadcast_bounded(rates, "one row per calendar day with sales")
    worths = [(F.col("actual_worth") * F.col(column)).alias(f"worth_{column[-3:]}") for _, column in SERIES]
    joined = clean_with_date.join(rates, clean_with_date[SALE_DATE_COLUMN] == rates["day"], "left")
    return joined.select("procedure_id", "instance_date", "actual_worth", *worths)


def price_to_rent_by_month(analysis_month: DataFrame, loaded_index: DataFrame, rate: float = CLEANING_AED_PER_USD) -> DataFrame:
    """Median sale worth over the yearly index rent, per segment and month of the rent index."""
    segment = F.when(F.col("property_sub_type_en") == "Flat", "apartments").when(F.col("property_sub_type_en") == "Villa", "villas")
    homes = analysis_month.withColumn("segment", segment).where(F.col("segment").isNotNull())
    worths = exact_quantile(homes, ["segment", "month"], "actual_worth", 0.5, "median_worth", "sales")
    annual = convert_currency("Average_Annual_Rent_AED", rate)
    return loaded_index.join(broadcast_bounded(worths, "one row per segment and calendar month"), ["segment", "month"], "left").select(
        "segment",
        "month",
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
        "median_worth",
        annual.alias("annual_rent"),
        safe_divide("median_worth", annual).alias("price_to_rent"),
    )
