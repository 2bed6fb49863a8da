"""Reports over rental listings: market statistics, maps, rankings and text reviews.

Most read the cleaned listings; the market-wide ones read every scraped row with text cleaned
before grouping. All are grouped aggregations with partial stages; rankings run on the
aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandgrid.functions.text import clean_text
from sandgrid.operators.approx import approx_quantiles, distinct_count_by_cleaned_key, heavy_hitters
from sandgrid.operators.components import connected_components
from sandgrid.operators.joins import broadcast_bounded, broadcast_if_small
from sandgrid.operators.numbering import exact_quantile
from sandgrid.operators.undominated import undominated
from sandgrid.schemas import LISTING_COLUMNS
from sandgrid.session import checkpointed

# Listing columns whose spellings the text review covers.
CATEGORY_COLUMNS = ("Type", "Furnishing", "Purpose", "Location", "City", "Frequency", "Rent_category")
# Map grid cells per degree (0.01-degree cells).
GRID_CELLS_PER_DEGREE = 100


def rent_category_profile(clean: DataFrame) -> DataFrame:
    """Listings and rent range per cleaned rent category (null included)."""
    return clean.groupBy("Rent_category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("Rent").alias("min_rent"),
        F.max("Rent").alias("max_rent"),
        F.avg("Rent").alias("avg_rent"),
    )


def rent_per_bed_by_location_beds(clean: DataFrame) -> DataFrame:
    """Mean rent and rent per bed per (district, bedrooms)."""
    return clean.groupBy("Location", "Beds").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("Rent").alias("avg_rent"),
        F.avg("Rent_per_bed").alias("avg_rent_per_bed"),
    )


def furnishing_rent_gap(clean: DataFrame) -> DataFrame:
    """Mean rent of furnished against unfurnished listings per type, and the premium."""
    furnished = F.col("Furnishing") == "Furnished"
    unfurnished = F.col("Furnishing") == "Unfurnished"
    agg = clean.groupBy("Type").agg(
        F.count_if(furnished).alias("furnished_count"),
        F.count_if(unfurnished).alias("unfurnished_count"),
        F.avg(F.when(furnished, F.col("Rent"))).alias("furnished_avg"),
        F.avg(F.when(unfurnished, F.col("Rent"))).alias("unfurnished_avg"),
    )
    premium = F.lit(100.0) * (F.try_divide(F.col("furnished_avg"), F.col("unfurnished_avg")) - 1)
    return agg.withColumn("premium_pct", premium)


def rent_cube(clean: DataFrame) -> DataFrame:
    """Listings and mean rent for all eight groupings of type, furnishing and bedrooms."""
    cubed = clean.cube("Type", "Furnishing", "Beds").agg(
        F.grouping_id().cast("int").alias("grouping_mask"),
        F.count(F.lit(1)).alias("listings"),
        F.avg("Rent").alias("avg_rent"),
    )
    return cubed.select("grouping_mask", "Type", "Furnishing", "Beds", "listings", "avg_rent")


def listings_per_grid_cell(clean: DataFrame, cells_per_degree: int = GRID_CELLS_PER_DEGREE) -> DataFrame:
    """Listings, mean rent and mean rent per sq ft per map grid cell."""
    lat = F.floor(F.col("Latitude") * F.lit(float(cells_per_degree))).cast("int")
    lon = F.floor(F.col("Longitude") * F.lit(float(cells_per_degree))).cast("int")
    return clean.groupBy(lat.alias("lat_cell"), lon.alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("Rent").alias("avg_rent"),
        F.avg("Rent_per_sqft").alias("avg_rent_psf"),
    )


def top_locations_by_listings(clean: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` districts by listing count (ties by name), with mean rent."""
    counted = clean.groupBy("Location").agg(F.count(F.lit(1)).alias("listings"), F.avg("Rent").alias("avg_rent"))
    best = counted.orderBy(F.col("listings").desc(), F.col("Location").asc()).limit(top)
    w = Window.orderBy(F.col("listings").desc(), F.col("Location").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "Location", "listings", "avg_rent")


def rent_per_sqft_rank_by_location(clean: DataFrame) -> DataFrame:
    """Districts by mean rent per sq ft, dense-ranked from the highest."""
    agg = (
        clean.where(F.col("Rent_per_sqft").isNotNull())
        .groupBy("Location")
        .agg(F.count(F.lit(1)).alias("listings"), F.avg("Rent_per_sqft").alias("avg_rent_psf"))
    )
    # One row per district: the ranking window sees districts, not listings.
    w = Window.orderBy(F.col("avg_rent_psf").desc())
    return agg.withColumn("psf_rank", F.dense_rank().over(w).cast("int"))


def approx_rent_quantiles_by_type_beds(clean: DataFrame) -> DataFrame:
    """Approximate rent quartiles per (type, bedrooms)."""
    return approx_quantiles(clean, ["Type", "Beds"], "Rent", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], "listings")


def rent_by_city_type(listings: DataFrame) -> DataFrame:
    """Rent statistics in AED per cleaned (city, type) over distinct positive-rent listings.

    Rows are first aggregated per raw (city, type) spelling; only those few spellings are
    cleaned, and their partial statistics are combined per cleaned pair.
    """
    distinct = listings.where(F.col("Rent") > 0).select(*LISTING_COLUMNS).dropDuplicates()
    by_raw = distinct.groupBy(F.col("City").alias("__city"), F.col("Type").alias("__type")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("Rent").alias("__sum"),
        F.min("Rent").alias("__min"),
        F.max("Rent").alias("__max"),
    )
    combined = by_raw.groupBy(clean_text("__city").alias("City"), clean_text("__type").alias("Type")).agg(
        F.sum("__n").alias("listings"),
        F.sum("__sum").alias("__sum"),
        F.min("__min").alias("min_rent_aed"),
        F.max("__max").alias("max_rent_aed"),
    )
    return combined.select(
        "City",
        "Type",
        "listings",
        (F.col("__sum") / F.col("listings")).alias("avg_rent_aed"),
        "min_rent_aed",
        "max_rent_aed",
    )


def daily_new_listings(listings: DataFrame) -> DataFrame:
    """Scraped rows and mean AED rent per capture day and cleaned city (cleaned per spelling)."""
    by_raw = listings.groupBy(F.to_date("scraped_at").alias("day"), F.col("City").alias("__city")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum("Rent").alias("__sum"), F.count("Rent").alias("__rents")
    )
    combined = by_raw.groupBy("day", clean_text("__city").alias("City")).agg(
        F.sum("__n").alias("listings"), F.sum("__sum").alias("__sum"), F.sum("__rents").alias("__rents")
    )
    return combined.select("day", "City", "listings", F.try_divide(F.col("__sum"), F.col("__rents")).alias("avg_rent_aed"))


def listing_text_variants(listings: DataFrame) -> DataFrame:
    """Each raw spelling of the category columns with its cleaned value and row count.

    The columns are unpivoted and counted in one aggregation; cleaning runs on distinct values.
    """
    long = listings.select(*CATEGORY_COLUMNS).unpivot([], list(CATEGORY_COLUMNS), "column_name", "raw_value")
    counted = (
        long.where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows_count"))
    )
    return counted.select("column_name", "raw_value", clean_text("raw_value").alias("clean_value"), "rows_count")


def approx_distinct_addresses_by_location(listings: DataFrame) -> DataFrame:
    """Rows and (approximately) distinct addresses per cleaned district; exact below 100.

    A sketch per raw district spelling is merged per cleaned district, so the text cleaning runs
    once per spelling.
    """
    return distinct_count_by_cleaned_key(listings, "Location", clean_text, "Address", "distinct_addresses", "rows_count")


def approx_top_addresses(listings: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most advertised addresses, found with a frequent-items sketch."""
    best = heavy_hitters(listings.select("Address"), "Address", top, "estimated_rows")
    w = Window.orderBy(F.col("estimated_rows").desc(), F.col("Address").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "Address", "estimated_rows")


def dense_listing_areas(clean: DataFrame, density: float = 2.0) -> DataFrame:
    """Connected areas of map grid cells that hold at least ``density`` times the average number of listings.

    Cells are connected through shared sides. One row per area: its first cell by latitude, then longitude,
    its number of cells and listings, and their mean rent. After the first grouping there is one row per
    cell of the map.
    """
    cells = checkpointed(listings_per_grid_cell(clean).select("lat_cell", "lon_cell", "listings", "avg_rent"))
    average = broadcast_bounded(cells.agg(F.avg("listings").alias("average")), "one row")
    cell = F.struct("lat_cell", "lon_cell")
    dense = cells.join(average).where(F.col("listings") >= density * F.col("average")).withColumn("node", cell)
    steps = ((0, 1), (1, 0), (0, -1), (-1, 0))
    beside = F.array(*[F.struct((F.col("lat_cell") + a).alias("lat_cell"), (F.col("lon_cell") + b).alias("lon_cell")) for a, b in steps])
    edges = dense.select("node", F.explode(beside).alias("other"))
    edges = edges.join(dense.select(F.col("node").alias("other")), "other")
    areas = dense.join(connected_components(dense.select("node"), edges), "node").groupBy("component").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("listings").alias("listings"),
        (F.sum(F.col("avg_rent") * F.col("listings")) / F.sum("listings")).alias("avg_rent"),
    )
    return areas.select("component.*", "cells", "listings", "avg_rent")


def district_rent_estimates(clean: DataFrame) -> DataFrame:
    """Mean rent per type, bedrooms and district, drawn towards the mean of all districts where listings are few.

    A district's own mean counts in proportion to ``n * between / (n * between + within)``: its number of
    listings and the variances between and within districts, both estimated from the districts' counts,
    means and variances.
    """
    districts = clean.where(F.col("Beds").isNotNull()).groupBy("Type", "Beds", "Location").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("Rent").alias("district_mean"), F.var_pop("Rent").alias("__variance")
    )
    # One row per district from here on.
    kind = Window.partitionBy("Type", "Beds")
    n, own, mean = F.col("listings"), F.col("district_mean"), F.col("city_mean")
    total, size = F.col("__total"), F.col("__districts")
    known = districts.withColumns({"__total": F.sum("listings").over(kind), "__districts": F.count(F.lit(1)).over(kind)})
    known = known.withColumn("city_mean", F.sum(n * own).over(kind) / total)
    known = known.withColumns(
        {
            "__within": F.try_divide(F.sum(n * F.col("__variance")).over(kind), total - size),
            "__apart": F.sum(n * (own - mean) * (own - mean)).over(kind),
            "__spread": total - F.sum(n * n).over(kind) / total,
        }
    )
    within = F.col("__within")
    between = F.greatest(F.try_divide(F.col("__apart") - (size - 1) * within, F.col("__spread")), F.lit(0.0))
    between = F.when((within.isNotNull()) & (F.col("__spread") != 0), between)
    share = F.try_divide(n * between, n * between + within)
    return known.select(
        "Type", "Beds", "Location", "listings", "district_mean", "city_mean",
        F.coalesce(mean + (own - mean) * share, mean).alias("estimated_rent"),
    )


def undominated_homes(clean: DataFrame) -> DataFrame:
    """Homes that no other one beats on rent, floor area and bedrooms together; equal homes all stay."""
    best = undominated(clean, "Rent", "Area_in_sqft", "Beds")
    return clean.join(broadcast_if_small(best), ["Rent", "Area_in_sqft", "Beds"], "left_semi").select(
        "Address", "Location", "Type", "Beds", "Area_in_sqft", "Rent"
    )


def with_similar_homes(clean: DataFrame) -> DataFrame:
    """Listings with bedrooms, each with the number and median rent of those of its district, type and bedrooms."""
    keys = ["Location", "Type", "Beds"]
    peers = exact_quantile(clean.where(F.col("Beds").isNotNull()), keys, "Rent", 0.5, "median_rent", "similar_homes")
    peers = broadcast_if_small(peers.select(*[F.col(k).alias(f"__{k}") for k in keys], "similar_homes", "median_rent"))
    return clean.join(peers, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]).drop(*[f"__{k}" for k in keys])
