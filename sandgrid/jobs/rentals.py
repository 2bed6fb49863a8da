"""Rental jobs: each takes a Spark session and a folder of landed tables and returns its result.

The staging and cleaning runs write their tables under the session's shared checkpoint folder
and return what they wrote; the reports build one plan from the listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sandgrid import schemas
from sandgrid.functions.text import clean_text_sql
from sandgrid.jobs.sqlparts import (
    CITY_LIST,
    FLOOR,
    LISTINGS_CTE,
    RATE,
    RENTALS_WITH,
    STAGED_COLUMN_LIST,
    STAGED_CTE,
    DISTINCT_CTE,
    SALES_WITH,
)
from sandgrid.operators.profile import null_counts
from sandgrid.plans import audits, listing_supply, portal_ads
from sandgrid.plans import rental_reports as reports
from sandgrid.plans import rentals as plan
from sandgrid.session import checkpointed, materialise, new_run_dir, table_path
from sandgrid.sources import sinks
from sandgrid.sources.catalog import replace_view, run_sql
from sandgrid.sources.csv_ingest import landed_table
from sandgrid.sources.tables import read_portal_ads, read_rent_listings, read_rent_listings_raw, read_valuations

STAGED_WITH = f"WITH {LISTINGS_CTE}, {STAGED_CTE}"
CLEAN_RENTAL_COLUMNS = ", ".join(f.name for f in schemas.CLEAN_RENTALS.fields)


def scraped_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All scraped listings of ``source_dir`` with NaN read as null."""
    return read_rent_listings(spark, table_path(source_dir, "rent_listings"))


def staged_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged listings of ``source_dir`` as a lazy plan (nothing written)."""
    return plan.stage_rentals(scraped_listings(spark, source_dir))


def cleaned_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned listings of ``source_dir`` as a lazy plan (nothing written)."""
    return plan.clean_rentals(staged_listings(spark, source_dir))


def run_rental_staging(spark: SparkSession, listings_path: str, out_dir: str, multi_line: bool = True) -> str:
    """Stage the listings (Parquet or a headed ``.csv`` export) and replace ``out_dir/rental_data`` as a whole.

    Many tasks read the export; one without line breaks inside fields is read faster with ``multi_line=False``.
    """
    listings_path = landed_table(spark, listings_path, schemas.RENT_LISTINGS, out_dir, multi_line)
    path = f"{out_dir}/rental_data"
    sinks.replace_table(plan.stage_rentals(read_rent_listings(spark, listings_path)), path)
    return path


def run_rental_reports(spark: SparkSession, staged_path: str, out_dir: str) -> dict[str, str]:
    """City summary, lowest rents and average rent, all read from one staged table."""
    staged = sinks.read_table(spark, staged_path, schemas.STAGED_RENTALS)
    outputs = {
        "city_rent_summary": plan.city_rent_summary(staged),
        "lowest_rents": plan.lowest_rents(staged),
        "average_rent": plan.average_rent(staged),
    }
    paths = {}
    for name, df in outputs.items():
        paths[name] = f"{out_dir}/{name}"
        sinks.replace_table(df, paths[name])
    return paths


def run_rental_cleaning(spark: SparkSession, listings_path: str, out_dir: str, multi_line: bool = True) -> dict[str, str]:
    """The rental-cleaning run: staged table, null profile, cleaned table.

    The de-duplicated rows are checkpointed once; the null profile and the cleaned table both
    read them, as the profile is taken between de-duplication and the coordinate check.
    """
    staged_path = run_rental_staging(spark, listings_path, out_dir, multi_line)
    staged = sinks.read_table(spark, staged_path, schemas.STAGED_RENTALS)
    distinct = plan.floor_and_dedupe(staged).transform(checkpointed)
    paths = {
        "rental_data": staged_path,
        "rental_null_profile": f"{out_dir}/rental_null_profile",
        "clean_rentals": f"{out_dir}/clean_rentals",
    }
    sinks.replace_table(null_counts(distinct, plan.STAGED_COLUMNS), paths["rental_null_profile"])
    sinks.replace_table(plan.finish_rentals(distinct), paths["clean_rentals"])
    return paths


def run_rental_pipeline(spark: SparkSession, listings_path: str, out_dir: str, multi_line: bool = True) -> dict[str, str]:
    """The whole rental flow: staging, the staged-table reports, cleaning and the quarantine."""
    listings_path = landed_table(spark, listings_path, schemas.RENT_LISTINGS, out_dir, multi_line)
    paths = run_rental_cleaning(spark, listings_path, out_dir)
    paths.update(run_rental_reports(spark, paths["rental_data"], out_dir))
    paths["rental_rejects"] = run_rental_quarantine(spark, listings_path, out_dir)
    return paths


def stage_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged Dubai listings in USD, as written by the staging run."""
    out = new_run_dir(spark, "stage_rentals")
    path = run_rental_staging(spark, table_path(source_dir, "rent_listings"), out)
    return sinks.read_table(spark, path, schemas.STAGED_RENTALS)


STAGE_RENTALS_SQL = f"{STAGED_WITH} SELECT * FROM staged"


def clean_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned distinct mid-range listings, as written by the cleaning run."""
    out = new_run_dir(spark, "clean_rentals")
    paths = run_rental_cleaning(spark, table_path(source_dir, "rent_listings"), out)
    return sinks.read_table(spark, paths["clean_rentals"], schemas.CLEAN_RENTALS)


CLEAN_RENTALS_SQL = f"{RENTALS_WITH} SELECT {CLEAN_RENTAL_COLUMNS} FROM clean"


def city_rent_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings and rent statistics per city over the staged listings, as the staging report gives them."""
    return plan.city_rent_summary(staged_listings(spark, source_dir))


CITY_RENT_SUMMARY_SQL = (
    f"{STAGED_WITH} SELECT City, count(*) AS num_listings, round(avg(Rent), 0) AS avg_rent, "
    "round(avg(Rent_per_sqft), 2) AS avg_rent_psf, min(Rent) AS min_rent, max(Rent) AS max_rent "
    "FROM staged GROUP BY City"
)


def lowest_rents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The thirty lowest distinct staged rents with a sample listing and a count, to spot suspicious rents."""
    return plan.lowest_rents(staged_listings(spark, source_dir))


_ROW_ORDER = ", ".join(
    f"{f.name}{' COLLATE C' if isinstance(f.dataType, T.StringType) else ''} ASC NULLS FIRST"
    for f in schemas.STAGED_RENTALS.fields
)

LOWEST_RENTS_SQL = (
    f"{STAGED_WITH}, g AS (SELECT *, row_number() OVER (PARTITION BY Rent ORDER BY {_ROW_ORDER}) AS rn, "
    "count(*) OVER (PARTITION BY Rent) AS Count FROM staged) "
    f"SELECT {STAGED_COLUMN_LIST}, Count FROM g WHERE rn = 1 ORDER BY Rent ASC NULLS FIRST LIMIT 30"
)


def rent_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged listings per distinct rent, the full frequency table behind the lowest-rent check."""
    return plan.rent_value_counts(staged_listings(spark, source_dir))


RENT_VALUE_COUNTS_SQL = f"{STAGED_WITH} SELECT Rent, count(*) AS Count FROM staged GROUP BY Rent"


def rents_from_floor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged listings from the 25,000 USD floor up, numbered in ascending rent."""
    return plan.rents_from_floor(staged_listings(spark, source_dir))


def average_rent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean yearly USD rent over all staged listings, before the rent floor."""
    return plan.average_rent(staged_listings(spark, source_dir))


AVERAGE_RENT_SQL = f"{STAGED_WITH} SELECT avg(Rent) AS average_rent_per_year FROM staged"


HOMES_IN_BUDGET_TEXT = """
SELECT Beds, Furnishing, count(*) AS homes, min(Rent) AS cheapest, max(Area_in_sqft) AS largest_sqft
FROM homes WHERE Rent > 0 AND Rent <= {budget} GROUP BY Beds, Furnishing
"""


def homes_in_budget(spark: SparkSession, source_dir: str, budget: float = 30_000.0) -> DataFrame:
    """Staged homes that cost at most ``budget`` USD a year, per bedrooms and furnishing, by SQL on a named table."""
    replace_view(staged_listings(spark, source_dir), "homes")
    return run_sql(spark, HOMES_IN_BUDGET_TEXT.format(budget=":budget"), {"budget": budget})


HOMES_IN_BUDGET_SQL = f"{STAGED_WITH}, homes AS (SELECT * FROM staged WHERE NOT isnan(Rent)) " + HOMES_IN_BUDGET_TEXT.format(budget=30000)


def rental_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count per staged column after the rent floor and de-duplication."""
    return plan.rental_null_profile(staged_listings(spark, source_dir))


RENTAL_NULL_PROFILE_SQL = f"WITH {LISTINGS_CTE}, {STAGED_CTE}, {DISTINCT_CTE} " + " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS null_count FROM dist"
    for f in schemas.STAGED_RENTALS.fields
)


def rentals_row_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned listings numbered 1 to n by rent, then by every other column."""
    return plan.numbered_clean_rentals(cleaned_listings(spark, source_dir))


_CLEAN_ORDER = ", ".join(
    ["Rent ASC NULLS FIRST"]
    + [
        f"{f.name}{' COLLATE C' if isinstance(f.dataType, T.StringType) else ''} ASC NULLS FIRST"
        for f in schemas.CLEAN_RENTALS.fields
        if f.name != "Rent"
    ]
)

RENTALS_ROW_LABELS_SQL = (
    f"{RENTALS_WITH} SELECT row_number() OVER (ORDER BY {_CLEAN_ORDER}) AS row_id, {CLEAN_RENTAL_COLUMNS} FROM clean"
)


def suspicious_rents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged listings with a missing, zero or below-floor rent, with the reason."""
    return plan.suspicious_rents(staged_listings(spark, source_dir))


SUSPICIOUS_RENTS_SQL = (
    f"{STAGED_WITH}, r AS (SELECT CASE WHEN Rent IS NULL THEN 'missing' WHEN Rent = 0 THEN 'zero' "
    f"WHEN Rent < {FLOOR} THEN 'below_floor' END AS reason, * FROM staged) SELECT * FROM r WHERE reason IS NOT NULL"
)


def run_rental_quarantine(spark: SparkSession, listings_path: str, out_dir: str) -> str:
    """Write every listing the rental cleaning drops, with its reason, next to the cleaned rentals."""
    path = f"{out_dir}/rental_rejects"
    sinks.replace_table(plan.rental_rejects(read_rent_listings(spark, listings_path)), path)
    return path


def rental_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing the rental cleaning drops, raw, with the first rule it fails, as written by the quarantine run."""
    out = new_run_dir(spark, "rental_rejects")
    path = run_rental_quarantine(spark, table_path(source_dir, "rent_listings"), out)
    schema = T.StructType([T.StructField("reason", T.StringType())] + schemas.STAGED_RENTALS.fields)
    return sinks.read_table(spark, path, schema)


_RAW15 = STAGED_COLUMN_LIST

RENTAL_REJECTS_SQL = (
    f"WITH {LISTINGS_CTE}, r AS (SELECT CASE WHEN City IS NOT NULL AND City NOT IN ({CITY_LIST}) THEN 'city' "
    f"WHEN Rent IS NULL OR Rent / {RATE} < {FLOOR} THEN 'rent' END AS reason, {_RAW15} FROM l), "
    f"n AS (SELECT *, row_number() OVER (PARTITION BY {_RAW15}) AS rn FROM r WHERE reason IS NULL) "
    f"SELECT reason, {_RAW15} FROM r WHERE reason IS NOT NULL "
    f"UNION ALL SELECT 'duplicate', {_RAW15} FROM n WHERE rn > 1 "
    f"UNION ALL SELECT 'coordinates', {_RAW15} FROM n WHERE rn = 1 AND (Latitude IS NULL OR Longitude IS NULL)"
)


def rent_by_city_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """AED rent statistics per cleaned city and type across all emirates over distinct positive-rent listings."""
    return reports.rent_by_city_type(scraped_listings(spark, source_dir))


RENT_BY_CITY_TYPE_SQL = (
    f"WITH {LISTINGS_CTE}, d AS (SELECT DISTINCT {_RAW15} FROM l WHERE Rent > 0) "
    f"SELECT {clean_text_sql('City')} AS City, {clean_text_sql('Type')} AS Type, count(*) AS listings, "
    "avg(Rent) AS avg_rent_aed, min(Rent) AS min_rent_aed, max(Rent) AS max_rent_aed FROM d GROUP BY 1, 2"
)


def daily_new_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scraped advertisements and mean AED rent per capture day and cleaned city."""
    return reports.daily_new_listings(scraped_listings(spark, source_dir))


DAILY_NEW_LISTINGS_SQL = (
    f"WITH {LISTINGS_CTE} SELECT CAST(scraped_at AS DATE) AS day, {clean_text_sql('City')} AS City, "
    "count(*) AS listings, avg(Rent) AS avg_rent_aed FROM l GROUP BY 1, 2"
)


def listing_text_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw spelling of the listing category columns with its cleaned value and count."""
    return reports.listing_text_variants(scraped_listings(spark, source_dir))


_CATS = ", ".join(reports.CATEGORY_COLUMNS)

LISTING_TEXT_VARIANTS_SQL = (
    f"SELECT column_name, raw_value, {clean_text_sql('raw_value')} AS clean_value, count(*) AS rows_count "
    f"FROM (UNPIVOT (SELECT {_CATS} FROM rent_listings) ON {_CATS} INTO NAME column_name VALUE raw_value) "
    "GROUP BY 1, 2"
)


def rent_category_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings and rent range per cleaned rent category."""
    return reports.rent_category_profile(cleaned_listings(spark, source_dir))


RENT_CATEGORY_PROFILE_SQL = (
    f"{RENTALS_WITH} SELECT Rent_category, count(*) AS listings, min(Rent) AS min_rent, max(Rent) AS max_rent, "
    "avg(Rent) AS avg_rent FROM clean GROUP BY 1"
)


def rent_per_bed_by_location_beds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rent and rent per bed per cleaned district and bedroom count."""
    return reports.rent_per_bed_by_location_beds(cleaned_listings(spark, source_dir))


RENT_PER_BED_BY_LOCATION_BEDS_SQL = (
    f"{RENTALS_WITH} SELECT Location, Beds, count(*) AS listings, avg(Rent) AS avg_rent, "
    "avg(Rent_per_bed) AS avg_rent_per_bed FROM clean GROUP BY 1, 2"
)


def furnishing_rent_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rent of furnished against unfurnished listings per type, and the premium."""
    return reports.furnishing_rent_gap(cleaned_listings(spark, source_dir))


FURNISHING_RENT_GAP_SQL = (
    f"{RENTALS_WITH}, a AS (SELECT Type, count(*) FILTER (WHERE Furnishing = 'Furnished') AS furnished_count, "
    "count(*) FILTER (WHERE Furnishing = 'Unfurnished') AS unfurnished_count, "
    "avg(Rent) FILTER (WHERE Furnishing = 'Furnished') AS furnished_avg, "
    "avg(Rent) FILTER (WHERE Furnishing = 'Unfurnished') AS unfurnished_avg FROM clean GROUP BY Type) "
    "SELECT *, 100.0 * (furnished_avg / unfurnished_avg - 1) AS premium_pct FROM a"
)


def rent_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings and mean rent for every grouping of type, furnishing and bedrooms."""
    return reports.rent_cube(cleaned_listings(spark, source_dir))


RENT_CUBE_SQL = (
    f"{RENTALS_WITH} SELECT CAST(grouping(Type, Furnishing, Beds) AS INTEGER) AS grouping_mask, Type, Furnishing, "
    "Beds, count(*) AS listings, avg(Rent) AS avg_rent FROM clean GROUP BY CUBE (Type, Furnishing, Beds)"
)


def listings_per_grid_cell(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings, mean rent and mean rent per square foot per 0.01-degree map cell."""
    return reports.listings_per_grid_cell(cleaned_listings(spark, source_dir))


LISTINGS_PER_GRID_CELL_SQL = (
    f"{RENTALS_WITH} SELECT CAST(floor(Latitude * 100.0) AS INTEGER) AS lat_cell, "
    "CAST(floor(Longitude * 100.0) AS INTEGER) AS lon_cell, count(*) AS listings, avg(Rent) AS avg_rent, "
    "avg(Rent_per_sqft) AS avg_rent_psf FROM clean GROUP BY 1, 2"
)


def top_locations_by_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty districts with the most cleaned listings, with their mean rent."""
    return reports.top_locations_by_listings(cleaned_listings(spark, source_dir))


TOP_LOCATIONS_BY_LISTINGS_SQL = (
    f"{RENTALS_WITH}, c AS (SELECT Location, count(*) AS listings, avg(Rent) AS avg_rent FROM clean GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY listings DESC, Location COLLATE C ASC) AS INTEGER) AS rank, "
    "Location, listings, avg_rent FROM c ORDER BY listings DESC, Location COLLATE C ASC LIMIT 20"
)


def rent_per_sqft_rank_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Districts dense-ranked by mean rent per square foot."""
    return reports.rent_per_sqft_rank_by_location(cleaned_listings(spark, source_dir))


RENT_PER_SQFT_RANK_BY_LOCATION_SQL = (
    f"{RENTALS_WITH}, a AS (SELECT Location, count(*) AS listings, avg(Rent_per_sqft) AS avg_rent_psf "
    "FROM clean WHERE Rent_per_sqft IS NOT NULL GROUP BY 1) "
    "SELECT *, CAST(dense_rank() OVER (ORDER BY avg_rent_psf DESC) AS INTEGER) AS psf_rank FROM a"
)


def approx_rent_quantiles_by_type_beds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate rent quartiles per cleaned type and bedroom count."""
    return reports.approx_rent_quantiles_by_type_beds(cleaned_listings(spark, source_dir))


def approx_distinct_addresses_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and (approximately) distinct advertised addresses per cleaned district."""
    return reports.approx_distinct_addresses_by_location(scraped_listings(spark, source_dir))


def approx_top_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most advertised addresses, found with a frequent-items sketch and counted exactly."""
    return reports.approx_top_addresses(scraped_listings(spark, source_dir))


def cleaning_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts at every stage of the sales and rental cleaning, as a run audit."""
    valuations = read_valuations(spark, table_path(source_dir, "valuations"))
    return audits.cleaning_stage_counts(valuations, scraped_listings(spark, source_dir))


CLEANING_STAGE_COUNTS_SQL = (
    f"{SALES_WITH}, {LISTINGS_CTE}, {STAGED_CTE}, {DISTINCT_CTE} "
    "SELECT 'sales' AS job, 'input' AS stage, (SELECT count(*) FROM v) AS rows_count "
    "UNION ALL SELECT 'sales', 'no_land', (SELECT count(*) FROM v WHERE property_type_en IS DISTINCT FROM 'Land') "
    "UNION ALL SELECT 'sales', 'in_scope', (SELECT count(*) FROM scoped) "
    "UNION ALL SELECT 'sales', 'incomplete', (SELECT count(*) FROM scoped WHERE row_status_code IN ('COMMITTED', 'ENTERED')) "
    "UNION ALL SELECT 'sales', 'clean', (SELECT count(*) FROM clean) "
    "UNION ALL SELECT 'rentals', 'input', (SELECT count(*) FROM l) "
    "UNION ALL SELECT 'rentals', 'staged', (SELECT count(*) FROM staged) "
    f"UNION ALL SELECT 'rentals', 'rent_floor', (SELECT count(*) FROM staged WHERE Rent >= {FLOOR}) "
    "UNION ALL SELECT 'rentals', 'distinct', (SELECT count(*) FROM dist) "
    "UNION ALL SELECT 'rentals', 'clean', (SELECT count(*) FROM dist WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL)"
)


def match_portal_ads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each partner-portal advertisement with the scraped listings of the same home and the best of them."""
    ads = read_portal_ads(spark, table_path(source_dir, "portal_ads"))
    return portal_ads.match_portal_ads(ads, scraped_listings(spark, source_dir))


def _home_sql(table: str) -> str:
    def letters_and_digits(column: str) -> str:
        return f"regexp_replace(lower({column}), '[^\\p{{L}}\\p{{Nd}}]', '', 'g')"

    return (
        f"SELECT *, {letters_and_digits('Location')} AS district, {letters_and_digits('Type')} AS kind, "
        f"regexp_extract_all({letters_and_digits('Address')}, '\\p{{Nd}}+') AS numbers, "
        f"regexp_replace({letters_and_digits('Address')}, '\\p{{Nd}}', '', 'g') AS letters FROM {table}"
    )


# Compares every advertisement with every listing of the same district, type, rooms and numbers.
MATCH_PORTAL_ADS_SQL = (
    f"WITH ads AS ({_home_sql('portal_ads')}), homes AS ({_home_sql('rent_listings')}), "
    "pairs AS (SELECT ads.ad_id, levenshtein(ads.letters, homes.letters) AS edits, abs(ads.Rent - homes.Rent) AS difference, "
    "homes.Address AS listing_address, homes.Rent AS listing_rent FROM ads JOIN homes ON ads.district = homes.district "
    "AND ads.kind = homes.kind AND ads.numbers = homes.numbers AND ads.Beds IS NOT DISTINCT FROM homes.Beds "
    "AND ads.Baths IS NOT DISTINCT FROM homes.Baths WHERE NOT isnan(ads.Rent) AND NOT isnan(homes.Rent) "
    "AND 20 * abs(ads.Rent - homes.Rent) <= greatest(ads.Rent, homes.Rent)), "
    "best AS (SELECT ad_id, count(*) AS listings, first({edits: edits, address: listing_address, rent: listing_rent} "
    "ORDER BY edits, difference, listing_address COLLATE C, listing_rent) AS b FROM pairs WHERE edits <= 2 GROUP BY 1) "
    "SELECT portal_ads.ad_id, portal, coalesce(listings, 0) AS listings, CAST(b.edits AS INTEGER) AS edits, "
    "b.address AS listing_address, b.rent AS listing_rent FROM portal_ads LEFT JOIN best ON best.ad_id = portal_ads.ad_id"
)


def live_listings_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of advertisements online on each day in each district."""
    return listing_supply.live_listings_per_day(read_rent_listings_raw(spark, table_path(source_dir, "rent_listings")))


ONLINE_CTE = (
    f"seen AS (SELECT {clean_text_sql('Location')} AS Location, least(min(CASE WHEN regexp_full_match(Posted_date, "
    "'\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(Posted_date, '%Y-%m-%d') AS DATE) END), CAST(min(scraped_at) AS DATE)) "
    "AS first_day, CAST(max(scraped_at) AS DATE) AS last_day, max(scraped_at) AS last_seen "
    f"FROM rent_listings GROUP BY {STAGED_COLUMN_LIST})"
)

# Writes out every day of every advertisement.
LIVE_LISTINGS_PER_DAY_SQL = (
    f"WITH {ONLINE_CTE}, days AS (SELECT Location, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day "
    "FROM seen) SELECT day, Location, count(*) AS live_listings FROM days GROUP BY 1, 2"
)


def days_on_market_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median days until an advertisement disappears in each district, with those still online counted fairly."""
    return listing_supply.days_on_market_by_district(read_rent_listings_raw(spark, table_path(source_dir, "rent_listings")))


DAYS_ON_MARKET_BY_DISTRICT_SQL = (
    f"WITH {ONLINE_CTE}, t AS (SELECT Location, last_day - first_day AS days, last_seen < (SELECT max(scraped_at) "
    "FROM rent_listings) - INTERVAL 30 DAY AS ended FROM seen), e AS (SELECT DISTINCT Location, days FROM t WHERE ended), "
    "f AS (SELECT e.Location, e.days, count(*) FILTER (WHERE ended AND t.days = e.days) / count(*) AS share FROM e JOIN t "
    "ON t.Location = e.Location AND t.days >= e.days GROUP BY 1, 2), s AS (SELECT a.Location, a.days FROM f a JOIN f b "
    "ON b.Location = a.Location AND b.days <= a.days GROUP BY 1, 2 HAVING product(1 - b.share) <= 0.5 + 1e-9), "
    "m AS (SELECT Location, min(days) AS median_days FROM s GROUP BY 1) "
    "SELECT Location, count(*) AS listings, count(*) FILTER (WHERE ended) AS ended, CAST(any_value(median_days) AS INTEGER) "
    "AS median_days FROM t LEFT JOIN m USING (Location) GROUP BY 1"
)


def dense_listing_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected parts of the map where cleaned listings are concentrated."""
    return reports.dense_listing_areas(cleaned_listings(spark, source_dir))


DENSE_LISTING_AREAS_SQL = (
    f"{RENTALS_WITH.replace('WITH ', 'WITH RECURSIVE ', 1)}, cells AS (SELECT CAST(floor(Latitude * 100.0) AS INTEGER) AS a, "
    "CAST(floor(Longitude * 100.0) AS INTEGER) AS o, count(*) AS n, sum(Rent) AS rent FROM clean GROUP BY 1, 2), "
    "dense AS (SELECT * FROM cells WHERE n >= 2 * (SELECT avg(n) FROM cells)), "
    "reach AS (SELECT a, o, a AS ra, o AS ro FROM dense UNION SELECT r.a, r.o, d.a, d.o FROM reach r JOIN dense d "
    "ON abs(d.a - r.ra) + abs(d.o - r.ro) = 1), "
    "first_cell AS (SELECT a, o, min({a: ra, o: ro}) AS f FROM reach GROUP BY 1, 2) "
    "SELECT f.a AS lat_cell, f.o AS lon_cell, count(*) AS cells, CAST(sum(n) AS BIGINT) AS listings, sum(rent) / sum(n) AS avg_rent "
    "FROM dense JOIN first_cell USING (a, o) GROUP BY f"
)


def district_rent_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usual rent of each kind of home per district, sensible also where listings are few."""
    return reports.district_rent_estimates(cleaned_listings(spark, source_dir))


DISTRICT_RENT_ESTIMATES_SQL = (
    f"{RENTALS_WITH}, r AS (SELECT Type, Beds, Location, Rent, avg(Rent) OVER (PARTITION BY Type, Beds, Location) AS mi, "
    "avg(Rent) OVER (PARTITION BY Type, Beds) AS m, count(*) OVER (PARTITION BY Type, Beds, Location) AS ni FROM clean "
    "WHERE Beds IS NOT NULL), k AS (SELECT Type, Beds, count(*) AS n, sum(1.0 / ni) AS d, sum((Rent - mi) * (Rent - mi)) AS inner_sum, "
    "sum((mi - m) * (mi - m)) AS outer_sum, sum(ni) AS squares FROM r GROUP BY 1, 2), "
    "w AS (SELECT *, inner_sum / NULLIF(n - round(d), 0) AS inside FROM k), "
    "b AS (SELECT *, CASE WHEN inside IS NOT NULL AND round(d) > 1 THEN greatest((outer_sum - (round(d) - 1) * inside) / (n - squares / n), 0) END AS between_ FROM w) "
    "SELECT Type, Beds, Location, count(*) AS listings, any_value(mi) AS district_mean, any_value(m) AS city_mean, "
    "coalesce(any_value(m + (mi - m) * ni * between_ / NULLIF(ni * between_ + inside, 0)), any_value(m)) AS estimated_rent "
    "FROM r JOIN b USING (Type, Beds) GROUP BY 1, 2, 3"
)


def undominated_homes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned listings that no other one beats on rent, size and bedrooms together."""
    # Read twice: to find the best combinations and to list their homes.
    return reports.undominated_homes(cleaned_listings(spark, source_dir).transform(checkpointed))


# Compares every home with every other one.
UNDOMINATED_HOMES_SQL = (
    f"{RENTALS_WITH}, homes AS (SELECT * FROM clean WHERE Beds IS NOT NULL AND Area_in_sqft IS NOT NULL) "
    "SELECT Address, Location, Type, Beds, Area_in_sqft, Rent FROM homes h WHERE NOT EXISTS (SELECT 1 FROM homes o "
    "WHERE o.Rent <= h.Rent AND o.Area_in_sqft >= h.Area_in_sqft AND o.Beds >= h.Beds "
    "AND (o.Rent < h.Rent OR o.Area_in_sqft > h.Area_in_sqft OR o.Beds > h.Beds))"
)


BELOW_MARKET_TEXT = """
SELECT Address, Location, Type, Beds, Rent, similar_homes, median_rent, discount_pct
FROM (SELECT *, 100 * (1 - Rent / median_rent) AS discount_pct FROM {homes}) AS priced
WHERE similar_homes >= {similar} AND round(discount_pct, 6) >= {discount}
"""


def below_market_listings(spark: SparkSession, source_dir: str, discount: float = 20.0, similar: int = 5) -> DataFrame:
    """Cleaned listings at least ``discount`` percent below the median rent of ``similar`` or more homes like them.

    The cleaned listings are saved with their peers' figures as a named table, which the search then queries.
    """
    priced = reports.with_similar_homes(cleaned_listings(spark, source_dir).transform(checkpointed))
    replace_view(materialise(priced, "clean_rentals"), "clean_rentals")
    text = BELOW_MARKET_TEXT.format(homes="clean_rentals", similar=":similar", discount=":discount")
    return run_sql(spark, text, {"similar": similar, "discount": discount})


BELOW_MARKET_LISTINGS_SQL = (
    f"{RENTALS_WITH}, priced_homes AS (SELECT *, count(*) OVER (PARTITION BY Location, Type, Beds) AS similar_homes, "
    "median(Rent) OVER (PARTITION BY Location, Type, Beds) AS median_rent FROM clean WHERE Beds IS NOT NULL) "
    + BELOW_MARKET_TEXT.format(homes="priced_homes", similar=5, discount=20)
)
