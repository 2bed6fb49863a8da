"""Shared pieces of the reference SQL (DuckDB dialect) that restate what the jobs compute.

Each job module keeps its reference SQL as constants beside the job; the tests run them in DuckDB
over the same Parquet tables and compare the results with the Spark output. The pieces here
state the cleaning rules once, as common table expressions over views named after the tables.
"""

from __future__ import annotations

from sandgrid.functions.dates import parse_date_sql
from sandgrid.functions.text import clean_text_sql, standardize_text_sql
from sandgrid.plans.rentals import CITIES, RENT_FLOOR
from sandgrid.plans.sales import SUB_TYPES
from sandgrid.schemas import LISTING_COLUMNS

RATE = "3.67"
SUB_TYPE_LIST = ", ".join(f"'{s}'" for s in SUB_TYPES)
CITY_LIST = ", ".join(f"'{c}'" for c in CITIES)
FLOOR = f"{RENT_FLOOR:.1f}"


def nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


VALUATIONS_CTE = (
    "v AS (SELECT procedure_id, instance_date, area_id, area_name_en, property_type_en, "
    "property_sub_type_en, row_status_code, "
    f"{nan_null('procedure_area')}, {nan_null('actual_area')}, {nan_null('actual_worth')}, "
    "project_name_en FROM valuations)"
)

SCOPED_CTE = (
    "scoped AS (SELECT *, "
    + parse_date_sql("instance_date")
    + " AS d FROM v WHERE property_type_en IS DISTINCT FROM 'Land' "
    f"AND property_sub_type_en IN ({SUB_TYPE_LIST}))"
)

def clean_sales_cte(name: str = "clean", source: str = "scoped", extra: str = "") -> str:
    """The cleaning steps 4 to 6 over ``source`` (scoped rows with parsed date ``d``)."""
    return (
        f"{name} AS (SELECT {extra}procedure_id, strftime(d, '%m/%d/%Y') AS instance_date, area_id, "
        f"{standardize_text_sql('area_name_en')} AS area_name_en, "
        f"{standardize_text_sql('property_type_en')} AS property_type_en, "
        f"{standardize_text_sql('property_sub_type_en')} AS property_sub_type_en, "
        f"{standardize_text_sql('row_status_code')} AS row_status_code, "
        f"procedure_area, actual_area, actual_worth / {RATE} AS actual_worth, project_name_en, "
        f"(actual_worth / {RATE}) / NULLIF(actual_area, 0) AS worth_per_sqft, d "
        f"FROM {source} WHERE d IS NOT NULL AND actual_worth IS NOT NULL AND property_type_en IS NOT NULL "
        "AND area_name_en IS NOT NULL)"
    )


CLEAN_SALES_CTE = clean_sales_cte()

ANALYSIS_CTE = (
    "analysis AS (SELECT procedure_id, CAST(year(d) AS INTEGER) AS year, instance_date, area_id, "
    "area_name_en, property_type_en, property_sub_type_en, row_status_code, procedure_area, "
    "actual_area, actual_worth, project_name_en, worth_per_sqft, "
    "CAST(date_trunc('month', d) AS DATE) AS month FROM clean)"
)

SALES_WITH = f"WITH {VALUATIONS_CTE}, {SCOPED_CTE}, {CLEAN_SALES_CTE}, {ANALYSIS_CTE}"

CLEAN_SALES_COLUMNS = (
    "procedure_id, instance_date, area_id, area_name_en, property_type_en, property_sub_type_en, "
    "row_status_code, procedure_area, actual_area, actual_worth, project_name_en, worth_per_sqft"
)

STAGED_COLUMN_LIST = ", ".join(LISTING_COLUMNS)

LISTINGS_CTE = (
    "l AS (SELECT Address, " + nan_null("Rent") + ", Beds, Baths, Type, " + nan_null("Area_in_sqft") + ", "
    + nan_null("Rent_per_sqft") + ", Rent_category, Frequency, Furnishing, Purpose, Posted_date, "
    "Age_of_listing_in_days, Location, City, " + nan_null("Latitude") + ", " + nan_null("Longitude")
    + ", scraped_at FROM rent_listings)"
)

STAGED_CTE = (
    f"staged AS (SELECT Address, Rent / {RATE} AS Rent, Beds, Baths, Type, Area_in_sqft, "
    f"Rent_per_sqft / {RATE} AS Rent_per_sqft, Rent_category, Frequency, Furnishing, Purpose, "
    f"Location, City, Latitude, Longitude FROM l WHERE City IN ({CITY_LIST}) OR City IS NULL)"
)

DISTINCT_CTE = f"dist AS (SELECT DISTINCT * FROM staged WHERE Rent >= {FLOOR})"

def clean_rentals_cte(name: str = "clean", source: str = "dist") -> str:
    """Coordinates required, text standardised and rent per room added over ``source``."""
    return (
        f"{name} AS (SELECT Address, Rent, Beds, Baths, "
        f"{clean_text_sql('Type')} AS Type, Area_in_sqft, Rent_per_sqft, "
        f"{clean_text_sql('Rent_category')} AS Rent_category, {clean_text_sql('Frequency')} AS Frequency, "
        f"{clean_text_sql('Furnishing')} AS Furnishing, {clean_text_sql('Purpose')} AS Purpose, "
        f"{clean_text_sql('Location')} AS Location, {clean_text_sql('City')} AS City, Latitude, Longitude, "
        "Rent / CAST(CASE WHEN Beds = 0 THEN 1 ELSE Beds END AS DOUBLE) AS Rent_per_bed, "
        "Rent / CAST(CASE WHEN Baths = 0 THEN 1 ELSE Baths END AS DOUBLE) AS Rent_per_bath "
        f"FROM {source} WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL)"
    )


CLEAN_RENTALS_CTE = clean_rentals_cte()

RENTALS_WITH = f"WITH {LISTINGS_CTE}, {STAGED_CTE}, {DISTINCT_CTE}, {CLEAN_RENTALS_CTE}"
