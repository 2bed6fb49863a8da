"""Declared schemas of the input tables and of the tables the jobs write.

Inputs are read with these schemas, never with inferred types. Every listed column is required;
a file that lacks one is rejected before any data is read.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
    "ARRAY<DATE>": T.ArrayType(T.DateType()),
}


def schema_of(spec: str) -> T.StructType:
    """A struct type from ``"name TYPE, name TYPE, ..."`` with nullable fields.

    Built without a Spark session, so modules can declare schemas at import time.
    """
    fields = []
    for part in spec.split(","):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip().upper()], True))
    return T.StructType(fields)


_schema = schema_of


VALUATIONS = _schema(
    "procedure_id BIGINT, instance_date STRING, area_id BIGINT, area_name_en STRING, "
    "property_type_en STRING, property_sub_type_en STRING, row_status_code STRING, "
    "procedure_area DOUBLE, actual_area DOUBLE, actual_worth DOUBLE, project_name_en STRING"
)

RENT_LISTINGS = _schema(
    "Address STRING, Rent DOUBLE, Beds INT, Baths INT, Type STRING, Area_in_sqft DOUBLE, "
    "Rent_per_sqft DOUBLE, Rent_category STRING, Frequency STRING, Furnishing STRING, "
    "Purpose STRING, Posted_date STRING, Age_of_listing_in_days INT, Location STRING, City STRING, "
    "Latitude DOUBLE, Longitude DOUBLE, scraped_at TIMESTAMP_NTZ"
)

PORTAL_ADS = _schema(
    "ad_id BIGINT, portal STRING, Address STRING, Rent DOUBLE, Beds INT, Baths INT, Type STRING, "
    "Area_in_sqft DOUBLE, Location STRING, City STRING"
)

FX_OBS = _schema("series_id STRING, obs_date DATE, value DOUBLE, vintage_date DATE")

RENT_INDEX_MONTHLY = _schema(
    "segment STRING, date STRING, Year INT, Month STRING, "
    "Average_Monthly_Rent_AED BIGINT, Average_Annual_Rent_AED BIGINT"
)

# One shipped index file per segment has the same columns without the segment.
RENT_INDEX_FILE = _schema(
    "date STRING, Year INT, Month STRING, Average_Monthly_Rent_AED BIGINT, Average_Annual_Rent_AED BIGINT"
)

# Listing columns that describe the advertisement; the other three describe one posting of it.
POSTING_COLUMNS = ("Posted_date", "Age_of_listing_in_days", "scraped_at")
LISTING_COLUMNS = tuple(f.name for f in RENT_LISTINGS.fields if f.name not in POSTING_COLUMNS)

STAGED_RENTALS = T.StructType([f for f in RENT_LISTINGS.fields if f.name not in POSTING_COLUMNS])

CLEAN_SALES = T.StructType(VALUATIONS.fields + [T.StructField("worth_per_sqft", T.DoubleType())])

SALES_ANALYSIS = T.StructType(
    [CLEAN_SALES.fields[0], T.StructField("year", T.IntegerType())] + CLEAN_SALES.fields[1:]
)

CLEAN_RENTALS = T.StructType(
    STAGED_RENTALS.fields
    + [T.StructField("Rent_per_bed", T.DoubleType()), T.StructField("Rent_per_bath", T.DoubleType())]
)

TABLES = {
    "valuations": VALUATIONS,
    "rent_listings": RENT_LISTINGS,
    "portal_ads": PORTAL_ADS,
    "fx_obs": FX_OBS,
    "rent_index_monthly": RENT_INDEX_MONTHLY,
}
