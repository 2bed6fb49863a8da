"""Reading the landed tables with declared schemas.

The file's own schema is checked first (a footer read, no data): a missing required column fails
the job with its name instead of silently reading nulls. The data is then read with the declared
schema, so Parquet column pruning and filter pushdown apply to everything downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sandgrid import schemas
from sandgrid.functions.numeric import nan_to_null


class MissingColumnsError(ValueError):
    """A source lacks columns that a job requires."""


def require_columns(actual: T.StructType, required: T.StructType, source: str) -> None:
    """Raise :class:`MissingColumnsError` naming every required column absent from ``actual``."""
    present = {f.name for f in actual.fields}
    missing = [f.name for f in required.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks required columns: {', '.join(missing)}")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking that every column exists."""
    require_columns(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_valuations(spark: SparkSession, path: str) -> DataFrame:
    """Sale valuations with NaN read as null."""
    return nan_as_null(read_parquet(spark, path, schemas.VALUATIONS))


def read_valuations_raw(spark: SparkSession, path: str) -> DataFrame:
    """Sale valuations exactly as delivered (NaN kept)."""
    return read_parquet(spark, path, schemas.VALUATIONS)


def read_rent_listings(spark: SparkSession, path: str) -> DataFrame:
    """Scraped rental listings with NaN read as null."""
    return nan_as_null(read_parquet(spark, path, schemas.RENT_LISTINGS))


def read_rent_listings_raw(spark: SparkSession, path: str) -> DataFrame:
    """Scraped rental listings exactly as delivered (NaN kept)."""
    return read_parquet(spark, path, schemas.RENT_LISTINGS)


def read_portal_ads(spark: SparkSession, path: str) -> DataFrame:
    """Advertisements of the partner portals with NaN read as null."""
    return nan_as_null(read_parquet(spark, path, schemas.PORTAL_ADS))


def read_fx_obs(spark: SparkSession, path: str) -> DataFrame:
    """Downloaded exchange-rate observations (one row per series, month and vintage)."""
    return nan_as_null(read_parquet(spark, path, schemas.FX_OBS))


def read_rent_index_monthly(spark: SparkSession, path: str) -> DataFrame:
    """The monthly rent index of all segments."""
    return read_parquet(spark, path, schemas.RENT_INDEX_MONTHLY)
