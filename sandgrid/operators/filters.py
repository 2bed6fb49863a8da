"""Row filters with the null semantics of the cleaning jobs.

The jobs filter with pandas-style rules, which differ from SQL on nulls: ``!=`` keeps a missing
value, ``isin`` drops it, and a SQL ``DELETE ... NOT IN`` keeps it. Each rule here says which.
All of them are plain predicates, so Catalyst pushes them into the Parquet scan where it can.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_equal_keep_null(column: str, value) -> Column:
    """True unless ``column`` equals ``value`` exactly; a null compares as different."""
    return ~F.col(column).eqNullSafe(F.lit(value))


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Drop rows whose ``column`` equals ``value`` exactly; nulls stay."""
    return df.where(not_equal_keep_null(column, value))


def keep_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose ``column`` is exactly one of ``values``; nulls go."""
    return df.where(F.col(column).isin(list(values)))


def in_values_or_null(column: str, values: Iterable) -> Column:
    """True when ``column`` is one of ``values`` or null (what a SQL ``NOT IN`` delete leaves)."""
    return F.col(column).isin(list(values)) | F.col(column).isNull()


def delete_not_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Delete rows whose non-null ``column`` is not one of ``values``; null rows survive."""
    return df.where(in_values_or_null(column, values))


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop a row when any of ``columns`` is null."""
    return df.dropna(how="any", subset=list(columns))


def at_least(df: DataFrame, column: str, floor: float) -> DataFrame:
    """Keep rows whose ``column`` is at least ``floor``; nulls go."""
    return df.where(F.col(column) >= F.lit(floor))


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the named columns that exist (exact names); absent names are ignored."""
    present = set(df.columns)
    return df.drop(*[c for c in columns if c in present])
