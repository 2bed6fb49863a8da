"""Data-quality profiles: value frequencies and null counts.

Each profile is one aggregation with a partial (map-side) stage, so a skewed value costs one
counter per task, not a shuffle of its rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Rows per distinct non-null value of ``column``, most common first, then by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column).asc())
    )


def null_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per column: ``column_name`` and ``null_count`` (NaN counts as null in doubles)."""
    names = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}

    def is_missing(name: str):
        c = F.col(name)
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    wide = df.agg(*[F.count_if(is_missing(n)).alias(n) for n in names])
    return wide.unpivot([], names, "column_name", "null_count")
