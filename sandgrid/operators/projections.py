"""Column-level reshaping: drop, move, select, rename, add constants, sort.

Spark resolves column names case-insensitively, so ``drop`` would also remove a column that only
differs in case (``DATE`` and ``Date``). The helpers here act on exact names only.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names a saved row label can come back under: pandas' unnamed first column, Spark's blank
# header column, and the labels this library writes.
ROW_LABEL_NAMES = ("Unnamed: 0", "_c0", "row_id", "row_label")


def drop_index_column(df: DataFrame, names: Iterable[str] = ROW_LABEL_NAMES) -> DataFrame:
    """Drop a saved row label column if the frame has one."""
    wanted = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in wanted])


def move_column(df: DataFrame, name: str, position: int) -> DataFrame:
    """Move ``name`` to ``position`` (0-based), keeping the order of the others."""
    others = [c for c in df.columns if c != name]
    if len(others) == len(df.columns):
        raise ValueError(f"no column named {name!r}")
    order = others[:position] + [name] + others[position:]
    return df.select(*[F.col(f"`{c}`") for c in order])


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep ``names`` in this order; a missing name fails."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*[F.col(f"`{c}`") for c in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an exact-name mapping; other columns keep their names."""
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def constant_column(df: DataFrame, name: str, value) -> DataFrame:
    """Add (or replace) ``name`` holding ``value`` on every row."""
    return df.withColumn(name, F.lit(value))


def sort_by(df: DataFrame, name: str, ascending: bool = True) -> DataFrame:
    """Sort on ``name`` with nulls first (a global sort: range-partitioned, then sorted per task)."""
    c = F.col(name)
    return df.orderBy(c.asc_nulls_first() if ascending else c.desc_nulls_last())
