"""Named tables for SQL.

Reports can be written in Spark SQL against named tables: a staged table is registered under a
name (replacing any table of that name), and SQL text runs with named parameters, never with
values pasted into the text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def replace_view(df: DataFrame, name: str) -> None:
    """Register ``df`` as the session table ``name``, replacing an earlier one."""
    df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL text over the session's tables; ``:name`` markers take values from ``args``."""
    return spark.sql(text, args=dict(args or {}))
