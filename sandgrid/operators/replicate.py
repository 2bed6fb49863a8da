"""Turning counted rows back into rows.

Aggregating identical rows first and emitting copies later keeps repeated rows cheap to shuffle.
A group with a huge count is cut into chunks that are spread over tasks before the copies are
generated, so no single task has to write a hot group alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def replicate_rows(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK, index: str | None = None) -> DataFrame:
    """Emit every row ``count_col`` times (rows with a count of 0 or less vanish).

    ``count_col`` is dropped from the output; with ``index`` each copy carries its number, 1 to
    the count. Both branches filter on the count only, so they share one computation of ``df``.
    """
    n = F.col(count_col)
    cols = [c for c in df.columns if c != count_col]
    small = df.where((n > 0) & (n <= chunk)).select(
        *cols, F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("__i")
    )
    parts = F.sequence(F.lit(0), (F.ceil(n / F.lit(chunk)) - 1).cast("int"))
    big_chunks = df.where(n > chunk).select(*cols, n.alias("__n"), F.explode(parts).alias("__chunk"))
    start = F.col("__chunk") * F.lit(chunk)
    size = F.least(F.lit(chunk).cast("long"), F.col("__n") - start)
    big = (
        big_chunks.select(*cols, start.alias("__start"), size.alias("__size"))
        .repartition(max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1))
        .select(*cols, "__start", F.explode(F.sequence(F.lit(1), F.col("__size").cast("int"))).alias("__j"))
        .select(*cols, (F.col("__start") + F.col("__j")).alias("__i"))
    )
    both = small.unionByName(big)
    return both.withColumnRenamed("__i", index) if index else both.drop("__i")
