"""Approximate aggregates with stated error bounds.

Sketches keep a fixed amount of state per group, so a hot group or a column of mostly unique
values costs the same to shuffle as a small one. Where a report needs exactness in a corner
(small distinct counts, the identity of the heaviest values), a second pass over only that
corner makes it exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandgrid.operators.joins import broadcast_bounded, broadcast_if_small
from sandgrid.session import checkpoint_root, checkpointed

# Sketch size of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    count_name: str,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per group.

    Each estimate is a value of the group whose rank is within ``n / accuracy`` of the target.
    """
    qs = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    agg = df.groupBy(*groups).agg(F.count(F.lit(1)).alias(count_name), qs.alias("__q"))
    return agg.select(
        *groups, count_name, *[F.col("__q")[i].alias(name) for i, name in enumerate(names)]
    )


def distinct_count(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    result: str,
    count_name: str,
    exact_below: int = 100,
    rsd: float = 0.01,
) -> DataFrame:
    """Row count and distinct count of ``value`` per group.

    A HyperLogLog++ sketch (relative error ``rsd``) estimates every group. Groups whose estimate is
    under twice ``exact_below`` are then counted exactly in a second pass that reads only their
    rows, so small counts are always exact.
    """
    checkpoint_root(df.sparkSession)
    # One row per group: materialised once so that both passes below reuse it.
    sketched = (
        df.groupBy(*groups)
        .agg(F.count(F.lit(1)).alias(count_name), F.approx_count_distinct(value, rsd).alias("__approx"))
        .transform(checkpointed)
    )
    small = sketched.where(F.col("__approx") < 2 * exact_below).select(*groups)
    small_b = broadcast_if_small(small)
    cond = [df[g].eqNullSafe(small_b[g]) for g in groups]
    exact = (
        df.join(small_b, on=cond, how="left_semi")
        .where(F.col(value).isNotNull())
        .select(*groups, value)
        .distinct()
        .groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("__exact"))
    )
    joined = sketched.join(exact, on=[sketched[g].eqNullSafe(exact[g]) for g in groups], how="left")
    return joined.select(
        *[sketched[g] for g in groups],
        sketched[count_name],
        F.when(sketched["__approx"] < 2 * exact_below, F.coalesce(exact["__exact"], F.lit(0)))
        .otherwise(sketched["__approx"])
        .alias(result),
    )


def heavy_hitters(df: DataFrame, column: str, k: int, count_name: str, support: float = 0.001) -> DataFrame:
    """The ``k`` most frequent values of ``column`` with their row counts.

    A frequent-items sketch finds every value in more than ``support`` of the rows, and those are
    counted exactly. The sketch returns rarer values too, which don't count as found. Where fewer than
    ``k`` values are so frequent, all values are counted.
    """
    found = df.select(column).stat.freqItems([column], support).first()
    candidates = [value for value in found[0] or [] if value is not None]
    rows = df.filter(F.col(column).isNotNull())

    def top(rows: DataFrame) -> DataFrame:
        counted = rows.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
        return counted.orderBy(F.col(count_name).desc(), F.col(column).asc()).limit(k)

    if len(candidates) >= k:
        chosen = df.sparkSession.createDataFrame([(value,) for value in candidates], df.select(column).schema)
        highest = top(rows.join(broadcast_bounded(chosen, f"at most {int(1 / support)} sketch candidates"), column, "left_semi"))
        least = support * df.count()
        found = highest.collect()
        if len(found) == k and found[-1][count_name] > least:
            return df.sparkSession.createDataFrame(found, highest.schema)
    return top(rows)


def distinct_count_by_cleaned_key(
    df: DataFrame,
    key: str,
    clean_fn,
    value: str,
    result: str,
    count_name: str,
    exact_below: int = 100,
    lg_config_k: int = 14,
) -> DataFrame:
    """Row count and distinct count of ``value`` per cleaned ``key``, cleaning once per spelling.

    Rows are aggregated per raw spelling of ``key`` into a row count and a HyperLogLog sketch
    (``2 ** lg_config_k`` buckets, about 0.8 % error at 14); the spellings are cleaned and their
    sketches merged per cleaned key. Cleaned keys estimated under twice ``exact_below`` are then
    counted exactly from the rows of their spellings only.
    """
    checkpoint_root(df.sparkSession)
    # One row per raw spelling, materialised once for the merge and for the exact recount.
    by_raw = (
        df.groupBy(F.col(key).alias("__raw"))
        .agg(F.count(F.lit(1)).alias("__n"), F.hll_sketch_agg(F.col(value), lg_config_k).alias("__sketch"))
        .withColumn("__clean", clean_fn(F.col("__raw")))
        .transform(checkpointed)
    )
    merged = by_raw.groupBy("__clean").agg(
        F.sum("__n").alias(count_name), F.hll_union_agg("__sketch").alias("__sketch")
    )
    estimated = merged.select("__clean", count_name, F.hll_sketch_estimate("__sketch").alias("__approx"))
    small = estimated.where(F.col("__approx") < 2 * exact_below).select(F.col("__clean").alias("__small"))
    spellings = by_raw.join(small, by_raw["__clean"].eqNullSafe(small["__small"]), "left_semi").select("__raw")
    spellings_b = broadcast_if_small(spellings)
    exact = (
        df.join(spellings_b, df[key].eqNullSafe(spellings_b["__raw"]), "left_semi")
        .where(F.col(value).isNotNull())
        .select(clean_fn(F.col(key)).alias("__clean"), F.col(value))
        .distinct()
        .groupBy(F.col("__clean").alias("__exact_key"))
        .agg(F.count(F.lit(1)).alias("__exact"))
    )
    joined = estimated.join(exact, estimated["__clean"].eqNullSafe(exact["__exact_key"]), "left")
    return joined.select(
        F.col("__clean").alias(key),
        count_name,
        F.when(F.col("__approx") < 2 * exact_below, F.coalesce(F.col("__exact"), F.lit(0)))
        .otherwise(F.col("__approx"))
        .cast("long")
        .alias(result),
    )
