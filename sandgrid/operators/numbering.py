"""Gap-free row numbers, in-group ranks and exact quantiles without one-task windows.

A window with no partition (``row_number() OVER (ORDER BY ..)``) sends every row to one task, and
a window per group sends a whole hot group to one task. Here rows are instead range-partitioned on
(group, order) columns, sorted inside each partition and materialised with ``checkpoint()`` so
that the sampled range bounds cannot change. Then one small table of per-partition counts gives
every partition its starting offset per group, and a row's rank is that offset plus its position
in the partition. A hot group is spread over as many tasks as its size needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandgrid.operators.joins import broadcast_bounded, broadcast_if_small
from sandgrid.session import checkpoint_root, checkpointed

_PID = "__pid"
_POS = "__pos"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _sorted_and_tagged(
    df: DataFrame, sort_keys: Sequence[Column], partitions: int | None
) -> DataFrame:
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(_partitions(df, partitions), *sort_keys).sortWithinPartitions(*sort_keys)
    tagged = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(_POS, F.monotonically_increasing_id())
    return tagged.transform(checkpointed)


def _sortable(df: DataFrame, column: str) -> bool:
    from pyspark.sql import types as T

    return not isinstance(df.schema[column].dataType, (T.MapType, T.BinaryType))


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    label: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``label``: 1 to n inside each group of ``groups`` in ``order``, ties in any order.

    With no groups this numbers the whole frame 1 to n.
    """
    group_cols = [F.col(g) for g in groups]
    # The remaining columns break ties, so rows equal in the order spread over several ranges.
    ties = [F.col(f"`{c}`").asc_nulls_first() for c in df.columns if c not in groups and _sortable(df, c)]
    tagged = _sorted_and_tagged(df, [c.asc_nulls_first() for c in group_cols] + list(order) + ties, partitions)
    counts = tagged.groupBy(_PID, *groups).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first")
    )
    before = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    renamed = {k: f"__key{i}" for i, k in enumerate([_PID, *groups])}
    small = offsets.select(
        *[F.col(k).alias(v) for k, v in renamed.items()], F.col("__offset"), F.col("__first")
    )
    if groups:
        small = broadcast_if_small(small)
    else:
        small = broadcast_bounded(small, "one row per partition of the ranged rows")
    joined = tagged.join(
        small,
        on=[F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()],
        how="inner",
    ).select(
        *[F.col(c) for c in tagged.columns],
        (F.col("__offset") + F.col(_POS) - F.col("__first") + 1).alias(label),
    )
    return joined.drop(_PID, _POS)


def number_rows(
    df: DataFrame, order: Sequence[Column], label: str = "row_id", partitions: int | None = None
) -> DataFrame:
    """Number all rows 1 to n in ``order`` (rows equal in the order take any of their positions)."""
    return rank_within_groups(df, [], order, label, partitions)


def exact_quantile(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    q: float,
    result: str,
    count_name: str = "n",
    partitions: int | None = None,
) -> DataFrame:
    """Exact ``q`` quantile of ``value`` per group; see :func:`exact_quantiles`."""
    return exact_quantiles(df, groups, value, {result: q}, count_name, partitions)


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    count_name: str = "n",
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group, by result name, interpolating linearly between neighbours.

    The median (``0.5``) is the middle value, or the mean of the two middle values for an
    even count. Null values are ignored. Equal (group, value) pairs are counted first (map-side),
    so a value repeated by a third of the rows is one row from then on; the distinct pairs are
    range-partitioned, and each pair learns the span of ranks it covers from per-partition
    running totals. All quantiles share this one ranking; only the pairs covering their target
    ranks, at most two for each, are kept.
    """
    checkpoint_root(df.sparkSession)
    pairs = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    keys = [F.col(g).asc_nulls_first() for g in groups] + [F.col(value).asc()]
    tagged = _sorted_and_tagged(pairs, keys, partitions)
    in_part = Window.partitionBy(_PID, *groups).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    spans = tagged.withColumn("__end_in_part", F.sum("__n").over(in_part))
    per_part = tagged.groupBy(_PID, *groups).agg(F.sum("__n").alias("__part_n"))
    before = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    sized = Window.partitionBy(*groups)
    offsets = per_part.select(
        *[F.col(g) for g in [_PID, *groups]],
        F.coalesce(F.sum("__part_n").over(before), F.lit(0)).alias("__offset"),
        F.sum("__part_n").over(sized).alias(count_name),
    )
    renamed = {k: f"__key{i}" for i, k in enumerate([_PID, *groups])}
    small = broadcast_if_small(
        offsets.select(*[F.col(k).alias(v) for k, v in renamed.items()], "__offset", count_name)
    )
    ranked = spans.join(small, on=[F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()], how="inner")
    last = F.col("__offset") + F.col("__end_in_part")
    first = last - F.col("__n") + 1
    bounds, found, results = [], [], []
    for i, (name, q) in enumerate(quantiles.items()):
        pos = F.lit(float(q)) * (F.col(count_name) - 1) + 1
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            bounds.append(F.when((first <= rank) & (rank <= last), F.col(value)).alias(f"__{side}{i}"))
            found.append(F.max(f"__{side}{i}").alias(f"__{side}{i}"))
        low, high = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        results.append((low + (pos - F.floor(pos)) * (high - low)).alias(name))
    held = [f"__{side}{i}" for i in range(len(quantiles)) for side in ("lo", "hi")]
    covering = ranked.select(*groups, count_name, *bounds).where(F.coalesce(*held).isNotNull())
    agg = covering.groupBy(*groups).agg(F.first(count_name).alias(count_name), *found)
    return agg.select(*groups, count_name, *results)
