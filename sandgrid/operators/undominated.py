"""Rows that no other row beats on several figures at once, found without comparing all pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandgrid.session import checkpointed


def _unbeaten(points: pa.Table, elsewhere: dict[int, float] | None = None) -> pa.Table:
    """The distinct ``points`` (low, high, level) that none of the others beats.

    ``elsewhere`` holds, by level, the largest ``high`` of that level or above among lower points not given.
    """
    low, high, level = (points[name].to_numpy() for name in ("low", "high", "level"))
    order = np.lexsort((-level, -high, low))
    high, level = high[order], level[order]
    keep, rivals = np.zeros(len(order), bool), np.full(len(order), -np.inf)
    for own in np.unique(level)[::-1]:
        # Only points before this one in the order, with at least its level, can beat it.
        rivals = np.where(level == own, high, rivals)
        before = np.concatenate([[elsewhere[own] if elsewhere else -np.inf], rivals[:-1]])
        keep |= (level == own) & (high > np.maximum.accumulate(before))
    return points.take(pa.array(order[keep]))


def undominated(df: DataFrame, low: str, high: str, level: str) -> DataFrame:
    """The distinct (``low``, ``high``, ``level``) of ``df`` that no other combination beats.

    One beats another with ``low`` no higher, ``high`` and ``level`` no lower, and one of the three better.
    ``level`` is a whole number with few distinct values, such as a number of rooms. Each task first drops what its own rows
    beat. The rest is range-partitioned on ``low``: points of lower ranges matter only by their largest
    ``high`` for each level, so one number per range and level is exchanged. Rows with nulls are left out.
    """
    figures = {"low": F.col(low).cast("double"), "high": F.col(high).cast("double"), "level": F.col(level).cast("long")}
    points = df.select(*[figure.alias(name) for name, figure in figures.items()]).dropna().distinct()

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            kept = _unbeaten(new if kept is None else pa.concat_tables([kept, new]))
        if kept is not None:
            yield from kept.to_batches()

    spread = points.mapInArrow(prune, points.schema).repartitionByRange("low")
    ranges = checkpointed(spread.withColumn("part", F.spark_partition_id()))
    highest = ranges.groupBy("part", "level").agg(F.max("high").alias("high")).toPandas()
    # Largest value by range and level, then over higher levels, then over all lower ranges.
    table = highest.pivot(index="part", columns="level", values="high").sort_index(axis=1, ascending=False).fillna(-np.inf)
    bounds = table.cummax(axis=1).cummax().shift(fill_value=-np.inf).to_dict("index")
    finish = lambda part, rows: _unbeaten(rows, bounds[part[0].as_py()]).drop(["part"])
    unbeaten = ranges.groupBy("part").applyInArrow(finish, points.schema)
    return unbeaten.select(*[F.col(name).cast(df.schema[column].dataType).alias(column) for name, column in zip(figures, (low, high, level))])
