"""Count and exact median of the values whose position lies within a margin of given positions.

A join on "at most this far apart" would write out every pair. Here points and queries meet in bands a
few margins wide; each band builds an order-statistics index over its points and answers all of its
queries from it, in time that grows with points plus queries and not with their pairs.

One task holds one band of one key: the points of a stretch of ``_BAND_MARGINS + 2`` margins, as two
numbers each. A busy key is spread over as many tasks as it has bands.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Width of a band in margins; a point lies in one band or in two.
_BAND_MARGINS = 4


def smallest_in_ranges(ranks: np.ndarray, first: np.ndarray, end: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """The ``nth`` smallest (from 0) of ``ranks[first:end]`` for each range, all ranges at once.

    The ranks are split bit by bit from the highest, each time into those with a 0 and those with a 1.
    Counts of zeros tell where a range continues, so no range is ever sorted.
    """
    found = np.zeros(len(first), np.int64)
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        ones = (ranks >> bit) & 1 == 1
        zeros = np.concatenate([[0], np.cumsum(~ones)])
        low, high = zeros[first], zeros[end]
        upper = nth >= high - low
        nth = np.where(upper, nth - (high - low), nth)
        first = np.where(upper, zeros[-1] + first - low, low)
        end = np.where(upper, zeros[-1] + end - high, high)
        found |= upper.astype(np.int64) << bit
        ranks = np.concatenate([ranks[~ones], ranks[ones]])
    return found


def _medians(positions: np.ndarray, values: np.ndarray, queries: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(positions, kind="stable")
    positions, (sorted_values, ranks) = positions[order], np.unique(values[order], return_inverse=True)
    places = np.append(np.unique(positions), np.inf)
    low, high = np.searchsorted(places, queries - margin), np.searchsorted(places, queries + margin, "right")
    # Sums may round to the other side of a place than differences do, and the differences decide.
    low -= (low > 0) & (queries - places[low - 1] <= margin)
    low += queries - places[low] > margin
    high += places[high] - queries <= margin
    high -= (high > low) & (places[high - 1] - queries > margin)
    first, end = np.searchsorted(positions, places[low]), np.searchsorted(positions, places[np.maximum(high, low) - 1], "right")
    counts = np.where(high > low, end - first, 0)
    medians = np.full(len(queries), np.nan)
    held = np.flatnonzero(counts)
    middle = [smallest_in_ranges(ranks, first[held], end[held], (counts[held] - odd) // 2) for odd in (1, 0)]
    medians[held] = (sorted_values[middle[0]] + sorted_values[middle[1]]) / 2
    return counts, medians


def medians_within(
    queries: DataFrame, points: DataFrame, keys: Sequence[str], position: str, value: str, margin: float, count_name: str, median_name: str
) -> DataFrame:
    """``keys``, ``position``, count and median for each distinct (keys, position) of ``queries`` that has points.

    Points count if their ``keys`` are equal and their ``position`` differs by at most ``margin``. Nulls match nothing.
    """
    width = float(_BAND_MARGINS * margin or 1)

    def band(place: Column) -> Column:
        return F.floor(place / width)

    def complete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        return rows.select(*[F.col(c) for c in columns]).dropna()

    place = F.col(position)
    asked = complete(queries, [*keys, position]).distinct().withColumn("__band", band(place))
    # A little wider, so that rounding never keeps a point from a band that needs it.
    reach = margin + 1e-6 * width
    both = F.array_distinct(F.array(band(place - reach), band(place + reach)))
    spread = complete(points, [*keys, position, value]).withColumn("__band", F.explode(both))
    schema = asked.drop("__band").schema.add(count_name, "long").add(median_name, "double")

    def answer(asked: pa.Table, points: pa.Table) -> pa.Table:
        wanted = asked.select([*keys, position])
        if not len(points) or not len(wanted):
            counts, medians = np.zeros(len(wanted), np.int64), np.zeros(len(wanted))
        else:
            arrays = [table[name].to_numpy() for table, name in ((points, position), (points, value), (asked, position))]
            counts, medians = _medians(*arrays, margin)
        answered = wanted.append_column(count_name, pa.array(counts)).append_column(median_name, pa.array(medians))
        return answered.filter(pa.array(counts > 0))

    bands = [*keys, "__band"]
    return asked.groupBy(*bands).cogroup(spread.groupBy(*bands)).applyInArrow(answer, schema)
