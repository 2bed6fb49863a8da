"""Medians of points near a position, against every pair of made-up points and queries."""

from __future__ import annotations

import random
import statistics

import pytest

from sandgrid.operators.range_medians import medians_within


@pytest.mark.parametrize("margin", [0.0, 0.3, 25.0])
def test_medians_match_all_pairs(spark, margin):
    rnd = random.Random(3)

    def rows(count: int) -> list[tuple]:
        # Tenths put many distances exactly on the margin, where sums and differences round differently.
        return [(rnd.choice(["a", "b", "busy", "busy", None]), rnd.choice([None, *[rnd.randint(0, 900) / 10] * 9]), float(rnd.randint(-50, 50))) for _ in range(count)]

    points, queries = rows(700), [row[:2] for row in rows(300)] + [("c", 5.0), ("a", 5000.0)]
    schema = "place string, size double, price double"
    got = medians_within(spark.createDataFrame(queries, "place string, size double"), spark.createDataFrame(points, schema), ["place"], "size", "price", margin, "n", "median")
    want = {}
    for place, size in set(queries):
        near = [p for k, s, p in points if None not in (place, size, k, s) and k == place and abs(s - size) <= margin]
        if near:
            want[place, size] = (len(near), statistics.median(near))
    assert len(want) > 10
    assert {(r.place, r.size): (r.n, r.median) for r in got.collect()} == want
