"""Operators checked against brute-force Python on small made-up rows, including a hot key."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sandgrid.operators.approx import approx_quantiles, distinct_count, heavy_hitters
from sandgrid.operators.numbering import exact_quantile, number_rows, rank_within_groups
from sandgrid.operators.profile import null_counts, value_counts
from sandgrid.operators.replicate import replicate_rows


def _skewed(n=3000, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else f"g{rnd.randint(0, 40)}"  # a third of the rows in one group
        v = None if i % 97 == 0 else float(rnd.randint(0, 500))
        rows.append((g, v))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_number_rows_gives_one_to_n_in_order(spark, partitions):
    rows = [(float(v),) for v in [5, 3, 3, 9, 1, 7, 7, 7, 2, 0]]
    df = spark.createDataFrame(rows, "v double")
    out = number_rows(df, [F.col("v").asc()], "n", partitions).collect()
    pairs = sorted((r.n, r.v) for r in out)
    assert [p[0] for p in pairs] == list(range(1, 11))
    assert [p[1] for p in pairs] == sorted(v for (v,) in rows)


def test_ranks_within_a_hot_group_do_not_depend_on_partitions(spark):
    df = spark.createDataFrame(_skewed(), "g string, v double").where("v is not null")
    a = {(r.g, r.v, r.rank) for r in rank_within_groups(df, ["g"], [F.col("v").asc()], partitions=2).collect()}
    b = {(r.g, r.v, r.rank) for r in rank_within_groups(df, ["g"], [F.col("v").asc()], partitions=9).collect()}
    assert a == b
    sizes = Counter(g for g, _, _ in a)
    ranks = {}
    for g, _, rank in a:
        ranks.setdefault(g, set()).add(rank)
    assert all(ranks[g] <= set(range(1, sizes[g] + 1)) for g in ranks)


@pytest.mark.parametrize("q", [0.5, 0.9, 0.25])
def test_exact_quantile_matches_numpy(spark, q):
    rows = _skewed()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.x) for r in exact_quantile(df, ["g"], "v", q, "x", partitions=5).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, values in groups.items():
        assert got[g][0] == len(values)
        assert math.isclose(got[g][1], float(np.quantile(values, q)), rel_tol=1e-12)


def test_replicate_rows_spreads_big_counts_and_keeps_totals(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 25), ("d", 1)], "k string, n long")
    out = Counter(r.k for r in replicate_rows(df, "n", chunk=4).collect())
    assert out == {"a": 3, "c": 25, "d": 1}


def test_distinct_count_is_exact_below_the_threshold_and_close_above(spark):
    rnd = random.Random(3)
    rows = [("small", f"a{rnd.randint(0, 60)}") for _ in range(2000)]
    rows += [("big", f"b{i}") for i in range(5000)] + [("nulls", None)] * 3
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: (r.rows, r.d) for r in distinct_count(df, ["g"], "v", "d", "rows").collect()}
    exact = {g: len({v for gg, v in rows if gg == g and v is not None}) for g in ("small", "big", "nulls")}
    assert got["small"] == (2000, exact["small"])
    assert got["nulls"] == (3, 0)
    assert abs(got["big"][1] - exact["big"]) <= 0.05 * exact["big"]


def test_heavy_hitters_find_the_top_values_with_exact_counts(spark):
    rnd = random.Random(5)
    values = ["hot"] * 900 + [f"w{i}" for i in range(30) for _ in range(30 - i)] + [f"u{rnd.random()}" for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = heavy_hitters(df, "a", 20, "c").collect()
    exact = Counter(values)
    assert len(got) == 20
    for r in got:
        assert r.c == exact[r.a]
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {v for v, c in exact.items() if c > twentieth + 0.002 * len(values)}
    assert must <= {r.a for r in got}


def test_approx_quantiles_stay_within_the_rank_bound(spark):
    rows = _skewed(4000, seed=9)
    df = spark.createDataFrame(rows, "g string, v double").where("v is not null")
    got = approx_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], "n").collect()
    for r in got:
        values = sorted(v for g, v in rows if g == r.g and v is not None)
        n = len(values)
        assert r.n == n and r.p25 <= r.p50 <= r.p75
        for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_profiles_count_nan_as_null_and_leave_nulls_out_of_frequencies(spark):
    df = spark.createDataFrame([("a", float("nan")), ("a", 1.0), (None, None), ("b", 2.0)], "k string, x double")
    assert dict(tuple(r) for r in null_counts(df).collect()) == {"k": 1, "x": 2}
    assert [tuple(r) for r in value_counts(df, "k").collect()] == [("a", 2), ("b", 1)]


def test_a_hot_group_is_spread_over_several_tasks(spark):
    from sandgrid.operators.numbering import _sorted_and_tagged

    df = spark.createDataFrame(_skewed(6000), "g string, v double").where("v is not null")
    tagged = _sorted_and_tagged(df, [F.col("g").asc_nulls_first(), F.col("v").asc()], 8)
    assert tagged.where("g = 'hot'").select("__pid").distinct().count() >= 2


def test_replicated_copies_are_numbered_one_to_n(spark):
    df = spark.createDataFrame([("a", 3), ("c", 25)], "k string, n long")
    out = replicate_rows(df, "n", chunk=4, index="i").collect()
    numbers = {}
    for r in out:
        numbers.setdefault(r.k, []).append(r.i)
    assert sorted(numbers["a"]) == [1, 2, 3] and sorted(numbers["c"]) == list(range(1, 26))


def test_rows_tied_on_the_order_are_spread_and_still_numbered_one_to_n(spark):
    rows = [(100.0, f"a{i}") for i in range(3000)] + [(float(i), f"b{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "rent double, address string")
    out = number_rows(df, [F.col("rent").asc()], "n", partitions=6)
    got = sorted((r.n, r.rent) for r in out.collect())
    assert [n for n, _ in got] == list(range(1, 3051))
    assert all(a[1] <= b[1] for a, b in zip(got, got[1:]))
    from sandgrid.operators.numbering import _sorted_and_tagged

    tagged = _sorted_and_tagged(df, [F.col("rent").asc(), F.col("address").asc()], 6)
    assert tagged.where("rent = 100.0").select("__pid").distinct().count() >= 3


def test_exact_quantile_without_groups(spark):
    rows = _skewed(2000, seed=4)
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_quantile(df, [], "v", 0.5, "x", partitions=3).collect()
    values = [v for _, v in rows if v is not None]
    assert len(got) == 1 and got[0].n == len(values)
    assert math.isclose(got[0].x, float(np.median(values)))


def test_heavy_hitters_below_the_support_are_counted_among_all_values(spark):
    values = ["a"] * 3 + ["b"] * 2 + [f"v{i:03}" for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "address string").coalesce(1)
    assert [tuple(r) for r in heavy_hitters(df, "address", 2, "n", support=0.1).collect()] == [("a", 3), ("b", 2)]
