"""Dense areas, rent estimates, undominated homes and listing periods on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sandgrid.operators.components import connected_components
from sandgrid.operators.undominated import undominated
from sandgrid.plans.listing_supply import days_on_market_by_district, live_listings_per_day
from sandgrid.plans.rental_reports import dense_listing_areas, district_rent_estimates
from sandgrid.sources.tables import read_rent_listings_raw


def test_components_of_long_chains(spark):
    rnd = random.Random(2)
    order = rnd.sample(range(300), 300)
    links = [(a, b) for i, (a, b) in enumerate(zip(order, order[1:])) if i % 100 != 99] + [(0, 0)]
    edges = spark.createDataFrame([*links, *[(b, a) for a, b in links]], "node long, other long")
    got = {r.node: r.component for r in connected_components(spark.range(305).withColumnRenamed("id", "node"), edges).collect()}
    want = {node: min(order[i : i + 100]) for i in (0, 100, 200) for node in order[i : i + 100]}
    assert got == want | {i: i for i in range(300, 305)}


def test_dense_areas_join_at_sides_only(spark):
    cells = {(0, 0): 9, (0, 1): 9, (1, 1): 9, (2, 2): 9, (5, 5): 9, (5, -1): 1, **{(20 + i, 9): 1 for i in range(12)}}
    rows = [((a + 0.5) / 100, (o + 0.5) / 100, 10.0 * (a + 1), 1.0) for (a, o), n in cells.items() for _ in range(n)]
    homes = spark.createDataFrame(rows, "Latitude double, Longitude double, Rent double, Rent_per_sqft double")
    got = sorted(tuple(r) for r in dense_listing_areas(homes).collect())
    assert got == [(0, 0, 3, 27, pytest.approx(40 / 3)), (2, 2, 1, 9, 30.0), (5, 5, 1, 9, 60.0)]
    twice = {tuple(r)[:3] for r in dense_listing_areas(homes.union(homes)).collect()}
    assert twice == {row[:3] for row in got}


def test_undominated_rows_match_all_pairs(spark):
    rnd = random.Random(8)
    rows = [(float(rnd.randint(1, 300)), float(rnd.randint(1, 300)) + i // 250, rnd.randint(0, 4)) for i in range(1500)]
    rows += [(300.0 - i, 600.0 - i, 4) for i in range(200)] + [(None, 9e9, 9), (1.0, None, 9), (1.0, 9e9, None)]
    frame = spark.createDataFrame(rows, "rent double, size double, beds int").repartition(6)

    def beats(a, b):
        return a != b and a[0] <= b[0] and a[1] >= b[1] and a[2] >= b[2]

    full = {row for row in rows if None not in row}
    want = {row for row in full if not any(beats(other, row) for other in full)}
    got = [tuple(r) for r in undominated(frame, "rent", "size", "beds").collect()]
    assert len(want) > 200 and len(got) == len(want) and set(got) == want
    assert undominated(frame.limit(0), "rent", "size", "beds").collect() == []


def test_estimates_lie_between_the_means_and_have_less_error(spark):
    rnd = random.Random(4)
    usual = {f"district {i}": rnd.gauss(100, 10) for i in range(60)}
    homes = [("Villa", 2, place, rnd.gauss(mean, 40)) for place, mean in usual.items() for _ in range(rnd.choice([1, 2, 3, 60]))]
    homes += [("Villa", None, "district 1", 5.0), ("Alone", 1, "district 1", 7.0), ("Same", 1, "a", 3.0), ("Same", 1, "b", 3.0)]
    got = district_rent_estimates(spark.createDataFrame(homes, "Type string, Beds int, Location string, Rent double")).collect()
    assert all(min(r.district_mean, r.city_mean) <= r.estimated_rent + 1e-9 and r.estimated_rent <= max(r.district_mean, r.city_mean) + 1e-9 for r in got)
    villas = [r for r in got if r.Type == "Villa"]
    error, plain = (sum((r[column] - usual[r.Location]) ** 2 for r in villas) for column in ("estimated_rent", "district_mean"))
    assert len(villas) == 60 and error < 0.5 * plain
    assert {r.estimated_rent for r in got if r.Type != "Villa"} == {7.0, 3.0}


def test_days_online_add_up_and_reposts_change_nothing(spark, small_dir):
    raw = read_rent_listings_raw(spark, f"{small_dir}/rent_listings.parquet")
    days = live_listings_per_day(raw)
    assert days.agg(F.min("live_listings")).first()[0] > 0
    assert days.exceptAll(live_listings_per_day(raw.union(raw))).isEmpty()
    assert days_on_market_by_district(raw).exceptAll(days_on_market_by_district(raw.union(raw))).isEmpty()
