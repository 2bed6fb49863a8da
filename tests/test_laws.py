"""Laws that tie the jobs together, and bounds of the approximate reports, on landed tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sandgrid.jobs import rentals, sales
from sandgrid.sources.tables import read_rent_listings_raw

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejects_plus_clean_rows_are_the_input(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    assert sales.sales_rejects(spark, src).count() + sales.clean_sales(spark, src).count() == \
        spark.read.parquet(f"{src}/valuations.parquet").count()
    assert rentals.rental_rejects(spark, src).count() + rentals.clean_rentals(spark, src).count() == \
        spark.read.parquet(f"{src}/rent_listings.parquet").count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_suspicious_and_floor_rows_are_the_staged_rows(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    staged = rentals.stage_rentals(spark, src).count()
    floor = rentals.rents_from_floor(spark, src)
    assert rentals.suspicious_rents(spark, src).count() + floor.count() == staged
    rows = sorted((r.rent_order, r.Rent) for r in floor.select("rent_order", "Rent").collect())
    assert [o for o, _ in rows] == list(range(1, len(rows) + 1))
    assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_rent_value_counts_sum_to_the_staged_rows(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    total = rentals.rent_value_counts(spark, src).agg(F.sum("Count")).first()[0]
    assert total == rentals.stage_rentals(spark, src).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaned_names_are_fixed_points(spark, data_root, folder):
    from sandgrid.functions.text import clean_text

    src = os.path.join(data_root, folder)
    names = sales.area_name_variants(spark, src)
    assert names.where(~clean_text("clean_name").eqNullSafe(F.col("clean_name"))).count() == 0
    variants = rentals.listing_text_variants(spark, src)
    assert variants.where(~clean_text("clean_value").eqNullSafe(F.col("clean_value"))).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_subtype_shares_sum_to_one_per_year(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    sums = sales.subtype_mix_by_year(spark, src).groupBy("year").agg(F.sum("share").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0) for r in sums)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_distinct_addresses_within_bounds(spark, data_root, folder):
    from sandgrid.functions.text import clean_text

    src = os.path.join(data_root, folder)
    got = {r.Location: r.distinct_addresses for r in rentals.approx_distinct_addresses_by_location(spark, src).collect()}
    raw = read_rent_listings_raw(spark, f"{src}/rent_listings.parquet")
    exact = {r.L: r.d for r in raw.groupBy(clean_text("Location").alias("L")).agg(F.count_distinct("Address").alias("d")).collect()}
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        assert got[k] == e if e < 100 else abs(got[k] - e) <= 0.05 * e


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_addresses_within_bounds(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    raw = read_rent_listings_raw(spark, f"{src}/rent_listings.parquet")
    exact = Counter({r.Address: r.c for r in raw.groupBy("Address").agg(F.count(F.lit(1)).alias("c")).collect()})
    n = sum(exact.values())
    got = rentals.approx_top_addresses(spark, src).collect()
    assert [r.rank for r in got] == list(range(1, min(20, len(exact)) + 1))
    for r in got:
        assert abs(r.estimated_rows - exact[r.Address]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    must = {a for a, c in exact.items() if c > twentieth + 0.002 * n}
    assert must <= {r.Address for r in got}


def _check_quantiles(rows, estimates):
    values = sorted(rows)
    n = len(values)
    for q, est in estimates:
        target = math.ceil(q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == est]
        assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_worth_quantiles_within_bounds(spark, data_root, folder):
    from sandgrid.plans.sales import clean_sales_with_date, prepare_sales
    from sandgrid.sources.tables import read_valuations

    src = os.path.join(data_root, folder)
    analysis = prepare_sales(clean_sales_with_date(read_valuations(spark, f"{src}/valuations.parquet")))
    groups = {}
    for r in analysis.where("worth_per_sqft is not null").select("area_name_en", "worth_per_sqft").collect():
        groups.setdefault(r[0], []).append(r[1])
    got = sales.approx_worth_quantiles_by_area(spark, src).collect()
    assert {r.area_name_en for r in got} == set(groups)
    for r in got:
        assert r.sales_count == len(groups[r.area_name_en]) and r.p50 <= r.p90
        _check_quantiles(groups[r.area_name_en], [(0.5, r.p50), (0.9, r.p90)])


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_rent_quartiles_within_bounds(spark, data_root, folder):
    from sandgrid.jobs.rentals import cleaned_listings

    src = os.path.join(data_root, folder)
    groups = {}
    for r in cleaned_listings(spark, src).select("Type", "Beds", "Rent").collect():
        groups.setdefault((r.Type, r.Beds), []).append(r.Rent)
    got = rentals.approx_rent_quantiles_by_type_beds(spark, src).collect()
    assert {(r.Type, r.Beds) for r in got} == set(groups)
    for r in got:
        assert r.listings == len(groups[(r.Type, r.Beds)]) and r.p25 <= r.p50 <= r.p75
        _check_quantiles(groups[(r.Type, r.Beds)], [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)])
