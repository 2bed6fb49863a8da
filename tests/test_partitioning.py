"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from sandgrid.jobs import rentals, sales

from helpers import as_bag

JOBS = [sales.median_worth_per_sqft_by_subtype, sales.top_areas_by_sales_per_year, rentals.lowest_rents,
        rentals.rentals_row_labels, rentals.rental_rejects, rentals.rent_cube]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_for_one_and_many_shuffle_partitions(spark, small_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = as_bag(job(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        many = as_bag(job(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_dropping_duplicates_twice_changes_nothing(spark, small_dir):
    from sandgrid.plans.rentals import floor_and_dedupe, stage_rentals
    from sandgrid.sources.tables import read_rent_listings

    staged = stage_rentals(read_rent_listings(spark, f"{small_dir}/rent_listings.parquet"))
    once = floor_and_dedupe(staged)
    assert as_bag(once.collect()) == as_bag(once.dropDuplicates().collect())
