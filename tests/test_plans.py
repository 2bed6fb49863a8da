"""Plan shape: filters reach the scan, no Python runs per row, no window sees all rows at once."""

from __future__ import annotations


from sandgrid.jobs import rentals, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_reports_push_the_scope_filter_and_prune_columns(spark, small_dir):
    plan = _plan(sales.avg_price_by_year_subtype(spark, small_dir))
    assert "PushedFilters: [" in plan and "property_sub_type_en" in plan.split("PushedFilters")[1][:400]
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "project_name_en" not in read_schema and "procedure_area" not in read_schema


def test_no_python_udf_in_any_report(spark, small_dir):
    for job in (sales.clean_sales, sales.median_worth_per_sqft_by_subtype, rentals.clean_rentals,
                rentals.rent_by_city_type, rentals.lowest_rents, rentals.listing_text_variants):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_numbering_gathers_only_per_partition_counts_in_one_task(spark, small_dir):
    lines = _plan(rentals.rentals_row_labels(spark, small_dir)).split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the table of row counts per partition (one row per partition) is gathered.
            assert "HashAggregate(keys=[__pid" in lines[i + 1]


def test_city_summary_aggregates_partially_before_the_shuffle(spark, small_dir):
    plan = _plan(rentals.city_rent_summary(spark, small_dir))
    assert plan.count("HashAggregate") >= 2
