"""Streaming pipelines: files landing over several runs, restarts on one checkpoint, late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

import pytest

from helpers import as_bag
from sandgrid import schemas
from sandgrid.jobs import rentals as rental_jobs
from sandgrid.jobs import sales, streams
from sandgrid.plans import rentals
from sandgrid.sources.tables import nan_as_null
from sandgrid.streaming import pipelines as p

LISTING_ARROW = pa.schema([
    ("Address", pa.string()), ("Rent", pa.float64()), ("Beds", pa.int32()), ("Baths", pa.int32()),
    ("Type", pa.string()), ("Area_in_sqft", pa.float64()), ("Rent_per_sqft", pa.float64()),
    ("Rent_category", pa.string()), ("Frequency", pa.string()), ("Furnishing", pa.string()),
    ("Purpose", pa.string()), ("Posted_date", pa.string()), ("Age_of_listing_in_days", pa.int32()),
    ("Location", pa.string()), ("City", pa.string()), ("Latitude", pa.float64()), ("Longitude", pa.float64()),
    ("scraped_at", pa.timestamp("us")),
])


def _listing(i, **kw):
    # Made-up scraped advertisement for the test.
    row = dict(Address=f"Unit {i}, Tower 1, Harbour Point, Dubai", Rent=110100.0 + i, Beds=2, Baths=2,
               Type="Apartment", Area_in_sqft=1000.0, Rent_per_sqft=110.0, Rent_category="Medium",
               Frequency="Yearly", Furnishing="Unfurnished", Purpose="For Rent", Posted_date="2024-03-01",
               Age_of_listing_in_days=1, Location="Harbour Point", City="Dubai", Latitude=25.1, Longitude=55.2,
               scraped_at=dt.datetime(2024, 3, 10, 12, 0))
    row.update(kw)
    return row


def _land(folder, name, rows):
    pq.write_table(pa.Table.from_pylist(rows, schema=LISTING_ARROW), os.path.join(folder, name))


def _batches():
    first = [_listing(1), _listing(2, City=" Dubai "), _listing(3, City=None, Rent=float("nan")),
             _listing(4), _listing(4)]  # a repeated row
    late = [_listing(5, scraped_at=dt.datetime(2024, 3, 1, 8, 0)),  # stamped days before rows already seen
            _listing(1, Posted_date="2024-02-20", scraped_at=dt.datetime(2024, 2, 25, 9, 0))]  # repost, earlier
    return first, late


def test_staging_stream_survives_a_restart_and_writes_each_row_once(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "landing")
    os.makedirs(src)
    first, late = _batches()
    _land(src, "a.parquet", first)
    target, ckpt = os.path.join(work, "staged"), os.path.join(work, "ckpt")
    p.stage_rentals_stream(p.read_stream(spark, src, schemas.RENT_LISTINGS), target, ckpt)
    _land(src, "b.parquet", late)
    # A second run on the same checkpoint picks up only the new file.
    p.stage_rentals_stream(p.read_stream(spark, src, schemas.RENT_LISTINGS), target, ckpt)
    p.stage_rentals_stream(p.read_stream(spark, src, schemas.RENT_LISTINGS), target, ckpt)
    got = sorted(map(tuple, spark.read.schema(schemas.STAGED_RENTALS).parquet(target).collect()), key=repr)
    everything = spark.read.schema(schemas.RENT_LISTINGS).parquet(src)
    want = sorted(map(tuple, rentals.stage_rentals(nan_as_null(everything)).collect()), key=repr)
    assert got == want and len(got) == 6


def test_day_counts_include_late_rows_and_do_not_double_count_on_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "landing")
    os.makedirs(src)
    first, late = _batches()
    _land(src, "a.parquet", first)
    target, ckpt = os.path.join(work, "counts"), os.path.join(work, "ckpt")
    p.listing_counts_by_day_stream(p.read_stream(spark, src, schemas.RENT_LISTINGS), target, ckpt)
    _land(src, "b.parquet", late)
    p.listing_counts_by_day_stream(p.read_stream(spark, src, schemas.RENT_LISTINGS), target, ckpt)
    p.listing_counts_by_day_stream(p.read_stream(spark, src, schemas.RENT_LISTINGS), target, ckpt)
    got = {(r.window_start.date(), r.City): r.listings for r in p.read_result(spark, target, p.DAY_COUNTS, p.DAY_COUNT_KEYS).collect()}
    assert got == {(dt.date(2024, 3, 10), "Dubai"): 4, (dt.date(2024, 3, 10), None): 1,
                   (dt.date(2024, 3, 1), "Dubai"): 1, (dt.date(2024, 2, 25), "Dubai"): 1}


def test_dedup_stream_keeps_the_earliest_sighting_of_each_listing(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "landing")
    os.makedirs(src)
    first, late = _batches()
    _land(src, "a.parquet", first)
    target, ckpt = os.path.join(work, "seen"), os.path.join(work, "ckpt")
    p.dedup_listings_stream(p.read_stream(spark, src, schemas.RENT_LISTINGS), target, ckpt)
    _land(src, "b.parquet", late)
    p.dedup_listings_stream(p.read_stream(spark, src, schemas.RENT_LISTINGS), target, ckpt)
    rows = p.read_result(spark, target, p.FIRST_SEEN, p.FIRST_SEEN_KEYS).collect()
    assert len(rows) == 5
    unit1 = [r for r in rows if r.Address.startswith("Unit 1,")][0]
    assert unit1.first_scraped_at == dt.datetime(2024, 2, 25, 9, 0) and unit1.first_posted == "2024-02-20"


VALUATION_ARROW = pa.schema([
    ("procedure_id", pa.int64()), ("instance_date", pa.string()), ("area_id", pa.int64()),
    ("area_name_en", pa.string()), ("property_type_en", pa.string()), ("property_sub_type_en", pa.string()),
    ("row_status_code", pa.string()), ("procedure_area", pa.float64()), ("actual_area", pa.float64()),
    ("actual_worth", pa.float64()), ("project_name_en", pa.string()),
])


def _valuation(i, **kw):
    # Made-up registry valuation for the test.
    row = dict(procedure_id=i, instance_date="2024-01-15", area_id=1, area_name_en=" harbour point",
               property_type_en="Unit", property_sub_type_en="Flat", row_status_code="COMPLETED",
               procedure_area=900.0, actual_area=1000.0, actual_worth=367000.0, project_name_en=None)
    row.update(kw)
    return row


def test_sales_streams_match_the_batch_jobs_after_a_restart(spark):
    from sandgrid.plans import sales

    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "landing")
    os.makedirs(src)
    first = [_valuation(1), _valuation(2, row_status_code="COMMITTED"), _valuation(3, property_type_en="Land"),
             _valuation(4, instance_date="TBD")]
    late = [_valuation(5, instance_date="3/2/2023", area_name_en="HARBOUR POINT"), _valuation(1)]
    _land_rows(src, "a.parquet", first, VALUATION_ARROW)
    ck1, ck2 = os.path.join(work, "ck1"), os.path.join(work, "ck2")
    clean_t, side_t, vol_t = (os.path.join(work, n) for n in ("clean", "side", "volume"))
    for rows, name in ((None, None), (late, "b.parquet")):
        if rows:
            _land_rows(src, name, rows, VALUATION_ARROW)
        p.clean_sales_stream(p.read_stream(spark, src, schemas.VALUATIONS), clean_t, side_t, ck1)
        p.sales_monthly_volume_stream(p.read_stream(spark, src, schemas.VALUATIONS), vol_t, ck2)
    everything = nan_as_null(spark.read.schema(schemas.VALUATIONS).parquet(src))
    got = sorted(map(tuple, p.read_batches(spark, clean_t, schemas.CLEAN_SALES).collect()), key=repr)
    assert got == sorted(map(tuple, sales.clean_sales(everything).collect()), key=repr) and len(got) == 4
    side = p.read_batches(spark, side_t, schemas.VALUATIONS).collect()
    assert [r.procedure_id for r in side] == [2]
    volume = {(r.area_name_en, r.month): (r.sales_count, r.total_worth) for r in
              p.read_result(spark, vol_t, p.MONTHLY_VOLUME, p.MONTHLY_VOLUME_KEYS).collect()}
    assert volume == {("Harbour Point", dt.date(2024, 1, 1)): (3, 300000.0),
                      ("Harbour Point", dt.date(2023, 3, 1)): (1, 100000.0)}


def _land_rows(folder, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, name))


def test_a_folded_result_reads_the_same_and_takes_later_batches(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, target, ckpt = (os.path.join(work, name) for name in ("landing", "counts", "ckpt"))
    os.makedirs(src)

    def counts():
        return sorted(map(tuple, p.read_result(spark, target, p.DAY_COUNTS, p.DAY_COUNT_KEYS).collect()), key=repr)

    assert counts() == []
    p.fold_result(spark, target, p.DAY_COUNTS, p.DAY_COUNT_KEYS)
    for name, rows in zip(("a.parquet", "b.parquet"), _batches(), strict=True):
        _land(src, name, rows)
        p.listing_counts_by_day_stream(p.read_stream(spark, src, schemas.RENT_LISTINGS), target, ckpt)
        before = counts()
        for _ in range(2):
            p.fold_result(spark, target, p.DAY_COUNTS, p.DAY_COUNT_KEYS)
            assert counts() == before
        files = p.read_result(spark, target, p.DAY_COUNTS, p.DAY_COUNT_KEYS).inputFiles()
        assert files and all("counts-folded" in file for file in files)
    assert sum(row[-1] for row in counts()) == 7


def test_ended_listings_are_corrected_by_late_rows_and_survive_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, target, ckpt = (os.path.join(work, name) for name in ("landing", "stretches", "ckpt"))
    os.makedirs(src)

    def seen(i: int, *days: int) -> list[dict]:
        return [_listing(i, Beds=None, scraped_at=dt.datetime(2024, 1, 1) + dt.timedelta(days=day)) for day in days]

    def land_and_read(name: str, rows: list[dict]) -> set[tuple]:
        _land(src, name, rows)
        # Every run starts anew from the checkpoint.
        p.listing_stretches_stream(p.read_stream(spark, src, schemas.RENT_LISTINGS), target, ckpt)
        start = dt.datetime(2024, 1, 1)
        found = p.read_ended_listings(spark, target).collect()
        return {(int(r.Rent - 110100), (r.first_seen - start).days, (r.last_seen - start).days, r.sightings) for r in found}

    assert land_and_read("a.parquet", seen(1, 0, 0, 30) + seen(2, 5, 36)) == {(2, 5, 5, 1)}
    # Exactly 30 days without a sighting are no end yet.
    assert land_and_read("b.parquet", seen(3, 60)) == {(2, 5, 5, 1)}
    assert land_and_read("c.parquet", seen(3, 67)) == {(1, 0, 30, 3), (2, 5, 5, 1), (2, 36, 36, 1)}
    p.fold_listing_stretches(spark, target)
    # Late rows join the two stretches of one advertisement and withdraw the end of another.
    assert land_and_read("d.parquet", seen(2, 20) + seen(1, 50)) == {(2, 5, 36, 3)}
    p.fold_listing_stretches(spark, target)
    assert land_and_read("e.parquet", seen(4, 200)) == {(1, 0, 50, 4), (2, 5, 36, 3), (3, 60, 67, 2)}


@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_read_landed_tables_that_are_files_or_folders(spark, as_folder):
    landed = tempfile.mkdtemp(prefix="stream-test-")
    # Made-up valuation for the test.
    sale = dict(procedure_id=1, instance_date="2021-03-05", area_id=7, area_name_en="Al Barsha", property_type_en="Unit",
                property_sub_type_en="Flat", row_status_code="COMMITTED", procedure_area=90.0, actual_area=90.0,
                actual_worth=367000.0, project_name_en="Tower 1")
    sales_rows = [{f.name: sale.get(f.name) for f in schemas.VALUATIONS.fields} | {"procedure_id": i} for i in range(4)]
    tables = {
        "valuations": spark.createDataFrame(sales_rows, schemas.VALUATIONS).toArrow(),
        "rent_listings": pa.Table.from_pylist(_batches()[0], schema=LISTING_ARROW),
    }
    for name, table in tables.items():
        path = os.path.join(landed, f"{name}.parquet")
        if as_folder:
            os.makedirs(path)
            pq.write_table(table.slice(0, 2), os.path.join(path, "part-0.parquet"))
            pq.write_table(table.slice(2), os.path.join(path, "part-1.parquet"))
        else:
            pq.write_table(table, path)
    cleaned = streams.stream_clean_sales(spark, landed).collect()
    assert len(cleaned) == 4 and as_bag(cleaned) == as_bag(sales.clean_sales(spark, landed).collect())
    staged = streams.stream_stage_rentals(spark, landed).collect()
    assert len(staged) == 4 and as_bag(staged) == as_bag(rental_jobs.stage_rentals(spark, landed).collect())
