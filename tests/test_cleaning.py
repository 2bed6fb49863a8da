"""Sales and rental cleaning rules on small made-up rows, one case per semantic trap."""

from __future__ import annotations

from pyspark.sql import functions as F

from sandgrid import schemas
from sandgrid.operators.filters import delete_not_in, exclude_value
from sandgrid.plans import rentals, sales
from sandgrid.sources.tables import nan_as_null


def _valuations(spark, rows):
    # Made-up valuation rows for the test; each dict overrides a plain in-scope sale.
    full = [dict(procedure_id=i, instance_date="2020-03-04", area_id=1, area_name_en="north gate",
                 property_type_en="Unit", property_sub_type_en="Flat", row_status_code="COMPLETED",
                 procedure_area=900.0, actual_area=1000.0, actual_worth=367000.0, project_name_en=None) | r
            for i, r in enumerate(rows, start=1)]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.VALUATIONS.fields) for r in full], schemas.VALUATIONS)


def _listing_rows(spark, rows):
    # Made-up listing rows for the test; each dict overrides a plain Dubai listing.
    base = dict(Address="Unit 1, Tower 2, Harbour Point, Dubai", Rent=110100.0, Beds=2, Baths=2, Type="Apartment",
                Area_in_sqft=1000.0, Rent_per_sqft=110.1, Rent_category="Medium", Frequency="Yearly",
                Furnishing="Unfurnished", Purpose="For Rent", Posted_date="2024-01-01", Age_of_listing_in_days=3,
                Location="Harbour Point", City="Dubai", Latitude=25.1, Longitude=55.2, scraped_at=None)
    full = [base | r for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.RENT_LISTINGS.fields) for r in full],
                                 schemas.RENT_LISTINGS)


def test_not_equal_keeps_null_types(spark):
    df = spark.createDataFrame([("Land",), ("Unit",), (None,)], "property_type_en string")
    assert sorted(exclude_value(df, "property_type_en", "Land").collect(), key=repr) == sorted(
        [("Unit",), (None,)], key=repr)


def test_city_delete_keeps_null_and_exact_dubai_only(spark):
    df = spark.createDataFrame([("Dubai",), ("dubai",), ("Sharjah",), (None,), (" Dubai ",)], "City string")
    assert sorted(r[0] or "" for r in delete_not_in(df, "City", ["Dubai"]).collect()) == ["", "Dubai"]


def test_sales_cleaning_steps_in_order(spark):
    df = _valuations(spark, [
        {},                                               # kept
        {"property_type_en": "Land"},                     # excluded type
        {"property_sub_type_en": " flat "},               # raw text is out of scope
        {"instance_date": "31-2-2020"},                    # not a real date
        {"actual_worth": None},                            # missing worth
        {"actual_worth": float("nan")},                    # NaN counts as missing
        {"property_type_en": None},                        # null type survives step 1 but not step 5
        {"row_status_code": None, "area_name_en": "\tal barsha-south 1st "},
        {"actual_area": 0.0},
    ])
    out = {r.procedure_id: r for r in sales.clean_sales(nan_as_null(df)).collect()}
    assert sorted(out) == [1, 8, 9]
    assert out[1].actual_worth == 100000.0 and out[1].worth_per_sqft == 100.0
    assert out[1].instance_date == "03/04/2020" and out[1].row_status_code == "Completed"
    assert out[8].row_status_code == "Nan" and out[8].area_name_en == "Al Barsha-South 1St"
    assert out[9].worth_per_sqft is None


def test_incomplete_report_branches_off_before_conversion(spark):
    df = _valuations(spark, [{"row_status_code": "COMMITTED", "actual_worth": None},
                             {"row_status_code": "ENTERED"}, {"row_status_code": "committed"}])
    dated = sales.with_parsed_dates(sales.scope_sales(nan_as_null(df)))
    out = sorted(sales.incomplete_sales(dated).collect(), key=lambda r: r.procedure_id)
    assert [(r.procedure_id, r.actual_worth) for r in out] == [(1, None), (2, 367000.0)]


def test_labels_are_given_before_null_removal(spark):
    df = _valuations(spark, [{}, {"actual_worth": None}, {}])
    out = sales.label_rows_before_null_removal(df, partitions=2).select("row_label", "procedure_id").collect()
    assert sorted(tuple(r) for r in out) == [(1, 1), (3, 3)]


def test_rejects_and_clean_rows_make_up_the_input(spark):
    df = _valuations(spark, [{}, {"property_type_en": "Land"}, {"property_sub_type_en": None},
                             {"instance_date": "TBD"}, {"actual_worth": float("nan")}, {"property_type_en": None},
                             {"area_name_en": None}])
    rejects = {r.procedure_id: r.reason for r in sales.sales_rejects(df).collect()}
    assert rejects == {2: "land", 3: "sub_type", 4: "date", 5: "worth", 6: "type", 7: "area_name"}
    assert sales.clean_sales(nan_as_null(df)).count() + len(rejects) == df.count()


def test_prepare_sales_puts_year_second_and_reads_exported_text(spark):
    clean = sales.clean_sales(_valuations(spark, [{"instance_date": "12/31/2019"}]))
    out = sales.prepare_sales(clean)
    assert out.columns[:3] == ["procedure_id", "year", "instance_date"]
    assert out.first().year == 2019


def test_staging_converts_and_keeps_null_city(spark):
    df = _listing_rows(spark, [{}, {"City": None}, {"City": "dubai"}, {"Rent": float("nan")}])
    staged = rentals.stage_rentals(nan_as_null(df)).collect()
    assert len(staged) == 3
    assert sorted((r.Rent or 0) for r in staged) == [0, 30000.0, 30000.0]
    assert "Posted_date" not in rentals.stage_rentals(df).columns


def test_reposts_collapse_but_case_variants_stay_separate_rows(spark):
    df = _listing_rows(spark, [{}, {"Posted_date": "2024-02-02"}, {"Type": "APARTMENT"}, {"Latitude": None},
                           {"Rent": 36700.0}])
    clean = rentals.clean_rentals(rentals.stage_rentals(df)).collect()
    assert len(clean) == 2
    assert {r.Type for r in clean} == {"Apartment"}


def test_rent_per_room_counts_zero_as_one(spark):
    df = _listing_rows(spark, [{"Beds": 0, "Baths": None}])
    row = rentals.clean_rentals(rentals.stage_rentals(df)).first()
    assert row.Rent_per_bed == 30000.0 and row.Rent_per_bath is None


def test_average_rent_ignores_the_floor_and_summary_rounds_half_away(spark):
    df = _listing_rows(spark, [{"Rent": 36700.0}, {"Rent": 110100.0}])
    staged = rentals.stage_rentals(df)
    assert rentals.average_rent(staged).first()[0] == 20000.0
    assert rentals.at_least(staged, "Rent", rentals.RENT_FLOOR).count() == 1
    rounded = spark.createDataFrame([(2.5,), (-2.5,)], "x double").select(F.round("x", 0)).collect()
    assert [r[0] for r in rounded] == [3.0, -3.0]


def test_lowest_rents_put_the_null_group_first_and_keep_thirty(spark):
    rows = [{"Rent": float(1000 * (i + 1)), "Address": f"a{i}"} for i in range(40)] + [{"Rent": None}, {"Rent": None}]
    staged = rentals.stage_rentals(nan_as_null(_listing_rows(spark, rows)))
    out = rentals.lowest_rents(staged).collect()
    assert len(out) == 30
    assert out[0].Rent is None and out[0].Count == 2
    assert [r.Rent for r in out[1:4]] == [1000 / 3.67, 2000 / 3.67, 3000 / 3.67]


def test_rental_rejects_law(spark):
    df = _listing_rows(spark, [{}, {}, {}, {"City": "Sharjah"}, {"Rent": 1000.0}, {"Latitude": None}, {"Longitude": None}])
    rejects = rentals.rental_rejects(df).groupBy("reason").count().collect()
    assert dict(tuple(r) for r in rejects) == {"city": 1, "rent": 1, "duplicate": 2, "coordinates": 2}
    assert rentals.clean_rentals(rentals.stage_rentals(df)).count() == 1


def test_redelivered_keys_are_counted_and_compared_as_whole_rows(spark):
    nan = float("nan")
    # Made-up deliveries for the test: key, district, worth.
    rows = [(1, "A", 1.0), (2, "A", nan), (2, "A", nan), (3, "A", 1.0), (3, "B", 1.0), (3, "A", 1.0),
            (None, None, None), (None, None, None), (4, None, 1.0), (4, "A", 1.0)]
    df = spark.createDataFrame(rows, "procedure_id long, area_name_en string, actual_worth double")
    got = {tuple(r) for r in sales.redelivered(df).collect()}
    assert got == {(2, 2, True), (3, 3, False), (None, 2, True), (4, 2, False)}
