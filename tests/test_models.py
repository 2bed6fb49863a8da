"""Models are checked on held-out listings; near-duplicate grouping on made-up variants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sandgrid import schemas
from sandgrid.jobs.rentals import cleaned_listings
from sandgrid.plans import models, near_duplicates


def test_rent_model_beats_the_mean_on_held_out_listings(spark, data_root):
    clean = cleaned_listings(spark, f"{data_root}/sf0.01").where(F.col("Rent") > 0)
    train, test = clean.randomSplit([0.8, 0.2], seed=11)
    model = models.train_rent_model(train)
    scored = models.score_rents(model, test).select(F.log1p("Rent").alias("y"), F.log1p("predicted_rent").alias("p"))
    mean_y = train.select(F.avg(F.log1p("Rent"))).first()[0]
    sse, sst = scored.select(F.sum((F.col("y") - F.col("p")) ** 2), F.sum((F.col("y") - F.lit(mean_y)) ** 2)).first()
    assert 1 - sse / sst > 0.5


def test_category_classifier_beats_the_majority_label_on_held_out_listings(spark, data_root):
    clean = cleaned_listings(spark, f"{data_root}/sf0.01")
    train, test = clean.randomSplit([0.8, 0.2], seed=13)
    model = models.train_rent_category(train)
    labelled = models.label_rent_category(model, test).where(F.col("Rent_category").isin(*models.RENT_CATEGORIES))
    accuracy = labelled.select(F.avg((F.col("Rent_category") == F.col("predicted_category")).cast("double"))).first()[0]
    majority = train.groupBy("Rent_category").count().orderBy(F.desc("count")).first()[1] / train.count()
    assert accuracy > majority + 0.1


def test_location_clusters_assign_every_listing_to_its_nearest_centre(spark, data_root):
    clean = cleaned_listings(spark, f"{data_root}/sf0.001")
    out = models.location_clusters(clean, k=5)
    assert out.count() == clean.count()
    centres = {r.cluster_id: (r.centre_latitude, r.centre_longitude) for r in out.select("cluster_id", "centre_latitude", "centre_longitude").distinct().collect()}
    for r in out.limit(200).collect():
        d = {c: (r.Latitude - la) ** 2 + (r.Longitude - lo) ** 2 for c, (la, lo) in centres.items()}
        assert d[r.cluster_id] <= min(d.values()) + 1e-12


def _listing(addr, rent, **kw):
    # Made-up advertisement for the test.
    row = dict(Address=addr, Rent=rent, Beds=2, Baths=2, Type="Apartment", Area_in_sqft=1000.0, Rent_per_sqft=110.0,
               Rent_category="Medium", Frequency="Yearly", Furnishing="Unfurnished", Purpose="For Rent",
               Posted_date="2024-03-01", Age_of_listing_in_days=1, Location="Harbour Point", City="Dubai",
               Latitude=25.1, Longitude=55.2, scraped_at=dt.datetime(2024, 3, 10))
    row.update(kw)
    return tuple(row[f.name] for f in schemas.RENT_LISTINGS.fields)


def _groups(spark, rows):
    return near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, schemas.RENT_LISTINGS)).collect()


def test_near_duplicates_group_reordered_misspelt_and_repriced_ads(spark):
    # Made-up advertisements for the test.
    g, = _groups(spark, [
        _listing("Unit 12, Marina Tower, Dubai", 100000.0),
        _listing("Marina Tower Unit 12 Dubai", 102000.0, Type=" APARTMENT"),   # reordered, other case, +2%
        _listing("Unit 12, Marena Tower, Dubai", 100000.0),                    # misspelt
        _listing("Unit 12, Marina Tower, Dubai", 100000.0, Posted_date="2024-03-05"),  # repost
        _listing("Unit 12, Marina Tower, Dubai", 150000.0),                    # rent far off: another group
        _listing("Unit 12, Marina Tower, Dubai", 100000.0, Beds=3),           # another property
        _listing("Unit 99, Marina Tower, Dubai", 100000.0),                    # another unit
    ])
    assert (g.listings, g.variants, g.addresses, g.min_rent, g.max_rent) == (4, 3, 3, 100000.0, 102000.0)


def test_different_units_and_plain_reposts_are_no_near_duplicates(spark):
    # Made-up advertisements for the test.
    assert _groups(spark, [
        _listing("Unit 5, Tower 12", 100000.0),
        _listing("Unit 12, Tower 5", 100000.0),
        _listing("B101 Marina", 100000.0),
        _listing("B102 Marina", 100000.0),
        _listing("Quay House", 100000.0),
        _listing("Quay House", 100000.0, Posted_date="2024-03-05"),
        _listing(None, 100000.0),
        _listing("-", 101000.0),
    ]) == []


def test_a_long_chain_of_rents_is_cut_into_narrow_groups(spark):
    # Made-up advertisements for the test.
    rents = [100000.0 * 1.02**i for i in range(30)]
    groups = _groups(spark, [_listing("Quay House", r) for r in rents])
    assert sum(g.variants for g in groups) >= 28
    assert all(g.max_rent <= g.min_rent * 1.05 * (1 + 1e-9) for g in groups)
    edge, = _groups(spark, [_listing("Quay House", 100000.0), _listing("Quay House", 105000.0)])
    assert edge.variants == 2


def test_no_advertisement_with_a_close_rent_is_lost_between_groups(spark):
    # Made-up advertisements for the test.
    def spans(*rents):
        return sorted((g.min_rent, g.max_rent, g.variants) for g in _groups(spark, [_listing("Quay House", r) for r in rents]))

    assert spans(100.0, 104.0, 108.5, 112.0) == [(100.0, 104.0, 2), (108.5, 112.0, 2)]
    assert spans(100.0, 104.0, 108.0) == [(100.0, 104.0, 2), (104.0, 108.0, 2)]


def test_advertisements_without_a_rent_are_grouped_among_themselves(spark):
    # Made-up advertisements for the test.
    g, = _groups(spark, [_listing("Quay House", None), _listing("House, Quay", 0.0), _listing("Quay House", 90000.0)])
    assert (g.variants, g.min_rent, g.max_rent) == (2, None, None)
