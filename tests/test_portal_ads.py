"""Matches between portal advertisements and listings, on made-up homes and against all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sandgrid.plans.portal_ads import letter_pairs, match_portal_ads
from sandgrid.schemas import PORTAL_ADS, RENT_LISTINGS

HOME = "Unit 12, Tower 3, Coral Bay, Dubai"


def _ads(spark, rows):
    full = [(i, "Portal", address, rent, beds, 2, kind, 900.0, place, "Dubai") for i, (address, rent, beds, kind, place) in enumerate(rows)]
    return spark.createDataFrame(full, PORTAL_ADS)


def _listings(spark, rows):
    blank = dict.fromkeys(RENT_LISTINGS.fieldNames())
    full = [blank | {"Address": a, "Rent": r, "Beds": b, "Baths": 2, "Type": k, "Location": p} for a, r, b, k, p in rows]
    return spark.createDataFrame([tuple(row.values()) for row in full], RENT_LISTINGS)


@pytest.mark.parametrize("ad,matches", [
    ((HOME, 100.0, 2, "Apartment", "Coral Bay"), True),
    (("UNIT 12 - tower 3 -- Corl  Bay / Dubay", 105.0, 2, " APARTMENT\n", "coral-bay"), True),
    (("Unit 12, Towr 3, Corl Bay, Dubay", 100.0, 2, "Apartment", "Coral Bay"), False),
    (("Unit 13, Tower 3, Coral Bay, Dubai", 100.0, 2, "Apartment", "Coral Bay"), False),
    (("Unit 3, Tower 12, Coral Bay, Dubai", 100.0, 2, "Apartment", "Coral Bay"), False),
    ((HOME, 105.3, 2, "Apartment", "Coral Bay"), False),
    ((HOME, None, 2, "Apartment", "Coral Bay"), False),
    ((HOME, float("nan"), 2, "Apartment", "Coral Bay"), False),
    ((HOME, 100.0, None, "Apartment", "Coral Bay"), False),
    ((HOME, 100.0, 2, "Villa", "Coral Bay"), False),
])
def test_what_counts_as_the_same_home(spark, ad, matches):
    listings = _listings(spark, [(HOME, 100.0, 2, "Apartment", "Coral Bay")] * 3)
    ads = _ads(spark, [ad]).withColumn("Rent", F.nanvl("Rent", F.lit(None).cast("double")))
    row = match_portal_ads(ads, listings).first()
    assert row.listings == (3 if matches else 0)
    assert (row.listing_address == HOME) == matches


def test_the_best_match(spark):
    homes = [("Tower 3, Coral Bay", 99.0), ("tower 3 coral bay", 101.0), ("Tower 3, Coral Bai", 100.0), ("TOWER 3, Coral Bay", 101.0), (None, 100.0)]
    listings = _listings(spark, [(address, rent, None, "Villa", "Coral") for address, rent in homes])
    rows = match_portal_ads(_ads(spark, [("Tower 3 Coral Bay", 100.0, None, "Villa", "Coral"), (None, 0.0, 1, "Villa", "Coral")]), listings)
    best, none = sorted(rows.collect())
    assert (best.listings, best.edits, best.listing_address, best.listing_rent) == (4, 0, "TOWER 3, Coral Bay", 101.0)
    assert (none.listings, none.edits) == (0, None)


def test_texts_within_two_edits_share_a_letter_pair(spark):
    rnd = random.Random(9)

    def edited(text: str) -> str:
        for _ in range(rnd.randint(0, 2)):
            i = rnd.randint(0, len(text))
            text = text[:i] + rnd.choice(["", "a", "b", "é"]) + text[i + rnd.randint(0, 1) :]
        return text

    texts = ["".join(rnd.choices("abcdefghé"[: rnd.randint(1, 9)], k=rnd.randint(0, 30))) for _ in range(3000)]
    pairs = spark.createDataFrame([(t, edited(t)) for t in texts], "a string, b string").where(F.levenshtein("a", "b") <= 2)
    apart = pairs.where(F.size(F.array_intersect(letter_pairs(F.col("a")), letter_pairs(F.col("b")))) == 0)
    assert pairs.count() > 2500 and apart.collect() == []
