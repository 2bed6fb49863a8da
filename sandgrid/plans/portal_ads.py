"""Matching partner-portal advertisements with scraped listings of the same home.

Two advertisements can only show the same home if district, type, bedrooms, bathrooms and all numbers
of the address agree, so these form an exact join key: the next unit number, or unit and tower the
other way round, never meet. The letters of the address may differ by a few edits. Spellings are
compared once each, and only those that share one of their rarest-by-hash letter pairs and have about
the same length (see :func:`letter_pairs`), not every spelling of a district with every other one.

Rents are compared within neighbouring bands as wide as the tolerance, after equal (spelling, rent)
pairs have been counted, so reposts of one advertisement cost one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandgrid.session import materialise

MAX_EDITS = 2
#: Rents match when ``RENT_PARTS`` times their difference is at most the higher one.
RENT_PARTS = 20


def _letters_and_digits(text: str) -> Column:
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", "")


def home_key(rows: DataFrame) -> Column:
    """District, type, rooms and the numbers of the address as one text; missing rooms count as equal."""
    numbers = F.array_join(F.regexp_extract_all(_letters_and_digits("Address"), F.lit(r"(\p{Nd}+)"), 1), " ")
    rooms = [F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in ("Beds", "Baths")]
    return F.concat_ws("|", _letters_and_digits("Location"), _letters_and_digits("Type"), *rooms, numbers)


def letter_pairs(letters: Column, edits: int = MAX_EDITS) -> Column:
    """Hashes under which texts within ``edits`` edits of each other always meet.

    An edit changes at most two of the letter pairs of a text. So of the first ``2 * edits + 1`` distinct
    pairs in hash order, two such texts share at least one. Texts with few distinct pairs might share
    none; they all get one more hash.
    """
    characters = F.split(F.concat(F.lit("^"), letters, F.lit("$")), "")
    # The last character has no partner, which gives a null.
    pairs = F.array_compact(F.zip_with(characters, F.slice(characters, 2, (1 << 31) - 1), lambda a, b: F.concat(a, b)))
    distinct = F.array_sort(F.array_distinct(F.transform(pairs, lambda pair: F.xxhash64(pair))))
    few = F.when(F.size(distinct) <= 4 * edits, F.array(F.lit(0).cast("long"))).otherwise(F.array().cast("array<long>"))
    return F.concat(F.slice(distinct, 1, 2 * edits + 1), few)


def _rent_band(rent: Column) -> Column:
    # Rents that match lie in the same band or in neighbouring ones; 0 only matches 0.
    return F.when(rent > 0, F.floor(F.log(rent) / math.log(RENT_PARTS / (RENT_PARTS - 1)))).otherwise(F.lit(-(1 << 40)))


def _spelled(rows: DataFrame) -> DataFrame:
    letters = F.regexp_replace(_letters_and_digits("Address"), r"\p{Nd}", "")
    return rows.withColumns({"__home": home_key(rows), "__letters": letters})


def _similar_spellings(ads: DataFrame, listings: DataFrame, edits: int) -> DataFrame:
    """Spellings of one home within ``edits`` edits: ``__home``, ``__ad_letters``, ``__letters``, ``edits``."""

    def hashed(rows: DataFrame, name: str) -> DataFrame:
        distinct = rows.select("__home", F.col("__letters").alias(name)).distinct()
        return distinct.withColumn(f"{name}_pairs", letter_pairs(F.col(name), edits))

    left, right = hashed(ads, "__ad_letters"), hashed(listings, "__letters")
    met = left.withColumn("__pair", F.explode("__ad_letters_pairs")).join(
        right.withColumn("__pair", F.explode("__letters_pairs")), ["__home", "__pair"]
    )
    # Texts that share several pairs count at the first one only.
    first = F.array_min(F.array_intersect("__ad_letters_pairs", "__letters_pairs"))
    near = F.abs(F.length("__ad_letters") - F.length("__letters")) <= edits
    compared = met.where(near & (F.col("__pair") == first)).withColumn(
        "edits", F.levenshtein(F.col("__ad_letters"), F.col("__letters"), edits)
    )
    return compared.where(F.col("edits") >= 0).select("__home", "__ad_letters", "__letters", "edits")


def match_portal_ads(ads: DataFrame, listings: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """One row per advertisement of ``ads`` with its number of matching ``listings`` and the best of them.

    The best match has the fewest edits, then the closest rent, then the smallest address, then the
    lowest rent. Rents that are missing or negative match nothing.
    """
    # Written once each: spellings, rents and the result are read from them.
    ads = materialise(_spelled(ads).select("ad_id", "portal", "Rent", "__home", "__letters"), "portal-ads")
    priced = ads.where(F.col("Rent") >= 0).select("__home", F.col("__letters").alias("__ad_letters"), F.col("Rent").alias("__ad_rent")).distinct()
    offers = (
        _spelled(listings.where(F.col("Rent") >= 0))
        .groupBy("__home", "__letters", "Rent")
        .agg(F.count(F.lit(1)).alias("__rows"), F.min("Address").alias("Address"))
    )
    offers = materialise(offers.join(priced.select("__home").distinct(), "__home", "left_semi"), "portal-offers")
    similar = _similar_spellings(ads.where(F.col("Rent") >= 0), offers, edits)
    band = _rent_band(F.col("__ad_rent"))
    difference = F.abs(F.col("__ad_rent") - F.col("Rent"))
    best = F.min(F.struct("edits", difference.alias("difference"), "Address", "Rent"))
    matches = (
        priced.join(similar, ["__home", "__ad_letters"])
        .withColumn("__band", F.explode(F.array(band - 1, band, band + 1)))
        .join(offers.withColumn("__band", _rent_band(F.col("Rent"))), ["__home", "__letters", "__band"])
        .where(RENT_PARTS * difference <= F.greatest("__ad_rent", "Rent"))
        .groupBy("__home", F.col("__ad_letters").alias("__letters"), F.col("__ad_rent").alias("Rent"))
        .agg(F.sum("__rows").alias("listings"), best.alias("__best"))
    )
    return ads.join(matches, ["__home", "__letters", "Rent"], "left").select(
        "ad_id",
        "portal",
        F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
        F.col("__best.edits").alias("edits"),
        F.col("__best.Address").alias("listing_address"),
        F.col("__best.Rent").alias("listing_rent"),
    )
