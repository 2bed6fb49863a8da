"""Near-duplicate rental advertisements.

Scrapers deliver the same property several times with small differences: words of the address
reordered or misspelt, the category text in another case, the rent changed by a few percent.
Instead of comparing listings pairwise (which explodes on a district with many listings), each
listing gets a canonical key and listings are grouped by it:

* address: lower-cased and split into words; a number belongs to the word before it (``tower 5``), a
  word that holds a digit (``b101``) stays as it is, any other word becomes its Soundex code; the
  words are then sorted without duplicates, so order and most misspellings vanish;
* bedrooms, bathrooms and the cleaned type and district.

Inside a key, rents that follow each other within ``tolerance`` form a chain, and a chain is cut
from its lowest rent up into groups that each span no more than ``tolerance``: a group starts at the
first rent beyond the span of the one before. Only the highest advertisement of a chain can be left
alone by that; it forms a group with those up to ``tolerance`` below it, which then stand in two
groups. Chains are found on logarithmic rent bands, of which a key has a bounded number however many
listings it has; only a chain wider than ``tolerance`` needs its distinct rents in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandgrid.functions.text import clean_text
from sandgrid.schemas import LISTING_COLUMNS
from sandgrid.session import materialise

RENT_TOLERANCE = 0.05


def _word_code(word: Column) -> Column:
    return F.when(word.rlike(r"\p{N}"), word).otherwise(F.soundex(word))


def address_key(address: Column | str) -> Column:
    """Order- and spelling-insensitive key of an address; null when it has no letter or digit."""
    text = F.lower(F.col(address) if isinstance(address, str) else address)
    spaced = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    bound = F.regexp_replace(spaced, r"(?<![^ ])([^ ]*\p{L}[^ ]*) (\p{N}+)(?![^ ])", "$1#$2")
    coded = F.transform(
        F.split(bound, " "),
        lambda w: F.when(
            w.contains("#"), F.concat_ws("#", _word_code(F.substring_index(w, "#", 1)), F.substring_index(w, "#", -1))
        ).otherwise(_word_code(w)),
    )
    return F.nullif(F.array_join(F.array_sort(F.array_distinct(coded)), " "), F.lit(""))


def _group_starts(rents: Column, widest: float) -> Column:
    """Lowest rent of each group, for the ascending ``rents`` of a chain."""
    return F.aggregate(
        rents,
        F.array().cast("array<double>"),
        lambda starts, rent: F.when(
            (F.size(starts) == 0) | (rent > F.element_at(starts, -1) * widest), F.concat(starts, F.array(rent))
        ).otherwise(starts),
    )


_KEY = ["address_key", "Beds", "Baths", "type_key", "location_key"]


def _advertisements(listings: DataFrame) -> DataFrame:
    """Distinct advertisements with their number of reposts and the key; those without an address are left out."""
    distinct = listings.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    keyed = distinct.withColumns(
        {"address_key": address_key("Address"), "type_key": clean_text("Type"), "location_key": clean_text("Location")}
    )
    return keyed.where(F.col("address_key").isNotNull())


def near_duplicate_groups(listings: DataFrame, tolerance: float = RENT_TOLERANCE) -> DataFrame:
    """One row per group of different advertisements that describe the same property.

    Columns: ``group_id``, the key, ``listings`` (rows), ``variants`` (distinct advertisements,
    comparing every listing column as delivered), ``addresses`` (distinct address texts),
    ``min_rent``, ``max_rent`` and two sample addresses (smallest and largest text). Plain reposts of
    one advertisement are no group. Advertisements without a positive rent are grouped among
    themselves by the key alone.
    """
    step = math.log1p(tolerance)
    widest = (1 + tolerance) * (1 + 1e-9)  # rents exactly ``tolerance`` apart belong together
    rent = F.when(F.col("Rent") > 0, F.col("Rent"))
    ads = _advertisements(listings).withColumns(
        {"__key": F.xxhash64(*_KEY), "__rent": rent, "__band": F.coalesce(F.floor(F.log(rent) / step), F.lit(-(1 << 40)))}
    )
    # Written once: bands, chains and groups are all made from these rows.
    used = ["Address", "copies", *_KEY, "__key", "__rent", "__band"]
    ads = materialise(ads.select(*used), "distinct-advertisements")
    # One row per key and band: two rents of one band are always within the tolerance.
    bands = ads.groupBy("__key", "__band").agg(
        F.min("__rent").alias("__lo"), F.max("__rent").alias("__hi"), F.count(F.lit(1)).alias("__ads")
    )
    by_rent = Window.partitionBy("__key").orderBy("__band")
    previous = F.lag("__hi").over(by_rent)
    starts = F.when(previous.isNull() | (F.col("__lo") > previous * widest), F.col("__band"))
    chain = Window.partitionBy("__key", "__chain")
    chains = (
        bands.withColumn("__start", starts)
        .withColumn("__chain", F.last("__start", ignorenulls=True).over(by_rent))
        .withColumns({"__base": F.min("__lo").over(chain), "__top": F.max("__hi").over(chain), "__total": F.sum("__ads").over(chain)})
        .where(F.col("__total") > 1)
        .select("__key", "__band", "__chain", "__base", "__top")
    )
    chained = ads.join(chains, ["__key", "__band"])
    cuts = (
        chained.where(F.col("__top") > F.col("__base") * widest)
        .groupBy("__key", "__chain", "__top", "__rent")
        .agg(F.count(F.lit(1)).alias("__ads"))
        .groupBy("__key", "__chain")
        .agg(
            _group_starts(F.sort_array(F.collect_list("__rent")), widest).alias("__starts"),
            F.max(F.when(F.col("__rent") == F.col("__top"), F.col("__ads"))).alias("__highest"),
        )
    )
    starts, rent, top = F.col("__starts"), F.col("__rent"), F.col("__top")
    own = F.when(starts.isNull(), 0).otherwise(F.size(F.filter(starts, lambda start: start <= rent)) - 1)
    alone = (F.element_at(starts, -1) == top) & (F.col("__highest") == 1)
    joins_highest = F.when(alone & (rent < top) & (rent * widest >= top), F.size(starts) - 1)
    groups = (
        chained.join(cuts, ["__key", "__chain"], "left")
        .withColumn("__part", F.explode(F.array_compact(F.array(own, joins_highest)).cast("array<long>")))
        .groupBy(*_KEY, "__chain", "__part")
        .agg(
            F.sum("copies").alias("listings"),
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct("Address").alias("addresses"),
            F.min("__rent").alias("min_rent"),
            F.max("__rent").alias("max_rent"),
            F.min("Address").alias("first_address"),
            F.max("Address").alias("last_address"),
        )
    )
    return groups.where(F.col("variants") > 1).select(
        F.xxhash64(*_KEY, "__chain", "__part").alias("group_id"),
        *_KEY,
        "listings",
        "variants",
        "addresses",
        "min_rent",
        "max_rent",
        "first_address",
        "last_address",
    )
