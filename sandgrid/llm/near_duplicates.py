"""Join documents whose word shingles overlap, and group them.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. The join
works in three steps, none of which looks at all pairs:

1. Every set keeps its smallest hashes as a sketch. A similar pair shares many of them, so it also
   shares one of each document's *rarest* ones. Documents that share a rare hash form candidate
   groups; text that thousands of otherwise different documents have in common doesn't tie them.
2. In each candidate group a signature tree (:mod:`sandgrid.llm.signature_tree`) finds the similar
   pairs and compares their exact sets. Large groups are cut into blocks. Blocks are joined first
   with a few members that every block sees. What is then still apart meets block by block, either
   in the whole group or only among the documents of each rare hash, whichever reads less text: many
   documents that are chained by different passages meet only those with the same passage.
3. The links make connected components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sandgrid.llm.components import connected_components
from sandgrid.llm.hashing import shingle_set
from sandgrid.llm.signature_tree import Links, SignatureTree
from sandgrid.session import materialise, table_path

SHINGLE_WORDS = 5
#: Smallest similarity of a link, in percent.
MIN_PERCENT = 75
SKETCH = 64
#: Chance that a sketch misses a link at the threshold; hash collisions are of the same order.
MISS = 1e-14
#: Most documents and shingles of a block, which one task holds in memory with another.
BLOCK_DOCUMENTS = 1500
BLOCK_SHINGLES = 3_000_000
#: Members of a large group that every one of its blocks sees.
PIVOTS = 32


def sketch_overlap(percent: int, size: int = SKETCH) -> int:
    """How many of ``size`` sketch hashes a pair at the threshold shares, but for a chance of MISS."""
    p, below = percent / 100, 0.0
    for k in range(size + 1):
        below += math.comb(size, k) * p**k * (1 - p) ** (size - k)
        if below > MISS:
            return max(1, k)
    return size


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes, keys, sketches = batch.column(0), [], [], []
        for text in batch.column(1):
            found = shingle_set((text.as_py() or "").encode(), words)
            sizes.append(len(found))
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            sketches.append(found[:SKETCH].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_id", "sketch"],
        )


def _rare_hashes(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and ``key``, the rarest sketch hashes of each set: a similar pair shares one of them.

    A pair shares at least ``need`` sketch hashes. So in any order of hashes, here from rare to
    frequent, it shares one among the first ``size - need + 1`` of either sketch.
    """
    keys = sets.select("doc_id", "n_shingles", F.size("sketch").alias("size"), F.explode("sketch").alias("key"))
    repeated = keys.groupBy("key").agg(F.count("*").alias("uses")).filter("uses > 1")
    exact = F.ceil(F.col("n_shingles") * percent / 100).cast("int")
    need = F.when(F.col("n_shingles") * 100 <= SKETCH * percent, exact).otherwise(sketch_overlap(percent))
    rare = (
        keys.join(repeated, "key")
        .groupBy("doc_id", "n_shingles")
        .agg(F.array_sort(F.collect_list(F.struct("uses", "key"))).alias("shared"))
        .withColumn("count", F.greatest(F.size("shared") - need + 1, F.lit(0)))
        .select("doc_id", F.explode(F.slice("shared", F.lit(1), F.col("count"))).alias("shared"))
        .select("doc_id", F.col("shared.key").alias("key"))
    )
    return materialise(rare, "similar-rare")


def _candidate_links(rare: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that tie all sets with a common rare hash."""
    hubs = rare.groupBy("key").agg(F.min("doc_id").alias("hub"))
    return rare.join(hubs, "key").filter("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()


def _link_block(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Links between each document of a block and one it is joined with."""
    ids, first = np.unique(table["doc_id"].to_numpy(), return_index=True)
    texts, labels = table["text"].take(first), table["label"].take(first).to_numpy()
    links = Links(len(ids))
    _, hub, same = np.unique(labels, return_index=True, return_inverse=True)
    for at, other in enumerate(hub[same]):
        links.join(at, int(other))
    known = links.roots().copy()
    SignatureTree([shingle_set(text.as_py().encode(), words) for text in texts]).link(links, percent)
    roots = links.roots()
    new = np.flatnonzero(roots != known)
    return pa.table({"a": ids[new], "b": ids[roots[new]]})


def _link_blocks(rows: DataFrame, words: int, percent: int) -> DataFrame:
    return (
        rows.select("task", "doc_id", "label", "text")
        .groupBy("task")
        .applyInArrow(lambda table: _link_block(table, words, percent), "a long, b long")
    )


def _blocks(documents: str, shingles: str) -> Column:
    count = F.greatest(F.col(documents) / BLOCK_DOCUMENTS, F.col(shingles) / BLOCK_SHINGLES)
    return F.greatest(F.ceil(count), F.lit(1)).cast("int")


def _upto(count: str) -> Column:
    """The numbers from 0 to below ``count``."""
    return F.sequence(F.lit(0).cast("long"), F.col(count).cast("long") - 1)


def _link_groups(members: DataFrame, rare: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within candidate groups; ``members`` has doc_id, n_shingles, group and text."""
    sizes = members.groupBy("group").agg(F.count("*").alias("documents"), F.sum("n_shingles").alias("shingles"))
    sizes = materialise(sizes.withColumn("blocks", _blocks("documents", "shingles")), "similar-groups")
    total = sizes.filter("blocks = 1").agg(F.sum("documents").alias("documents"), F.sum("shingles").alias("shingles"))
    # Small groups share tasks; twice the room, for they fall unevenly.
    tasks = 2 * (total.select(_blocks("documents", "shingles")).first()[0] or 1)

    placed = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    none = F.lit(0).cast("long")
    shared = F.struct(F.lit(-1).cast("long").alias("group"), F.pmod(F.xxhash64("group"), F.lit(tasks)).alias("i"), none.alias("j"))
    small = placed.filter("blocks = 1").withColumn("task", shared)
    large = placed.filter("blocks > 1")
    pivots = (
        large.groupBy("group", "blocks", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PIVOTS)).alias("turn"))
        .agg(F.min_by(F.struct("doc_id", "text"), "doc_id").alias("pivot"))
        .select("group", "pivot.*", F.explode(_upto("blocks")).alias("block"))
    )
    in_blocks = large.select("group", "doc_id", "text", "block").unionByName(pivots)
    task = F.struct("group", F.col("block").alias("i"), none.alias("j"))
    first = small.select("task", "doc_id", "text").unionByName(in_blocks.select(task.alias("task"), "doc_id", "text"))
    links = materialise(_link_blocks(first.withColumn("label", F.col("doc_id")), words, percent), "similar-links")
    return links.unionByName(_link_apart(large, rare, links, words, percent))


def _meeting_places(labelled: DataFrame, rare: DataFrame) -> DataFrame:
    """Where the parts of large groups meet: ``group``, ``by_hash``, ``place``, the members, and how they are cut.

    ``labelled`` has group, doc_id, n_shingles and label, the part that a document belongs to. Members
    meet in the whole group or at each of their rare hashes; each group takes what reads less text.
    Either way every similar pair meets. Places whose members are all of one part are left out.
    """
    # Read twice below: once to see which hashes differ, once for their members.
    at_hashes = materialise(labelled.join(rare, "doc_id"), "similar-at-hashes")
    # Hashes of one passage have the same documents: one of them stands for all.
    alike = at_hashes.groupBy("group", "key").agg(
        F.count("*").alias("documents"), F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y")
    )
    kept = alike.groupBy("group", "documents", "x", "y").agg(F.min("key").alias("key")).select("group", "key")
    columns = ["group", "by_hash", "place", "doc_id", "n_shingles", "label"]
    whole = labelled.withColumns({"by_hash": F.lit(False), "place": F.col("group")}).select(columns)
    hashes = at_hashes.join(kept, ["group", "key"]).withColumns({"by_hash": F.lit(True), "place": F.col("key")}).select(columns)
    members = materialise(whole.unionByName(hashes), "similar-places")

    place = ["group", "by_hash", "place"]
    parts = members.groupBy(*place, "label").agg(F.count("*").alias("documents"), F.sum("n_shingles").alias("shingles"))
    largest = F.struct("documents", "label")
    cuts = parts.groupBy(place).agg(
        F.max_by("label", largest).alias("main"),
        F.max("documents").alias("main_documents"),
        F.max_by("shingles", largest).alias("main_shingles"),
        (F.sum("documents") - F.max("documents")).alias("rest_documents"),
        (F.sum("shingles") - F.max_by("shingles", largest)).alias("rest_shingles"),
    )
    cuts = cuts.filter("rest_documents > 0").withColumns(
        {"main_blocks": _blocks("main_documents", "main_shingles"), "rest_blocks": _blocks("rest_documents", "rest_shingles")}
    )
    cuts = materialise(cuts, "similar-cuts")
    read = F.expr("main_shingles * rest_blocks + rest_shingles * (main_blocks + rest_blocks - 1)").cast("double")
    costs = cuts.groupBy("group").agg(
        (F.sum(F.when(F.col("by_hash"), read).otherwise(0)) < F.sum(F.when(F.col("by_hash"), 0).otherwise(read))).alias("by_hash")
    )
    chosen = cuts.join(costs, ["group", "by_hash"]).select(*place, "main", "main_blocks", "rest_blocks")
    return members.join(chosen, place)


def _link_apart(large: DataFrame, rare: DataFrame, links: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the parts into which the blocks' links leave large groups.

    The largest part of a meeting place needs no comparison within itself. Every block of the others
    meets every block of the whole place.
    """
    labels = connected_components(links)
    labelled = large.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "group", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("label")
    )
    places = materialise(_meeting_places(labelled, rare), "similar-apart")
    rows = places.join(large.select("doc_id", "text"), "doc_id")
    own = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.when(F.col("label") == F.col("main"), F.col("main_blocks")).otherwise(F.col("rest_blocks")))
    met = F.transform(_upto("rest_blocks"), lambda j: F.struct(F.col("own").alias("i"), j.alias("j")))
    meets = F.transform(_upto("main_blocks"), lambda i: F.struct(i.alias("i"), F.col("own").alias("j")))
    # Pairs of the others' blocks, numbered from -1 down so that they don't mix with the main ones.
    others = F.transform(
        F.filter(_upto("rest_blocks"), lambda j: j != F.col("own")),
        lambda j: F.struct((-1 - F.least(j, F.col("own"))).alias("i"), F.greatest(j, F.col("own")).alias("j")),
    )
    pairs = F.when(F.col("label") == F.col("main"), met).otherwise(F.concat(meets, others))
    spread = rows.withColumn("own", own).withColumn("pair", F.explode(pairs))
    return _link_blocks(spread.withColumn("task", F.struct("group", "place", "pair.i", "pair.j")), words, percent)


def similar_documents(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents by similarity of their ``words``-word shingles.

    ``documents`` has a long ``doc_id`` and ``text``; other columns are ignored. A-Z count as a-z.
    Returns ``doc_id``, ``n_shingles`` (distinct shingles) and ``component_id``, the smallest doc_id
    reachable over links, itself included. A text with fewer words is one shingle; null texts and
    texts without words have none and link with nothing. A repeated doc_id gives a row per row.
    """
    described = materialise(
        documents.select("doc_id", "text").mapInArrow(
            lambda batches: _describe(batches, words), "doc_id long, n_shingles long, set_id binary, sketch array<long>"
        ),
        "similar-sketches",
    )
    # Equal sets link with one another and with the same others: one of them stands for all.
    sets = described.filter("set_id is not null").groupBy("set_id")
    sets = sets.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    rare = _rare_hashes(sets, percent)
    groups = connected_components(_candidate_links(rare))
    # The members grow with the corpus: their join is planned alike at every size, without a broadcast.
    members = (
        documents.select("doc_id", "text")
        .join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group")).hint("merge"), "doc_id")
        .join(described.select("doc_id", "n_shingles").distinct(), "doc_id")
        .filter("text is not null")
    )
    links = _link_groups(materialise(members, "similar-members"), rare, words, percent)
    joined = connected_components(links).select(F.col("node").alias("first_id"), "component")
    firsts = described.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id")).join(joined, "first_id", "left")
    return (
        described.join(firsts, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return similar_documents(spark.read.parquet(table_path(source_dir, "documents")))
