"""Find documents that contain test items of a benchmark.

Items are short and documents can be long, so similarity of the whole texts says nothing; what
counts is containment: the share of an item's word shingles that a document holds. Items are
divided by size. Each keeps a MinHash sketch, its smallest shingle hashes, just long enough for
its size class that a document holding the required share of the item must hold one of them. The
sketches find candidate pairs among all documents, and the exact shingles of both texts decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sandgrid.session import materialise, table_path

SHINGLE_WORDS = 5
#: Share of an item's distinct shingles that a document must hold.
MIN_CONTAINMENT = 0.75


def normal_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, so that case and punctuation make no difference."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(text: Column, shingle: callable) -> Column:
    """``shingle(words, start, length)`` for every shingle; a shorter text is one shingle."""

    def of_words(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(SHINGLE_WORDS))
        starts = F.sequence(F.lit(0), F.size(words) - length)
        return F.when(length > 0, F.transform(starts, lambda at: shingle(words, at, length)))

    # The lambda binds the word list once, so that it isn't split again for every shingle.
    return F.element_at(F.transform(F.array(normal_words(text)), of_words), 1)


def shingle_hashes(text: Column) -> Column:
    """Hashes of the shingles of ``text``; null without words."""
    return _shingles(text, lambda words, at, _: F.xxhash64(*[F.get(words, at + i) for i in range(SHINGLE_WORDS)]))


def shingle_texts(text: Column) -> Column:
    """The distinct shingles of ``text`` themselves; null without words."""
    return F.array_distinct(_shingles(text, lambda words, at, length: F.array_join(F.slice(words, at + 1, length), " ")))


def item_sketches(benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``item_id`` and ``hash``: the smallest shingle hashes of each item.

    A document that holds ``min_containment`` of ``n`` shingles lacks at most ``n - ceil(share n)``
    of them. Items are classed by powers of two of ``n``; the sketch is one longer than the most
    that any item of the class may lack, so every such document shares a sketch hash.
    """
    hashes = F.array_sort(F.array_distinct(shingle_hashes(F.col("text"))))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    length = (F.floor(largest * (1 - min_containment)) + 1).cast("int")
    return (
        benchmark.select("item_id", hashes.alias("hashes"))
        .filter("hashes is not null")
        .select("item_id", F.explode(F.slice("hashes", F.lit(1), length)).alias("hash"))
    )


def contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """Every document with every item that it contains.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Returns ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and
    ``containment``. Null texts and texts without words contain nothing and are contained in
    nothing. A text of fewer than five words is one shingle, which only an equal text matches.
    Rows repeated in an input count once.
    """
    documents = documents.select("doc_id", "text")
    items = benchmark.select("item_id", "text")
    sketches = materialise(item_sketches(items, min_containment).distinct(), "decontamination-sketches")
    candidates = materialise(
        documents.select("doc_id", F.explode(shingle_hashes(F.col("text"))).alias("hash"))
        .join(sketches, "hash")
        .select("doc_id", "item_id")
        .distinct(),
        "decontamination-candidates",
    )
    item_shingles = materialise(
        items.select("item_id", shingle_texts(F.col("text")).alias("item_set")).distinct(), "decontamination-items"
    )
    shared = F.size(F.array_intersect("doc_set", "item_set"))
    texts = documents.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    return (
        texts.select("doc_id", shingle_texts(F.col("text")).alias("doc_set"))
        .join(candidates, "doc_id")
        .join(item_shingles, "item_id")
        .select("doc_id", "item_id", F.size("item_set").alias("item_shingles"), shared.alias("shared_shingles"))
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .filter(F.col("containment") >= min_containment)
        .distinct()
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of ``documents`` with the ``benchmark`` items that it contains."""
    return contaminated_documents(
        spark.read.parquet(table_path(source_dir, "documents")), spark.read.parquet(table_path(source_dir, "benchmark"))
    )
