"""Draws the documents that look most like a target text collection, with some chance for all others.

A pre-tokeniser splits a text, A-Z lower-cased, into words with their offsets. Runs of neighbouring words are hashed
into a fixed number of buckets. A bucket's gain says how much more often the target uses it than the documents do; a
document's weight is the mean gain of its runs. Random noise of the Gumbel kind is added to each weight, so that the
highest scores are a sample without replacement in which a document's chance grows with its weight.

Null, empty and wordless texts have no runs and weight 0. Texts with too few words are scored but never drawn. Repeated
rows each count, and each may be drawn. With an empty target all gains follow from the documents alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from sandgrid.operators.numbering import number_rows
from sandgrid.session import materialise, table_path

BUCKETS = 10_000
#: Longest run of words that counts as one feature.
LONGEST_RUN = 2
#: Fewest words of a document that can be drawn.
MIN_WORDS = 20
#: Share of those documents that is drawn, in percent.
DRAWN_PERCENT = 25
#: Changes the random part of all scores.
SEED = 7

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
#: Long texts are split in pieces of about this many bytes, which bounds memory.
_PIECE_BYTES = 1 << 20


def word_run_buckets(text: bytes, splitter: pre_tokenizers.Split, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the bucket of every run of 1 to ``longest`` neighbouring words.

    A run's bucket is the CRC-32 of its words joined by one blank, modulo ``buckets``.
    """
    data = text.lower()
    # One character for each byte, so that offsets count bytes; all bytes of non-ASCII characters belong to words.
    characters = data.decode("latin-1")
    n_words, at, before, found = 0, 0, [], []
    while at < len(data):
        cut = _BETWEEN.search(characters, at + _PIECE_BYTES)
        end = cut.start() if cut else len(data)
        hashes = []
        for _, (start, stop) in splitter.pre_tokenize_str(characters[at:end]):
            word = data[at + start : at + stop]
            runs = [crc32(word), *[crc32(word, run) for run in before]]
            hashes += runs
            before = [crc32(b" ", run) for run in runs[: longest - 1]]
            n_words += 1
        found.append(np.array(hashes, np.uint32) % np.uint32(buckets))
        at = end
    return n_words, np.concatenate(found) if found else np.zeros(0, np.uint32)


def hashed_runs(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``runs``, the bucket of each run as four bytes or, if it fits, two."""
    kind = _bucket_type(buckets)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = pre_tokenizers.Split(Regex(_WORD), behavior="removed", invert=True)
        for batch in batches:
            own = [word_run_buckets(text.as_py() or b"", splitter, longest, buckets) for text in batch.column(1)]
            runs = pa.array([found.astype(kind).tobytes() for _, found in own], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in own], pa.int64()), runs], ["doc_id", "n_words", "runs"])

    columns = texts.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return columns.mapInArrow(hashed, "doc_id long, n_words long, runs binary")


def _bucket_type(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def bucket_counts(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket; each task sends one row for each bucket that it met."""
    kind = _bucket_type(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                total += np.bincount(np.frombuffer(runs.as_py(), kind), minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in hashed.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of a bucket's share in ``target`` to that in ``source``, each count raised by one."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    pairs = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in pairs], np.int64)


def weigh(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of a text's runs rounded down."""
    kind = _bucket_type(len(gains))

    def mean_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for runs in batch.column(2):
                own = np.frombuffer(runs.as_py(), kind)
                sizes.append(len(own))
                weights.append(int(gains[own].sum()) // len(own) if len(own) else 0)
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return hashed.mapInArrow(mean_gains, "doc_id long, n_words long, n_features long, weight long")


def draw_like_target(
    documents: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    min_words: int = MIN_WORDS,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null unless drawn).

    ``target`` needs a column ``text``. Of the documents with at least ``min_words`` words, ``percent`` percent are
    drawn, highest scores first and smaller ids before larger ones.
    """
    hashed = materialise(hashed_runs(documents, longest, buckets), "word-runs")
    wanted = hashed_runs(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = materialise(weigh(hashed, gains).withColumn("score", F.col("weight") + noise), "document-weights")
    long_enough = scored.filter(F.col("n_words") >= min_words)
    drawn = percent * long_enough.count() // 100
    ranked = number_rows(long_enough, [F.col("score").desc(), F.col("doc_id").asc()], "place")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).cast("long").alias("rank")).unionByName(
        scored.filter(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the texts of ``benchmark``."""
    documents, benchmark = (spark.read.parquet(table_path(source_dir, name)) for name in ("documents", "benchmark"))
    return draw_like_target(documents, benchmark)
