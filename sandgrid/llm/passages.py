"""Remove passages that an earlier document already holds, word by word."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sandgrid.llm.hashing import word_hashes
from sandgrid.llm.repeats import RepeatSearch, cut_repeats
from sandgrid.session import table_path

WINDOW_WORDS = 13


def _finish(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, str]:
    words = text.split()
    kept, at = [], 0
    for start, end in zip(starts, ends, strict=True):
        kept += words[at:start]
        at = end
    kept += words[at:]
    return len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def remove_repeated_passages(documents: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word under a window of ``words`` words that also starts in a smaller ``doc_id``.

    Windows are found by levels: anchors of about a third of the length first, and only repeated ones are
    extended to the full length (:mod:`sandgrid.llm.repeats`). Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_sha256``, the digest of the kept words joined by one space. Null and
    empty texts have no words; shorter texts and those without a ``doc_id`` keep all of theirs.
    """
    search = RepeatSearch(word_hashes, words, max(1, words // 3), earlier_only=True)
    return cut_repeats(documents, search, _finish, ["n_words", "n_removed", "kept_sha256"], [pa.int64(), pa.int64(), pa.string()])


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return remove_repeated_passages(spark.read.parquet(table_path(source_dir, "documents")))
