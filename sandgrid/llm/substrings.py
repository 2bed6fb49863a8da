"""Remove byte strings that occur more than once in a corpus."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sandgrid.llm.hashing import byte_values
from sandgrid.llm.repeats import RepeatSearch, cut_repeats
from sandgrid.session import table_path

STRING_BYTES = 200
#: Different surroundings of one short string that a single task compares.
TOGETHER = 20_000


def _finish(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, int, str]:
    kept, at = hashlib.sha256(), 0
    for start, end in zip(starts, ends, strict=True):
        kept.update(text[at:start])
        at = end
    kept.update(text[at:])
    return len(text), int((ends - starts).sum()), len(starts), kept.hexdigest()


def remove_repeated_strings(documents: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Remove every byte under a string of ``length`` bytes that starts anywhere else as well.

    Texts count as UTF-8; strings never cross documents, may overlap and may repeat within one
    document. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` of the remaining bytes. Null counts as empty; shorter texts and those
    without a ``doc_id`` stay whole.
    """
    search = RepeatSearch(byte_values, length, max(1, length // 4), earlier_only=False, together=TOGETHER)
    names, long = ["n_bytes", "n_removed", "n_spans", "kept_sha256"], pa.int64()
    return cut_repeats(documents, search, _finish, names, [long, long, long, pa.string()])


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings that occur elsewhere."""
    return remove_repeated_strings(spark.read.parquet(table_path(source_dir, "documents")))
