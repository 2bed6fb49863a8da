"""Short codes for vectors: each vector is cut into equal parts, and each part is stored as the number of its nearest
entry in that part's codebook.

The distinct parts are kept in lexicographic order, which makes them the leaves of a trie in depth-first order: parts
that begin with the same components lie side by side. On the way down, the distances to all entries are accumulated
component by component, once for each shared prefix; a leaf takes the nearest entry and adds its part to that entry's
sum, as often as the part occurs. All of it is whole-number arithmetic, so the codebooks don't depend on how the rows
are spread over tasks.

Vectors that are null or empty, or hold null or non-finite components, are left out, as are those of another length
than the vector with the smallest id. Components become ``floor(scale * x)``, held within plus and minus
``COMPONENT_LIMIT``. Repeated rows count each time. With fewer vectors than entries, the codebooks are shorter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sandgrid.operators.joins import broadcast_if_small
from sandgrid.session import materialise, table_path

#: Largest scaled component; the squared differences of a part then fit in 64 bits.
COMPONENT_LIMIT = 1 << 28
#: Whole numbers per unit of a component.
SCALE = 4096


class Codebooks(NamedTuple):
    """Entries by part, number and component (none without vectors), and the factor applied to vectors."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (the lower number among equals) and squared distance of each row of ``parts``.

    Neighbouring rows share the distances of the components with which both begin, so sorted rows are cheapest.
    """
    node_of_leaf, distances = np.zeros(len(parts), np.int64), np.zeros((1, len(entries)), np.int64)
    new = np.zeros(len(parts), bool)
    new[:1] = True
    for depth in range(parts.shape[1]):
        new[1:] |= parts[1:, depth] != parts[:-1, depth]
        nodes = np.flatnonzero(new)
        steps = parts[nodes, depth, None] - entries[:, depth]
        distances = distances[node_of_leaf[nodes]] + steps * steps
        node_of_leaf = np.cumsum(new) - 1
    nearest = distances.argmin(axis=1)
    return nearest[node_of_leaf], distances[np.arange(len(nearest)), nearest][node_of_leaf]


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _whole_numbers(vector: str, scale: int) -> Column:
    limit = F.lit(float(COMPONENT_LIMIT))
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * F.lit(float(scale)), limit), -limit)).cast("int"))


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(vector).isNotNull() & (F.size(vector) > 0)).filter(finite)


def train_codebooks(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = SCALE,
) -> Codebooks:
    """Codebooks of ``entries`` entries for each of ``parts`` parts, fitted to all ``vectors``.

    They start as the parts of the vectors with the smallest ids. Each round replaces an entry by the mean, rounded
    down, of the parts nearest to it; entries without parts stay. ``parts`` must divide the length of the vectors.
    """
    whole = _usable(vectors, vector).select(F.col(id_column).alias("id"), _whole_numbers(vector, scale).alias("values"))
    by_id = [F.col("id").asc_nulls_last(), F.col("values")]
    smallest = whole.orderBy(*by_id).first()
    if smallest is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    length = len(smallest["values"])
    if length % parts or not 0 < entries <= 256:
        raise ValueError(f"cannot cut vectors of {length} components into {parts} parts with {entries} entries")
    width = length // parts
    whole = whole.filter(F.size("values") == length)
    first = np.array([row["values"] for row in whole.orderBy(*by_id).limit(entries).collect()], np.int64)
    books = first.reshape(-1, parts, width).transpose(1, 0, 2).copy()

    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("values", p * width + 1, width))
    leaves = whole.select(F.posexplode(cut).alias("part", "leaf")).groupBy("part", "leaf").agg(F.count("*").alias("n"))
    leaves = materialise(leaves.sortWithinPartitions("part", "leaf"), "vector-parts")
    for _ in range(rounds):
        for part, entry, count, sums in _entry_sums(leaves, books).collect():
            books[part, entry] = [int(total) // count for total in sums]
    return Codebooks(books, scale)


def _entry_sums(leaves: DataFrame, books: np.ndarray) -> DataFrame:
    """For each entry with parts: their number and the sum of each component."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            position, times = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            values = _matrix(batch.column(1), width)
            cuts = [0, *(np.flatnonzero(np.diff(position)) + 1).tolist(), len(position)]
            for low, high in zip(cuts, cuts[1:]):
                if low < high:
                    part = position[low]
                    nearest, _ = nearest_entries(values[low:high], books[part])
                    np.add.at(counts[part], nearest, times[low:high])
                    np.add.at(sums[part], nearest, values[low:high] * times[low:high, None])
        part, entry = np.nonzero(counts)
        own = pa.array(list(sums[part, entry]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), own], ["part", "entry", "n", "sums"])

    partial = leaves.mapInArrow(add, "part long, entry long, n long, sums array<long>")
    totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)]
    return partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*totals).alias("sums"))


def encode(vectors: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors`` without the vector, with ``code`` and ``error``.

    ``code`` holds two hex digits for each part, ``error`` is the squared distance, in whole numbers, between the
    vector and the entries that stand for it.
    """
    parts, entries, width = books.entries.shape
    kept = [c for c in vectors.columns if c not in (vector, "code", "error")]
    rows = _usable(vectors, vector).filter(F.size(vector) == parts * width)
    rows = rows.select(*[F.col(f"`{c}`") for c in kept], _whole_numbers(vector, books.scale).alias(vector))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(len(kept)), parts * width)
            codes, errors = np.zeros((len(values), parts), np.uint8), np.zeros(len(values), np.int64)
            for part in range(parts):
                own = values[:, part * width : (part + 1) * width]
                order = np.lexsort(own.T[::-1])
                nearest, distances = nearest_entries(own[order], books.entries[part])
                codes[order, part] = nearest
                errors[order] += distances
            columns = [*batch.columns[: len(kept)], pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(errors)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "code", "error"])

    schema = rows.drop(vector).schema.add("code", "string").add("error", "long")
    return rows.mapInArrow(code, schema)


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of all embeddings, each with its error and the error summed over the embeddings of its label."""
    vectors = spark.read.parquet(table_path(source_dir, "embeddings")).select("vec_id", "label", "embedding")
    books = train_codebooks(vectors)
    coded = materialise(encode(vectors, books), "vector-codes")
    by_label = broadcast_if_small(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
