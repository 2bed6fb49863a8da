"""Approximate nearest neighbours over vectors that are spread over shards.

Each shard builds a pruned neighbour graph (:mod:`sandgrid.llm.neighbour_graph`) of its vectors.
Queries visit every shard in blocks, and the best results of all shards are merged. Equal vectors are
one node of a graph, however many rows hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sandgrid.llm.neighbour_graph import NeighbourGraph, unit_vectors
from sandgrid.session import materialise, table_path

SHARD_VECTORS = 5_000
BLOCK_QUERIES = 2_000
#: Every so many ids are queries.
QUERY_STEP = 50
NEIGHBOURS = 5


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _usable_rows(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    return rows.filter("vec_id is not null").select("vec_id", vector).filter(usable(F.col("vector")))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _build_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    vectors = _matrix(table["vector"])
    graph = NeighbourGraph(unit_vectors(vectors))
    return pa.table(
        {
            "dimensions": pa.array([key[0].as_py()], pa.int32()),
            "shard": pa.array([key[1].as_py()], pa.int64()),
            "vectors": [vectors.tobytes()],
            "edges": [graph.edges.tobytes()],
            "members": pa.array([table["members"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
        }
    )


def build_index(vectors: DataFrame, members: int) -> DataFrame:
    """One row per shard for ``vectors`` (``vec_id``, ``embedding``), with up to ``members`` ids per vector.

    Vectors of different length are never compared, so they go to shards of their own.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    # Only the smallest ids of equal vectors can be among the nearest; the window drops others early.
    smallest = vectors.withColumn("turn", F.dense_rank().over(same)).filter(F.col("turn") <= members)
    nodes = materialise(smallest.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("members")), "vectors")
    shards = -(-nodes.count() // SHARD_VECTORS) or 1
    shard = F.pmod(F.xxhash64("members"), F.lit(shards))
    schema = "dimensions int, shard long, vectors binary, edges binary, members array<array<long>>"
    return nodes.groupBy(F.size("vector").alias("dimensions"), shard.alias("shard")).applyInArrow(_build_shard, schema)


def _search_shard(row: dict, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of queries and candidates and their cosines in double precision."""
    vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["dimensions"])
    graph = NeighbourGraph(unit_vectors(vectors), np.frombuffer(row["edges"], np.int32).reshape(len(vectors), -1))
    queries = np.array([q["vector"] for q in row["queries"]])
    found, _ = graph.search(unit_vectors(queries))
    # One more than asked for because of the query itself, and a few for rounding in single precision.
    found = found[:, : count + 4]
    who, _ = np.nonzero(found >= 0)
    what = found[found >= 0]
    cosines = np.einsum("ij,ij->i", queries[who], vectors[what]) / (np.linalg.norm(queries[who], axis=1) * np.linalg.norm(vectors[what], axis=1))
    members = [row["members"][node] for node in what]
    sizes = [len(ids) for ids in members]
    ids = np.array([q["vec_id"] for q in row["queries"]])
    return np.repeat(ids[who], sizes), np.concatenate([np.zeros(0, np.int64), *members]).astype(np.int64), np.repeat(cosines, sizes)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest of ``vectors`` found for each of ``queries``, other rows than its own.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the cosine; ties go to the smaller id. Vectors that are null, empty, zero or hold null
    or non-finite components take no part, nor do rows without an id. Rows equal in id and vector count once.
    """
    index = materialise(build_index(_usable_rows(vectors), count + 1), "vector-index")
    asked = _usable_rows(queries).distinct().withColumn("dimensions", F.size("vector"))
    blocks = -(-asked.count() // BLOCK_QUERIES) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    asked = asked.groupBy("dimensions", block).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    asked = materialise(asked, "vector-queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                found = _search_shard(batch.slice(at, 1).to_pylist()[0], count)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["query_id", "vec_id", "score"])

    # Every block of queries visits every shard: the blocks are copied, the shards are not.
    visits = index.select("dimensions", "shard").join(asked, "dimensions")
    paired = index.join(visits, ["dimensions", "shard"]).select("dimensions", "vectors", "edges", "members", "queries")
    found = paired.mapInArrow(search, "query_id long, vec_id long, score double").filter("query_id != vec_id")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neighbours of every fiftieth row of ``embeddings`` among all other rows."""
    vectors = spark.read.parquet(table_path(source_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
