"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sandgrid.session import materialise

HUBS = 1000


def _stars(edges: DataFrame, own: str, other: str) -> DataFrame:
    """Each node of column ``own`` with the smallest of itself and its ``other`` nodes, and its number of links."""
    return edges.groupBy(F.col(own).alias("node")).agg(F.least(F.first(own), F.min(other)).alias("least"), F.count("*").alias("links"))


def _with_least(edges: DataFrame, stars: DataFrame, links: int) -> DataFrame:
    """``edges`` with the ``least`` of node ``a``.

    Nodes with more than a HUBS-th of all ``links`` are fewer than HUBS and go to every task, so that
    their edges stay where they are.
    """
    hubs = F.broadcast(stars.filter(F.col("links") * HUBS > links))
    others = edges.join(hubs, F.col("a") == F.col("node"), "left_anti")
    return edges.join(hubs, F.col("a") == F.col("node")).union(
        others.join(stars.filter(F.col("links") * HUBS <= links).hint("merge"), F.col("a") == F.col("node"))
    )


def _state(links: DataFrame) -> Row:
    """Equal for equal sets of links."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    ``edges`` has the long columns ``a`` and ``b``; order, repeats and self-links don't matter. Rows
    with a null end are ignored. Every round links the larger neighbours of each node to its
    smallest neighbour and then the node itself to that one, until every component is a star, which
    takes about as many rounds as the logarithm of the longest path. The links of a node with very
    many of them stay spread over tasks.
    """
    apart = F.col("a") != F.col("b")
    links = materialise(
        edges.filter(apart).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components"
    )
    seen = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            _with_least(both.filter("b > a"), _stars(both, "a", "b"), 2 * seen[0])
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .filter(apart)
        )
        large = materialise(large.distinct(), "components-large")
        least = _stars(large, "a", "b")
        small = (
            _with_least(large, least, large.count())
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
            .filter(apart)
        )
        links = materialise(small.distinct(), "components-small")
        state = _state(links)
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
