"""Connected components of a graph held as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandgrid.session import materialise


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, itself included.

    ``nodes`` has the distinct values of ``node``; ``edges`` holds both directions of each link as ``node`` and
    ``other``. Every pass takes the smallest label among the neighbours and then the label of that label,
    so labels travel ever longer ways; each pass is written as a table of the run.
    """
    edges = materialise(edges, "component-edges")
    labels = materialise(nodes.select("node", F.col("node").alias("component")), "component-labels")
    changed = True
    while changed:
        others = labels.select(F.col("node").alias("other"), F.col("component").alias("near"))
        nearest = edges.join(others, "other").groupBy("node").agg(F.min("near").alias("near"))
        lowered = labels.join(nearest, "node", "left").select("node", "component", F.least("component", "near").alias("label"))
        onward = lowered.select(F.col("node").alias("label"), F.col("label").alias("further"))
        moved = lowered.join(onward, "label").select("node", "component", F.least("label", "further").alias("next"))
        moved = materialise(moved, "component-labels")
        changed = not moved.where(F.col("next") != F.col("component")).isEmpty()
        labels = moved.select("node", F.col("next").alias("component"))
    return labels
