"""Source mixes: chances of documents by their size, and words taken against their targets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sandgrid.llm.mixing import document_mix, mix_sources


def test_shares_of_drawn_documents_follow_their_chances(spark):
    # Many sources of the same make-up: two of their 40 documents are certain, the others' chances grow with size.
    sizes = [300, 250, *range(1, 39)]
    rows = [(1000 * source + k, f"s{source}", size) for source in range(300) for k, size in enumerate(sizes)]
    total, target = sum(sizes), 700.0
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.lit(target).alias("target"))
    taken = {r.size: r.share for r in mix_sources(docs, targets).groupBy("size").agg(F.avg("copies").alias("share")).collect()}
    per_word = (target - 550) / sum(size * size for size in sizes[2:])
    assert total > target and taken[300] == taken[250] == 1
    for group in (range(5, 15), range(15, 25), range(25, 39)):
        share, chance = (sum(of(size) for size in group) / len(group) for of in (taken.get, lambda size: per_word * size))
        assert share == pytest.approx(chance, abs=0.06)


def test_every_source_comes_within_a_hundredth_of_its_target(spark, data_root):
    taken = document_mix(spark, os.path.join(data_root, "odd")).groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect()
    large = [r for r in taken if r.source_size > 5000]
    assert len(large) > 10
    assert all(abs(r.taken - r.target) <= 0.01 * r.target for r in large)
