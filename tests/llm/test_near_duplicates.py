"""Near-duplicate groups among documents that share long passages but are no copies."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sandgrid.llm import near_duplicates
from sandgrid.llm.components import connected_components


def _chained(count: int) -> list[str]:
    """Made-up documents, each with a footer that it shares with the one before and one shared with the next."""
    rnd = random.Random(count)

    def passage(length: int) -> str:
        return " ".join(f"w{rnd.randrange(10**6)}" for _ in range(length))

    footers = [passage(40) for _ in range(count // 5 + 1)]
    return [f"{footers[i // 5]} {passage(10)} {footers[(i + 1) // 5]}{'!' * (i % 2)} {passage(9)}" for i in range(count)]


def _texts_read(spark, monkeypatch, count: int) -> tuple[int, int]:
    """Texts that meet in large groups, and groups found."""
    read = spark.sparkContext.accumulator(0)
    link_block = near_duplicates._link_block

    def counted(table, words, percent):
        read.add(table.num_rows)
        return link_block(table, words, percent)

    monkeypatch.setattr(near_duplicates, "_link_block", counted)
    documents = spark.createDataFrame(list(enumerate(_chained(count))), "doc_id long, text string")
    found = near_duplicates.similar_documents(documents)
    groups = found.select("component_id").distinct().count()
    monkeypatch.setattr(near_duplicates, "_link_block", link_block)
    return read.value, groups


def test_texts_read_grow_in_proportion_to_chained_documents(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 20)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 2)
    small, _ = _texts_read(spark, monkeypatch, 100)
    large, _ = _texts_read(spark, monkeypatch, 400)
    assert 0 < large <= 4.8 * small


@pytest.mark.parametrize("hubs", [3, 1000])
def test_components_of_stars_and_chains(spark, monkeypatch, hubs):
    monkeypatch.setattr("sandgrid.llm.components.HUBS", hubs)
    star = spark.range(1, 300).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    chain = spark.range(1000, 1060).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    odd = spark.createDataFrame([(5, 5), (None, 7), (2000, 2001), (2001, 2000)], "a long, b long")
    got = {r.node: r.component for r in connected_components(star.union(chain).union(odd)).collect()}
    assert got == {i: 0 for i in range(300)} | {i: 1000 for i in range(1000, 1061)} | {2000: 2000, 2001: 2000}


def test_members_of_large_groups_meet_their_rare_hashes_in_one_join(spark, monkeypatch):
    plans, write = [], near_duplicates.materialise

    def recorded(df, job):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, job)

    monkeypatch.setattr(near_duplicates, "materialise", recorded)
    labelled = spark.createDataFrame([(0, i, 10, i // 2) for i in range(8)], "group long, doc_id long, n_shingles long, label long")
    rare = spark.createDataFrame([(i, key) for i in range(8) for key in (i // 4, 9)], "doc_id long, key long")
    met = near_duplicates._meeting_places(labelled, rare)
    assert {r.doc_id for r in met.collect()} == set(range(8))
    assert sum(plan.count("Join Inner, (doc_id#") for plan in plans) == 1
