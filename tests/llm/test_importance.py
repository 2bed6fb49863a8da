"""Importance draws against the same scores written out plainly in Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

from sandgrid.llm import importance
from sandgrid.llm.importance import documents_like_benchmark, draw_like_target

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text: str | None) -> tuple[int, list[int]]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def _plain(documents, target):
    source = {i: _features(text) for i, text in documents}
    s = [b for _, own in source.values() for b in own]
    t = [b for text in target for b in _features(text)[1]]
    s_counts, t_counts = ([own.count(b) for b in range(10_000)] for own in (s, t))
    gains = [math.floor(1000 * math.log((tb + 1) * (len(s) + 10_000) / ((sb + 1) * (len(t) + 10_000)))) for sb, tb in zip(s_counts, t_counts)]
    scored = {}
    for i, (n_words, own) in source.items():
        weight = sum(gains[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scored[i] = (n_words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    order = sorted((i for i in scored if scored[i][0] >= 20), key=lambda i: (-scored[i][3], i))
    ranks = {i: rank for rank, i in enumerate(order[: 25 * len(order) // 100], 1)}
    return {(i, n, weight, score, ranks.get(i)) for i, (_, n, weight, score) in scored.items()}


def _texts(seed: int, count: int, words: list[str]) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(words) + rnd.choice([" ", "  ", "-", "\n", ".\x00"]) for _ in range(rnd.randint(1, 60))) for _ in range(count)]


def test_draw_matches_plain_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(importance, "_PIECE_BYTES", 50)
    words = ["Alpha", "beta", "ÉTÉ", "été", "日本", "x", "7", "İ", "gamma", "Delta\x85"]
    texts = [None, "", " .", "one", *_texts(1, 150, words), "long " * 3000]
    documents = [(3 * i, text) for i, text in enumerate([*texts, *texts[:40]])]
    target = [None, "", *_texts(2, 10, words[3:])]
    rows = [(i, text, 1, "made up") for i, text in documents]
    spark.createDataFrame(rows, "doc_id long, text string, rank int, runs string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(text,) for text in target], "text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = documents_like_benchmark(spark, str(tmp_path)).collect()
    assert len(got) == len(documents)
    assert {tuple(row) for row in got} == _plain(documents, target)


def test_draw_prefers_texts_like_the_target(spark):
    ours, others = ["red", "green", "blue", "pink"], ["one", "two", "three", "four"]
    texts = [*_texts(3, 200, ours), *_texts(4, 200, others)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target = spark.createDataFrame([(text,) for text in _texts(5, 20, ours)], "text string")
    drawn = [row.doc_id for row in draw_like_target(documents, target).filter("rank is not null").collect()]
    assert sum(i < 200 for i in drawn) > 0.9 * len(drawn)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(["word"] * 30)
    documents = spark.createDataFrame([(1, text)] * 8 + [(None, text)], "doc_id long, text string")
    nothing = documents.limit(0)
    rows = draw_like_target(documents, nothing).collect()
    assert len(rows) == 9 and sorted(row["rank"] for row in rows if row["rank"]) == [1, 2]
    assert draw_like_target(nothing, documents).collect() == []
