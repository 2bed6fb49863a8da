"""Vector codes against the same rounds written out plainly in Python."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from sandgrid.llm.vector_codes import embedding_codes, encode, train_codebooks


def _plain(rows, parts=8, entries=16, rounds=6):
    kept = sorted((i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    whole = {i: [math.floor(4096 * x) for x in v] for i, v, _ in kept}
    width = len(kept[0][1]) // parts

    def cut(i, p):
        return whole[i][p * width : (p + 1) * width]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    books = [[cut(i, p) for i, _, _ in kept[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for i in whole:
                groups.setdefault(nearest(cut(i, p), book)[1], []).append(cut(i, p))
            for k, own in groups.items():
                book[k] = [sum(column) // len(own) for column in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = {i: [nearest(cut(i, p), books[p]) for p in range(parts)] for i in whole}
    errors = {i: sum(error for error, _ in own) for i, own in found.items()}
    by_label = {}
    for i, _, label in kept:
        by_label[label] = by_label.get(label, 0) + errors[i]
    return {(i, "".join(f"{k:02x}" for _, k in found[i]), errors[i], by_label[label], digest) for i, _, label in kept}


def _rows(count: int) -> list[tuple]:
    rnd = random.Random(count)
    vectors = [[rnd.gauss(0, 0.2) for _ in range(24)] for _ in range(count)]
    vectors[3 * count // 4 :] = vectors[: count - 3 * count // 4]
    odd = [None, [], [None] * 24, [float("nan"), *[0.1] * 23], [float("-inf")] * 24, [0.0] * 24, [-0.0001] * 24]
    return [(7 * i + 3, v, rnd.choice([None, 1, 2])) for i, v in enumerate([*odd, *vectors])]


@pytest.mark.parametrize("count", [3, 20, 400])
def test_codes_match_plain_rounds(spark, tmp_path, count):
    rows = _rows(count)
    frame = spark.createDataFrame([(*row, "made up", 5) for row in rows], "vec_id long, embedding array<double>, label int, code string, part int")
    frame.repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = embedding_codes(spark, str(tmp_path)).collect()
    assert len(got) == count + 2
    assert {tuple(row) for row in got} == _plain(rows)


def test_other_lengths_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1e30, -1.0], "x"), (2, [0.5, 0.25], "x"), (3, [1.0], "y"), (3, [0.5, 0.25], "y")], "vec_id long, embedding array<float>, error string")
    coded = encode(frame, train_codebooks(frame, parts=2, entries=2)).collect()
    assert sorted((row.vec_id, row.code, row.error) for row in coded) == [(1, "0000", 0), (2, "0101", 0), (3, "0101", 0)]
    none = frame.filter(F.lit(False))
    assert encode(none, train_codebooks(none)).collect() == []
    with pytest.raises(ValueError):
        train_codebooks(frame, parts=3)
