"""Contained benchmark items against a comparison of every item with every document."""

from __future__ import annotations

import random
import re

from sandgrid.llm.decontamination import contaminated_documents


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shares_around_the_limit_match_all_pairs(spark):
    rnd = random.Random(11)

    def words(count: int) -> list[str]:
        return [f"w{rnd.randrange(3000)}" for _ in range(count)]

    items = [words(rnd.choice([1, 4, 5, 6, 8, 9, 12, 20, 33, 64, 65, 130])) for _ in range(60)]
    documents = []
    for item in items:
        # Made-up documents that hold the item from its first word up to a cut near the limit, or with a word changed.
        for share in (0.6, 0.72, 0.75, 0.78, 0.85, 1):
            documents.append(words(rnd.randrange(30)) + item[: round(share * (len(item) - 4)) + 4] + words(rnd.randrange(30)))
        at = rnd.randrange(len(item))
        documents.append([*item[:at], "changed", *item[at + 1 :]])
    texts = [rnd.choice([" ", ", ", "\n"]).join(d).upper() for d in documents] + [" ".join(i) for i in items] + [None, "", "?!"]
    benchmark = [" ".join(i) for i in items] + [None, "", "..."]
    want = set()
    for d, text in enumerate(texts):
        own = _shingles(text)
        for i, item in enumerate(benchmark):
            of_item = _shingles(item)
            if of_item and 4 * len(own & of_item) >= 3 * len(of_item):
                want.add((d, i, len(of_item), len(own & of_item)))
    found = contaminated_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(benchmark)), "item_id long, text string"),
    )
    assert {tuple(r)[:4] for r in found.collect()} == want
