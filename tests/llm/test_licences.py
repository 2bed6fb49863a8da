"""Licence scans against a plain search on random word sequences, and expressions by their meaning."""

from __future__ import annotations

import random
import re

import pytest

from sandgrid.llm.licences import BASE_PHRASES, document_licences, evaluate, find_licences, read_expression

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _plain(text: str | None) -> tuple:
    """Words and base phrases of a text, position by position."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    hits = [
        (i, label)
        for phrase, label in BASE_PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    places = [i for i, _ in hits] or [None]
    return len(words), len(hits), min(places), max(places), ",".join(sorted({label for _, label in hits}))


def test_places_of_base_phrases_match_a_plain_search(spark, tmp_path):
    rnd = random.Random(5)
    parts = ["GNU", "General", "public", "license", "Apache", "MIT", "cc", "BY", "by", "İx", "é", "7", "nc", "\x85", "or", "the"]
    joins = [" ", "-", "\n", ", ", "\x00", " ", "'", " (", ") "]
    texts = ["".join(rnd.choice(parts) + rnd.choice(joins) for _ in range(rnd.randint(1, 60))) for _ in range(300)]
    texts += [None, "", " ", "mit license", "MIT LICENSE mit license", "the mit licenses", "cc by " * 50_000, texts[0]]
    rows = [(i, text, "made up", 1) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, labels string, n_words int").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_licences(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row = got[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == _plain(text)
        assert set(filter(None, row.base_labels.split(","))) <= set(filter(None, row.labels.split(",")))
        assert 0 <= row.score <= 1


@pytest.mark.parametrize("expression,labels,restriction", [
    ("MIT", {"mit"}, 0.2),
    ("GPL-3.0-or-later OR MIT", {"mit"}, 0.2),
    ("GPL-2.0-only AND MIT OR Apache-2.0", {"apache"}, 0.2),
    ("GPL-2.0-only AND (MIT OR Apache-2.0)", {"gpl", "mit"}, 0.7),
    ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", {"gpl", "mit"}, 0.5),
    ("(LGPL-2.1 OR (MPL-2.0 AND CC-BY-NC-4.0)", {"lgpl"}, 0.5),
    ("LicenseRef-House", {"other"}, 0.9),
    ("MIT AND\nmore text", {"mit"}, 0.2),
    ("MIT see the file", {"mit"}, 0.2),
])
def test_expressions(expression, labels, restriction):
    assert evaluate(read_expression(expression.encode(), 0)) == (restriction, labels)


@pytest.mark.parametrize("text,terms", [
    ("// SPDX-License-Identifier: (GPL-2.0 OR BSD-3-Clause)\nint x;", ["( gpl or bsd )"]),
    ("é License-Expression = 'MIT AND ISC'", ["mit and isc"]),
    ("an SPDX license identifier is a short name", []),
    ("SPDX-License-Identifier:", []),
    ("under the MIT License or the GNU General Public License, version 2 or later.", ["mit or gpl"]),
    ("GNU General Public License v2 or later, with the Classpath Exception", ["gpl with exception"]),
    ("The Apache License is old. The MIT License is older.", ["apache", "mit"]),
    ("CC BY-NC 4.0", ["cc-by-nc"]),
    ("GNU Lesser General Public License", ["lgpl"]),
])
def test_terms_in_texts(spark, text, terms):
    row = find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [t.expression for t in row.terms] == terms


def test_no_documents(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
