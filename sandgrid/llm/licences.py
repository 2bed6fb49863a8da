"""Licence notices and identifier tags in texts, and what the named licences ask together.

An Aho-Corasick automaton runs once over the words of a text and finds notice phrases ("apache license") and
identifier tags ("SPDX-License-Identifier"). The expression behind a tag, and notices joined by "and", "or" or
"with", are evaluated by a shunting-yard parser: "or" leaves the reader the licence that asks less, "and" binds to
both, "with" adds an exception that permits linking.

A word is a run of a-z, 0-9 and non-ASCII characters after A-Z is lower-cased. Null and empty texts hold nothing;
repeated rows each get their own result. Texts are scanned whole, in time proportional to their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandgrid.session import table_path

#: Notices that every scan reports by place: phrase and label.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices, with the label of the licence or exception that they name.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "public domain dedication": "cc0",
    "all rights reserved": "reserved",
    "classpath exception": "exception",
    "linking exception": "exception",
}
#: Tags in front of a licence expression, as words.
TAGS = ("spdx license identifier", "license expression")
#: How much each licence asks of those who use a text: 0 nothing, 1 it may not be used.
RESTRICTIONS = {
    "exception": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.2, "apache": 0.2, "bsd": 0.2, "isc": 0.2, "cc-by": 0.2,
    "lgpl": 0.5, "mpl": 0.5, "epl": 0.5,
    "gpl": 0.7, "cc-by-sa": 0.7, "agpl": 0.8,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9, "other": 0.9, "reserved": 1.0,
}
#: The most that a licence asks once an exception permits linking.
LINKING = 0.5

_BINDING = {"or": 1, "and": 2, "with": 3}
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_AFTER_TAG = re.compile(rb"[ \t]*[:=][ \t]*[\"']?")
_FILLER = r"(?: (?:or (?:any )?later|the|an?|either|both|terms|of|under|version|versions|v?[0-9]+))*"
_JOINED = re.compile(rf"{_FILLER} (and|or|with){_FILLER} ")
#: Longest stretch, in bytes, between two notices of one expression.
_MAX_GAP = 80

_SCHEMA = """doc_id long, n_words long, notices array<struct<phrase: string, label: string, word: long>>,
    terms array<struct<expression: string, labels: array<string>, restriction: double>>"""
_ARROW_TYPES = {
    "doc_id": pa.int64(),
    "n_words": pa.int64(),
    "notices": pa.list_(pa.struct({"phrase": pa.string(), "label": pa.string(), "word": pa.int64()})),
    "terms": pa.list_(pa.struct({"expression": pa.string(), "labels": pa.list_(pa.string()), "restriction": pa.float64()})),
}


class Terms(NamedTuple):
    """What remains of an expression: the labels that bind and how much they ask."""

    restriction: float
    labels: frozenset[str]


def licence_label(identifier: str) -> str:
    """The label of a licence identifier such as ``GPL-2.0-only``: the longest known one that begins it, else ``other``."""
    name = identifier.lower()
    known = [k for k in RESTRICTIONS if name.startswith(k) and not name[len(k) : len(k) + 1].isalpha()]
    if "exception" in name:
        return "exception"
    return max(known, key=len, default="other")


def evaluate(tokens: Iterable[str]) -> Terms:
    """The terms of an expression of labels, ``and``, ``or``, ``with`` and parentheses.

    ``with`` binds closest, then ``and``. Missing closing parentheses stand at the end.
    """
    values: list[Terms] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "or":
            values.append(min(left, right, key=lambda terms: terms.restriction))
        elif operator == "and":
            values.append(Terms(max(left.restriction, right.restriction), left.labels | right.labels))
        else:
            values.append(Terms(min(left.restriction, LINKING), left.labels))

    for token in tokens:
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif token in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[token]:
                apply()
            waiting.append(token)
        else:
            values.append(Terms(RESTRICTIONS[token], frozenset() if token == "exception" else frozenset([token])))
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[0]


def read_expression(text: bytes, at: int) -> list[str]:
    """Tokens of the licence expression that starts at ``at``, up to the first word that can't continue it."""
    tokens: list[str] = []
    complete, opened, operand_next = 0, 0, True
    while found := _TOKEN.match(text, at):
        word = found.group(1).decode().lower()
        if operand_next and word == "(":
            opened += 1
        elif operand_next and word not in _BINDING and word != ")":
            word, operand_next = licence_label(word), False
        elif not operand_next and word == ")" and opened:
            opened -= 1
        elif not operand_next and word in _BINDING:
            operand_next = True
        else:
            break
        tokens.append(word)
        at = found.end()
        if not operand_next:
            complete = len(tokens)
    return tokens[:complete]


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *MORE_PHRASES, *TAGS]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _joined_notices(words: str, places: list[tuple[int, int, str]]) -> Iterator[list[str]]:
    """Token lists of notices, those joined by an operator in one list; notices inside a longer one don't count."""
    tokens, reached = [], 0
    for start, end, label in sorted(places, key=lambda place: (place[0], -place[1])):
        if tokens and end <= reached:
            continue
        joined = tokens and 0 < start + 1 - reached <= _MAX_GAP and _JOINED.fullmatch(words, reached - 1, start + 1)
        if joined:
            tokens += [joined.group(1), label]
        else:
            if tokens:
                yield tokens
            tokens = [label]
        reached = end
    if tokens:
        yield tokens


def scan_text(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[str, str, int]], list[tuple[str, Terms]]]:
    """Number of words, notices as (phrase, label, word position), and evaluated expressions of one UTF-8 text."""
    folded = text.translate(_FOLD)
    split = folded.split()
    # One character for each byte; every word has a blank on both sides.
    words = f" {b' '.join(split).decode('latin-1')} "
    found = sorted((end - len(phrase) - 1, end + 1, phrase) for end, phrase in automaton.iter(words))
    notices, places, tags, position, counted = [], [], [], -1, 0
    for start, end, phrase in found:
        position += words.count(" ", counted, start + 1)
        counted = start + 1
        if phrase in TAGS:
            tags.append(position + phrase.count(" "))
        else:
            label = BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase]
            notices.append((phrase, label, position))
            places.append((start, end, label))
    expressions = list(_joined_notices(words, places))
    if tags:
        inside = np.frombuffer(folded + b" ", np.uint8) != 32
        word_ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        for last_word in tags:
            if mark := _AFTER_TAG.match(text, int(word_ends[last_word])):
                expressions.append(read_expression(text, mark.end()))
    return len(split), notices, [(" ".join(tokens), evaluate(tokens)) for tokens in expressions if tokens]


def find_licences(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_words``, its ``notices`` by place and its evaluated ``terms``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            counts, notices, terms = [], [], []
            for text in batch.column(1):
                n_words, own, evaluated = scan_text(text.as_buffer().to_pybytes() if text.is_valid else b"", automaton)
                counts.append(n_words)
                notices.append([dict(zip(("phrase", "label", "word"), notice)) for notice in own])
                terms.append([
                    {"expression": expression, "labels": sorted(value.labels), "restriction": value.restriction}
                    for expression, value in evaluated
                ])
            columns = [batch.column(0), counts, notices, terms]
            arrays = [pa.array(values, kind) for values, kind in zip(columns, _ARROW_TYPES.values())]
            yield pa.RecordBatch.from_arrays(arrays, list(_ARROW_TYPES))

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scan, _SCHEMA)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places and labels of the licences that each document names.

    ``score`` is the strictest restriction among the document's expressions, 0 without any.
    """
    found = find_licences(spark.read.parquet(table_path(source_dir, "documents")))
    base = F.filter("notices", lambda notice: notice["phrase"].isin(list(BASE_PHRASES)))
    places = F.transform("base", lambda notice: notice["word"])
    base_labels = F.transform("base", lambda notice: notice["label"])
    all_labels = F.concat(base_labels, F.flatten(F.transform("terms", lambda terms: terms["labels"])))
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(all_labels)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("terms", lambda terms: terms["restriction"])), F.lit(0.0)).alias("score"),
    )
