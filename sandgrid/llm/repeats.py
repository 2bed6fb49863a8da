"""Find stretches of text that repeat anywhere in a corpus, without listing every window of it.

A text is a sequence of units, words or bytes. A window of a fixed number of units repeats when the
same sequence starts elsewhere. The search goes from short windows to long ones:

1. Every window names its *anchor*, the short window inside it with the smallest hash. Equal windows
   name equal anchors, and neighbouring windows mostly share theirs, so there are few. Windows whose
   anchor is unique in the corpus can't repeat and are done.
2. The windows that share an anchor form a run. Runs that are equal as a whole repeat as a whole.
3. Only where equal anchors stand in different runs, at the ends of repeated passages, are single
   windows of full length compared: within one task for the runs of one anchor if they are few and
   their text is shorter than the hashes of its windows, else by joins.

Rows that share an anchor are reduced to one per run and batch of documents before they are
shuffled, so a passage that a third of all documents hold stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandgrid.llm.hashing import RangeHashes, anchors, mix
from sandgrid.operators.numbering import number_rows
from sandgrid.session import materialise

#: A run is written as start * RUN + number of windows.
RUN = 1024
#: Runs that are compared as text in one task, on average.
TASK_RUNS = 20_000

_WINDOWS = pa.list_(pa.struct([("hash", pa.int64()), ("start", pa.int64())]))
_RUNS = pa.list_(pa.struct([("key", pa.int64()), ("place", pa.int64()), ("text", pa.binary())]))


@dataclass(frozen=True)
class RepeatSearch:
    """``units`` turns a text into 64-bit values, ``window`` of which must repeat.

    ``anchor`` is the length of the short windows. With ``earlier_only`` a window counts as repeated
    when it also starts in a document with a smaller id, else when it starts anywhere else. Up to
    ``together`` different runs with one anchor are compared as text in one task; more go window by window.
    """

    units: Callable[[bytes], np.ndarray]
    window: int
    anchor: int
    earlier_only: bool
    together: int = 0

    def runs(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor hash, hash of the whole run and its place, for every run of windows."""
        hashes = RangeHashes(self.units(text))
        short = hashes.windows(self.anchor)
        at = anchors(short, self.window - self.anchor + 1)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        counts = np.diff(np.append(starts, len(at)))
        at = at[starts]
        whole = hashes.of(starts, starts + counts + (self.window - 1)) + mix((at - starts) * RUN + counts)
        return short[at], whole, starts * RUN + counts

    def covered(self, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The maximal ranges of units under ``counts`` windows from each of ``starts``."""
        order = np.argsort(starts, kind="stable")
        low, high = starts[order], np.maximum.accumulate((starts + counts)[order] + self.window - 1)
        if not len(low):
            return low, high
        new = np.append(True, low[1:] > high[:-1])
        return low[new], high[np.append(np.flatnonzero(new)[1:] - 1, len(low) - 1)]


def _runs_of_batches(batches: Iterator[pa.RecordBatch], search: RepeatSearch) -> Iterator[pa.RecordBatch]:
    """Runs of every document, those known to repeat already marked ``done`` and spread by place."""
    for batch in batches:
        found = [(doc, *search.runs(text.encode())) for doc, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True) if text]
        if not found:
            continue
        docs = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
        anchor, whole, place = (np.concatenate([f[k] for f in found]) for k in (1, 2, 3))
        order = np.lexsort((place, docs, whole))
        docs, anchor, whole, place = docs[order], anchor[order], whole[order], place[order]
        first = np.append(True, whole[1:] != whole[:-1]) if len(whole) else np.zeros(0, bool)
        group = np.cumsum(first) - 1
        if search.earlier_only:
            repeated = docs > docs[first][group]
            done = repeated
        else:
            repeated = np.bincount(group, minlength=first.sum())[group] > 1
            done = repeated & ~first
        key = np.where(done, mix(docs.astype(np.uint64) * np.uint64(RUN) + place.astype(np.uint64)), anchor)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(docs), pa.array(place), pa.array(repeated), pa.array(done)],
            ["key", "whole", "doc_id", "place", "repeated", "done"],
        )


def _decide_runs(documents: DataFrame, search: RepeatSearch) -> DataFrame:
    """Per document the runs that repeat as a whole and those whose windows must be compared."""
    schema = "key long, whole long, doc_id long, place long, repeated boolean, done boolean"
    runs = documents.select("doc_id", "text").filter("doc_id is not null").mapInArrow(lambda batches: _runs_of_batches(batches, search), schema)
    same_anchor = Window.partitionBy("key")
    same_run = Window.partitionBy("key", "whole")
    several = F.min("whole").over(same_anchor) != F.max("whole").over(same_anchor)
    runs = runs.withColumn("several", several).withColumn("first", F.min(F.struct("doc_id", "place")).over(same_run))
    if search.earlier_only:
        repeated, stands = F.col("doc_id") > F.col("first.doc_id"), F.col("doc_id") == F.col("first.doc_id")
    else:
        repeated, stands = F.count("*").over(same_run) > 1, F.struct("doc_id", "place") == F.col("first")
    repeated = F.col("repeated") | repeated
    unsure, few = ~F.col("done") & F.col("several") & stands, F.count("*").over(same_anchor) <= search.together
    marked = runs.select("doc_id", "key", "place", repeated.alias("repeated"), (unsure & few).alias("close"), (unsure & ~few).alias("open"))
    lists = [F.collect_list(F.when(F.col(name), F.col("place"))).alias(name) for name in ("repeated", "open")]
    close = F.collect_list(F.when(F.col("close"), F.struct("key", "place"))).alias("close")
    return marked.filter("repeated or open or close").groupBy("doc_id").agg(*lists, close)


def _compare_runs(table: pa.Table, search: RepeatSearch) -> pa.Table:
    """The windows that repeat among runs given by anchor ``key``, ``doc_id``, ``place`` and ``text``."""
    found = [RangeHashes(search.units(text)).windows(search.window) for text in table["text"].to_pylist()]
    counts = np.array([len(f) for f in found])
    row = np.repeat(np.arange(len(found)), counts)
    docs = table["doc_id"].to_numpy()[row]
    hashes = mix(np.concatenate(found) ^ table["key"].to_numpy().view(np.uint64)[row])
    start = table["place"].to_numpy()[row] // RUN + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    order = np.lexsort((docs, hashes))
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    group = np.cumsum(new) - 1
    repeated = docs[order] > docs[order][new][group] if search.earlier_only else np.bincount(group)[group] > 1
    at = np.sort(order[repeated])
    # Neighbouring windows of a run are told as one place.
    first = np.append(True, (np.diff(at) != 1) | (np.diff(row[at]) != 0))[: len(at)]
    lengths = np.diff(np.append(np.flatnonzero(first), len(at)))
    return pa.table({"doc_id": docs[at[first]], "place": start[at[first]] * RUN + lengths})


def _repeated_windows(windows: DataFrame, search: RepeatSearch) -> DataFrame:
    """Of ``windows`` (hash, doc_id, start) those that repeat."""
    uses = windows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("uses"))
    uses = uses.filter("last_id > first_id" if search.earlier_only else "uses > 1")
    found = windows.join(uses, "hash")
    return found.filter("doc_id > first_id") if search.earlier_only else found


def _with_own_numbers(documents: DataFrame) -> DataFrame | None:
    """``text``, ``shared_id`` and a number for each row in order of id and text, if any id stands on several rows."""
    named = documents.select("doc_id", "text").filter("doc_id is not null")
    if named.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return None
    numbered = number_rows(named, [F.col("doc_id"), F.col("text")], "number")
    return materialise(numbered.select(F.col("number").alias("doc_id"), "text", F.col("doc_id").alias("shared_id")), "numbered-texts")


def cut_repeats(
    documents: DataFrame, search: RepeatSearch, finish: Callable[[bytes, np.ndarray, np.ndarray], tuple], names: list[str], types: list[pa.DataType]
) -> DataFrame:
    """``doc_id`` and what ``finish`` makes of each text and its repeated ranges (starts, ends).

    ``documents`` has ``doc_id``, which tells texts apart, and ``text``; null counts as empty. Rows that
    share an id are documents of their own, in order of their texts. Texts without an id can't be told
    apart: they stay whole and make no other text repeat.
    """
    if numbered := _with_own_numbers(documents):
        named = cut_repeats(numbered, search, finish, names, types).join(numbered.select("doc_id", "shared_id"), "doc_id")
        unnamed = cut_repeats(documents.filter("doc_id is null"), search, finish, names, types)
        return named.select(F.col("shared_id").alias("doc_id"), *names).union(unnamed)
    decided = materialise(_decide_runs(documents, search), "repeated-runs")
    fields = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in zip(names, types, strict=True))

    def table(ids: list, rows: list[tuple | None]) -> list[pa.Array]:
        columns = [pa.array([row and row[k] for row in rows], kind) for k, kind in enumerate(types)]
        return [pa.array(ids, pa.int64()), *columns]

    def ranges(*places: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
        places = np.array([place for some in places for place in some or ()], np.int64)
        return search.covered(places // RUN, places % RUN)

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, texts, windows, runs = [], [], [], [], []
            for doc, text, repeated, unsure, close in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                data = (text or "").encode()
                ids.append(doc)
                rows.append(None if unsure or close else finish(data, *ranges(repeated)))
                texts.append(text if unsure or close else None)
                places = np.array(unsure or [], np.int64)
                counts = places % RUN
                at = np.repeat(places // RUN - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                hashes = RangeHashes(search.units(data)).of(at, at + search.window).view(np.int64) if len(at) else at
                windows.append([{"hash": h, "start": w} for h, w in zip(hashes.tolist(), at.tolist(), strict=True)])
                runs.append([run | {"text": data[(p := run["place"]) // RUN : p // RUN + p % RUN + search.window - 1]} for run in close or ()])
            yield pa.RecordBatch.from_arrays(
                [*table(ids, rows), pa.array(texts, pa.string()), batch.column(2), pa.array(windows, _WINDOWS), pa.array(runs, _RUNS)],
                ["doc_id", *names, "text", "repeated", "windows", "runs"],
            )

    def second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, *rest = map(pa.Array.to_pylist, batch.columns)
            rows = [finish(text.encode(), *ranges(repeated, more)) for text, repeated, more in zip(*rest, strict=True)]
            yield pa.RecordBatch.from_arrays(table(ids, rows), ["doc_id", *names])

    joined = documents.select("doc_id", "text").join(decided, "doc_id", "left").select("doc_id", "text", "repeated", "open", "close")
    lists = "windows array<struct<hash: long, start: long>>, runs array<struct<key: long, place: long, text: binary>>"
    passed = materialise(joined.mapInArrow(first_pass, f"doc_id long, {fields}, text string, repeated array<long>, {lists}"), "repeats")
    unsure = passed.filter("text is not null")
    windows = _repeated_windows(unsure.select("doc_id", F.inline("windows")), search)
    more = windows.select("doc_id", (F.col("start") * RUN + 1).alias("place"))
    if search.together:
        tasks = decided.agg(F.ceil(F.sum(F.size("close")) / TASK_RUNS)).first()[0] or 1
        runs = unsure.select("doc_id", F.inline("runs")).withColumn("task", F.pmod("key", F.lit(tasks)))
        compared = runs.groupBy("task").applyInArrow(lambda rows: _compare_runs(rows, search), "doc_id long, place long")
        more = more.union(compared)
    more = materialise(more.groupBy("doc_id").agg(F.collect_list("place").alias("more")), "repeated-windows")
    second = unsure.select("doc_id", "text", "repeated").join(more, "doc_id", "left").select("doc_id", "text", "repeated", "more")
    finished = second.mapInArrow(second_pass, f"doc_id long, {fields}")
    return passed.filter("text is null").select("doc_id", *names).union(finished)
