"""The records of headed CSV exports whose fields may hold line breaks, read by many tasks.

Whether a line break ends a record depends on the quotes before it, back to the start of the file.
So the lines are gathered into blocks first, and each block says how it leaves its last record: once for
a start between records, once for a start inside a quoted field. These two answers, followed from block
to block, give every block's real start; the blocks are then cut into records independently of each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sandgrid.session import materialise

# A quoted field from behind its opening quote. Text behind the closing quote belongs to the field.
_QUOTED = rb'[^"]*(?:""[^"]*)*"(?!")[^,\n]*'
_FIELD = rb'(?:"' + _QUOTED + rb'|(?!")[^,\n]*)'
_MORE = rb"(?:," + _FIELD + rb")*\n"
_RECORD = re.compile(_FIELD + _MORE)
_REST = re.compile(_QUOTED + _MORE)

_KEY = [("file", pa.string()), ("split", pa.int64()), ("block", pa.int64())]
_KEY_NAMES = [name for name, _ in _KEY]
_BLOCKS = pa.schema(
    [*_KEY, ("text", pa.binary()), ("open_from_outside", pa.bool_()), ("open_from_inside", pa.bool_()), ("closes", pa.bool_())]
)
_STARTS = pa.schema([*_KEY, ("inside", pa.bool_()), ("record", pa.int64())])
_PIECES = pa.schema([*_KEY, ("record", pa.int64()), ("header", pa.bool_()), ("text", pa.binary())])


def _ends(text: bytes, at: int) -> list[int]:
    """Where the records end that follow each other from ``at``; one that goes on behind ``text`` is left out."""
    ends = []
    while at < len(text) and (record := _RECORD.match(text, at)):
        at = record.end()
        ends.append(at)
    return ends


def _rest(text: bytes) -> int:
    """Where a record ends that is inside a quoted field at the start of ``text``; 0 if it goes on behind it."""
    rest = _REST.match(text)
    return rest.end() if rest else 0


def _block(text: bytes) -> tuple[bytes, bool, bool, bool]:
    """``text`` with the answers that :func:`_follow` needs."""
    ends, rest = _ends(text, 0), _rest(text)
    outside = not ends or ends[-1] < len(text)
    if not rest:
        return text, outside, True, False
    inside = outside if rest in ends else ([rest] + _ends(text, rest))[-1] < len(text)
    return text, outside, inside, True


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines in file order to blocks of lines."""
    last, number = None, 0
    for batch in batches:
        places = batch.select(["file_path", "file_block_start"])
        start = 0
        while start < batch.num_rows:
            place, end = tuple(places.slice(start, 1).to_pylist()[0].values()), batch.num_rows
            if tuple(places.slice(end - 1).to_pylist()[0].values()) != place:
                end = next(i for i, row in enumerate(places.to_pylist()) if i > start and tuple(row.values()) != place)
            number = number + 1 if place == last else 0
            text = b"\n".join(batch["value"].slice(start, end - start).to_pylist()) + b"\n"
            yield pa.RecordBatch.from_pylist([dict(zip(_BLOCKS.names, (*place, number, *_block(text)), strict=True))], schema=_BLOCKS)
            last, start = place, end


def _follow(blocks: pa.Table) -> pa.Table:
    """How each block of a file starts, and how many of the records open at a block's start ended before it."""
    inside, record, starts = False, 0, []
    for block in blocks.sort_by([("split", "ascending"), ("block", "ascending")]).to_pylist():
        starts.append({name: block[name] for name in _KEY_NAMES} | {"inside": inside, "record": record})
        record += inside and block["closes"]
        inside = block["open_from_inside"] if inside else block["open_from_outside"]
    return pa.Table.from_pylist(starts, schema=_STARTS)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records that lie within one block, header lines left out."""
    for batch in batches:
        for block in batch.to_pylist():
            text, at = block["text"], 0
            if block["inside"]:
                at = _rest(text) or len(text)
            ends = _ends(text, at)
            records = [text[a:b].removesuffix(b"\n").removesuffix(b"\r") for a, b in zip([at, *ends], ends)]
            records = [record for record in records if record]
            if block["split"] == block["block"] == 0:
                records = records[1:]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["text"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of records that go over the edge of a block, numbered by record."""
    for batch in batches:
        for block in batch.to_pylist():
            text, record, at, pieces = block["text"], block["record"], 0, []
            if block["inside"]:
                at = _rest(text) or len(text)
                pieces.append((record, False, text[:at]))
                record += 1
            ends = _ends(text, at)
            at = ends[-1] if ends else at
            if at < len(text):
                header = block["split"] == block["block"] == 0 and not text[:at].strip(b"\r\n")
                pieces.append((record, header, text[at:]))
            place = tuple(block[name] for name in _KEY_NAMES)
            yield pa.RecordBatch.from_pylist([dict(zip(_PIECES.names, (*place, *piece), strict=True)) for piece in pieces], schema=_PIECES)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record below the header lines of the CSV files at ``path``, as the text column ``value``.

    Quotes inside quoted fields are doubled, lines end in LF or CRLF. The text is written once, as a table of this run.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    placed = lines.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary").alias("value"))
    blocks = materialise(placed.mapInArrow(_gather, from_arrow_schema(_BLOCKS)), "csv-blocks")
    starts = blocks.drop("text").groupBy("file").applyInArrow(_follow, from_arrow_schema(_STARTS))
    started = blocks.join(F.broadcast(starts), _KEY_NAMES)
    whole = started.select("split", "block", "text", "inside").mapInArrow(_whole, "text binary")
    over_edges = started.where(F.col("inside") | F.col("open_from_outside")).select(*_KEY_NAMES, "text", "inside", "record")
    joined = (
        over_edges.mapInArrow(_pieces, from_arrow_schema(_PIECES))
        .groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("split", "block", F.col("text").cast("string").alias("text")))).alias("pieces"), F.max("header").alias("header"))
        .where("NOT header")
        .select(F.regexp_replace(F.array_join("pieces.text", ""), r"\r?\n\z", ""))
    )
    return whole.select(F.col("text").cast("string").alias("value")).union(joined)
