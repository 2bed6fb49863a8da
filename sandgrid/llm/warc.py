"""Write web pages to WARC archives and read them back.

Payloads are stored once: a page with the same payload as another becomes a revisit record that
refers to it. Long records are written in segments. Reading groups the continuation records of one
origin, puts them in order by segment number, checks the total length and takes the payload out of
its HTTP message, chunked transfer framing included.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sandgrid.session import materialise, new_run_dir, table_path

#: Smaller payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 100
#: Longest block of one record; longer ones continue in further records.
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 2000
CAPTURED = "2024-01-01T00:00:00Z"

_FIELDS = pa.schema(
    [
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.string()),
        ("segment", pa.int64()),
        ("total_bytes", pa.int64()),
        ("block", pa.binary()),
    ]
)
_RECORD_SCHEMA = "record_type string, record_id string, refers_to string, segment long, total_bytes long, block binary"


def record_id(page_id: int, digest: str) -> str:
    return f"<urn:page:{page_id}:{digest}>"


def _record(kind: str, headers: list[tuple[str, object]], block: bytes) -> bytes:
    """One record without its last line feed, which the text writer adds."""
    lines = [("WARC-Type", kind), *headers, ("WARC-Date", CAPTURED), ("Content-Length", len(block))]
    head = "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r"


def http_message(payload: bytes) -> bytes:
    """An HTTP response with ``payload`` in chunked transfer framing."""
    parts = [b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"]
    for at in range(0, len(payload), CHUNK_BYTES):
        chunk = payload[at : at + CHUNK_BYTES]
        parts += [b"%x\r\n" % len(chunk), chunk, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def http_payload(message: bytes) -> bytes | None:
    """The payload of an HTTP response; None where its framing is broken."""
    head, found, body = message.partition(b"\r\n\r\n")
    if not found:
        return None
    if not re.search(rb"^transfer-encoding:.*\bchunked\s*$", head, re.IGNORECASE | re.MULTILINE):
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        at, length = end + 2, int(size, 16)
        if not length:
            return b"".join(parts)
        if body[at + length : at + length + 2] != b"\r\n":
            return None
        parts.append(body[at : at + length])
        at += length + 2


def _page_records(page: dict, segment_bytes: int) -> Iterator[bytes]:
    own = record_id(page["page_id"], page["digest"])
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "") or None
    about = [("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha256:{page['digest']}")]
    if page["first_id"] is not None:
        origin = record_id(page["first_id"], page["digest"])
        yield _record("revisit", [("WARC-Record-ID", own), *about, ("WARC-Refers-To", origin)], b"")
        return
    message = http_message(page["payload"])
    blocks = [message[at : at + segment_bytes] for at in range(0, len(message), segment_bytes)]
    for number, block in enumerate(blocks, 1):
        headers = [("WARC-Record-ID", own if number == 1 else f"{own[:-1]}:{number}>")]
        headers += [("WARC-Segment-Number", number)] if len(blocks) > 1 else []
        if number > 1:
            headers += [("WARC-Segment-Origin-ID", own)]
            headers += [("WARC-Segment-Total-Length", len(message))] if number == len(blocks) else []
        yield _record("response" if number == 1 else "continuation", [*headers, *(about if number == 1 else [])], block)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files into the new folder ``path``.

    Of pages with an equal payload of at least 100 bytes the one with the smallest ``page_id`` is a
    response, the others revisit it. Null html is an empty payload.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    described = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = F.length("payload") >= MIN_SHARED_BYTES
    firsts = described.filter(large).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("uses"))
    # Only payloads in use more than once need looking up; pages stay where they are if those are few.
    marked = described.join(firsts.filter("uses > 1").drop("uses"), "digest", "left")
    marked = marked.withColumn("first_id", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(_page_records(page, segment_bytes), pa.binary())], ["record"])

    # The text writer stores the bytes of a string as they are.
    records = marked.mapInArrow(write, "record binary").select(F.col("record").cast("string").alias("value"))
    records.write.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _unzip(content: bytes) -> bytes:
    """All that can be read of an archive gzipped as a whole or by record; broken members end where they break."""
    parts = []
    while content:
        member = zlib.decompressobj(31)
        try:
            parts += [member.decompress(content), member.flush()]
            content = member.unused_data
        except zlib.error:
            following = content.find(b"\x1f\x8b\x08", 1)
            content = content[following:] if following > 0 else b""
    return b"".join(parts)


def parse_records(content: bytes) -> Iterator[dict]:
    """The records of one archive, gzipped as a whole or by record, or not at all.

    A record that is cut short has no ``block``; one whose header can't be read is of type ``damaged``.
    Reading goes on at the next record.
    """
    content = _unzip(content) if content[:2] == b"\x1f\x8b" else content
    at = content.find(b"WARC/")
    while at >= 0:
        end = content.find(b"\r\n\r\n", at)
        start = end + 4 if end >= 0 else len(content)
        lines = content[at:start].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        numbers = [fields.get(name) for name in ("content-length", "warc-segment-number", "warc-segment-total-length")]
        own_id = fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
        if end < 0 or not (numbers[0] and own_id and "warc-type" in fields) or not all(n is None or (n.isascii() and n.isdigit()) for n in numbers):
            yield dict.fromkeys(("refers_to", "segment", "total_bytes", "block")) | {"record_type": "damaged", "record_id": own_id}
            at = content.find(b"WARC/", at + 5)
            continue
        length, number, total = (n and int(n) for n in numbers)
        stop = start + length
        # Two line ends follow every block, unless the file ends there.
        whole = stop == len(content) or content[stop : stop + 4] == b"\r\n\r\n"
        yield {
            "record_type": fields["warc-type"],
            "record_id": own_id,
            "refers_to": fields.get("warc-refers-to"),
            "segment": number,
            "total_bytes": total,
            "block": content[start:stop] if whole else None,
        }
        at = content.find(b"WARC/", stop if whole else start)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path``; continuation records carry the id of their origin as ``record_id``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse_records(content.as_py()):
                    rows.append(row)
                    size += len(row["block"] or b"")
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _FIELDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _FIELDS)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _RECORD_SCHEMA)


def join_segments(numbers: list[int], blocks: list[bytes], total: int | None) -> bytes | None:
    """The block that segments make up in order of number; None if one is missing or cut short, or the length is wrong."""
    by_number = {number: block for number, block in zip(numbers, blocks, strict=True) if block is not None}
    whole = b"".join(by_number[number] for number in sorted(by_number))
    complete = sorted(by_number) == list(range(1, len(by_number) + 1)) and len(whole) == total
    return whole if complete else None


def read_payloads(records: DataFrame) -> DataFrame:
    """``record_id``, ``record_type``, ``refers_to`` and ``payload`` of every response and revisit record.

    The payload is null for revisits, and for responses that are incomplete, cut short or badly framed;
    records of type ``damaged`` could not be read at all.
    Repeated copies of a segment count once.
    """
    single = records.filter("segment is null").select(
        "record_id", "record_type", "refers_to", F.array(F.lit(1).cast("long")).alias("numbers"), F.array("block").alias("blocks"), F.length("block").cast("long").alias("total")
    )
    parts = F.collect_list(F.struct("segment", "block"))
    segmented = (
        records.filter("segment is not null")
        .groupBy("record_id")
        .agg(parts.alias("parts"), F.max("total_bytes").alias("total"))
        .select(
            "record_id", F.lit("response").alias("record_type"), F.lit(None).cast("string").alias("refers_to"), F.col("parts.segment").alias("numbers"), F.col("parts.block").alias("blocks"), "total"
        )
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, numbers, blocks, total in zip(*(batch.column(k).to_pylist() for k in (1, 3, 4, 5)), strict=True):
                message = join_segments(numbers, blocks, total) if kind == "response" else None
                payloads.append(None if message is None else http_payload(message))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(payloads, pa.binary())], ["record_id", "record_type", "refers_to", "payload"]
            )

    return single.unionByName(segmented).mapInArrow(decode, "record_id string, record_type string, refers_to string, payload binary")


def _page_of(record: str) -> Column:
    """The page id inside a record id; null for a page without one."""
    return F.split(record, ":")[2].try_cast("long")


def archive_and_describe(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to WARC archives, read them back and describe every page's payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256), ``record_type`` and
    ``refers_to``, the page that a revisit refers to. Null html is an empty payload, and a page
    without an id is always a response. Rows equal in id and payload are one page.
    """
    spark = pages.sparkSession
    path = new_run_dir(spark, "warc")
    write_archives(pages, path)
    found = read_payloads(read_records(spark, path)).select(
        "record_id", "record_type", "refers_to", F.length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    )
    # Only lengths and digests are kept, so the archives are read once for both kinds of record.
    found = materialise(found.dropDuplicates(["record_id"]), "warc-payloads")
    responses = found.filter("record_type = 'response'")
    revisits = found.filter("record_type = 'revisit'").select("record_id", "record_type", "refers_to")
    origins = responses.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest")
    return responses.unionByName(revisits.join(origins, "refers_to")).select(
        _page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", _page_of("refers_to").alias("refers_to")
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payloads of all ``pages`` after a round trip through WARC archives."""
    return archive_and_describe(spark.read.parquet(table_path(source_dir, "pages")))
