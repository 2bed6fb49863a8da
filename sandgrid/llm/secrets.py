"""Find credentials in text: known forms, and strings too random to be words.

Known forms are found by pattern. Every other long string of letters, digits and a few signs is a
candidate: a window slides over what no known form covers of it. Its Shannon entropy, kept by
incremental letter counts, is held against a limit for its class of characters, and its pairs of
letters against those of words, which spares words and paths. An allow-list spares record numbers
and sample keys.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sandgrid.session import table_path

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Shortest value of an assignment.
ASSIGNED = 12

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Characters of a window's class and the bits per character from which it counts as random.
CLASSES = (
    (frozenset("0123456789"), math.inf),
    (frozenset("0123456789abcdefABCDEF"), 2.9),
    (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 3.5),
    (frozenset("abcdefghijklmnopqrstuvwxyz0123456789"), 3.5),
    (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"), 3.7),
)
#: Strings that look random but are none: record numbers with dashes, and sample keys that end in EXAMPLE.
ALLOWED = re.compile(
    r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])"
    r"|(?<![0-9A-Za-z+/])[0-9A-Za-z+/]{8,40}(?![0-9A-Za-z+/])(?:(?<=[0-9A-Za-z]EXAMPLE)|(?<=[0-9A-Za-z]EXAMPLEKEY))"
)

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: How common a pair of letters is in English, German, French and Spanish words and in names in code: a
#: row for each first letter, a digit for each second one, 6 plus the binary logarithm of its share over chance.
_COMMON = """
55775252723768453778832340 63439322650832831553611151 61326209905521820446400020 74359434820534922566523330
74666443722658544976543525 75547744813744842766732253 94429356603546640665533123 86419046704635742567544024
64758451412669843568250304 92446322523233642363643222 53449442722645442374435141 73459320812832732355521070
85239121802454671254511130 75677485634555644578553023 54654340633569553785845200 92448714602723760756512061
31131211112522121332921111 85549255724555742767543043 64858357744553655569623140 74438228802433641765533156
65539433502668664666241802 82339221911343611232111111 82347329813436721663224211 73748413722663785748362441
65557455622666782588345344 75648254644552544556942135
""".split()
#: Sum over the pairs of a window up to which it doesn't read as words. Words have about +20, random letters -25.
UNLIKE_WORDS = -8


def _pair_score(a: str, b: str) -> int:
    """How much the neighbours ``a`` and ``b`` speak for words (above 0) or for a random string (below)."""
    if not (a.isalnum() and b.isalnum()):
        return 0
    if ord(b) - ord(a) == 1:  # alphabets and counted digits
        return 3
    if a.isdigit() or b.isdigit():
        return -1 if a.isdigit() and b.isdigit() else -2
    if a.islower() and b.isupper():
        return -2
    return int(_COMMON[_LETTERS.index(a.lower())][_LETTERS.index(b.lower())]) - 6


_PAIR_SCORES = {a + b: _pair_score(a, b) for a in CLASSES[-1][0] for b in CLASSES[-1][0]}
_C_LOG_C = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def random_span(text: str) -> tuple[int, int] | None:
    """The stretch of ``text`` from its first to its last random window, with all letters and digits joined to it."""
    counts: dict[str, int] = {}
    outside = [sum(c not in letters for c in text[:WINDOW]) for letters, _ in CLASSES]
    pairs = [0, *(_PAIR_SCORES[text[k : k + 2]] for k in range(len(text) - 1))]
    total, likeness, first, last = 0.0, 0, None, None
    for at, letter in enumerate(text):
        likeness += pairs[at]
        if at >= WINDOW:
            likeness -= pairs[at - WINDOW + 1]
            old = text[at - WINDOW]
            total += _C_LOG_C[counts[old] - 1] - _C_LOG_C[counts[old]]
            counts[old] -= 1
            for k, (letters, _) in enumerate(CLASSES):
                outside[k] += (letter not in letters) - (old not in letters)
        count = counts.get(letter, 0)
        total += _C_LOG_C[count + 1] - _C_LOG_C[count]
        counts[letter] = count + 1
        if at >= WINDOW - 1 and likeness <= UNLIKE_WORDS:
            limit = next((bits for k, (_, bits) in enumerate(CLASSES) if not outside[k]), math.inf)
            if math.log2(WINDOW) - total / WINDOW >= limit:
                first, last = at - WINDOW + 1 if first is None else first, at + 1
    if first is None:
        return None
    while first and text[first - 1].isalnum():
        first -= 1
    while last < len(text) and text[last].isalnum():
        last += 1
    return first, last


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all secrets in order; positions count code points, ends are exclusive."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    # Candidates and known secrets are both walked once, in order.
    ahead, near = sorted(spans, reverse=True), []
    for found in _CANDIDATE.finditer(text):
        at, end = found.span()
        while ahead and ahead[-1][0] < end:
            near.append(ahead.pop())
        near = [span for span in near if span[2] > at]
        covered = [(a, b) for a, _, b in near] + [m.span() for m in ALLOWED.finditer(text, at, end)]
        for a, b in [*sorted(covered), (end, end)]:
            if a - at >= WINDOW and (span := random_span(text[at:a])):
                spans.append((at + span[0], 3, at + span[1]))
            at = max(at, b)
    return sorted(spans)


def describe_spans(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redact(text: str, mask: str = "[secret]") -> str:
    """``text`` with ``mask`` in place of each secret; overlapping ones are masked together."""
    kept, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join([*kept, text[at:]]) if kept else text


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_secrets(text.as_py() or "") for text in batch.column(1)]
        base = [[s for s in spans if s[1] < 3] for spans in found]
        counts = [pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in range(3)]
        digests = [hashlib.sha256(describe_spans(spans).encode()).hexdigest() for spans in base]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array([describe_spans(s) for s in found], pa.string())],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
        )


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every row of ``documents`` (``doc_id``, ``text``); a null text has none.

    Returns ``doc_id``, the number of secrets of each known form, ``base_sha256`` over those, and
    ``spans``, all secrets as ``kind:start:end`` joined by commas.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return documents.select("doc_id", "text").mapInArrow(_scan, schema)


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets masked in ``text``; all other columns and null texts stay."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([None if (t := text.as_py()) is None else redact(t) for text in batch.column(at)], pa.string())
            yield batch.set_column(at, "text", texts)

    return documents.mapInArrow(mask, documents.schema)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``."""
    return scan_secrets(spark.read.parquet(table_path(source_dir, "documents")))
