"""Text standardisation for category columns.

Raw exports spell the same category many ways (``' Flat '``, ``'FLAT'``, ``'\\tflat\\n'``). The
cleaning jobs strip outer white space and title-case each run of letters, the way Python's
``str.strip().str.title()`` does: ``al barsha-south 1st`` becomes ``Al Barsha-South 1St``.
Spark's ``trim`` only removes spaces and ``initcap`` only starts words after spaces, so both are
built here from JVM functions instead; no Python runs per row. Stripping is a ``btrim`` over the
Unicode white-space characters. Title case marks a word break after every non-letter (a marker
character followed by a space), lets ``initcap`` capitalise after each space and removes the
marks again. Text that already holds the marker, or a dotted capital I (whose lower case is a letter
plus a combining dot, which would start a new word), is split into runs and joined instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters by code point: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = "".join(
    chr(c)
    for c in (
        0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
        *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)

# The same set as a regular expression class: tab, line feed, vertical tab, form feed, carriage return, next line (U+0085)
# and the separator categories Zs, Zl, Zp (space, no-break space, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000, U+1680). Written so that Java and RE2 read it the same way.
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

_RUNS = r"(\p{L}+|\P{L}+)"
_MAX_LEN = 1 << 30
# A Unicode noncharacter (reserved for internal use) that marks inserted word breaks.
_MARK = "\uffff"
_DOTTED_I = "\u0130"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _title_case_runs(text: Column) -> Column:
    runs = F.regexp_extract_all(text, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, _MAX_LEN))),
        ).otherwise(run),
    )
    return F.array_join(cased, "")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters and lower-case the rest.

    Digits, punctuation and inner white space are kept as they are; null stays null.
    """
    text = _col(c)
    marked = F.regexp_replace(F.lower(text), F.lit(r"(\P{L})"), F.lit("$1" + _MARK + " "))
    fast = F.replace(F.initcap(marked), F.lit(_MARK + " "), F.lit(""))
    return F.when(text.contains(_MARK) | text.contains(_DOTTED_I), _title_case_runs(text)).otherwise(fast)


def clean_text(c: Column | str) -> Column:
    """Strip, then title-case; null stays null (the rental cleaning's rule)."""
    return title_case(strip_text(c))


def standardize_text(c: Column | str) -> Column:
    """Cast to text with null as ``'nan'``, then strip and title-case (the sales cleaning's rule).

    A missing value therefore becomes the text ``'Nan'``.
    """
    return clean_text(F.coalesce(_col(c).cast("string"), F.lit("nan")))


def strip_text_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`strip_text`."""
    ws = WHITE_SPACE_CLASS
    return f"regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')"


def title_case_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`title_case`."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '\\p{{L}}+|\\P{{L}}+'), "
        "lambda r: CASE WHEN regexp_full_match(r, '\\p{L}+') "
        "THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), '')"
    )


def clean_text_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`clean_text`."""
    return title_case_sql(strip_text_sql(expr))


def standardize_text_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`standardize_text`."""
    return clean_text_sql(f"coalesce(CAST({expr} AS VARCHAR), 'nan')")
