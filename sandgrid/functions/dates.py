"""Date parsing and calendar labels.

Valuation dates arrive as text in several forms. A value is read with the first form that matches
the whole text with a four-digit year and a real calendar date; anything else becomes null. Each
form is guarded by a regular expression of its shape, so at most one parser runs per value and
junk never reaches a parser at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (name, whole-text shape, Spark parse pattern, DuckDB strptime pattern), in priority order.
DATE_FORMS: tuple[tuple[str, str, str, str], ...] = (
    (
        "yyyy-M-d H:m:s",
        r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}",
        "yyyy-M-d H:m:s",
        "%Y-%m-%d %H:%M:%S",
    ),
    ("yyyy-M-d", r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "yyyy-M-d", "%Y-%m-%d"),
    ("d-M-yyyy", r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "d-M-yyyy", "%d-%m-%Y"),
    ("M/d/yyyy", r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "M/d/yyyy", "%m/%d/%Y"),
)

# English month names, January first; used to turn a month name back into a month number.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _forms(forms):
    return DATE_FORMS if forms is None else tuple(f for f in DATE_FORMS if f[0] in forms)


def parse_date(c: Column | str, forms: tuple[str, ...] | None = None) -> Column:
    """Parse text to a date with the first matching form, else null. ``forms`` limits the list."""
    text = _col(c)
    result = None
    for _, shape, pattern, _ in _forms(forms):
        parsed = F.to_date(F.try_to_timestamp(text, F.lit(pattern)))
        cond = text.rlike(f"^{shape}$")
        result = F.when(cond, parsed) if result is None else result.when(cond, parsed)
    return result


def date_form(c: Column | str) -> Column:
    """Name of the form a date text parses with, ``'unparsable'`` for other text, ``'null'`` for null."""
    text = _col(c)
    result = F.when(text.isNull(), F.lit("null"))
    for name, shape, pattern, _ in DATE_FORMS:
        ok = text.rlike(f"^{shape}$") & F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
        result = result.when(ok, F.lit(name))
    return result.otherwise(F.lit("unparsable"))


def format_date(c: Column | str) -> Column:
    """Zero-padded ``MM/dd/yyyy`` text."""
    return F.date_format(_col(c), "MM/dd/yyyy")


def format_short_date(c: Column | str) -> Column:
    """Unpadded ``M/d/yy`` text, as the FX table labels its months."""
    return F.date_format(_col(c), "M/d/yy")


def month_name(c: Column | str) -> Column:
    """Full English month name."""
    return F.date_format(_col(c), "MMMM")


def month_from_name(year: Column | str, name: Column | str) -> Column:
    """First day of the month named by a year and an English month name; null for unknown names."""
    number = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(name))
    return F.when(number > 0, F.make_date(_col(year), number.cast("int"), F.lit(1)))


def parse_date_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`parse_date` over all forms."""
    whens = " ".join(
        f"WHEN regexp_full_match({expr}, '{shape}') THEN CAST(try_strptime({expr}, '{duck}') AS DATE)"
        for _, shape, _, duck in DATE_FORMS
    )
    return f"(CASE {whens} END)"


def date_form_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`date_form`."""
    whens = " ".join(
        f"WHEN regexp_full_match({expr}, '{shape}') AND try_strptime({expr}, '{duck}') IS NOT NULL "
        f"THEN '{name}'"
        for name, shape, _, duck in DATE_FORMS
    )
    return f"(CASE WHEN {expr} IS NULL THEN 'null' {whens} ELSE 'unparsable' END)"
