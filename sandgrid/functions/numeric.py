"""Money and ratio helpers.

All arithmetic stays in double precision. Division by zero gives null instead of an error, so that one
zero area cannot spoil an average; a caller that wants the infinity can ask for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# AED per USD used by the sales and rental cleaning.
CLEANING_AED_PER_USD = 3.67
# AED per USD peg written into the monthly FX table.
FX_TABLE_AED_PER_USD = 3.673


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, null included, pass."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def convert_currency(c: Column | str, rate: float = CLEANING_AED_PER_USD) -> Column:
    """Divide an amount by a rate (AED to USD by default); the amount is read as double."""
    return _col(c).cast("double") / F.lit(float(rate))


def safe_divide(a: Column | str, b: Column | str, on_zero: str = "null") -> Column:
    """``a / b`` in double precision; null when either is null.

    With a ``b`` of 0 the result is null, or with ``on_zero="inf"`` an infinity of the sign of ``a``
    (NaN for 0 / 0).
    """
    x, y = _col(a).cast("double"), _col(b).cast("double")
    if on_zero == "null":
        return F.try_divide(x, y)
    if on_zero != "inf":
        raise ValueError(f"on_zero is 'null' or 'inf', not {on_zero!r}")
    return F.when(y == 0, x * F.lit(float("inf"))).otherwise(F.try_divide(x, y))


def per_count(a: Column | str, count: Column | str) -> Column:
    """``a`` per unit of ``count``, where a count of 0 counts as 1 and a null count gives null."""
    n = _col(count)
    return _col(a).cast("double") / F.when(n == 0, F.lit(1)).otherwise(n).cast("double")


def invert_rate(c: Column | str) -> Column:
    """Reciprocal of a quoted rate (USD per unit to units per USD); null for 0 or null."""
    return F.try_divide(F.lit(1.0), _col(c).cast("double"))
