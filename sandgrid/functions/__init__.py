"""Column functions: text standardisation, date parsing, money and ratios."""

from sandgrid.functions.dates import (
    DATE_FORMS,
    MONTH_NAMES,
    date_form,
    format_date,
    format_short_date,
    month_from_name,
    month_name,
    parse_date,
)
from sandgrid.functions.numeric import (
    CLEANING_AED_PER_USD,
    FX_TABLE_AED_PER_USD,
    convert_currency,
    invert_rate,
    nan_to_null,
    per_count,
    safe_divide,
)
from sandgrid.functions.text import clean_text, standardize_text, strip_text, title_case

__all__ = [
    "CLEANING_AED_PER_USD",
    "DATE_FORMS",
    "FX_TABLE_AED_PER_USD",
    "MONTH_NAMES",
    "clean_text",
    "convert_currency",
    "date_form",
    "format_date",
    "format_short_date",
    "invert_rate",
    "month_from_name",
    "month_name",
    "nan_to_null",
    "parse_date",
    "per_count",
    "safe_divide",
    "standardize_text",
    "strip_text",
    "title_case",
]
