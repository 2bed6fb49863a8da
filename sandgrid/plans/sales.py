"""Sale valuations: cleaning, the analysis table, quarantine and audits.

The cleaning keeps building-type valuations in six sub-types, reads their mixed-form dates, turns
AED into USD, drops rows missing a date, worth, type or district, standardises four text columns
and derives worth per square foot. The order of the steps shows in the results: the category
filters see the raw text (so ``' flat '`` is out of scope), and the incomplete-sales side report
branches off before conversion and null removal.

Every function is a lazy ``DataFrame -> DataFrame`` step; all of it is narrow (no shuffle) until
a report groups the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandgrid.functions.dates import date_form, format_date, parse_date
from sandgrid.functions.numeric import CLEANING_AED_PER_USD, convert_currency, safe_divide
from sandgrid.functions.text import clean_text, standardize_text
from sandgrid.operators.filters import drop_null_rows, exclude_value, keep_values, not_equal_keep_null
from sandgrid.operators.numbering import rank_within_groups
from sandgrid.operators.projections import drop_index_column, move_column, select_columns
from sandgrid.schemas import CLEAN_SALES, SALES_ANALYSIS, VALUATIONS

# Property type left out of the analysis (bare land).
EXCLUDED_TYPE = "Land"
# Property sub-types kept: homes, offices and whole buildings.
SUB_TYPES = ("Flat", "Office", "Villa", "Hotel Apartment", "Hotel Rooms", "Buildings")
# Status codes of valuations that are not yet completed.
INCOMPLETE_STATUSES = ("COMMITTED", "ENTERED")
# Columns a cleaned sale must have.
REQUIRED_COLUMNS = ("instance_date", "actual_worth", "property_type_en", "area_name_en")
# Text columns standardised by the cleaning.
TEXT_COLUMNS = ("row_status_code", "property_type_en", "property_sub_type_en", "area_name_en")

# Hidden column carrying the parsed sale date between steps, so the text is parsed only once.
SALE_DATE_COLUMN = "__sale_date"
_DATE = SALE_DATE_COLUMN


def in_scope(excluded_type: str = EXCLUDED_TYPE, sub_types: Sequence[str] = SUB_TYPES) -> Column:
    """Predicate of the two scoping steps: not the excluded type (null kept), sub-type listed."""
    return not_equal_keep_null("property_type_en", excluded_type) & F.col("property_sub_type_en").isin(
        list(sub_types)
    )


def scope_sales(
    df: DataFrame, excluded_type: str = EXCLUDED_TYPE, sub_types: Sequence[str] = SUB_TYPES
) -> DataFrame:
    """Steps 1 and 2: drop the excluded type, keep the listed sub-types (exact raw text)."""
    return keep_values(exclude_value(df, "property_type_en", excluded_type), "property_sub_type_en", sub_types)


def with_parsed_dates(df: DataFrame, forms: tuple[str, ...] | None = None) -> DataFrame:
    """Step 3: ``instance_date`` rewritten as ``MM/dd/yyyy`` text, or null when it does not parse.

    The parsed date is kept in a hidden column so later steps need not parse the text again.
    """
    parsed = df.withColumn(_DATE, parse_date("instance_date", forms))
    return parsed.withColumn("instance_date", format_date(F.col(_DATE)))


def incomplete_sales(dated_scoped: DataFrame, statuses: Sequence[str] = INCOMPLETE_STATUSES) -> DataFrame:
    """Side report: scoped, dated valuations whose raw status is one of ``statuses``.

    Worth stays in AED, nulls stay and the text is not cleaned.
    """
    return select_columns(keep_values(dated_scoped, "row_status_code", statuses), VALUATIONS.names)


def finish_sales(dated_scoped: DataFrame, rate: float = CLEANING_AED_PER_USD) -> DataFrame:
    """Steps 4 to 6: convert worth, drop incomplete rows, standardise text, add worth per sq ft."""
    converted = dated_scoped.withColumn("actual_worth", convert_currency("actual_worth", rate))
    complete = drop_null_rows(converted, REQUIRED_COLUMNS)
    texted = complete.withColumns({c: standardize_text(c) for c in TEXT_COLUMNS})
    return texted.withColumn("worth_per_sqft", safe_divide("actual_worth", "actual_area"))


def clean_sales_with_date(
    valuations: DataFrame,
    rate: float = CLEANING_AED_PER_USD,
    sub_types: Sequence[str] = SUB_TYPES,
    forms: tuple[str, ...] | None = None,
) -> DataFrame:
    """Cleaned sales plus the hidden parsed-date column that :func:`prepare_sales` reuses."""
    scoped = scope_sales(valuations, sub_types=sub_types)
    finished = finish_sales(with_parsed_dates(scoped, forms), rate)
    return finished.select(*[f.name for f in CLEAN_SALES.fields], _DATE)


def clean_sales(
    valuations: DataFrame,
    rate: float = CLEANING_AED_PER_USD,
    sub_types: Sequence[str] = SUB_TYPES,
    forms: tuple[str, ...] | None = None,
) -> DataFrame:
    """Raw valuations (NaN read as null) to cleaned USD sales, one row per surviving row."""
    return clean_sales_with_date(valuations, rate, sub_types, forms).drop(_DATE)


def prepare_sales(clean: DataFrame) -> DataFrame:
    """Cleaned sales to the analysis table: ``year`` inserted after ``procedure_id``.

    Reads the hidden parsed date when the input carries it, else parses the ``MM/dd/yyyy`` text.
    A saved row label from an export is dropped.
    """
    dated = clean.withColumn("year", F.year(_sale_date(clean)).cast("int")).drop(_DATE)
    return move_column(drop_index_column(dated), "year", 1)


def _sale_date(clean: DataFrame) -> Column:
    if _DATE in clean.columns:
        return F.col(_DATE)
    return F.to_date(F.try_to_timestamp(F.col("instance_date"), F.lit("MM/dd/yyyy")))


def analysis_with_month(clean: DataFrame) -> DataFrame:
    """The analysis table plus ``month``, the first day of the sale's month."""
    date = _sale_date(clean)
    out = clean.withColumn("year", F.year(date).cast("int")).withColumn("month", F.trunc(date, "month"))
    return out.select(*[f.name for f in SALES_ANALYSIS.fields], "month")


def sales_rejects(valuations_raw: DataFrame, sub_types: Sequence[str] = SUB_TYPES) -> DataFrame:
    """Every valuation the cleaning drops, raw, with the first rule it fails.

    Rules in order: ``land``, ``sub_type``, ``date``, ``worth`` (null or NaN), ``type``,
    ``area_name``. Rejects plus cleaned sales are exactly the input rows.
    """
    date = parse_date("instance_date")
    worth = F.col("actual_worth")
    reason = (
        F.when(F.col("property_type_en").eqNullSafe(F.lit(EXCLUDED_TYPE)), F.lit("land"))
        .when(~F.coalesce(F.col("property_sub_type_en").isin(list(sub_types)), F.lit(False)), F.lit("sub_type"))
        .when(date.isNull(), F.lit("date"))
        .when(worth.isNull() | F.isnan(worth), F.lit("worth"))
        .when(F.col("property_type_en").isNull(), F.lit("type"))
        .when(F.col("area_name_en").isNull(), F.lit("area_name"))
    )
    tagged = valuations_raw.select(reason.alias("reason"), *valuations_raw.columns)
    return tagged.where(F.col("reason").isNotNull())


def date_format_audit(valuations: DataFrame) -> DataFrame:
    """Rows per date form, with the first and last date parsed in that form."""
    form = date_form("instance_date")
    parsed = parse_date("instance_date")
    return valuations.groupBy(form.alias("form")).agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.min(parsed).alias("first_date"),
        F.max(parsed).alias("last_date"),
    )


def category_profile(valuations: DataFrame, sub_types: Sequence[str] = SUB_TYPES) -> DataFrame:
    """Value frequencies at the two scoping stages, in one pass over the rows.

    ``no_land`` profiles type and sub-type after the type filter; ``in_scope`` profiles sub-type
    and status after the sub-type filter. Values are the exact raw text; nulls are left out.
    """
    no_land = not_equal_keep_null("property_type_en", EXCLUDED_TYPE)
    scoped = no_land & F.col("property_sub_type_en").isin(list(sub_types))

    def item(stage: str, column: str, keep: Column) -> Column:
        return F.when(
            keep & F.col(column).isNotNull(),
            F.struct(F.lit(stage).alias("stage"), F.lit(column).alias("column_name"), F.col(column).alias("value")),
        )

    items = F.array(
        item("no_land", "property_type_en", no_land),
        item("no_land", "property_sub_type_en", no_land),
        item("in_scope", "property_sub_type_en", scoped),
        item("in_scope", "row_status_code", scoped),
    )
    exploded = valuations.select(F.explode(F.filter(items, lambda x: x.isNotNull())).alias("i"))
    return exploded.groupBy("i.stage", "i.column_name", "i.value").agg(F.count(F.lit(1)).alias("rows_count"))


def area_name_variants(valuations: DataFrame) -> DataFrame:
    """Each raw district spelling with its cleaned form, row count and number of district ids."""
    counted = (
        valuations.where(F.col("area_name_en").isNotNull())
        .groupBy(F.col("area_name_en").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("rows_count"), F.count_distinct("area_id").alias("area_ids"))
    )
    return counted.select("raw_name", clean_text("raw_name").alias("clean_name"), "rows_count", "area_ids")


def redelivered(valuations_raw: DataFrame, key: str = "procedure_id") -> DataFrame:
    """Keys delivered more than once, their number of copies and whether all copies are equal.

    Equality compares whole rows with nulls equal and NaN equal to NaN. Keys are counted first, which
    reads and shuffles one column; only the rows of repeated keys are then compared, the smallest
    with the largest: they are the same row exactly when all rows of the key are.
    """
    copies = valuations_raw.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("copies"))
    repeated = copies.where(F.col("copies") > 1)
    row = F.struct(*[F.col(c) for c in valuations_raw.columns])
    compared = (
        valuations_raw.join(repeated, F.col(key).eqNullSafe(F.col("__key")))
        .groupBy(key, "copies")
        .agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    )
    return compared.select(key, "copies", F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical"))


def label_rows_before_null_removal(
    valuations: DataFrame,
    rate: float = CLEANING_AED_PER_USD,
    sub_types: Sequence[str] = SUB_TYPES,
    partitions: int | None = None,
) -> DataFrame:
    """Cleaned sales preceded by ``row_label``, numbered in ``procedure_id`` order after scoping.

    Labels are given before rows with missing values go, so the surviving labels ascend with gaps,
    as in the exported cleaned-sales file.
    """
    scoped = scope_sales(valuations, sub_types=sub_types)
    labelled = rank_within_groups(scoped, [], [F.col("procedure_id").asc()], "row_label", partitions)
    finished = finish_sales(with_parsed_dates(labelled), rate)
    return finished.select("row_label", *[f.name for f in CLEAN_SALES.fields])
