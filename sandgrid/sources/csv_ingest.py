"""Reading headed CSV exports with declared column types.

Fields are read as text first (RFC 4180 quoting, inner quotes doubled, quoted line breaks kept,
outer white space kept), missing-value tokens become null, and each field is then cast to its
declared type. A record that is malformed or has a field that does not cast goes to a quarantine
with its raw text and the reason, instead of failing the job or being silently nulled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sandgrid.session import materialise
from sandgrid.sources.csv_records import read_csv_records
from sandgrid.sources.sinks import CSV_OPTIONS, replace_table
from sandgrid.sources.snapshots import latest_version, snapshot_path

# Text that spreadsheet and dataframe exports write for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

_CORRUPT = "_corrupt_record"
_REASON = "__reason"


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(
        [T.StructField(f.name, T.StringType(), True) for f in schema.fields]
        + [T.StructField(_CORRUPT, T.StringType(), True)]
    )


def _text_records(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool) -> DataFrame:
    """Every record with its fields as text, and the whole of it if it is malformed."""
    options = CSV_OPTIONS | {"multiLine": str(multi_line).lower(), "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}
    text = _text_schema(schema)
    if not multi_line:
        return spark.read.schema(text).options(**options).csv(path)
    columns = ", ".join(f"`{name.replace('`', '``')}` STRING" for name in text.fieldNames())
    return read_csv_records(spark, path).select(F.from_csv("value", columns, options).alias("record")).select("record.*")


def _checked_records(
    spark: SparkSession, path: str, schema: T.StructType, tokens: tuple[str, ...], multi_line: bool
) -> DataFrame:
    """Every record as text, with the reason why it cannot be typed (null when it can).

    The text is parsed once into a staged table.
    """
    text = _text_records(spark, path, schema, multi_line)
    token_list = list(tokens)
    nulled = text.select(
        *[F.when(~F.col(f.name).isin(token_list), F.col(f.name)).alias(f.name) for f in schema.fields],
        F.col(_CORRUPT),
    )
    bad_field = None
    for f in schema.fields:
        failed = F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
        bad_field = F.when(failed, F.lit(f"bad_value:{f.name}")) if bad_field is None else bad_field.when(
            failed, F.lit(f"bad_value:{f.name}")
        )
    reason = F.when(F.col(_CORRUPT).isNotNull(), F.lit("malformed")).otherwise(bad_field)
    return materialise(nulled.withColumn(_REASON, reason), "csv-records")


def _split(checked: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    good = checked.where(F.col(_REASON).isNull()).select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    quarantine = checked.where(F.col(_REASON).isNotNull()).select(
        F.col(_REASON).alias("reason"), *[F.col(f.name) for f in schema.fields], F.col(_CORRUPT).alias("raw_record")
    )
    return good, quarantine


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    tokens: tuple[str, ...] = MISSING_TOKENS,
    multi_line: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Read the CSV at ``path``: (rows typed as ``schema``, quarantined records).

    The quarantine has one text column per field, ``raw_record`` for malformed lines and
    ``reason`` (``malformed`` or ``bad_value:<column>``). Many tasks share a large file. Where no field has
    line breaks, ``multi_line=False`` saves the pass that finds out which of them end a record.
    """
    return _split(_checked_records(spark, path, schema, tokens, multi_line), schema)


def ingest_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    quarantine_path: str,
    tokens: tuple[str, ...] = MISSING_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV export, write its unparsable records as the table ``quarantine_path``, return the good rows."""
    good, quarantine = read_typed_csv(spark, path, schema, tokens, multi_line)
    replace_table(quarantine, quarantine_path)
    return good


def landed_table(spark: SparkSession, path: str, schema: T.StructType, out_dir: str, multi_line: bool = True) -> str:
    """Path of the Parquet table that holds the delivery at ``path``.

    A Parquet delivery is that table already. A ``.csv`` export is ingested into ``<out_dir>/landed``,
    its unparsable records into ``<out_dir>/quarantine``, both under the name of the export. See
    :func:`read_typed_csv` for ``multi_line``.
    """
    name, dot, _ = path.rstrip("/").rsplit("/", 1)[-1].partition(".csv")
    if not dot:
        return path
    target = f"{out_dir}/landed/{name}"
    replace_table(ingest_csv(spark, path, schema, f"{out_dir}/quarantine/{name}", multi_line=multi_line), target)
    return snapshot_path(target, latest_version(spark, target))
