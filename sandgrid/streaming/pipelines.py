"""Structured Streaming versions of the staging, cleaning and summary jobs.

Sources are folders that scraped files or registry exports land in, read with declared schemas.
Each pipeline keeps its progress (and any aggregation state) in a checkpoint folder, so a stop
and restart resumes where it left off. Sinks are exactly-once:

* row pipelines append through the Parquet file sink, whose commit log lists only the files of
  completed micro-batches;
* the two-output cleaning writes each micro-batch into a folder named after its batch id,
  overwriting it on a replay;
* aggregations emit only the groups a micro-batch changed, with their running totals, into the
  folder of that batch id; a replayed batch overwrites its own folder. Each micro-batch writes
  rows in proportion to what it changed, never the whole result. Readers take, per key, the row
  of the latest batch (:func:`read_result`). Folding (:func:`fold_result`) writes that result down,
  so that readers scan only the batches since.

No watermark drops late rows: rows may arrive days after later-stamped rows, and files in any
order, so the aggregation state keeps every group (days times cities, districts times months,
or one row per distinct listing).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sandgrid import schemas
from sandgrid.functions.text import clean_text
from sandgrid.plans import listing_supply, rentals, sales
from sandgrid.schemas import LISTING_COLUMNS
from sandgrid.sources.snapshots import complete_versions, latest_version, snapshot_path, write_next
from sandgrid.sources.tables import nan_as_null


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``.

    With ``pattern`` only the tables whose name matches it are read, each a single file or a folder of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces make a plain name a glob too: as a plain path, a stream takes folders only.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}" if pattern else folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stage_rentals_stream(
    listings: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append staged listings (USD, posting columns dropped, Dubai or null city) to ``target``."""
    staged = rentals.stage_rentals(nan_as_null(listings))
    writer = (
        staged.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def clean_sales_stream(
    valuations: DataFrame, target: str, side_target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append cleaned sales to ``target`` and the incomplete-sales report to ``side_target``."""
    dated = sales.with_parsed_dates(sales.scope_sales(nan_as_null(valuations)))
    tagged = dated.withColumn("__incomplete", F.col("row_status_code").isin(list(sales.INCOMPLETE_STATUSES)))
    clean_cols = [f.name for f in schemas.CLEAN_SALES.fields]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sales.finish_sales(batch).select(*clean_cols).write.mode("overwrite").parquet(
                f"{target}/batch_id={batch_id}"
            )
            sales.incomplete_sales(batch.where("__incomplete")).write.mode("overwrite").parquet(
                f"{side_target}/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    writer = tagged.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_batches(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All rows written by a batch-foldered stream sink; empty when nothing was written yet."""
    if not complete_versions(spark, target, "batch_id="):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(with_batch).parquet(target).drop("batch_id")


def _updates_sink(target: str, schema: T.StructType) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that stores the batch's updated groups under its batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(*[f.name for f in schema.fields]).write.mode("overwrite").parquet(
            f"{target}/batch_id={batch_id}"
        )

    return write_batch


def _aggregate_into(
    grouped: DataFrame,
    target: str,
    checkpoint: str,
    schema: T.StructType,
    available_now: bool,
    complete: bool = False,
) -> StreamingQuery:
    writer = (
        grouped.writeStream.outputMode("complete" if complete else "update")
        .foreachBatch(_updates_sink(target, schema))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


DAY_COUNTS = schemas.schema_of("window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, City STRING, listings BIGINT")


def listing_counts_by_day_stream(
    listings: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per (capture day, cleaned city) counts up to date, late rows included."""
    counted = listings.groupBy(F.window("scraped_at", "1 day").alias("w"), clean_text("City").alias("City")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    out = counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "City", "listings"
    )
    return _aggregate_into(out, target, checkpoint, DAY_COUNTS, available_now)


FIRST_SEEN = T.StructType(
    schemas.STAGED_RENTALS.fields
    + [T.StructField("first_scraped_at", T.TimestampNTZType()), T.StructField("first_posted", T.StringType())]
)


def dedup_listings_stream(
    listings: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep one row per distinct advertisement with its earliest capture and posting date."""
    grouped = listings.groupBy(*LISTING_COLUMNS).agg(
        F.min("scraped_at").alias("first_scraped_at"), F.min("Posted_date").alias("first_posted")
    )
    return _aggregate_into(grouped, target, checkpoint, FIRST_SEEN, available_now)


CITY_SUMMARY = schemas.schema_of(
    "City STRING, num_listings BIGINT, avg_rent DOUBLE, avg_rent_psf DOUBLE, min_rent DOUBLE, max_rent DOUBLE"
)


def city_rent_summary_stream(
    listings: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the per-city summary of staged listings current (complete output, one row per city)."""
    summary = rentals.city_rent_summary(rentals.stage_rentals(nan_as_null(listings)))
    return _aggregate_into(summary, target, checkpoint, CITY_SUMMARY, available_now, complete=True)


MONTHLY_VOLUME = schemas.schema_of("area_name_en STRING, month DATE, sales_count BIGINT, total_worth DOUBLE")


def sales_monthly_volume_stream(
    valuations: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep sale counts and USD totals per (cleaned district, month) current."""
    clean = sales.clean_sales_with_date(nan_as_null(valuations))
    grouped = clean.groupBy("area_name_en", F.trunc(sales.SALE_DATE_COLUMN, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("actual_worth").alias("total_worth")
    )
    return _aggregate_into(grouped, target, checkpoint, MONTHLY_VOLUME, available_now)


def _written_rows(spark: SparkSession, target: str, schema: T.StructType, last: int | None = None) -> DataFrame:
    """Rows of the folded result and of the batches since, up to batch ``last``, with their ``batch_id`` (-1 if folded)."""
    with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    folded = latest_version(spark, _folded(target)) or 0
    since = [n for n in complete_versions(spark, target, "batch_id=") if n >= folded and (last is None or n <= last)]
    rows = spark.createDataFrame([], with_batch)
    if since:
        rows = spark.read.schema(with_batch).option("basePath", target).parquet(*[f"{target}/batch_id={n}" for n in since])
    if folded:
        base = spark.read.schema(schema).parquet(snapshot_path(_folded(target), folded))
        rows = rows.unionByName(base.withColumn("batch_id", F.lit(-1).cast("long")))
    return rows


def _latest_rows(rows: DataFrame, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
    return latest.select(*[F.col(k) for k in keys], *[F.col(f"__v.{v}").alias(v) for v in values]).select(
        *[f.name for f in schema.fields]
    )


def read_result(spark: SparkSession, target: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current result of an aggregation sink: per key, the row of the latest batch.

    Update-mode batches carry running totals of the groups they changed, so the latest row of a
    key is its current value. Keys compare with nulls equal. Empty when nothing was written yet.
    """
    return _latest_rows(_written_rows(spark, target, schema), schema, keys)


def _folded(target: str) -> str:
    """Folder of folded results; version n covers the batches with ids below n."""
    return f"{target.rstrip('/')}-folded"


def _fold(spark: SparkSession, target: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame]) -> None:
    last = max(complete_versions(spark, target, "batch_id="), default=-1)
    if last >= (latest_version(spark, _folded(target)) or 0):
        write_next(combine(_written_rows(spark, target, schema, last)), _folded(target), last, unless_newer=True)


def fold_result(spark: SparkSession, target: str, schema: T.StructType, keys: Sequence[str]) -> None:
    """Write the current result of an aggregation sink down, so that readers skip the batches in it.

    The stream may go on meanwhile. The batches' folders stay until someone removes them.
    """
    _fold(spark, target, schema, lambda rows: _latest_rows(rows, schema, keys))


LISTING_STRETCHES = T.StructType(
    schemas.STAGED_RENTALS.fields
    + [
        T.StructField("first_seen", T.TimestampNTZType()),
        T.StructField("last_seen", T.TimestampNTZType()),
        T.StructField("sightings", T.LongType()),
    ]
)


def listing_stretches_stream(
    listings: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Record for how long each advertisement has been seen; read with :func:`read_ended_listings`.

    A micro-batch writes the stretches of its own rows only, into its own folder. Stretches of different
    batches are joined when read, so a row may be late by any time and no state is kept for past ones.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _updates_sink(target, LISTING_STRETCHES)(listing_supply.listing_stretches(batch), batch_id)

    return _run(listings.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now)


def read_ended_listings(spark: SparkSession, target: str) -> DataFrame:
    """Stretches after which an advertisement was not seen for 30 days, by all rows streamed so far."""
    stretches = _written_rows(spark, target, LISTING_STRETCHES).drop("batch_id")
    return listing_supply.ended_stretches(stretches).select(*LISTING_STRETCHES.fieldNames())


def fold_listing_stretches(spark: SparkSession, target: str) -> None:
    """Write the stretches of all batches down as joined ones, so that readers skip the batches in them."""
    _fold(spark, target, LISTING_STRETCHES, lambda rows: listing_supply.join_stretches(rows.drop("batch_id")))


# Keys of each aggregation sink.
DAY_COUNT_KEYS = ("window_start", "City")
FIRST_SEEN_KEYS = LISTING_COLUMNS
CITY_SUMMARY_KEYS = ("City",)
MONTHLY_VOLUME_KEYS = ("area_name_en", "month")
