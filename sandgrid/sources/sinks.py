"""Writing job outputs: replaced tables, year-partitioned tables and headed CSV exports.

Every write goes through Spark's commit protocol, so a failed or retried task never leaves
partial files in the output, and readers of a replaced table see either the old or the new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sandgrid.sources.snapshots import latest_version, snapshot_path, subfolders, write_next

# CSV options shared by writer and reader: RFC 4180 quoting (inner quotes doubled) and text kept
# exactly, outer white space included.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Name of the partition column that tells the folders of single publishes apart.
_PUBLISH = "publish"


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the new version of the table at ``path``.

    Each version has a folder of its own and counts once it is complete, so a failed write leaves the
    earlier table as it was and ``df`` may read that table. Read it with :func:`read_table`.
    """
    write_next(df, path, latest_version(df.sparkSession, path))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The latest complete version of a table, with its declared schema when given."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete table at {path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(snapshot_path(path, version))


def publish_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions present in ``df``.

    Each publish writes its partitions to a folder of its own. A small manifest names the folder that
    holds each partition; its next version makes all new partitions visible in one step, and a failed
    publish leaves the table as it was. Rows of a partition are gathered before the write, so that it
    gets few, well-filled files. Publishes may overlap: one that finds a newer manifest adds its folder
    to that one. Read the table with :func:`read_partitioned`.
    """
    spark, run = df.sparkSession, f"{_PUBLISH}={uuid.uuid4().hex}"
    df.hint("rebalance", column).write.partitionBy(column).parquet(f"{path}/data/{run}")
    own = {name: run for name in subfolders(spark, f"{path}/data/{run}") if name.startswith(f"{column}=")}
    written = None
    while written is None:
        version = latest_version(spark, f"{path}/manifest")
        folders = _published_folders(spark, path, version) | own
        manifest = spark.createDataFrame(sorted(folders.items()), "partition string, publish string")
        written = write_next(manifest.coalesce(1), f"{path}/manifest", version, unless_newer=True)


def _published_folders(spark: SparkSession, path: str, version: int | None) -> dict[str, str]:
    """Partition folder name to publish folder name: one entry per partition value."""
    if version is None:
        return {}
    return {r["partition"]: r["publish"] for r in spark.read.parquet(snapshot_path(f"{path}/manifest", version)).collect()}


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table last published at ``path``; filters on its partition column skip the other partitions."""
    version = latest_version(spark, f"{path}/manifest")
    if version is None:
        raise FileNotFoundError(f"no published table at {path}")
    folders = [f"{path}/data/{run}/{name}" for name, run in _published_folders(spark, path, version).items()]
    if not folders:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders)
    return df.select(*schema.fieldNames())


def publish_together(tables: Mapping[str, DataFrame], path: str) -> None:
    """Write ``tables`` by name and make all of them visible in one step, once the last is complete.

    If any part fails, readers keep seeing the tables of the publish before. Read them with
    :func:`read_together`.
    """
    spark, run = next(iter(tables.values())).sparkSession, f"{_PUBLISH}={uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(f"{path}/data/{run}/{name}")
    manifest = spark.createDataFrame([(name, run) for name in tables], "table_name string, publish string")
    write_next(manifest.coalesce(1), f"{path}/manifest", latest_version(spark, f"{path}/manifest"))


def read_together(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables last published together at ``path``, by name."""
    version = latest_version(spark, f"{path}/manifest")
    if version is None:
        raise FileNotFoundError(f"no published tables at {path}")
    found = spark.read.parquet(snapshot_path(f"{path}/manifest", version)).collect()
    return {r["table_name"]: spark.read.parquet(f"{path}/data/{r['publish']}/{r['table_name']}") for r in found}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV folder without row labels; fields with commas, quotes or breaks are quoted."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_labelled_csv(df: DataFrame, path: str, label: str) -> None:
    """Headed CSV folder whose first column is ``label`` written under an empty header field."""
    cols = [label] + [c for c in df.columns if c != label]
    write_csv(df.select(*cols).withColumnRenamed(label, ""), path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema.

    Multi-line parsing keeps quoted line breaks inside their field.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
