"""Versioned snapshots of a merged table.

A merge reads the current table and writes the merged result. Spark cannot overwrite a folder it
is reading from, and an overwrite that dies half-way would lose the table, so every merge writes
a new folder, which becomes ``snapshot=NNNNNNNN`` next to the old ones when it is complete. A
snapshot counts only with its ``_SUCCESS`` marker, which Spark's commit protocol writes last;
readers always take the highest complete snapshot.

Several writers may work at once. A folder gets its number by a rename that never replaces another
folder, so writers that finish together get numbers of their own and none is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    fs, hpath, _ = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def complete_versions(spark: SparkSession, root: str, prefix: str = _PREFIX) -> list[int]:
    """Versions of all complete folders ``prefix`` + number under ``root``, in order."""
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    folders = [s.getPath() for s in fs.listStatus(hpath) if s.getPath().getName().startswith(prefix)]
    return sorted(int(f.getName()[len(prefix):]) for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest complete snapshot version under ``root``, or None when there is none."""
    return max(complete_versions(spark, root), default=None)


def snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:08d}"


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The latest complete snapshot under ``root`` read with ``schema``, or None."""
    version = latest_version(spark, root)
    if version is None:
        return None
    return spark.read.schema(schema).parquet(snapshot_path(root, version))


def write_next(df: DataFrame, root: str, base_version: int | None, unless_newer: bool = False) -> int | None:
    """Write ``df`` as the first free snapshot after ``base_version``; returns its version.

    With ``unless_newer`` nothing is added, and the result is None, when another writer has completed a
    snapshot after ``base_version`` meanwhile: for tables whose next version depends on the last one.
    """
    spark, staged = df.sparkSession, f"{root.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    df.write.parquet(staged)
    fs, source, jvm = _fs(spark, staged)
    version = (base_version or 0) + 1
    while True:
        target = jvm.org.apache.hadoop.fs.Path(snapshot_path(root, version))
        moved = fs.rename(source, target)
        # A rename to a folder that exists moves the source into it, where readers don't see it.
        inside = jvm.org.apache.hadoop.fs.Path(target, source.getName())
        if fs.exists(inside):
            source = inside
        elif moved:
            return version
        elif not fs.exists(target):
            raise OSError(f"cannot rename {source} to {target}")
        if unless_newer and fs.exists(jvm.org.apache.hadoop.fs.Path(target, "_SUCCESS")):
            fs.delete(source, True)
            return None
        version += 1
