"""Where jobs keep what they write.

Jobs write their tables, quarantines, stores and streaming checkpoints under one shared folder:
the cluster's ``spark.checkpoint.dir``. Only a local session (a laptop or a test) without one gets
a private folder made and registered; a cluster session without one is an error, since a folder
on the driver's disk is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh private folder."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="sandgrid-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` under the checkpoint folder, unique to this run."""
    return f"{checkpoint_root(spark)}/sandgrid-runs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(source_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of landed tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, which is registered if need be."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialise(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table of this run and read back.

    Later steps neither recompute it nor depend on the executors that made it, and its size is known
    to the planner. The shuffle files behind it go as soon as it is written, so a job of many steps
    needs no more disk than its largest one.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, job)
    before = spark.conf.get(_CLEANUP_CONF, None)
    spark.conf.set(_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP_CONF)
        else:
            spark.conf.set(_CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)
