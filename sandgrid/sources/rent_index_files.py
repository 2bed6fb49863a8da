"""The shipped rent index files: one headed CSV per segment.

Each file holds ``date, Year, Month, Average_Monthly_Rent_AED, Average_Annual_Rent_AED`` for one
segment (apartments or villas). They are read with a fixed schema, tagged with their segment and
stacked into one table shaped like ``rent_index_monthly``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandgrid import schemas
from sandgrid.sources.sinks import CSV_OPTIONS


def read_rent_index_files(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Stack the index files of ``{segment: path}`` into one table with a ``segment`` column."""
    frames = [
        spark.read.schema(schemas.RENT_INDEX_FILE).options(**CSV_OPTIONS).csv(path).withColumn("segment", F.lit(segment))
        for segment, path in files.items()
    ]
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame)
    return stacked.select(*[f.name for f in schemas.RENT_INDEX_MONTHLY.fields])


def write_rent_index_files(index: DataFrame, folder: str) -> dict[str, str]:
    """Write one headed CSV folder per segment of ``index`` under ``folder``; returns the paths."""
    segments = [r[0] for r in index.select("segment").distinct().collect()]
    paths = {}
    for segment in segments:
        paths[segment] = f"{folder}/rent_data_{segment}"
        index.where(F.col("segment") == segment).drop("segment").orderBy("Year", F.col("date")).write.mode(
            "overwrite"
        ).options(**CSV_OPTIONS).csv(paths[segment])
    return paths
