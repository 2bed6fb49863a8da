"""Tables that grow by deliveries.

A delivery is written once, into a numbered folder of its own, and never touches what is there.
Readers bring the deliveries together and keep one row per key. Compacting writes that result as a
base, after which readers take the base and only the deliveries since. Both kinds of folder count
from their commit marker on (see :mod:`sandgrid.sources.snapshots`), so a writer that dies half-way
changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sandgrid.sources.snapshots import complete_versions, latest_version, snapshot_path, write_next

#: Number of the delivery that a row came with; later ones are higher.
DELIVERY = "snapshot"


@dataclass(frozen=True)
class DeliveryTable:
    """``resolve`` turns rows of several deliveries, with their ``DELIVERY``, into one row per key.

    Each delivery has one row per key already.
    """

    schema: T.StructType
    resolve: Callable[[DataFrame], DataFrame]

    def append(self, delivery: DataFrame, root: str) -> int:
        """Add ``delivery`` to the table at ``root``; returns its number."""
        folder = f"{root}/deliveries"
        return write_next(delivery, folder, latest_version(delivery.sparkSession, folder))

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """The table as of its last delivery, one row per key; empty before the first one."""
        return self._read_until(spark, root, latest_version(spark, f"{root}/deliveries"))

    def _read_until(self, spark: SparkSession, root: str, last: int | None) -> DataFrame:
        base = latest_version(spark, f"{root}/base")
        since = [v for v in complete_versions(spark, f"{root}/deliveries") if (base or 0) < v <= (last or 0)]
        parts = [self._scan(spark, f"{root}/{kind}", found) for kind, found in (("base", [base] if base else []), ("deliveries", since)) if found]
        if not parts:
            return spark.createDataFrame([], self.schema)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        names = [field.name for field in self.schema.fields]
        return (rows if len(since) + bool(base) == 1 else self.resolve(rows)).select(*names)

    def compact(self, spark: SparkSession, root: str) -> int | None:
        """Write the current table as the new base; returns the last delivery in it, if there is one."""
        last = latest_version(spark, f"{root}/deliveries")
        if last is not None and last != latest_version(spark, f"{root}/base"):
            write_next(self._read_until(spark, root, last), f"{root}/base", last - 1, unless_newer=True)
        return last

    def _scan(self, spark: SparkSession, folder: str, versions: list[int]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(DELIVERY, T.LongType())])
        return spark.read.schema(schema).option("basePath", folder).parquet(*[snapshot_path(folder, v) for v in versions])
