"""Stored tables that are updated by merging batches.

A ``VersionedTable`` lives in a folder: every merge writes the whole new table
to a fresh ``v=<n>`` sub-folder, and only then writes a one-row marker
(``_marker/v=<n>``) naming that version and the batch high-water mark.  A
reader takes the newest marker, so a merge that stops half-way leaves the
previous version current (the swap is atomic), and a restarted run skips
every batch at or below the recorded high-water mark (merging is idempotent).
All files go through Spark, so the folder can be on any shared file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import path_exists

MARKER_SCHEMA = "version long, high_water string"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _marker(self) -> tuple[int, str | None]:
        path = f"{self.root}/_marker"
        if not path_exists(self.spark, path):
            return 0, None
        m = self.spark.read.schema(MARKER_SCHEMA).json(path)
        row = m.orderBy(F.col("version").desc()).first()
        return (int(row["version"]), row["high_water"]) if row else (0, None)

    @property
    def version(self) -> int:
        return self._marker()[0]

    @property
    def high_water(self) -> str | None:
        """The high-water mark of the last merged batch (text), or None."""
        return self._marker()[1]

    def read(self) -> DataFrame:
        v = self.version
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={v}")

    def commit(self, df: DataFrame, high_water: str) -> DataFrame:
        """Write ``df`` as the next version, then mark it current."""
        v = self.version + 1
        df.write.mode("overwrite").parquet(f"{self.root}/v={v}")
        marker = self.spark.createDataFrame([(v, high_water)], MARKER_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").json(f"{self.root}/_marker/v={v}")
        return self.read()
