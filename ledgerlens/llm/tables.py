"""Reading documents and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import new_work_dir

#: Whether Spark removes the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


class Scratch:
    """Tables of one run in the cluster's shared folder.

    ``keep`` writes a DataFrame and returns the written table, so that later
    steps reuse it and a lost executor does not restart the work before it.
    The shuffle files that made the table go at once, since they take more disk
    than the table and would otherwise stay until Spark's driver collects garbage.
    ``drop`` removes a table that this object wrote once no step needs it.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._dir = new_work_dir(spark, purpose)
        self._made: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self._dir}/{len(self._made)}"
        conf = self._spark.conf
        before = conf.get(SHUFFLE_CLEANUP, "false")
        conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            conf.set(SHUFFLE_CLEANUP, before)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._made.append((table, path))
        return table

    def drop(self, table: DataFrame) -> None:
        name = next(path for made, path in self._made if made is table)
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
