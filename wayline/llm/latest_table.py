"""Storage for jobs that rewrite a large table in every pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path


class LatestTable:
    """A table in the shared folder that each ``store`` replaces; the one before is removed then.

    A stored table has no lineage to its predecessors, so a lost executor costs one pass at most.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name, self.written = spark, name, None

    def store(self, rows: DataFrame) -> DataFrame:
        before, self.written = self.written, scratch_path(self.spark, self.name)
        rows.write.parquet(self.written)
        if before:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(before)
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        return self.spark.read.parquet(self.written)
