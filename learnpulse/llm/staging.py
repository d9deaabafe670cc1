"""Intermediate tables on the storage that all executors share.

Steps that are read more than once, or that cut a long lineage, are written
as Parquet below ``spark.checkpoint.dir``.  A lost executor then costs only
its running tasks: nothing needed later lives on one machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from learnpulse.session import checkpoint_root


class Workspace:
    """A new folder for one run of one operator."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
        self._written = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the written table."""
        self._written += 1
        path = f"{self.path}/{self._written:03d}-{name}"
        df.write.option("compression", "zstd").parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved.staged_path = path
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this workspace wrote and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(table.staged_path)
            path.getFileSystem(conf).delete(path, True)
