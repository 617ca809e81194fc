"""Intermediate tables of a run, in the cluster's shared checkpoint folder.

Writing a table cuts lineage: a lost executor costs the tasks it was running,
not the steps before.  Tables are dropped once nothing reads them any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawlab.sources.workspace import new_workspace


class Scratch:
    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_workspace(spark, job)
        self._made: set[str] = set()

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self._made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object has written."""
        path = f"{self.root}/{name}"
        if path in self._made:
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
            self._made.remove(path)
