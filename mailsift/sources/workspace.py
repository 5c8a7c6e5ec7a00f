"""Intermediate tables of one run, written under the shared checkpoint folder.

A multi-step job writes a step's result once and reads it back, so later steps
neither recompute it nor depend on the executors that made it. Each workspace
has a folder of its own, and ``drop`` removes only tables this workspace wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_root


class Workspace:
    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/mailsift/work/{job}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return it as read back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table of this workspace that no later step reads."""
        self._written.remove(name)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
