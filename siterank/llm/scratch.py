"""Intermediate tables of one job run, in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from siterank.config import work_dir

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A fresh folder for one run's intermediate tables.

    A written table cuts the lineage: a lost executor is replaced by reading the table again.
    A later step may drop a table of the same run once nothing reads it any more; what the run
    returns stays.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{work_dir(spark).rstrip('/')}/llm/{job}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        """A path for files that tasks write themselves."""
        self._made.add(name)
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Writes the rows and returns them as read from the written table.

        Once the table is written nothing needs the shuffle files behind it, so Spark removes them.
        """
        path = self.path(name)
        before = self.spark.conf.get(_REMOVE_SHUFFLES, None)
        self.spark.conf.set(_REMOVE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(_REMOVE_SHUFFLES)
            else:
                self.spark.conf.set(_REMOVE_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Removes tables that this run made and no longer reads."""
        for name in names:
            if name in self._made:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._made.remove(name)
