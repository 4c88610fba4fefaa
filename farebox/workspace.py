"""Intermediate tables of one job, stored where every executor can read them.

A written table cuts a plan's lineage like a reliable checkpoint: after an executor is
lost, later steps read the same rows again instead of recomputing them. Each job owns one
:class:`Workspace`, a new folder below ``spark.checkpoint.dir`` (below the warehouse where
that is unset), so jobs in parallel threads never touch each other's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, as the session names it."""
    context = spark.sparkContext
    named = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    return (named or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")


class Workspace:
    """A job's own folder of intermediate tables.

    Used as a context manager, it is removed when the job ends. A job that returns a lazy
    DataFrame over its tables leaves it open instead; the folder then goes when the
    application ends.
    """

    def __init__(self, spark: SparkSession, label: str = "job"):
        self.spark = spark
        self.folder = f"{work_root(spark)}/farebox-{label}-{uuid.uuid4().hex}"
        context = spark.sparkContext
        self._path = context._jvm.org.apache.hadoop.fs.Path(self.folder)
        self._files = self._path.getFileSystem(context._jsc.hadoopConfiguration())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def path(self, name: str) -> str:
        """A path in the folder that no other table of this workspace has."""
        return f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"

    def save(self, df: DataFrame, name: str = "table") -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads it."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Remove the folder; nothing may read its tables any more."""
        self._files.delete(self._path, True)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self.close()


def settled(df: DataFrame, label: str = "result") -> DataFrame:
    """``df`` computed now and stored on its own, so that the tables it was made from can go."""
    return Workspace(df.sparkSession, label).save(df, label)
