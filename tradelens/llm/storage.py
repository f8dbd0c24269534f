"""Intermediate tables in the folder that the whole cluster shares, and names for intermediate columns."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tradelens.sinks.writers import work_root


def new_folder(df: DataFrame, name: str) -> str:
    """A path below ``spark.checkpoint.dir`` that no other run uses."""
    return os.path.join(work_root(df.sparkSession), "tradelens-llm", f"{name}-{uuid.uuid4().hex}")


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


class WorkTables:
    """Tables that one run writes for its own later steps, and removes when no step reads them any more.

    Spark deletes the shuffle files of finished steps only when the driver
    collects its garbage, so it is asked to after every table. Otherwise they
    would lie on disk beside those of the next steps.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self.folders[name] = new_folder(df, name)
        df.write.parquet(self.folders[name])
        self.spark._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(self.folders[name])

    def remove(self, *names: str) -> None:
        """Delete these tables, and the shuffle files of steps finished since the last one was written."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folders.pop(name))
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        self.spark._jvm.System.gc()


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then start from files that survive the loss of executors
    instead of repeating the work that led to them.
    """
    path = new_folder(df, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
