"""Writing result tables.

Tables are Parquet folders. A rerun of a job replaces its tables
(``overwrite``); tables partitioned by a column are replaced partition by
partition (dynamic overwrite), so a merge rewrites only the partitions its
batch touches.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Result = TypeVar("Result")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Result tables of the packaged jobs go below it, so every executor sees
    them. It must be set; the library never falls back to a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root


def dataset_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder for the tables that one job derives from one input data folder.

    Jobs never share a folder, so none replaces what another has returned.
    """
    path = os.path.normpath(data_dir)
    tag = f"{os.path.basename(path) or 'data'}-{sha256(path.encode()).hexdigest()[:12]}"
    return os.path.join(work_root(spark), "tradelens", tag, job)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` use the shared folder of ``spark.checkpoint.dir``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(work_root(spark), "rdd-checkpoints"))


def set_aside_path(quarantine_path: str) -> str:
    """The table beside a quarantine that lists valid input which could not be used as it is."""
    return f"{quarantine_path}-set-aside"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = True) -> None:
    """Replace a Parquet table.

    When partitioned, only the written partitions are replaced, unless
    ``dynamic`` is false, which replaces the whole table.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_table_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A Parquet table, or None when nothing has been written there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def write_summary_csv(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV part files, without an index column."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_summary_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a headed CSV table with a declared schema."""
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row count observed while an action runs over it."""
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  one_file_per_partition: bool = False, fmt: str = "parquet", dynamic: bool = True) -> int:
    """Write like ``write_table`` and return the number of rows written.

    The count is observed during the write, in its final stage, so nothing
    is read back and a retried task is not counted twice.
    ``one_file_per_partition`` gathers each value of ``partition_by`` into
    one task first, so its folder gets one file. ``fmt`` ``csv`` writes
    headed CSV.
    """
    if one_file_per_partition and partition_by:
        df = df.repartition(*partition_by)
    df, obs = _counted(df)
    if fmt == "csv":
        write_summary_csv(df, path)
    else:
        write_table(df, path, partition_by, dynamic)
    return int(obs.get["rows"])


def run_concurrently(tasks: list[Callable[[], Result]], parallel: int = 4) -> list[Result]:
    """Run independent Spark actions as concurrent jobs; results in order.

    Spark schedules the jobs side by side, so small jobs do not leave the
    cluster idle while they run one after another.
    """
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tasks)))) as pool:
        return list(pool.map(lambda task: task(), tasks))


def write_tables(tables: dict[str, DataFrame], path: str, partition_by: str | None = None,
                 parallel: int = 4, formats: dict[str, str] | None = None) -> dict[str, tuple[str, T.StructType, int]]:
    """Write named result tables side by side below ``path``.

    Tables are written by concurrent Spark jobs (each table's plan is
    independent). With ``partition_by`` each value gets its own folder, and
    its rows are gathered into one task so that it is written as one file.
    ``formats`` names tables written as headed CSV (``csv``) instead of
    Parquet. Returns the folder, schema and row count of each table.
    """
    def task(name: str, df: DataFrame) -> Callable[[], tuple[str, T.StructType, int]]:
        target = os.path.join(path, name)
        parts = [partition_by] if partition_by else None
        fmt = (formats or {}).get(name, "parquet")
        return lambda: (target, df.schema,
                        write_counted(df, target, parts, one_file_per_partition=True, fmt=fmt, dynamic=False))

    names = list(tables)
    results = run_concurrently([task(n, tables[n]) for n in names], parallel)
    return dict(zip(names, results))


def write_report_bundle(tables: dict[str, DataFrame], path: str,
                        partition_by: str = "reporter") -> dict[str, tuple[str, T.StructType, int]]:
    """Write report tables with one folder per reporter.

    A reporter's report tables hold at most one row per partner, chapter
    and year, so gathering them into one task per reporter is bounded.
    """
    return write_tables(tables, path, partition_by=partition_by)
