"""Reading the input tables."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

# A step that keeps the latest row of each figure sorts all that a task reads,
# which takes over ten times as much memory as the rows take in Parquet.
SMALL_READ_BYTES = 32 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def _size_in_bytes(size: str) -> int:
    """Bytes of a size setting such as ``134217728b``, ``128m`` or ``128MB``."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def small_read_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose tasks read at most 32 MB of a table each.

    For jobs that hold in memory what a task reads. Spark has this setting only
    per session, and a change in ``spark`` would reach the caller's other queries.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    session.conf.set(setting, str(min(SMALL_READ_BYTES, _size_in_bytes(spark.conf.get(setting)))))
    return session
