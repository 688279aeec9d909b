"""Dealing rows to tasks so that a larger table means more tasks, not larger ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Rows of a log that one task groups or sorts.
TASK_ROWS = 250_000


def spread(rows: DataFrame, *keys: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Shuffle ``rows`` by ``keys`` into partitions of about ``task_rows`` rows.

    Grouping and windows by these keys, and by more beside them, then need no
    other shuffle.  The rows are counted first, which reads next to nothing of
    a Parquet table without filters."""
    return rows.repartition(rows.count() // task_rows + 1, *keys)


@contextmanager
def small_scans(spark: SparkSession, size: str) -> Iterator[None]:
    """Tables read by jobs that run within are cut into pieces of at most ``size``.

    A task that deals rows to many partitions keeps its piece in memory, where
    wide rows take many times the room they have in a file."""
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, size)
    try:
        yield
    finally:
        spark.conf.set(setting, usual)
