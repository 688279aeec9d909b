"""Validation of raw event rows: keep valid rows once with their event date,
send the rest to a quarantine with the reasons they failed."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day
from feedlens.functions.spread import small_scans

ARMS = (0, 1, 2, 3)
#: Most of a log's file that one task reads and deals to slices.
SCAN_SIZE = "16m"


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    """Comma-separated names of the failed checks; NULL when all pass."""
    parts = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for ok, name in checks]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def feed_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("user_id").isNotNull(), "missing user_id"),
        (F.col("post_id").isNotNull(), "missing post_id"),
        (F.col("time").isNotNull(), "missing time"),
        (F.col("action").isin("view", "like"), "unknown action"),
        (F.col("exp_group").isin(*ARMS), "unknown exp_group"),
    ]


def message_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("user_id").isNotNull(), "missing user_id"),
        (F.col("receiver_id").isNotNull(), "missing receiver_id"),
        (F.col("time").isNotNull(), "missing time"),
        (F.col("exp_group").isin(*ARMS), "unknown exp_group"),
    ]


def with_reason(rows: DataFrame, checks: list[tuple[Column, str]]) -> DataFrame:
    """Add ``reason``: why a row is invalid, NULL for a valid row."""
    return rows.withColumn("reason", _reasons(checks))


def write_checked(rows: DataFrame, checks: list[tuple[Column, str]], folder: str, slice_rows: int = 500_000) -> None:
    """Write valid rows once each to the new folder ``folder``/status=valid and every
    other row with its ``reason`` to status=invalid, both by event_date.

    Text is kept exactly as stored; nothing is trimmed or case-folded.  Days
    are cut into slices of about ``slice_rows`` rows by a hash of the row,
    which keeps repeats together.  Each slice is one task's work and one file, so
    a task's memory doesn't grow with the log.  The log is read once, after a
    count of rows per day that reads only ``time``."""
    columns = [*rows.columns, "reason", "event_date"]
    day = event_day("time")
    counts = rows.groupBy(day.alias("_day")).agg(F.ceil(F.count("*") / slice_rows).cast("int").alias("_slices")).collect()
    firsts = [0, *accumulate(r["_slices"] for r in counts)]
    slices = rows.sparkSession.createDataFrame(
        [(*r, first) for r, first in zip(counts, firsts)], "_day date, _slices int, _first int"
    )
    tagged = with_reason(rows, checks).withColumn("event_date", day)
    # One row per day, so the broadcast stays small.
    sliced = tagged.join(F.broadcast(slices), F.col("event_date").eqNullSafe(F.col("_day")))
    sliced = sliced.select(*columns, (F.col("_first") + F.pmod(F.xxhash64(*rows.columns), "_slices")).cast("int").alias("_slice"))
    repeats = sliced.repartitionById(max(firsts[-1], 1), "_slice").groupBy(*columns, "_slice").agg(F.count("*").alias("_n"))
    valid = F.col("reason").isNull()
    status = F.when(valid, "valid").otherwise("invalid").alias("status")
    times = F.explode(F.sequence(F.lit(1), F.when(valid, 1).otherwise(F.col("_n")))).alias("_copy")
    with small_scans(rows.sparkSession, SCAN_SIZE):
        repeats.select(*columns, status, times).drop("_copy").write.partitionBy("status", "event_date").parquet(folder)
