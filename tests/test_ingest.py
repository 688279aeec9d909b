"""Validation of raw rows: each valid row kept once, each invalid row
quarantined with its reasons, nothing lost."""

from __future__ import annotations

import datetime as dt
import tempfile

from feedlens import schemas
from feedlens.operators import ingest

T0 = dt.datetime(2025, 3, 3, 10, 0, 0)
ATTRS = (0, 30, "Veloria", "Ambergate", "iOS", "ads", 1)


def _written(spark, rows, checks, **kwargs):
    folder = tempfile.mkdtemp(prefix="ingest-") + "/log"
    ingest.write_checked(rows, checks, folder, **kwargs)
    table = spark.read.parquet(folder)
    return table.where("status = 'valid'"), table.where("status = 'invalid'")


def test_feed_rows_are_kept_once_or_quarantined(spark):
    # made-up rows: a repeat, odd spellings, missing keys and a bad arm
    rows = [
        (1, 10, "view", T0, *ATTRS),
        (1, 10, "view", T0, *ATTRS),
        (2, 11, "like", T0, 0, None, None, None, None, None, 3),
        (3, 12, "View", T0, *ATTRS),
        (4, 13, "like ", T0, *ATTRS),
        (5, None, "view", T0, *ATTRS),
        (None, 14, "like", None, *ATTRS),
        (6, 15, "view", T0, 0, 30, "Veloria", "Ambergate", "iOS", "ads", 7),
    ]
    df = spark.createDataFrame(rows, schemas.FEED_ACTIONS)
    valid, bad = _written(spark, df, ingest.feed_checks())
    got = sorted((r.user_id, r.post_id) for r in valid.collect())
    assert got == [(1, 10), (2, 11)]
    assert {r.event_date for r in valid.collect()} == {dt.date(2025, 3, 3)}
    reasons = {(r.user_id, r.post_id): r.reason for r in bad.collect()}
    assert reasons[(3, 12)] == "unknown action"
    assert reasons[(4, 13)] == "unknown action"
    assert reasons[(5, None)] == "missing post_id"
    assert reasons[(None, 14)] == "missing user_id,missing time"
    assert reasons[(6, 15)] == "unknown exp_group"


def test_slices_keep_repeats_together_and_invalid_rows_whole(spark):
    good = [(u % 50, 1, "view", T0, *ATTRS) for u in range(200)]
    odd = [(1, None, "view", T0, *ATTRS)] * 3 + [(1, 1, "view", None, *ATTRS)] * 2
    df = spark.createDataFrame(good + odd, schemas.FEED_ACTIONS).repartition(4)
    valid, bad = _written(spark, df, ingest.feed_checks(), slice_rows=20)
    assert sorted(r.user_id for r in valid.collect()) == list(range(50))
    assert sorted(r.reason for r in bad.collect()) == ["missing post_id"] * 3 + ["missing time"] * 2


def test_message_to_oneself_is_valid(spark):
    rows = [
        (1, 1, T0, *ATTRS),
        (1, None, T0, *ATTRS),
        (2, 3, T0, 0, 30, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.MESSAGE_ACTIONS)
    valid, bad = _written(spark, df, ingest.message_checks())
    assert [(r.user_id, r.receiver_id) for r in valid.collect()] == [(1, 1)]
    assert sorted(r.reason for r in bad.collect()) == ["missing receiver_id", "unknown exp_group"]


def test_each_slice_is_a_file_of_its_own(spark):
    """However few partitions a shuffle has, no task takes several slices."""
    rows = spark.range(4000).selectExpr(
        "id AS user_id", "id AS post_id", "'view' AS action", "timestamp_ntz'2025-03-03 10:00:00' + make_dt_interval(int(id % 2)) AS time",
        "0 AS gender", "30 AS age", "'Veloria' AS country", "'Ambergate' AS city", "'iOS' AS os", "'ads' AS source", "1 AS exp_group",
    )
    valid, _ = _written(spark, rows, ingest.feed_checks(), slice_rows=100)
    files = [r["count"] for r in valid.groupBy("_metadata.file_path").count().collect()]
    assert len(files) == 40 and sum(files) == 4000 and max(files) < 200


def test_message_slices_are_files_of_their_own(spark):
    rows = spark.range(1000).selectExpr(
        "id AS user_id", "id AS receiver_id", "timestamp_ntz'2025-03-03 10:00:00' AS time", "0 AS gender", "30 AS age",
        "'Veloria' AS country", "'Ambergate' AS city", "'iOS' AS os", "'ads' AS source", "1 AS exp_group",
    )
    valid, _ = _written(spark, rows, ingest.message_checks(), slice_rows=50)
    assert valid.select("_metadata.file_path").distinct().count() == 20 and valid.count() == 1000


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "SCAN_SIZE", "20k")
    rows = spark.range(0, 20_000, 1, 1).selectExpr(
        "id AS user_id", "xxhash64(id) AS receiver_id", "timestamp_ntz'2025-03-03 10:00:00' AS time", "0 AS gender", "30 AS age",
        "'Veloria' AS country", "'Ambergate' AS city", "'iOS' AS os", "'ads' AS source", "1 AS exp_group",
    )
    rows.write.parquet(f"{tmp_path}/log")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.sparkContext.setJobGroup("small scans", "ingest")
    try:
        valid, _ = _written(spark, spark.read.parquet(f"{tmp_path}/log"), ingest.message_checks())
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("small scans") for s in status.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) >= 5
    assert valid.count() == 20_000 and spark.conf.get("spark.sql.files.maxPartitionBytes") == usual
