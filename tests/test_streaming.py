"""Streams equal their batch counterparts, and a stop and restart from the
checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators import ingest, metrics
from feedlens.streaming import intraday as S


@pytest.fixture(scope="module")
def weekly_files(data_dir):
    """The 0.001 feed table split into one Parquet file per week, in time order."""
    folder = tempfile.mkdtemp(prefix="feed-weeks-")
    src = f"{data_dir}/sf0.001/feed_actions.parquet"
    con = duckdb.connect()
    weeks = [r[0] for r in con.execute(f"SELECT DISTINCT date_trunc('week', time) w FROM '{src}' ORDER BY w").fetchall()]
    for i, w in enumerate(weeks):
        con.execute(
            f"COPY (SELECT * FROM '{src}' WHERE date_trunc('week', time) = TIMESTAMP '{w}') TO '{folder}/part-{i:02d}.parquet' (FORMAT parquet)"
        )
    return folder


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _windows(spark, src, out, stop_after=None):
    s = S.feed_windows_stream(S.read_stream(spark, src, schemas.FEED_ACTIONS, max_files_per_trigger=1))
    S.run_to_files(s, f"{out}/w", f"{out}/ck", until_stopped_after=stop_after)
    return spark.read.parquet(f"{out}/w")


def test_window_stream_restart_and_batch_equality(spark, weekly_files):
    whole = _windows(spark, weekly_files, tempfile.mkdtemp(prefix="w-"))
    out = tempfile.mkdtemp(prefix="w-")
    partial = _windows(spark, weekly_files, out, stop_after=2).count()
    resumed = _windows(spark, weekly_files, out)
    assert 0 < partial < resumed.count()
    assert _sorted(whole) == _sorted(resumed)
    feed = spark.read.parquet(weekly_files)
    last = feed.agg(F.max("time")).first()[0]
    batch = metrics.intraday_windows(feed).where(F.col("window_end") <= F.lit(last) - F.expr("INTERVAL 1 HOUR"))
    cols = ["window_start", "window_end", "dau", "views", "likes", "ctr"]
    assert _sorted(resumed.select(*cols)) == _sorted(batch.select(*cols))


def test_ingest_stream_restart_keeps_every_valid_row_once(spark, weekly_files):
    out = tempfile.mkdtemp(prefix="ing-")

    def run(stop_after=None):
        src = S.read_stream(spark, weekly_files, schemas.FEED_ACTIONS, max_files_per_trigger=1)
        S.ingest_stream(src, f"{out}/valid", f"{out}/bad", f"{out}/ck", until_stopped_after=stop_after)

    run(stop_after=2)
    run()
    feed = spark.read.parquet(weekly_files)
    tagged = ingest.with_reason(feed, ingest.feed_checks()).withColumn("event_date", F.to_date("time"))
    valid, bad = tagged.where("reason IS NULL"), tagged.where("reason IS NOT NULL")
    got = spark.read.parquet(f"{out}/valid").select(*schemas.FEED_ACTIONS.fieldNames(), "event_date")
    assert _sorted(got) == _sorted(valid.select(*schemas.FEED_ACTIONS.fieldNames(), "event_date"))
    assert spark.read.parquet(f"{out}/bad").count() == bad.count()


def test_live_totals_restart_equals_daily_metrics(spark, weekly_files):
    folder = tempfile.mkdtemp(prefix="live-")
    def src():
        return S.read_stream(spark, weekly_files, schemas.FEED_ACTIONS, max_files_per_trigger=1)

    S.live_day_totals(spark, src(), folder, max_batches=2)
    got = S.live_day_totals(spark, src(), folder)
    want = metrics.feed_daily(spark.read.parquet(weekly_files)).select("day", "dau", "views", "likes", "ctr")
    assert _sorted(got) == _sorted(want)
