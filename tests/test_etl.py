"""The slice table load: idempotent reloads, backfill and upsert."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators import etl
from feedlens.sources import SchemaMismatchError, activity_slices, feed_actions, message_actions
from feedlens.sources.tables import check_schema


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def logs(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    return feed_actions(spark, d), message_actions(spark, d), activity_slices(spark, d)


def test_daily_load_is_idempotent(spark, logs):
    feed, msgs, stored = logs
    target = tempfile.mkdtemp(prefix="slices-") + "/t"
    etl.create_slice_table(spark, target, stored)
    first = _rows(etl.run_daily_etl(spark, feed, msgs, "2025-04-14", target))
    table1 = _rows(etl.read_slice_table(spark, target))
    second = _rows(etl.run_daily_etl(spark, feed, msgs, "2025-04-14", target))
    assert first == second and first
    assert table1 == _rows(etl.read_slice_table(spark, target))
    untouched = etl.read_slice_table(spark, target).where(F.col("event_date") != dt.date(2025, 4, 13))
    assert _rows(untouched) == _rows(stored)


def test_backfill_loads_missing_days_once(spark, logs):
    feed, msgs, stored = logs
    target = tempfile.mkdtemp(prefix="slices-") + "/t"
    etl.create_slice_table(spark, target, stored)
    assert etl.missing_days(etl.read_slice_table(spark, target), "2025-04-14") == [dt.date(2025, 3, 30), dt.date(2025, 4, 13)]
    added = etl.backfill_missing_days(spark, feed, msgs, "2025-04-14", target)
    assert {r.event_date for r in added.collect()} == {dt.date(2025, 3, 30), dt.date(2025, 4, 13)}
    assert etl.backfill_missing_days(spark, feed, msgs, "2025-04-14", target).count() == 0
    twice = etl.read_slice_table(spark, target).where(F.col("event_date") == dt.date(2025, 4, 5)).count()
    assert twice == stored.where(F.col("event_date") == dt.date(2025, 4, 5)).count()


def test_upsert_into_the_live_table(spark, logs):
    feed, msgs, stored = logs
    target = tempfile.mkdtemp(prefix="upsert-") + "/t"
    etl.create_slice_table(spark, target, stored)
    merged = _rows(etl.upsert_days(spark, feed, msgs, target, "2025-04-01", "2025-04-13"))
    assert merged == _rows(etl.upsert_days(spark, feed, msgs, target, "2025-04-01", "2025-04-13"))
    now, inside = etl.read_slice_table(spark, target), F.col("event_date").between("2025-04-01", "2025-04-13")
    assert now.where(inside).groupBy("event_date", "dimension", "dimension_value").count().where("count > 1").count() == 0
    assert _rows(now.where(~inside)) == _rows(stored.where(~inside))


def test_reloaded_empty_day_has_no_rows(spark, logs):
    feed, msgs, stored = logs
    target = tempfile.mkdtemp(prefix="slices-") + "/t"
    etl.create_slice_table(spark, target, stored)
    assert etl.run_daily_etl(spark, feed.limit(0), msgs.limit(0), "2025-04-12", target).count() == 0
    now = etl.read_slice_table(spark, target)
    assert _rows(now) == _rows(stored.where(F.col("event_date") != dt.date(2025, 4, 11)))


def test_maintenance_settles_and_gives_reasons(spark, logs):
    feed, msgs, stored = logs
    base = tempfile.mkdtemp(prefix="keep-")
    etl.create_slice_table(spark, f"{base}/t", stored)
    first = _rows(etl.maintain_slices(spark, feed, msgs, "2025-04-14", f"{base}/t", f"{base}/log1"))
    reasons = {r.event_date.isoformat(): r.reason for r in spark.read.parquet(f"{base}/log1").collect()}
    late = {f"2025-04-{d}": "late" for d in (11, 12, 13)}
    assert reasons == late | {"2025-03-30": "missing", "2025-04-05": "repeated"}
    assert first == _rows(etl.maintain_slices(spark, feed, msgs, "2025-04-14", f"{base}/t", f"{base}/log2"))
    assert len({r[:3] for r in first}) == len(first)


def test_chosen_days_equal_a_full_computation(spark, logs):
    feed, msgs, _ = logs
    days = [dt.date(2025, 3, 12), dt.date(2025, 3, 13), dt.date(2025, 4, 2)]
    some = etl.user_daily_measures(feed, msgs, days=days)
    full = etl.user_daily_measures(feed, msgs).where(F.col("event_date").isin(*days))
    assert sorted(some.collect(), key=str) == sorted(full.collect(), key=str)


def test_incomplete_profiles_are_ignored(spark, logs):
    feed, msgs, stored = logs
    base = tempfile.mkdtemp(prefix="snap-")
    etl.create_slice_table(spark, f"{base}/t", stored)
    good = _rows(etl.run_daily_etl(spark, feed, msgs, "2025-04-14", f"{base}/t"))
    part = Path(base, "profiles", "through=2025-04-12")
    part.mkdir(parents=True)
    (part / "part-0.parquet").write_bytes(b"cut off")  # made up: what a stopped run may leave
    assert good == _rows(etl.run_daily_etl(spark, feed, msgs, "2025-04-14", f"{base}/t", profiles_path=f"{base}/profiles"))


def test_schema_check_rejects_mismatch(spark):
    from pyspark.sql import types as T

    bad = T.StructType([T.StructField(f.name, T.StringType() if f.name == "user_id" else f.dataType) for f in schemas.FEED_ACTIONS.fields])
    with pytest.raises(SchemaMismatchError):
        check_schema(bad, schemas.FEED_ACTIONS, "feed_actions")
    with pytest.raises(SchemaMismatchError):
        check_schema(T.StructType(schemas.FEED_ACTIONS.fields[:-1]), schemas.FEED_ACTIONS, "feed_actions")


def test_tsv_export_has_header(spark, logs):
    feed, msgs, stored = logs
    base = tempfile.mkdtemp(prefix="tsv-")
    etl.run_daily_etl(spark, feed, msgs, "2025-04-14", f"{base}/t", tsv_path=f"{base}/tsv")
    lines = spark.read.text(f"{base}/tsv").collect()
    assert lines[0].value.split("\t")[:3] == ["event_date", "dimension", "dimension_value"]


def test_profile_snapshots_give_the_same_loads(spark, logs):
    feed, msgs, stored = logs
    base = tempfile.mkdtemp(prefix="snap-")
    plain, snap = f"{base}/plain", f"{base}/snap"
    for t in (plain, snap):
        etl.create_slice_table(spark, t, stored)
    for as_of in ("2025-04-13", "2025-04-14", "2025-04-15"):
        a = _rows(etl.run_daily_etl(spark, feed, msgs, as_of, plain))
        b = _rows(etl.run_daily_etl(spark, feed, msgs, as_of, snap, profiles_path=f"{base}/profiles"))
        assert a == b
    assert spark.read.parquet(f"{base}/profiles/through=2025-04-14").count() > 0
