"""Stored histories against what the logs say at once, after late and corrected rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedlens.operators import history
from feedlens.plans import etl
from feedlens.sources import feed_actions, message_actions
from feedlens.sources.versions import parts, read_parts, write_part

FIRST, LAST = date(2025, 3, 7), date(2025, 3, 12)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_stopped_load_is_not_seen(spark, tmp_path):
    path = str(tmp_path)
    write_part(spark.range(3), path, "a")
    write_part(spark.range(5), path, "a")
    (tmp_path / "a" / "00000003-stopped").mkdir()
    spark.range(9).write.parquet(f"{path}/b/00000001-stopped")
    (tmp_path / "b" / "00000001-stopped" / "_SUCCESS").unlink()
    assert parts(spark, path) == ["a"] and read_parts(spark, path, "id long").count() == 5
    write_part(read_parts(spark, path, "id long").where("id > 3"), path, "a")
    assert [r.id for r in read_parts(spark, path, "id long", ["a", "b"]).collect()] == [4]
    assert read_parts(spark, path, "id long", ["b"]).count() == 0


def periods(rows, last):
    """Profile periods by walking through every user's days; rows of (user, time, os, gender, age)."""
    out = []
    for user in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == user]
        day, runs = min(r[1] for r in own).date(), []
        while day <= last:
            seen = [r for r in own if r[1].date() <= day]
            profile = tuple(max(((r[1], r[k]) for r in seen if r[k] is not None), default=(None, None))[1] for k in (2, 3, 4))
            if not runs or runs[-1][1] != profile:
                runs.append((day, profile))
            day += timedelta(days=1)
        ends = [start - timedelta(days=1) for start, _ in runs[1:]] + [None]
        out += [(user, start, end, *profile) for (start, profile), end in zip(runs, ends)]
    return sorted(out, key=str)


def test_profile_history(spark, data_dir, tmp_path):
    tables = f"{data_dir}/odd"
    found = etl.user_profile_history(spark, tables, FIRST, LAST, str(tmp_path))
    logs = [log(spark, tables).select("user_id", "time", "os", "gender", "age") for log in (feed_actions, message_actions)]
    rows = logs[0].union(logs[1]).where(F.to_date("time").between(F.lit(FIRST), F.lit(LAST)))
    assert rows_of(found) == periods([tuple(r) for r in rows.collect()], LAST) != []


@pytest.mark.parametrize("late", [(1, 2, "iOS", None), (2, 2, None, 40), (3, 1, "Android", 50), (1, 1, "iOS", 31)])
def test_a_past_day_loaded_again(spark, tmp_path, late):
    """Made-up rows; one arrives after its day and later ones have been loaded."""
    at = lambda day, hour=12: datetime(2025, 3, day, hour)
    rows = [(1, at(1), "Android", 1, 30), (1, at(3), "iOS", 1, 30), (1, at(5), "Android", 1, None), (2, at(1), "iOS", 0, None), (2, at(4), "iOS", 0, 41)]
    schema = "user_id long, time timestamp_ntz, os string, gender int, age int"
    none = spark.createDataFrame([], schema)
    path = str(tmp_path)
    feed = spark.createDataFrame(rows, schema)
    for day in range(1, 7):
        history.load_profile_day(spark, feed, none, path, date(2025, 3, day))
    user, day, os, age = late
    rows.append((user, at(day, 20), os, None, age))
    history.load_profile_day(spark, spark.createDataFrame(rows, schema), none, path, date(2025, 3, day))
    found = history.profile_periods(read_parts(spark, path, history.PROFILES))
    assert rows_of(found) == periods(rows, date(2025, 3, 6))
