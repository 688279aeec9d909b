"""Larger tables mean more tasks, not larger ones."""

from feedlens.functions import spread
from feedlens.operators import usage


def test_partitions_follow_the_rows(spark):
    users = spark.range(10_000).selectExpr("id % 2500 AS user_id")
    dealt = spread.spread(users, "user_id", task_rows=500)
    sizes = dealt.rdd.mapPartitions(lambda rows: [len(list(rows))]).collect()
    assert len(sizes) == 21 and sum(sizes) == 10_000 and max(sizes) < 1000


def test_sessions_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(spread.spread, "__kwdefaults__", {"task_rows": 100})
    feed = spark.range(3000).selectExpr("id % 300 AS user_id", "timestamp_ntz'2025-03-03 10:00:00' + make_dt_interval(0, int(id div 300)) AS time")
    sessions = usage.app_sessions(feed, feed.limit(0))
    assert sessions.rdd.getNumPartitions() == 31
    assert sessions.count() == 3000
