"""Invariants the jobs must keep on the real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens.operators import audience
from feedlens.plans import analytics, etl, experiments
from feedlens.sources import feed_actions


@pytest.fixture(scope="module")
def d(data_dir):
    return f"{data_dir}/sf0.01"


def test_new_plus_retained_is_weekly_active(spark, d):
    wide = {r.week: r for r in analytics.weekly_audience_wide(spark, d).collect()}
    active = audience.user_weeks(feed_actions(spark, d)).groupBy("week").count().collect()
    for r in active:
        assert wide[r.week].new + wide[r.week].retained == r["count"]


def test_messages_sent_equal_received_per_day(spark, d):
    per_day = etl.user_message_daily_stats(spark, d).groupBy("event_date").agg(
        F.sum("messages_sent").alias("s"), F.sum("messages_received").alias("r")
    )
    assert per_day.where(F.col("s") != F.col("r")).count() == 0
    deg = analytics.message_graph_degrees(spark, d).agg(F.sum("messages_sent"), F.sum("messages_received")).first()
    assert deg[0] == deg[1]


def test_retention_is_one_at_offset_zero(spark, d):
    r = analytics.cohort_retention(spark, d).where(F.col("day_offset") == 0)
    assert r.where(F.col("retention") != 1.0).count() == 0 and r.count() > 0


def test_slice_dimensions_share_totals(spark, d):
    s = etl.dimension_slices(spark, d)
    tot = s.groupBy("event_date", "dimension").agg(F.sum("views").alias("v"), F.sum("messages_sent").alias("m"))
    spread = tot.groupBy("event_date").agg(F.countDistinct("v", "m").alias("k"))
    assert spread.where(F.col("k") != 1).count() == 0


def test_control_linearized_likes_sum_to_zero(spark, d):
    total = experiments.linearized_likes(spark, d).where(F.col("exp_group") == 1).agg(F.sum("linearized")).first()[0]
    assert total == pytest.approx(0.0, abs=1e-6)


def test_views_and_likes_within_rows(spark, d):
    daily = analytics.feed_daily_metrics(spark, d)
    rows = feed_actions(spark, d).groupBy(F.to_date("time").alias("day")).count()
    bad = daily.join(rows, "day").where(F.col("views") + F.col("likes") > F.col("count"))
    assert bad.count() == 0


def test_single_service_counts_bounded_by_users(spark, d):
    scopes = {r.scope: r for r in analytics.single_service_users(spark, d).collect()}
    assert scopes["lifetime"].feed_only <= scopes["any_day"].feed_only
    assert scopes["lifetime"].messenger_only <= scopes["any_day"].messenger_only
