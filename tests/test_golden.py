"""Operators on the small golden case, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlens.operators import activity, audience, etl, experiments, metrics
from tests import golden

D16 = dt.date(2024, 1, 16)


def test_feed_and_messenger_daily(spark):
    f = metrics.feed_daily(golden.feed(spark), D16, D16).first()
    assert (f.dau, f.views, f.likes, f.ctr) == (3, 4, 3, 0.75)
    m = metrics.messenger_daily(golden.messages(spark), D16, D16).first()
    assert (m.dau, m.messages_sent) == (3, 5)


def test_message_stats_per_user(spark):
    rows = etl.user_message_stats(golden.messages(spark)).where(F.col("event_date") == D16).collect()
    got = {r.user_id: (r.messages_sent, r.users_sent, r.messages_received, r.users_received) for r in rows}
    assert got == {1: (2, 2, 3, 2), 2: (2, 1, 1, 1), 3: (1, 1, 0, 0), 4: (0, 0, 1, 1)}
    assert sum(v[0] for v in got.values()) == sum(v[2] for v in got.values())


def _os_slices(spark, how):
    m = etl.user_daily_measures(golden.feed(spark), golden.messages(spark), D16, D16)
    rows = etl.dimension_slices(m, how=how).where(F.col("dimension") == "os").collect()
    return {r.dimension_value: (r.views, r.likes, r.messages_received, r.messages_sent, r.users_received, r.users_sent) for r in rows}


def test_slices_inner_do_not_fan_out(spark):
    assert _os_slices(spark, "inner") == {"iOS": (3, 1, 3, 2, 2, 2), "Android": (1, 2, 1, 3, 1, 2)}


def test_slices_full_keep_receive_only_users(spark):
    assert _os_slices(spark, "full") == {"iOS": (3, 1, 4, 2, 3, 2), "Android": (1, 2, 1, 3, 1, 2)}


def test_slices_every_dimension_has_same_totals(spark):
    m = etl.user_daily_measures(golden.feed(spark), golden.messages(spark))
    s = etl.dimension_slices(m)
    tot = s.groupBy("event_date", "dimension").agg(*[F.sum(c).alias(c) for c in ("views", "likes", "messages_sent")])
    per_day = tot.groupBy("event_date").agg(F.countDistinct("views", "likes", "messages_sent").alias("k")).collect()
    assert all(r.k == 1 for r in per_day)


def test_single_service_scopes(spark):
    rows = activity.single_service_users(golden.feed(spark), golden.messages(spark), "2024-01-01", "2024-01-16", D16).collect()
    got = {r.scope: (r.feed_only, r.messenger_only) for r in rows}
    assert got == {"any_day": (3, 1), "lifetime": (0, 1), "day": (0, 0)}


def test_weekly_audience_and_lifecycle(spark):
    wa = audience.weekly_audience(golden.feed(spark), "2024-01-17").collect()
    got = {(str(r.week), r.status): r.num_users for r in wa}
    assert got == {
        ("2024-01-01", "new"): 2,
        ("2024-01-08", "new"): 1, ("2024-01-08", "retained"): 1, ("2024-01-08", "gone"): -1,
        ("2024-01-15", "new"): 1, ("2024-01-15", "retained"): 2,
    }
    lc = audience.weekly_lifecycle(golden.feed(spark), "2024-01-17").collect()
    got = {(str(r.week), r.status): r.num_users for r in lc}
    assert got[("2024-01-15", "resurrected")] == 1 and ("2024-01-15", "new") not in got
    wide = {str(r.week): (r.new, r.retained, r.gone) for r in audience.weekly_audience_wide(audience.weekly_audience(golden.feed(spark), "2024-01-17")).collect()}
    assert wide["2024-01-08"] == (1, 1, -1) and wide["2024-01-01"] == (2, 0, 0)


def test_units_keep_null_ctr(spark):
    u = experiments.experiment_units(golden.feed(spark), D16, D16).collect()
    by_user = {r.user_id: r for r in u}
    assert by_user[3].ctr is None and by_user[3].likes == 1
    assert by_user[1].ctr == 1 / 3


def test_profiles_as_of_day_and_unknown(spark):
    m = etl.user_daily_measures(golden.feed(spark), golden.messages(spark)).where(F.col("event_date") == D16)
    got = {r.user_id: (r.os, r.gender, r.age) for r in m.collect()}
    assert got[4] == ("iOS", "1", "20")
    assert got[1] == ("iOS", "0", "20")
