"""Users who will be gone are told from those who stay, without looking ahead."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedlens.operators import churn
from feedlens.operators.ctr_drivers import ctr_change_drivers

FIRST, SCORED = date(2025, 3, 3), (date(2025, 3, 24), date(2025, 3, 31))
SENT = "user_id long, time timestamp_ntz"


def _feed(spark):
    """Made-up users over five weeks: a third acts daily and stays; the others act on
    one day and come back every other week."""
    rows = []
    for user in range(300):
        for day in range(35):
            week = day // 7
            if user % 3 == 0 or (day % 7 == user % 7 and (week + user) % 2 == 0):
                rows.append((user, datetime(2025, 3, 3) + timedelta(days=day, hours=9)))
    return spark.createDataFrame(rows, SENT)


def test_rare_users_are_at_risk(spark):
    found = churn.churn_risk(_feed(spark), spark.createDataFrame([], SENT), SCORED, date(2025, 4, 6)).collect()
    for r in found:
        assert r.gone is (None if r.week == SCORED[1] else r.user_id % 3 != 0)
        assert (r.gone_probability > 0.9) == (r.user_id % 3 != 0) and (r.gone_probability < 0.1) == (r.user_id % 3 == 0)
    assert len(found) == len({(r.week, r.user_id) for r in found}) == 2 * 100 + 200


def test_later_rows_change_no_probability(spark):
    feed, none = _feed(spark), spark.createDataFrame([], SENT)
    scores = lambda f: {r.user_id: r.gone_probability for r in churn.churn_risk(f, none, SCORED[:1], date(2025, 4, 6)).collect()}
    assert scores(feed) == pytest.approx(scores(feed.where("time < '2025-03-31'")))


def test_a_log_of_one_week_still_gets_probabilities(spark):
    feed = _feed(spark).where("time >= '2025-03-31'")
    found = churn.churn_risk(feed, feed.limit(0), SCORED[1:], date(2025, 4, 6)).agg(F.count("gone_probability").alias("n"), F.count("*").alias("rows")).first()
    assert found.n == found.rows > 0


def test_effects_sum_to_the_change_of_the_overall_ctr(spark):
    """Made-up segments that appear, vanish, or have likes without views."""
    days = {"2025-03-03": {"a": (10, 2), "b": (5, 5), None: (0, 3)}, "2025-03-10": {"a": (4, 1), "c": (8, 1), "b": (0, 2)}, "2025-03-17": {"a": (0, 1)}}
    rows = [(datetime.fromisoformat(d), s, act) for d, of in days.items() for s, (v, l) in of.items() for act in ["view"] * v + ["like"] * l]
    found = ctr_change_drivers(spark.createDataFrame(rows, "time timestamp_ntz, segment string, action string"), ["segment"]).collect()
    assert {(str(r.day), r.segment) for r in found} == {("2025-03-10", s) for s in ("a", "b", "c", None)}
    assert sum(r.mix_effect + r.rate_effect for r in found) == pytest.approx(4 / 12 - 10 / 15)
