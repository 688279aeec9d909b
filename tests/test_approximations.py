"""Estimates stay near the exact counts, also where sketches no longer hold
every user."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens.operators import audience
from feedlens.operators import experiments as X


def _events(spark, first: int, last: int, time: str):
    return spark.range(first, last, numPartitions=4).select(F.col("id").alias("user_id"), F.to_timestamp_ntz(F.lit(time)).alias("time"))


@pytest.fixture(scope="module")
def weeks(spark):
    """Made-up activity of 180,000 users in two weeks, a third of them in both."""
    return _events(spark, 0, 120_000, "2025-03-04 10:00:00").unionByName(_events(spark, 60_000, 180_000, "2025-03-12 10:00:00"))


def _near(got, want, keys, values, error=0.05):
    got, want = ({tuple(r[k] for k in keys): r for r in df.collect()} for df in (got, want))
    assert got.keys() == want.keys()
    for key, row in want.items():
        for v in values:
            assert got[key][v] == pytest.approx(row[v], rel=error), (key, v)


def test_weekly_audience_estimates(weeks):
    exact = audience.weekly_audience(weeks, "2025-03-20")
    assert exact.count() == 5
    _near(audience.weekly_audience_approx(weeks, "2025-03-20"), exact, ["week", "status"], ["num_users"])


def test_weekly_audience_keeps_rows_of_few_users(spark):
    """Made-up activity: all but two of 200,000 users come back, and two are new."""
    weeks = _events(spark, 0, 200_000, "2025-03-04 10:00:00").unionByName(_events(spark, 2, 200_002, "2025-03-12 10:00:00"))
    _near(audience.weekly_audience_approx(weeks, "2025-03-20"), audience.weekly_audience(weeks, "2025-03-20"), ["week", "status"], ["num_users"])


def test_users_are_shuffled_only_for_doubtful_weeks(spark, weeks, monkeypatch):
    asked = []
    exact = audience._week_statuses
    monkeypatch.setattr(audience, "_week_statuses", lambda events, *a, **k: asked.append(events) or exact(events, *a, **k))
    audience.weekly_audience_approx(weeks, "2025-03-20")
    assert asked == []
    # Made up: the next week has all but ten of the users of the one before.
    more = weeks.unionByName(_events(spark, 60_010, 180_000, "2025-03-18 10:00:00"))
    found = {(str(r.week), r.status): r.num_users for r in audience.weekly_audience_approx(more, "2025-03-20").collect()}
    assert asked[0].agg(F.min("time")).first()[0].day == 12
    assert found["2025-03-17", "gone"] == -10 and found["2025-03-17", "retained"] == 119_990
    assert ("2025-03-17", "new") not in found and ("2025-03-24", "gone") not in found


def test_active_user_estimates(spark, weeks):
    sent = _events(spark, 100_000, 200_000, "2025-03-12 11:00:00")
    _near(
        audience.active_users_approx(weeks, sent), audience.active_users_by_grain(weeks, sent),
        ["grain", "period_start"], ["feed_users", "messenger_users", "any_users"],
    )


def test_ctr_decile_estimates(spark):
    units = spark.range(100_001).select(F.lit(1).alias("exp_group"), F.col("id").alias("user_id"), (F.col("id") / 100_000).alias("ctr"))
    found = {round(r.q, 1): r.ctr_q for r in X.arm_quantiles_approx(units).collect()}
    assert found == pytest.approx({i / 10: i / 10 for i in range(1, 10)}, abs=0.01)
