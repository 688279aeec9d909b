"""Experiments within segments: a planted effect, and agreement with plain tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedlens.operators import experiments as X
from feedlens.operators.segment_scorecard import segment_scorecard

DAY = date(2025, 3, 24)


def made_up_feed(spark):
    """Arm 2 has four more views a user on iOS only; users without an os exist."""
    rows = []
    for user in range(900):
        arm, os = 1 + user % 2, ["iOS", "Android", None][user // 2 % 3]
        views = 3 + user * 7 % 5 + (4 if (arm, os) == (2, "iOS") else 0)
        rows += [(user, action, datetime(2025, 3, 24, 9), os, "ads", arm) for action in ["view"] * views + ["like"]]
    return spark.createDataFrame(rows, "user_id long, action string, time timestamp_ntz, os string, source string, exp_group int")


def test_finds_the_segment_with_an_effect(spark):
    feed = made_up_feed(spark)
    found = segment_scorecard(feed, DAY, DAY, ["os", "source"], [(1, 2)]).collect()
    assert len(found) == 4 * 3
    views = {r.segment: r for r in found if r.metric == "views"}
    assert views["iOS"].p_adjusted < 1e-6 and views["iOS"].lift_pct > 50
    assert views["Android"].p_adjusted > 0.05 and views[None].p_adjusted > 0.05
    assert sum(views[s].n_control for s in ("iOS", "Android", None)) == views["ads"].n_control == 450
    likes = [r for r in found if r.metric == "likes"]
    assert all(r.p_value is None and r.p_adjusted is None for r in likes)  # everyone has one like
    plain = X.welch_test(X.two_arm_values(X.experiment_units(feed.where("os = 'iOS'"), DAY, DAY), 1, 2, "ctr")).first()
    ctr = next(r for r in found if (r.segment, r.metric) == ("iOS", "ctr"))
    assert (ctr.n_control, ctr.n_treatment) == (plain.n_control, plain.n_treatment)
    assert (ctr.t, ctr.p_value) == (pytest.approx(plain.t), pytest.approx(plain.p_value))


def test_holm_correction(spark):
    p = [0.01, 0.04, 0.03, None, 0.5]
    tests = spark.createDataFrame([(1, str(i), x) for i, x in enumerate(p)], "g int, name string, p_value double")
    got = [r.p_adjusted for r in X.with_holm(tests, ["g"], ["name"]).orderBy("name").collect()]
    assert got[3] is None
    assert [got[i] for i in (0, 2, 1, 4)] == pytest.approx([0.04, 0.09, 0.09, 0.5])


def test_no_rows(spark):
    assert segment_scorecard(made_up_feed(spark).where(F.lit(False)), DAY, DAY, ["os"], [(1, 2)]).count() == 0
