"""Backtest folds, trend recovery and the intervention effect."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from feedlens.operators import forecasting as FC
from feedlens.operators import impact


def _series(spark, values, start=dt.date(2025, 1, 1), key="s"):
    rows = [(key, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series string, day date, value double")


def test_fold_count_and_no_leakage(spark):
    s = _series(spark, range(61))
    folds = FC.backtest_folds(s, keys=["series"]).collect()
    assert {r.fold for r in folds} == set(range(7))
    by = {}
    for r in folds:
        by.setdefault((r.window, r.fold, r.role), []).append(r.day)
    for (w, k, role), days in by.items():
        if role == "test":
            assert len(days) == 7
            assert max(by[(w, k, "train")]) < min(days)
    assert len(by[("rolling", 3, "train")]) == 7 and len(by[("expanding", 3, "train")]) == 28


def test_planted_trend_is_recovered(spark):
    vals = [100 + 3 * i + (5 if i % 2 else -5) for i in range(40)]
    s = _series(spark, vals).withColumnRenamed("value", "y")
    fits = FC.fit_trend_models(s, ["series"], "y", [(1, "linear", ())])
    fut = FC.future_frame(s, ["series"], 10)
    fc = FC.forecast(fits, fut, ["series"]).orderBy("day").collect()
    for r in fc:
        truth = 100 + 3 * (39 + r.horizon)
        assert abs(r.prediction - truth) < 15
        assert r.lower < r.prediction < r.upper


def test_regressor_coefficients_are_non_negative(spark):
    rows = []
    for i in range(30):
        dau = 50 + (i * 7) % 13
        rows.append(("s", dt.date(2025, 1, 1) + dt.timedelta(days=i), float(500 - 4 * dau), float(dau), 0))
    s = spark.createDataFrame(rows, "series string, day date, y double, dau double, anomaly int")
    fits = FC.fit_trend_models(s, ["series"], "y")
    coefs = FC.regression_coefficients(fits, ["series"]).collect()
    assert coefs and all(r.coefficient >= 0 for r in coefs)
    anomaly = [r for r in coefs if r.regressor == "anomaly"]
    assert all(r.coefficient == 0 for r in anomaly)


def test_pre_post_and_intervention_known_answer(spark):
    s = _series(spark, [100] * 7 + [150] * 7).withColumnRenamed("series", "metric")
    pre, post = (dt.date(2025, 1, 1), dt.date(2025, 1, 7)), (dt.date(2025, 1, 8), dt.date(2025, 1, 14))
    pp = impact.pre_post_change(s, pre, post).first()
    assert (pp.abs_change, pp.cumulative_change, pp.rel_change_pct) == (50.0, 350.0, 50.0)
    eff = impact.intervention_effect(s, pre, post).first()
    assert eff.abs_effect_avg == pytest.approx(50.0)
    assert eff.abs_effect_cum == pytest.approx(350.0)
    assert eff.rel_effect_pct == pytest.approx(50.0)
    assert eff.excludes_zero
    path = impact.intervention_path(s, pre, post).orderBy("day").collect()
    assert [r.cumulative_effect for r in path] == pytest.approx([50.0 * k for k in range(1, 8)])


def test_noisy_pre_period_gives_wide_interval(spark):
    vals = [100 + (10 if i % 3 == 0 else -5) for i in range(14)] + [102] * 7
    s = _series(spark, vals).withColumnRenamed("series", "metric")
    eff = impact.intervention_effect(s, (dt.date(2025, 1, 1), dt.date(2025, 1, 14)), (dt.date(2025, 1, 15), dt.date(2025, 1, 21))).first()
    assert eff.abs_effect_lower < 0 < eff.abs_effect_upper and not eff.excludes_zero
    assert math.isfinite(eff.abs_effect_cum_upper)


def test_many_series_with_null_keys(spark):
    rows = []
    for seg, slope in (("a", 2.0), (None, -1.0)):
        for i in range(20):
            rows.append((seg, dt.date(2025, 1, 1) + dt.timedelta(days=i), 50.0 + slope * i))
    s = spark.createDataFrame(rows, "seg string, day date, y double")
    fits = FC.fit_trend_models(s, ["seg"], "y", [(1, "linear", ()), (4, "loglinear", ())])
    fc = FC.forecast(fits, FC.future_frame(s, ["seg"], 5), ["seg"]).collect()
    assert len(fc) == 2 * 2 * 5
    first = {(r.seg, r.model): r.prediction for r in fc if r.horizon == 1}
    assert first[("a", 1)] == pytest.approx(50.0 + 2.0 * 20, abs=1.0)
    assert first[(None, 1)] == pytest.approx(50.0 - 1.0 * 20, abs=1.0)


def test_backtest_scores_of_a_null_segment_and_the_planted_best_model(spark):
    rows = []
    for seg in ("a", None):
        for i in range(42):
            day = dt.date(2025, 1, 1) + dt.timedelta(days=i)
            rows.append((seg, day, 100.0 + 5.0 * i, 0.0, 0))
    s = spark.createDataFrame(rows, "seg string, day date, y double, dau double, anomaly int")
    specs = [(1, "linear", ()), (4, "loglinear", ())]
    scores = FC.score_forecasts(FC.backtest(s, "y", ["seg"], specs=specs), s, "y", ["seg"])
    by = {}
    for r in scores.collect():
        by.setdefault(r.seg, {})[r.window, r.model, r.metric] = r.value
    assert len(by["a"]) == 2 * 2 * 6 and by["a"] == pytest.approx(by[None])
    best = FC.best_model(scores.where("window = 'expanding'").drop("window"), ["seg"]).collect()
    assert len(best) == 2 * 6 and {r.model for r in best} == {1}


def test_interval_widens_with_the_gap_before_the_period(spark):
    s = _series(spark, [100 + 4 * i + 9 * (i % 3) for i in range(60)]).withColumnRenamed("series", "metric")
    pre = (dt.date(2025, 1, 1), dt.date(2025, 1, 14))
    width = []
    for first in (15, 45):
        start = dt.date(2025, 1, 1) + dt.timedelta(days=first - 1)
        r = impact.intervention_effect(s, pre, (start, start + dt.timedelta(days=6))).first()
        width.append(r.abs_effect_upper - r.abs_effect_lower)
    assert width[1] > 1.3 * width[0]


def test_scoped_series_match_the_app_and_its_segments(spark, data_dir):
    from feedlens.sources import feed_actions, message_actions

    tables, span = f"{data_dir}/odd", ("2025-03-03", "2025-05-04")
    feed, sent = feed_actions(spark, tables), message_actions(spark, tables)
    rows = FC.scoped_activity_series(feed, sent, *span).collect()
    columns = ["day", "dau", "activity", "actions_mes", "total_activity"]
    series = lambda found: sorted(tuple(r[c] for c in columns) for r in found)
    assert series(r for r in rows if r.scope == "app") == series(FC.activity_series(feed, sent, *span).collect())
    segments = {(r.country, r.os) for r in rows if r.scope == "segment"}
    for country, os in [*sorted(segments, key=str)[:2], *[s for s in segments if s[1] is None][:1]]:
        own = [df.where(F.col("country").eqNullSafe(country) & F.col("os").eqNullSafe(os)) for df in (feed, sent)]
        assert series(r for r in rows if (r.scope, r.country, r.os) == ("segment", country, os)) == series(FC.activity_series(*own, *span).collect())


def test_many_series_are_fitted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(FC, "FIT_ROWS", 10)
    series = spark.range(200).selectExpr("id % 20 AS k", "date_add(date'2025-03-03', int(id div 20)) AS day", "id AS y0")
    fits = FC.fit_trend_models(series, ["k"], "y0", [(1, "linear", ())])
    assert fits.rdd.getNumPartitions() == 21 and fits.count() == 20
