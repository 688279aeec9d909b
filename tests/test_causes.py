"""The causes of a DAU drop and of a change in daily metrics, with known answers."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import drop_causes, impact
from feedlens.plans import forecasts

DAY = date(2025, 4, 21)


def test_the_planted_combination_comes_first(spark):
    """Android users from ads in one country stay away; all other combinations keep
    their users, and one user acts with two phones on each day."""
    rows = []
    for back in range(8):
        day = datetime(2025, 4, 21) - timedelta(days=back)
        for user in range(640):
            values = ("AB"[user % 2], ["Android", "iOS"][user // 2 % 2], ["ads", "organic", None][user // 4 % 3])
            if back or values != ("A", "Android", "ads"):
                rows.append((user, day, *values))
        rows += [(9999, day, "B", "iOS", "ads"), (9999, day, "B", "Android", "ads")]
    feed = spark.createDataFrame(rows, "user_id long, time timestamp_ntz, country string, os string, source string")
    found = drop_causes.drop_causes(feed, DAY, DAY - timedelta(days=7), DAY - timedelta(days=1), ["country", "os", "source"])
    first, *others = found.orderBy("cause_rank").collect()
    assert (first.attributes, first.country, first.os, first.source) == ("country+os+source", "A", "Android", "ads")
    assert (first.dau_day, first.share_of_drop, first.score) == (0, 1.0, 1.0)
    assert len(others) == 6 and all(r.score < 1 for r in others)  # its parts, which lost the same users
    assert all(r.lost == first.lost for r in others)
    still = drop_causes.drop_causes(feed.where(F.col("time") < "2025-04-20"), date(2025, 4, 19), date(2025, 4, 17), date(2025, 4, 18), ["os"])
    assert still.count() == 0


def made_up_series(spark, values):
    rows = [(str(i), date(2025, 1, 1) + timedelta(days=d), float(v)) for i, row in enumerate(values) for d, v in enumerate(row)]
    return spark.createDataFrame(rows, "metric string, day date, value double")


def test_intervals_rarely_exclude_zero_without_an_effect(spark):
    rng = np.random.default_rng(8)
    noise, steps = rng.normal(size=(2, 800, 42))
    pre, post = (date(2025, 1, 29), date(2025, 2, 4)), (date(2025, 2, 5), date(2025, 2, 11))
    for values in (noise, steps.cumsum(axis=1), noise + 0.3 * steps.cumsum(axis=1), noise + 0.05 * np.arange(42)):
        found = impact.intervention_effect(made_up_series(spark, 100 + values), pre, post)
        rate, placebos = found.agg(F.avg(F.col("excludes_zero").cast("int")), F.min("placebos")).first()
        assert placebos == 22 and 0.005 <= rate <= 0.085
    effect = impact.intervention_effect(made_up_series(spark, 100 + noise[:50] + 5 * (np.arange(42) >= 35)), pre, post)
    assert effect.where("NOT excludes_zero").count() == 0


def test_scale_does_not_change_the_placebo_test(spark):
    values = np.random.default_rng(3).normal(10, 1, size=(3, 42))
    values[1] += 4 * (np.arange(42) >= 35)
    start, first, last = date(2025, 2, 5), date(2025, 1, 8), date(2025, 1, 29)
    found = [impact.placebo_test(made_up_series(spark, k * values), start, first, last).orderBy("metric").collect() for k in (1, 1000)]
    assert [r.p_value for r in found[0]] == [r.p_value for r in found[1]]
    assert found[0][1].p_value == pytest.approx(1 / 23) and found[0][1].placebos == 22


@pytest.mark.parametrize("df, bound", [(3, 3.182), (5, 2.571), (9, 2.262), (30, 2.042)])
def test_bounds_of_students_t(df, bound):
    assert impact.student_t_bound(df) == pytest.approx(bound, rel=0.01)


def test_segment_backtests(spark, data_dir, tmp_path):
    """Every segment gets its own fits and best models; predictions ignore what comes later."""
    folder = str(tmp_path / "backtests")
    found = forecasts.segment_forecast_backtests(spark, f"{data_dir}/odd", folder)
    keys = ["country", "os", "model", "window", "fold", "day"]
    assert found.where("prediction IS NULL OR isnan(prediction)").count() == 0
    assert found.count() == found.select(*keys).distinct().count() > 0
    segments = found.select("country", "os").distinct().count()
    best = spark.read.parquet(f"{folder}/best_models")
    assert best.count() == best.select("country", "os", "metric").distinct().count() <= 6 * segments
    assert spark.read.parquet(f"{folder}/scores").count() == 36 * segments
