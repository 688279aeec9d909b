"""Plan properties: date filters reach the scan, only needed columns are
read, no window without a partition runs over unit rows, and the SQL path
plans like the DataFrame path."""

from __future__ import annotations

import re

import pytest

from feedlens.operators import experiments as X
from feedlens.plans import analytics, experiments, reports
from feedlens.sources import feed_actions
from feedlens.sources.views import experiment_units_sql, register_views


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_date_range_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(experiments.experiment_units(spark, f"{data_dir}/sf0.01"))
    assert "GreaterThanOrEqual(time,2025-03-24T00:00)" in plan
    assert "LessThan(time,2025-03-31T00:00)" in plan


def test_report_reads_only_needed_columns(spark, data_dir):
    plan = _plan(reports.period_overlay(spark, f"{data_dir}/sf0.01"))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<user_id:bigint,action:string,time:timestamp_ntz>"]


@pytest.mark.parametrize(
    "job",
    [experiments.welch_ctr_tests, experiments.mann_whitney_ctr_tests, experiments.arm_summary, experiments.ab_test_report,
     experiments.ctr_histogram, analytics.weekly_audience_flow, analytics.cohort_retention],
)
def test_no_unpartitioned_window_over_units(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    firsts = re.findall(r"windowspecdefinition\(([^,)]*)", plan)
    if job in (analytics.weekly_audience_flow, analytics.cohort_retention):
        assert firsts, "expected a window in this plan"
    for first in firsts:
        if first.startswith("_rng"):
            continue  # running totals of value ranges: at most range_buckets rows
        unpartitioned = first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first
        assert not unpartitioned, f"a window without partition keys: {first}"


def test_sql_template_equals_dataframe_operator(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    register_views(spark, d, prefix="t_")
    via_sql = experiment_units_sql(spark, "t_feed_actions", "2025-03-24", "2025-03-30", [1, 2])
    via_df = X.experiment_units(feed_actions(spark, d), "2025-03-24", "2025-03-30", [1, 2])
    cols = ["exp_group", "user_id", "likes", "views", "ctr"]
    assert sorted(via_sql.select(*cols).collect()) == sorted(via_df.select(*cols).collect())


def test_snapshot_backed_load_reads_one_day(spark, data_dir):
    from feedlens.operators import etl
    from feedlens.sources import message_actions

    d = f"{data_dir}/sf0.001"
    feed, msgs = feed_actions(spark, d), message_actions(spark, d)
    prior = etl.profile_snapshot(feed, msgs, "2025-04-12")
    measures = etl.user_daily_measures(feed, msgs, "2025-04-13", "2025-04-13", prior=prior)
    plan = _plan(etl.dimension_slices(measures))
    lower = re.findall(r"GreaterThanOrEqual\(time,2025-04-13T00:00\)", plan)
    assert len(lower) == 2, "both logs should be read from the loaded day on"
