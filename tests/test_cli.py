"""The command-line runner finds jobs and converts parameters."""

from __future__ import annotations

import datetime as dt
import tempfile

from feedlens.__main__ import _value, jobs, main


def test_values_and_job_list():
    assert _value("2025-05-05") == dt.date(2025, 5, 5)
    assert _value("20") == 20 and _value("0.5") == 0.5 and _value("ads") == "ads"
    names = jobs()
    assert {"feed_daily_metrics", "ab_test_report", "daily_slice_etl", "intraday_feed_stream"} <= set(names)


def test_runs_a_job_with_parameters(spark, data_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/r"
    assert main(["period_overlay", f"{data_dir}/sf0.001", "as_of=2025-05-05", "days=8", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
