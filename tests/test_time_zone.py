"""Results do not depend on the session time zone: every time in the logs is
wall-clock time without a zone."""

from __future__ import annotations

import pytest

from feedlens.plans import analytics, experiments, streams


@pytest.mark.parametrize(
    "job", [analytics.feed_daily_metrics, analytics.intraday_feed_windows, experiments.experiment_units, streams.intraday_feed_stream]
)
def test_same_result_in_any_session_zone(spark, data_dir, job):
    d = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(job(spark, d).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = sorted(job(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == la


def test_alerts_compare_the_same_quarter_hour_across_a_clock_change(spark, data_dir):
    """Berlin skips an hour on 2025-03-30, which the log's wall-clock times don't."""
    before = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for zone in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(sorted(analytics.intraday_alerts(spark, f"{data_dir}/sf0.01").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] != []
