"""Report jobs: KPI changes, period overlay, the daily feed report and the
whole-app report."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import audience, reports
from feedlens.plans.workspace import materialize, run_folder
from feedlens.sources import feed_actions, message_actions

REPORT_AS_OF = date(2025, 5, 5)


def kpi_period_change(spark: SparkSession, tables_dir: str, lag_days: int = 7) -> DataFrame:
    """Per day and KPI: value, value lag_days earlier and percent change."""
    daily = reports.daily_kpis_long(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))
    return reports.period_change(daily, lag_days)


def period_overlay(spark: SparkSession, tables_dir: str, as_of: date = REPORT_AS_OF, days: int = 8, shift: int = 7) -> DataFrame:
    """This period's and the previous period's daily feed KPIs by day offset."""
    return reports.period_overlay(feed_actions(spark, tables_dir), as_of, days, shift)


def feed_report_text(spark: SparkSession, tables_dir: str, as_of: date = REPORT_AS_OF) -> DataFrame:
    """The text of yesterday's feed report."""
    daily = reports.feed_window(feed_actions(spark, tables_dir), as_of, days=1)
    return reports.feed_report_text(reports.day_totals(daily, as_of - timedelta(days=1)))


def feed_report(
    spark: SparkSession, tables_dir: str, as_of: date = REPORT_AS_OF, days: int = 8, text_path: str | None = None
) -> DataFrame:
    """The eight days of feed KPIs before ``as_of``; the report text of the
    last day is written as a side output to the new folder ``text_path`` (by
    default in a fresh run folder)."""
    daily = materialize(reports.feed_window(feed_actions(spark, tables_dir), as_of, days))
    text = reports.feed_report_text(reports.day_totals(daily, as_of - timedelta(days=1)))
    text.select("text").write.text(text_path or f"{run_folder(spark, 'feed_report')}/text")
    return daily


def app_report(
    spark: SparkSession, tables_dir: str, as_of: date = REPORT_AS_OF, lag_days: int = 7, side_outputs: str | None = None
) -> DataFrame:
    """Yesterday's whole-app KPIs with their change against a week earlier.

    Beside the one-row table, the job writes the report text, the weekly
    audience table and the eight-day overlay to new folders under
    ``side_outputs`` (by default a fresh run folder).  The messages are read
    once; of the feed, each of the three tables reads its own days and columns."""
    feed, messages = feed_actions(spark, tables_dir), message_actions(spark, tables_dir)
    report = materialize(reports.app_report(feed, messages, as_of, lag_days))
    folder = side_outputs or run_folder(spark, "app_report")
    reports.app_report_text(report).select("text").write.text(f"{folder}/text")
    wide = audience.weekly_audience_wide(audience.weekly_audience(feed, as_of - timedelta(days=1)))
    wide.write.parquet(f"{folder}/weekly_audience")
    reports.period_overlay(feed, as_of).write.parquet(f"{folder}/overlay")
    return report
