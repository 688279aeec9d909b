"""Streaming jobs over the tables folder.  Each run keeps its sink and
checkpoint in a fresh run folder unless ``folder`` names an existing one, in
which case it resumes from that checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens import schemas
from feedlens.plans.workspace import run_folder
from feedlens.sources import table_path
from feedlens.sources.tables import check_schema
from feedlens.streaming import intraday as S


def _source(spark: SparkSession, tables_dir: str, name: str, schema):
    path = table_path(tables_dir, name)
    check_schema(spark.read.parquet(path).schema, schema, name)
    return S.read_stream(spark, path, schema)


def intraday_feed_stream(
    spark: SparkSession, tables_dir: str, width: str = "15 minutes", watermark: str = "1 hour", folder: str | None = None
) -> DataFrame:
    """Feed metrics per 15-minute window, each written once its window closes."""
    folder = folder or run_folder(spark, "intraday_feed_stream")
    stream = S.feed_windows_stream(_source(spark, tables_dir, "feed_actions", schemas.FEED_ACTIONS), width, watermark)
    S.run_to_files(stream, f"{folder}/windows", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/windows").select("window_start", "window_end", "dau", "views", "likes", "ctr")


def intraday_messenger_stream(
    spark: SparkSession, tables_dir: str, width: str = "15 minutes", watermark: str = "1 hour", folder: str | None = None
) -> DataFrame:
    """Messenger metrics per 15-minute window, each written once its window closes."""
    folder = folder or run_folder(spark, "intraday_messenger_stream")
    stream = S.messenger_windows_stream(_source(spark, tables_dir, "message_actions", schemas.MESSAGE_ACTIONS), width, watermark)
    S.run_to_files(stream, f"{folder}/windows", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/windows").select("window_start", "window_end", "senders", "messages", "messages_per_sender")


def live_feed_totals_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per-day feed totals kept current as rows arrive."""
    folder = folder or run_folder(spark, "live_feed_totals_stream")
    return S.live_day_totals(spark, _source(spark, tables_dir, "feed_actions", schemas.FEED_ACTIONS), folder)


def feed_stream_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Validated feed rows appended by a stream; returns the table written."""
    folder = folder or run_folder(spark, "feed_stream_ingest")
    src = _source(spark, tables_dir, "feed_actions", schemas.FEED_ACTIONS)
    S.ingest_stream(src, f"{folder}/valid", f"{folder}/quarantine", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/valid").select(*schemas.FEED_ACTIONS.fieldNames(), "event_date")
