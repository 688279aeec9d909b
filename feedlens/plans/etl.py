"""The daily ETL jobs: per-user measures, the slice table, its daily load,
backfill after a stop and a range upsert, and validated ingestion."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from feedlens import schemas
from feedlens.operators import audience, etl, history, ingest, retention
from feedlens.plans.workspace import run_folder
from feedlens.sources import activity_slices, feed_actions, message_actions
from feedlens.sources.versions import read_parts

ETL_AS_OF = date(2025, 4, 14)
SPAN = (date(2025, 3, 3), date(2025, 5, 4))


def user_feed_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: views and likes."""
    return etl.user_feed_stats(feed_actions(spark, tables_dir))


def user_message_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: messages sent and received and distinct partners."""
    return etl.user_message_stats(message_actions(spark, tables_dir))


def user_daily_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: the six measures with the user's os, gender and age."""
    m = etl.user_daily_measures(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))
    return m.select("event_date", "user_id", "os", "gender", "age", *schemas.SLICE_MEASURES)


def dimension_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slice table computed over every day of the logs."""
    m = etl.user_daily_measures(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))
    return etl.dimension_slices(m)


def _working_table(spark: SparkSession, tables_dir: str, target: str | None, job: str) -> str:
    """The slice table a job maintains.  Without ``target``, a copy of the
    stored slice table in a fresh run folder, because the input folder may be
    read-only."""
    if target is not None:
        return target
    path = f"{run_folder(spark, job)}/activity_slices"
    etl.create_slice_table(spark, path, activity_slices(spark, tables_dir))
    return path


def daily_slice_etl(
    spark: SparkSession,
    tables_dir: str,
    as_of: date = ETL_AS_OF,
    target: str | None = None,
    tsv_path: str | None = None,
    profiles_path: str | None = None,
) -> DataFrame:
    """Load the day before ``as_of`` into the slice table and return its rows.

    Run daily with ``profiles_path`` to keep profile snapshots, so that each
    load reads one day of the logs instead of their whole history."""
    table = _working_table(spark, tables_dir, target, "daily_slice_etl")
    return etl.run_daily_etl(
        spark, feed_actions(spark, tables_dir), message_actions(spark, tables_dir), as_of, table,
        tsv_path=tsv_path, profiles_path=profiles_path,
    )


def slice_backfill_resume(spark: SparkSession, tables_dir: str, as_of: date = ETL_AS_OF, target: str | None = None) -> DataFrame:
    """Load every day the slice table lacks up to the day before ``as_of``;
    return the rows added."""
    table = _working_table(spark, tables_dir, target, "slice_backfill_resume")
    return etl.backfill_missing_days(spark, feed_actions(spark, tables_dir), message_actions(spark, tables_dir), as_of, table)


def daily_slice_etl_incremental(
    spark: SparkSession,
    tables_dir: str,
    first: date = ETL_AS_OF,
    last: date = date(2025, 5, 5),
    target: str | None = None,
    profiles_path: str | None = None,
) -> DataFrame:
    """Run the daily load for each day from ``first`` to ``last`` and return the
    loaded rows.

    Every load stores the users' profiles as of its day, so the next one reads
    only its own day of the logs; the first reads the history before it."""
    table = _working_table(spark, tables_dir, target, "daily_slice_etl_incremental")
    profiles = profiles_path or f"{run_folder(spark, 'profiles')}/profiles"
    as_of = first
    while as_of <= last:
        daily_slice_etl(spark, tables_dir, as_of, table, profiles_path=profiles)
        as_of += timedelta(days=1)
    return etl.read_slice_table(spark, table).where(F.col("event_date").between(first - timedelta(days=1), last - timedelta(days=1)))


def _days(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def user_activity_history(spark: SparkSession, tables_dir: str, first: date = SPAN[0], last: date = SPAN[1], path: str | None = None) -> DataFrame:
    """Load each day from ``first`` to ``last`` into the stored history of active days
    at ``path``, by default in a fresh run folder; return each user's days.

    A load reads its own day of the log and the stored rows of its week."""
    path = path or run_folder(spark, "user_activity_history")
    for day in _days(first, last):
        history.load_active_day(spark, feed_actions(spark, tables_dir), path, day)
    return history.user_histories(read_parts(spark, path, history.ACTIVITY))


def audience_flow_from_history(spark: SparkSession, path: str, as_of: date = SPAN[1]) -> DataFrame:
    """The weekly audience flow from the stored history of active days alone."""
    return audience.weekly_audience(read_parts(spark, path, history.ACTIVITY).withColumnRenamed("week", "time"), as_of)


def retention_from_history(spark: SparkSession, path: str, as_of: date = SPAN[1]) -> DataFrame:
    """Daily cohort retention from the stored history of active days alone."""
    return retention.cohort_retention(history.active_days(read_parts(spark, path, history.ACTIVITY)), as_of)


def user_profile_history(spark: SparkSession, tables_dir: str, first: date = SPAN[0], last: date = SPAN[1], path: str | None = None) -> DataFrame:
    """Load each day from ``first`` to ``last`` into the stored profile history at
    ``path``, by default in a fresh run folder; return each user's os, gender and age
    with the days on which they held.

    A load writes only users whose profile changed; a day loaded again may come
    before others that are stored."""
    path = path or run_folder(spark, "user_profile_history")
    for day in _days(first, last):
        history.load_profile_day(spark, feed_actions(spark, tables_dir), message_actions(spark, tables_dir), path, day)
    return history.profile_periods(read_parts(spark, path, history.PROFILES))


def slice_table_maintenance(
    spark: SparkSession, tables_dir: str, as_of: date = ETL_AS_OF, target: str | None = None, log_path: str | None = None
) -> DataFrame:
    """Load missing days, days stored twice and the last three days, whose rows
    may have arrived late, into the live slice table; return the whole table."""
    table = _working_table(spark, tables_dir, target, "slice_table_maintenance")
    log_path = log_path or f"{run_folder(spark, 'slice_table_maintenance')}/loads"
    return etl.maintain_slices(spark, feed_actions(spark, tables_dir), message_actions(spark, tables_dir), as_of, table, log_path)


def slice_table_upsert(
    spark: SparkSession, tables_dir: str, start: date = date(2025, 4, 1), end: date = date(2025, 4, 13), target: str | None = None
) -> DataFrame:
    """Recompute [start, end] in the slice table; return the whole table."""
    table = _working_table(spark, tables_dir, target, "slice_table_upsert")
    return etl.upsert_days(spark, feed_actions(spark, tables_dir), message_actions(spark, tables_dir), table, start, end)


def _ingest(spark: SparkSession, rows: DataFrame, checks: list, folder: str) -> DataFrame:
    ingest.write_checked(rows, checks, folder)
    schema = StructType([*rows.schema, StructField("status", StringType()), StructField("event_date", DateType())])
    return spark.read.schema(schema).parquet(folder).where("status = 'valid'").drop("status")


def feed_ingest_validate(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Validate the feed log: valid rows once each, by event date; the rest
    quarantined.  Both go to ``folder``, by default a fresh run folder."""
    return _ingest(spark, feed_actions(spark, tables_dir), ingest.feed_checks(), folder or run_folder(spark, "feed_ingest"))


def message_ingest_validate(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Validate the message log: valid rows once each, by event date; the rest
    quarantined.  Both go to ``folder``, by default a fresh run folder."""
    return _ingest(spark, message_actions(spark, tables_dir), ingest.message_checks(), folder or run_folder(spark, "message_ingest"))
