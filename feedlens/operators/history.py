"""Stored histories of users, updated by daily loads.

The activity history has a row per user, week and traffic source with one bit
for each day of the week on which the user acted.  The profile history has a
row for each day on which a user's profile changed.  A load reads its own day
of the logs and the stored history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day
from feedlens.functions.joins import join_on_keys
from feedlens.operators.etl import PROFILE_DIMENSIONS, profile_structs
from feedlens.operators.metrics import in_days
from feedlens.sources.versions import parts, read_parts, write_part

ACTIVITY = "user_id long, source string, week date, days int"
PROFILES = "user_id long, day date, os string, gender int, age int"


def load_active_day(spark: SparkSession, feed: DataFrame, path: str, day: date) -> None:
    """Put the users active on ``day`` into the activity history at ``path``.

    Only the day's week is read and written.  Loading a day again replaces what
    it had, so users whose rows have gone from the log lose the day."""
    week = day - timedelta(days=day.weekday())
    bit = 1 << day.weekday()
    others = read_parts(spark, path, ACTIVITY, [str(week)]).withColumn("days", F.col("days").bitwiseAND(F.lit(127 - bit)))
    today = in_days(feed, day, day).select("user_id", "source", F.lit(week).alias("week"), F.lit(bit).alias("days"))
    merged = others.unionByName(today).groupBy("user_id", "source", "week").agg(F.bit_or("days").alias("days"))
    write_part(merged.where("days != 0"), path, str(week))


def active_days(history: DataFrame) -> DataFrame:
    """One row per user, active day and source: ``user_id``, ``time`` (the day) and
    ``source``.  It stands in for the feed log wherever only users and days count."""
    day = F.explode(F.filter(F.sequence(F.lit(0), F.lit(6)), lambda d: F.getbit("days", d) == 1))
    return history.select("user_id", "week", "source", day.alias("d")).select(
        "user_id", F.date_add("week", F.col("d")).cast("timestamp_ntz").alias("time"), "source"
    )


def user_histories(history: DataFrame) -> DataFrame:
    """One row per user: ``source`` (the largest), ``first_day``, ``last_day``,
    ``active_days`` and the ``days`` themselves in order."""
    days = F.array_sort(F.array_distinct(F.collect_list(F.to_date("time"))))
    users = active_days(history).groupBy("user_id").agg(F.max("source").alias("source"), days.alias("days"))
    return users.select(
        "user_id", "source", F.element_at("days", 1).alias("first_day"), F.element_at("days", -1).alias("last_day"),
        F.size("days").alias("active_days"), "days",
    )


def _observed(feed: DataFrame, messages: DataFrame, first: date, last: date, dimensions: Sequence[str]) -> DataFrame:
    """Each user's latest values on each day from ``first`` to ``last`` on which they acted."""
    cols = ["user_id", "time", *dimensions]
    rows = in_days(feed, first, last).select(*cols).unionByName(in_days(messages, first, last).select(*cols))
    latest = profile_structs(rows.withColumn("day", event_day("time")), ["user_id", "day"], dimensions)
    return latest.select("user_id", "day", *[F.col(d)["v"].alias(d) for d in dimensions])


def _through(history: DataFrame, day: date, dimensions: Sequence[str]) -> DataFrame:
    """Each user's profile at the end of ``day``, with the day from which it held."""
    last = F.max(F.struct("day", *dimensions)).alias("last")
    return history.where(F.col("day") <= F.lit(day)).groupBy("user_id").agg(last).select("user_id", "last.*")


def _changes(before: DataFrame, observed: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """The observed days on which a user's profile differs from the one before, or
    is their first; a value that isn't known that day stays as it was."""
    profile = F.struct(*dimensions)
    rows = observed.join(before.select("user_id", profile.alias("before")), "user_id", "left")
    by_day = Window.partitionBy("user_id").orderBy("day")
    known = [F.coalesce(F.last(d, ignorenulls=True).over(by_day), F.col("before")[d]).alias(d) for d in dimensions]
    filled = rows.select("user_id", "day", "before", *known)
    previous = filled.withColumn("previous", F.coalesce(F.lag(profile).over(by_day), "before"))
    changed: Column = F.col("previous").isNull() | ~F.col("previous").eqNullSafe(profile)
    return previous.where(changed).select("user_id", "day", *dimensions)


def load_profile_day(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, path: str, day: date, dimensions: Sequence[str] = PROFILE_DIMENSIONS
) -> None:
    """Put the profiles that changed on ``day`` into the profile history at ``path``.

    If later days have been loaded already, they are mended for the users whose
    profile at the end of ``day`` is no longer what it was."""
    loaded = parts(spark, path)
    earlier, later = [p for p in loaded if p < str(day)], [p for p in loaded if p > str(day)]
    before = _through(read_parts(spark, path, PROFILES, earlier), day - timedelta(days=1), dimensions)
    was = _through(read_parts(spark, path, PROFILES, [*earlier, str(day)]), day, dimensions) if later else None
    write_part(_changes(before, _observed(feed, messages, day, day, dimensions), dimensions), path, str(day))
    if not later:
        return
    now = _through(read_parts(spark, path, PROFILES, [*earlier, str(day)]), day, dimensions)
    same = join_on_keys(now.drop("day"), was.drop("day"), ["user_id", *dimensions], "left_semi")
    moved = now.select("user_id").union(was.select("user_id")).distinct().join(same, "user_id", "left_anti").select("user_id")
    moved = moved.checkpoint()
    since = _observed(feed, messages, day + timedelta(days=1), date.fromisoformat(later[-1]), dimensions)
    only = lambda rows: rows.join(moved, "user_id", "left_semi")
    mended = _changes(only(now), only(since), dimensions).checkpoint()
    for part in later:
        kept = read_parts(spark, path, PROFILES, [part]).join(moved, "user_id", "left_anti")
        write_part(kept.unionByName(mended.where(F.col("day") == F.lit(part).cast("date"))), path, part)


def profile_periods(history: DataFrame, dimensions: Sequence[str] = PROFILE_DIMENSIONS) -> DataFrame:
    """One row per user and period with the same profile: ``valid_from``, ``valid_to``
    (NULL for the present profile) and the profile."""
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    return history.select("user_id", F.col("day").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"), *dimensions)
