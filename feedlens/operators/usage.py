"""How people use the app over time: sessions, messenger adoption, and
quarter-hours that fall outside their usual range."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day, is_like, is_view, monday, seconds_of_day, window_start
from feedlens.functions.spread import spread
from feedlens.operators.metrics import in_days

QUARTER = 15 * 60
ALERT_METRICS = ("feed_users", "views", "likes", "senders", "messages")


def app_sessions(feed: DataFrame, messages: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Per user and session: its first and last time and its rows in each log.

    A session ends where the user pauses for more than ``pause_minutes``;
    receiving a message is not activity.  Rows of the same moment share a
    session, in whichever order they come.  Users are dealt to more tasks the
    longer the logs are, so a task's memory doesn't grow with them."""
    rows = feed.select("user_id", "time", F.lit(1).alias("f")).unionByName(messages.select("user_id", "time", F.lit(0).alias("f")))
    order = Window.partitionBy("user_id").orderBy("time")
    pause = F.lit(timedelta(minutes=pause_minutes))
    starts = F.coalesce(F.col("time") - F.lag("time").over(order) > pause, F.lit(True)).cast("int")
    marked = spread(rows, "user_id").withColumn("s", starts).withColumn("session", F.sum("s").over(order))
    return marked.groupBy("user_id", "session").agg(
        F.min("time").alias("session_start"),
        F.max("time").alias("session_end"),
        F.sum("f").alias("feed_actions"),
        F.count_if(F.col("f") == 0).alias("messages"),
    ).drop("session")


def messenger_adoption(feed: DataFrame, messages: DataFrame, last_week: date) -> DataFrame:
    """Per week of first feed activity and each week from then to ``last_week``:
    the users of the cohort and how many of them have sent a message by then."""
    firsts = feed.select("user_id", F.col("time").alias("f"), F.lit(None).cast("timestamp_ntz").alias("m")).unionByName(
        messages.select("user_id", F.lit(None).cast("timestamp_ntz").alias("f"), F.col("time").alias("m"))
    ).groupBy("user_id").agg(monday(event_day(F.min("f"))).alias("cohort_week"), monday(event_day(F.min("m"))).alias("adopted"))
    late = F.floor(F.datediff("adopted", "cohort_week") / 7).cast("int")
    offset = F.when(late < 0, 0).otherwise(late)  # NULL for those who never sent one
    counts = firsts.where(F.col("cohort_week").isNotNull()).groupBy("cohort_week", offset.alias("o")).agg(F.count(F.lit(1)).alias("n"))
    # At most one row per pair of weeks from here on.
    cohorts = counts.groupBy("cohort_week").agg(F.sum("n").alias("cohort_size"), F.collect_list(F.struct("o", "n")).alias("by"))
    weeks = F.sequence(F.lit(0), F.floor(F.datediff(F.lit(last_week), "cohort_week") / 7).cast("int"))
    out = cohorts.where(F.col("cohort_week") <= F.lit(last_week)).select("*", F.explode(weeks).alias("week_offset"))
    adopters = F.aggregate("by", F.lit(0).cast("bigint"), lambda a, x: a + F.when(x["o"] <= F.col("week_offset"), x["n"]).otherwise(0))
    return out.select("cohort_week", "week_offset", "cohort_size", adopters.alias("adopters")).withColumn(
        "share", F.col("adopters") / F.col("cohort_size")
    )


def intraday_alerts(feed: DataFrame, messages: DataFrame, start: date, end: date, width: float = 3.0) -> DataFrame:
    """Quarter-hours of [start, end] whose metrics lie more than ``width``
    interquartile ranges outside the quartiles of the same quarter-hour on the
    seven days before; quarter-hours without rows count as 0."""
    first, zero = start - timedelta(days=7), F.lit(0).cast("bigint")
    w = window_start("time", QUARTER).alias("window_start")
    f = in_days(feed, first, end).groupBy(w, "user_id").agg(F.count_if(is_view()).alias("v"), F.count_if(is_like()).alias("l"))
    f = f.groupBy("window_start").agg(F.count(F.lit(1)).alias("feed_users"), F.sum("v").alias("views"), F.sum("l").alias("likes"))
    m = in_days(messages, first, end).groupBy(w, "user_id").agg(F.count(F.lit(1)).alias("n"))
    m = m.groupBy("window_start").agg(F.count(F.lit(1)).alias("senders"), F.sum("n").alias("messages"))
    # Every quarter-hour of the span; the rest works on these few rows.
    slots = feed.sparkSession.range(((end - first).days + 1) * 96).select(
        F.timestamp_add("MINUTE", (F.col("id") * 15).cast("int"), F.lit(first).cast("timestamp_ntz")).alias("window_start")
    )
    wide = slots.join(f, "window_start", "left").join(m, "window_start", "left")
    long = wide.select("window_start", *[F.coalesce(F.col(c), zero).alias(c) for c in ALERT_METRICS]).unpivot(
        ["window_start"], list(ALERT_METRICS), "metric", "value"
    )
    before = Window.partitionBy("metric", seconds_of_day("window_start")).orderBy("window_start").rowsBetween(-7, -1)
    seven = long.withColumn("b", F.array_sort(F.collect_list("value").over(before))).where(F.col("window_start") >= F.lit(start).cast("timestamp_ntz"))
    q1, q3 = (F.get("b", F.lit(1)) + F.get("b", F.lit(2))) / 2, (F.get("b", F.lit(4)) + F.get("b", F.lit(5))) / 2
    out = seven.select("window_start", "metric", "value", (q1 - width * (q3 - q1)).alias("lower"), (q3 + width * (q3 - q1)).alias("upper"))
    return out.where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
