"""Daily product metrics of the feed and the messenger.

Distinct users are counted in two steps, first per user and day, then per day.
Both steps aggregate partially before their shuffle, so a heavy user or a
viral post is combined map-side instead of landing whole in one task, and no
``count(DISTINCT)`` expansion multiplies the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day, is_like, is_view, ratio, window_start

FEED_SERIES = ["events_per_user", "views", "likes", "ctr", "dau"]


def in_days(df: DataFrame, start: date | str | None, end: date | str | None, ts: str = "time") -> DataFrame:
    """Keep rows whose date of ``ts`` lies in [start, end]; open ends allowed.

    Written on the timestamp itself, so the bound reaches the Parquet scan."""
    if start is not None:
        df = df.where(F.col(ts) >= F.to_timestamp_ntz(F.lit(str(start))))
    if end is not None:
        df = df.where(F.col(ts) < F.to_timestamp_ntz(F.date_add(F.lit(str(end)).cast("date"), 1).cast("string")))
    return df


def feed_user_days(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per day, user and ``by`` values: feed rows, views, likes and events
    (rows with a post)."""
    return feed.groupBy(event_day("time").alias("day"), "user_id", *by).agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_like()).alias("likes"),
        F.count("post_id").alias("events"),
    )


def feed_daily(
    feed: DataFrame,
    start: date | str | None = None,
    end: date | str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per day (and ``by``): dau, views, likes and ctr = likes / views.

    dau counts users with any feed row; views and likes count exact spellings."""
    ud = feed_user_days(in_days(feed, start, end), by)
    return (
        ud.groupBy("day", *by)
        .agg(
            F.count(F.lit(1)).alias("dau"),
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def messenger_daily(
    messages: DataFrame,
    start: date | str | None = None,
    end: date | str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per day (and ``by``): distinct senders as dau, messages sent, and
    messages per sender.  Receiving a message is not activity."""
    ud = in_days(messages, start, end).groupBy(
        event_day("time").alias("day"), "user_id", *by
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        ud.groupBy("day", *by)
        .agg(F.count(F.lit(1)).alias("dau"), F.sum("n").alias("messages_sent"))
        .withColumn("messages_per_user", ratio("messages_sent", "dau"))
    )


def events_per_user(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per day: active users, feed events (rows with a post) and their mean per user."""
    ud = feed_user_days(feed, by)
    return (
        ud.groupBy("day", *by)
        .agg(F.count(F.lit(1)).alias("active_users"), F.sum("events").alias("events"))
        .withColumn("events_per_user", ratio("events", "active_users"))
    )


def metric_series(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The five daily feed series in long form ``(by..., metric, day, value)``,
    all from one user-day aggregate and one daily aggregate."""
    daily = (
        feed_user_days(feed, by)
        .groupBy("day", *by)
        .agg(
            F.count(F.lit(1)).alias("dau"),
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
            F.sum("events").alias("events"),
        )
        .select(
            *by,
            "day",
            ratio("events", "dau").alias("events_per_user"),
            F.col("views").cast("double").alias("views"),
            F.col("likes").cast("double").alias("likes"),
            ratio("likes", "views").alias("ctr"),
            F.col("dau").cast("double").alias("dau"),
        )
    )
    long = daily.unpivot([*by, "day"], FEED_SERIES, "metric", "value")
    return long.select(*by, "metric", "day", "value")


def daily_segment_kpis(
    feed: DataFrame, messages: DataFrame, segment: Sequence[str] = ("country", "os", "source")
) -> DataFrame:
    """Per day and segment: feed dau, views, likes, ctr, senders and messages.

    Both logs are tagged and stacked, then grouped once per user and once per
    segment; grouping keeps NULL as a segment value of its own."""
    seg = list(segment)
    f = feed.select(
        event_day("time").alias("day"),
        *seg,
        "user_id",
        F.lit(1).alias("is_feed"),
        is_view().cast("int").alias("is_view"),
        is_like().cast("int").alias("is_like"),
    )
    m = messages.select(
        event_day("time").alias("day"),
        *seg,
        "user_id",
        F.lit(0).alias("is_feed"),
        F.lit(0).alias("is_view"),
        F.lit(0).alias("is_like"),
    )
    per_user = (
        f.unionByName(m)
        .groupBy("day", *seg, "user_id")
        .agg(
            F.sum("is_feed").alias("feed_rows"),
            F.count_if(F.col("is_feed") == 0).alias("messages"),
            F.sum("is_view").alias("views"),
            F.sum("is_like").alias("likes"),
        )
    )
    return (
        per_user.groupBy("day", *seg)
        .agg(
            F.count_if(F.col("feed_rows") > 0).alias("feed_dau"),
            F.sum("views").cast("bigint").alias("views"),
            F.sum("likes").cast("bigint").alias("likes"),
            F.count_if(F.col("messages") > 0).alias("senders"),
            F.sum("messages").cast("bigint").alias("messages"),
        )
        .withColumn("ctr", ratio("likes", "views"))
        .select("day", *seg, "feed_dau", "views", "likes", "ctr", "senders", "messages")
    )


def post_engagement(feed: DataFrame) -> DataFrame:
    """Per post: views, likes, ctr, reach (distinct viewers), likers and first_seen.

    Grouping by post and user first splits a viral post over many tasks; the
    per-post step then combines partial sums."""
    per_user = feed.groupBy("post_id", "user_id").agg(
        F.count_if(is_view()).alias("views"),
        F.count_if(is_like()).alias("likes"),
        F.min("time").alias("first_seen"),
    )
    return (
        per_user.groupBy("post_id")
        .agg(
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
            F.count_if(F.col("views") > 0).alias("reach"),
            F.count_if(F.col("likes") > 0).alias("likers"),
            F.min("first_seen").alias("first_seen"),
        )
        .withColumn("ctr", ratio("likes", "views"))
        .select("post_id", "views", "likes", "ctr", "reach", "likers", "first_seen")
    )


def top_posts(engagement: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most liked posts, ties by post id, ranked 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top k and only those reach the final merge."""
    top = engagement.orderBy(F.col("likes").desc(), F.col("post_id").asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("likes").desc(), F.col("post_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "post_id",
        "likes",
        "views",
        "ctr",
        "reach",
    )


def intraday_windows(feed: DataFrame, width_minutes: int = 15) -> DataFrame:
    """Per tumbling window aligned to midnight: dau, views, likes and ctr."""
    per_user = feed.groupBy(
        window_start("time", width_minutes * 60).alias("window_start"),
        "user_id",
    ).agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    return (
        per_user.groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("dau"),
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
        )
        .select(
            "window_start",
            F.timestamp_add("MINUTE", F.lit(width_minutes), F.col("window_start")).alias("window_end"),
            "dau",
            "views",
            "likes",
            ratio("likes", "views").alias("ctr"),
        )
    )
