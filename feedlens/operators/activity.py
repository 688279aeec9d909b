"""User-level activity across the two services: profiles, user-days, overlap
between feed and messenger, and the degrees of the message graph."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day, ratio
from feedlens.operators.metrics import in_days
from feedlens.schemas import ATTRIBUTES


def latest_value(value: str, ts: str = "time") -> Column:
    """Aggregate: ``value`` on the latest row where it is not NULL, the largest
    value on time ties.  A struct max orders by time, then by value."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(ts).alias("t"), F.col(value).alias("v"))))


def acting_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed rows and sent messages stacked as ``(user_id, time, attributes...)``."""
    cols = ["user_id", "time", *ATTRIBUTES]
    return feed.select(*cols).unionByName(messages.select(*cols))


def user_latest_profiles(
    feed: DataFrame, messages: DataFrame, attributes: Sequence[str] = tuple(ATTRIBUTES)
) -> DataFrame:
    """One row per acting user: each attribute's latest non-NULL value over both
    logs, and last_seen.  Receivers who never act get no row."""
    aggs = [latest_value(a).alias(a) for a in attributes]
    # The log is reduced by hashing; only a user's few attribute sets are sorted.
    seen = acting_rows(feed, messages).groupBy("user_id", *attributes).agg(F.max("time").alias("time"))
    prof = seen.groupBy("user_id").agg(*aggs, F.max("time").alias("last_seen"))
    return prof.select("user_id", *[F.col(f"{a}.v").alias(a) for a in attributes], "last_seen")


def user_day_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per user, day and the seven stored attributes: feed actions and messages
    sent, 0 for a service without rows in the group (NULL is a value)."""
    keys = ["user_id", "day", *ATTRIBUTES]
    f = feed.select("user_id", event_day("time").alias("day"), *ATTRIBUTES, F.lit(1).alias("is_feed"))
    m = messages.select("user_id", event_day("time").alias("day"), *ATTRIBUTES, F.lit(0).alias("is_feed"))
    return f.unionByName(m).groupBy(*keys).agg(
        F.count_if(F.col("is_feed") == 1).alias("feed_actions"),
        F.count_if(F.col("is_feed") == 0).alias("messages"),
    )


def service_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per user and day: feed rows and messages sent (either may be 0)."""
    f = feed.select("user_id", event_day("time").alias("day"), F.lit(1).alias("is_feed"))
    m = messages.select("user_id", event_day("time").alias("day"), F.lit(0).alias("is_feed"))
    return f.unionByName(m).groupBy("user_id", "day").agg(
        F.count_if(F.col("is_feed") == 1).alias("feed_actions"),
        F.count_if(F.col("is_feed") == 0).alias("messages"),
    )


def single_service_users(
    feed: DataFrame,
    messages: DataFrame,
    start: date | str,
    end: date | str,
    day: date | str,
) -> DataFrame:
    """Feed-only and messenger-only user counts in three scopes.

    any_day: users with at least one single-service day; lifetime: users of
    one service only over [start, end]; day: the same on ``day`` alone."""
    ud = service_user_days(in_days(feed, start, end), in_days(messages, start, end))
    f, m = F.col("feed_actions") > 0, F.col("messages") > 0
    on_day = F.col("day") == F.lit(str(day)).cast("date")
    per_user = ud.groupBy("user_id").agg(
        F.bool_or(f & ~m).alias("any_f"),
        F.bool_or(m & ~f).alias("any_m"),
        F.bool_or(f).alias("life_f"),
        F.bool_or(m).alias("life_m"),
        F.bool_or(on_day & f & ~m).alias("day_f"),
        F.bool_or(on_day & m & ~f).alias("day_m"),
    )
    totals = per_user.agg(
        F.count_if("any_f").alias("any_f"),
        F.count_if("any_m").alias("any_m"),
        F.count_if(F.col("life_f") & ~F.col("life_m")).alias("life_f"),
        F.count_if(F.col("life_m") & ~F.col("life_f")).alias("life_m"),
        F.count_if("day_f").alias("day_f"),
        F.count_if("day_m").alias("day_m"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("any_day").alias("scope"), F.col("any_f").alias("feed_only"), F.col("any_m").alias("messenger_only")),
                F.struct(F.lit("lifetime").alias("scope"), F.col("life_f").alias("feed_only"), F.col("life_m").alias("messenger_only")),
                F.struct(F.lit("day").alias("scope"), F.col("day_f").alias("feed_only"), F.col("day_m").alias("messenger_only")),
            )
        )
    )


def cross_service_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day: users of both services, their feed actions and messages, the
    day's users of either service and the share of both."""
    ud = service_user_days(feed, messages)
    both = (F.col("feed_actions") > 0) & (F.col("messages") > 0)
    return (
        ud.groupBy("day")
        .agg(
            F.count_if(both).alias("users"),
            F.coalesce(F.sum(F.when(both, F.col("feed_actions"))), F.lit(0)).cast("bigint").alias("feed_actions"),
            F.coalesce(F.sum(F.when(both, F.col("messages"))), F.lit(0)).cast("bigint").alias("messages"),
            F.count(F.lit(1)).alias("total_users"),
        )
        .withColumn("share", ratio("users", "total_users"))
    )


def message_edges(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sender-receiver pairs (and ``by``) with their message count; NULL receivers dropped.

    Aggregating to edges before grouping by either end spreads a popular
    receiver's rows over its many senders."""
    return (
        messages.where(F.col("receiver_id").isNotNull())
        .groupBy(*by, "user_id", "receiver_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def edge_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per user (and ``by``): out- and in-degree and messages sent and received.

    Each edge is emitted once for each end by a generator and the ends are
    grouped once, so the edges are computed in a single pass, users who only
    receive are kept and no join is needed."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    ends = F.array(
        F.struct(F.col("user_id").alias("u"), one.alias("o"), zero.alias("i"), F.col("n").alias("s"), zero.alias("r")),
        F.struct(F.col("receiver_id").alias("u"), zero.alias("o"), one.alias("i"), zero.alias("s"), F.col("n").alias("r")),
    )
    return (
        edges.select(*by, F.inline(ends))
        .groupBy(*by, F.col("u").alias("user_id"))
        .agg(
            F.sum("o").alias("out_degree"),
            F.sum("i").alias("in_degree"),
            F.sum("s").alias("messages_sent"),
            F.sum("r").alias("messages_received"),
        )
    )


def message_graph_degrees(messages: DataFrame) -> DataFrame:
    """Per user over the whole log: distinct people written to and heard from,
    and messages sent and received."""
    return edge_degrees(message_edges(messages))
