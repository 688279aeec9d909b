"""How much of the feed's activity comes from which generation of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day, is_like, is_view, monday, ratio


def activity_by_first_week(feed: DataFrame) -> DataFrame:
    """Per week of first feed activity and week with activity of its users.

    Columns: ``first_week`` and ``week`` (Mondays), ``weeks_since``, ``users``,
    ``views``, ``likes``, ``share_views`` and ``share_likes``, the parts of all
    views and likes of the week (NULL in a week without any).  Growth shows in the
    shares of users who joined lately, loyal use in those of early ones.

    The log is reduced to one row per user and week before users are looked at
    as a whole, so a user takes no more rows than there are weeks."""
    weeks = feed.groupBy("user_id", monday(event_day("time")).alias("week")).agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")
    )
    first = F.min("week").over(Window.partitionBy("user_id"))
    cells = weeks.withColumn("first_week", first).groupBy("first_week", "week").agg(
        F.count(F.lit(1)).alias("users"), F.sum("views").alias("views"), F.sum("likes").alias("likes")
    )
    # From here on one row per pair of weeks.
    whole = Window.partitionBy("week")
    return cells.select(
        "first_week",
        "week",
        (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_since"),
        "users",
        "views",
        "likes",
        ratio(F.col("views"), F.sum("views").over(whole)).alias("share_views"),
        ratio(F.col("likes"), F.sum("likes").over(whole)).alias("share_likes"),
    )
