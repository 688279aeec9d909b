"""Why the click-through rate moved against a week earlier.

Each day's change is split into what segments add by taking another share of
the views (mix) and what they add by another CTR of their own (rate)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day, is_like, is_view, ratio


def ctr_change_drivers(feed: DataFrame, segment: Sequence[str] = ("country", "os", "source"), days_back: int = 7) -> DataFrame:
    """Per day and segment: its share of the views on the day and ``days_back`` days
    earlier, and its mix and rate effect on the overall CTR.

    Days without views on either date are left out; NULL is a segment value like
    any other.  A day's effects sum to the change of the overall CTR.  The log is
    grouped once; every daily row then counts for its own day and as the earlier
    date of a later one."""
    counts = feed.groupBy(event_day("time").alias("date"), *segment).agg(
        F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")
    )
    none = F.lit(0).cast("bigint")
    day = lambda after, views, likes, earlier_views, earlier_likes: F.struct(
        F.date_add("date", after).alias("day"), *[c.alias(n) for c, n in ((views, "v"), (likes, "l"), (earlier_views, "pv"), (earlier_likes, "pl"))]
    )
    views, likes = F.col("views"), F.col("likes")
    both = counts.where((views > 0) | (likes > 0)).select(
        *segment, F.inline(F.array(day(0, views, likes, none, none), day(days_back, none, none, views, likes)))
    )
    sums = both.groupBy("day", *segment).agg(*[F.sum(c).alias(c) for c in ("v", "l", "pv", "pl")])
    whole = Window.partitionBy("day")
    rows = sums.select("*", *[F.sum(c).over(whole).alias(f"all_{c}") for c in ("v", "l", "pv", "pl")])
    rows = rows.where((F.col("all_v") > 0) & (F.col("all_pv") > 0))
    share, earlier_share = ratio("v", "all_v"), ratio("pv", "all_pv")
    ctr, earlier_ctr = ratio("l", "v"), ratio("pl", "pv")
    usual = F.coalesce((ctr + earlier_ctr) / 2, ctr, earlier_ctr, F.lit(0.0))
    overall = (ratio("all_l", "all_v") + ratio("all_pl", "all_pv")) / 2
    # Likes of a date without views of the segment have no CTR; they add to the overall one as they are.
    unseen = F.when(F.col("v") == 0, ratio("l", "all_v")).otherwise(0.0) - F.when(F.col("pv") == 0, ratio("pl", "all_pv")).otherwise(0.0)
    return rows.select(
        "day",
        *segment,
        share.alias("view_share"),
        earlier_share.alias("previous_view_share"),
        ((share - earlier_share) * (usual - overall)).alias("mix_effect"),
        F.coalesce((share + earlier_share) / 2 * (ctr - earlier_ctr), unseen).alias("rate_effect"),
    )
