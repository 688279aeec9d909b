"""Report tables: KPI changes against an earlier day, period overlays, and
the daily feed and whole-app reports with their text."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day, is_like, is_view, pct_change, ratio
from feedlens.operators.metrics import feed_daily, in_days, messenger_daily


def _d(x: date | str) -> date:
    return x if isinstance(x, date) else date.fromisoformat(str(x))


def daily_kpis_long(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day and KPI, the KPI's value; a day without rows in a log, or a NULL
    ctr, has no row."""
    fd = feed_daily(feed).select(
        "day",
        F.col("dau").cast("double").alias("feed_dau"),
        F.col("views").cast("double").alias("views"),
        F.col("likes").cast("double").alias("likes"),
        "ctr",
    )
    md = messenger_daily(messages).select(
        "day",
        F.col("dau").cast("double").alias("messenger_dau"),
        F.col("messages_sent").cast("double").alias("messages"),
        "messages_per_user",
    )
    f_long = fd.unpivot("day", ["feed_dau", "views", "likes", "ctr"], "metric", "value")
    m_long = md.unpivot("day", ["messenger_dau", "messages", "messages_per_user"], "metric", "value")
    return f_long.unionByName(m_long).where(F.col("value").isNotNull())


def period_change(daily_long: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per day and metric with a value on the day and ``lag_days`` earlier:
    current, previous and change_pct = (current - previous) / previous * 100.

    The earlier value is found by a range frame on the day number, which
    stays right across missing days."""
    w = Window.partitionBy("metric").orderBy(F.col("dnum")).rangeBetween(-lag_days, -lag_days)
    with_prev = daily_long.withColumn("dnum", F.unix_date("day")).withColumn("previous", F.first("value").over(w))
    return with_prev.where(F.col("previous").isNotNull()).select(
        "day",
        "metric",
        F.col("value").alias("current"),
        "previous",
        pct_change("value", "previous").alias("change_pct"),
    )


def period_overlay(feed: DataFrame, as_of: date | str, days: int = 8, shift: int = 7) -> DataFrame:
    """Daily feed KPIs of the ``days`` days before ``as_of`` ('current') and of
    the same days ``shift`` days earlier ('previous'), aligned by day offset."""
    cur_start = _d(as_of) - timedelta(days=days)
    cur_end = _d(as_of) - timedelta(days=1)
    prev_start, prev_end = cur_start - timedelta(days=shift), cur_end - timedelta(days=shift)
    lo, hi = min(cur_start, prev_start), max(cur_end, prev_end)
    daily = feed_daily(feed, lo, hi)

    def member(name: str, s: date, e: date) -> Column:
        return F.when(
            F.col("day").between(F.lit(s), F.lit(e)),
            F.struct(F.lit(name).alias("period"), F.datediff(F.col("day"), F.lit(s)).cast("int").alias("day_offset")),
        )

    periods = F.filter(
        F.array(member("current", cur_start, cur_end), member("previous", prev_start, prev_end)),
        lambda x: x.isNotNull(),
    )
    return daily.select(F.inline(periods), "day", "dau", "views", "likes", "ctr")


def feed_window(feed: DataFrame, as_of: date | str, days: int = 8) -> DataFrame:
    """Daily feed KPIs of the ``days`` days before ``as_of``."""
    end = _d(as_of) - timedelta(days=1)
    return feed_daily(feed, end - timedelta(days=days - 1), end).select("day", "dau", "views", "likes", "ctr")


def _two_decimals(x: Column) -> Column:
    """Fixed two decimals, halves away from zero, 'n/a' for NULL."""
    return F.coalesce(F.round(x, 2).cast("decimal(38,2)").cast("string"), F.lit("n/a"))


def day_totals(daily: DataFrame, day: date | str) -> DataFrame:
    """One row for ``day`` of the daily feed KPIs, even if they lack it: dau, views,
    likes (0 when absent) and ctr."""
    return daily.where(F.col("day") == F.lit(_d(day))).agg(
        F.coalesce(F.sum("dau"), F.lit(0)).cast("bigint").alias("dau"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.sum("likes"), F.lit(0)).cast("bigint").alias("likes"),
    ).select(F.lit(_d(day)).alias("report_date"), "dau", "views", "likes", ratio("likes", "views").alias("ctr"))


def feed_report_text(totals: DataFrame) -> DataFrame:
    """The five-line feed report of a ``day_totals`` row."""
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Feed report for "), F.date_format("report_date", "yyyy-MM-dd")),
        F.concat(F.lit("DAU: "), F.col("dau").cast("string")),
        F.concat(F.lit("Views: "), F.col("views").cast("string")),
        F.concat(F.lit("Likes: "), F.col("likes").cast("string")),
        F.concat(F.lit("CTR: "), _two_decimals(F.col("ctr"))),
    )
    return totals.select("report_date", text.alias("text"))


def app_report(feed: DataFrame, messages: DataFrame, as_of: date | str, lag_days: int = 7) -> DataFrame:
    """One row for yesterday Y = as_of - 1 against P = Y - ``lag_days``: feed and
    messenger KPIs with their percent change, and users of one service only.

    Both logs are filtered to the two days, tagged, grouped per user and day,
    then reduced to one row by conditional sums; no join is needed."""
    y = _d(as_of) - timedelta(days=1)
    p = y - timedelta(days=lag_days)
    both_days = [F.lit(y), F.lit(p)]

    def two_days(df: DataFrame) -> DataFrame:
        return in_days(df, p, y).where(event_day("time").isin(*both_days))

    f = two_days(feed).select(
        "user_id", event_day("time").alias("day"), F.lit(1).alias("fr"),
        is_view().cast("int").alias("v"), is_like().cast("int").alias("l"),
    )
    m = two_days(messages).select(
        "user_id", event_day("time").alias("day"), F.lit(0).alias("fr"), F.lit(0).alias("v"), F.lit(0).alias("l")
    )
    ud = f.unionByName(m).groupBy("user_id", "day").agg(
        F.sum("fr").alias("feed_rows"),
        F.count_if(F.col("fr") == 0).alias("msgs"),
        F.sum("v").alias("views"),
        F.sum("l").alias("likes"),
    )

    def on(day: date, c: Column) -> Column:
        return F.when(F.col("day") == F.lit(day), c)

    fr, ms = F.col("feed_rows") > 0, F.col("msgs") > 0
    aggs = []
    for tag, day in (("y", y), ("p", p)):
        aggs += [
            F.count_if((F.col("day") == F.lit(day)) & fr).alias(f"feed_dau_{tag}"),
            F.sum(on(day, F.col("views"))).alias(f"views_{tag}"),
            F.sum(on(day, F.col("likes"))).alias(f"likes_{tag}"),
            F.count_if((F.col("day") == F.lit(day)) & ms).alias(f"messenger_dau_{tag}"),
            F.coalesce(F.sum(on(day, F.col("msgs"))), F.lit(0)).alias(f"messages_{tag}"),
        ]
    aggs += [
        F.count_if((F.col("day") == F.lit(y)) & fr & ~ms).alias("feed_only_users"),
        F.count_if((F.col("day") == F.lit(y)) & ms & ~fr).alias("messenger_only_users"),
    ]
    t = ud.agg(*aggs)
    for tag in ("y", "p"):
        t = t.withColumn(f"ctr_{tag}", ratio(f"likes_{tag}", f"views_{tag}")).withColumn(
            f"mpu_{tag}", ratio(f"messages_{tag}", f"messenger_dau_{tag}")
        )
    return t.select(
        F.lit(y).alias("report_date"),
        F.col("feed_only_users").cast("bigint").alias("feed_only_users"),
        F.col("messenger_only_users").cast("bigint").alias("messenger_only_users"),
        F.col("feed_dau_y").cast("bigint").alias("feed_dau"),
        pct_change("feed_dau_y", "feed_dau_p").alias("feed_dau_change_pct"),
        F.col("ctr_y").alias("ctr"),
        pct_change("ctr_y", "ctr_p").alias("ctr_change_pct"),
        F.col("messenger_dau_y").cast("bigint").alias("messenger_dau"),
        pct_change("messenger_dau_y", "messenger_dau_p").alias("messenger_dau_change_pct"),
        F.col("messages_y").cast("bigint").alias("messages"),
        pct_change("messages_y", "messages_p").alias("messages_change_pct"),
        F.col("mpu_y").alias("messages_per_user"),
        pct_change("mpu_y", "mpu_p").alias("messages_per_user_change_pct"),
    )


def app_report_text(report: DataFrame) -> DataFrame:
    """The whole-app report as text, one row per report row."""

    def num(c: str) -> Column:
        return _two_decimals(F.col(c))

    text = F.concat_ws(
        "\n",
        F.concat(F.lit("App report for "), F.date_format("report_date", "yyyy-MM-dd")),
        F.concat(F.lit("Feed-only users: "), F.col("feed_only_users").cast("string")),
        F.concat(F.lit("Messenger-only users: "), F.col("messenger_only_users").cast("string")),
        F.concat(F.lit("Feed DAU: "), F.col("feed_dau").cast("string"), F.lit(" ("), num("feed_dau_change_pct"), F.lit("%)")),
        F.concat(F.lit("CTR: "), num("ctr"), F.lit(" ("), num("ctr_change_pct"), F.lit("%)")),
        F.concat(F.lit("Messenger DAU: "), F.col("messenger_dau").cast("string"), F.lit(" ("), num("messenger_dau_change_pct"), F.lit("%)")),
        F.concat(F.lit("Messages: "), F.col("messages").cast("string"), F.lit(" ("), num("messages_change_pct"), F.lit("%)")),
        F.concat(F.lit("Messages per user: "), num("messages_per_user"), F.lit(" ("), num("messages_per_user_change_pct"), F.lit("%)")),
    )
    return report.select("report_date", text.alias("text"))

