"""Audience size, weekly audience flow and lifecycle, and the breakdown of
users by profile attribute."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day, monday, ratio
from feedlens.operators.metrics import in_days
from feedlens.plans.workspace import materialize
from feedlens.schemas import ATTRIBUTES

GRAINS = ("day", "week", "month")


def user_weeks(events: DataFrame, user: str = "user_id", ts: str = "time") -> DataFrame:
    """Distinct (user_id, week) pairs, the week labelled by its Monday."""
    return events.select(F.col(user).alias("user_id"), monday(event_day(ts)).alias("week")).distinct()


def _week_statuses(events: DataFrame, as_of: date | str, lifecycle: bool) -> DataFrame:
    """One row per user and status week: 'retained'/'new' (or 'new'/'retained'/
    'resurrected' for the lifecycle) on active weeks, and 'gone' in the week
    after an active week without activity, up to the week holding as_of."""
    uw = user_weeks(events)
    w = Window.partitionBy("user_id").orderBy("week")
    prev, nxt = F.lag("week").over(w), F.lead("week").over(w)
    last_week = monday(F.lit(str(as_of)).cast("date"))
    flagged = uw.select("user_id", "week", prev.alias("prev"), nxt.alias("next"))
    was_active = F.col("prev") == F.date_sub("week", 7)
    if lifecycle:
        status = (
            F.when(F.col("prev").isNull(), F.lit("new"))
            .when(was_active, F.lit("retained"))
            .otherwise(F.lit("resurrected"))
        )
    else:
        status = F.when(was_active, F.lit("retained")).otherwise(F.lit("new"))
    gone_week = F.date_add("week", 7)
    gone = F.when(
        (F.col("next").isNull() | (F.col("next") != gone_week)) & (gone_week <= last_week),
        F.struct(gone_week.alias("week"), F.lit("gone").alias("status")),
    )
    entries = F.filter(
        F.array(F.struct(F.col("week").alias("week"), status.alias("status")), gone),
        lambda x: x.isNotNull(),
    )
    return flagged.select("user_id", F.inline(entries))


def weekly_audience(events: DataFrame, as_of: date | str) -> DataFrame:
    """Per Monday week and status: distinct users, 'gone' counted negative.

    'retained' were also active the week before, 'new' were not (returning
    users count as new); 'gone' users were active the week before only."""
    st = _week_statuses(events, as_of, lifecycle=False)
    counts = st.groupBy("week", "status").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "week",
        F.date_sub("week", 7).alias("previous_week"),
        "status",
        F.when(F.col("status") == "gone", -F.col("n")).otherwise(F.col("n")).alias("num_users"),
    )


def week_sketches(events: DataFrame, log_size: int = 16) -> DataFrame:
    """Per Monday week a theta sketch of its users: ``(week, users)``.

    A sketch keeps a uniform sample of at least 2 ** ``log_size`` users, or all
    users if they are fewer.  Only sketches are shuffled; weeks merge the
    sketches of their days."""
    days = events.groupBy(event_day("time").alias("day")).agg(F.theta_sketch_agg("user_id", log_size).alias("users"))
    return days.groupBy(monday("day").alias("week")).agg(F.theta_union_agg("users", log_size).alias("users"))


def _estimated_statuses(sketches: DataFrame, as_of: date | str) -> DataFrame:
    """Per week the estimated users of each status and, where the week and the one
    before it both have users, the larger of the two audiences."""
    before = sketches.select(F.date_add("week", 7).alias("week"), F.col("users").alias("before"))
    size = lambda users: F.theta_sketch_estimate(users).cast("double")
    without = lambda users, others: size(F.coalesce(F.theta_difference(users, others), users))
    past = F.col("week") <= monday(F.lit(str(as_of)).cast("date"))
    return sketches.join(before, "week", "full").select(
        "week",
        F.when(F.col("users").isNotNull() & F.col("before").isNotNull(), F.greatest(size("users"), size("before"))).alias("audience"),
        size(F.theta_intersection("users", "before")).alias("retained"),
        without("users", "before").alias("new"),
        F.when(past, without("before", "users")).alias("gone"),
    )


def weekly_audience_approx(events: DataFrame, as_of: date | str, log_size: int = 16, rsd: float = 0.0125) -> DataFrame:
    """The weekly audience with estimated user counts; the set of rows is exact.

    Statuses are intersections and differences of the weeks' sketches.  A small
    difference of large audiences leaves few sampled users, or none; weeks with a
    status whose relative standard error could exceed ``rsd`` are counted exactly,
    and only these weeks' users are shuffled."""
    statuses = ("retained", "new", "gone")
    estimates = materialize(_estimated_statuses(week_sketches(events, log_size), as_of))
    sampled = F.least(*statuses) * F.lit(float(1 << log_size)) / F.col("audience")
    doubtful = F.coalesce((F.col("audience") > (1 << log_size)) & (sampled < rsd**-2), F.lit(False))
    weeks = [r.week for r in estimates.where(doubtful).select("week").collect()]
    cells = estimates.where(~doubtful).unpivot(["week"], list(statuses), "status", "n").where("n > 0")
    if weeks:
        week_before = timedelta(days=7)
        near = in_days(events, min(weeks) - week_before, max(weeks) + timedelta(days=6))
        near = near.where(monday(event_day("time")).isin({*weeks, *(w - week_before for w in weeks)}))
        exact = _week_statuses(near, as_of, lifecycle=False).where(F.col("week").isin(weeks))
        cells = cells.unionByName(exact.groupBy("week", "status").agg(F.count(F.lit(1)).cast("double").alias("n")))
    return cells.select("week", "status", F.when(F.col("status") == "gone", -F.col("n")).otherwise(F.col("n")).alias("num_users"))


def weekly_audience_wide(audience: DataFrame) -> DataFrame:
    """One row per week, one column per status, 0 where a status has no row."""
    wide = audience.groupBy("week").pivot("status", ["new", "retained", "gone"]).agg(F.sum("num_users"))
    return wide.select(
        "week",
        *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in ("new", "retained", "gone")],
    )


def weekly_lifecycle(events: DataFrame, as_of: date | str) -> DataFrame:
    """Per week: first-time ('new'), 'retained', 'resurrected' and negative
    'gone' users."""
    st = _week_statuses(events, as_of, lifecycle=True)
    counts = st.groupBy("week", "status").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "week",
        "status",
        F.when(F.col("status") == "gone", -F.col("n")).otherwise(F.col("n")).alias("num_users"),
    )


def _periods(day):
    return F.array(
        F.struct(F.lit("day").alias("grain"), day.alias("period_start")),
        F.struct(F.lit("week").alias("grain"), monday(day).alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc(day, "month").alias("period_start")),
    )


def _tagged_user_days(feed: DataFrame, messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    f = feed.select("user_id", *by, event_day("time").alias("day"), F.lit(True).alias("is_feed"))
    m = messages.select("user_id", *by, event_day("time").alias("day"), F.lit(False).alias("is_feed"))
    return f.unionByName(m)


def active_users_by_grain(feed: DataFrame, messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per grain (day, Monday week, month), period and ``by`` values as stored
    on each row: feed users, senders and users of either service, counted
    exactly."""
    by = list(by)
    ud = _tagged_user_days(feed, messages, by).groupBy("user_id", *by, "day").agg(
        F.bool_or("is_feed").alias("f"), F.bool_or(~F.col("is_feed")).alias("m")
    )
    per_period = ud.select("user_id", *by, "f", "m", F.inline(_periods(F.col("day")))).groupBy(
        "grain", "period_start", *by, "user_id"
    ).agg(F.bool_or("f").alias("f"), F.bool_or("m").alias("m"))
    return per_period.groupBy("grain", "period_start", *by).agg(
        F.count_if("f").alias("feed_users"),
        F.count_if("m").alias("messenger_users"),
        F.count(F.lit(1)).alias("any_users"),
    )


def active_users_approx(feed: DataFrame, messages: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated active users per grain and period.

    Each task builds a HyperLogLog sketch per day it reads, so only sketches
    are shuffled, never user ids; weeks and months merge the sketches of their
    days.  The relative standard error is about 2 ** (-``log_size`` / 2)."""
    tagged = _tagged_user_days(feed, messages)
    sketch = lambda who: F.hll_sketch_agg(F.when(who, F.col("user_id")), log_size)
    days = tagged.groupBy("day").agg(sketch(F.col("is_feed")).alias("f"), sketch(~F.col("is_feed")).alias("m"))
    merged = days.select("f", "m", F.inline(_periods(F.col("day")))).groupBy("grain", "period_start").agg(
        F.hll_union_agg("f").alias("f"), F.hll_union_agg("m").alias("m")
    )
    size = lambda users: F.hll_sketch_estimate(users).cast("double")
    return merged.select(
        "grain",
        "period_start",
        size(F.col("f")).alias("feed_users"),
        size(F.col("m")).alias("messenger_users"),
        size(F.hll_union("f", "m")).alias("any_users"),
    )


def audience_breakdown(profiles: DataFrame, dimensions: Sequence[str] = tuple(ATTRIBUTES)) -> DataFrame:
    """Users and share of users per value of each profile attribute.

    Every user counts once per dimension, NULL being a value; the shares of a
    dimension sum to 1."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    counts = profiles.select(F.inline(pairs)).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy("dimension"))
    return counts.select("dimension", "value", "users", ratio(F.col("users"), total).alias("share"))


def rolling_active_users(feed: DataFrame, week_days: int = 7, month_days: int = 30) -> DataFrame:
    """Per day with feed rows: dau, users active in the trailing ``week_days``
    (wau) and ``month_days`` (mau) days, and stickiness = dau / mau.

    Each active user-day stands for the target days up to the user's next
    active day (at most ``month_days`` of them), so every (user, target day)
    pair is emitted once with the days since the user's last activity, and
    one grouping by target day counts all three audiences."""
    ud = feed.select("user_id", event_day("time").alias("day")).distinct()
    nxt = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    with_next = ud.select("user_id", "day", nxt.alias("next_day"))
    span = F.least(F.lit(month_days - 1), F.coalesce(F.datediff("next_day", "day") - 1, F.lit(month_days - 1)))
    spread = with_next.select("user_id", "day", F.explode(F.sequence(F.lit(0), span)).alias("since"))
    target = spread.select(F.date_add("day", F.col("since")).alias("day"), "since")
    counts = target.groupBy("day").agg(
        F.count_if(F.col("since") == 0).alias("dau"),
        F.count_if(F.col("since") < week_days).alias("wau"),
        F.count(F.lit(1)).alias("mau"),
    )
    # A day has feed rows exactly when someone was active on it.
    return counts.where(F.col("dau") > 0).withColumn("stickiness", ratio("dau", "mau"))
