"""How long an experiment has to run to show a given lift."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day, is_like, is_view, ratio
from feedlens.operators.metrics import in_days

#: Normal quantiles of a two-sided 5% test and of 80% power.
TEST_QUANTILE, POWER_QUANTILE = 1.959964, 0.841621
METRICS = ("views", "likes", "messages", "ctr")


def duration_plan(feed: DataFrame, messages: DataFrame, start: date, longest: int = 14, arms: int = 4) -> DataFrame:
    """Per run length of 1 to ``longest`` days from ``start`` and metric per user:
    users, mean, sample variance, and the smallest difference of means between two
    of ``arms`` equal arms found with 80% power by a two-sided 5% test.

    Users of either log count; without views they have no CTR.  A user's value
    changes only on days on which they act, so these changes, summed over users
    and then over days, give the moments of every length from one pass."""
    end = start + timedelta(days=longest - 1)
    none = F.lit(0)
    acts = in_days(feed, start, end).select(
        "user_id", event_day("time").alias("day"), is_view().cast("int").alias("views"), is_like().cast("int").alias("likes"), none.alias("messages")
    ).unionByName(
        in_days(messages, start, end).select(
            "user_id", event_day("time").alias("day"), none.alias("views"), none.alias("likes"), F.lit(1).alias("messages")
        )
    )
    counts = METRICS[:3]
    days = acts.groupBy("user_id", "day").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in counts])
    by_day = Window.partitionBy("user_id").orderBy("day")
    so_far = days.select("user_id", "day", *[F.sum(m).over(by_day).alias(m) for m in counts])
    so_far = so_far.select("*", ratio("likes", "views").alias("ctr"))
    known = so_far.select("day", *[F.struct(F.col(m).cast("double").alias("now"), F.lag(F.col(m).cast("double")).over(by_day).alias("was")).alias(m) for m in METRICS])
    values = known.unpivot(["day"], list(METRICS), "metric", "value")
    now, was = F.col("value.now"), F.col("value.was")
    change = lambda of: F.sum(F.coalesce(of(now), F.lit(0.0)) - F.coalesce(of(was), F.lit(0.0)))
    daily = values.groupBy("day", "metric").agg(
        change(lambda x: x * 0 + 1).alias("units"), change(lambda x: x).alias("total"), change(lambda x: x * x).alias("squares")
    )
    first = F.datediff("day", F.lit(start)) + 1
    lengths = daily.select(F.explode(F.sequence(first, F.lit(longest))).alias("days"), "metric", "units", "total", "squares")
    moments = lengths.groupBy("days", "metric").agg(*[F.sum(c).alias(c) for c in ("units", "total", "squares")]).where("units > 0")
    units, mean = F.col("units"), F.col("total") / F.col("units")
    variance = F.when(units > 1, F.greatest(F.col("squares") - mean * F.col("total"), F.lit(0.0)) / (units - 1))
    lift = F.lit(TEST_QUANTILE + POWER_QUANTILE) * F.sqrt(2 * F.col("variance") / (units / arms))
    return moments.select("days", "metric", "units", mean.alias("mean"), variance.alias("variance")).select(
        "days",
        "metric",
        units.cast("bigint").alias("units"),
        "mean",
        "variance",
        lift.alias("min_lift"),
        F.when(F.col("mean") != 0, lift / F.col("mean") * 100).alias("min_lift_pct"),
    )
