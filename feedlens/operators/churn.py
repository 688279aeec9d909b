"""Which of a week's users will be gone in the next one?

A logistic regression on how often and how lately users were active.  These
features take few values, so users are counted per combination first and the
model is fitted to the counts, whatever the size of the logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import event_day, monday
from feedlens.operators.metrics import in_days
from feedlens.plans.workspace import materialize

FEATURES = ("active_days", "idle_days", "days_before", "weeks_before", "message_days")
WEEK = timedelta(days=7)


def user_week_habits(feed: DataFrame, messages: DataFrame, history: int = 4) -> DataFrame:
    """Per user and week with feed activity: the days active in it, the days idle at its
    end, the days active in the week before, the weeks active of the ``history``
    before it, the days with a message sent, and whether the user is gone in the
    next week."""
    acts = feed.select("user_id", event_day("time").alias("day"), F.lit(True).alias("feed"))
    acts = acts.unionByName(messages.select("user_id", event_day("time").alias("day"), F.lit(False).alias("feed")))
    days = acts.groupBy("user_id", "day").agg(F.bool_or("feed").alias("feed"), F.bool_or(~F.col("feed")).alias("sent"))
    weeks = days.groupBy("user_id", monday("day").alias("week")).agg(
        F.count_if("feed").alias("active_days"),
        F.count_if("sent").alias("message_days"),
        F.max(F.when(F.col("feed"), F.col("day"))).alias("last_day"),
    ).where("active_days > 0")
    by_week = Window.partitionBy("user_id").orderBy(F.datediff("week", F.lit("1970-01-05").cast("date")))
    return weeks.select(
        "user_id",
        "week",
        "active_days",
        F.datediff(F.date_add("week", 6), "last_day").alias("idle_days"),
        F.coalesce(F.sum("active_days").over(by_week.rangeBetween(-7, -7)), F.lit(0)).alias("days_before"),
        F.count(F.lit(1)).over(by_week.rangeBetween(-7 * history, -7)).alias("weeks_before"),
        "message_days",
        (F.count(F.lit(1)).over(by_week.rangeBetween(7, 7)) == 0).alias("gone"),
    )


def churn_risk(feed: DataFrame, messages: DataFrame, weeks: Sequence[date], last_day: date, learnt_weeks: int = 4) -> DataFrame:
    """Per user active in one of ``weeks`` (Mondays): the probability that they have no
    feed activity in the next week, and whether that was so, NULL where the next
    week ends after ``last_day``.

    A week's model learns from the ``learnt_weeks`` before it, whose outcomes are
    known by its end, so it uses nothing dated later."""
    history = 4
    start = min(weeks) - (learnt_weeks + history) * WEEK
    habits = materialize(user_week_habits(in_days(feed, start, last_day), in_days(messages, start, last_day), history))
    counts = habits.groupBy("week", *FEATURES, "gone").agg(F.count(F.lit(1)).cast("double").alias("users"))
    counts = materialize(counts.repartition(1))  # at most some thousand rows a week, read in every step of a fit
    # One imagined user who stays and one who goes, so that a model exists without any earlier week.
    imagined = feed.sparkSession.range(2).select(*[F.lit(0).alias(f) for f in FEATURES], (F.col("id") == 1).alias("gone"), F.lit(1.0).alias("users"))
    scored = []
    for week in weeks:
        known = counts.where(F.col("week").between(F.lit(week - learnt_weeks * WEEK), F.lit(week - WEEK))).drop("week").unionByName(imagined).coalesce(1)
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known.withColumn("label", F.col("gone").cast("double")))
        model = LogisticRegression(weightCol="users", regParam=1e-4).fit(rows)
        odds = sum((F.col(f) * float(w) for f, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
        outcome = F.col("gone") if week + 2 * WEEK - timedelta(days=1) <= last_day else F.lit(None).cast("boolean")
        scored.append(habits.where(F.col("week") == F.lit(week)).select("week", "user_id", outcome.alias("gone"), (1 / (1 + F.exp(-odds))).alias("gone_probability")))
    return reduce(DataFrame.unionByName, scored)
