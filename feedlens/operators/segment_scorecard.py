"""Whom an experiment helps or harms: its metrics compared within user segments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.experiments import CONTROL, TREATMENT, experiment_units, label_pairs, welch_from_moments, with_holm


def segment_scorecard(
    feed: DataFrame, start: date, end: date, dimensions: Sequence[str], pairs: Sequence[tuple[int, int]], metrics: Sequence[str] = ("views", "likes", "ctr")
) -> DataFrame:
    """Per pair of arms, value of each dimension and metric: users, means, lift in
    percent and Welch's test, with the p-value corrected by Holm's method for all
    segments and metrics of the pair.

    A user counts in a segment with the actions that carry its value, so who
    moves to another country counts in both.  NULL is a segment of its own.
    Users are reduced to counts, means and variances per arm and segment before
    arms are paired."""
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment")) for d in dimensions])
    units = experiment_units(feed.select("*", F.inline(values)), start, end, sorted({a for p in pairs for a in p}), ["dimension", "segment"])
    cell = ["dimension", "segment", "metric"]
    long = units.select("exp_group", "dimension", "segment", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["exp_group", "dimension", "segment"], list(metrics), "metric", "v"
    )
    moments = long.groupBy("exp_group", *cell).agg(F.count("v").alias("n"), F.avg("v").alias("mean"), F.var_samp("v").alias("var"))
    # From here on one row per arm, segment and metric.
    sides = label_pairs(moments, pairs, F.struct(*cell, "n", "mean", "var")).select("control", "treatment", "side", "value.*")
    by = ["control", "treatment", *cell]
    per = sides.groupBy(*by).agg(
        *[F.max(F.when(F.col("side") == side, F.col(m))).alias(f"{m}_{side}") for side in (CONTROL, TREATMENT) for m in ("n", "mean", "var")]
    )
    lift = F.try_divide(F.col("mean_treatment") - F.col("mean_control"), F.col("mean_control")) * 100
    return with_holm(welch_from_moments(per, by).withColumn("lift_pct", lift), ["control", "treatment"], cell)
