"""Experiment jobs: the A/B week (arms 1 and 2, plus every pair of arms) and
the A/A week (arms 2 and 3)."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import is_like, is_view, ratio
from feedlens.operators import experiments as X
from feedlens.operators.duration import duration_plan
from feedlens.operators.metrics import in_days
from feedlens.operators.segment_scorecard import segment_scorecard
from feedlens.plans.workspace import materialize
from feedlens.sources import feed_actions, message_actions
from feedlens.sources.views import split_units_sql

AB_START, AB_END = date(2025, 3, 24), date(2025, 3, 30)
AA_START, AA_END = date(2025, 3, 10), date(2025, 3, 16)
ALL_ARMS = (0, 1, 2, 3)
#: Control and treatment of the two experiments of the A/B week.
EXPERIMENTS = ((0, 3), (1, 2))


def _units(spark: SparkSession, tables_dir: str, start: date, end: date, arms=None, reuse: bool = True) -> DataFrame:
    """The unit rows; with ``reuse`` they are materialised once, because the
    tests read them several times (scalars, per-arm sums, ranks)."""
    units = X.experiment_units(feed_actions(spark, tables_dir), start, end, arms)
    return materialize(units) if reuse else units


def experiment_units(spark: SparkSession, tables_dir: str, start: date = AB_START, end: date = AB_END) -> DataFrame:
    """Per arm and user over the experiment week: likes, views and CTR."""
    return _units(spark, tables_dir, start, end, reuse=False).select("exp_group", "user_id", "likes", "views", "ctr")


def arm_summary(spark: SparkSession, tables_dir: str, start: date = AB_START, end: date = AB_END) -> DataFrame:
    """Per arm: unit count and share, and the distribution of user CTR."""
    return X.arm_summary(_units(spark, tables_dir, start, end))


def arm_ctr_quantiles_approx(spark: SparkSession, tables_dir: str, start: date = AB_START, end: date = AB_END) -> DataFrame:
    """Approximate deciles of user CTR per arm."""
    return X.arm_quantiles_approx(_units(spark, tables_dir, start, end, reuse=False))


def ctr_histogram(
    spark: SparkSession, tables_dir: str, arms: tuple[int, int] = (1, 2), bins: int = 50,
    start: date = AB_START, end: date = AB_END,
) -> DataFrame:
    """Histogram of user CTR of two arms on shared equal-width bins."""
    u = _units(spark, tables_dir, start, end, arms)
    return X.histogram(u, "ctr", "exp_group", bins).select("exp_group", "bin", "bin_lo", "bin_hi", "users")


def welch_ctr_tests(spark: SparkSession, tables_dir: str, start: date = AB_START, end: date = AB_END) -> DataFrame:
    """Welch's test on user CTR for every pair of arms."""
    t = X.welch_all_pairs(_units(spark, tables_dir, start, end), X.arm_pairs(ALL_ARMS))
    return t.select(
        F.col("control").cast("int"), F.col("treatment").cast("int"), "mean_control", "mean_treatment",
        "n_control", "n_treatment", "t", "df", "p_value",
    )


def welch_ctr_by_segment(
    spark: SparkSession, tables_dir: str, control: int = 1, treatment: int = 2,
    start: date = AB_START, end: date = AB_END,
) -> DataFrame:
    """Welch's test of treatment against control within each os and source value."""
    # One scan: each row is counted under its os value and its source value.
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("seg")) for d in ("os", "source")])
    rows = feed_actions(spark, tables_dir).select("*", F.inline(pairs))
    units = X.experiment_units(rows, start, end, (control, treatment), by=["dimension", "seg"])
    vals = units.select("dimension", "seg", X.side_of(control, treatment).alias("side"), F.col("ctr").alias("value"))
    t = X.welch_test(vals, by=["dimension", "seg"])
    return t.select("dimension", F.col("seg").alias("value"), "n_control", "n_treatment", "t", "df", "p_value")


def mann_whitney_ctr_tests(spark: SparkSession, tables_dir: str, start: date = AB_START, end: date = AB_END) -> DataFrame:
    """Mann-Whitney U test on user CTR for every pair of arms."""
    t = X.mann_whitney_all_pairs(_units(spark, tables_dir, start, end), X.arm_pairs(ALL_ARMS))
    return t.select(
        F.col("control").cast("int"), F.col("treatment").cast("int"), "n_control", "n_treatment", "u", "z", "p_value"
    )


def arm_global_ctr(spark: SparkSession, tables_dir: str, start: date = AB_START, end: date = AB_END) -> DataFrame:
    """Per arm: total likes, total views and their ratio."""
    return X.arm_global_ratio(_units(spark, tables_dir, start, end, reuse=False))


def smoothed_ctr_test(
    spark: SparkSession, tables_dir: str, control: int = 1, treatment: int = 2, alpha: float = 5.0,
    start: date = AB_START, end: date = AB_END,
) -> DataFrame:
    """Welch's test on CTR smoothed toward each arm's own global CTR."""
    u = X.smoothed_ratio(_units(spark, tables_dir, start, end, (control, treatment)), alpha)
    t = X.welch_test(X.two_arm_values(u, control, treatment, "smoothed_ctr"))
    return t.select("n_control", "n_treatment", "t", "df", "p_value")


def linearized_likes(
    spark: SparkSession, tables_dir: str, control: int = 1, treatment: int = 2,
    start: date = AB_START, end: date = AB_END,
) -> DataFrame:
    """Per unit of the two arms: likes linearized by the control's CTR."""
    u = X.linearize(_units(spark, tables_dir, start, end, (control, treatment)), control)
    return u.select("exp_group", "user_id", "likes", "views", "linearized")


def linearization_sensitivity(
    spark: SparkSession, tables_dir: str, pairs: tuple = ((0, 3), (1, 2)), start: date = AB_START, end: date = AB_END
) -> DataFrame:
    """Welch on raw CTR beside Welch on linearized likes, per arm pair."""
    t = X.linearization_sensitivity(_units(spark, tables_dir, start, end), list(pairs))
    return t.select(
        F.col("control").cast("int"), F.col("treatment").cast("int"), "metric",
        "n_control", "n_treatment", "t", "df", "p_value",
    )


def poisson_bootstrap_ctr(
    spark: SparkSession, tables_dir: str, arms: tuple[int, int] = (1, 2), replicates: int = 2000, seed: int = 20250324,
    start: date = AB_START, end: date = AB_END,
) -> DataFrame:
    """Poisson bootstrap of each arm's global CTR."""
    return X.poisson_bootstrap(_units(spark, tables_dir, start, end, arms, reuse=False), replicates, seed)


def bootstrap_ctr_difference(
    spark: SparkSession, tables_dir: str, control: int = 1, treatment: int = 2, replicates: int = 2000,
    seed: int = 20250324, start: date = AB_START, end: date = AB_END,
) -> DataFrame:
    """Bootstrap mean, 95% interval and share above zero of the CTR difference."""
    reps = X.poisson_bootstrap(_units(spark, tables_dir, start, end, (control, treatment), reuse=False), replicates, seed)
    return X.bootstrap_difference(reps, control, treatment)


def bucket_metrics(
    spark: SparkSession, tables_dir: str, arms: tuple[int, int] = (1, 2), buckets: int = 50,
    start: date = AB_START, end: date = AB_END,
) -> DataFrame:
    """Per arm and hash bucket: bucket CTR and the exact 0.9 quantile of user CTR."""
    return X.bucketize(_units(spark, tables_dir, start, end, arms), buckets)


def bucket_tests(
    spark: SparkSession, tables_dir: str, control: int = 1, treatment: int = 2, buckets: int = 50,
    start: date = AB_START, end: date = AB_END,
) -> DataFrame:
    """Welch and Mann-Whitney tests on bucket CTRs."""
    b = X.bucketize(_units(spark, tables_dir, start, end, (control, treatment)), buckets)
    # At most arms x buckets rows, read by both tests.
    vals = materialize(X.two_arm_values(b, control, treatment, "bucket_ctr"))
    w = X.welch_test(vals).select(F.lit("welch").alias("method"), "n_control", "n_treatment", F.col("t").alias("statistic"), "p_value")
    m = X.mann_whitney_test(vals).select(F.lit("mann_whitney").alias("method"), "n_control", "n_treatment", F.col("u").alias("statistic"), "p_value")
    return w.unionByName(m)


def ab_test_report(
    spark: SparkSession, tables_dir: str, control: int = 1, treatment: int = 2, alpha: float = 5.0,
    buckets: int = 50, start: date = AB_START, end: date = AB_END,
) -> DataFrame:
    """The five tests of treatment against control side by side."""
    u = _units(spark, tables_dir, start, end, (control, treatment))
    ctr = X.two_arm_values(u, control, treatment, "ctr")
    smooth = X.two_arm_values(X.smoothed_ratio(u, alpha), control, treatment, "smoothed_ctr")
    bvals = materialize(X.two_arm_values(X.bucketize(u, buckets), control, treatment, "bucket_ctr"))
    cols = ["method", "statistic", "p_value", "n_control", "n_treatment"]

    def welch(v: DataFrame, name: str) -> DataFrame:
        return X.welch_test(v).select(F.lit(name).alias("method"), F.col("t").alias("statistic"), "p_value", "n_control", "n_treatment")

    def mw(v: DataFrame, name: str) -> DataFrame:
        return X.mann_whitney_test(v).select(F.lit(name).alias("method"), F.col("u").alias("statistic"), "p_value", "n_control", "n_treatment")

    parts = [welch(ctr, "welch_ctr"), mw(ctr, "mann_whitney_ctr"), welch(smooth, "welch_smoothed_ctr"),
             welch(bvals, "welch_bucket_ctr"), mw(bvals, "mann_whitney_bucket_ctr")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*cols)


def _aa_samples(spark, tables_dir, arms, iterations, sample_size, seed, start, end):
    u = _units(spark, tables_dir, start, end, arms).where(F.col("ctr").isNotNull())
    return X.resampled_moments(u, arms, iterations, sample_size, seed)


def aa_resampled_pvalues(
    spark: SparkSession, tables_dir: str, arms: tuple[int, int] = (2, 3), iterations: int = 10000,
    sample_size: int = 500, seed: int = 20250310, start: date = AA_START, end: date = AA_END,
) -> DataFrame:
    """Per A/A iteration: sample means and Welch's p on fresh samples of each arm."""
    s = _aa_samples(spark, tables_dir, arms, iterations, sample_size, seed, start, end)
    return X.aa_pvalues(s, *arms)


def aa_pvalue_histogram(
    spark: SparkSession, tables_dir: str, arms: tuple[int, int] = (2, 3), iterations: int = 10000,
    sample_size: int = 500, seed: int = 20250310, start: date = AA_START, end: date = AA_END,
) -> DataFrame:
    """The A/A p-values in 50 equal bins on [0, 1]."""
    s = _aa_samples(spark, tables_dir, arms, iterations, sample_size, seed, start, end)
    return X.pvalue_histogram(X.aa_pvalues(s, *arms))


def aa_test_report(
    spark: SparkSession, tables_dir: str, arms: tuple[int, int] = (2, 3), iterations: int = 10000,
    sample_size: int = 500, alpha: float = 0.05, seed: int = 20250310, start: date = AA_START, end: date = AA_END,
    histogram_path: str | None = None,
) -> DataFrame:
    """A/A check: the share of resampled Welch tests with p <= alpha.

    The p-values are materialised once and feed both the rate and the 50-bin
    histogram on [0, 1], which is written to the new folder
    ``histogram_path`` (by default in a fresh run folder)."""
    from feedlens.plans.workspace import run_folder

    s = _aa_samples(spark, tables_dir, arms, iterations, sample_size, seed, start, end)
    p = materialize(X.aa_pvalues(s, *arms))
    path = histogram_path or f"{run_folder(spark, 'aa_test_report')}/pvalue_histogram"
    X.pvalue_histogram(p).write.parquet(path)
    fp = X.false_positive_rate(p, alpha)
    return fp.select(
        F.col("iterations").cast("bigint"), F.lit(sample_size).cast("bigint").alias("sample_size"), "false_positive_pct"
    )


def cuped_ctr_test(spark: SparkSession, tables_dir: str, start: date = AB_START, end: date = AB_END, pairs: tuple = EXPERIMENTS) -> DataFrame:
    """Welch's test on user CTR adjusted by each user's CTR of the week before."""
    feed = feed_actions(spark, tables_dir)
    week = timedelta(days=7)
    before = in_days(feed, start - week, end - week).groupBy("user_id").agg(ratio(F.count_if(is_like()), F.count_if(is_view())).alias("x"))
    tests = X.cuped_test(X.experiment_units(feed, start, end), before, pairs)
    return tests.select(
        "control", "treatment", "n_control", "n_treatment", "mean_control", "mean_treatment", "theta", "t", "df", "p_value", "variance_ratio"
    )


def experiment_scorecard(spark: SparkSession, tables_dir: str, start: date = AB_START, end: date = AB_END, pairs: tuple = EXPERIMENTS) -> DataFrame:
    """Views, likes, messages and active days per user, compared per pair of arms."""
    one, none = F.lit(1), F.lit(0)
    cols = lambda v, l, m: ["exp_group", "user_id", F.to_date("time").alias("day"), v.alias("v"), l.alias("l"), m.alias("m")]
    feed = in_days(feed_actions(spark, tables_dir), start, end).select(*cols(is_view().cast("int"), is_like().cast("int"), none))
    sent = in_days(message_actions(spark, tables_dir), start, end).select(*cols(none, none, one))
    days = feed.unionByName(sent).groupBy("exp_group", "user_id", "day").agg(*[F.sum(c).alias(c) for c in "vlm"])
    units = days.groupBy("exp_group", "user_id").agg(
        F.sum("v").alias("views"), F.sum("l").alias("likes"), F.sum("m").alias("messages"), F.count(F.lit(1)).alias("active_days")
    )
    return X.scorecard(units, ["views", "likes", "messages", "active_days"], pairs).select(
        "control", "treatment", "metric", "n_control", "n_treatment", "mean_control", "mean_treatment", "lift_pct", "t", "df", "p_value", "p_adjusted"
    )


def arm_segment_scorecard(spark: SparkSession, tables_dir: str, start: date = AB_START, end: date = AB_END, pairs: tuple = EXPERIMENTS) -> DataFrame:
    """Views, likes and CTR per user, compared per pair of arms within each os, country and source."""
    return segment_scorecard(feed_actions(spark, tables_dir), start, end, ["os", "country", "source"], pairs).select(
        "control", "treatment", "dimension", "segment", "metric", "n_control", "n_treatment", "mean_control", "mean_treatment",
        "lift_pct", "t", "df", "p_value", "p_adjusted",
    )


def experiment_duration_plan(spark: SparkSession, tables_dir: str, start: date = AA_START, longest: int = 14) -> DataFrame:
    """The smallest lift each metric can show after 1 to 14 days."""
    return duration_plan(feed_actions(spark, tables_dir), message_actions(spark, tables_dir), start, longest, len(ALL_ARMS))


def split_balance_check(spark: SparkSession, tables_dir: str, start: date = AA_START, end: date = AA_END) -> DataFrame:
    """Are the arms equally large, and alike in gender, os, source and country?"""
    feed_actions(spark, tables_dir).createOrReplaceGlobalTempView("feed_actions")
    units = split_units_sql(spark, "global_temp", start, end, list(ALL_ARMS))
    return X.split_balance(units, ["gender", "os", "source", "country"], ALL_ARMS)
