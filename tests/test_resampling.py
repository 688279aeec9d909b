"""Seeded resampling: independent of partitioning, exact sample sizes,
calibrated A/A rate and the bootstrap's spread."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from feedlens.operators import experiments as X


def _units(spark, n_per_arm=300, arms=(2, 3), seed=3):
    # made-up units: likes and views of invented users, no real effect between arms
    rng = random.Random(seed)
    rows = []
    uid = 0
    for a in arms:
        for _ in range(n_per_arm):
            uid += 1
            views = rng.randint(0, 30)
            likes = sum(rng.random() < 0.2 for _ in range(views))
            rows.append((a, uid, likes, views, likes / views if views else None))
    return spark.createDataFrame(rows, "exp_group int, user_id bigint, likes bigint, views bigint, ctr double")


def test_bootstrap_same_rows_whatever_partitioning(spark):
    u = _units(spark, arms=(1, 2))
    a = sorted(X.poisson_bootstrap(u.repartition(1), 50, seed=11).collect())
    b = sorted(X.poisson_bootstrap(u.repartition(7), 50, seed=11).collect())
    assert a == b
    c = sorted(X.poisson_bootstrap(u, 50, seed=12).collect())
    assert a != c


def test_bootstrap_spread_matches_delta_method(spark):
    u = _units(spark, arms=(1, 2))
    reps = X.poisson_bootstrap(u, 2000, seed=5)
    stats = reps.groupBy("exp_group").agg(F.avg("ctr").alias("m"), F.stddev_samp("ctr").alias("s")).collect()
    for r in stats:
        arm = [x for x in u.where(F.col("exp_group") == r.exp_group).collect()]
        sl, sv = sum(x.likes for x in arm), sum(x.views for x in arm)
        g = sl / sv
        sd = math.sqrt(sum((x.likes - g * x.views) ** 2 for x in arm)) / sv
        assert abs(r.m - g) <= 4 * r.s / math.sqrt(2000)
        assert r.s == pytest.approx(sd, rel=0.10)


def test_resample_exact_size_and_no_repeats(spark):
    u = _units(spark).where(F.col("ctr").isNotNull())
    s = X.resample_units(u, (2, 3), iterations=40, n=25, seed=9)
    sizes = s.groupBy("iteration", "exp_group").agg(F.count("*").alias("n"), F.countDistinct("user_id").alias("d")).collect()
    assert len(sizes) == 80
    assert all(r.n == 25 and r.d == 25 for r in sizes)
    again = X.resample_units(u.repartition(5), (2, 3), iterations=40, n=25, seed=9)
    assert sorted(s.collect()) == sorted(again.collect())


def test_every_unit_is_drawn_equally_often(spark):
    u = _units(spark, n_per_arm=40)
    drawn = X.resample_units(u, (2, 3), iterations=2000, n=10, seed=1).groupBy("exp_group", "user_id").count().collect()
    assert len(drawn) == 80
    # 2,000 draws at 1/4 each: mean 500, standard deviation 19.4
    assert all(abs(r["count"] - 500) < 5 * 19.4 for r in drawn)


def test_resample_fails_clearly_when_arm_too_small(spark):
    u = _units(spark, n_per_arm=10)
    with pytest.raises(ValueError, match="exceeds"):
        X.resample_units(u, (2, 3), iterations=5, n=50, seed=1)


def test_aa_false_positive_rate_is_calibrated(spark):
    # made-up normal metric in two large arms with no difference; samples are
    # small against the arms, so about 5% of tests should reject at 0.05
    rng = random.Random(21)
    rows = [(a, i, rng.gauss(0.2, 0.05)) for a in (2, 3) for i in range(a * 100000, a * 100000 + 10000)]
    u = spark.createDataFrame(rows, "exp_group int, user_id bigint, ctr double")
    p = X.aa_pvalues(X.resample_units(u, (2, 3), iterations=1000, n=50, seed=4), 2, 3)
    rate = X.false_positive_rate(p, 0.05).first().false_positive_pct
    assert 2.5 <= rate <= 7.5
    hist = X.pvalue_histogram(p).collect()
    assert len(hist) == 50 and sum(r["count"] for r in hist) == 1000


def test_samples_are_the_units_with_the_drawn_numbers(spark):
    import numpy as np

    u = _units(spark).where(F.col("ctr").isNotNull())
    number = {(r.exp_group, r.number): r.user_id for r in X.numbered_units(u, buckets=7).collect()}
    sizes = {a: sum(1 for k in number if k[0] == a) for a in (2, 3)}
    assert set(number) == {(a, i) for a in (2, 3) for i in range(sizes[a])}
    number = {(r.exp_group, r.number): r.user_id for r in X.numbered_units(u).collect()}
    got = {(r.iteration, r.exp_group, r.user_id) for r in X.resample_units(u, (2, 3), iterations=30, n=40, seed=13).collect()}
    want = {
        (i, a, number[a, k])
        for i in range(30)
        for a in (2, 3)
        for k in np.random.default_rng([13, i, a]).choice(sizes[a], 40, replace=False, shuffle=False).tolist()
    }
    assert got == want


def test_moments_follow_the_law_of_sampling_without_replacement(spark):
    u = _units(spark, n_per_arm=400).where(F.col("ctr").isNotNull())
    arms = {a: [r.ctr for r in u.where(F.col("exp_group") == a).collect()] for a in (2, 3)}
    for bucket_units in (1_000_000, 60):  # one bucket an arm, and several
        m = X.resampled_moments(u, (2, 3), iterations=3000, n=100, seed=6, bucket_units=bucket_units)
        again = X.resampled_moments(u.repartition(5), (2, 3), iterations=3000, n=100, seed=6, bucket_units=bucket_units)
        assert m.exceptAll(again).count() == 0
        spread = m.groupBy("exp_group").agg(F.count("*").alias("k"), F.min("n").alias("lo"), F.max("n").alias("hi"), F.avg("mean").alias("m"), F.var_samp("mean").alias("v"), F.avg("var").alias("var"))
        for r in spread.collect():
            x = arms[r.exp_group]
            mean = sum(x) / len(x)
            var = sum((v - mean) ** 2 for v in x) / (len(x) - 1)
            assert (r.k, r.lo, r.hi) == (3000, 100, 100)
            expected = var / 100 * (1 - 100 / len(x))
            assert abs(r.m - mean) < 4 * math.sqrt(expected / 3000)
            assert r.v == pytest.approx(expected, rel=0.12) and r.var == pytest.approx(var, rel=0.03)


def test_moments_of_a_whole_arm_are_exact(spark):
    """Drawing all units leaves nothing to chance; equal values have no variance."""
    u = _units(spark, n_per_arm=50).withColumn("ctr", F.when(F.col("exp_group") == 2, F.lit(0.1)).otherwise(F.col("user_id") / 7))
    found = {r.exp_group: r for r in X.resampled_moments(u, (2, 3), iterations=1, n=50, seed=1, bucket_units=9).collect()}
    want = u.where("exp_group = 3").agg(F.avg("ctr").alias("mean"), F.var_samp("ctr").alias("var")).first()
    assert found[2]["var"] == 0.0 and found[2]["mean"] == pytest.approx(0.1)
    assert (found[3]["mean"], found[3]["var"]) == (pytest.approx(want["mean"]), pytest.approx(want["var"]))
    with pytest.raises(ValueError, match="exceeds"):
        X.resampled_moments(u, (2, 3), iterations=5, n=51, seed=1)
