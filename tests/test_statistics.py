"""Known answers and brute-force checks of the test statistics."""

from __future__ import annotations

import math
import random
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedlens.functions.columns import unsigned_xxhash64_mod
from feedlens.functions.stats import student_t_two_sided
from feedlens.operators import experiments as X


def _sided(spark, control, treatment, by_value=None):
    rows = [("control", float(v)) for v in control] + [("treatment", float(v)) for v in treatment]
    df = spark.createDataFrame(rows, "side string, value double")
    return df if by_value is None else df.withColumn("g", F.lit(by_value))


def test_welch_known_answer(spark):
    r = X.welch_test(_sided(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10])).first()
    assert r.t == pytest.approx(-1.897367, abs=1e-6)
    assert r.df == pytest.approx(5.882353, abs=1e-6)
    assert r.p_value == pytest.approx(0.107531, abs=1e-6)


def test_welch_degenerate_is_null(spark):
    r = X.welch_test(_sided(spark, [1, 1, 1], [1, 1])).first()
    assert r.t is None and r.p_value is None
    r = X.welch_test(_sided(spark, [1.0], [2.0, 3.0])).first()
    assert r.t is None and r.n_control == 1


def test_t_tail_known_answer(spark):
    df = spark.createDataFrame([(2.0, 10.0)], "t double, d double")
    assert df.select(student_t_two_sided("t", "d")).first()[0] == pytest.approx(0.073388, abs=1e-6)


def test_mann_whitney_known_answer(spark):
    r = X.mann_whitney_test(_sided(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10])).first()
    assert r.u == pytest.approx(5.0)
    assert r.z == pytest.approx(1.471196, abs=1e-6)
    assert r.p_value == pytest.approx(0.141238, abs=1e-6)


def _brute_u(c, t):
    u = sum((x > y) + 0.5 * (x == y) for x in c for y in t)
    n1, n2 = len(c), len(t)
    pooled = c + t
    counts = {}
    for v in pooled:
        counts[v] = counts.get(v, 0) + 1
    big_n = n1 + n2
    ties = sum(k**3 - k for k in counts.values())
    var = n1 * n2 / 12 * (big_n + 1 - ties / (big_n * (big_n - 1)))
    z = (abs(u - n1 * n2 / 2) - 0.5) / math.sqrt(var)
    return u, z


@pytest.mark.parametrize("buckets", [1, 3, 1024])
def test_mann_whitney_matches_brute_force_with_ties(spark, buckets):
    rng = random.Random(7)
    groups = {}
    rows = []
    for g in ("a", "b", "c"):
        c = [rng.choice([0.0, 0.1, 0.25, 0.5, 1.0, rng.random()]) for _ in range(rng.randint(5, 40))]
        t = [rng.choice([0.0, 0.2, 0.25, 0.5, rng.random()]) for _ in range(rng.randint(5, 40))]
        groups[g] = (c, t)
        rows += [(g, "control", v) for v in c] + [(g, "treatment", v) for v in t]
    df = spark.createDataFrame(rows, "g string, side string, value double")
    got = {r.g: r for r in X.mann_whitney_test(df, by=["g"], range_buckets=buckets).collect()}
    for g, (c, t) in groups.items():
        u, z = _brute_u(c, t)
        assert got[g].u == pytest.approx(u)
        assert got[g].z == pytest.approx(z, rel=1e-9)
        assert got[g].n_control + got[g].n_treatment == len(c) + len(t)


def test_u_statistics_sum_to_product(spark):
    c, t = [0.1, 0.2, 0.2, 0.9], [0.2, 0.3, 0.05]
    u1 = X.mann_whitney_test(_sided(spark, c, t)).first().u
    u2 = X.mann_whitney_test(_sided(spark, t, c)).first().u
    assert u1 + u2 == pytest.approx(len(c) * len(t))


def test_smoothed_and_linearized_known_answers(spark):
    units = spark.createDataFrame([(1, 10, 1, 5), (1, 11, 1, 0)], "exp_group int, user_id bigint, likes bigint, views bigint")
    # the arm's own global CTR here is 2 / 5 = 0.4
    r = {x.user_id: x.smoothed_ctr for x in X.smoothed_ratio(units, 5.0).collect()}
    assert r[10] == pytest.approx(0.3)
    assert r[11] == pytest.approx((1 + 5 * 0.4) / 5)
    units = spark.createDataFrame([(1, 1, 2, 10), (1, 2, 0, 0), (2, 3, 3, 10)], "exp_group int, user_id bigint, likes bigint, views bigint")
    lin = {x.user_id: x.linearized for x in X.linearize(units, control=1).collect()}
    assert lin[3] == pytest.approx(1.0)
    assert lin[1] + lin[2] == pytest.approx(0.0)


def test_exact_quantile_index_rule(spark):
    df = spark.createDataFrame([("k", float(v)) for v in range(1, 11)], "k string, v double")
    assert X.exact_quantile(df, ["k"], "v", 0.9).first().quantile == 10.0
    df = spark.createDataFrame([("k", 3.0), ("k", 1.0), ("k", 2.0), ("k", None)], "k string, v double")
    assert X.exact_quantile(df, ["k"], "v", 0.9).first().quantile == 3.0


@pytest.mark.parametrize("ranges", [1, 3, 128])
def test_percentiles_interpolate_as_over_the_sorted_values(spark, ranges):
    draw = np.random.default_rng(4)
    groups = {None: [7.0], 1: [3.0, 3.0], 2: [*range(10)], 3: draw.exponential(size=2001), 4: [0.0] * 900 + [0.5, 1.0, 1.0]}
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs] + [(1, None), (5, None)]
    found = X.percentiles(spark.createDataFrame(rows, "g int, x double"), ["g"], "x", [0, 0.25, 0.5, 0.9, 1], ranges)
    assert {r.g: r.percentiles for r in found.collect()} == {g: pytest.approx(np.quantile(xs, [0, 0.25, 0.5, 0.9, 1])) for g, xs in groups.items()}


def test_hash_buckets_match_xxhash64_seed_zero(spark):
    ids = list(range(-50, 50)) + [2**31 + 5, 2**62, -(2**63), 2**63 - 1, 123456789012]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").select("id", unsigned_xxhash64_mod("id", 50).alias("b"))
    got = {r.id: r.b for r in df.collect()}
    for i in ids:
        assert got[i] == xxhash.xxh64_intdigest(struct.pack("<q", i), seed=0) % 50


def test_histogram_edges_and_flat_case(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 0.5), (2, 1.0), (2, 0.25)], "g int, x double")
    h = {(r.g, r.bin): r.users for r in X.histogram(df, "x", "g", bins=4).collect()}
    assert h[(1, 0)] == 1 and h[(1, 2)] == 1 and h[(2, 3)] == 1 and h[(2, 1)] == 1
    assert len(h) == 8 and sum(h.values()) == 4
    flat = spark.createDataFrame([(1, 0.2), (1, 0.2)], "g int, x double")
    rows = X.histogram(flat, "x", "g", bins=5).collect()
    assert {r.bin: r.users for r in rows}[0] == 2


def test_mann_whitney_all_tied_is_null(spark):
    r = X.mann_whitney_test(_sided(spark, [0.5, 0.5], [0.5, 0.5, 0.5])).first()
    assert r.u is None and r.z is None and r.p_value is None
    assert (r.n_control, r.n_treatment) == (2, 3)


def test_a_null_segment_is_tested_like_any_other(spark):
    named, unnamed = (_sided(spark, [1, 2, 2, 5], [2, 3, 4, 9]).withColumn("g", F.lit(g).cast("string")) for g in ("a", None))
    both = {r.g: r[1:] for r in X.mann_whitney_test(named.unionByName(unnamed), by=["g"]).collect()}
    assert both["a"] == both[None] and both[None][2] is not None


def test_undefined_p_values_do_not_raise_the_false_positive_rate(spark):
    p = spark.createDataFrame([(0.01,), (0.5,), (None,), (None,)], "p_value double")
    assert X.false_positive_rate(p).first().false_positive_pct == 25.0


def test_split_balance_known_answer(spark):
    """Made-up users: 10 and 20 of each gender in one arm, the reverse in the other."""
    rows = [(a, i, g) for a, g, n in ((0, 0, 10), (0, 1, 20), (1, 0, 20), (1, 1, 10)) for i in range(n)]
    units = spark.createDataFrame(rows, "exp_group int, user_id bigint, gender int")
    found = {r.dimension: r for r in X.split_balance(units, ["gender"], (0, 1)).collect()}
    assert found["gender"].chi2 == pytest.approx(6.666667, abs=1e-6) and found["gender"].df == 1
    assert found["gender"].p_value == pytest.approx(0.009823, abs=1e-6)
    assert found["arm_size"].chi2 == 0 and found["arm_size"].p_value == pytest.approx(1.0)


def test_earlier_behaviour_removes_variance(spark):
    """Made-up users whose CTR follows their own of the week before."""
    rng = random.Random(8)
    rows = [(1 + i % 2, i, rng.random()) for i in range(400)]
    units = spark.createDataFrame([(a, i, x + rng.gauss(0, 0.05) + 0.02 * (a == 2)) for a, i, x in rows], "exp_group int, user_id bigint, ctr double")
    before = spark.createDataFrame([(i, x) for _, i, x in rows], "user_id bigint, x double")
    r = X.cuped_test(units, before, [(1, 2)]).first()
    assert r.theta == pytest.approx(1.0, abs=0.05) and r.variance_ratio < 0.05
    assert r.mean_treatment - r.mean_control == pytest.approx(0.02, abs=0.02)


def test_scorecard_corrects_for_several_metrics(spark):
    """Made-up users: metric a differs between the arms, b hardly, c not at all."""
    rng = random.Random(9)
    rows = [(1 + i % 2, i, rng.gauss(i % 2, 1), rng.gauss(0.2 * (i % 2), 1), 0.0) for i in range(200)]
    units = spark.createDataFrame(rows, "exp_group int, user_id bigint, a double, b double, c double")
    r = {x.metric: x for x in X.scorecard(units, ["a", "b", "c"], [(1, 2)]).collect()}
    assert r["c"].p_adjusted is None
    low, high = sorted((r["a"], r["b"]), key=lambda x: x.p_value)
    assert low.p_adjusted == pytest.approx(2 * low.p_value)
    assert high.p_adjusted == pytest.approx(max(2 * low.p_value, high.p_value))


def test_bootstrap_difference_known_answer(spark):
    # Differences 0.0, 0.1, ..., 1.0 and one replicate without a control CTR.
    rows = [(i, arm, ctr) for i in range(11) for arm, ctr in ((1, 1.0), (2, 1.0 + i / 10))] + [(11, 1, None), (11, 2, 9.0)]
    r = X.bootstrap_difference(spark.createDataFrame(rows, "replicate int, exp_group int, ctr double"), 1, 2, level=0.8).first()
    assert r.replicates == 11 and r.mean_diff == pytest.approx(0.5)
    assert (r.lo, r.hi) == pytest.approx((0.1, 0.9)) and r.share_positive == pytest.approx(10 / 11)


def test_bucket_ctrs_are_ratios_of_sums(spark):
    rows = [(arm, u, (u * arm) % 7, 10 + u % 5, ((u * arm) % 7) / (10 + u % 5)) for arm in (1, 2) for u in range(200)]
    units = spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long, ctr double")
    want: dict[tuple[int, int], list[tuple]] = {}
    for row in rows:
        bucket = xxhash.xxh64_intdigest(struct.pack("<q", row[1]), 0) % 10
        want.setdefault((row[0], bucket), []).append(row)
    got = {(r.exp_group, r.bucket): r for r in X.bucketize(units, 10).collect()}
    assert got.keys() == want.keys()
    for key, members in want.items():
        assert got[key].users == len(members)
        assert got[key].bucket_ctr == pytest.approx(sum(m[2] for m in members) / sum(m[3] for m in members))
        assert got[key].ctr9 == pytest.approx(sorted(m[4] for m in members)[math.floor(0.9 * len(members))])


def test_linearized_likes_are_tested_beside_ctr(spark):
    # The control arm's CTR is 0.2, so linearized likes are likes - views / 5.
    arms = {0: [(1, 10), (2, 10), (3, 10)], 3: [(4, 10), (5, 20), (9, 30), (0, 0)]}
    rows = [(arm, u, likes, views, likes / views if views else None) for arm, us in arms.items() for u, (likes, views) in enumerate(us)]
    units = spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long, ctr double")
    got = {r.metric: r for r in X.linearization_sensitivity(units, [(0, 3)]).collect()}
    value = {"ctr": lambda l, v: l / v if v else None, "linearized_likes": lambda l, v: l - v / 5}
    for metric, f in value.items():
        sides = [[x for x in (f(*u) for u in arms[arm]) if x is not None] for arm in (0, 3)]
        want = X.welch_test(_sided(spark, *sides)).first()
        assert (got[metric].n_control, got[metric].n_treatment) == (3, len(sides[1]))
        assert (got[metric].t, got[metric].df, got[metric].p_value) == pytest.approx((want.t, want.df, want.p_value))
