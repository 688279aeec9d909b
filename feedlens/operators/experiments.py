"""Experiment analysis on per-user units: summaries, Welch and Mann-Whitney
tests, smoothing, linearization, Poisson bootstrap, hash buckets and A/A
resampling.

Tests take rows ``(by..., side, value)`` with side 'control' or 'treatment',
so one job evaluates many arm pairs, segments, metrics or iterations at once.
Unit rows never leave the executors: tests reduce them to a few sums per
group, and ranks come from counts of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import is_like, is_view, ratio, unsigned_xxhash64_mod
from feedlens.functions.joins import join_on_keys
from feedlens.functions.stats import chi_squared_upper, mann_whitney_columns, normal_two_sided, student_t_two_sided, welch_columns
from feedlens.operators.metrics import in_days

CONTROL, TREATMENT = "control", "treatment"


def experiment_units(
    feed: DataFrame,
    start: date | str,
    end: date | str,
    arms: Sequence[int] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per arm and user (and ``by``) over [start, end]: likes, views and
    ctr = likes / views (NULL without views)."""
    rows = in_days(feed, start, end)
    if arms is not None:
        rows = rows.where(F.col("exp_group").isin(*arms))
    return (
        rows.groupBy("exp_group", "user_id", *by)
        .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"))
        .withColumn("ctr", ratio("likes", "views"))
    )


def percentiles(values: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], ranges: int = 128) -> DataFrame:
    """Per ``keys`` group the exact percentiles of the non-NULL values, in an array
    ``percentiles``: interpolated between sorted values at position q * (n - 1).

    Equal values are counted first.  Approximate quantiles cut each group into
    ``ranges`` that are ranked apart, so no task holds a group."""
    keys = list(keys)
    v = values.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_x"))
    cuts = v.groupBy(*keys).agg(F.percentile_approx("_x", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("_cuts"))
    counts = join_on_keys(v.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c")), cuts, keys)
    counts = counts.select(*keys, "_x", "_c", F.size(F.filter("_cuts", lambda cut: cut < F.col("_x"))).alias("_range"))
    sizes = counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_size"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*keys, "_range", F.sum("_size").over(group).alias("_n"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    smaller = Window.partitionBy(*keys, "_range").orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    ranked = join_on_keys(counts.withColumn("_smaller", F.coalesce(F.sum("_c").over(smaller), F.lit(0))), sizes, [*keys, "_range"])
    # The value at a position is the largest one with no more values below it.
    at = lambda position: F.max(F.when(F.col("_before") + F.col("_smaller") <= position, F.col("_x")))
    places = [F.lit(float(q)) * (F.col("_n") - 1) for q in qs]
    found = ranked.groupBy(*keys).agg(
        *[at(F.floor(p)).alias(f"_lo{i}") for i, p in enumerate(places)],
        *[at(F.ceil(p)).alias(f"_hi{i}") for i, p in enumerate(places)],
        *[F.max(p - F.floor(p)).alias(f"_part{i}") for i, p in enumerate(places)],
    )
    between = [F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_part{i}") for i in range(len(places))]
    return found.select(*keys, F.array(*between).alias("percentiles"))


def arm_summary(units: DataFrame, metric: str = "ctr") -> DataFrame:
    """Per arm: units, share of units, and over non-NULL ``metric``: n, mean,
    sample deviation, min, interpolated quartiles and max."""
    m = F.col(metric)
    per_arm = units.groupBy("exp_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(m).alias("n"),
        F.avg(m).alias("mean"),
        F.stddev_samp(m).alias("sd"),
        F.min(m).alias("min"),
        F.max(m).alias("max"),
    )
    per_arm = join_on_keys(per_arm, percentiles(units, ["exp_group"], metric, [0.25, 0.5, 0.75]), ["exp_group"], "left")
    total = units.agg(F.count(F.lit(1))).scalar()
    return per_arm.select(
        "exp_group",
        "users",
        ratio(F.col("users"), total).alias("share_users"),
        "n",
        "mean",
        "sd",
        "min",
        *[F.col("percentiles")[i].alias(q) for i, q in enumerate(("q25", "median", "q75"))],
        "max",
    )


def arm_quantiles_approx(
    units: DataFrame, metric: str = "ctr", qs: Sequence[float] = tuple(i / 10 for i in range(1, 10)), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``metric`` per arm from mergeable sketches
    (rank error about 1 / accuracy)."""
    approx = units.where(F.col(metric).isNotNull()).groupBy("exp_group").agg(
        F.percentile_approx(metric, list(qs), accuracy).alias("vals")
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return approx.select(
        "exp_group", F.inline(F.arrays_zip(qarr.alias("q"), F.col("vals").alias("ctr_q")))
    ).select("exp_group", F.col("q").cast("double").alias("q"), F.col("ctr_q").cast("double").alias("ctr_q"))


def histogram(values: DataFrame, value: str, group: str, bins: int = 50, lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    """Equal-width histogram per ``group`` on edges shared by all groups.

    Bin b holds lo + b*w <= x < lo + (b+1)*w; x = hi falls in the last bin,
    and all values fall in bin 0 when hi = lo.  Empty bins are included."""
    v = values.where(F.col(value).isNotNull())
    if lo is None or hi is None:
        bounds = v.agg(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
        lo = bounds["lo"] if lo is None else lo
        hi = bounds["hi"] if hi is None else hi
    width = (hi - lo) / F.lit(bins)
    b = F.when(hi > lo, F.least(F.floor((F.col(value) - lo) / width).cast("int"), F.lit(bins - 1))).otherwise(0)
    counts = v.groupBy(group, b.alias("bin")).agg(F.count(F.lit(1)).alias("users"))
    grid = v.select(group).distinct().select(group, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = grid.join(counts, [group, "bin"], "left")
    return full.select(
        group,
        F.col("bin").cast("int").alias("bin"),
        (lo + F.col("bin") * width).alias("bin_lo"),
        (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
    )


def welch_test(values: DataFrame, by: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Welch's t-test per ``by`` group on rows labelled side 'control' or
    'treatment'; NULL values are left out.  Returns n, mean, t, df and p."""
    v = values.where(F.col(value).isNotNull())

    def of(side: str) -> Column:
        return F.when(F.col("side") == side, F.col(value))

    # Both arms' moments in one aggregation, a single shuffle for all groups.
    per = v.groupBy(*by).agg(
        *[
            agg(of(side)).alias(f"{name}_{side}")
            for side in (CONTROL, TREATMENT)
            for name, agg in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))
        ]
    )
    return welch_from_moments(per, by)


def welch_from_moments(per: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Welch's t-test from each side's count, mean and sample variance, in columns
    ``n_``, ``mean_`` and ``var_`` followed by 'control' or 'treatment'."""
    n_c = F.coalesce(F.col("n_control"), F.lit(0)).cast("bigint")
    n_t = F.coalesce(F.col("n_treatment"), F.lit(0)).cast("bigint")
    w = welch_columns(n_c.cast("double"), F.col("mean_control"), F.col("var_control"), n_t.cast("double"), F.col("mean_treatment"), F.col("var_treatment"))
    return per.select(
        *by,
        n_c.alias("n_control"),
        n_t.alias("n_treatment"),
        F.col("mean_control"),
        F.col("mean_treatment"),
        w["t"].alias("t"),
        w["df"].alias("df"),
    ).withColumn("p_value", student_t_two_sided("t", "df"))


def _less_than_counts(counts: DataFrame, keys: Sequence[str], value: str, count: str, buckets: int) -> DataFrame:
    """Add ``below``: the total ``count`` of rows with a smaller ``value`` in the
    same ``keys`` group.

    A running sum over the whole group would run in one task.  Values are cut
    into equal-width ranges per group; range totals get a running sum (at most
    ``buckets`` rows per group) and each range its own running sum."""
    keys = list(keys)
    if keys:
        # One row per test group (arm pairs, segments, metrics): broadcast,
        # since a shuffle join on so few keys would gather each group's values
        # in one partition.
        bounds = counts.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
        c, lo, hi = join_on_keys(counts, F.broadcast(bounds), keys), F.col("_lo"), F.col("_hi")
    else:
        bounds = counts.agg(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
        c, lo, hi = counts, bounds["lo"], bounds["hi"]
    span = hi - lo
    rng = F.when(span > 0, F.least(F.floor((F.col(value) - lo) / span * buckets).cast("int"), F.lit(buckets - 1))).otherwise(0)
    c = c.withColumn("_rng", rng)
    totals = c.groupBy(*keys, "_rng").agg(F.sum(count).alias("_tot"))
    before = Window.partitionBy(*keys).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_rng", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*keys, "_rng").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_within", F.coalesce(F.sum(count).over(inner), F.lit(0)))
    c = join_on_keys(c, F.broadcast(offsets), [*keys, "_rng"])
    out = c.withColumn("below", F.col("_offset") + F.col("_within"))
    return out.drop("_rng", "_within", "_offset", *(["_lo", "_hi"] if keys else []))


def mann_whitney_test(values: DataFrame, by: Sequence[str] = (), value: str = "value", range_buckets: int = 1024) -> DataFrame:
    """Mann-Whitney U per ``by`` group on rows labelled 'control'/'treatment':
    average ranks for ties, tie-corrected variance, continuity-corrected z and
    two-sided normal p.  U is that of the control."""
    v = values.where(F.col(value).isNotNull())
    counts = v.groupBy(*by, value).agg(
        F.count_if(F.col("side") == CONTROL).alias("c_n"),
        F.count_if(F.col("side") == TREATMENT).alias("t_n"),
    ).withColumn("cnt", F.col("c_n") + F.col("t_n"))
    ranked = _less_than_counts(counts, by, value, "cnt", range_buckets)
    avg_rank = F.col("below").cast("double") + (F.col("cnt").cast("double") + 1) / 2
    cnt = F.col("cnt").cast("double")
    per = ranked.groupBy(*by).agg(
        F.sum("c_n").alias("n_control"),
        F.sum("t_n").alias("n_treatment"),
        F.sum(F.col("c_n") * avg_rank).alias("rank_sum"),
        F.sum(cnt * cnt * cnt - cnt).alias("ties"),
    )
    mw = mann_whitney_columns(F.col("n_control"), F.col("n_treatment"), F.col("rank_sum"), F.col("ties"))
    return per.select(
        *by,
        F.col("n_control").cast("bigint").alias("n_control"),
        F.col("n_treatment").cast("bigint").alias("n_treatment"),
        mw["u"].alias("u"),
        mw["z"].alias("z"),
    ).withColumn("p_value", normal_two_sided("z"))


def arm_pairs(arms: Sequence[int]) -> list[tuple[int, int]]:
    """Every (control, treatment) pair with control < treatment."""
    return list(combinations(sorted(arms), 2))


def label_pairs(units: DataFrame, pairs: Sequence[tuple[int, int]], value: Column | str) -> DataFrame:
    """Rows ``(control, treatment, side, value)``: each unit once for every
    pair its arm belongs to (at most arms - 1 copies)."""
    arm = F.col("exp_group")
    entries = [
        F.when(arm == F.lit(a), F.struct(F.lit(c).alias("control"), F.lit(t).alias("treatment"), F.lit(side).alias("side")))
        for c, t in pairs
        for a, side in ((c, CONTROL), (t, TREATMENT))
    ]
    val = F.col(value) if isinstance(value, str) else value
    return units.select(F.inline(F.filter(F.array(*entries), lambda x: x.isNotNull())), val.alias("value"))


def welch_all_pairs(units: DataFrame, pairs: Sequence[tuple[int, int]], metric: str = "ctr") -> DataFrame:
    return welch_test(label_pairs(units, pairs, metric), by=["control", "treatment"])


def mann_whitney_all_pairs(units: DataFrame, pairs: Sequence[tuple[int, int]], metric: str = "ctr") -> DataFrame:
    return mann_whitney_test(label_pairs(units, pairs, metric), by=["control", "treatment"])


def arm_global_ratio(units: DataFrame, num: str = "likes", den: str = "views") -> DataFrame:
    """Per arm: summed ``num`` and ``den`` and their ratio (NULL for a zero sum)."""
    return (
        units.groupBy("exp_group")
        .agg(F.sum(num).cast("bigint").alias(num), F.sum(den).cast("bigint").alias(den))
        .withColumn("global_ctr", ratio(num, den))
    )


def smoothed_ratio(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """Add ``smoothed_ctr`` = (likes + alpha*g) / (views + alpha), g being the
    unit's own arm's global CTR; defined for units without views too."""
    # One entry per arm, looked up through a scalar subquery: joining on the
    # arm would send all of an arm's units to one partition.
    per_arm = arm_global_ratio(units)
    g_by_arm = per_arm.agg(F.map_from_entries(F.collect_list(F.struct("exp_group", "global_ctr")))).scalar()
    g = F.element_at(g_by_arm, F.col("exp_group"))
    return units.withColumn("smoothed_ctr", (F.col("likes") + F.lit(alpha) * g) / (F.col("views") + F.lit(alpha)))


def linearize(units: DataFrame, control: int) -> DataFrame:
    """Add ``linearized`` = likes - g * views with g the control arm's global CTR."""
    g = units.where(F.col("exp_group") == control).agg(ratio(F.sum("likes"), F.sum("views"))).scalar()
    return units.withColumn("linearized", F.col("likes") - g * F.col("views"))


def linearization_sensitivity(units: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Per pair: Welch on non-NULL ctr beside Welch on likes linearized by the
    pair's control CTR, over all units of both arms."""
    lab = units.select(
        "likes",
        "views",
        "ctr",
        F.inline(
            F.filter(
                F.array(
                    *[
                        F.when(F.col("exp_group") == F.lit(a), F.struct(F.lit(c).alias("control"), F.lit(t).alias("treatment"), F.lit(side).alias("side")))
                        for c, t in pairs
                        for a, side in ((c, CONTROL), (t, TREATMENT))
                    ]
                ),
                lambda x: x.isNotNull(),
            )
        ),
    )
    g = lab.where(F.col("side") == CONTROL).groupBy("control", "treatment").agg(
        ratio(F.sum("likes"), F.sum("views")).alias("_g")
    )
    lab = lab.join(F.broadcast(g), ["control", "treatment"], "left")
    long = lab.select(
        "control",
        "treatment",
        "side",
        F.inline(
            F.array(
                F.struct(F.lit("ctr").alias("metric"), F.col("ctr").alias("value")),
                F.struct(
                    F.lit("linearized_likes").alias("metric"),
                    (F.col("likes") - F.col("_g") * F.col("views")).alias("value"),
                ),
            )
        ),
    )
    return welch_test(long, by=["control", "treatment", "metric"])


def poisson_bootstrap(units: DataFrame, replicates: int = 2000, seed: int = 0) -> DataFrame:
    """Per replicate and arm: sum(w*likes) / sum(w*views), w ~ Poisson(1) per unit.

    The weights of n units with equal likes and views sum to a Poisson(n) draw, so
    units are counted per (likes, views) first, and the work grows with the
    distinct pairs.  Each pair's draws come from a hash of the seed, the arm and
    the pair, so the result does not depend on partitioning.  Tasks return one
    row per replicate and arm."""
    pairs = units.groupBy("exp_group", "likes", "views").agg(F.count(F.lit(1)).alias("n"))
    draw = F.xxhash64(F.lit(int(seed)).cast("bigint"), "exp_group", "likes", "views")

    def weigh(batches):
        import numpy as np
        import pyarrow as pa

        sums = {}
        for batch in batches:
            for arm, likes, views, n, draw in zip(*(c.to_pylist() for c in batch.columns)):
                weights = np.random.default_rng(draw % (1 << 64)).poisson(n, replicates)
                sums[arm] = sums.get(arm, 0) + np.outer((likes, views), weights)
        for arm, (likes, views) in sums.items():
            arms = pa.array([arm] * replicates, pa.int32())
            yield pa.record_batch([pa.array(np.arange(replicates, dtype=np.int32)), arms, pa.array(likes), pa.array(views)], ["replicate", "exp_group", "likes", "views"])

    weighted = pairs.select("exp_group", "likes", "views", "n", draw.alias("draw")).mapInArrow(
        weigh, "replicate int, exp_group int, likes long, views long"
    )
    return weighted.groupBy("replicate", "exp_group").agg(ratio(F.sum("likes"), F.sum("views")).alias("ctr"))


def bootstrap_difference(replicates: DataFrame, control: int, treatment: int, level: float = 0.95) -> DataFrame:
    """Treatment minus control per replicate, summarised: replicates used, mean,
    percentile interval and share above zero."""
    per = replicates.groupBy("replicate").agg(
        F.max(F.when(F.col("exp_group") == control, F.col("ctr"))).alias("c"),
        F.max(F.when(F.col("exp_group") == treatment, F.col("ctr"))).alias("t"),
    )
    diff = per.where(F.col("c").isNotNull() & F.col("t").isNotNull()).select((F.col("t") - F.col("c")).alias("d"))
    a = (1 - level) / 2
    return diff.agg(
        F.count(F.lit(1)).alias("replicates"),
        F.avg("d").alias("mean_diff"),
        F.percentile("d", [a, 1 - a]).alias("ci"),
        F.avg((F.col("d") > 0).cast("double")).alias("share_positive"),
    ).select("replicates", "mean_diff", F.col("ci")[0].alias("lo"), F.col("ci")[1].alias("hi"), "share_positive")


def exact_quantile(values: DataFrame, keys: Sequence[str], value: str, q: float) -> DataFrame:
    """Per ``keys`` group: the non-NULL value at zero-based index floor(q*n) of
    the sorted values.  Works on counts of distinct values, so a group is
    never buffered row by row."""
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy(*keys)
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = counts.select(
        *keys, value, "_c", F.sum("_c").over(w_all).alias("_n"), F.sum("_c").over(w_run).alias("_upto")
    )
    idx = F.floor(F.col("_n") * F.lit(q))
    hit = c.where((F.col("_upto") - F.col("_c") <= idx) & (idx < F.col("_upto")))
    return hit.groupBy(*keys).agg(F.min(value).alias("quantile"))


def bucketize(units: DataFrame, buckets: int = 50, q: float = 0.9) -> DataFrame:
    """Per arm and hash bucket of users: units, ratio-of-sums CTR and the exact
    ``q`` quantile of user CTR (index floor(q*n))."""
    b = units.withColumn("bucket", unsigned_xxhash64_mod("user_id", buckets))
    sums = b.groupBy("exp_group", "bucket").agg(
        F.count(F.lit(1)).alias("users"), ratio(F.sum("likes"), F.sum("views")).alias("bucket_ctr")
    )
    qv = exact_quantile(b, ["exp_group", "bucket"], "ctr", q).withColumnRenamed("quantile", "ctr9")
    return sums.join(qv, ["exp_group", "bucket"], "left").select("exp_group", "bucket", "users", "bucket_ctr", "ctr9")


def side_of(control: int, treatment: int) -> Column:
    arm = F.col("exp_group")
    return F.when(arm == control, F.lit(CONTROL)).when(arm == treatment, F.lit(TREATMENT))


def two_arm_values(df: DataFrame, control: int, treatment: int, value: str) -> DataFrame:
    return df.where(F.col("exp_group").isin(control, treatment)).select(
        side_of(control, treatment).alias("side"), F.col(value).alias("value")
    )


def numbered_units(units: DataFrame, buckets: int = 1024) -> DataFrame:
    """Add ``number``: each arm's units from 0 without gaps, in an order that
    depends on user_id alone.  Units are numbered within hash buckets, so no
    task holds an arm; the buckets' offsets are at most ``buckets`` rows an arm."""
    u = units.withColumn("_b", F.pmod(F.xxhash64("user_id"), F.lit(buckets)))
    before = Window.partitionBy("exp_group").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = u.groupBy("exp_group", "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = offsets.select("exp_group", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inner = Window.partitionBy("exp_group", "_b").orderBy("user_id")
    u = u.withColumn("_r", F.row_number().over(inner) - 1).join(F.broadcast(offsets), ["exp_group", "_b"])
    return u.withColumn("number", F.col("_before") + F.col("_r")).drop("_b", "_r", "_before")


def resample_units(units: DataFrame, arms: Sequence[int], iterations: int, n: int, seed: int) -> DataFrame:
    """Per iteration, ``n`` units of each arm drawn uniformly without
    replacement: rows ``(iteration, exp_group, user_id, ctr)``.

    For where the sampled users themselves are wanted; ``resampled_moments`` is
    cheaper for tests.  Each arm's units are numbered once.  An iteration draws ``n`` distinct
    numbers and looks the units up, so the work grows with the samples and not
    with iterations x users.

    Raises ValueError when n exceeds an arm's units.  The draw depends only on
    the seed, never on partitioning."""
    sizes = {r[0]: r[1] for r in units.groupBy("exp_group").count().collect()}
    for a in arms:
        if sizes.get(a, 0) < n:
            raise ValueError(f"sample size {n} exceeds the {sizes.get(a, 0)} units of arm {a}")

    def draw(iteration, arm):
        import numpy as np
        import pyarrow as pa

        return pa.array([
            np.random.default_rng([seed, i, a]).choice(sizes[a], n, replace=False, shuffle=False)
            for i, a in zip(iteration.to_pylist(), arm.to_pylist())
        ], pa.list_(pa.int64()))

    arm = F.explode(F.array(*[F.lit(a) for a in arms])).alias("exp_group")
    grid = units.sparkSession.range(iterations).select(F.col("id").cast("int").alias("iteration"), arm)
    numbers = F.arrow_udf(draw, "array<long>")("iteration", "exp_group")
    drawn = grid.select("iteration", "exp_group", F.explode(numbers).alias("number"))
    picked = numbered_units(units.where(F.col("exp_group").isin(*arms)).select("exp_group", "user_id", "ctr"))
    return drawn.join(picked, ["exp_group", "number"]).select("iteration", "exp_group", "user_id", "ctr")


def resampled_moments(units: DataFrame, arms: Sequence[int], iterations: int, n: int, seed: int, bucket_units: int = 1_000_000) -> DataFrame:
    """Per iteration and arm, what the CTRs of ``n`` units drawn uniformly without
    replacement add up to: rows ``(iteration, exp_group, n, mean, var)``.

    No sampled unit is moved.  An arm lies in hash buckets of about
    ``bucket_units``; how many units an iteration takes from each follows the
    hypergeometric law, which every task draws alike from the buckets' sizes,
    and each bucket then samples its own share.

    Raises ValueError when n exceeds an arm's units.  The draw depends only on
    the seed and ``bucket_units``, never on partitioning."""
    units = units.where(F.col("exp_group").isin(*arms)).select("exp_group", "user_id", F.col("ctr").cast("double").alias("ctr"))
    totals = {r[0]: r[1] for r in units.groupBy("exp_group").count().collect()}
    for a in arms:
        if totals.get(a, 0) < n:
            raise ValueError(f"sample size {n} exceeds the {totals.get(a, 0)} units of arm {a}")
    buckets = max(1, -(-max(totals.values()) // bucket_units))
    dealt = units.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int"))
    sizes = {a: [0] * buckets for a in arms}
    for r in dealt.groupBy("exp_group", "bucket").count().collect():
        sizes[r.exp_group][r.bucket] = r["count"]

    def sample(bucket):
        import numpy as np
        import pyarrow as pa

        arm, b = bucket["exp_group"][0].as_py(), bucket["bucket"][0].as_py()
        values = bucket.sort_by([("user_id", "ascending"), ("ctr", "ascending")])["ctr"].to_numpy()
        law = np.random.default_rng([seed, arm])
        takes = law.multivariate_hypergeometric(sizes[arm], n, size=iterations, method="marginals")[:, b]
        some = np.flatnonzero(takes)
        rng = np.random.default_rng([seed, arm, b])
        out = np.empty((5, len(some)))
        for i, k in enumerate(takes[some].tolist()):
            x = values[rng.choice(len(values), k, replace=False, shuffle=False)]
            out[:, i] = k, x.mean(), ((x - x.mean()) ** 2).sum(), x.min(), x.max()
        taken = {"n": pa.array(out[0].astype(np.int64)), **dict(zip(["mean", "squares", "lo", "hi"], out[1:]))}
        return pa.table({"iteration": some.astype(np.int32), "exp_group": np.full(len(some), arm, np.int32), **taken})

    schema = "iteration int, exp_group int, n long, mean double, squares double, lo double, hi double"
    shares = dealt.groupBy("exp_group", "bucket").applyInArrow(sample, schema)
    total, mean = F.sum("n"), F.sum(F.col("n") * F.col("mean")) / F.sum("n")
    squares = F.sum(F.col("squares") + F.col("n") * F.col("mean") * F.col("mean")) - total * mean * mean
    # Equal values have no variance, whatever rounding leaves of the sums.
    var = F.when(F.min("lo") == F.max("hi"), 0.0).otherwise(F.greatest(squares, F.lit(0.0)) / (total - 1))
    return shares.groupBy("iteration", "exp_group").agg(total.alias("n"), mean.alias("mean"), var.alias("var"))


def aa_pvalues(samples: DataFrame, control: int, treatment: int) -> DataFrame:
    """Welch's p per iteration of ``resample_units`` or ``resampled_moments``
    output, control first."""
    sides = ((CONTROL, control), (TREATMENT, treatment))
    if "ctr" in samples.columns:
        vals = samples.select("iteration", side_of(control, treatment).alias("side"), F.col("ctr").alias("value"))
        tests = welch_test(vals, by=["iteration"])
    else:
        of = lambda arm, m: F.max(F.when(F.col("exp_group") == arm, F.col(m)))
        per = samples.groupBy("iteration").agg(*[of(arm, m).alias(f"{m}_{side}") for side, arm in sides for m in ("n", "mean", "var")])
        tests = welch_from_moments(per, ["iteration"])
    return tests.select(
        F.col("iteration").cast("int").alias("iteration"),
        F.col("mean_control").alias(f"mean_{control}"),
        F.col("mean_treatment").alias(f"mean_{treatment}"),
        "p_value",
    )


def pvalue_histogram(pvalues: DataFrame, bins: int = 50) -> DataFrame:
    """Counts of p in ``bins`` equal bins on [0, 1]; p = 1 in the last bin."""
    b = F.least(F.floor(F.col("p_value") * bins).cast("int"), F.lit(bins - 1))
    counts = pvalues.where(F.col("p_value").isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = pvalues.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("bin_lo"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
    )


def false_positive_rate(pvalues: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Iterations and the percentage of them with p <= alpha; an undefined p is
    none of those."""
    return pvalues.agg(
        F.count(F.lit(1)).alias("iterations"),
        (F.lit(100.0) * F.count_if(F.col("p_value") <= alpha) / F.nullif(F.count(F.lit(1)), F.lit(0))).alias("false_positive_pct"),
    )


def cuped_test(units: DataFrame, before: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Welch's test per pair of arms on ``ctr`` adjusted by each user's CTR of an
    earlier period (``before``: user_id, x), which removes what was different
    between users all along.  Users without an earlier CTR are not adjusted."""
    v = label_pairs(units.where(F.col("ctr").isNotNull()).join(before, "user_id", "left"), pairs, F.struct("ctr", "x"))
    v = v.select("control", "treatment", "side", F.col("value.ctr").alias("y"), F.col("value.x").alias("x"))
    by = ["control", "treatment"]
    both = F.when(F.col("x").isNotNull(), F.col("y"))
    fit = v.groupBy(*by).agg(
        F.avg("x").alias("m"), F.try_divide(F.covar_samp("x", both), F.nullif(F.var_samp("x"), F.lit(0.0))).alias("theta")
    ).withColumn("theta", F.coalesce("theta", F.lit(0.0)))
    adjusted = v.join(F.broadcast(fit), by).withColumn(  # one row per pair
        "value", F.col("y") - F.coalesce(F.col("theta") * (F.col("x") - F.col("m")), F.lit(0.0))
    )
    spread = adjusted.groupBy(*by).agg(
        F.max("theta").alias("theta"), F.try_divide(F.var_samp("value"), F.nullif(F.var_samp("y"), F.lit(0.0))).alias("variance_ratio")
    )
    return welch_test(adjusted, by=by).join(spread, by)


def with_holm(tests: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``p_adjusted``: ``p_value`` by Holm's correction for all tests of a ``by``
    group.  Undefined p-values don't count; ``order`` settles ties."""
    whole, rank = Window.partitionBy(*by), Window.partitionBy(*by).orderBy(F.col("p_value").asc_nulls_last(), *order)
    step = F.least(F.lit(1.0), (F.count("p_value").over(whole) - F.row_number().over(rank) + 1) * F.col("p_value"))
    return tests.withColumn("_s", step).withColumn("p_adjusted", F.when(F.col("p_value").isNotNull(), F.max("_s").over(rank))).drop("_s")


def scorecard(units: DataFrame, metrics: Sequence[str], pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Per pair of arms and metric: means, lift in percent, Welch's test, and the
    p-value by Holm's correction for testing all metrics of the pair."""
    long = units.unpivot(["exp_group", "user_id"], list(metrics), "metric", "v")
    labelled = label_pairs(long, pairs, F.struct("metric", F.col("v").cast("double").alias("v")))
    tests = welch_test(labelled.select("control", "treatment", "side", "value.metric", F.col("value.v").alias("value")), by=["control", "treatment", "metric"])
    lift = F.try_divide(F.col("mean_treatment") - F.col("mean_control"), F.col("mean_control")) * 100
    return with_holm(tests.withColumn("lift_pct", lift), ["control", "treatment"], ["metric"])


def split_balance(units: DataFrame, attributes: Sequence[str], arms: Sequence[int]) -> DataFrame:
    """Chi-squared tests of a user split: are the arms equally large, and is each
    attribute spread over them alike?  NULL is a value of its own."""
    values = F.array(F.struct(F.lit("arm_size").alias("dimension"), F.lit(None).cast("string").alias("value")),
                     *[F.struct(F.lit(a).alias("dimension"), F.col(a).cast("string").alias("value")) for a in attributes])
    cells = units.select("exp_group", F.inline(values)).groupBy("dimension", "value", "exp_group").agg(F.count(F.lit(1)).alias("o"))
    # From here on one row per attribute value and arm.
    tables = cells.groupBy("dimension", "value").agg(F.sum("o").alias("v"), *[F.coalesce(F.sum(F.when(F.col("exp_group") == a, F.col("o"))), F.lit(0)).alias(f"a{a}") for a in arms])
    whole = Window.partitionBy("dimension")
    n = F.sum("v").over(whole)
    size = F.col("dimension") == "arm_size"
    terms, used = F.lit(0.0), F.lit(0)
    for a in arms:
        o, arm = F.col(f"a{a}"), F.sum(f"a{a}").over(whole)
        e = F.when(size, n / len(arms)).otherwise(arm * F.col("v") / n)
        terms = terms + F.coalesce(F.try_divide((o - e) * (o - e), e), F.lit(0.0))
        used = used + (arm > 0).cast("int")
    rows = tables.select("dimension", n.alias("units"), terms.alias("t"), used.alias("used"))
    df = F.when(F.col("dimension") == "arm_size", len(arms) - 1).otherwise((F.max("used") - 1) * (F.count(F.lit(1)) - 1))
    out = rows.groupBy("dimension").agg(F.max("units").alias("units"), F.sum("t").alias("chi2"), df.cast("int").alias("df"))
    return out.withColumn("p_value", chi_squared_upper("chi2", "df"))
