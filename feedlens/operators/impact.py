"""Intervention analysis of daily series: the level before and during a
period, and the effect against a counterfactual built from the pre-period
alone (no control series).

The counterfactual is a local-level model: a Kalman filter over the
pre-period, with the signal-to-noise ratio chosen on a grid by likelihood.
How far such forecasts miss when nothing happens shows in the log itself: the
same forecast is made at every earlier date, and the intervals are as wide as
those errors ask for.  Where the log starts with the pre-period, the model's
own variance has to do: with level variance P, level noise q and observation
noise r, day h has variance P + h*q + r and the sum of H days
H^2*P + q*H(H+1)(2H+1)/6 + H*r.  Each series is one group of at most the
span's days, fitted through ``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Z95 = 1.959963984540054


def _in(day: str, a: date | str, b: date | str):
    return F.col(day).between(F.lit(str(a)).cast("date"), F.lit(str(b)).cast("date"))


def pre_post_change(series: DataFrame, pre: tuple, post: tuple, keys: Sequence[str] = ("metric",), with_days: bool = False) -> DataFrame:
    """Per series: mean over the pre and post days with a value, their
    difference, the cumulative difference over post days and the relative
    change in percent (NULL when the pre mean is 0)."""
    v = series.where(F.col("value").isNotNull())
    pre_c, post_c = _in("day", *pre), _in("day", *post)
    agg = v.where(pre_c | post_c).groupBy(*keys).agg(
        F.count_if(pre_c).alias("pre_days"),
        F.count_if(post_c).alias("post_days"),
        F.avg(F.when(pre_c, F.col("value"))).alias("pre_mean"),
        F.avg(F.when(post_c, F.col("value"))).alias("post_mean"),
        F.sum(F.when(post_c, F.col("value"))).alias("post_sum"),
    )
    out = agg.where((F.col("pre_days") > 0) & (F.col("post_days") > 0)).select(
        *keys,
        F.col("pre_days").cast("int").alias("pre_days"),
        F.col("post_days").cast("int").alias("post_days"),
        "pre_mean",
        "post_mean",
        (F.col("post_mean") - F.col("pre_mean")).alias("abs_change"),
        (F.col("post_sum") - F.col("post_days") * F.col("pre_mean")).alias("cumulative_change"),
        (F.try_divide(F.col("post_mean") - F.col("pre_mean"), F.nullif(F.col("pre_mean"), F.lit(0.0))) * 100.0).alias("rel_change_pct"),
    )
    return out if with_days else out.drop("pre_days", "post_days")


def student_t_bound(df: int, z: float = Z95) -> float:
    """Where Student's t with ``df`` >= 3 degrees of freedom has the tail that the
    normal distribution has at ``z`` (Cornish-Fisher expansion, within 1%)."""
    terms = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    ]
    return z + sum(t / df**k for k, t in enumerate(terms, 1))


def _local_level_function(key_names: Sequence[str], pre: tuple, post: tuple, z: float, mode: str, out_cols: Sequence[str]):
    pre0, pre1 = (date.fromisoformat(str(d)) for d in pre)
    post0, post1 = (date.fromisoformat(str(d)) for d in post)

    def run(pdf):
        import math

        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("day")
        days = list(pdf["day"])
        vals = pdf["value"].to_numpy(dtype=float)
        pre_y = np.array([v for d, v in zip(days, vals) if pre0 <= d <= pre1 and not math.isnan(v)])
        post_rows = [(d, v) for d, v in zip(days, vals) if post0 <= d <= post1 and not math.isnan(v)]
        key = {k: pdf[k].iloc[0] for k in key_names}
        if len(pre_y) == 0 or not post_rows:
            return pd.DataFrame(columns=list(out_cols))
        ratios = np.array([0.0, 0.001, 0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0, 100.0])

        def fit(ys):
            # Local level with r = 1, all ratios at once: the ratio of the largest
            # likelihood, the final level, its variance and the noise.
            lvl, p = np.full(len(ratios), ys[0]), np.ones(len(ratios))
            errors, variances = np.zeros((2, len(ys) - 1, len(ratios)))
            for i, y in enumerate(ys[1:]):
                variances[i] = p + ratios + 1.0
                errors[i] = y - lvl
                k = (p + ratios) / variances[i]
                lvl = lvl + k * errors[i]
                p = (p + ratios) * (1 - k)
            noise = (errors**2 / variances).sum(axis=0) / max(1, len(errors))
            if len(errors) == 0 or noise[0] <= 0:
                return ratios[0], lvl[0], p[0], 0.0
            likelihood = -0.5 * (np.log(variances * noise).sum(axis=0) + len(errors))
            i = int(np.argmax(likelihood > likelihood.max() - 1e-12))
            return ratios[i], lvl[i], p[i], float(noise[i])

        ratio, lvl, p_scaled, r = fit(pre_y)

        # The errors of the same forecast when both periods lie some days earlier.
        known = {d: v for d, v in zip(days, vals) if not math.isnan(v)}
        first, length = min(known), (post1 - post0).days + 1
        placebos = []
        for back in range(length, (pre0 - first).days + 1):
            shift = timedelta(days=back)
            before = [known[d] for d in sorted(known) if pre0 <= d + shift <= pre1]
            if before:
                level = fit(np.array(before))[1]
                placebos.append([known.get(d - shift, math.nan) - level for d, _ in post_rows])
        placebos = np.array(placebos).reshape(-1, len(post_rows))
        placebos = placebos[~np.isnan(placebos).any(axis=1)]
        spans = min((post0 - first).days // length, len(placebos))
        q, big_p = ratio * r, p_scaled * r
        out = []
        cum_a = cum_p = 0.0
        # Uncertainty grows with the calendar days since the pre-period, gaps included.
        steps = [max(1, (d - pre1).days) for d, _ in post_rows]
        if spans >= 3:
            z_used = student_t_bound(spans, z)
            day_sd = np.sqrt((placebos**2).mean(axis=0))
        else:
            z_used = z
            day_sd = [math.sqrt(max(big_p + h * q + r, 0.0)) for h in steps]
        for sd, (d, a) in zip(day_sd, post_rows):
            cum_a += a
            cum_p += lvl
            out.append((d, a, lvl, lvl - z_used * sd, lvl + z_used * sd, a - lvl, cum_a - cum_p))
        hn = len(post_rows)
        if mode == "path":
            rows = [dict(key, day=d, actual=a, predicted=pr, predicted_lower=lo, predicted_upper=hi,
                         point_effect=e, cumulative_effect=ce) for d, a, pr, lo, hi, e, ce in out]
            return pd.DataFrame(rows)
        shared = sum(h * (2 * (hn - i) - 1) for i, h in enumerate(steps))
        var_sum = (placebos.sum(axis=1) ** 2).mean() if spans >= 3 else hn * hn * big_p + q * shared + hn * r
        sd_sum = math.sqrt(max(var_sum, 0.0))
        actual_sum = sum(a for _, a in post_rows)
        pred_sum = hn * lvl
        eff_sum = actual_sum - pred_sum
        lo_sum, hi_sum = eff_sum - z_used * sd_sum, eff_sum + z_used * sd_sum
        row = dict(
            key, pre_days=len(pre_y), post_days=hn,
            actual_avg=actual_sum / hn, predicted_avg=lvl, abs_effect_avg=eff_sum / hn,
            abs_effect_lower=lo_sum / hn, abs_effect_upper=hi_sum / hn,
            rel_effect_pct=(eff_sum / pred_sum * 100.0) if pred_sum != 0 else None,
            actual_cum=actual_sum, predicted_cum=pred_sum, abs_effect_cum=eff_sum,
            abs_effect_cum_lower=lo_sum, abs_effect_cum_upper=hi_sum,
            excludes_zero=bool(lo_sum > 0 or hi_sum < 0),
            signal_to_noise=ratio, placebos=len(placebos),
        )
        return pd.DataFrame([row])

    return run


EFFECT_FIELDS = [
    T.StructField("pre_days", T.IntegerType()),
    T.StructField("post_days", T.IntegerType()),
    T.StructField("actual_avg", T.DoubleType()),
    T.StructField("predicted_avg", T.DoubleType()),
    T.StructField("abs_effect_avg", T.DoubleType()),
    T.StructField("abs_effect_lower", T.DoubleType()),
    T.StructField("abs_effect_upper", T.DoubleType()),
    T.StructField("rel_effect_pct", T.DoubleType()),
    T.StructField("actual_cum", T.DoubleType()),
    T.StructField("predicted_cum", T.DoubleType()),
    T.StructField("abs_effect_cum", T.DoubleType()),
    T.StructField("abs_effect_cum_lower", T.DoubleType()),
    T.StructField("abs_effect_cum_upper", T.DoubleType()),
    T.StructField("excludes_zero", T.BooleanType()),
    T.StructField("signal_to_noise", T.DoubleType()),
    T.StructField("placebos", T.IntegerType()),
]
PATH_FIELDS = [
    T.StructField("day", T.DateType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()),
    T.StructField("predicted_lower", T.DoubleType()),
    T.StructField("predicted_upper", T.DoubleType()),
    T.StructField("point_effect", T.DoubleType()),
    T.StructField("cumulative_effect", T.DoubleType()),
]


def _run(series: DataFrame, pre: tuple, post: tuple, keys: Sequence[str], mode: str) -> DataFrame:
    hi = max(str(pre[1]), str(post[1]))
    rows = series.where(F.col("day") <= F.lit(hi).cast("date")).select(*keys, "day", F.col("value").cast("double").alias("value"))
    fields = EFFECT_FIELDS if mode == "effect" else PATH_FIELDS
    schema = T.StructType([series.schema[k] for k in keys] + fields)
    return rows.groupBy(*keys).applyInPandas(_local_level_function(list(keys), pre, post, Z95, mode, schema.fieldNames()), schema)


def intervention_effect(series: DataFrame, pre: tuple, post: tuple, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Per series: average and cumulative actual, counterfactual and effect,
    the 95% interval of the effect and whether it excludes zero."""
    return _run(series, pre, post, keys, "effect")


def intervention_path(series: DataFrame, pre: tuple, post: tuple, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Per series and post day: actual, counterfactual with its interval,
    pointwise and cumulative effect."""
    return _run(series, pre, post, keys, "path")


def placebo_test(series: DataFrame, start: date, first: date, last: date, days: int = 7, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Whether the change at ``start`` is larger than changes without a cause.

    The effect at a day is the mean of the ``days`` days from it on minus that of
    the ``days`` days before, over days with a value.  Per series: the effect at
    ``start``; ``placebos``, the days from ``first`` to ``last`` with an effect;
    ``as_large``, those whose effect is as large in size or larger; and the
    ``p_value`` (as_large + 1) / (placebos + 1).  Series without an effect at
    ``start`` are left out."""
    starts = F.filter(
        F.transform(F.sequence(F.lit(1 - days), F.lit(days)), lambda k: F.date_add("day", k)),
        lambda s: (s == F.lit(start)) | s.between(F.lit(first), F.lit(last)),
    )
    near = series.where(F.col("value").isNotNull()).select(*keys, "day", "value", F.explode(starts).alias("start"))
    side = lambda after: F.avg(F.when((F.col("day") >= F.col("start")) == F.lit(after), F.col("value")))
    effects = near.groupBy(*keys, "start").agg((side(True) - side(False)).alias("effect")).where("effect IS NOT NULL")
    own = F.col("start") == F.lit(start)
    size = F.round(F.abs("effect"), 9)
    found = effects.groupBy(*keys).agg(
        F.max(F.when(own, F.col("effect"))).alias("effect"),
        F.collect_list(F.when(~own, size)).alias("others"),
    )
    as_large = F.size(F.filter("others", lambda x: x >= size))
    return found.where("effect IS NOT NULL").select(
        *keys, "effect", F.size("others").alias("placebos"), as_large.alias("as_large"),
        ((as_large + 1) / (F.size("others") + 1)).alias("p_value"),
    )
