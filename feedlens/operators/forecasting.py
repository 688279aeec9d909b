"""Forecasting many daily series at once: activity series, regressors,
damped local-trend fits, forecasts with intervals, and rolling or expanding
backtests with their scores.

Fitting happens per (series, model[, fold]) group through ``applyInPandas``;
each group holds one short daily series, so groups stay small however many
series there are.  Forecasts are closed-form column expressions over the fitted
parameters, so predicting is a join and a projection.

The fit is deterministic (least squares plus damped exponential smoothing
chosen on a grid), not a posterior sample; intervals are analytic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import event_day
from feedlens.functions.joins import join_on_keys
from feedlens.operators.metrics import in_days

# (model number, trend shape, regressors): the six specifications.
TREND_SPECS = [
    (1, "linear", ()),
    (2, "linear", ("dau",)),
    (3, "linear", ("dau", "anomaly")),
    (4, "loglinear", ()),
    (5, "loglinear", ("dau",)),
    (6, "loglinear", ("dau", "anomaly")),
]
DAMPING = 0.8
#: Training rows that one task fits models to.
FIT_ROWS = 5000
Z95 = 1.959963984540054

FIT_FIELDS = [
    T.StructField("model", T.IntegerType()),
    T.StructField("trend", T.StringType()),
    T.StructField("regressors", T.StringType()),
    T.StructField("n_train", T.IntegerType()),
    T.StructField("first_day", T.DateType()),
    T.StructField("last_day", T.DateType()),
    T.StructField("y_mean", T.DoubleType()),
    T.StructField("y_sd", T.DoubleType()),
    T.StructField("dau_mean", T.DoubleType()),
    T.StructField("dau_sd", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("trend_coef", T.DoubleType()),
    T.StructField("coef_dau", T.DoubleType()),
    T.StructField("coef_anomaly", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("phi", T.DoubleType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("slope", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("sse", T.DoubleType()),
]


def activity_series(feed: DataFrame, messages: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Per day with feed rows in [start, end]: dau, activity (feed rows),
    actions_mes (messages with a receiver) and total_activity."""
    f = in_days(feed, start, end).groupBy(event_day("time").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    f = f.groupBy("day").agg(F.count(F.lit(1)).alias("dau"), F.sum("n").alias("activity"))
    m = (
        in_days(messages, start, end)
        .where(F.col("receiver_id").isNotNull())
        .groupBy(event_day("time").alias("day"))
        .agg(F.count(F.lit(1)).alias("actions_mes"))
    )
    out = f.join(m, "day", "left").select(
        "day", "dau", "activity", F.coalesce(F.col("actions_mes"), F.lit(0)).cast("bigint").alias("actions_mes")
    )
    return out.withColumn("total_activity", F.col("activity") + F.col("actions_mes"))


def scoped_activity_series(
    feed: DataFrame, messages: DataFrame, start: date | str, end: date | str, by: Sequence[str] = ("country", "os")
) -> DataFrame:
    """The activity series of the whole app (``scope`` 'app', ``by`` columns NULL)
    and of every combination of ``by`` values ('segment').  Each log is read
    once; it is reduced to users and days before the rows are given both scopes."""
    keys, day = ["scope", *by, "day"], event_day("time").alias("day")
    scopes = F.inline(F.array(
        F.struct(F.lit("app").alias("scope"), *[F.lit(None).cast("string").alias(c) for c in by]),
        F.struct(F.lit("segment").alias("scope"), *[F.col(c).cast("string").alias(c) for c in by]),
    ))
    n = F.count(F.lit(1)).alias("n")
    f = in_days(feed, start, end).groupBy(day, "user_id", *by).agg(n).select("day", "user_id", "n", scopes)
    f = f.groupBy(*keys, "user_id").agg(F.sum("n").alias("n"))
    f = f.groupBy(*keys).agg(F.count(F.lit(1)).alias("dau"), F.sum("n").alias("activity"))
    m = in_days(messages, start, end).where(F.col("receiver_id").isNotNull()).groupBy(day, *by).agg(n).select("day", "n", scopes)
    out = join_on_keys(f, m.groupBy(*keys).agg(F.sum("n").alias("actions_mes")), keys, "left")
    out = out.withColumn("actions_mes", F.coalesce("actions_mes", F.lit(0)).cast("bigint"))
    return out.withColumn("total_activity", F.col("activity") + F.col("actions_mes"))


def flag_period(series: DataFrame, start: date | str, end: date | str, name: str = "anomaly", day: str = "day") -> DataFrame:
    """Add a 0/1 column ``name``: 1 on days in [start, end]."""
    return series.withColumn(name, F.col(day).between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")).cast("int"))


def standardize(series: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Add ``<c>_mean``, ``<c>_sd`` (sample) and the z-score ``<c>_stand`` per
    series; the z-score is NULL when the deviation is 0 or NULL.  A series is
    a run of daily rows, so each window holds at most the span's days."""
    w = Window.partitionBy(*keys)
    out = series
    for c in cols:
        out = out.withColumn(f"{c}_mean", F.avg(c).over(w)).withColumn(f"{c}_sd", F.stddev_samp(c).over(w))
        out = out.withColumn(f"{c}_stand", F.try_divide(F.col(c) - F.col(f"{c}_mean"), F.nullif(F.col(f"{c}_sd"), F.lit(0.0))))
    return out


def future_frame(series: DataFrame, keys: Sequence[str], periods: int = 30, constants: dict | None = None, day: str = "day") -> DataFrame:
    """The ``periods`` days after each series' last day, with horizon 1..periods
    and constant regressors (for example anomaly = 0)."""
    last = series.groupBy(*keys).agg(F.max(day).alias("_last"))
    out = last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("horizon"))
    out = out.select(*keys, F.date_add("_last", F.col("horizon")).alias("day"), F.col("horizon").cast("int").alias("horizon"))
    for name, value in (constants or {}).items():
        out = out.withColumn(name, F.lit(value))
    return out


def backtest_folds(series: DataFrame, min_train: int = 7, step: int = 7, horizon: int = 7, keys: Sequence[str] = (), day: str = "day") -> DataFrame:
    """Train and test days of each fold for 'rolling' and 'expanding' windows.

    Rows are numbered 0..N-1 by day within a series.  Fold k tests rows
    min_train + k*step .. + horizon - 1; folds running past the last row are
    dropped.  Expanding training takes all earlier rows, rolling the last
    ``min_train`` of them."""
    w = Window.partitionBy(*keys).orderBy(day)
    rows = series.select(*keys, day, (F.row_number().over(w) - 1).alias("i"), F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n"))
    n_folds = F.floor((F.col("n") - min_train - horizon) / step) + 1
    rows = rows.where(n_folds > 0).select("*", F.explode(F.sequence(F.lit(0), (n_folds - 1).cast("int"))).alias("fold"))
    test_start = F.lit(min_train) + F.col("fold") * step
    is_test = (F.col("i") >= test_start) & (F.col("i") < test_start + horizon)
    win = F.explode(F.array(F.lit("rolling"), F.lit("expanding"))).alias("window")
    rows = rows.select("*", win)
    is_train = (F.col("i") < test_start) & ((F.col("window") == "expanding") | (F.col("i") >= test_start - min_train))
    role = F.when(is_test, F.lit("test")).when(is_train, F.lit("train"))
    return rows.select(*keys, "window", F.col("fold").cast("int").alias("fold"), day, role.alias("role")).where(F.col("role").isNotNull())


def _fit_group_function(key_fields: Sequence[T.StructField], phi: float, specs):
    """Build the per-series fitting function, which fits every spec to one
    series.  Everything it uses is defined inside, so Python workers need only
    numpy and pandas."""
    key_names = [f.name for f in key_fields]
    specs = [(int(m), str(tr), tuple(r)) for m, tr, r in specs]

    def fit(pdf):
        import pandas as pd

        pdf = pdf.sort_values("day")
        return pd.DataFrame([fit_one(pdf, m, tr, regs) for m, tr, regs in specs])

    def fit_one(pdf, model, trend, regs):
        import numpy as np

        y = pdf["y"].to_numpy(dtype=float)
        n = len(y)
        first_day, last_day = pdf["day"].iloc[0], pdf["day"].iloc[-1]
        t = np.array([(d - first_day).days for d in pdf["day"]], dtype=float)
        regs = list(regs)
        y_mean = float(y.mean())
        y_sd = float(y.std(ddof=1)) if n > 1 else 0.0
        yz = (y - y_mean) / y_sd if y_sd > 0 else np.zeros(n)
        dau = pdf["dau"].to_numpy(dtype=float) if "dau" in pdf else np.zeros(n)
        dau_mean = float(dau.mean())
        dau_sd = float(dau.std(ddof=1)) if n > 1 else 0.0
        g = t if trend == "linear" else np.log1p(t)
        cols = {"dau": (dau - dau_mean) / dau_sd if dau_sd > 0 else None,
                "anomaly": pdf["anomaly"].to_numpy(dtype=float) if "anomaly" in pdf else None}
        usable = [r for r in regs if cols.get(r) is not None and np.ptp(cols[r]) > 0]
        best = None
        # Non-negative regressor coefficients, exactly: try every active set
        # and keep the feasible least-squares fit with the smallest error.
        for mask in range(1 << len(usable)):
            active = [r for i, r in enumerate(usable) if mask >> i & 1]
            X = np.column_stack([np.ones(n), g] + [cols[r] for r in active])
            coef, *_ = np.linalg.lstsq(X, yz, rcond=None)
            if any(c < 0 for c in coef[2:]):
                continue
            sse = float(((yz - X @ coef) ** 2).sum())
            if best is None or sse < best[0] - 1e-12:
                best = (sse, active, coef)
        _, active, coef = best
        beta_reg = dict(zip(active, coef[2:]))
        fitted = np.column_stack([np.ones(n), g] + [cols[r] for r in active]) @ coef
        resid = yz - fitted
        # Damped trend smoothing of the residuals; weights from a grid by
        # one-step squared error, all grid points advanced together.
        grid_a, grid_b = np.meshgrid(np.array([0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9]), np.array([0.01, 0.05, 0.1, 0.2, 0.4]), indexing="ij")
        grid_a, grid_b = grid_a.ravel(), grid_b.ravel()
        lvl = np.full(grid_a.shape, resid[0])
        slp = np.zeros(grid_a.shape)
        sse_grid = np.zeros(grid_a.shape)
        for x in resid[1:]:
            e = x - (lvl + phi * slp)
            sse_grid += e * e
            lvl = lvl + phi * slp + grid_a * e
            slp = phi * slp + grid_a * grid_b * e
        i = int(np.argmin(sse_grid))
        err, a, b, lvl, slp = float(sse_grid[i]), float(grid_a[i]), float(grid_b[i]), float(lvl[i]), float(slp[i])
        sigma = float(np.sqrt(err / max(n - 1, 1)))
        row = {k: pdf[k].iloc[0] for k in key_names}
        row.update(
            model=model, trend=trend, regressors=",".join(regs), n_train=n,
            first_day=first_day, last_day=last_day, y_mean=y_mean, y_sd=y_sd, dau_mean=dau_mean, dau_sd=dau_sd,
            intercept=float(coef[0]), trend_coef=float(coef[1]), coef_dau=float(beta_reg.get("dau", 0.0)),
            coef_anomaly=float(beta_reg.get("anomaly", 0.0)), alpha=a, beta=b, phi=phi,
            level=float(lvl), slope=float(slp), sigma=sigma, sse=float(err),
        )
        return row

    return fit


def fit_trend_models(
    train: DataFrame,
    keys: Sequence[str],
    target: str,
    specs: Sequence[tuple[int, str, tuple[str, ...]]] = TREND_SPECS,
    phi: float = DAMPING,
) -> DataFrame:
    """Fit every spec to every series of ``train`` (rows: keys, day, target,
    optional dau and anomaly).  One row of parameters per series and model.

    Each series is standardised inside its own training rows, so a backtest
    fold never sees its test days."""
    extra = [c for c in ("dau", "anomaly") if c in train.columns]
    rows = train.select(*keys, "day", F.col(target).cast("double").alias("y"), *[F.col(c).cast("double").alias(c) for c in extra])
    key_fields = [train.schema[k] for k in keys]
    schema = T.StructType(key_fields + FIT_FIELDS)
    # One group per series, fitting every spec in the same call: a series is
    # shipped to Python once, however many models it gets.
    # Fitting takes long for so few rows, so the groups are dealt to all tasks,
    # and to more if there are many series.
    tasks = max(int(train.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // FIT_ROWS + 1)
    return rows.repartition(tasks, *keys).groupBy(*keys).applyInPandas(_fit_group_function(key_fields, phi, specs), schema)


def _damped_sum(phi: Column, h: Column) -> Column:
    """phi + phi^2 + ... + phi^h."""
    return F.when(phi == 1.0, h.cast("double")).otherwise(phi * (F.lit(1.0) - F.pow(phi, h)) / (F.lit(1.0) - phi))


def forecast(models: DataFrame, future: DataFrame, keys: Sequence[str], level: float = Z95) -> DataFrame:
    """Prediction and 95% interval per series, model and future day.

    ``future`` holds keys, day and the regressors' values (dau, anomaly).  The
    point forecast is trend + regressors + level + damped slope, scaled back;
    the variance is that of additive damped-trend smoothing at the horizon."""
    if not keys:
        raise ValueError("keys must name the series columns shared by models and future")
    j = join_on_keys(future, models, list(keys))
    t = F.datediff("day", "first_day").cast("double")
    h = F.datediff("day", "last_day")
    g = F.when(F.col("trend") == "linear", t).otherwise(F.log1p(t))
    dau_z = F.coalesce(F.try_divide(F.col("dau") - F.col("dau_mean"), F.nullif(F.col("dau_sd"), F.lit(0.0))), F.lit(0.0)) if "dau" in future.columns else F.lit(0.0)
    anomaly = F.coalesce(F.col("anomaly").cast("double"), F.lit(0.0)) if "anomaly" in future.columns else F.lit(0.0)
    phi = F.col("phi")
    yz = (
        F.col("intercept") + F.col("trend_coef") * g + F.col("coef_dau") * dau_z + F.col("coef_anomaly") * anomaly
        + F.col("level") + _damped_sum(phi, h) * F.col("slope")
    )
    steps = F.sequence(F.lit(1), F.greatest(h - 1, F.lit(1)))
    csum = F.aggregate(
        steps,
        F.lit(0.0),
        lambda acc, k: acc + F.when(k <= h - 1, F.pow(F.col("alpha") * (F.lit(1.0) + F.col("beta") * _damped_sum(phi, k)), 2)).otherwise(F.lit(0.0)),
    )
    sd = F.col("sigma") * F.sqrt(F.lit(1.0) + csum) * F.col("y_sd")
    pred = yz * F.col("y_sd") + F.col("y_mean")
    return j.select(
        *keys, "model", "day", h.cast("int").alias("horizon"),
        pred.alias("prediction"), (pred - F.lit(level) * sd).alias("lower"), (pred + F.lit(level) * sd).alias("upper"),
    )


def regression_coefficients(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Regressor, sign constraint and fitted coefficient per series and model."""
    regs = F.filter(F.split(F.col("regressors"), ","), lambda r: r != "")
    out = models.select(*keys, "model", "trend", "coef_dau", "coef_anomaly", F.explode(regs).alias("regressor"))
    return out.select(
        *keys, "model", "trend", "regressor", F.lit("non-negative").alias("constraint"),
        F.when(F.col("regressor") == "dau", F.col("coef_dau")).otherwise(F.col("coef_anomaly")).alias("coefficient"),
    )


def backtest(series: DataFrame, target: str, keys: Sequence[str] = (), min_train: int = 7, step: int = 7, horizon: int = 7,
             specs=TREND_SPECS) -> DataFrame:
    """Out-of-sample predictions per window, fold, model and test day.  Each
    fold is fitted on its own training rows; test days use the observed
    regressors."""
    folds = backtest_folds(series, min_train, step, horizon, keys)
    j = join_on_keys(folds, series, [*keys, "day"])
    fkeys = [*keys, "window", "fold"]
    fits = fit_trend_models(j.where(F.col("role") == "train"), fkeys, target, specs)
    test = j.where(F.col("role") == "test")
    pred = forecast(fits, test.drop("role", target), fkeys)
    actual = test.select(*fkeys, "day", F.col(target).cast("double").alias("actual"))
    return join_on_keys(pred, actual, [*fkeys, "day"]).select(*fkeys, "model", "day", "horizon", "actual", "prediction", "lower", "upper")


def score_forecasts(predictions: DataFrame, series: DataFrame, target: str, keys: Sequence[str] = (), min_train: int = 7, step: int = 7, horizon: int = 7) -> DataFrame:
    """Long (keys, window, model, metric, value): MAE, MSE, sMAPE, wMAPE, MAPE
    and RMSSE over each model's backtest predictions.  RMSSE scales each
    fold's MSE by the mean squared day-to-day change of its training rows,
    then averages over folds."""
    e = F.col("prediction") - F.col("actual")
    base = predictions.groupBy(*keys, "window", "model").agg(
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.avg(F.try_divide(2 * F.abs(e), F.abs(F.col("actual")) + F.abs(F.col("prediction")))).alias("smape"),
        F.try_divide(F.sum(F.abs(e)), F.sum(F.abs(F.col("actual")))).alias("wmape"),
        F.avg(F.try_divide(F.abs(e), F.abs(F.col("actual")))).alias("mape"),
    )
    folds = backtest_folds(series, min_train, step, horizon, keys).where(F.col("role") == "train")
    tr = join_on_keys(folds, series.select(*keys, "day", F.col(target).cast("double").alias("y")), [*keys, "day"])
    w = Window.partitionBy(*keys, "window", "fold").orderBy("day")
    d = tr.select(*keys, "window", "fold", (F.col("y") - F.lag("y").over(w)).alias("dy"))
    scale = d.groupBy(*keys, "window", "fold").agg(F.avg(F.col("dy") * F.col("dy")).alias("scale"))
    fold_mse = predictions.groupBy(*keys, "window", "fold", "model").agg(F.avg(e * e).alias("fmse"))
    rmsse = join_on_keys(fold_mse, scale, [*keys, "window", "fold"]).groupBy(*keys, "window", "model").agg(
        F.avg(F.sqrt(F.try_divide(F.col("fmse"), F.nullif(F.col("scale"), F.lit(0.0))))).alias("rmsse")
    )
    wide = join_on_keys(base, rmsse, [*keys, "window", "model"], "left")
    long = wide.unpivot([*keys, "window", "model"], ["mae", "mse", "smape", "wmape", "mape", "rmsse"], "metric", "value")
    return long


def best_model(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per score, and per window if ``scores`` has several: the model with the
    lowest value, the lower model number winning a tie."""
    by = [*keys, *(["window"] if "window" in scores.columns else []), "metric"]
    best = scores.where(F.col("value").isNotNull()).groupBy(*by).agg(F.min(F.struct("value", "model")).alias("b"))
    return best.select(*by, F.col("b.model").alias("model"), F.col("b.value").alias("value"))
