"""Forecast and intervention jobs over the app's daily activity series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators import forecasting as FC
from feedlens.operators import impact
from feedlens.operators import metrics
from feedlens.plans.workspace import materialize, run_folder
from feedlens.sources import feed_actions, message_actions

SPAN = (date(2025, 3, 3), date(2025, 5, 4))
SURGE = (date(2025, 4, 7), date(2025, 4, 13))
BEFORE_SURGE = (date(2025, 3, 31), date(2025, 4, 6))
TARGET = "total_activity"
HORIZON = 30


def _series(spark: SparkSession, tables_dir: str, span=SPAN, anomaly=SURGE) -> DataFrame:
    """The daily activity series with the anomaly flag, materialised once:
    fitting, forecasting and backtesting all read it."""
    s = FC.activity_series(feed_actions(spark, tables_dir), message_actions(spark, tables_dir), *span)
    return materialize(FC.flag_period(s, *anomaly))


def activity_series(spark: SparkSession, tables_dir: str, start: date = SPAN[0], end: date = SPAN[1]) -> DataFrame:
    """Per day: DAU, feed events, messages and total activity."""
    return FC.activity_series(feed_actions(spark, tables_dir), message_actions(spark, tables_dir), start, end)


def forecast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity series with the anomaly flag and standardized DAU and activity."""
    s = FC.standardize(_series(spark, tables_dir), ["dau", "total_activity"])
    return s.select(
        "day", "dau", "activity", "actions_mes", "total_activity", "anomaly",
        "dau_mean", "dau_sd", F.col("total_activity_mean").alias("act_mean"), F.col("total_activity_sd").alias("act_sd"),
        "dau_stand", F.col("total_activity_stand").alias("act_stand"),
    )


def future_frame(spark: SparkSession, tables_dir: str, periods: int = HORIZON) -> DataFrame:
    """The next 30 days of every (country, os, metric) series, anomaly set to 0."""
    series = metrics.metric_series(feed_actions(spark, tables_dir), by=["country", "os"])
    return FC.future_frame(series, ["country", "os", "metric"], periods, {"anomaly": 0}).select(
        "country", "os", "metric", "day", "horizon", F.col("anomaly").cast("int")
    )


def backtest_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test days of each backtest fold, rolling and expanding."""
    return FC.backtest_folds(_series(spark, tables_dir))


def _with_key(series: DataFrame) -> DataFrame:
    return series.withColumn("series", F.lit(TARGET))


#: What tells the activity series apart: the whole app's and each segment's.
SCOPE = ["scope", "country", "os"]


def _scoped(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = FC.scoped_activity_series(feed_actions(spark, tables_dir), message_actions(spark, tables_dir), *SPAN)
    return FC.flag_period(s, *SURGE)


def _scoped_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(_scoped(spark, tables_dir))


def trend_model_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six damped local-trend models fitted to the total activity of the app
    and of each (country, os) segment."""
    return FC.fit_trend_models(_scoped_series(spark, tables_dir), SCOPE, TARGET)


def regression_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regressor coefficients of each fitted model, for the app and each segment."""
    return FC.regression_coefficients(trend_model_fits(spark, tables_dir), SCOPE)


def _dau_future(series: DataFrame, keys: list[str], periods: int) -> DataFrame:
    """DAU forecast (the log-linear trend model without regressors) over the
    future days; it becomes the future DAU regressor."""
    dau_fit = FC.fit_trend_models(series, keys, "dau", [(0, "loglinear", ())])
    fut = FC.future_frame(series, keys, periods, {"anomaly": 0})
    return FC.forecast(dau_fit, fut, keys).select(*keys, "day", F.col("prediction").alias("dau"))


def segment_series(spark: SparkSession, tables_dir: str, anomaly=SURGE) -> DataFrame:
    """Every (country, os, metric) daily feed series with its segment's DAU as
    a regressor (none for the DAU series itself) and the anomaly flag;
    materialised once, since fitting and forecasting both read it."""
    keys = ["country", "os"]
    long = metrics.metric_series(feed_actions(spark, tables_dir), by=keys).where(F.col("value").isNotNull())
    # DAU beside each metric through a window over the five rows of a
    # (country, os, day): NULL segments stay together and no self-join is needed.
    dau = F.max(F.when(F.col("metric") == "dau", F.col("value"))).over(
        Window.partitionBy(*keys, "day")
    )
    s = long.withColumn("dau", F.when(F.col("metric") != "dau", dau))
    return materialize(FC.flag_period(s, *anomaly))


def series_forecasts(spark: SparkSession, tables_dir: str, periods: int = HORIZON) -> DataFrame:
    """30-day predictions and 95% intervals for every (country, os, metric)
    series and each of the six models.  Each segment's DAU is first forecast
    by the log-linear trend model and drives the models that use DAU."""
    keys = ["country", "os", "metric"]
    s = segment_series(spark, tables_dir)
    fits = FC.fit_trend_models(s, keys, "value")
    dau_series = s.where(F.col("metric") == "dau")
    dau_fit = FC.fit_trend_models(dau_series, ["country", "os"], "value", [(0, "loglinear", ())])
    dau_future = FC.forecast(dau_fit, FC.future_frame(dau_series, ["country", "os"], periods), ["country", "os"])
    dau_future = dau_future.select("country", "os", "day", F.col("prediction").alias("dau"))
    fut = FC.future_frame(s, keys, periods, {"anomaly": 0})
    fut = FC.join_on_keys(fut, dau_future, ["country", "os", "day"], "left")
    fut = fut.withColumn("dau", F.when(F.col("metric") != "dau", F.col("dau")))
    return FC.forecast(fits, fut, keys)


def dau_regressor_forecast(spark: SparkSession, tables_dir: str, periods: int = HORIZON) -> DataFrame:
    """DAU forecast 30 days ahead and the total-activity forecasts of the models
    that use DAU, driven by it, for the app and each segment."""
    s = _scoped_series(spark, tables_dir)
    dau = materialize(_dau_future(s, SCOPE, periods))
    fits = FC.fit_trend_models(s, SCOPE, TARGET, [m for m in FC.TREND_SPECS if "dau" in m[2]])
    fc = FC.forecast(fits, dau.withColumn("anomaly", F.lit(0)), SCOPE)
    return FC.join_on_keys(fc, dau.withColumnRenamed("dau", "dau_forecast"), [*SCOPE, "day"]).select(
        *SCOPE, "model", "day", "horizon", "dau_forecast", "prediction", "lower", "upper"
    )


def backtest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-sample predictions of each model per fold and day."""
    s = _with_key(_series(spark, tables_dir))
    return FC.backtest(s, TARGET, ["series"])


#: Trend model numbers where each regressor set comes as linear, then log-linear.
SEGMENT_SPECS = [
    (1 + 2 * i + j, trend, regressors)
    for i, regressors in enumerate([(), ("dau",), ("dau", "anomaly")])
    for j, trend in enumerate(["linear", "loglinear"])
]


def segment_forecast_backtests(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Backtest predictions of the six trend models for the total activity of every
    (country, os) segment.

    ``folder``, by default a fresh run folder, also gets the ``series``, each segment's ``scores``
    (MAE, MSE, sMAPE, wMAPE, MAPE, RMSSE over rolling backtests) and its
    ``best_models``, the lowest model number winning a tie."""
    keys = ["country", "os"]
    folder = folder or run_folder(spark, "segment_backtests")
    series = _scoped(spark, tables_dir).where("scope = 'segment'").drop("scope")
    series.write.parquet(f"{folder}/series")
    series = spark.read.schema(series.schema).parquet(f"{folder}/series")
    predictions = FC.backtest(series, TARGET, keys, specs=SEGMENT_SPECS)
    predictions.write.parquet(f"{folder}/predictions")
    predictions = spark.read.schema(predictions.schema).parquet(f"{folder}/predictions")
    rolling = predictions.where("window = 'rolling'")
    FC.score_forecasts(rolling, series, TARGET, keys).drop("window").write.parquet(f"{folder}/scores")
    FC.best_model(spark.read.parquet(f"{folder}/scores"), keys).write.parquet(f"{folder}/best_models")
    return predictions.select(*keys, "model", "window", "fold", "day", F.col("actual").cast("bigint").alias("actual"), "prediction")


def _scores(series: DataFrame, window: str) -> DataFrame:
    """Scores of one kind of training window, over predictions made once."""
    predictions = materialize(FC.backtest(series, TARGET, ["series"]).where(F.col("window") == window))
    return FC.score_forecasts(predictions, series, TARGET, ["series"]).drop("window")


def forecast_scores(spark: SparkSession, tables_dir: str, window: str = "rolling") -> DataFrame:
    """MAE, MSE, sMAPE, wMAPE, MAPE and RMSSE per model, over backtests with
    ``window`` training ('rolling' or 'expanding')."""
    return _scores(_with_key(_series(spark, tables_dir)), window)


def best_model(spark: SparkSession, tables_dir: str, window: str = "rolling") -> DataFrame:
    """The lowest-error model per score."""
    return FC.best_model(_scores(_with_key(_series(spark, tables_dir)), window), ["series"])


def forecast_report(spark: SparkSession, tables_dir: str, periods: int = HORIZON) -> DataFrame:
    """Per model: its specification, backtest wMAPE and sMAPE on rolling
    windows, the 30-day forecast total, and whether it is the best by wMAPE."""
    s = _with_key(_series(spark, tables_dir))
    fits = FC.fit_trend_models(s, ["series"], TARGET)
    fut = FC.future_frame(s, ["series"], periods, {"anomaly": 0}).join(_dau_future(s, ["series"], periods).drop("series"), "day", "left")
    totals = FC.forecast(fits, fut, ["series"]).groupBy("series", "model").agg(
        F.sum("prediction").alias("forecast_total"), F.min("day").alias("forecast_start"), F.max("day").alias("forecast_end")
    )
    scores = materialize(_scores(s, "rolling"))
    wide = scores.groupBy("series", "model").pivot("metric", ["wmape", "smape", "mae", "rmsse"]).agg(F.first("value"))
    best = FC.best_model(scores, ["series"]).where(F.col("metric") == "wmape").select("series", F.col("model").alias("best"))
    out = fits.select("series", "model", "trend", "regressors").join(wide, ["series", "model"], "left").join(totals, ["series", "model"], "left")
    out = out.join(best, "series", "left")
    return out.select(
        "series", "model", "trend", "regressors", "wmape", "smape", "mae", "rmsse",
        "forecast_start", "forecast_end", "forecast_total", (F.col("model") == F.col("best")).alias("is_best"),
    )


def _metric_series(spark, tables_dir, by=()):
    return metrics.metric_series(feed_actions(spark, tables_dir), by=list(by))


def pre_post_change(spark: SparkSession, tables_dir: str, pre: tuple = BEFORE_SURGE, post: tuple = SURGE) -> DataFrame:
    """Per daily metric: mean before and during the surge and the change."""
    return impact.pre_post_change(_metric_series(spark, tables_dir), pre, post)


def segment_pre_post_change(spark: SparkSession, tables_dir: str, pre: tuple = BEFORE_SURGE, post: tuple = SURGE) -> DataFrame:
    """The surge-week change per (country, os) segment and metric."""
    s = _metric_series(spark, tables_dir, ("country", "os"))
    return impact.pre_post_change(s, pre, post, keys=["country", "os", "metric"], with_days=True)


def intervention_effect(spark: SparkSession, tables_dir: str, pre: tuple = BEFORE_SURGE, post: tuple = SURGE) -> DataFrame:
    """The surge week's effect on each daily metric against a local-level
    counterfactual from the week before."""
    return impact.intervention_effect(_metric_series(spark, tables_dir), pre, post)


def intervention_path(spark: SparkSession, tables_dir: str, pre: tuple = BEFORE_SURGE, post: tuple = SURGE) -> DataFrame:
    """Per metric and surge day: actual, counterfactual and effects."""
    return impact.intervention_path(_metric_series(spark, tables_dir), pre, post)


def intervention_placebo_test(
    spark: SparkSession, tables_dir: str, start: date = SURGE[0], first: date = date(2025, 3, 10), last: date = date(2025, 3, 31)
) -> DataFrame:
    """The surge week's change of each daily metric against the same change at every earlier date."""
    return impact.placebo_test(_metric_series(spark, tables_dir), start, first, last)


def intervention_report(spark: SparkSession, tables_dir: str, pre: tuple = BEFORE_SURGE, post: tuple = SURGE) -> DataFrame:
    """For each of the five metrics: relative change, modelled effect and
    whether its interval excludes zero."""
    series = materialize(_metric_series(spark, tables_dir))
    eff = impact.intervention_effect(series, pre, post)
    chg = impact.pre_post_change(series, pre, post)
    return eff.join(chg, "metric", "left").select(
        "metric", "pre_mean", "post_mean", "rel_change_pct", "actual_avg", "predicted_avg", "abs_effect_avg",
        "abs_effect_lower", "abs_effect_upper", "abs_effect_cum", "rel_effect_pct", "excludes_zero",
    )
