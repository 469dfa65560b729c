"""Linear-trend jobs over the daily API series: fit, history, quality,
forecasts per series, per practice and per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions import round_half_away
from devpulse.operators import forecast as fc
from devpulse.operators import usage as usage_ops
from devpulse.operators.kinds import API_REQUEST, is_name, tokens
from devpulse.plans.inputs import Inputs
from devpulse.session import stored

TRAINING_DAYS = 90
HORIZON = 7
#: More days than any history has, and days of history that a forecast is judged from.
ALL_DAYS, LEAST_HISTORY = 100_000, 30


def daily_series(ev: DataFrame, days: int = TRAINING_DAYS) -> DataFrame:
    return usage_ops.daily_api_totals(ev, days=days)


def stacked_targets(daily: DataFrame) -> DataFrame:
    """The five targets of the daily API series as (target_metric, event_date, y) rows."""
    structs = [F.struct(F.lit(t).alias("target_metric"), F.col(t).cast("double").alias("y")) for t in fc.TARGET_LABELS]
    return daily.select("event_date", F.inline(F.array(*structs)))


def _targets_frame(anchor: DataFrame) -> DataFrame:
    """One row per target with its label, derived from a one-row aggregate."""
    structs = [F.struct(F.lit(t).alias("target_metric"), F.lit(l).alias("target_label")) for t, l in fc.TARGET_LABELS.items()]
    return anchor.agg(F.count(F.lit(1)).alias("_rows")).select(F.inline(F.array(*structs)))


def _summaries(ev: DataFrame, days: int = TRAINING_DAYS) -> DataFrame:
    daily = daily_series(ev, days)
    hist = fc.fit_history(stacked_targets(daily), "y", keys=["target_metric"])
    summary = fc.fit_summary(hist, keys=["target_metric"])
    return _targets_frame(daily).join(summary, "target_metric", "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0))
    )


def trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _summaries(Inputs(spark, tables_dir).events())
    ok = F.col("n") >= 2
    return s.select(
        "target_metric",
        "target_label",
        F.lit(fc.MODEL_NAME).alias("model_name"),
        F.col("n").cast("int").alias("training_points"),
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        fc.status_col().alias("status"),
    )


def trend_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _summaries(Inputs(spark, tables_dir).events())
    return s.select(
        "target_metric",
        F.col("n").cast("int").alias("training_points"),
        F.when(F.col("n") >= 1, round_half_away("mae", 3)).alias("mae"),
        F.when(F.col("n") >= 1, round_half_away("rmse", 3)).alias("rmse"),
        round_half_away(fc.r2_col(), 4).alias("r2"),
        fc.status_col().alias("status"),
    )


def _token_history(ev: DataFrame, days: int = TRAINING_DAYS) -> DataFrame:
    return fc.fit_history(daily_series(ev, days), "total_tokens")


def trend_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.trend_history(_token_history(Inputs(spark, tables_dir).events()))


def token_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _token_history(Inputs(spark, tables_dir).events())
    return fc.forecast(fc.fit_summary(h), HORIZON).drop("n")


def residual_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = fc.trend_history(_token_history(Inputs(spark, tables_dir).events()))
    return h.filter("is_anomaly").drop("is_anomaly")


def forecast_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _token_history(Inputs(spark, tables_dir).events())
    hist = fc.trend_history(h).select(
        "event_date",
        F.col("actual_tokens").alias("actual"),
        F.col("fitted_tokens").alias("fitted"),
        F.lit(None).cast("double").alias("forecast"),
    )
    fut = fc.forecast(fc.fit_summary(h), HORIZON).select(
        "event_date",
        F.lit(None).cast("double").alias("actual"),
        F.lit(None).cast("double").alias("fitted"),
        F.col("predicted_tokens").alias("forecast"),
    )
    return hist.unionByName(fut)


def practice_token_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per resolved practice, a 7-day token forecast from its own trend over all history."""
    en = Inputs(spark, tables_dir).enriched()
    series = (
        en.filter(is_name(API_REQUEST))
        .groupBy("practice", "event_date")
        .agg(F.sum(tokens()).cast("bigint").alias("total_tokens"))
    )
    h = fc.fit_history(series, "total_tokens", keys=["practice"])
    return fc.forecast(fc.fit_summary(h, keys=["practice"]), HORIZON, keys=["practice"]).drop("n")


def model_cost_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, a 7-day cost forecast from its own daily cost trend over all history."""
    ev = Inputs(spark, tables_dir).events()
    series = (
        ev.filter(is_name(API_REQUEST) & F.col("model").isNotNull())
        .groupBy("model", "event_date")
        .agg(round_half_away(F.coalesce(F.sum("cost_usd"), F.lit(0.0)), 4).alias("total_cost_usd"))
    )
    h = fc.fit_history(series, "total_cost_usd", keys=["model"])
    return fc.forecast(fc.fit_summary(h, keys=["model"]), HORIZON, keys=["model"], name="predicted_cost_usd").drop("n")


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors that the seven-day forecasts of each target would have had on past days, next to those of assuming no change."""
    series = stored(stacked_targets(daily_series(Inputs(spark, tables_dir).events(), ALL_DAYS)), "daily-series")
    return fc.backtest(series, TRAINING_DAYS, LEAST_HISTORY, HORIZON)
