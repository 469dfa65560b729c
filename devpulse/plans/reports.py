"""Nested reports: advanced statistics, the predictive report and the full
insights report as one JSON document.

Each section is an aggregate over the shared daily and session tables;
those two are checkpointed once and every section reads them. Sections are
attached to a one-row frame as scalar subqueries (arrays of structs in a
stable order), so no join is needed to put the report together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions import round_half_away
from devpulse.operators import forecast as fc
from devpulse.operators import stats
from devpulse.operators import usage as usage_ops
from devpulse.plans.inputs import Inputs
from devpulse.session import checkpointed


def as_array(df: DataFrame, order: list[str]) -> Column:
    """``df`` as one array of row structs, sorted by the ``order`` columns first
    (an empty array when ``df`` has no rows)."""
    keys = [(F.col(c) if isinstance(c, str) else c).alias(f"key_{i}") for i, c in enumerate(order)]
    rows = F.array_sort(F.collect_list(F.struct(*keys, F.struct(*df.columns).alias("row"))))
    return df.agg(F.transform(rows, lambda r: r["row"])).scalar()


def as_struct(df: DataFrame) -> Column:
    """A one-row ``df`` as one struct."""
    return df.select(F.struct(*df.columns).alias("s")).scalar()


def advanced_statistics_of(daily: DataFrame, sessions: DataFrame, window_days: int | None) -> list[Column]:
    glob = stats.global_correlations(daily, sessions).drop("pair_no")
    by_practice = stats.practice_correlations(sessions).drop("pair_no")
    return [
        as_struct(stats.daily_token_baseline(daily, window_days=window_days)).alias("daily_token_baseline"),
        as_array(stats.zscore_anomalies(daily, carry=["api_requests", "sessions"]), ["event_date"]).alias(
            "daily_token_anomalies"
        ),
        as_struct(stats.token_distribution(sessions)).alias("session_token_distribution"),
        as_array(stats.practice_variability(sessions), ["practice"]).alias("practice_variability"),
        as_array(stats.high_token_sessions(sessions), [-F.col("session_tokens"), "session_id"]).alias("high_token_sessions"),
        F.struct(
            as_array(glob, [-F.abs("pearson_r"), "metric_x", "metric_y"]).alias("global"),
            as_array(by_practice, [-F.abs("pearson_r"), "practice", "metric_x", "metric_y"]).alias("by_practice"),
        ).alias("correlation_analysis"),
    ]


def advanced_statistics(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """One row of nested sections over the trailing daily API series and all sessions."""
    i = Inputs(spark, tables_dir)
    daily = checkpointed(usage_ops.daily_api_totals(i.events(), days=days))
    sessions = checkpointed(usage_ops.session_totals(i.enriched()))
    base = sessions.agg(F.count(F.lit(1)).alias("session_count"))
    return base.select(F.lit(int(days)).alias("window_days"), *advanced_statistics_of(daily, sessions, days))


def predictive_of(daily: DataFrame, target_metric: str, horizon: int, target_label: str | None = None) -> DataFrame:
    """The predictive report over one daily series, as one row."""
    fc.check_target(target_metric)
    label = target_label or fc.TARGET_LABELS[target_metric]
    hist = fc.fit_history(daily, target_metric)
    summary = fc.fit_summary(hist)
    n = daily.agg(F.count(F.lit(1)).cast("int").alias("n"))
    metrics = summary.select(
        F.struct(
            round_half_away("mae", 3).alias("mae"),
            round_half_away("rmse", 3).alias("rmse"),
            round_half_away(fc.r2_col(), 4).alias("r2"),
        ).alias("m")
    ).scalar()
    return n.select(
        F.lit(fc.MODEL_NAME).alias("model_name"),
        F.col("n").alias("training_points"),
        F.lit(max(int(horizon), 1)).alias("forecast_days"),
        F.lit(target_metric).alias("target_metric"),
        F.lit(label).alias("target_label"),
        F.when(F.col("n") > 0, metrics)
        .otherwise(F.struct(F.lit(None).cast("double").alias("mae"), F.lit(None).cast("double").alias("rmse"), F.lit(None).cast("double").alias("r2")))
        .alias("metrics"),
        as_array(fc.trend_history(hist), ["event_date"]).alias("history"),
        as_array(fc.forecast(summary, horizon).drop("n"), ["event_date"]).alias("forecast"),
        F.when(F.col("n") >= 2, "ok").otherwise("insufficient_data").alias("status"),
    )


def predictive_report(
    spark: SparkSession, tables_dir: str, days: int = 90, forecast_days: int = 7, target_metric: str = "total_tokens"
) -> DataFrame:
    """Linear trend of a daily API metric over the trailing ``days`` and its forecast."""
    daily = checkpointed(usage_ops.daily_api_totals(Inputs(spark, tables_dir).events(), days=days))
    return predictive_of(daily, target_metric, forecast_days)


def insights_report(
    spark: SparkSession, tables_dir: str, days: int = 30, min_tool_runs: int = 20, forecast_days: int = 7
) -> DataFrame:
    """All insight sections in one row: ``report`` holds the JSON document."""
    i = Inputs(spark, tables_dir)
    ev = i.events()
    en = i.enriched()
    daily = checkpointed(usage_ops.daily_api_totals(ev, days=days))
    sessions = checkpointed(usage_ops.session_totals(en))
    training = checkpointed(usage_ops.daily_api_totals(ev, days=max(int(days), 30)))
    predictive = predictive_of(training, "total_tokens", forecast_days)
    doc = F.struct(
        F.struct(F.lit(int(days)).alias("days"), F.lit(int(min_tool_runs)).alias("min_tool_runs"), F.lit(int(forecast_days)).alias("forecast_days")).alias("parameters"),
        as_struct(usage_ops.overview(ev)).alias("overview"),
        as_array(usage_ops.daily_tokens_by_practice(en, days=days), ["event_date", "practice"]).alias("daily_tokens_by_practice"),
        as_array(usage_ops.peak_usage_hours(ev), ["event_hour"]).alias("peak_usage_hours"),
        as_array(usage_ops.tool_performance(ev, min_runs=min_tool_runs), ["tool_name"]).alias("tool_performance"),
        as_array(usage_ops.model_usage(ev), ["model"]).alias("model_usage"),
        as_array(usage_ops.seniority_usage(en), ["level"]).alias("seniority_usage"),
        as_array(usage_ops.seniority_model_usage(en), ["level", "model"]).alias("seniority_model_usage"),
        F.struct(*advanced_statistics_of(daily, sessions, days)).alias("advanced_statistics"),
        as_struct(predictive).alias("predictive"),
    )
    base = sessions.agg(F.count(F.lit(1)).alias("_n"))
    return base.select(F.to_json(doc).alias("report"))
