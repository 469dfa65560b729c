"""Anomaly, distribution, variability, efficiency and correlation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import sketches, stats
from devpulse.operators import usage as usage_ops
from devpulse.operators.enrich import unknown_if_blank
from devpulse.operators.kinds import API_REQUEST, is_name, tokens
from devpulse.operators.session_trend import session_token_trend as trend_of_sessions
from devpulse.operators.session_trend import update_summaries
from devpulse.plans.inputs import Inputs
from devpulse.session import scratch_path

TRAILING_DAYS = 30


def _daily(i: Inputs) -> DataFrame:
    return usage_ops.daily_api_totals(i.events(), days=TRAILING_DAYS)


def _sessions(i: Inputs) -> DataFrame:
    return usage_ops.session_totals(i.enriched())


def daily_token_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.daily_token_baseline(_daily(Inputs(spark, tables_dir)), window_days=TRAILING_DAYS)


def daily_token_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.zscore_anomalies(_daily(Inputs(spark, tables_dir)), carry=["api_requests", "sessions"])


def session_token_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.token_distribution(_sessions(Inputs(spark, tables_dir)))


def practice_session_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sessions(Inputs(spark, tables_dir)).withColumn("practice", unknown_if_blank("practice"))
    return stats.token_distribution(s, keys=["practice"])


def practice_variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.practice_variability(_sessions(Inputs(spark, tables_dir)))


def session_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.session_efficiency(_sessions(Inputs(spark, tables_dir)))


def daily_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.daily_efficiency(_daily(Inputs(spark, tables_dir)))


def global_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return stats.global_correlations(_daily(i), _sessions(i)).drop("pair_no")


def practice_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.practice_correlations(_sessions(Inputs(spark, tables_dir))).drop("pair_no")


def high_token_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.high_token_sessions(_sessions(Inputs(spark, tables_dir)), limit=10)


def user_daily_token_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, API-token days two or more deviations from the user's own mean."""
    ev = Inputs(spark, tables_dir).events()
    daily = (
        ev.filter(is_name(API_REQUEST))
        .groupBy("user_email", "event_date")
        .agg(F.sum(tokens()).cast("bigint").alias("total_tokens"))
    )
    return stats.zscore_anomalies(daily, keys=["user_email"])


def approx_session_token_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_token_distribution(_sessions(Inputs(spark, tables_dir)))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_daily_active_users(Inputs(spark, tables_dir).events())


def session_token_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, percentiles of session tokens over the last 30 days, from summaries that later loads keep up to date."""
    root = scratch_path(spark, "session-summaries")
    update_summaries(Inputs(spark, tables_dir).enriched(), root)
    return trend_of_sessions(spark, root)
