"""Usage, cost and seniority jobs over the loaded event fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devpulse.operators import cube
from devpulse.operators import directory as dim_ops
from devpulse.operators import enrich as enrich_ops
from devpulse.operators import usage as ops
from devpulse.operators.kinds import API_REQUEST, is_name
from devpulse import sources
from devpulse.plans.behaviour import staff_history
from devpulse.plans.ingestion import load_directory
from devpulse.plans.inputs import Inputs
from devpulse.session import scratch_path, warehouse_root
from devpulse.sources.warehouse import Warehouse


def load_staff_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned directory export rows."""
    return dim_ops.clean_directory(sources.staff_directory(spark, tables_dir))


def upsert_staff_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every export into the dimension of the configured warehouse and
    return the current dimension (the latest row per email)."""
    return load_directory(Warehouse(spark, warehouse_root(spark)), sources.staff_directory(spark, tables_dir))


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with directory fields and resolved practice and level."""
    i = Inputs(spark, tables_dir)
    return enrich_ops.enrich_events(i.events(), i.directory())


def overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.overview(Inputs(spark, tables_dir).events())


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.event_type_counts(Inputs(spark, tables_dir).events())


def warehouse_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return ops.warehouse_summary(i.events(), i.directory())


def peak_usage_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.peak_usage_hours(Inputs(spark, tables_dir).events())


def tool_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tool_performance(Inputs(spark, tables_dir).events(), min_runs=20)


def model_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.model_usage(Inputs(spark, tables_dir).events())


def seniority_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.seniority_usage(Inputs(spark, tables_dir).enriched())


def seniority_model_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.seniority_model_usage(Inputs(spark, tables_dir).enriched())


def daily_tokens_by_practice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_tokens_by_practice(Inputs(spark, tables_dir).enriched(), days=30)


def daily_api_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_api_totals(Inputs(spark, tables_dir).events(), days=30)


def session_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.session_totals(Inputs(spark, tables_dir).enriched())


def natural_level_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.natural_level_order(Inputs(spark, tables_dir).enriched())


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return ops.filter_options(i.enriched(), i.directory())


def unmatched_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return ops.unmatched_users(i.events(), i.directory())


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.user_activity_summary(Inputs(spark, tables_dir).events())


def monthly_practice_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.monthly_practice_cost(Inputs(spark, tables_dir).enriched())


def late_arrival_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.late_arrival_summary(Inputs(spark, tables_dir).events())


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_event_report(Inputs(spark, tables_dir).events())


def deduplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with each occurrence once; only the dates that hold copies are written anew."""
    return ops.rewrite_dates_with_copies(Inputs(spark, tables_dir).events(), scratch_path(spark, "rewritten-dates"))


def model_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API error rates, status codes and retries per model."""
    return ops.model_error_summary(Inputs(spark, tables_dir).events())


def historical_practice_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cost by the practice that users belonged to at the time, next to what the current directory says."""
    i = Inputs(spark, tables_dir)
    api = i.events().filter(is_name(API_REQUEST))
    return ops.historical_practice_cost(enrich_ops.practice_at_the_time(enrich_ops.enrich_events(api, i.directory()), staff_history(spark, tables_dir)))


def usage_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly requests, tokens, cost and users by practice, level and model, with all subtotals, from stored daily figures."""
    i = Inputs(spark, tables_dir)
    path = scratch_path(spark, "daily-usage")
    cube.append_daily_usage(i.events(), path)
    return cube.usage_cube(cube.daily_usage(spark, path), i.directory())
