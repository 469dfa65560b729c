"""Readers for the Parquet tables of a dataset folder.

Each table lives at ``<tables_dir>/<name>.parquet``. Readers select columns by
name so a table with extra columns still loads, and Catalyst prunes whatever
a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.schema import FACT_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def telemetry_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw delivery lines: source_file, line_no, arrived_at, line_text."""
    df = read_table(spark, tables_dir, "telemetry_lines")
    return df.select(
        F.col("source_file").cast("string"),
        F.col("line_no").cast("bigint"),
        F.col("arrived_at").cast("timestamp"),
        F.col("line_text").cast("string"),
    )


def usage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded event fact, typed as the warehouse fact table."""
    df = read_table(spark, tables_dir, "usage_events")
    return df.select([F.col(n).cast(t).alias(n) for n, t in FACT_COLUMNS])


def staff_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw directory export rows (all fields strings as exported)."""
    df = read_table(spark, tables_dir, "staff_directory")
    return df.select(
        *[F.col(c).cast("string") for c in ["email", "full_name", "practice", "level", "location", "export_file"]],
        F.col("exported_at").cast("timestamp"),
        F.col("row_no").cast("bigint"),
    )


def saved_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved dashboard filter sets."""
    df = read_table(spark, tables_dir, "saved_views")
    return df.select(
        F.col("view_id").cast("bigint"),
        F.col("view_name").cast("string"),
        F.col("date_from").cast("date"),
        F.col("date_to").cast("date"),
        *[F.col(c).cast("array<string>") for c in ["practices", "levels", "models", "users"]],
    )


def view_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart and forecast settings of saved views."""
    df = read_table(spark, tables_dir, "view_charts")
    return df.select(
        F.col("view_id").cast("bigint"),
        *[F.col(c).cast("string") for c in ["group_by", "measure", "forecast_target"]],
        F.col("forecast_days").cast("int"),
    )
