"""Ingestion jobs: decoding deliveries, loading the warehouse, auditing,
quarantining rejects and exporting batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import directory as dim_ops
from devpulse.operators import packing, parsing
from devpulse.plans.inputs import Inputs
from devpulse.schema import COUNTER_NAMES, LINES_SCHEMA
from devpulse.session import scratch_path, warehouse_root
from devpulse.sources.jsonl import read_log_files
from devpulse.sources.warehouse import Warehouse


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.read_log_lines(Inputs(spark, tables_dir).lines())


def explode_log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.explode_log_events(Inputs(spark, tables_dir).lines())


def classify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.classify_events(Inputs(spark, tables_dir).lines())


def flatten_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.flatten_telemetry(Inputs(spark, tables_dir).lines())


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivery in append mode and return what that load put into quarantine."""
    wh = Warehouse(spark, warehouse_root(spark))
    run_id = _load_job(spark, tables_dir, replace=False, warehouse=wh).first()["run_id"]
    return wh.quarantine(run_id)


def ingest_counters_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.ingest_counters_by_file(Inputs(spark, tables_dir).lines())


def load(
    warehouse: Warehouse,
    lines: DataFrame,
    directory_rows: DataFrame,
    replace: bool = False,
    telemetry_path: str = "",
    employees_path: str = "",
) -> DataFrame:
    """Load one delivery and the directory exports into the warehouse.

    Appends the accepted events (or, with ``replace``, makes them the whole
    fact), upserts the directory into the dimension (or replaces it), keeps
    the rejects in quarantine, and returns the load's audit row. A failure at
    any step keeps the previous fact, dimension and audit log.
    """
    started = dt.datetime.now(dt.timezone.utc)
    run = warehouse.next_run(warehouse.latest())
    counters = warehouse.write_delivery(lines, run)
    employees = warehouse.write_directory(dim_ops.clean_directory(directory_rows), run, replace)
    row = {
        "run_id": run,
        "started_at": started,
        "finished_at": max(started, dt.datetime.now(dt.timezone.utc)),
        "telemetry_path": telemetry_path,
        "employees_path": employees_path,
        "replace_mode": replace,
        **counters,
        "notes": f"employees_loaded={employees}",
    }
    warehouse.finish(row)
    return warehouse.audit().filter(F.col("run_id") == run)


def load_directory(warehouse: Warehouse, directory_rows: DataFrame) -> DataFrame:
    """Upsert directory exports alone, as a load without telemetry; returns the current dimension."""
    load(warehouse, warehouse.spark.createDataFrame([], LINES_SCHEMA), directory_rows)
    return warehouse.dimension()


def counters_of(audit_rows: DataFrame) -> DataFrame:
    """The seven load counters from audit rows."""
    return audit_rows.select(
        *COUNTER_NAMES,
        F.regexp_extract("notes", r"employees_loaded=([0-9]+)", 1).cast("bigint").alias("employees_loaded"),
    )


def _load_job(spark: SparkSession, tables_dir: str, replace: bool, warehouse: Warehouse | None = None) -> DataFrame:
    i = Inputs(spark, tables_dir)
    wh = warehouse or Warehouse(spark, warehouse_root(spark))
    return load(
        wh,
        i.lines(),
        i.spark.read.parquet(f"{tables_dir.rstrip('/')}/staff_directory.parquet"),
        replace=replace,
        telemetry_path=f"{tables_dir.rstrip('/')}/telemetry_lines.parquet",
        employees_path=f"{tables_dir.rstrip('/')}/staff_directory.parquet",
    )


def ingest_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-mode load into the configured warehouse; returns the seven counters."""
    return counters_of(_load_job(spark, tables_dir, replace=False))


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the configured warehouse; returns the seven counters."""
    return counters_of(_load_job(spark, tables_dir, replace=True))


def ingestion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs one append-mode load and returns its audit record."""
    return _load_job(spark, tables_dir, replace=False)


def export_batches(ev: DataFrame, out_dir: str, compression: str = "none") -> DataFrame:
    """Pack events into batch lines, write them as text under
    ``out_dir/lines/event_date=<d>/``, one file for each date, and return the
    batch table, read from these files."""
    packing.pack_log_batches(ev).write.mode("errorifexists").option("compression", compression).partitionBy("event_date").text(f"{out_dir}/lines")
    lines = read_log_files(ev.sparkSession, f"{out_dir}/lines", glob="part-*")
    date = F.regexp_extract("source_file", "event_date=([^/]*)/[^/]*$", 1).try_cast("date")
    return packing.describe_batches(lines.withColumn("event_date", date), ev)


def pack_log_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export as gzip files, since its lines repeat much."""
    return export_batches(Inputs(spark, tables_dir).events(), scratch_path(spark, "export"), compression="gzip")
