"""Readers and writers: Parquet tables, raw JSONL deliveries, directory CSV
exports and the warehouse (fact, dimension, audit and quarantine tables)."""

from devpulse.sources.tables import read_table, telemetry_lines, usage_events, staff_directory, saved_views, view_charts
from devpulse.sources.jsonl import read_log_files
from devpulse.sources.directory_csv import read_directory_csv

__all__ = [
    "read_table",
    "telemetry_lines",
    "usage_events",
    "staff_directory",
    "saved_views",
    "view_charts",
    "read_log_files",
    "read_directory_csv",
]
