"""Column names and types of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the event fact, in table order, with their Spark SQL types.
FACT_COLUMNS: list[tuple[str, str]] = [
    ("event_id", "string"),
    ("source_file", "string"),
    ("batch_line", "bigint"),
    ("event_pos", "int"),
    ("batch_timestamp_ms", "bigint"),
    ("batch_owner", "string"),
    ("batch_log_group", "string"),
    ("batch_log_stream", "string"),
    ("batch_year", "bigint"),
    ("batch_month", "bigint"),
    ("batch_day", "bigint"),
    ("event_timestamp", "timestamp"),
    ("event_date", "date"),
    ("event_hour", "int"),
    ("event_body", "string"),
    ("event_name", "string"),
    ("session_id", "string"),
    ("user_email", "string"),
    ("organization_id", "string"),
    ("terminal_type", "string"),
    ("user_account_uuid", "string"),
    ("user_id", "string"),
    ("model", "string"),
    ("tool_name", "string"),
    ("decision", "string"),
    ("source", "string"),
    ("decision_source", "string"),
    ("decision_type", "string"),
    ("input_tokens", "bigint"),
    ("output_tokens", "bigint"),
    ("cache_creation_tokens", "bigint"),
    ("cache_read_tokens", "bigint"),
    ("duration_ms", "bigint"),
    ("prompt_length", "bigint"),
    ("attempt", "bigint"),
    ("tool_result_size_bytes", "bigint"),
    ("cost_usd", "double"),
    ("success", "boolean"),
    ("status_code", "string"),
    ("error_message", "string"),
    ("scope_name", "string"),
    ("scope_version", "string"),
    ("host_arch", "string"),
    ("host_name", "string"),
    ("os_type", "string"),
    ("os_version", "string"),
    ("service_name", "string"),
    ("service_version", "string"),
    ("resource_practice", "string"),
    ("resource_profile", "string"),
    ("resource_serial", "string"),
]
FACT_NAMES = [n for n, _ in FACT_COLUMNS]

# Occurrence key of a loaded event: file, line and position in the batch.
OCCURRENCE_KEY = ["source_file", "batch_line", "event_pos"]

# Columns added by the employee-dimension join.
ENRICHED_EXTRA = [
    ("full_name", "string"),
    ("employee_practice", "string"),
    ("employee_level", "string"),
    ("employee_location", "string"),
    ("practice", "string"),
    ("level", "string"),
]

DIRECTORY_FIELDS = ["email", "full_name", "practice", "level", "location"]

LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("line_text", T.StringType(), True),
    ]
)

AUDIT_COLUMNS: list[tuple[str, str]] = [
    ("run_id", "bigint"),
    ("started_at", "timestamp"),
    ("finished_at", "timestamp"),
    ("telemetry_path", "string"),
    ("employees_path", "string"),
    ("replace_mode", "boolean"),
    ("batches_seen", "bigint"),
    ("events_seen", "bigint"),
    ("events_inserted", "bigint"),
    ("bad_batch_json", "bigint"),
    ("bad_event_json", "bigint"),
    ("missing_required", "bigint"),
    ("notes", "string"),
]

COUNTER_NAMES = [
    "batches_seen",
    "events_seen",
    "events_inserted",
    "bad_batch_json",
    "bad_event_json",
    "missing_required",
]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string such as ``"a string, b bigint"``."""
    return ", ".join(f"{n} {t}" for n, t in columns)
