"""Decoding collector deliveries: lines -> batches -> envelopes -> typed events.

Rules, in order, for one delivered line:

* empty or white-space text: ``blank`` (uses a line number, counts nowhere);
* text that is not one JSON object: ``bad_batch_json``;
* otherwise a ``batch``; each element of its ``logEvents`` array (none when
  absent or not an array) is an envelope, at a 0-based position.

An envelope is ``inserted`` when its ``message`` is a string holding a JSON
object with a ``body``, its ``attributes`` (non-objects count as empty) carry
a non-empty ``session.id`` and ``user.email``, and it has a time:
``event.timestamp`` as ISO-8601 (no offset means UTC), else the envelope's
integral epoch-ms ``timestamp``, within years 1-9999. A message string that
is not JSON object text is ``bad_event_json``; every other reject is
``missing_required``.

Everything is narrow, per-row work on executors: JSON is parsed once per line
and once per message into a Spark VARIANT value, and one cast to a struct reads
all its fields. A lookup for each field would search the object's keys each time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions import (
    epoch_ms_to_ts,
    is_blank,
    is_integral,
    iso_text_to_utc,
    text_to_bigint,
    text_to_bool,
    text_to_double,
    variant_type,
)
from devpulse.schema import FACT_COLUMNS

BLANK, BATCH, BAD_BATCH = "blank", "batch", "bad_batch_json"
INSERTED, BAD_EVENT, MISSING = "inserted", "bad_event_json", "missing_required"
#: The load counter that counts the stored rows of each status.
COUNTED_AS = {INSERTED: "events_inserted", BAD_BATCH: "bad_batch_json", BAD_EVENT: "bad_event_json", MISSING: "missing_required"}

# Attribute keys copied as text, with their fact column names.
TEXT_ATTRIBUTES = {
    "event.name": "event_name",
    "session.id": "session_id",
    "user.email": "user_email",
    "organization.id": "organization_id",
    "terminal.type": "terminal_type",
    "user.account_uuid": "user_account_uuid",
    "user.id": "user_id",
    "model": "model",
    "tool_name": "tool_name",
    "decision": "decision",
    "source": "source",
    "decision_source": "decision_source",
    "decision_type": "decision_type",
    "status_code": "status_code",
    "error": "error_message",
}
# Attribute keys holding integers.
INTEGER_ATTRIBUTES = [
    "input_tokens",
    "output_tokens",
    "cache_creation_tokens",
    "cache_read_tokens",
    "duration_ms",
    "prompt_length",
    "attempt",
    "tool_result_size_bytes",
]
# Resource keys and their fact column names.
RESOURCE_KEYS = {
    "host.arch": "host_arch",
    "host.name": "host_name",
    "os.type": "os_type",
    "os.version": "os_version",
    "service.name": "service_name",
    "service.version": "service_version",
    "user.practice": "resource_practice",
    "user.profile": "resource_profile",
    "user.serial": "resource_serial",
}


def _struct(texts: Iterable[str], **others: str) -> str:
    """The type of a struct of text fields, and of others with types of their own."""
    fields = {**dict.fromkeys(texts, "string"), **others}
    return f"struct<{', '.join(f'`{name}`: {type_}' for name, type_ in fields.items())}>"


# What is read from batches, their envelopes and messages. Values whose JSON type matters stay variants.
ENVELOPE = _struct(["id"], timestamp="variant", message="variant")
BATCH_FIELDS = _struct(["owner", "logGroup", "logStream"], year="variant", month="variant", day="variant", logEvents=f"array<{ENVELOPE}>")
PAYLOAD = _struct(
    ["body"],
    attributes=_struct([*TEXT_ATTRIBUTES, *INTEGER_ATTRIBUTES, "cost_usd", "success"], **{"event.timestamp": "variant"}),
    scope=_struct(["name", "version"]),
    resource=_struct(RESOURCE_KEYS),
)
#: The part of a payload that decides on an event's status.
STATUS_FIELDS = _struct(["body"], attributes=_struct(["session.id", "user.email"], **{"event.timestamp": "variant"}))


def _parsed_object(text: str) -> Column:
    """The value of column ``text`` if it is one JSON object and nothing else.

    The parser stops after the first value it meets. So the text is parsed as
    the first element of an array that ends with a hash of the text: only if the
    text is one whole value does the hash come second. :func:`_only` tests that.
    """
    t = F.col(text)
    opens = (F.substring(t, 1, 1) == "{") | (F.regexp_extract(t, r"^\s*(\S)", 1) == "{")
    return F.when(opens, F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), F.xxhash64(t).cast("string"), F.lit("]"))))


def _only(wrapped: str, text: str, type_: str) -> Column:
    """The fields of the object that is all of ``text``, as a struct of this type."""
    return F.when(F.try_variant_get(F.col(wrapped), "$[1]", "bigint") == F.xxhash64(text), F.try_variant_get(F.col(wrapped), "$[0]", type_))


def _integer(v: Column) -> Column:
    return F.when(is_integral(v), F.try_variant_get(v, "$", "bigint"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Per line: its status, the batch's fields and the envelope array.

    Intermediate values are separate columns so each JSON document is
    parsed once and each test is evaluated once per row. The text itself is
    kept for bad lines only, since every envelope of a line repeats it.
    """
    raw = lines.select("source_file", "line_no", "line_text", _parsed_object("line_text").alias("_raw"))
    batch = raw.select("source_file", "line_no", "line_text", _only("_raw", "line_text", BATCH_FIELDS).alias("_batch"))
    status = (
        F.when(F.col("line_text").isNull() | is_blank(F.col("line_text")), BLANK)
        .when(F.col("_batch").isNotNull(), BATCH)
        .otherwise(BAD_BATCH)
    )
    parsed = batch.select("source_file", "line_no", "line_text", "_batch", status.alias("line_status"))
    bad_text = F.when(F.col("line_status") == BAD_BATCH, F.col("line_text")).alias("line_text")
    envelopes = F.when(F.col("line_status") == BATCH, F.col("_batch.logEvents"))
    return parsed.select("source_file", "line_no", bad_text, "_batch", "line_status", envelopes.alias("_envelopes"))


def read_log_lines(lines: DataFrame) -> DataFrame:
    """source_file, line_no, line_status and the envelope count of every line."""
    p = parse_lines(lines)
    return p.select(
        "source_file",
        "line_no",
        "line_status",
        F.when(F.col("_envelopes").isNotNull(), F.size("_envelopes")).otherwise(F.lit(0)).cast("bigint").alias(
            "event_count"
        ),
    )


def _batch_fields(b: Column) -> list[Column]:
    return [
        b["owner"].alias("batch_owner"),
        b["logGroup"].alias("batch_log_group"),
        b["logStream"].alias("batch_log_stream"),
        _integer(b["year"]).alias("batch_year"),
        _integer(b["month"]).alias("batch_month"),
        _integer(b["day"]).alias("batch_day"),
    ]


def envelope_rows(lines: DataFrame, outer: bool = False) -> DataFrame:
    """One row per envelope of every batch line, with the batch header.

    With ``outer``, lines without envelopes (blank, bad, or batches with no
    usable array) also give one row with a NULL ``event_pos``, so a single
    narrow frame carries every line and every envelope.
    """
    p = parse_lines(lines)
    # The inner form adds a test of the array's size, which Spark moves below the parse and so repeats it.
    gen = F.posexplode_outer("_envelopes").alias("event_pos", "_env")
    rows = p.select("source_file", "line_no", "line_text", "line_status", *_batch_fields(F.col("_batch")), gen)
    rows = rows if outer else rows.filter(F.col("event_pos").isNotNull())
    e = F.col("_env")
    is_str = F.coalesce(variant_type(e["message"]) == "STRING", F.lit(False))
    return rows.select(
        "source_file",
        "line_no",
        "line_text",
        "line_status",
        F.col("event_pos").cast("int").alias("event_pos"),
        "batch_owner",
        "batch_log_group",
        "batch_log_stream",
        "batch_year",
        "batch_month",
        "batch_day",
        e["id"].alias("envelope_id"),
        _integer(e["timestamp"]).alias("envelope_timestamp_ms"),
        F.when(is_str, F.try_variant_get(e["message"], "$", "string")).alias("message"),
        is_str.alias("message_is_string"),
    )


def explode_log_events(lines: DataFrame) -> DataFrame:
    """The envelope rows with the batch header, as exposed columns."""
    return envelope_rows(lines).select(
        "source_file",
        "line_no",
        "event_pos",
        "batch_owner",
        "batch_log_group",
        "batch_log_stream",
        "batch_year",
        "batch_month",
        "batch_day",
        "envelope_id",
        "envelope_timestamp_ms",
        "message",
        "message_is_string",
    )


def decode_envelopes(env: DataFrame, payload: str = PAYLOAD) -> DataFrame:
    """Parse each message, resolve the event time and assign the status.

    Adds ``status`` (NULL on rows that are not envelopes), the payload's fields
    ``_p`` and ``event_timestamp``. ``payload`` names these fields: ``STATUS_FIELDS``
    are enough where only the status is wanted. Each step is its own projection so the
    parse and the time resolution run once per envelope.
    """
    raw = env.withColumn("_raw", F.when(F.col("message_is_string"), _parsed_object("message")))
    parsed = raw.withColumn("_p", _only("_raw", "message", payload)).drop("_raw")
    pv = F.col("_p")
    time = pv["attributes"]["event.timestamp"]
    timed_text = parsed.withColumn("_ts_text", F.when(variant_type(time) == "STRING", F.try_variant_get(time, "$", "string")))
    iso = timed_text.withColumn("_iso", iso_text_to_utc(F.col("_ts_text")))
    ts = F.coalesce(
        F.when(F.year(F.col("_iso")).between(1, 9999), F.col("_iso")), epoch_ms_to_ts(F.col("envelope_timestamp_ms"))
    )
    timed = iso.withColumn("event_timestamp", ts)
    ok = (
        pv["body"].isNotNull()
        & (F.coalesce(pv["attributes"]["session.id"], F.lit("")) != "")
        & (F.coalesce(pv["attributes"]["user.email"], F.lit("")) != "")
        & F.col("event_timestamp").isNotNull()
    )
    status = (
        F.when(F.col("event_pos").isNull(), F.lit(None).cast("string"))
        .when(~F.col("message_is_string"), MISSING)
        .when(pv.isNull(), BAD_EVENT)
        .when(ok, INSERTED)
        .otherwise(MISSING)
    )
    # The status is produced by a one-row generator: filters on it (accepted
    # rows, rejects) then stay above the decode instead of being pushed down
    # and re-evaluating the whole decode inside the filter.
    labelled = timed.select("*", F.inline(F.array(F.struct(status.alias("status")))))
    return labelled.drop("_ts_text", "_iso")


def classify_events(lines: DataFrame) -> DataFrame:
    """source_file, line_no, event_pos and status of every envelope."""
    return decode_envelopes(envelope_rows(lines), STATUS_FIELDS).select("source_file", "line_no", "event_pos", "status")


def _text(obj: str, key: str) -> Column:
    return F.col("_p")[obj][key]


def flatten_columns() -> list[Column]:
    """The fact columns of a decoded envelope row, from the payload's fields
    (a non-object attributes value yields NULLs)."""
    attrs = {c: _text("attributes", k).alias(c) for k, c in TEXT_ATTRIBUTES.items()}
    ints = {k: text_to_bigint(_text("attributes", k)).alias(k) for k in INTEGER_ATTRIBUTES}
    res = {c: _text("resource", k).alias(c) for k, c in RESOURCE_KEYS.items()}
    ts = F.col("event_timestamp")
    values = {
        "event_id": F.col("envelope_id").alias("event_id"),
        "source_file": F.col("source_file"),
        "batch_line": F.col("line_no").alias("batch_line"),
        "event_pos": F.col("event_pos"),
        "batch_timestamp_ms": F.col("envelope_timestamp_ms").alias("batch_timestamp_ms"),
        "batch_owner": F.col("batch_owner"),
        "batch_log_group": F.col("batch_log_group"),
        "batch_log_stream": F.col("batch_log_stream"),
        "batch_year": F.col("batch_year"),
        "batch_month": F.col("batch_month"),
        "batch_day": F.col("batch_day"),
        "event_timestamp": ts,
        "event_date": F.to_date(ts).alias("event_date"),
        "event_hour": F.hour(ts).alias("event_hour"),
        "event_body": F.col("_p.body").alias("event_body"),
        "cost_usd": text_to_double(_text("attributes", "cost_usd")).alias("cost_usd"),
        "success": text_to_bool(_text("attributes", "success")).alias("success"),
        "scope_name": _text("scope", "name").alias("scope_name"),
        "scope_version": _text("scope", "version").alias("scope_version"),
        **attrs,
        **ints,
        **res,
    }
    return [values[n].cast(t).alias(n) for n, t in FACT_COLUMNS]


def flatten_events(decoded: DataFrame) -> DataFrame:
    """Typed, flat fact rows of the accepted envelopes."""
    return decoded.filter(F.col("status") == INSERTED).select(*flatten_columns())


def flatten_telemetry(lines: DataFrame) -> DataFrame:
    return flatten_events(decode_envelopes(envelope_rows(lines)))


def load_records(lines: DataFrame, payload: str = PAYLOAD) -> DataFrame:
    """Every line and envelope in one narrow frame: line status, envelope
    position (NULL for a line without envelopes) and envelope status."""
    return decode_envelopes(envelope_rows(lines, outer=True), payload)


def rejects(records: DataFrame) -> DataFrame:
    """Rejected lines and envelopes with their reason and raw text."""
    bad_line = F.col("line_status") == BAD_BATCH
    bad_env = F.col("status").isin(BAD_EVENT, MISSING)
    return records.filter(bad_line | bad_env).select(
        "source_file",
        "line_no",
        F.when(~bad_line, F.col("event_pos")).alias("event_pos"),
        F.when(bad_line, F.lit(BAD_BATCH)).otherwise(F.col("status")).alias("reason"),
        F.when(bad_line, F.col("line_text")).otherwise(F.col("message")).alias("raw_text"),
    )


def rows_to_store(records: DataFrame) -> DataFrame:
    """Accepted events and rejects as one table: the fact columns, ``raw_text``
    of rejects, and ``status``, which is the reason of a reject. A rejected line
    has no event position, and rejects have no event date."""
    bad_line = F.col("line_status") == BAD_BATCH
    rows = records.withColumn("status", F.when(bad_line, BAD_BATCH).otherwise(F.col("status"))).filter(F.col("status").isNotNull())
    accepted = F.col("status") == INSERTED
    text = F.when(bad_line, F.col("line_text")).when(~accepted, F.col("message"))
    stored = rows.select(*flatten_columns(), text.alias("raw_text"), "status")
    return stored.withColumn("event_date", F.when(accepted, F.col("event_date")))


def counter_columns() -> list[Column]:
    """Aggregates of :func:`load_records` rows giving the load counters."""
    is_batch = F.col("line_status") == BATCH
    first_row_of_line = F.col("event_pos").isNull() | (F.col("event_pos") == 0)
    return [
        F.count_if(first_row_of_line).alias("lines"),
        F.count_if(first_row_of_line & (F.col("line_status") == BLANK)).alias("blank_lines"),
        F.count_if(first_row_of_line & is_batch).alias("batches_seen"),
        F.count_if(first_row_of_line & (F.col("line_status") == BAD_BATCH)).alias("bad_batch_json"),
        F.count_if(is_batch & F.col("event_pos").isNotNull()).alias("events_seen"),
        F.count_if(F.col("status") == INSERTED).alias("events_inserted"),
        F.count_if(F.col("status") == BAD_EVENT).alias("bad_event_json"),
        F.count_if(F.col("status") == MISSING).alias("missing_required"),
    ]


def ingest_counters_by_file(lines: DataFrame) -> DataFrame:
    return load_records(lines, STATUS_FIELDS).groupBy("source_file").agg(*counter_columns())


def load_counters(records: DataFrame) -> DataFrame:
    """One row of the six load counters over all records."""
    return records.agg(*counter_columns()).select(
        "batches_seen", "events_seen", "events_inserted", "bad_batch_json", "bad_event_json", "missing_required"
    )
