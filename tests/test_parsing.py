"""Decoding rules on hand-made delivery lines, and the export round trip."""

import json

import pytest
from pyspark.sql import functions as F

from devpulse.operators import parsing
from devpulse.plans import ingestion
from devpulse.sources.jsonl import read_log_files


def _msg(attrs, body="devassist.api_request", **extra):
    doc = {"body": body, "attributes": attrs, "scope": {"name": "s", "version": "1"}, "resource": {"user.practice": "P"}}
    doc.update(extra)
    return json.dumps(doc)


GOOD = {"event.timestamp": "2024-05-17T08:21:30.500Z", "session.id": "s1", "user.email": "a@example.com", "event.name": "api_request", "input_tokens": " 12 ", "output_tokens": "12.0", "cost_usd": "1e-3", "duration_ms": "1e3"}


def _batch(envelopes):
    return json.dumps({"owner": "o", "logGroup": "g", "logStream": "s", "year": 2025, "month": 12, "day": 3, "logEvents": envelopes})


def _lines(spark, texts):
    rows = [("f.jsonl", i + 1, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, arrived_at timestamp, line_text string")


@pytest.fixture
def dirty(spark):
    # Made-up deliveries for the test: one of each kind of line and envelope.
    def env(msg, ts=1715934090500):
        return {"id": "1", "timestamp": ts, "message": msg}

    return _lines(
        spark,
        [
            "",
            " \t ",
            '{"owner": "o", "logEvents": [',
            "[1]",
            "null",
            "42",
            '{"owner": "o"} trailing',
            json.dumps({"owner": "o"}),
            json.dumps({"owner": "o", "logEvents": {"count": 1}}),
            _batch(
                [
                    env(_msg(GOOD)),
                    env(_msg({**GOOD, "event.timestamp": "not-a-time"})),
                    env(_msg({**GOOD, "event.timestamp": "not-a-time"}), ts=None),
                    env(_msg({**GOOD, "event.timestamp": "2024-03-01T01:30:00+02:00"})),
                    env(_msg({**GOOD, "session.id": ""})),
                    env(_msg([1, 2])),
                    env(""),
                    env("{truncated"),
                    env("[1]"),
                    {"id": "9", "timestamp": 1, "message": {"body": "x"}},
                    {"id": "10", "timestamp": 1},
                    env(json.dumps({"attributes": GOOD})),
                    env(_msg(GOOD), ts=10**17),
                ]
            ),
        ],
    )


def test_line_status(spark, dirty):
    got = [r["line_status"] for r in parsing.read_log_lines(dirty).orderBy("line_no").collect()]
    assert got == ["blank", "blank"] + ["bad_batch_json"] * 5 + ["batch", "batch", "batch"]


def test_envelope_status_and_counters(spark, dirty):
    statuses = [r["status"] for r in parsing.classify_events(dirty).orderBy("event_pos").collect()]
    assert statuses == [
        "inserted",
        "inserted",
        "missing_required",
        "inserted",
        "missing_required",
        "missing_required",
        "bad_event_json",
        "bad_event_json",
        "bad_event_json",
        "missing_required",
        "missing_required",
        "missing_required",
        "inserted",
    ]
    c = parsing.load_counters(parsing.load_records(dirty)).first().asDict()
    assert c == {
        "batches_seen": 3,
        "events_seen": 13,
        "events_inserted": 4,
        "bad_batch_json": 5,
        "bad_event_json": 3,
        "missing_required": 6,
    }


def test_flattened_values(spark, dirty):
    rows = parsing.flatten_telemetry(dirty).orderBy("event_pos").collect()
    first = rows[0]
    assert first["input_tokens"] == 12 and first["output_tokens"] is None
    assert first["cost_usd"] == pytest.approx(0.001) and first["duration_ms"] is None
    assert first["resource_practice"] == "P" and first["event_hour"] == 8
    offset = rows[2]
    assert str(offset["event_timestamp"]) == "2024-02-29 23:30:00"
    assert str(offset["event_date"]) == "2024-02-29"


def test_values_of_other_json_types(spark):
    # Made-up messages: values that aren't texts, repeated keys, and parts that aren't objects.
    attrs = {**GOOD, "session.id": 7, "model": {"b": 1, "a": [None]}, "source": None, "attempt": 3, "success": True, "cost_usd": 0.25, "event.timestamp": 2025}
    texts = [_msg(attrs, resource=5), _msg(GOOD, scope=None)[:-1] + ', "body": "last"}', " " + _msg(GOOD, body=None), _msg(GOOD) + ",1"]
    lines = _lines(spark, [_batch([{"id": 5, "timestamp": 1715934090500, "message": t} for t in texts] + [None, 3, []])])
    assert [r["status"] for r in parsing.classify_events(lines).orderBy("event_pos").collect()] == ["inserted"] * 2 + ["missing_required", "bad_event_json"] + ["missing_required"] * 3
    first, second = parsing.flatten_telemetry(lines).orderBy("event_pos").collect()
    names = ["event_id", "session_id", "model", "source", "attempt", "success", "cost_usd", "resource_practice", "scope_name", "event_hour"]
    assert [first[n] for n in names] == ["5", "7", '{"a":[null],"b":1}', None, 3, True, 0.25, None, "s", 8]
    assert (second["event_body"], second["scope_name"], second["resource_practice"]) == ("last", None, "P")


def test_fields_of_a_message_are_read_together(spark, dirty):
    plan = parsing.flatten_telemetry(dirty)._jdf.queryExecution().executedPlan().toString()
    assert "StructField(session.id" in plan and "$.attributes" not in plan


def test_coercion_rules(spark):
    from devpulse.functions import text_to_bigint, text_to_bool, text_to_double

    vals = [" 12 ", "12.0", "1e3", "", "nan", "inf", "TRUE ", " False", "yes", "1", "-7"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = df.select("v", text_to_bigint("v").alias("i"), text_to_double("v").alias("d"), text_to_bool("v").alias("b")).collect()
    by = {r["v"]: r for r in got}
    assert by[" 12 "]["i"] == 12 and by["12.0"]["i"] is None and by["1e3"]["i"] is None and by["-7"]["i"] == -7
    assert by["1e3"]["d"] == 1000.0 and by["nan"]["d"] is None and by[""]["d"] is None
    assert by["TRUE "]["b"] is True and by[" False"]["b"] is False and by["yes"]["b"] is None and by["1"]["b"] is None


def test_counters_identity_on_odd_tables(spark, odd):
    by_file = ingestion.ingest_counters_by_file(spark, odd)
    bad = by_file.filter(
        (F.col("events_seen") != F.col("events_inserted") + F.col("bad_event_json") + F.col("missing_required"))
        | (F.col("lines") != F.col("blank_lines") + F.col("batches_seen") + F.col("bad_batch_json"))
    )
    assert bad.count() == 0
    rejects = ingestion.quarantine_rejects(spark, odd).groupBy("reason").count().collect()
    totals = by_file.agg(*[F.sum(c).alias(c) for c in ["bad_batch_json", "bad_event_json", "missing_required"]]).first()
    assert {r["reason"]: r["count"] for r in rejects} == {k: v for k, v in totals.asDict().items() if v}


def test_pack_round_trip(spark, sf0001, tmp_path):
    from devpulse.sources import usage_events

    ev = usage_events(spark, sf0001)
    out = str(tmp_path / "export")
    batches = ingestion.export_batches(ev, out)
    assert batches.agg(F.sum("event_count")).first()[0] == ev.count()
    assert batches.filter(F.col("event_count") > 10).count() == 0
    lines = read_log_files(spark, f"{out}/lines", glob="*.txt")
    back = parsing.flatten_telemetry(lines)
    cols = [c for c in ev.columns if c not in ("source_file", "batch_line", "event_pos", "batch_timestamp_ms", "batch_year", "batch_month", "batch_day", "batch_owner", "batch_log_group", "batch_log_stream")]
    assert back.select(*cols).exceptAll(ev.select(*cols)).count() == 0
    assert ev.select(*cols).exceptAll(back.select(*cols)).count() == 0


def test_line_numbers_of_raw_files(spark, tmp_path):
    # Made-up delivery file with blank lines, split into several blocks.
    p = tmp_path / "land" / "a.jsonl"
    p.parent.mkdir()
    texts = [f'{{"n": {i}}}' if i % 7 else "" for i in range(1, 3001)]
    p.write_text("".join(t + "\n" for t in texts))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_log_files(spark, str(tmp_path / "land"), base=str(tmp_path))
        got = sorted((r["line_no"], r["line_text"]) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, t) for i, t in enumerate(texts)]
    assert df.select("source_file").distinct().first()[0] == "land/a.jsonl"
