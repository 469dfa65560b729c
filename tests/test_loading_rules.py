"""Rules that loads, reports and exports keep, each on a small made-up case."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from devpulse.functions import round_half_away
from devpulse.operators import forecast, packing, parsing, stats
from devpulse.plans import ingestion, views
from devpulse.sources import warehouse as warehouse_module
from devpulse.sources.warehouse import Warehouse

LINES = "source_file string, line_no bigint, line_text string"
STAFF = "email string, full_name string, practice string, level string, location string, export_file string, exported_at timestamp, row_no bigint"
MESSAGE = r'{\"body\":\"devassist.x\",\"attributes\":{\"session.id\":\"s\",\"user.email\":\"e\"}}'
GOOD = '{"logEvents":[{"id":"1","timestamp":1757000000000,"message":"' + MESSAGE + '"}]}'


@pytest.mark.parametrize(
    ("text", "status"),
    [
        ('{"owner":"o"} {"b":1}', "bad_batch_json"),
        ('{"owner":"o"}}', "bad_batch_json"),
        ('{"owner":"o"},{"b":1}', "bad_batch_json"),
        ('{"owner":"o"},null', "bad_batch_json"),
        ('{"a":1}]}', "bad_batch_json"),
        ('{"a":1}]} trailing words', "bad_batch_json"),
        ('{"a":1}],"x":[2', "bad_batch_json"),
        ('{"a":1},', "bad_batch_json"),
        ('{"a":"]}"}', "batch"),
        ('{"a":1,"a":2}', "batch"),
        (' {"a":1}\t', "batch"),
        ("[1]", "bad_batch_json"),
        (" ", "blank"),
    ],
)
def test_a_batch_is_one_object(spark, text, status):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    assert parsing.read_log_lines(spark.createDataFrame([("f", 1, text)], LINES)).first()["line_status"] == status


@pytest.mark.parametrize("tail", ["]}", "]} trailing words", '],"x":[2', ",1"])
def test_a_message_is_one_object(spark, tail):
    line = GOOD.replace(MESSAGE, MESSAGE + tail.replace('"', r"\""))
    assert parsing.classify_events(spark.createDataFrame([("f", 1, line)], LINES)).first()["status"] == "bad_event_json"


def test_no_filter_parses_below_the_explode(spark):
    plan = parsing.flatten_telemetry(spark.createDataFrame([("f", 1, GOOD)], LINES))._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Generate posexplode") :]
    assert not any("parse_json" in line for line in below.splitlines() if "Filter" in line)


@pytest.mark.parametrize("step", ["write_delivery", "write_directory", "finish"])
@pytest.mark.parametrize("replace", [False, True])
def test_a_failed_load_can_be_repeated(spark, tmp_path, monkeypatch, step, replace):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    lines, staff = spark.createDataFrame([("f", 1, GOOD), ("f", 2, "bad")], LINES), spark.createDataFrame([], STAFF)
    ingestion.load(wh, lines, staff)

    real = getattr(warehouse_module.Warehouse, step)

    def fail_after(self, *args):
        if step != "finish":
            real(self, *args)
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(warehouse_module.Warehouse, step, fail_after)
        with pytest.raises(OSError):
            ingestion.load(wh, lines, staff, replace=replace)
    assert wh.fact().count() == wh.audit().count() == 1
    ingestion.load(wh, lines, staff, replace=replace)
    assert wh.audit().count() == 2
    assert wh.fact().count() == (1 if replace else 2)
    assert [r.raw_text for r in wh.quarantine().collect()] == ["bad"] * (1 if replace else 2)


def test_a_load_without_accepted_rows_is_readable(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ingestion.load(wh, spark.createDataFrame([("f", 1, "bad")], LINES), spark.createDataFrame([], STAFF))
    assert wh.fact().count() == 0


def test_a_constant_series_has_no_r2(spark):
    series = spark.range(6).select(F.date_add(F.lit("2025-01-01").cast("date"), F.col("id").cast("int")).alias("event_date"), F.lit(0.1).alias("y"))
    assert forecast.fit_summary(forecast.fit_history(series, "y")).select(forecast.r2_col()).first()[0] is None


def test_ties_round_away_from_zero(spark):
    row = spark.range(1).select(*[round_half_away(F.lit(x), 2).alias(str(i)) for i, x in enumerate([29 / 200, -29 / 200, 1.005, -0.001])]).first()
    assert list(row) == [0.15, -0.15, 1.01, 0.0]


@pytest.mark.parametrize("values", [[], [5], [1, 2], [3] * 7, [0, 0, 10, 10, 10**9], list(range(0, 5000, 7)) * 2])
def test_percentiles_equal_numpy(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "session_tokens long")
    got = stats.token_distribution(rows).first()
    q = (lambda p: float(np.percentile(values, p))) if values else (lambda p: 0.0)
    assert (got.median, got.p90, got.p99, got.iqr) == pytest.approx((q(50), q(90), q(99), q(75) - q(25)), abs=6e-4)


def test_trend_keeps_three_groups(spark, sf0001):
    trend = views.view_trend_top_groups(spark, sf0001)
    assert trend.groupBy("view_id").agg(F.count_distinct("group_value").alias("n")).agg(F.max("n")).first()[0] == 3


def test_export_writes_a_file_for_each_date(spark, sf0001, tmp_path):
    batches = ingestion.export_batches(ingestion.Inputs(spark, sf0001).events(), str(tmp_path / "out"))
    files = [p.parent.name for p in (tmp_path / "out/lines").rglob("part-*")]
    assert len(files) == len(set(files)) == batches.select("event_date").distinct().count()


def test_export_moves_and_sorts_events_once(spark, sf0001, tmp_path):
    ev = ingestion.Inputs(spark, sf0001).events()
    lines = packing.pack_log_batches(ev)
    lines.collect()
    plan = lines._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"\bExchange\b", plan)) == len(re.findall(r"\bSort\b", plan)) == 1
    plain, packed = (ingestion.export_batches(ev, f"{tmp_path}/{c}", compression=c) for c in ("none", "gzip"))
    assert sorted(plain.collect()) == sorted(packed.collect())
    assert [p.name for p in (tmp_path / "gzip").iterdir()] == ["lines"]


def test_payloads_leave_out_nulls(spark, tables):
    """Made-up events: one with few values, one with none but its time."""
    folder = tables([{"event_body": "b", "session_id": "s", "user_email": 'e"', "attempt": 2, "cost_usd": 1e-7, "success": True, "host_name": "h"}, {}])
    payloads = ingestion.Inputs(spark, folder).events().orderBy("event_id").select(packing.payload_json().alias("payload"))
    time = '"event.timestamp":"2025-09-01T00:00:00.000000Z"'
    assert [r.payload for r in payloads.collect()] == [
        '{"body":"b","attributes":{' + time + r',"session.id":"s","user.email":"e\"","attempt":"2","cost_usd":"1.0E-7","success":"true"},"scope":{},"resource":{"host.name":"h"}}',
        '{"attributes":{' + time + '},"scope":{},"resource":{}}',
    ]
    # Functions on maps with conditions of their own run outside of generated code.
    assert "lambda" not in payloads._jdf.queryExecution().executedPlan().toString()
