"""Streams on small made-up files, stopped and failing between micro-batches."""

import datetime as dt

import pytest

from devpulse.operators import parsing
from devpulse.sources import read_log_files
from devpulse.sources.warehouse import Warehouse
from devpulse.streaming import current_trend, stream_daily_trend, stream_ingest
from devpulse.streaming.ingest import stream_counters
from devpulse.streaming.trend import append_updates

# Made-up deliveries: a good batch between lines that are blank or no JSON.
MESSAGE = r'{\"body\":\"devassist.x\",\"attributes\":{\"session.id\":\"s\",\"user.email\":\"e\"}}'
GOOD = '{"logEvents":[{"id":"1","timestamp":1757000000000,"message":"' + MESSAGE + '"}]}'


def test_stream_equals_batch_after_a_failure(spark, tmp_path, monkeypatch):
    landing, root = tmp_path / "landing", str(tmp_path / "wh")
    landing.mkdir()
    names = ["a.jsonl", "b[1]{x}.jsonl", "c d*.jsonl", "empty.jsonl"]

    def run():
        stream_ingest(spark, str(landing), root, str(tmp_path / "checkpoint"), base=str(landing)).awaitTermination()

    for name, text in zip(names[:2], ["no\n\n" + GOOD + "\n", GOOD + "\r\nno"], strict=True):
        (landing / name).write_bytes(text.encode())
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "finish", lambda *args: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            run()
    assert Warehouse(spark, root).fact().count() == 0
    run()
    for name, text in zip(names[2:], [GOOD + "\n" + GOOD, ""], strict=True):
        (landing / name).write_bytes(text.encode())
    run()
    run()
    wh = Warehouse(spark, root)
    records = parsing.load_records(read_log_files(spark, str(landing), str(landing)))
    assert wh.fact().count() == 4
    assert stream_counters(spark, root).selectExpr("sum(events_inserted)", "sum(bad_batch_json)", "count(*)").first()[:] == (4, 2, 2)
    for streamed, batch in ((wh.fact(), parsing.flatten_events(records)), (wh.quarantine(), parsing.rejects(records))):
        assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.select(streamed.columns).collect()))


def test_many_small_files_are_one_load(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "wh")
    landing.mkdir()
    for i in range(120):
        (landing / f"{i}.jsonl").write_text(GOOD + "\n")
    stream_ingest(spark, str(landing), root, str(tmp_path / "checkpoint")).awaitTermination()
    assert [r.events_inserted for r in stream_counters(spark, root).collect()] == [120]


def test_trend_takes_updated_groups_once(spark, tmp_path):
    schema = "event_date date, group_value string, input_tokens long, output_tokens long, event_count long, cost_sum double"
    day, root = dt.date(2025, 1, 1), str(tmp_path / "trend")
    assert current_trend(spark, root).count() == 0
    append_updates(spark.createDataFrame([(day, "a", 1, 1, 1, 0.5), (day, None, 2, 2, 1, 0.5)], schema), 0, root)
    for _ in range(2):
        append_updates(spark.createDataFrame([(day, None, 5, 5, 2, 1.0), (day, "b", 3, 3, 1, 0.0)], schema), 1, root)
    assert sorted((r.group_value or "", r.total_tokens, r.event_count) for r in current_trend(spark, root).collect()) == [("", 10, 2), ("a", 2, 1), ("b", 6, 1)]


@pytest.mark.parametrize("watermark", [None, "2 days"])
def test_a_watermark_drops_rows_of_finished_dates(spark, tables, tmp_path, watermark):
    """Made-up events arrive in three steps; the last ones are 20 days and one day late."""
    steps = [[dt.datetime(2025, 9, 1, 5)], [dt.datetime(2025, 9, 21, 5)], [dt.datetime(2025, 9, 1, 6), dt.datetime(2025, 9, 20, 6)]]
    folder = tables([{"event_timestamp": at, "user_email": "a", "model": "m", "input_tokens": 1} for step in steps for at in step])
    rows, directory = spark.read.parquet(f"{folder}/usage_events.parquet"), spark.read.parquet(f"{folder}/staff_directory.parquet")
    for i, step in enumerate(steps):
        rows.where(rows.event_timestamp.isin(step)).coalesce(1).write.parquet(f"{tmp_path}/landing/{i}")
        events = spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/landing")
        stream_daily_trend(events, directory, f"{tmp_path}/trend", f"{tmp_path}/checkpoint", split="model", watermark=watermark).awaitTermination()
    got = {(str(r.event_date), r.group_value): r.event_count for r in current_trend(spark, f"{tmp_path}/trend").collect()}
    assert got == {("2025-09-01", "m"): 1 if watermark else 2, ("2025-09-20", "m"): 1, ("2025-09-21", "m"): 1}


def test_trend_keeps_its_small_state_in_few_partitions(spark, tables, tmp_path):
    folder, setting = tables([{"event_timestamp": dt.datetime(2025, 9, 1, 5), "user_email": "a"}]), "spark.sql.shuffle.partitions"
    directory, before = spark.read.parquet(f"{folder}/staff_directory.parquet"), spark.conf.get(setting)
    events = spark.readStream.schema(spark.read.parquet(f"{folder}/usage_events.parquet").schema).parquet(f"{folder}/usage_events.parquet")
    spark.conf.set(setting, "40")
    try:
        query = stream_daily_trend(events, directory, f"{tmp_path}/trend", f"{tmp_path}/checkpoint")
        assert spark.conf.get(setting) == "40"
        query.awaitTermination()
    finally:
        spark.conf.set(setting, before)
    assert query.recentProgress[0]["stateOperators"][0]["numShufflePartitions"] <= 16
    assert current_trend(spark, f"{tmp_path}/trend").first().event_count == 1
