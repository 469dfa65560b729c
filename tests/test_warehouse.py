"""Load semantics of the warehouse: append, refresh, failure, upsert laws."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from devpulse import sources
from devpulse.operators import directory as dim_ops
from devpulse.operators import parsing
from devpulse.operators import usage as usage_ops
from devpulse.operators.usage import rewrite_dates_with_copies
from devpulse.plans import ingestion
from devpulse.schema import LINES_SCHEMA
from devpulse.sources.warehouse import Warehouse


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def _inputs(spark, tables):
    return sources.telemetry_lines(spark, tables), spark.read.parquet(f"{tables}/staff_directory.parquet")


def test_append_twice_doubles_rows_with_same_counters(spark, wh, sf0001):
    lines, staff = _inputs(spark, sf0001)
    a = ingestion.counters_of(ingestion.load(wh, lines, staff)).first()
    b = ingestion.counters_of(ingestion.load(wh, lines, staff)).first()
    assert a == b
    flat = parsing.flatten_telemetry(lines).count()
    assert wh.fact().count() == 2 * flat == 2 * a["events_inserted"]
    assert wh.audit().count() == 2
    ids = [r["run_id"] for r in wh.audit().orderBy("run_id").collect()]
    assert ids[0] < ids[1]


def test_refresh_replaces_fact_and_dimension(spark, wh, sf0001, sf001):
    big, staff_big = _inputs(spark, sf001)
    small, staff_small = _inputs(spark, sf0001)
    ingestion.load(wh, big, staff_big)
    ingestion.load(wh, small, staff_small, replace=True)
    fact = wh.fact()
    expected = parsing.flatten_telemetry(small)
    assert fact.exceptAll(expected).count() == 0 and expected.exceptAll(fact).count() == 0
    dim = dim_ops.current_directory(sources.staff_directory(spark, sf0001))
    assert wh.dimension().exceptAll(dim).count() == 0 and dim.exceptAll(wh.dimension()).count() == 0
    assert wh.audit().count() == 2


def test_failed_load_keeps_previous_state(spark, wh, sf0001, monkeypatch):
    lines, staff = _inputs(spark, sf0001)
    ingestion.load(wh, lines, staff)
    before = wh.fact().count()

    def broken(*args, **kwargs):
        raise RuntimeError("simulated failure while writing the dimension")

    monkeypatch.setattr(wh, "write_directory", broken)
    with pytest.raises(RuntimeError):
        ingestion.load(wh, lines, staff, replace=True)
    assert wh.fact().count() == before
    assert wh.audit().count() == 1


def test_upsert_one_export_at_a_time_equals_all_at_once(spark, sf001):
    raw = sources.staff_directory(spark, sf001)
    cleaned = dim_ops.clean_directory(raw)
    together = dim_ops.upsert_directory(cleaned)
    exports = [r["export_file"] for r in raw.select("export_file", "exported_at").distinct().orderBy("exported_at").collect()]
    current = None
    for name in exports:
        current = dim_ops.upsert_directory(cleaned.filter(F.col("export_file") == name), current)
    again = dim_ops.upsert_directory(cleaned.filter(F.col("export_file") == exports[-1]), current)
    for other in (current, again):
        assert together.exceptAll(other).count() == 0 and other.exceptAll(together).count() == 0


def test_directory_csv_by_header_name(spark, tmp_path):
    from devpulse.sources.directory_csv import MissingColumnsError, read_directory_csv

    # Made-up export with reordered and extra columns, a quoted comma and a tab-padded field.
    p = tmp_path / "exp" / "2025-09-01.csv"
    p.parent.mkdir()
    p.write_text('level,email,extra,full_name,practice,location\nL5,\ta@example.com ,x,"Doe, Ann",Web,PL\n,b@example.com,y,B,,DE\n')
    df = read_directory_csv(spark, str(p), exported_at="2025-09-01 06:00:00")
    rows = dim_ops.clean_directory(df).orderBy("row_no").collect()
    assert [r["email"] for r in rows] == ["a@example.com", "b@example.com"]
    assert rows[0]["full_name"] == "Doe, Ann" and rows[1]["level"] is None and rows[1]["row_no"] == 2
    # Another export with the columns the other way round, and one of the same name elsewhere.
    (p.parent / "more").mkdir()
    (p.parent / "2025-10-01.csv").write_bytes("\ufefflocation,practice,full_name,email,level\r\nPL,Web,Ann,a@example.com,L6\r\n".encode())
    (p.parent / "more" / "2025-09-01.csv").write_text('location,practice,full_name,email,level\nDE,,"C ""x""\nD",c@example.com,L1\nDE,,E,e@example.com,L1\n')
    rows = read_directory_csv(spark, str(p.parent / "{*.csv,more/*.csv}")).orderBy("email", "level").collect()
    assert [(r["email"].strip(), r["location"], r["level"], r["row_no"]) for r in rows] == [
        ("a@example.com", "PL", "L5", 1), ("a@example.com", "PL", "L6", 1), ("b@example.com", "DE", None, 2), ("c@example.com", "DE", "L1", 1), ("e@example.com", "DE", "L1", 2)
    ]
    bad = tmp_path / "bad" / "x.csv"
    bad.parent.mkdir()
    bad.write_text("email,level\na@example.com,L1\n")
    with pytest.raises(MissingColumnsError, match="full_name, location, practice"):
        read_directory_csv(spark, str(bad))


def test_enrichment_broadcasts_the_dimension(spark, sf001):
    from devpulse.plans import usage

    plan = usage.seniority_usage(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_date_filter_reaches_the_scan(spark, sf001):
    from devpulse.plans import usage

    plan = usage.daily_api_totals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,api_request)" in plan


def test_deduplicate_rewrites_only_dates_with_copies(spark, tables, tmp_path):
    """Made-up events: on the first date one stands twice, on the second one shares only its id with another."""
    days = [dt.datetime(2025, 9, 1, 1), dt.datetime(2025, 9, 2, 1)]
    events = [(0, 1, 0), (0, 1, 0), (0, 2, 0), (1, 1, 1), (1, 2, 1)]
    folder = tables([{"event_id": str(d), "event_timestamp": days[d], "batch_line": line, "event_pos": pos} for d, line, pos in events])
    rewritten = rewrite_dates_with_copies(spark.read.parquet(f"{folder}/usage_events.parquet"), str(tmp_path / "out"))
    assert sorted((int(r.event_id), r.batch_line, r.event_pos) for r in rewritten.collect()) == sorted(set(events))
    assert [f.name for f in (tmp_path / "out").iterdir() if f.is_dir()] == ["event_date=2025-09-01"]
    assert rewrite_dates_with_copies(rewritten, str(tmp_path / "again")).count() == 4
    assert not [f for f in (tmp_path / "again").iterdir() if f.is_dir()]


def test_only_deliveries_with_copies_are_compared(spark, tables, tmp_path, monkeypatch):
    """Made-up events of one date; only the first delivery was loaded twice."""
    compared = []
    monkeypatch.setattr(usage_ops, "deduplicate_events", lambda ev, whole=usage_ops.deduplicate_events: compared.append(ev) or whole(ev))
    folder = tables([{"source_file": f, "batch_line": i} for f, i in [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", 2), ("c", 1)]])
    out = rewrite_dates_with_copies(spark.read.parquet(f"{folder}/usage_events.parquet"), str(tmp_path / "out"))
    assert sorted((r.source_file, r.batch_line) for r in out.collect()) == [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("c", 1)]
    assert [r.source_file for r in compared[0].collect()] == ["a"] * 3


def test_directory_upserts_keep_the_dimension(spark, wh, sf001):
    staff = sources.staff_directory(spark, sf001)
    first = ingestion.load_directory(wh, staff)
    again = ingestion.load_directory(wh, staff)
    expected = dim_ops.current_directory(staff)
    for dim in (first, again):
        assert dim.exceptAll(expected).count() == 0 and expected.exceptAll(dim).count() == 0
    assert wh.fact().count() == 0 and wh.audit().count() == 2


def test_counters_observed_twice_are_counted_again(spark, wh, sf0001, monkeypatch):
    """As if tasks had run again after an executor was lost."""
    lines, staff = _inputs(spark, sf0001)
    expected = parsing.load_counters(parsing.load_records(lines)).first().asDict()
    monkeypatch.setattr(Observation, "get", property(lambda self: {name: 2 * n for name, n in expected.items()}))
    row = ingestion.load(wh, lines, staff).first()
    assert {name: row[name] for name in expected} == expected


def test_stored_rows_are_counted_as_they_are_written(spark, wh, sf0001, monkeypatch):
    lines, _ = _inputs(spark, sf0001)
    expected = parsing.load_counters(parsing.load_records(lines)).first().asDict()
    for name in ("_table", "runs"):
        monkeypatch.setattr(wh, name, lambda *args: pytest.fail("a load reads back what it stored"))
    monkeypatch.setattr(parsing, "load_counters", lambda records: pytest.fail("a load decodes its lines twice"))
    assert wh.write_delivery(lines, 1) == expected


@pytest.mark.parametrize("texts", [[], ["", " "], ["{}", "", "{}"]])
def test_delivery_without_rows_to_store(spark, wh, texts):
    lines = spark.createDataFrame([("f", i, None, t) for i, t in enumerate(texts)], LINES_SCHEMA)
    counters = wh.write_delivery(lines, 1)
    assert {name: n for name, n in counters.items() if n} == ({"batches_seen": 2} if "{}" in texts else {})
