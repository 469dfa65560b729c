"""Jobs that follow usage over time, against plain Python on small made-up tables."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from devpulse.operators.session_trend import session_token_trend, update_summaries
from devpulse.plans import forecasting, usage
from devpulse.streaming.work_sessions import append_stretches, stream_work_sessions, work_sessions

DAY = dt.datetime(2025, 9, 1)
API = {"event_name": "api_request"}


def staff(email, practice, month):
    return {"email": email, "practice": practice, "level": "L1", "export_file": f"{month}.csv", "exported_at": dt.datetime(2025, month, 1), "row_no": 1}


def test_cost_stays_with_the_practice_of_the_time(spark, tables):
    calls = [("a", 8, 1.0), ("a", 9, 2.0), ("a", 9, 4.0), ("a", 10, 8.0), ("b", 9, 16.0), ("c", 9, 32.0)]
    events = [API | {"user_email": u, "event_timestamp": dt.datetime(2025, m, 15), "cost_usd": c, "resource_practice": "Web"} for u, m, c in calls]
    moved = {**events[1], "event_timestamp": dt.datetime(2025, 10, 1)}  # the moment of the move already counts as after it
    path = tables([*events, moved], [staff("a", "Data", 9), staff("a", "Ops", 10), staff("b", None, 9)])
    got = {(r.month, r.practice): (r.api_requests, r.total_cost_usd, r.users, r.current_cost_usd) for r in usage.historical_practice_cost(spark, path).collect()}
    assert got == {
        ("2025-08", "Web"): (1, 1.0, 1, 0.0),
        ("2025-08", "Ops"): (0, 0.0, 0, 1.0),
        ("2025-09", "Data"): (2, 6.0, 1, 0.0),
        ("2025-09", "Ops"): (0, 0.0, 0, 6.0),
        ("2025-09", "Web"): (2, 48.0, 2, 48.0),
        ("2025-10", "Ops"): (2, 10.0, 1, 10.0),
    }


def test_cube_counts_each_user_once(spark, tables):
    r = random.Random(2)
    rows = [(r.choice("abcd"), r.choice(["m", "n", None]), dt.datetime(2025, r.choice([9, 10]), r.randint(1, 28)), r.randint(0, 9)) for _ in range(200)]
    practice = {"a": "P", "b": "Q", "c": ""}
    path = tables([API | {"user_email": u, "model": m, "event_timestamp": t, "input_tokens": n, "resource_practice": practice.get(u)} for u, m, t, n in rows], [staff("a", "P", 9)])
    expected = defaultdict(lambda: [0, 0, set()])
    for u, m, t, n in rows:
        values = practice.get(u, "Unknown"), "L1" if u == "a" else "Unknown", m or "Unknown"
        for kept in range(8):
            cell = expected[(f"2025-{t.month:02}", *(v if kept >> i & 1 else None for i, v in enumerate(values)))]
            cell[0], cell[1] = cell[0] + 1, cell[1] + n
            cell[2].add(u)
    got = {tuple(x)[:4]: (x.api_requests, x.total_tokens, x.users) for x in usage.usage_cube(spark, path).collect()}
    assert got == {k: (n, total, len(users)) for k, (n, total, users) in expected.items()}


def test_session_percentiles_after_several_loads(spark, tables, tmp_path):
    r = random.Random(5)
    rows = [(f"s{r.randint(0, 400)}", r.randint(0, 60), r.randint(0, 10_000)) for _ in range(1500)]
    path = tables([API | {"session_id": s, "event_timestamp": DAY + dt.timedelta(days=d), "input_tokens": n, "batch_line": i} for i, (s, d, n) in enumerate(rows)])
    events = spark.read.parquet(f"{path}/usage_events.parquet").selectExpr("*", "'P' AS practice")
    for step in (2, 0, 1):
        update_summaries(events.where(f"batch_line % 3 = {step}"), str(tmp_path / "trend"))
    starts, sizes = {}, Counter()
    for s, d, n in rows:
        starts[s], sizes[s] = min(d, starts.get(s, d)), sizes[s] + n
    got = {(x.event_date - DAY.date()).days: x for x in session_token_trend(spark, str(tmp_path / "trend")).collect()}
    assert {d: x.new_sessions for d, x in got.items()} == Counter(starts.values())
    for d, x in got.items():
        held = sorted(sizes[s] for s, start in starts.items() if d - 30 < start <= d)
        assert x.sessions == len(held)
        for p, value in ((50, x.median_tokens), (90, x.p90_tokens), (95, x.p95_tokens), (99, x.p99_tokens)):
            ranks = [i for i, v in enumerate(held, 1) if v == value]
            assert ranks and min(abs(i - p / 100 * len(held)) for i in ranks) <= 1 + 0.01 * len(held)


def expected_work(rows):
    out = []
    for user, own in groupby(sorted(rows), key=lambda x: x[0]):
        for _, minute, session, n in own:
            if out and out[-1][0] == user and minute - out[-1][2] <= 30:
                out[-1][2:] = [minute, out[-1][3] + 1, out[-1][4] | {session}, out[-1][5] + n]
            else:
                out.append([user, minute, minute, 1, {session}, n])
    return sorted((u, a, b, n, len(s), total) for u, a, b, n, s, total in out)


@pytest.mark.parametrize("again", [False, True])
def test_work_sessions_of_a_stream_in_any_order(spark, tables, tmp_path, again):
    r = random.Random(7)
    rows = [(r.choice("abc"), r.choice([r.randint(0, 3000), 30 * r.randint(0, 100)]), r.choice("xyz"), r.randint(0, 5)) for _ in range(300)]
    path = tables([{"user_email": u, "event_timestamp": DAY + dt.timedelta(minutes=m), "session_id": s, "input_tokens": n} for u, m, s, n in rows])
    events, root = spark.read.parquet(f"{path}/usage_events.parquet"), str(tmp_path / "work")
    assert work_sessions(spark, root).count() == 0
    for part in range(3):  # the stream stops and goes on after each part
        events.where(f"batch_line % 3 = {part}").write.parquet(f"{tmp_path}/landing/{part}")
        stream = spark.readStream.schema(events.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/landing")
        stream_work_sessions(stream, root, str(tmp_path / "checkpoint")).awaitTermination()
    if again:  # as after a failure between writing and noting a micro-batch
        last = spark.read.parquet(root).agg({"batch_id": "max"}).first()[0]
        append_stretches(events.limit(0), last + 1, root)
        for _ in range(2):
            append_stretches(events.where("batch_line < 10").selectExpr("* EXCEPT (user_email)", "'z' AS user_email"), last + 2, root)
        rows += [("z", *row[1:]) for row in rows[:10]]
    got = [(x.user_email, x.started_at, x.ended_at, x.events, x.client_sessions, x.total_tokens) for x in work_sessions(spark, root).collect()]
    assert sorted((u, (a - DAY).total_seconds() / 60, (b - DAY).total_seconds() / 60, *rest) for u, a, b, *rest in got) == expected_work(rows)


def test_backtest_equals_single_forecasts(spark, tables):
    r = np.random.default_rng(1)
    days = [d for d in range(60) if d % 9]
    tokens = {d: int(1000 + 20 * d + r.normal() * 100) for d in days}
    path = tables([API | {"event_timestamp": DAY + dt.timedelta(days=d), "input_tokens": n, "cost_usd": 1.0} for d, n in tokens.items()])
    errors = defaultdict(list)
    for origin in (d for d in days if d >= days[0] + 29):
        y = np.array([tokens[d] for d in days if origin - 90 < d <= origin], float)
        slope, start = np.polyfit(np.arange(len(y)), y, 1)
        s = np.std(y - start - slope * np.arange(len(y)), ddof=1)
        for h in range(1, 8):
            if origin + h in tokens:
                p, actual = start + slope * (len(y) - 1 + h), tokens[origin + h]
                errors[h].append((abs(p - actual), p - actual, abs(p - actual) <= 1.96 * s, abs(tokens[origin] - actual)))
    got = {x.horizon: x for x in forecasting.forecast_backtest(spark, path).where("target_metric = 'input_tokens'").collect()}
    assert {h: x.forecasts for h, x in got.items()} == {h: len(e) for h, e in errors.items()}
    for h, e in errors.items():
        assert (got[h].mae, got[h].bias, got[h].band_coverage, got[h].naive_mae) == pytest.approx(tuple(np.mean(e, axis=0)), abs=1e-3)
