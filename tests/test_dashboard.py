"""Dashboard figures worked out by hand on small made-up tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from devpulse.operators import stats
from devpulse.plans import forecasting, reports, statistics, usage, views

DAY = dt.datetime(2025, 9, 1)
#: A daily series whose trend is 2.9 + 1.4 x, with residuals 0.1, 0.7, -1.7 and 0.9.
SERIES = [3, 5, 4, 8]
#: Ten quiet days and one loud one in their middle: the trend is flat at 1.
SPIKE = [0] * 5 + [11] + [0] * 5


def request(tokens=None, day=0, **more):
    """An API request of user u in session s of practice Data."""
    base = {"event_name": "api_request", "event_body": "devassist.api_request", "input_tokens": tokens, "event_timestamp": DAY + dt.timedelta(days=day)}
    return base | {"user_email": "u", "session_id": "s", "resource_practice": "Data", "model": "m"} | more


def member(email, name=None, practice=None, level=None, location=None):
    return {"email": email, "full_name": name, "practice": practice, "level": level, "location": location, "export_file": "f", "exported_at": DAY, "row_no": 1}


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_directory_comes_before_what_clients_report(spark, tables):
    said = [("ann@x", "Old"), ("bob@x", "Field"), ("ANN@x", None), ("eve@x", "")]
    staff = [member("ann@x", "Ann", "Data", "L2", "Oslo"), member("bob@x", "Bob", " ", "L10")]
    out = usage.enrich_events(spark, tables([{"user_email": e, "resource_practice": p} for e, p in said], staff))
    columns = ["full_name", "employee_practice", "employee_level", "employee_location", "practice", "level"]
    assert {r.user_email: tuple(r[c] for c in columns) for r in out.collect()} == {
        "ann@x": ("Ann", "Data", "L2", "Oslo", "Data", "L2"),
        "bob@x": ("Bob", "Field", "L10", None, "Field", "L10"),
        "ANN@x": (None, None, None, None, "Unknown", "Unknown"),
        "eve@x": (None, "", None, None, "", "Unknown"),
    }


def test_filter_options_in_display_order(spark, tables):
    users = [f"user{i:02}" for i in range(30)]
    events = [request(day=i % 3, user_email=u, model=None if i else "m2", resource_practice="B" if i % 2 else None) for i, u in enumerate(users)]
    staff = [member(str(i), level=level) for i, level in enumerate(["Staff", "L10", None, "L2", "L2"])]
    found: dict[str, list] = {}
    for r in sorted(usage.filter_options(spark, tables([*events, *events], staff)).collect(), key=lambda r: (r.facet, r.position)):
        found.setdefault(r.facet, []).append(r.value)
        assert r.position == len(found[r.facet])
    assert found == {
        "min_date": ["2025-09-01"], "max_date": ["2025-09-03"], "practice": ["B", "Unknown"], "model": ["m2"],
        "user": users, "level": ["L2", "L10", "Staff", "Unknown"],
    }


def test_filter_options_without_events(spark, tables):
    assert {tuple(r) for r in usage.filter_options(spark, tables([])).collect()} == {("min_date", 1, None), ("max_date", 1, None)}


def test_session_totals_by_view(spark, tables):
    tool = {"event_name": "tool_result", "user_email": "u", "resource_practice": "Data"}
    events = [
        request(10, output_tokens=5, cost_usd=0.25, cache_read_tokens=3),
        request(None, cost_usd=None),
        {**tool, "session_id": "s", "success": True},
        {**tool, "session_id": "s", "success": None},
        {**tool, "session_id": "tools only", "success": True},
        request(7, day=5, session_id="late", resource_practice=None),
    ]
    saved = [
        {"view_id": 1},
        {"view_id": 2, "practices": ["Data"], "models": []},
        {"view_id": 3, "date_from": dt.date(2025, 9, 9), "date_to": dt.date(2025, 9, 5)},
        {"view_id": 4, "users": ["U"]},
    ]
    path = tables(events, views=saved)
    s, late = ("Data", "s", 15, 2, 0.25, 3, 0, 2, 1), ("Unknown", "late", 7, 1, 0.0, 0, 0, 0, 0)
    columns = ["practice", "session_id", "session_tokens", "api_requests", "total_cost_usd", "cache_read_tokens", "cache_creation_tokens", "tool_runs", "successful_tool_runs"]
    assert rows(usage.session_totals(spark, path), *columns) == [s, late]
    # A view on practice keeps the tools, one on models would not.
    assert rows(views.view_session_totals(spark, path), "view_id", *columns) == [(1, *s), (1, *late), (2, *s), (3, *late)]
    spread = {r.view_id: (r.session_count, r.min, r.median, r.max, r.iqr) for r in views.view_session_token_distribution(spark, path).collect()}
    assert spread == {1: (2, 7.0, 11.0, 15.0, 4.0), 2: (1, 15.0, 15.0, 15.0, 0.0), 3: (1, 7.0, 7.0, 7.0, 0.0), 4: (0, 0.0, 0.0, 0.0, 0.0)}


def test_high_token_sessions_with_ties(spark, tables):
    # Of 21 totals, the 95th percentile is the second largest.
    totals = [*range(1, 19), 20, 20, 21]
    path = tables([request(n, session_id=f"s{i:02}", resource_practice="") for i, n in enumerate(totals)])
    got = [tuple(r) for r in statistics.high_token_sessions(spark, path).collect()]
    assert got == [("s20", "Unknown", 21, 1, 0.0), ("s18", "Unknown", 20, 1, 0.0), ("s19", "Unknown", 20, 1, 0.0)]
    report = reports.advanced_statistics(spark, path).first()
    assert [r.session_id for r in report.high_token_sessions] == ["s20", "s18", "s19"]
    assert report.session_token_distribution.session_count == 21


def test_spread_within_practices(spark, tables):
    events = [request(n, session_id=str(i), resource_practice=p) for i, (n, p) in enumerate([(10, "Data"), (20, "Data"), (8, ""), (8, None)])]
    path = tables(events)
    assert rows(statistics.practice_variability(spark, path), "*") == [("Data", 2, 15.0, 7.071, 0.4714), ("Unknown", 2, 8.0, 0.0, 0.0)]
    assert rows(statistics.practice_session_distribution(spark, path), "*") == [
        ("Data", 2, 10.0, 15.0, 15.0, 19.0, 19.5, 19.9, 20.0, 5.0), ("Unknown", 2, 8.0, 8.0, 8.0, 8.0, 8.0, 8.0, 8.0, 0.0)
    ]
    sketch = statistics.approx_session_token_distribution(spark, path).first()
    assert (sketch.session_count, sketch.min, sketch.mean, sketch.max) == (4, 8.0, 11.5, 20.0) and sketch.median in (8.0, 10.0)


def test_daily_baseline_and_efficiency(spark, tables):
    path = tables([request(10), request(15, day=1), request(5, day=1, user_email="v"), request(None, day=2)], views=[{"view_id": 1}, {"view_id": 2, "levels": ["L1"]}])
    assert tuple(statistics.daily_token_baseline(spark, path).first()) == (10.0, 10.0, 2.0, 30)
    assert rows(views.view_daily_token_baseline(spark, path), "*") == [(1, 10.0, 10.0, 2.0), (2, 0.0, 0.0, 2.0)]
    days = rows(statistics.daily_efficiency(spark, path), F.dayofmonth("event_date"), "daily_avg_tokens_per_request", "daily_avg_tokens_per_session")
    assert days == [(1, 10.0, 10.0), (2, 10.0, 20.0), (3, 0.0, 0.0)]
    assert rows(statistics.approx_daily_active_users(spark, path), F.dayofmonth("event_date"), "events", "approx_users", "approx_sessions") == [(1, 1, 1, 1), (2, 2, 2, 1), (3, 1, 1, 1)]


def test_correlations_leave_out_constant_measures(spark, tables):
    # Session k has k requests of 10 k tokens each; cost, cache and tools never vary.
    path = tables([request(10 * k, session_id=str(k)) for k in (1, 2, 3) for _ in range(k)], views=[{"view_id": 1}])
    row = ("session_api_requests", "session_avg_tokens_per_request", 1.0, 3, "positive", "very strong")
    assert rows(statistics.global_correlations(spark, path), "*") == [row]
    assert rows(statistics.practice_correlations(spark, path), "*") == [("Data", *row)]
    assert rows(views.view_practice_correlations(spark, path), "*") == [(1, "Data", *row)]


def test_strength_labels_at_their_limits(spark):
    found = spark.createDataFrame([(r,) for r in (0.8, 0.79, 0.6, 0.4, 0.2, 0.19)], "r double").select(stats.strength_label(F.col("r"))).collect()
    assert [r[0] for r in found] == ["very strong", "strong", "strong", "moderate", "weak", "very weak"]


def test_trend_of_daily_tokens(spark, tables):
    path = tables([request(n, day=i, cost_usd=float(n)) for i, n in enumerate(SERIES)], views=[{"view_id": 1}, {"view_id": 2}], charts=[{"view_id": 2, "forecast_target": "total_cost_usd", "forecast_days": 2}])
    history = rows(forecasting.trend_history(spark, path), F.dayofmonth("event_date"), "actual_tokens", "fitted_tokens", "residual", "residual_zscore", "is_anomaly")
    assert history == [(1, 3.0, 2.9, 0.1, 0.085, False), (2, 5.0, 4.3, 0.7, 0.592, False), (3, 4.0, 5.7, -1.7, -1.437, False), (4, 8.0, 7.1, 0.9, 0.761, False)]
    quality = {r.target_metric: (r.training_points, r.mae, r.rmse, r.r2, r.status) for r in forecasting.trend_metrics(spark, path).collect()}
    fit, flat = (4, 0.85, 1.025, 0.7, "ok"), (4, 0.0, 0.0, None, "ok")
    assert quality == {"total_tokens": fit, "input_tokens": fit, "total_cost_usd": fit, "output_tokens": flat, "event_count": flat}

    first = (5, 8.5, 6.181, 10.819)
    bounds = [F.dayofmonth("event_date"), "predicted_tokens", "lower_bound", "upper_bound"]
    for forecast in (forecasting.token_forecast, forecasting.practice_token_forecast, views.view_forecast):
        assert rows(forecast(spark, path), *bounds)[0] == first
    assert rows(forecasting.model_cost_forecast(spark, path), "model", bounds[0], "predicted_cost_usd", *bounds[2:])[0] == ("m", *first)
    line = {r.event_date.day: (r.actual, r.fitted, r.forecast) for r in forecasting.forecast_timeline(spark, path).collect()}
    assert len(line) == 11 and line[4] == (8.0, 7.1, None) and line[5] == (None, None, 8.5)

    report = views.view_predictive_report(spark, path).collect()
    assert {(r.view_id, r.target_metric, r.training_points, r.mae, r.rmse, r.r2, r.status) for r in report} == {(1, "total_tokens", *fit), (2, "total_cost_usd", *fit)}
    assert sorted((r.view_id, r.section) for r in report) == [(1, "forecast")] * 7 + [(1, "history")] * 4 + [(2, "forecast")] * 2 + [(2, "history")] * 4
    whole = reports.predictive_report(spark, path).first()
    assert tuple(whole.metrics) == fit[1:4] and [r.actual_tokens for r in whole.history] == [3.0, 5.0, 4.0, 8.0] and whole.forecast[0].predicted_tokens == 8.5


def test_loud_day_stands_out(spark, tables):
    path = tables([request(n, day=i) for i, n in enumerate(SPIKE)], views=[{"view_id": 1}])
    assert rows(forecasting.residual_anomalies(spark, path), F.dayofmonth("event_date"), "actual_tokens", "fitted_tokens", "residual", "residual_zscore") == [(6, 11.0, 1.0, 10.0, 3.015)]
    assert rows(statistics.user_daily_token_anomalies(spark, path), "user_email", F.dayofmonth("event_date"), "total_tokens", "z_score") == [("u", 6, 11, 3.015)]
    assert rows(views.view_daily_token_anomalies(spark, path), "view_id", F.dayofmonth("event_date"), "total_tokens", "z_score", "api_requests", "sessions") == [(1, 6, 11, 3.015, 1, 1)]


def test_groups_and_users_of_views(spark, tables):
    tokens = {"A": 5, "B": 9, "C": 5, "D": 4}
    events = [request(n, day=i, resource_practice=p, user_email=f"{p}{k:02}", cost_usd=0.5) for i, (p, n) in enumerate(tokens.items()) for k in range(5)]
    path = tables(events, views=[{"view_id": 1}, {"view_id": 2, "practices": ["A", "D"]}])
    kept = views.view_trend_top_groups(spark, path)
    assert rows(kept, "view_id", "group_value", "total_tokens") == [(1, "A", 25), (1, "B", 45), (1, "C", 25), (2, "A", 25), (2, "D", 20)]
    cells = rows(views.view_trend_pivot(spark, path).filter("view_id = 2"), F.dayofmonth("event_date"), "group_value", "value")
    assert cells == [(1, "A", 25.0), (1, "D", 0.0), (4, "A", 0.0), (4, "D", 20.0)]
    top = rows(views.view_top_users(spark, path), "view_id", F.expr("-total_tokens"), "user_email", "practice", "total_cost_usd")
    # Fifteen of twenty users; those with fewest tokens are left out.
    assert [u for v, _, u, *_ in top if v == 1] == [f"{p}{k:02}" for p in ("B",) for k in range(5)] + [f"{p}{k:02}" for p in ("A", "C") for k in range(5)]
    assert top[0] == (1, -9, "B00", "B", 0.5)


def test_insights_report_holds_every_section(spark, tables):
    path = tables([request(n, day=i, cost_usd=0.5) for i, n in enumerate(SERIES)])
    report = json.loads(reports.insights_report(spark, path).first().report)
    assert report["overview"]["total_events"] == 4 and report["overview"]["total_cost_usd"] == pytest.approx(2.0)
    assert [r["total_tokens"] for r in report["daily_tokens_by_practice"]] == SERIES
    assert report["model_usage"] == [{"model": "m", "requests": 4, "total_cost_usd": 2.0, "input_tokens": 20, "output_tokens": 0}]
    assert report["predictive"]["forecast"][0]["predicted_tokens"] == 8.5
    assert report["advanced_statistics"]["session_token_distribution"]["max"] == 20.0


def test_largest_sessions_of_a_view_come_first(spark, tables):
    events = [{"event_name": "api_request", "user_email": "a", "session_id": f"s{i:02}", "input_tokens": i // 2} for i in range(60)]
    path = tables(events, views=[{"view_id": 1, "view_name": "all"}])
    (row,) = views.view_advanced_statistics(spark, path).collect()
    assert [(s.session_id, s.session_tokens) for s in row.high_token_sessions] == [("s58", 29), ("s59", 29), ("s56", 28), ("s57", 28)]
