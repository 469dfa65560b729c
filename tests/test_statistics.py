"""Statistics and trend jobs agree with NumPy over the same aggregates."""

import math

import numpy as np
import pytest

from devpulse.operators import forecast as fc
from devpulse.operators import stats
from devpulse.plans import forecasting, statistics, usage


def _round(x, n):
    return math.copysign(math.floor(abs(x) * 10**n + 0.5) / 10**n, x) if x is not None else None


def test_session_distribution_matches_numpy(spark, sf001):
    tok = np.array([r["session_tokens"] for r in usage.session_totals(spark, sf001).collect()], dtype=float)
    got = statistics.session_token_distribution(spark, sf001).first()
    assert got["session_count"] == tok.size
    for name, p in [("median", 50), ("p90", 90), ("p95", 95), ("p99", 99)]:
        assert got[name] == pytest.approx(_round(float(np.percentile(tok, p)), 3), abs=1e-6)
    assert got["iqr"] == pytest.approx(_round(float(np.percentile(tok, 75) - np.percentile(tok, 25)), 3), abs=1e-6)
    assert got["mean"] == pytest.approx(_round(float(tok.mean()), 3), abs=1e-6)


def test_empty_distribution_is_one_row_of_zeros(spark, sf001):
    empty = usage.session_totals(spark, sf001).limit(0)
    row = stats.token_distribution(empty).collect()
    assert len(row) == 1 and all(v == 0 for v in row[0].asDict().values())


def test_daily_anomalies_match_numpy(spark, sf001):
    daily = usage.daily_api_totals(spark, sf001).orderBy("event_date").collect()
    y = np.array([r["total_tokens"] for r in daily], dtype=float)
    z = (y - y.mean()) / y.std(ddof=1)
    expected = {r["event_date"]: _round(float(zz), 3) for r, zz in zip(daily, z) if abs(zz) >= 2}
    got = {r["event_date"]: r["z_score"] for r in statistics.daily_token_anomalies(spark, sf001).collect()}
    assert got == pytest.approx(expected)


def test_correlations_match_numpy(spark, sf001):
    sess = statistics.session_efficiency(spark, sf001).join(
        usage.session_totals(spark, sf001), ["practice", "session_id"]
    ).collect()
    x = np.array([r["api_requests"] for r in sess], dtype=float)
    y = np.array([r["session_avg_tokens_per_request"] for r in sess], dtype=float)
    r = float(np.corrcoef(x, y)[0, 1])
    got = {(g["metric_x"], g["metric_y"]): g for g in statistics.global_correlations(spark, sf001).collect()}
    row = got[("session_api_requests", "session_avg_tokens_per_request")]
    assert row["pearson_r"] == pytest.approx(_round(r, 4), abs=1e-9)
    assert row["sample_size"] == len(sess)


def test_constant_side_is_omitted(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    long = df.selectExpr("1 as pair_no", "'a' as metric_x", "'b' as metric_y", "x", "y")
    assert stats.pearson_pairs(long, []).count() == 0


def test_trend_matches_numpy_polyfit(spark, sf001):
    daily = usage.daily_api_totals(spark, sf001).orderBy("event_date")
    from devpulse.plans.inputs import Inputs

    ev90 = forecasting.daily_series(Inputs(spark, sf001).events())
    rows = ev90.orderBy("event_date").collect()
    y = np.array([r["total_tokens"] for r in rows], dtype=float)
    slope, intercept = np.polyfit(np.arange(y.size), y, 1)
    fit = {r["target_metric"]: r for r in forecasting.trend_fit(spark, sf001).collect()}
    assert fit["total_tokens"]["slope"] == pytest.approx(slope, rel=1e-9)
    assert fit["total_tokens"]["intercept"] == pytest.approx(intercept, rel=1e-9)
    resid = y - (slope * np.arange(y.size) + intercept)
    s = resid.std(ddof=1)
    fcast = forecasting.token_forecast(spark, sf001).orderBy("event_date").collect()
    assert len(fcast) == 7
    for h, r in enumerate(fcast, start=1):
        p = slope * (y.size - 1 + h) + intercept
        assert r["predicted_tokens"] == pytest.approx(_round(max(p, 0.0), 3), abs=1e-6)
        assert r["upper_bound"] == pytest.approx(_round(max(p + 1.96 * s, 0.0), 3), abs=1e-6)
    assert daily.count() > 0


def test_falling_line_stops_at_zero(spark):
    """A perfect fit has no band, gaps between dates don't count, and no forecast is below zero."""
    import datetime as dt

    rows = [(dt.date(2024, 2, d), v) for d, v in [(3, 9), (4, 7), (11, 5), (28, 3)]]
    h = fc.fit_history(spark.createDataFrame(rows, "event_date date, total_tokens bigint"), "total_tokens")
    f = fc.forecast(fc.fit_summary(h), 3).orderBy("event_date").collect()
    assert [(str(r.event_date), r.predicted_tokens, r.lower_bound, r.upper_bound) for r in f] == [
        ("2024-02-29", 1.0, 1.0, 1.0), ("2024-03-01", 0.0, 0.0, 0.0), ("2024-03-02", 0.0, 0.0, 0.0)
    ]


def test_single_point_series_is_flat(spark):
    import datetime as dt

    series = spark.createDataFrame([(dt.date(2024, 2, 3), 41)], "event_date date, total_tokens bigint")
    h = fc.fit_history(series, "total_tokens")
    hist = fc.trend_history(h).first()
    assert hist["fitted_tokens"] == 41.0 and hist["residual"] == 0.0 and hist["residual_zscore"] is None
    f = fc.forecast(fc.fit_summary(h), 4).collect()
    assert len(f) == 4 and {r["predicted_tokens"] for r in f} == {41.0}


def test_unknown_target_raises():
    with pytest.raises(ValueError):
        fc.check_target("tokens")
