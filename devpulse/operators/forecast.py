"""Linear trend fitting, residual anomalies and forecasts over daily series.

A series is a DataFrame with optional group keys, ``event_date`` and a
value column. x is the 0-based position of the date within its group (date
gaps are squeezed out), the fit is ordinary least squares, and s is the
residuals' sample deviation, treated as 0 when it is within floating-point
noise of a perfect fit. Every step is a window partitioned by the group
keys over the aggregated series, so many groups fit in parallel and no
raw event reaches a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions import round_half_away

MODEL_NAME = "Linear trend (OLS)"
BAND_Z = 1.96
NOISE_FACTOR = 1e-9

# Trend targets of the daily API series and their display labels.
TARGET_LABELS = {
    "total_tokens": "Total tokens",
    "input_tokens": "Input tokens",
    "output_tokens": "Output tokens",
    "event_count": "Event count",
    "total_cost_usd": "Cost (USD)",
}


def check_target(target_metric: str) -> str:
    if target_metric not in TARGET_LABELS:
        raise ValueError(f"unknown target_metric {target_metric!r}; expected one of {', '.join(TARGET_LABELS)}")
    return target_metric


def _group(keys: list[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def fit_history(series: DataFrame, value: str, keys: list[str] | None = None) -> DataFrame:
    """Per series row: x, n, slope, intercept, y, fitted, residual, s and z.

    For n = 1 the fitted value equals the actual one and z is NULL.
    """
    keys = list(keys or [])
    ordered = Window.partitionBy(*keys).orderBy("event_date") if keys else Window.orderBy("event_date")
    g = _group(keys)
    base = series.select(
        *keys,
        "event_date",
        F.coalesce(F.col(value), F.lit(0)).cast("double").alias("y"),
        (F.row_number().over(ordered) - 1).cast("double").alias("x"),
    )
    fitted = base.select(
        "*",
        F.count(F.lit(1)).over(g).alias("n"),
        F.regr_slope("y", "x").over(g).alias("slope"),
        F.regr_intercept("y", "x").over(g).alias("intercept"),
        F.avg(F.abs("y")).over(g).alias("mean_abs_y"),
        F.avg("y").over(g).alias("mean_y"),
        F.max("event_date").over(g).alias("last_date"),
    )
    fit = F.when(F.col("n") >= 2, F.col("slope") * F.col("x") + F.col("intercept")).otherwise(F.col("y"))
    resid = fitted.select("*", fit.alias("fitted"), (F.col("y") - fit).alias("residual"))
    s_raw = F.coalesce(F.stddev_samp("residual").over(g), F.lit(0.0))
    noise = F.lit(NOISE_FACTOR) * F.greatest(F.lit(1.0), F.col("mean_abs_y"))
    with_s = resid.select("*", s_raw.alias("_s_raw"))
    s = F.when((F.col("n") >= 2) & (F.col("_s_raw") > noise), F.col("_s_raw")).otherwise(F.lit(0.0))
    out = with_s.select("*", s.alias("s"))
    return out.select("*", F.when(F.col("s") > 0, F.col("residual") / F.col("s")).alias("z")).drop("_s_raw")


def trend_history(history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Reported history rows: actual, fitted (not clamped), residual, z (3 places) and the anomaly flag."""
    keys = list(keys or [])
    return history.select(
        *keys,
        "event_date",
        round_half_away("y", 3).alias("actual_tokens"),
        round_half_away("fitted", 3).alias("fitted_tokens"),
        round_half_away("residual", 3).alias("residual"),
        round_half_away("z", 3).alias("residual_zscore"),
        F.coalesce(F.abs(F.col("z")) >= 2.0, F.lit(False)).alias("is_anomaly"),
    )


def fit_summary(history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per group: n, slope, intercept, s, last date, last value and fit quality."""
    keys = list(keys or [])
    sq = F.col("residual") * F.col("residual")
    agg = history.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
        F.first("s").alias("s"),
        F.max("last_date").alias("last_date"),
        F.max_by("y", "x").alias("last_y"),
        F.avg(F.abs("residual")).alias("mae"),
        F.sqrt(F.avg(sq)).alias("rmse"),
        F.sum(sq).alias("ss_res"),
        F.sum((F.col("y") - F.col("mean_y")) * (F.col("y") - F.col("mean_y"))).alias("ss_tot"),
        (F.max("y") > F.min("y")).alias("varies"),
    )
    return agg


def r2_col() -> Column:
    return F.when((F.col("n") >= 2) & F.col("varies"), F.lit(1.0) - F.col("ss_res") / F.col("ss_tot"))


def status_col() -> Column:
    return F.when(F.col("n") >= 2, F.lit("ok")).otherwise(F.lit("insufficient_data"))


def forecast(summary: DataFrame, horizon: int = 7, keys: list[str] | None = None, name: str = "predicted_tokens") -> DataFrame:
    """For h = 1..max(horizon, 1): the date h days after the last one, the
    trend value at x = n - 1 + h and a ±1.96 s band, each clamped at 0 after
    banding (3 places). n = 1 gives a flat max(y, 0) with no band."""
    keys = list(keys or [])
    h = max(int(horizon), 1)
    steps = summary.filter(F.col("n") >= 1).select("*", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("h"))
    pred = F.when(
        F.col("n") >= 2, F.col("slope") * (F.col("n") - 1 + F.col("h")).cast("double") + F.col("intercept")
    ).otherwise(F.col("last_y"))
    band = F.when(F.col("n") >= 2, F.lit(BAND_Z) * F.col("s")).otherwise(F.lit(0.0))
    p = steps.select(*keys, "n", F.date_add("last_date", F.col("h")).alias("event_date"), pred.alias("_p"), band.alias("_b"))

    def clamp(c: Column) -> Column:
        return round_half_away(F.greatest(c, F.lit(0.0)), 3)

    return p.select(
        *keys,
        "event_date",
        clamp(F.col("_p")).alias(name),
        clamp(F.col("_p") - F.col("_b")).alias("lower_bound"),
        clamp(F.col("_p") + F.col("_b")).alias("upper_bound"),
        "n",
    )


def backtest(series: DataFrame, training_days: int, least_history: int, horizon: int) -> DataFrame:
    """Per ``target_metric`` and horizon, how far forecasts from each past day were off.

    ``series`` has ``target_metric``, ``event_date`` and ``y``. Each date that
    ends ``least_history`` days or more is an origin: the trend is fitted to the
    ``training_days`` up to it alone, all origins in one plan, and compared with
    what came, as is the value of the origin itself.
    """
    series = series.select("target_metric", "event_date", "y")
    first = series.agg(F.min("event_date")).scalar()
    origins = series.select("event_date").distinct().where(F.datediff("event_date", first) >= least_history - 1).toDF("origin")
    seen_from = F.explode(F.sequence("event_date", F.date_add("event_date", training_days - 1))).alias("origin")
    keys = ["target_metric", "origin"]
    fitted = fit_summary(fit_history(series.select("*", seen_from).join(origins, "origin"), "y", keys), keys)
    predicted = forecast(fitted.where("n >= 2"), horizon, keys, name="predicted").drop("n")
    came = predicted.join(series.toDF("target_metric", "event_date", "actual"), ["target_metric", "event_date"])
    came = came.join(series.toDF("target_metric", "origin", "latest"), keys)
    off = F.col("predicted") - F.col("actual")
    return came.groupBy("target_metric", F.datediff("event_date", "origin").alias("horizon")).agg(
        F.count("*").alias("forecasts"),
        F.avg(F.abs(off)).alias("mae"),
        F.avg(off).alias("bias"),
        F.avg(F.col("actual").between(F.col("lower_bound"), F.col("upper_bound")).cast("double")).alias("band_coverage"),
        F.avg(F.abs(F.col("latest") - F.col("actual"))).alias("naive_mae"),
    )
