"""Approximate aggregates for very large inputs: quantile sketches and
HyperLogLog++ distinct counts, both mergeable across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions import round_half_away

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ estimates.
DISTINCT_RSD = 0.01


def approx_token_distribution(sessions: DataFrame, value: str = "session_tokens", keys: list[str] | None = None) -> DataFrame:
    """Exact count, min, max and mean; sketch-based median, p90, p95, p99 and
    IQR whose ranks lie within n / 10,000 of the target. Without keys, one
    row (zeros when empty)."""
    keys = list(keys or [])
    v = F.col(value).cast("double")
    pts = [0.5, 0.9, 0.95, 0.99, 0.25, 0.75]
    agg = sessions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("session_count"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
        F.avg(v).alias("_mean"),
        F.percentile_approx(v, pts, QUANTILE_ACCURACY).alias("_q"),
    )

    def z(c):
        return F.coalesce(c, F.lit(0.0)).cast("double")

    return agg.select(
        *keys,
        F.col("session_count").cast("bigint"),
        z(F.col("_min")).alias("min"),
        z(round_half_away(F.col("_mean"), 3)).alias("mean"),
        z(F.col("_q")[0]).alias("median"),
        z(F.col("_q")[1]).alias("p90"),
        z(F.col("_q")[2]).alias("p95"),
        z(F.col("_q")[3]).alias("p99"),
        z(F.col("_max")).alias("max"),
        z(F.col("_q")[5] - F.col("_q")[4]).alias("iqr"),
    )


def approx_daily_active_users(ev: DataFrame) -> DataFrame:
    """Per event date: exact rows and HyperLogLog++ estimates of distinct users and sessions."""
    return ev.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_email", DISTINCT_RSD).alias("approx_users"),
        F.approx_count_distinct("session_id", DISTINCT_RSD).alias("approx_sessions"),
    )
