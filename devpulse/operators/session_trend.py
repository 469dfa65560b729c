"""Percentiles of session sizes over the last days, from stored daily summaries.

::

    sessions/load=<n>/    what each load adds to its sessions: tokens, and their earliest date
    summaries/load=<n>/   for each date whose sessions changed, their number and a quantile sketch

A load reads its own events and the small session rows, and renews only the
summaries of dates where sessions that it touches begin or began. The newest
summary of a date counts. Sketches of single days merge into those of any period.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators.kinds import API_REQUEST, is_name, tokens
from devpulse.session import stored

SESSION = ["practice", "session_id"]
#: Size of the sketches; the rank error is about 2 / SKETCH of the sessions.
SKETCH = 2048
_SESSIONS = "practice string, session_id string, event_date date, session_tokens bigint, load bigint"
_SUMMARIES = "event_date date, sessions bigint, sketch binary, load bigint"


def update_summaries(enriched: DataFrame, root: str) -> None:
    """Add newly loaded events, enriched with their practice, to the summaries under ``root``."""
    spark, load = enriched.sparkSession, time.time_ns() // 1000
    added = enriched.filter(is_name(API_REQUEST)).groupBy(*SESSION).agg(F.min("event_date").alias("event_date"), F.sum(tokens()).alias("session_tokens"))
    added.write.parquet(f"{root}/sessions/load={load}")
    parts = spark.read.schema(_SESSIONS).parquet(f"{root}/sessions")
    before = F.min(F.when(F.col("load") < load, F.col("event_date"))).alias("before")
    sessions = parts.groupBy(*SESSION).agg(F.min("event_date").alias("event_date"), before, F.sum("session_tokens").alias("session_tokens"), F.max("load").alias("load"))
    sessions = stored(sessions, "session-sizes")
    touched = sessions.where(F.col("load") == load)
    dates = touched.select("event_date").union(touched.select("before").where("before IS NOT NULL")).distinct()
    sizes = sessions.groupBy("event_date").agg(F.count("*").alias("sessions"), F.kll_sketch_agg_bigint("session_tokens", F.lit(SKETCH)).alias("sketch"))
    # A date may have lost its sessions to earlier ones.
    renewed = dates.join(sizes, "event_date", "left").select("event_date", F.coalesce("sessions", F.lit(0)).alias("sessions"), "sketch")
    renewed.coalesce(1).write.parquet(f"{root}/summaries/load={load}")


def session_token_trend(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per date on which sessions begin, percentiles of tokens over the sessions of the ``days`` ending with it."""
    summaries = spark.read.schema(_SUMMARIES).parquet(f"{root}/summaries")
    newest = summaries.groupBy("event_date").agg(F.max_by(F.struct("sessions", "sketch"), "load").alias("s")).select("event_date", "s.*").where("sessions > 0")
    counted_on = F.explode(F.sequence("event_date", F.date_add("event_date", days - 1))).alias("event_date")
    merged = newest.select(counted_on, "sessions", "sketch").groupBy("event_date").agg(
        F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH)).alias("sketch")
    )
    shares = {"median": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}
    found = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).alias(f"{name}_tokens") for name, share in shares.items()]
    return newest.select("event_date", F.col("sessions").alias("new_sessions")).join(merged, "event_date").select("event_date", "new_sessions", "sessions", *found)
