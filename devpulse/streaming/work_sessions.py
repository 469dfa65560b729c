"""Users' stretches of continuous work, kept current while events stream in.

Each micro-batch is reduced to stretches: events of one user and client session
with no pause longer than ``PAUSE``. They are appended to a plain table, and
readers join stretches that lie close together, whichever micro-batches they
come from. So the order of arrival doesn't matter, no event is too late, and one
between two work sessions makes them one. Micro-batches keep no state in memory.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devpulse.functions import sum0
from devpulse.operators.kinds import tokens

#: Longest pause within a work session, in minutes.
PAUSE = 30
_STRETCHES = (
    "user_email string, session_id string, started_at timestamp, ended_at timestamp, events bigint, total_tokens bigint, total_cost_usd double, "
    "batch_id bigint, attempt bigint"
)


def append_stretches(events: DataFrame, batch_id: int, root: str) -> None:
    # A session window ends before its gap does, and a pause of exactly PAUSE doesn't end a work session.
    stretch = F.session_window("event_timestamp", f"{PAUSE} minutes 1 microsecond")
    found = events.groupBy("user_email", "session_id", stretch.alias("stretch")).agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        F.count("*").alias("events"),
        F.sum(tokens()).alias("total_tokens"),
        sum0("cost_usd").cast("double").alias("total_cost_usd"),
    )
    marks = {"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(time.time_ns())}
    found.drop("stretch").withColumns(marks).write.mode("append").parquet(root)


def work_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per user and work session: first and last event, events, client sessions, tokens and cost."""
    try:
        stretches = spark.read.schema(_STRETCHES).parquet(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stretches = spark.createDataFrame([], _STRETCHES)
    # A micro-batch that ran again counts once, by its last attempt.
    attempts = stretches.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    stretches = stretches.join(attempts, ["batch_id", "attempt"], "left_semi")
    by_start = Window.partitionBy("user_email").orderBy("started_at", "ended_at")
    earlier = F.max("ended_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(earlier.isNull() | (F.col("started_at") > earlier + F.expr(f"INTERVAL {PAUSE} MINUTES")), 1)
    numbered = stretches.withColumn("begins", begins).withColumn("number", F.count("begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_email", "number").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.count_distinct("session_id").alias("client_sessions"),
        F.sum("total_tokens").alias("total_tokens"),
        F.sum("total_cost_usd").alias("total_cost_usd"),
    ).drop("number")


def stream_work_sessions(events: DataFrame, root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start reducing a streaming events DataFrame to the table that :func:`work_sessions` reads."""
    writer = events.writeStream.foreachBatch(lambda batch, batch_id: append_stretches(batch, batch_id, root)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
