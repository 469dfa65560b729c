"""A daily token trend kept current while events stream in.

Events are enriched by a stream-static join with the current directory and
aggregated by date and group in update mode. By default there is no watermark:
late rows always count, and the state holds one row for each date and group,
which grows with the calendar, not with the events. So it lies in few partitions,
whatever the session's number, since each costs a task and files in every
micro-batch. With a watermark, a date's state goes once no event that recent can
still come, and later ones are dropped.

Each micro-batch appends its updated groups, with full totals, to a plain table
by ``foreachBatch``; the newest row of a group counts. A micro-batch that runs
again appends the same totals again, which changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devpulse.functions import round_half_away, sum0
from devpulse.operators.enrich import enrich_events

#: Most partitions that a new stream keeps its state in; a restarted one keeps its number.
STATE_PARTITIONS = 16
KEYS = ["event_date", "group_value"]
TOTALS = ["input_tokens", "output_tokens", "event_count", "cost_sum"]
_UPDATES = "event_date date, group_value string, input_tokens bigint, output_tokens bigint, event_count bigint, cost_sum double, batch_id bigint"
#: Columns of enriched events that the trend may be split by.
SPLITS = ["practice", "level", "model", "event_name", "terminal_type"]


def append_updates(updates: DataFrame, batch_id: int, root: str) -> None:
    updates.select(*KEYS, *TOTALS).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(root)


def current_trend(spark: SparkSession, root: str) -> DataFrame:
    """The trend as of the last finished micro-batch, with cost rounded half away from zero to 4 places."""
    try:
        updates = spark.read.schema(_UPDATES).parquet(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        updates = spark.createDataFrame([], _UPDATES)
    newest = updates.groupBy(*KEYS).agg(F.max_by(F.struct(*TOTALS), "batch_id").alias("t")).select(*KEYS, "t.*")
    total = (F.col("input_tokens") + F.col("output_tokens")).alias("total_tokens")
    return newest.select(*KEYS, "input_tokens", "output_tokens", total, "event_count", round_half_away("cost_sum", 4).alias("total_cost_usd"))


def trend_updates(events: DataFrame, directory: DataFrame, split: str = "practice", watermark: str | None = None) -> DataFrame:
    """Streaming totals of the enriched events by date and one of ``SPLITS``.

    ``watermark``, such as ``"3 days"``, says how long after the newest event an
    older one may still come. It lets the state of finished dates go.
    """
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {', '.join(SPLITS)}")
    date = F.col("event_date")
    if watermark:
        events = events.withWatermark("event_timestamp", watermark)
        date = F.window("event_timestamp", "1 day")
    totals = enrich_events(events, directory).groupBy(date.alias("event_date"), F.col(split).alias("group_value")).agg(
        sum0("input_tokens").cast("bigint").alias("input_tokens"),
        sum0("output_tokens").cast("bigint").alias("output_tokens"),
        F.count(F.lit(1)).alias("event_count"),
        sum0(F.col("cost_usd")).cast("double").alias("cost_sum"),
    )
    return totals.withColumn("event_date", F.to_date("event_date.start")) if watermark else totals


def stream_daily_trend(
    events: DataFrame,
    directory: DataFrame,
    result_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    split: str = "practice",
    watermark: str | None = None,
) -> StreamingQuery:
    """Start the trend query over a streaming events DataFrame; :func:`current_trend` reads its result."""
    writer = (
        trend_updates(events, directory, split, watermark)
        .writeStream.outputMode("update")
        .foreachBatch(lambda updates, batch_id: append_updates(updates, batch_id, result_root))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # A stream takes its own copy of the session's settings when it starts.
    conf, partitions = events.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(partitions)
    conf.set(partitions, str(min(int(before), STATE_PARTITIONS)))
    try:
        return writer.start()
    finally:
        conf.set(partitions, before)
