"""Continuous ingestion of newly arriving delivery files.

The stream carries the paths of new files only; each micro-batch reads them as
a batch load does, large files in several tasks, with the same operators. Every
micro-batch is a load of its own, written by ``foreachBatch``, and counts once
its audit row stands, which also holds the micro-batch id; a micro-batch
replayed after a failure finds that row and is skipped, so restarts neither
lose nor repeat rows. The file source's
checkpoint remembers which paths were read, so a path is ingested once,
while a redelivered file under a new path is ingested again, as in batch.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devpulse.schema import COUNTER_NAMES
from devpulse.sources.jsonl import read_log_files
from devpulse.sources.warehouse import Warehouse

STREAM_NAME = "telemetry"
#: Each micro-batch is a whole load, with jobs of its own, so it takes many files at once.
FILES_PER_TRIGGER = 10_000
_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def arriving_files(spark: SparkSession, landing_dir: str, files_per_trigger: int = FILES_PER_TRIGGER, glob: str = "*.jsonl") -> DataFrame:
    """The ``path`` of each delivery file under ``landing_dir``, oldest first; contents aren't read."""
    return (
        spark.readStream.format("binaryFile")
        .schema(_FILE)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .load(landing_dir)
        .select("path")
    )


def _ingest_batch(warehouse: Warehouse, name: str, base: str | None, glob: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        of_batch = (F.col("stream") == name) & (F.col("batch_id") == batch_id)
        # At most files_per_trigger names; a name may hold characters that mean something in a pattern.
        paths = [re.sub(r"([][{}*?\\])", r"\\\1", row["path"]) for row in batch.collect()]
        if not paths or not warehouse.runs().where(of_batch).isEmpty():
            return
        started = dt.datetime.now(dt.timezone.utc)
        load = warehouse.next_run(warehouse.latest())
        counters = warehouse.write_delivery(read_log_files(warehouse.spark, paths, base, glob), load)
        row = {"run_id": load, "started_at": started, "finished_at": max(started, dt.datetime.now(dt.timezone.utc)), "replace_mode": False, **counters}
        warehouse.finish({**row, "stream": name, "batch_id": batch_id})

    return run


def stream_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_root: str,
    checkpoint_dir: str,
    base: str | None = None,
    available_now: bool = True,
    files_per_trigger: int = FILES_PER_TRIGGER,
    name: str = STREAM_NAME,
    glob: str = "*.jsonl",
) -> StreamingQuery:
    """Start ingesting the delivery files under ``landing_dir`` into the
    warehouse. With ``available_now`` the query processes what has arrived
    and stops; otherwise it keeps running."""
    wh = Warehouse(spark, warehouse_root)
    files = arriving_files(spark, landing_dir, files_per_trigger, glob)
    writer = files.writeStream.foreachBatch(_ingest_batch(wh, name, base, glob)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_counters(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Load counters of every finished micro-batch."""
    runs = Warehouse(spark, warehouse_root).runs().where("stream IS NOT NULL")
    return runs.select("stream", "batch_id", F.col("run_id").alias("load_id"), *COUNTER_NAMES)
