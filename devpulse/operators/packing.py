"""Exporting fact rows back into collector-style JSONL batch lines.

Within each (event_date, event_hour) rows are ordered by event time, then
event_id and the occurrence key, and cut into consecutive batches of ten.
A date's events move once, to the task that writes its file. The numbers of
batches are told from the places of their lines, so no line moves again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.operators.parsing import INTEGER_ATTRIBUTES, RESOURCE_KEYS, TEXT_ATTRIBUTES
from devpulse.session import stored

BATCH_SIZE = 10
BATCH_OWNER_DEFAULT = "unknown"
#: The order of events within an hour.
ORDER = ["event_timestamp", "event_id", "source_file", "batch_line", "event_pos"]


def _texts(pairs: list[tuple[str, Column]]) -> Column:
    return F.struct(*[v.cast("string").alias(k) for k, v in pairs])


def payload_json() -> Column:
    """The event's payload document as JSON text: body, attributes, scope, resource. Null values are left out."""
    iso = F.date_format(F.col("event_timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    attrs = [("event.timestamp", iso)]
    attrs += [(k, F.col(c)) for k, c in TEXT_ATTRIBUTES.items()]
    attrs += [(k, F.col(k)) for k in INTEGER_ATTRIBUTES]
    attrs += [("cost_usd", F.col("cost_usd")), ("success", F.lower(F.col("success").cast("string")))]
    scope = [("name", F.col("scope_name")), ("version", F.col("scope_version"))]
    resource = [(k, F.col(c)) for k, c in RESOURCE_KEYS.items()]
    doc = F.struct(
        F.col("event_body").alias("body"),
        _texts(attrs).alias("attributes"),
        _texts(scope).alias("scope"),
        _texts(resource).alias("resource"),
    )
    return F.to_json(doc, {"ignoreNullFields": "true"})


def pack_log_batches(ev: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The batches as JSON lines: event_date and line_text, each date in one partition and in order."""
    rows = ev.select(
        "event_date",
        "event_hour",
        *ORDER,
        F.coalesce("batch_owner", F.lit(BATCH_OWNER_DEFAULT)).alias("owner"),
        F.col("batch_log_group").alias("logGroup"),
        F.col("batch_log_stream").alias("logStream"),
        F.struct(F.col("event_id").alias("id"), F.unix_millis("event_timestamp").alias("timestamp"), payload_json().alias("message")).alias("envelope"),
    )
    hour = Window.partitionBy("event_date", "event_hour").orderBy(*ORDER)
    following = F.collect_list("envelope").over(hour.rowsBetween(0, batch_size - 1))
    numbered = rows.repartition("event_date").select("*", F.row_number().over(hour).alias("n"), following.alias("logEvents"))
    at = F.col("event_timestamp")
    parts = ["owner", "logGroup", "logStream", F.year(at).alias("year"), F.month(at).alias("month"), F.dayofmonth(at).alias("day"), "logEvents"]
    lines = numbered.where((F.col("n") - 1) % batch_size == 0).withColumn("line_text", F.to_json(F.struct(*parts)))
    # The windows leave this order, so it costs no sort.
    return lines.sortWithinPartitions("event_date", "event_hour", *ORDER).select("event_date", "line_text")


def describe_batches(lines: DataFrame, ev: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """One row per batch of ``ev``: event_date, event_hour, batch_no, event_count,
    first_event_ms and line_text (the batch as one JSON object).

    ``lines`` has the batches with their ``event_date`` and ``line_no`` within it.
    """
    hours = ev.groupBy("event_date", "event_hour").agg(F.count("*").alias("n")).withColumn("batches", F.ceil(F.col("n") / batch_size))
    last = F.sum("batches").over(Window.partitionBy("event_date").orderBy("event_hour"))
    hours = hours.select(F.col("event_date").alias("date"), F.struct(last.alias("last"), "batches", "n", "event_hour").alias("hour"))
    hours = stored(hours.groupBy("date").agg(F.sort_array(F.collect_list("hour")).alias("hours")), "batches-by-hour")
    found = lines.join(hours, F.col("event_date").eqNullSafe(F.col("date")))
    found = found.withColumn("hour", F.filter("hours", lambda h: h["last"] >= F.col("line_no"))[0])
    found = found.withColumn("batch_no", F.col("line_no") - F.col("hour.last") + F.col("hour.batches"))
    return found.select(
        "event_date",
        "hour.event_hour",
        F.col("batch_no").cast("bigint"),
        F.least(F.lit(batch_size), F.col("hour.n") - batch_size * (F.col("batch_no") - 1)).cast("bigint").alias("event_count"),
        F.get_json_object("line_text", "$.logEvents[0].timestamp").cast("bigint").alias("first_event_ms"),
        "line_text",
    )
