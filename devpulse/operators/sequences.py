"""Sequences of tools that recur across sessions."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.operators.kinds import TOOL_RESULT, is_name
from devpulse.session import stored


def frequent_tool_sequences(events: DataFrame, least_share: float) -> DataFrame:
    """``tools``, ``sessions`` that contain them and ``support``, for each sequence that a share of the sessions contains.

    A session contains a sequence if it ran these tools in this order, at
    different times; other runs may lie between. Runs at one time have no order.
    Sequences may have any length.
    """
    runs = events.filter(is_name(TOOL_RESULT) & F.col("tool_name").isNotNull())
    steps = runs.groupBy("session_id", "event_timestamp").agg(F.collect_set("tool_name").alias("tools"))
    in_order = F.sort_array(F.collect_list(F.struct("event_timestamp", "tools")))
    sessions = stored(steps.groupBy("session_id").agg(F.transform(in_order, lambda s: s["tools"]).alias("sequence")).select("sequence"), "tool-runs")
    n = sessions.count()
    # Half a session below the least number, so that rounding doesn't move it.
    share = (math.ceil(round(least_share * n, 6)) - 0.5) / max(n, 1)
    longest = sessions.agg(F.coalesce(F.max(F.size("sequence")), F.lit(1))).first()[0]
    miner = PrefixSpan(minSupport=max(share, 0.0), maxPatternLength=longest, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sessions).where(F.forall("sequence", lambda step: F.size(step) == 1))
    return found.select(F.flatten("sequence").alias("tools"), F.col("freq").alias("sessions"), (F.col("freq") / F.lit(max(n, 1))).alias("support"))
