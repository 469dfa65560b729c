"""Joining events to the employee dimension and resolving segment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def enrich_events(events: DataFrame, directory: DataFrame) -> DataFrame:
    """Many-to-one left join on the exact email, adding the directory fields and
    the resolved labels.

    * ``employee_practice``: directory practice, else the client-reported
      ``resource_practice``; ``practice``: that, else ``Unknown`` (an empty
      resource practice stays empty).
    * ``level``: directory level, else ``Unknown``.

    Event emails are not trimmed, so case and white space matter. No broadcast
    hint is given: the dimension is small and Catalyst broadcasts it from its
    size estimate, falling back to a sort-merge join if it ever outgrows
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    d = directory.select(
        F.col("email").alias("_dir_email"),
        F.col("full_name"),
        F.col("practice").alias("_dir_practice"),
        F.col("level").alias("employee_level"),
        F.col("location").alias("employee_location"),
    )
    j = events.join(d, events["user_email"] == d["_dir_email"], "left")
    employee_practice = F.coalesce(F.col("_dir_practice"), F.col("resource_practice"))
    return j.select(
        *[events[c] for c in events.columns],
        F.col("full_name"),
        employee_practice.alias("employee_practice"),
        F.col("employee_level"),
        F.col("employee_location"),
        F.coalesce(employee_practice, F.lit(UNKNOWN)).alias("practice"),
        F.coalesce(F.col("employee_level"), F.lit(UNKNOWN)).alias("level"),
    )


def practice_at_the_time(events: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``practice_then``, the practice that the directory gave the user when the event happened.

    ``history`` has one row for each period of an employee, without overlaps, so
    each event finds one at most. Users have few periods: the join goes by email
    and time, and no user's events need to meet in one task. Without a period, or
    a practice in it, the client-reported practice counts, else ``Unknown``.
    """
    periods = history.select(F.col("email").alias("_email"), F.col("practice").alias("_then"), "valid_from", "valid_to")
    at = F.col("event_timestamp")
    within = (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    found = events.join(periods, (F.col("user_email") == F.col("_email")) & within, "left")
    then = F.coalesce("_then", "resource_practice", F.lit(UNKNOWN)).alias("practice_then")
    return found.select(*[F.col(c) for c in events.columns], then)


def unknown_if_blank(c) -> F.Column:
    """NULL or empty label as ``Unknown`` (used where empty practices merge)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (col == ""), F.lit(UNKNOWN)).otherwise(col)
