"""Saved dashboard views: filter sets applied to the enriched events.

A view keeps rows whose event_date lies in its inclusive date range (NULL
bounds open, reversed bounds swapped) and, for each non-empty list among
practices, levels, models and users, whose resolved practice, resolved
level, model or user_email is in the list (exact, case-sensitive; a NULL
model never matches).

Matching is an equi-join on event_date: each view is first expanded to the
dates of the data that fall in its range (views x distinct dates, a small
table that is stored first, so Spark chooses the join by its size), then the list tests
run as a filter on the joined rows. Events are never shuffled for the
match, and no per-view loop runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.session import stored

LIST_FILTERS = [("practices", "practice"), ("levels", "level"), ("models", "model"), ("users", "user_email")]


def normalized_views(views: DataFrame) -> DataFrame:
    """view_id with ordered bounds (lo, hi) and lists NULL when empty."""
    a, b = F.col("date_from"), F.col("date_to")
    both = a.isNotNull() & b.isNotNull()
    cols = [
        "view_id",
        F.when(both, F.least(a, b)).otherwise(a).alias("lo"),
        F.when(both, F.greatest(a, b)).otherwise(b).alias("hi"),
    ]
    for lst, _ in LIST_FILTERS:
        cols.append(F.when(F.size(F.col(lst)) > 0, F.col(lst)).alias(lst))
    return views.select(*cols)


def list_predicate(prefix: str = "") -> Column:
    cond = F.lit(True)
    for lst, col in LIST_FILTERS:
        allowed = F.col(prefix + lst)
        cond = cond & (allowed.isNull() | F.coalesce(F.array_contains(allowed, F.col(col)), F.lit(False)))
    return cond


def view_dates(events: DataFrame, views: DataFrame) -> DataFrame:
    """(view_id, event_date, lists) for every data date inside each view's range."""
    dates = events.select("event_date").distinct()
    nv = normalized_views(views)
    in_range = (F.col("lo").isNull() | (F.col("event_date") >= F.col("lo"))) & (
        F.col("hi").isNull() | (F.col("event_date") <= F.col("hi"))
    )
    return dates.join(nv, in_range).select("view_id", "event_date", *[l for l, _ in LIST_FILTERS])


def apply_views(enriched: DataFrame, views: DataFrame) -> DataFrame:
    """Enriched rows tagged with each view that keeps them (a row may appear
    once per matching view)."""
    # Stored, so Spark knows its bytes and picks the join by them.
    joined = enriched.join(stored(view_dates(enriched, views), "view-dates"), "event_date")
    return joined.filter(list_predicate()).drop(*[l for l, _ in LIST_FILTERS])
