"""Usage and cost aggregations over the event fact.

Every function takes the event fact (or its enriched form) and returns an
aggregate DataFrame. Sums are 0 rather than NULL when nothing contributes;
money is rounded half away from zero. All work is declarative, so Catalyst
prunes columns, pushes filters into the scan and plans partial (map-side)
aggregation before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions import round_half_away, safe_ratio, sum0
from devpulse.operators.kinds import (
    API_REQUEST,
    TOOL_RESULT,
    is_body,
    is_name,
    tokens,
)
from devpulse.schema import OCCURRENCE_KEY
from devpulse.session import stored


def _cost(places: int):
    return round_half_away(sum0(F.col("cost_usd")).cast("double"), places)


def overview(ev: DataFrame) -> DataFrame:
    """Headline totals over every row of every kind."""
    return ev.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("session_id").alias("total_sessions"),
        F.count_distinct("user_email").alias("total_users"),
        _cost(6).alias("total_cost_usd"),
        sum0("input_tokens").cast("bigint").alias("total_input_tokens"),
        sum0("output_tokens").cast("bigint").alias("total_output_tokens"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
    )


def event_type_counts(ev: DataFrame) -> DataFrame:
    """Rows per raw event body (different producer prefixes stay apart)."""
    return ev.groupBy("event_body").agg(F.count(F.lit(1)).alias("cnt"))


def warehouse_summary(ev: DataFrame, directory: DataFrame) -> DataFrame:
    """One row: employees in the dimension, events, sessions and users."""
    employees = directory.agg(F.count(F.lit(1))).scalar()
    return ev.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_email").alias("users"),
    ).select(employees.cast("bigint").alias("employees"), "events", "sessions", "users")


def peak_usage_hours(ev: DataFrame) -> DataFrame:
    """Rows, sessions and users per UTC hour that has rows."""
    return ev.groupBy("event_hour").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_email").alias("users"),
    )


def tool_rows(ev: DataFrame) -> DataFrame:
    return ev.filter(is_body(TOOL_RESULT) & F.col("tool_name").isNotNull())


def tool_measures():
    """Runs, success rate over known outcomes (4 places) and mean duration (2 places)."""
    return [
        F.count(F.lit(1)).alias("runs"),
        round_half_away(F.avg(F.col("success").cast("int")), 4).alias("success_rate"),
        round_half_away(F.avg("duration_ms"), 2).alias("avg_duration_ms"),
    ]


def tool_performance(ev: DataFrame, min_runs: int = 20) -> DataFrame:
    """Per tool with at least ``max(min_runs, 1)`` tool-result rows."""
    floor_runs = max(int(min_runs), 1)
    agg = tool_rows(ev).groupBy("tool_name").agg(*tool_measures(), F.max("duration_ms").alias("max_duration_ms"))
    return agg.filter(F.col("runs") >= floor_runs)


def api_rows_by_body(ev: DataFrame, with_model: bool = True) -> DataFrame:
    cond = is_body(API_REQUEST)
    if with_model:
        cond = cond & F.col("model").isNotNull()
    return ev.filter(cond)


def model_measures(cost_places: int):
    return [
        F.count(F.lit(1)).alias("requests"),
        _cost(cost_places).alias("total_cost_usd"),
        sum0("input_tokens").cast("bigint").alias("input_tokens"),
        sum0("output_tokens").cast("bigint").alias("output_tokens"),
    ]


def model_usage(ev: DataFrame, cost_places: int = 6) -> DataFrame:
    """API requests, cost and tokens per model."""
    return api_rows_by_body(ev).groupBy("model").agg(*model_measures(cost_places))


def seniority_usage(enriched: DataFrame) -> DataFrame:
    """Usage per resolved level, all event kinds."""
    agg = enriched.groupBy("level").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_email").alias("users"),
        sum0("input_tokens").cast("bigint").alias("input_tokens"),
        sum0("output_tokens").cast("bigint").alias("output_tokens"),
        _cost(6).alias("total_cost_usd"),
    )
    total = (F.col("input_tokens") + F.col("output_tokens")).cast("bigint")
    return agg.select(
        "level",
        "events",
        "sessions",
        "users",
        "input_tokens",
        "output_tokens",
        total.alias("total_tokens"),
        "total_cost_usd",
        F.coalesce(round_half_away(safe_ratio(total, F.col("sessions")), 2), F.lit(0.0)).alias(
            "avg_tokens_per_session"
        ),
    )


def seniority_model_usage(enriched: DataFrame) -> DataFrame:
    """API requests, cost and tokens per resolved level and model."""
    return api_rows_by_body(enriched).groupBy("level", "model").agg(*model_measures(6))


def trailing_dates(ev: DataFrame, lookback_days: int) -> DataFrame:
    """Rows on the latest event_date of ``ev`` or up to ``lookback_days`` before it.

    The anchor is the data's own latest date (a scalar subquery), never the
    clock; a partitioned fact still prunes on the resulting date bound.
    """
    latest = ev.agg(F.max("event_date")).scalar()
    return ev.filter(F.col("event_date") >= F.date_sub(latest, int(lookback_days)))


def daily_tokens_by_practice(enriched: DataFrame, days: int = 30) -> DataFrame:
    """Tokens per (event_date, practice) over days + 1 dates ending at the latest event."""
    recent = trailing_dates(enriched, days)
    agg = recent.groupBy("event_date", "practice").agg(
        sum0("input_tokens").cast("bigint").alias("input_tokens"),
        sum0("output_tokens").cast("bigint").alias("output_tokens"),
    )
    return agg.withColumn("total_tokens", (F.col("input_tokens") + F.col("output_tokens")).cast("bigint"))


def api_rows_by_name(ev: DataFrame) -> DataFrame:
    return ev.filter(is_name(API_REQUEST))


def daily_api_measures(cost_places: int = 4):
    return [
        sum0("input_tokens").cast("bigint").alias("input_tokens"),
        sum0("output_tokens").cast("bigint").alias("output_tokens"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("session_id").alias("sessions"),
        _cost(cost_places).alias("total_cost_usd"),
    ]


def daily_api_totals(ev: DataFrame, days: int = 30, keys: list[str] | None = None) -> DataFrame:
    """API rows (by event_name) per date over the last ``max(days, 1)`` dates
    ending at the latest API date. ``keys`` adds grouping columns (the window
    is then still anchored at the overall latest API date)."""
    keys = list(keys or [])
    api = api_rows_by_name(ev)
    recent = trailing_dates(api, max(int(days), 1) - 1)
    agg = recent.groupBy(*keys, "event_date").agg(*daily_api_measures())
    return agg.select(
        *keys,
        "event_date",
        "input_tokens",
        "output_tokens",
        (F.col("input_tokens") + F.col("output_tokens")).cast("bigint").alias("total_tokens"),
        "event_count",
        F.col("event_count").alias("api_requests"),
        "sessions",
        "total_cost_usd",
    )


def session_totals(enriched: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per (practice, session_id): API tokens, requests, unrounded cost, cache
    tokens and tool runs, for sessions with at least one API row.

    One pass of conditional sums; ``keys`` (such as a view id) prefix the
    grouping. Unknown tool outcomes count as unsuccessful runs.
    """
    keys = list(keys or [])
    api = is_name(API_REQUEST)
    tool = is_name(TOOL_RESULT)
    agg = (
        enriched.filter(F.col("session_id").isNotNull())
        .groupBy(*keys, "practice", "session_id")
        .agg(
            F.sum(F.when(api, tokens())).cast("bigint").alias("session_tokens"),
            F.count_if(api).alias("api_requests"),
            F.sum(F.when(api, F.coalesce(F.col("cost_usd"), F.lit(0.0)))).cast("double").alias("total_cost_usd"),
            F.sum(F.when(api, F.coalesce(F.col("cache_read_tokens"), F.lit(0)))).cast("bigint").alias(
                "cache_read_tokens"
            ),
            F.sum(F.when(api, F.coalesce(F.col("cache_creation_tokens"), F.lit(0)))).cast("bigint").alias(
                "cache_creation_tokens"
            ),
            F.count_if(tool).alias("tool_runs"),
            F.count_if(tool & F.coalesce(F.col("success"), F.lit(False))).alias("successful_tool_runs"),
        )
    )
    return agg.filter(F.col("api_requests") > 0)


def level_sort_key():
    """Integer value of the first run of digits in ``level``; NULL when none."""
    digits = F.regexp_extract(F.col("level"), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("decimal(38,0)"))


def natural_level_order(enriched: DataFrame) -> DataFrame:
    """Distinct resolved levels ranked so L2 precedes L10; levels without digits last.

    The window runs over the distinct levels only, a small set.
    """
    levels = enriched.select("level").distinct()
    w = Window.orderBy(level_sort_key().asc_nulls_last(), F.col("level").asc())
    return levels.select("level", F.row_number().over(w).cast("int").alias("level_rank"))


def facet_levels(directory: DataFrame) -> DataFrame:
    """Distinct dimension levels (NULL as Unknown): L<digit>... first by the
    integer after L, then the rest by text."""
    lv = directory.select(F.coalesce(F.col("level"), F.lit("Unknown")).alias("value")).distinct()
    is_l = F.col("value").rlike(r"^L[0-9]")
    num = F.regexp_extract(F.col("value"), r"^L([0-9]+)", 1).try_cast("decimal(38,0)")
    w = Window.orderBy(F.when(is_l, 0).otherwise(1), F.when(is_l, num), F.col("value"))
    return lv.select(F.lit("level").alias("facet"), F.row_number().over(w).cast("int").alias("position"), "value")


# Facets read from the events, with their columns.
EVENT_FACETS = {"date": "event_date", "practice": "practice", "model": "model", "user": "user_email"}


def filter_options(enriched: DataFrame, directory: DataFrame) -> DataFrame:
    """Dashboard filter choices as (facet, position, value) rows.

    One pass over the events finds the distinct values of all facets. They are
    stored in sorted ranges; a value's position is its place in its range plus
    the sizes of the ranges before, so no task sorts all users.
    """
    pairs = [F.struct(F.lit(facet).alias("facet"), F.col(c).cast("string").alias("value")) for facet, c in EVENT_FACETS.items()]
    found = enriched.select(F.inline(F.array(*pairs))).filter(F.col("value").isNotNull()).distinct()
    values = stored(found.repartitionByRange("facet", "value").withColumn("_range", F.spark_partition_id()), "facet-values")

    upto = Window.partitionBy("facet").orderBy("_range")
    sizes = values.groupBy("facet", "_range").agg(F.count(F.lit(1)).alias("_size"))
    begins = sizes.select("facet", "_range", (F.sum("_size").over(upto) - F.col("_size")).alias("_begin"))
    within = F.row_number().over(Window.partitionBy("facet", "_range").orderBy("value"))
    numbered = values.filter(F.col("facet") != "date").join(begins, ["facet", "_range"])
    numbered = numbered.select("facet", (F.col("_begin") + within).cast("int").alias("position"), "value")

    bounds = values.filter(F.col("facet") == "date").agg(F.min("value").alias("min_date"), F.max("value").alias("max_date"))
    ends = [F.struct(F.lit(c).alias("facet"), F.lit(1).alias("position"), F.col(c).alias("value")) for c in bounds.columns]
    return bounds.select(F.inline(F.array(*ends))).unionByName(numbered).unionByName(facet_levels(directory))


def unmatched_users(ev: DataFrame, directory: DataFrame) -> DataFrame:
    """Event emails with no exact directory match, with their activity.

    Aggregates to one row per email first, so the anti join sees distinct
    users rather than every event.
    """
    per_user = ev.groupBy("user_email").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
    )
    emails = directory.select(F.col("email"))
    return per_user.join(emails, per_user["user_email"] == emails["email"], "left_anti")


def user_activity_summary(ev: DataFrame) -> DataFrame:
    """Per exact user_email: events, sessions, active days, tokens, cost, first and last activity."""
    return ev.groupBy("user_email").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("event_date").alias("active_days"),
        F.coalesce(F.sum(tokens()), F.lit(0)).cast("bigint").alias("total_tokens"),
        _cost(4).alias("total_cost_usd"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
    )


def monthly_practice_cost(enriched: DataFrame) -> DataFrame:
    """Monthly chargeback per resolved practice over API rows (by body)."""
    api = api_rows_by_body(enriched, with_model=False)
    return api.groupBy(F.date_format("event_date", "yyyy-MM").alias("month"), "practice").agg(
        F.count(F.lit(1)).alias("api_requests"),
        F.coalesce(F.sum(tokens()), F.lit(0)).cast("bigint").alias("total_tokens"),
        _cost(4).alias("total_cost_usd"),
        F.count_distinct("user_email").alias("users"),
    )


def late_arrival_summary(ev: DataFrame, late_after_ms: int = 3_600_000) -> DataFrame:
    """Per event_date: rows, rows delivered more than an hour late, the largest delay."""
    delay = F.col("batch_timestamp_ms") - F.unix_millis(F.col("event_timestamp"))
    return (
        ev.select("event_date", delay.alias("delay"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("delay") > late_after_ms).alias("late_events"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def duplicate_event_report(ev: DataFrame) -> DataFrame:
    """Files whose event occurrences were loaded more than once.

    Two aggregations: by occurrence (spread over the full key, so a file with
    many copies does not land in one task) and then by file, where the
    partial aggregation has already collapsed each file to a few rows.
    """
    per_occ = ev.groupBy(*OCCURRENCE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    per_file = per_occ.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_events"),
        F.max("copies").cast("bigint").alias("max_copies"),
    )
    return per_file.filter(F.col("max_copies") > 1).select(
        "source_file",
        "row_count",
        "distinct_events",
        (F.col("row_count") - F.col("distinct_events")).alias("extra_rows"),
        "max_copies",
    )


def deduplicate_events(ev: DataFrame) -> DataFrame:
    """One row per (source_file, batch_line, event_pos); copies are equal in
    every column, so any one is kept. Idempotent."""
    copy = F.row_number().over(Window.partitionBy(*OCCURRENCE_KEY).orderBy(F.lit(0)))
    return ev.withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def rewrite_dates_with_copies(ev: DataFrame, path: str) -> DataFrame:
    """The events with each occurrence once. Dates that hold copies are written
    to a new table at ``path``, by date; the others are read from where they are.

    Copies come from deliveries loaded more than once, so only the events of
    such deliveries are compared.
    """
    copied = ev.groupBy(*OCCURRENCE_KEY).agg(F.count("*").alias("n"), F.min("event_date").alias("event_date")).where("n > 1")
    copied = stored(copied.select("event_date", "source_file").distinct(), "deliveries-with-copies")
    dates = copied.select("event_date").distinct()
    again = copied.select(F.col("source_file").alias("again")).distinct()
    affected, loaded_again = ev.join(dates, "event_date", "left_semi"), ev["source_file"].eqNullSafe(again["again"])
    once = affected.join(again, loaded_again, "left_anti").unionByName(deduplicate_events(affected.join(again, loaded_again, "left_semi")))
    once.hint("rebalance", "event_date").write.option("compression", "zstd").partitionBy("event_date").parquet(path)
    rewritten = ev.sparkSession.read.schema(ev.schema).parquet(path)
    return ev.join(dates, "event_date", "left_anti").unionByName(rewritten).select(*ev.columns)


def model_error_summary(ev: DataFrame) -> DataFrame:
    """Per model: API errors next to API requests (both by event_name), the
    error share of all calls, distinct status codes, mean retry attempt and
    mean error duration. Models with neither kind of row are absent."""
    from devpulse.operators.kinds import API_ERROR

    calls = ev.filter(F.col("model").isNotNull() & (is_name(API_REQUEST) | is_name(API_ERROR)))
    err = is_name(API_ERROR)
    agg = calls.groupBy("model").agg(
        F.count_if(is_name(API_REQUEST)).alias("api_requests"),
        F.count_if(err).alias("api_errors"),
        F.count_distinct(F.when(err, F.col("status_code"))).alias("status_codes"),
        round_half_away(F.avg(F.when(err, F.col("attempt"))), 3).alias("avg_attempt"),
        round_half_away(F.avg(F.when(err, F.col("duration_ms"))), 2).alias("avg_error_duration_ms"),
    )
    share = safe_ratio(F.col("api_errors"), F.col("api_errors") + F.col("api_requests"))
    return agg.select(
        "model",
        "api_requests",
        "api_errors",
        round_half_away(share, 4).alias("error_share"),
        "status_codes",
        "avg_attempt",
        "avg_error_duration_ms",
    )


def historical_practice_cost(api: DataFrame) -> DataFrame:
    """Per month and practice, usage by ``practice_then`` and the cost by the current ``practice``.

    Both come from one pass, which leaves a row for each user and month.
    """
    users = api.groupBy(F.date_format("event_date", "yyyy-MM").alias("month"), "practice_then", "practice", "user_email").agg(
        F.count("*").alias("api_requests"), F.sum(tokens()).alias("total_tokens"), sum0("cost_usd").alias("cost")
    )
    users = stored(users, "monthly-users")
    then = users.groupBy("month", F.col("practice_then").alias("practice")).agg(
        F.sum("api_requests").alias("api_requests"),
        F.sum("total_tokens").alias("total_tokens"),
        F.sum("cost").alias("total_cost_usd"),
        F.count_distinct("user_email").alias("users"),
    )
    now = users.groupBy("month", "practice").agg(F.sum("cost").alias("current_cost_usd"))
    joined = then.join(now, ["month", "practice"], "full")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("api_requests", "total_tokens")]
    cost, current = (F.coalesce(c, F.lit(0.0)).alias(c) for c in ("total_cost_usd", "current_cost_usd"))
    return joined.select("month", "practice", *counts, cost, F.coalesce("users", F.lit(0)).alias("users"), current)
