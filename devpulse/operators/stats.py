"""Statistical aggregations over daily and session aggregates.

A NULL measure counts as 0, deviations are sample deviations (0 below two
units) and percentiles interpolate linearly between order statistics at
position ``p * (n - 1)``, as NumPy's default does. Windows are partitioned by
the group keys and only ever run over aggregates (dates or sessions), never
over raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions import round_half_away, safe_ratio
from devpulse.operators.enrich import unknown_if_blank
from devpulse.session import stored

ANOMALY_ABS_Z = 2.0

# Percentiles reported by the distribution operators, as fractions.
DISTRIBUTION_POINTS = {"median": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99, "p25": 0.25, "p75": 0.75}


def _w(keys: list[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def daily_token_baseline(
    daily: DataFrame, window_days: int | None = 30, value: str = "total_tokens", keys: list[str] | None = None
) -> DataFrame:
    """Mean and sample deviation of the daily values with the anomaly threshold;
    zeros when there are no dates."""
    keys = list(keys or [])
    y = F.coalesce(F.col(value), F.lit(0)).cast("double")
    agg = daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("m"), F.stddev_samp(y).alias("s"))
    cols = [
        F.coalesce(round_half_away(F.col("m"), 3), F.lit(0.0)).alias("mean_daily_tokens"),
        F.when(F.col("n") >= 2, F.coalesce(round_half_away(F.col("s"), 3), F.lit(0.0))).otherwise(F.lit(0.0)).alias(
            "std_daily_tokens"
        ),
        F.lit(ANOMALY_ABS_Z).alias("anomaly_threshold_abs_z"),
    ]
    if window_days is not None:
        cols.append(F.lit(int(window_days)).cast("int").alias("window_days"))
    return agg.select(*keys, *cols)


def zscore_anomalies(
    daily: DataFrame, value: str = "total_tokens", keys: list[str] | None = None, carry: list[str] | None = None
) -> DataFrame:
    """Rows whose unrounded |z| >= 2 against their group's own mean and sample
    deviation (each row included in its baseline). Groups with fewer than two
    rows or zero deviation give none. Returns keys, event_date, the value,
    ``z_score`` (3 places) and the ``carry`` columns."""
    keys = list(keys or [])
    carry = list(carry or [])
    y = F.coalesce(F.col(value), F.lit(0)).cast("double")
    w = _w(keys)
    scored = daily.select(
        *keys,
        "event_date",
        value,
        *carry,
        F.count(F.lit(1)).over(w).alias("_n"),
        ((y - F.avg(y).over(w)) / F.stddev_samp(y).over(w)).alias("_z_raw"),
        F.stddev_samp(y).over(w).alias("_s"),
    )
    hits = scored.filter((F.col("_n") >= 2) & (F.col("_s") > 0) & (F.abs(F.col("_z_raw")) >= ANOMALY_ABS_Z))
    return hits.select(*keys, "event_date", value, round_half_away(F.col("_z_raw"), 3).alias("z_score"), *carry)


def exact_percentiles(rows: DataFrame, value: str, points: dict[str, float], keys: list[str]) -> DataFrame:
    """Exact percentiles of ``value`` per group of ``keys``, one column for each point.

    Rows are counted per distinct value, and values fall into stretches whose
    width grows with their root. The sizes of the stretches tell which of them
    hold the wanted ranks, and only those are put in order, so no task sees
    all values of a group.
    """
    v = F.col(value).cast("double")
    counts = rows.filter(v.isNotNull()).groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_stretch", F.signum("_v") * F.floor(F.sqrt(F.abs("_v"))))
    upto = Window.partitionBy(*keys).orderBy("_stretch")
    sizes = counts.groupBy(*keys, "_stretch").agg(F.sum("_n").alias("_size")).select(
        "*", (F.sum("_size").over(upto) - F.col("_size")).alias("_begin"), (F.sum("_size").over(Window.partitionBy(*keys)) - 1).alias("_last")
    )
    wanted = F.array(
        *[
            F.struct(F.lit(name).alias("point"), F.lit(side).alias("side"), rounded(F.lit(p) * F.col("_last")).cast("bigint").alias("rank"))
            for name, p in points.items()
            for side, rounded in (("low", F.floor), ("high", F.ceil))
        ]
    )
    inside = F.filter(wanted, lambda w: (w["rank"] >= F.col("_begin")) & (w["rank"] < F.col("_begin") + F.col("_size")))
    hit = sizes.withColumn("_wanted", inside).filter(F.size("_wanted") > 0)
    near = counts.join(hit, [*keys, "_stretch"])
    end = F.col("_begin") + F.sum("_n").over(Window.partitionBy(*keys, "_stretch").orderBy("_v"))
    found = near.withColumn("_end", end).select(*keys, "_v", "_n", "_end", "_last", F.explode("_wanted").alias("_w"))
    found = found.filter((F.col("_w.rank") < F.col("_end")) & (F.col("_w.rank") >= F.col("_end") - F.col("_n")))

    def at(name: str, side: str) -> Column:
        return F.max(F.when((F.col("_w.point") == name) & (F.col("_w.side") == side), F.col("_v")))

    def between(name: str, p: float) -> Column:
        place = F.lit(p) * F.max("_last")
        return at(name, "low") + (at(name, "high") - at(name, "low")) * (place - F.floor(place))

    return found.groupBy(*keys).agg(*[between(name, p).alias(name) for name, p in points.items()])


def _distribution_aggs(value: str) -> list[Column]:
    v = F.col(value).cast("double")
    return [
        F.count(F.lit(1)).alias("session_count"),
        F.min(v).alias("_min"),
        F.avg(v).alias("_mean"),
        F.max(v).alias("_max"),
    ]


def _distribution_cols() -> list[Column]:
    pct = {n: F.col(f"_{n}") for n in DISTRIBUTION_POINTS}

    def r(c: Column) -> Column:
        return F.coalesce(round_half_away(c, 3), F.lit(0.0))

    return [
        F.coalesce(F.col("session_count"), F.lit(0)).cast("bigint").alias("session_count"),
        r(F.col("_min")).alias("min"),
        r(F.col("_mean")).alias("mean"),
        r(pct["median"]).alias("median"),
        r(pct["p90"]).alias("p90"),
        r(pct["p95"]).alias("p95"),
        r(pct["p99"]).alias("p99"),
        r(F.col("_max")).alias("max"),
        r(pct["p75"] - pct["p25"]).alias("iqr"),
    ]


def token_distribution(sessions: DataFrame, value: str = "session_tokens", keys: list[str] | None = None) -> DataFrame:
    """Count, min, mean, median, p90, p95, p99, max and IQR of ``value`` per
    group (3 places). Without keys, one row, all zeros when empty."""
    keys = list(keys or [])
    # Without keys, everything is one group under a constant.
    by = keys or ["_all"]
    # Stored, since both the sums and the percentiles read it.
    rows = stored((sessions if keys else sessions.withColumn("_all", F.lit(1))).select(*by, value), "session-values")
    agg = rows.groupBy(*keys).agg(*_distribution_aggs(value))
    agg = agg if keys else agg.withColumn("_all", F.lit(1))
    points = exact_percentiles(rows, value, {f"_{n}": p for n, p in DISTRIBUTION_POINTS.items()}, by)
    return agg.join(points, by, "left").select(*keys, *_distribution_cols())


def practice_variability(sessions: DataFrame) -> DataFrame:
    """Per practice (NULL or empty as Unknown): session count, mean and sample
    deviation of session tokens (3 places) and the coefficient of variation
    (4 places, 0 unless the mean is positive)."""
    v = F.col("session_tokens").cast("double")
    agg = sessions.groupBy(unknown_if_blank("practice").alias("practice")).agg(
        F.count(F.lit(1)).alias("session_count"),
        F.avg(v).alias("m"),
        F.coalesce(F.stddev_samp(v), F.lit(0.0)).alias("s"),
    )
    s = F.when(F.col("session_count") >= 2, F.col("s")).otherwise(F.lit(0.0))
    return agg.select(
        "practice",
        "session_count",
        round_half_away(F.col("m"), 3).alias("mean_session_tokens"),
        round_half_away(s, 3).alias("std_session_tokens"),
        F.when(F.col("m") > 0, round_half_away(s / F.col("m"), 4)).otherwise(F.lit(0.0)).alias(
            "coefficient_of_variation"
        ),
    )


def session_efficiency(sessions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Five per-session ratios, each NULL unless its denominator is positive."""
    keys = list(keys or [])
    return sessions.select(*keys, "practice", "session_id", *session_ratio_cols())


def session_ratio_cols() -> list[Column]:
    return [
        safe_ratio("successful_tool_runs", "tool_runs").alias("session_tool_success_rate"),
        safe_ratio(F.col("cache_read_tokens"), F.col("cache_read_tokens") + F.col("cache_creation_tokens")).alias(
            "session_cache_read_ratio"
        ),
        safe_ratio("session_tokens", "api_requests").alias("session_avg_tokens_per_request"),
        safe_ratio("total_cost_usd", "api_requests").alias("session_cost_per_request_usd"),
        (safe_ratio("total_cost_usd", "session_tokens") * F.lit(1000.0)).alias("session_cost_per_1k_tokens_usd"),
    ]


def daily_efficiency(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Tokens per request and per session for each date, NULL on zero denominators."""
    keys = list(keys or [])
    return daily.select(
        *keys,
        "event_date",
        safe_ratio("total_tokens", "api_requests").alias("daily_avg_tokens_per_request"),
        safe_ratio("total_tokens", "sessions").alias("daily_avg_tokens_per_session"),
    )


# The fixed metric pairs, in report order: (metric_x, metric_y).
SESSION_PAIRS = [
    ("session_api_requests", "session_avg_tokens_per_request"),
    ("session_api_requests", "session_cost_per_request_usd"),
    ("session_tokens", "session_cost_per_1k_tokens_usd"),
    ("session_tool_runs", "session_cost_per_request_usd"),
    ("session_tool_success_rate", "session_tokens"),
    ("session_cache_read_ratio", "session_cost_per_1k_tokens_usd"),
]
DAILY_PAIRS = [
    ("daily_api_requests", "daily_avg_tokens_per_request"),
    ("daily_sessions", "daily_avg_tokens_per_session"),
]
PRACTICE_PAIRS = [SESSION_PAIRS[0], SESSION_PAIRS[5]]


def session_metrics(sessions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Session metric columns under the names the pairs use."""
    keys = list(keys or [])
    return sessions.select(
        *keys,
        "practice",
        F.col("api_requests").cast("double").alias("session_api_requests"),
        F.col("session_tokens").cast("double").alias("session_tokens"),
        F.col("tool_runs").cast("double").alias("session_tool_runs"),
        *session_ratio_cols(),
    )


def daily_metrics(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = list(keys or [])
    return daily.select(
        *keys,
        F.col("api_requests").cast("double").alias("daily_api_requests"),
        F.col("sessions").cast("double").alias("daily_sessions"),
        safe_ratio("total_tokens", "api_requests").alias("daily_avg_tokens_per_request"),
        safe_ratio("total_tokens", "sessions").alias("daily_avg_tokens_per_session"),
    )


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _long_pairs(metrics: DataFrame, pairs: list[tuple[str, str]], keys: list[str], offset: int) -> DataFrame:
    structs = [
        F.struct(
            F.lit(offset + i).alias("pair_no"),
            F.lit(x).alias("metric_x"),
            F.lit(y).alias("metric_y"),
            F.col(x).cast("double").alias("x"),
            F.col(y).cast("double").alias("y"),
        )
        for i, (x, y) in enumerate(pairs)
    ]
    return metrics.select(*keys, F.inline(F.array(*structs))).filter(_finite(F.col("x")) & _finite(F.col("y")))


def strength_label(abs_r: Column) -> Column:
    return (
        F.when(abs_r >= 0.8, "very strong")
        .when(abs_r >= 0.6, "strong")
        .when(abs_r >= 0.4, "moderate")
        .when(abs_r >= 0.2, "weak")
        .otherwise("very weak")
    )


def pearson_pairs(long: DataFrame, keys: list[str]) -> DataFrame:
    """Pearson r per (keys, pair) from co-moment aggregates; pairs with fewer
    than three units or a constant side are omitted. ``regr_*`` skip rows with
    a NULL on either side and stay NULL-safe under ANSI mode."""
    agg = long.groupBy(*keys, "pair_no", "metric_x", "metric_y").agg(
        F.count(F.lit(1)).alias("sample_size"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    kept = agg.filter((F.col("sample_size") >= 3) & (F.col("sxx") > 0) & (F.col("syy") > 0))
    r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    return kept.select(
        *keys,
        "pair_no",
        "metric_x",
        "metric_y",
        round_half_away(r, 4).alias("pearson_r"),
        F.col("sample_size").cast("bigint").alias("sample_size"),
        F.when(r > 0, "positive").otherwise("negative").alias("direction"),
        strength_label(F.abs(r)).alias("strength"),
    )


def global_correlations(daily: DataFrame, sessions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The eight fixed pairs over sessions and dates."""
    keys = list(keys or [])
    long = _long_pairs(session_metrics(sessions, keys), SESSION_PAIRS, keys, 1).unionByName(
        _long_pairs(daily_metrics(daily, keys), DAILY_PAIRS, keys, 1 + len(SESSION_PAIRS))
    )
    return pearson_pairs(long, keys)


def practice_correlations(sessions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Two session pairs per practice (NULL or empty practice as Unknown)."""
    by = [*(keys or []), "practice"]
    m = session_metrics(sessions, keys).withColumn("practice", unknown_if_blank("practice"))
    return pearson_pairs(_long_pairs(m, PRACTICE_PAIRS, by, 1), by)


def high_token_sessions(sessions: DataFrame, limit: int = 10, keys: list[str] | None = None) -> DataFrame:
    """The ``limit`` largest sessions at or above the group's unrounded p95 of
    session tokens, ties by session_id; none when p95 <= 0.

    A per-group rank over only the sessions above the threshold keeps the
    sort small; the threshold comes from an exact percentile aggregate.
    """
    keys = list(keys or [])
    tok = F.col("session_tokens").cast("double")
    by = keys or ["_all"]
    rows = stored(sessions if keys else sessions.withColumn("_all", F.lit(1)), "session-totals")
    above = rows.join(exact_percentiles(rows, "session_tokens", {"_t": 0.95}, by), by)
    above = above.filter((F.col("_t") > 0) & (tok >= F.col("_t")))
    order = [F.desc("session_tokens"), F.asc("session_id")]
    k = max(int(limit), 1)
    if keys:
        # row_number() <= k becomes a per-partition group limit ahead of the shuffle.
        w = Window.partitionBy(*keys).orderBy(*order)
        top = above.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    else:
        # Top-k without a global sort: each partition keeps k rows, then they merge.
        top = above.orderBy(*order).limit(k)
    return top.select(
        *keys,
        "session_id",
        unknown_if_blank("practice").alias("practice"),
        "session_tokens",
        "api_requests",
        round_half_away(F.col("total_cost_usd"), 4).alias("total_cost_usd"),
    )
