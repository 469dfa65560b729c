"""Per saved view jobs: every dashboard panel computed for all views at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse import sources
from devpulse.functions import round_half_away, sum0
from devpulse.operators import forecast as fc
from devpulse.operators import stats
from devpulse.operators import usage as usage_ops
from devpulse.operators.enrich import unknown_if_blank
from devpulse.operators.kinds import API_REQUEST, is_body, tokens
from devpulse.operators.views import apply_views
from devpulse.plans.inputs import Inputs
from devpulse.session import checkpointed

V = ["view_id"]
TOP_TOOLS = 20
TOP_USERS = 15
TOP_GROUPS = 3
HORIZON = 7
MOST_DAYS = 90

# Splits of the daily trend, in display order.
SPLITS = ["overall", "practice", "level", "model", "event_name", "terminal_type"]


def split_value(name: str):
    """Group value of a row under one split; NULL rows are left out of the split."""
    if name == "overall":
        return F.lit("Overall")
    if name in ("practice", "level"):
        return F.col(name)
    if name == "model":
        return F.when(is_body(API_REQUEST) & F.col("model").isNotNull(), F.col("model"))
    if name in ("event_name", "terminal_type"):
        return F.coalesce(F.col(name), F.lit("Unknown"))
    raise ValueError(f"unknown split {name!r}; expected one of {', '.join(SPLITS)}")


def _tagged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    i = Inputs(spark, tables_dir)
    views = i.views()
    return apply_views(i.enriched(), views), views


def _cost4():
    return round_half_away(sum0(F.col("cost_usd")).cast("double"), 4)


def _tok_sum():
    return F.coalesce(F.sum(tokens()), F.lit(0)).cast("bigint")


def view_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged, views = _tagged(spark, tables_dir)
    agg = tagged.groupBy("view_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_email").alias("users"),
        _cost4().alias("total_cost_usd"),
        _tok_sum().alias("total_tokens"),
    )
    out = views.select("view_id").join(agg, "view_id", "left")
    return out.select(
        "view_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["events", "sessions", "users"]],
        F.coalesce(F.col("total_cost_usd"), F.lit(0.0)).alias("total_cost_usd"),
        F.coalesce(F.col("total_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"),
    )


def trend_rows(tagged: DataFrame, splits: list[str] | None = None) -> DataFrame:
    """Daily trend per (view, split, date, group); one generated row per split
    before the partial aggregation, so no extra shuffle."""
    names = splits or list(SPLITS)
    structs = F.array(*[F.struct(F.lit(n).alias("split"), split_value(n).cast("string").alias("group_value")) for n in names])
    exploded = tagged.select(
        "view_id", "event_date", "input_tokens", "output_tokens", "cost_usd", F.inline(structs)
    ).filter(F.col("group_value").isNotNull())
    agg = exploded.groupBy("view_id", "split", "event_date", "group_value").agg(
        sum0("input_tokens").cast("bigint").alias("input_tokens"),
        sum0("output_tokens").cast("bigint").alias("output_tokens"),
        F.count(F.lit(1)).alias("event_count"),
        _cost4().alias("total_cost_usd"),
    )
    return agg.select(
        "view_id",
        "split",
        "event_date",
        "group_value",
        "input_tokens",
        "output_tokens",
        (F.col("input_tokens") + F.col("output_tokens")).cast("bigint").alias("total_tokens"),
        "event_count",
        "total_cost_usd",
    )


def view_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_rows(_tagged(spark, tables_dir)[0])


def view_hourly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged, _ = _tagged(spark, tables_dir)
    return tagged.groupBy("view_id", "event_hour").agg(
        F.count(F.lit(1)).alias("event_count"), F.count_distinct("session_id").alias("sessions")
    )


def view_model_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged, _ = _tagged(spark, tables_dir)
    return usage_ops.api_rows_by_body(tagged).groupBy("view_id", "model").agg(*usage_ops.model_measures(4))


def view_seniority_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged, _ = _tagged(spark, tables_dir)
    return tagged.groupBy("view_id", "level").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        _tok_sum().alias("total_tokens"),
        _cost4().alias("total_cost_usd"),
    )


def daily_api_rows(tagged: DataFrame) -> DataFrame:
    return (
        tagged.filter(is_body(API_REQUEST))
        .groupBy("view_id", "event_date")
        .agg(
            _tok_sum().alias("total_tokens"),
            F.count(F.lit(1)).alias("api_requests"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )


def view_daily_api_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_api_rows(_tagged(spark, tables_dir)[0])


def view_session_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_ops.session_totals(_tagged(spark, tables_dir)[0], keys=V)


def _top(df: DataFrame, k: int, order) -> DataFrame:
    w = Window.partitionBy("view_id").orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max(int(k), 1)).drop("_r")


def view_top_tools(spark: SparkSession, tables_dir: str, limit: int = TOP_TOOLS) -> DataFrame:
    tagged, _ = _tagged(spark, tables_dir)
    agg = usage_ops.tool_rows(tagged).groupBy("view_id", "tool_name").agg(*usage_ops.tool_measures())
    return _top(agg, limit, [F.desc("runs"), F.asc("tool_name")])


def view_top_users(spark: SparkSession, tables_dir: str, limit: int = TOP_USERS) -> DataFrame:
    """Per view, the heaviest users by tokens with their (smallest) resolved
    practice and cost; ties by email."""
    tagged, _ = _tagged(spark, tables_dir)
    agg = tagged.groupBy("view_id", "user_email").agg(
        F.min("practice").alias("practice"), _tok_sum().alias("total_tokens"), _cost4().alias("total_cost_usd")
    )
    return _top(agg, limit, [F.desc("total_tokens"), F.asc("user_email")])


def view_trend_top_groups(spark: SparkSession, tables_dir: str, max_groups: int = TOP_GROUPS) -> DataFrame:
    """Per view, the daily practice trend kept to the practices with the most
    tokens in the view (ties by name)."""
    trend = trend_rows(_tagged(spark, tables_dir)[0], ["practice"])
    totals = trend.groupBy("view_id", "group_value").agg(F.sum("total_tokens").alias("_t"))
    keep = _top(totals, max_groups, [F.desc("_t"), F.asc("group_value")]).drop("_t")
    return trend.join(keep, ["view_id", "group_value"], "left_semi").select(*trend.columns)


def view_trend_pivot(spark: SparkSession, tables_dir: str, split: str = "practice", measure: str = "total_tokens") -> DataFrame:
    """Per view, the dense date-by-group matrix of one daily-trend measure in
    long form (view_id, event_date, group_value, value), empty cells as 0.
    The matrix is built per view from that view's own dates and groups."""
    trend = trend_rows(_tagged(spark, tables_dir)[0], [split])
    dates = trend.select("view_id", "event_date").distinct()
    groups = trend.select("view_id", "group_value").distinct()
    cells = dates.join(groups, "view_id")
    vals = trend.select("view_id", "event_date", "group_value", F.col(measure).alias("value"))
    out = cells.join(vals, ["view_id", "event_date", "group_value"], "left")
    return out.select(
        "view_id", "event_date", "group_value", F.coalesce(F.col("value"), F.lit(0)).cast("double").alias("value")
    )


def view_daily_token_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = daily_api_rows(_tagged(spark, tables_dir)[0])
    return stats.zscore_anomalies(daily, keys=V, carry=["api_requests", "sessions"])


def view_session_token_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged, views = _tagged(spark, tables_dir)
    dist = stats.token_distribution(usage_ops.session_totals(tagged, keys=V), keys=V)
    out = views.select("view_id").join(dist, "view_id", "left")
    cols = [c for c in dist.columns if c != "view_id"]
    return out.select(
        "view_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint" if c == "session_count" else "double").alias(c)
            for c in cols
        ],
    )


def view_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = trend_rows(_tagged(spark, tables_dir)[0], ["overall"]).select("view_id", "event_date", "total_tokens")
    h = fc.fit_history(series, "total_tokens", keys=V)
    f = fc.forecast(fc.fit_summary(h, keys=V), HORIZON, keys=V)
    return f.select("view_id", "event_date", "predicted_tokens", "lower_bound", "upper_bound", fc.status_col().alias("status"))


def view_daily_token_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per view, mean and deviation of its daily API tokens; zeros for a view that keeps nothing."""
    tagged, views = _tagged(spark, tables_dir)
    return _baseline_by_view(daily_api_rows(tagged), views)


def _baseline_by_view(daily: DataFrame, views: DataFrame) -> DataFrame:
    found = stats.daily_token_baseline(daily, window_days=None, keys=V)
    values = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("mean_daily_tokens", "std_daily_tokens")]
    threshold = F.lit(stats.ANOMALY_ABS_Z).alias("anomaly_threshold_abs_z")
    return views.select("view_id").join(found, "view_id", "left").select("view_id", *values, threshold)


def view_practice_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per view and practice, correlations of request depth and cache use over the view's sessions."""
    sessions = usage_ops.session_totals(_tagged(spark, tables_dir)[0], keys=V)
    return stats.practice_correlations(sessions, keys=V).drop("pair_no")


def view_predictive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per view, history and forecast of the measure it charts, with the quality of the fit on every row.

    The chart settings name the measure (total tokens if unset; an unknown one
    gives no rows) and the days to forecast (7 if unset, within 1 to 90).
    """
    tagged, views = _tagged(spark, tables_dir)
    charts = sources.view_charts(spark, tables_dir)
    days = F.least(F.greatest(F.coalesce("forecast_days", F.lit(HORIZON)), F.lit(1)), F.lit(MOST_DAYS))
    settings = views.select("view_id").join(charts, "view_id", "left").select(
        "view_id", F.coalesce("forecast_target", F.lit("total_tokens")).alias("target_metric"), days.alias("days")
    )
    labels = F.create_map(*[F.lit(x) for pair in fc.TARGET_LABELS.items() for x in pair])
    settings = settings.withColumn("target_label", F.try_element_at(labels, F.col("target_metric"))).filter(F.col("target_label").isNotNull())
    measure = F.coalesce(*[F.when(F.col("target_metric") == t, F.coalesce(F.col(t), F.lit(0)).cast("double")) for t in fc.TARGET_LABELS])
    series = trend_rows(tagged, ["overall"]).join(settings, "view_id").select("view_id", "event_date", measure.alias("y"))
    history = checkpointed(fc.fit_history(series, "y", keys=V))
    summary = fc.fit_summary(history, keys=V)
    past = fc.trend_history(history, keys=V).withColumn("section", F.lit("history"))
    future = fc.forecast(summary, MOST_DAYS, keys=V).drop("n", "status").withColumn("section", F.lit("forecast"))
    fit = summary.join(settings, "view_id").select(
        "view_id",
        "target_metric",
        "target_label",
        F.col("n").cast("int").alias("training_points"),
        round_half_away("mae", 3).alias("mae"),
        round_half_away("rmse", 3).alias("rmse"),
        round_half_away(fc.r2_col(), 4).alias("r2"),
        fc.status_col().alias("status"),
        F.date_add("last_date", F.col("days")).alias("until"),
    )
    rows = past.unionByName(future, allowMissingColumns=True).join(fit, "view_id").filter(F.col("event_date") <= F.col("until"))
    return rows.select(
        "view_id", "event_date", "section", *fit.columns[1:-1], "actual_tokens", "fitted_tokens", "residual", "residual_zscore", "is_anomaly",
        "predicted_tokens", "lower_bound", "upper_bound",
    )


def view_advanced_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per view, the advanced statistics sections as nested arrays."""
    tagged, views = _tagged(spark, tables_dir)
    # Both aggregates feed several sections; checkpointing them (to the
    # shared checkpoint folder) computes each once and cuts the lineage.
    daily = checkpointed(daily_api_rows(tagged))
    sessions = checkpointed(usage_ops.session_totals(tagged, keys=V))

    def nest(df: DataFrame, name: str, order: list[Column | str]) -> DataFrame:
        keys = [(F.col(c) if isinstance(c, str) else c).alias(f"key{i}") for i, c in enumerate(order)]
        row = F.struct(*[c for c in df.columns if c != "view_id"]).alias("row")
        return df.groupBy("view_id").agg(F.array_sort(F.collect_list(F.struct(*keys, row)))["row"].alias(name))

    anomalies = stats.zscore_anomalies(daily, keys=V, carry=["api_requests", "sessions"])
    dist = stats.token_distribution(sessions, keys=V)
    pv = _practice_variability_by_view(sessions)
    high = stats.high_token_sessions(sessions, limit=10, keys=V)
    glob = stats.global_correlations(daily, sessions, keys=V)
    out = views.select("view_id", "view_name")
    strongest = -F.abs("pearson_r")
    for df, name, order in [
        (anomalies, "daily_token_anomalies", ["event_date"]),
        (pv, "practice_variability", ["practice"]),
        (high, "high_token_sessions", [-F.col("session_tokens"), "session_id"]),
        (glob, "correlations", [strongest, "metric_x", "metric_y"]),
        (stats.practice_correlations(sessions, keys=V), "practice_correlations", [strongest, "practice", "metric_x", "metric_y"]),
        (_baseline_by_view(daily, views), "daily_token_baseline", []),
    ]:
        out = out.join(nest(df, name, order), "view_id", "left")
    dist_s = dist.select("view_id", F.struct(*[c for c in dist.columns if c != "view_id"]).alias("session_token_distribution"))
    return out.join(dist_s, "view_id", "left")


def _practice_variability_by_view(sessions: DataFrame) -> DataFrame:
    v = F.col("session_tokens").cast("double")
    agg = sessions.groupBy("view_id", unknown_if_blank("practice").alias("practice")).agg(
        F.count(F.lit(1)).alias("session_count"), F.avg(v).alias("m"), F.coalesce(F.stddev_samp(v), F.lit(0.0)).alias("s")
    )
    s = F.when(F.col("session_count") >= 2, F.col("s")).otherwise(F.lit(0.0))
    return agg.select(
        "view_id",
        "practice",
        "session_count",
        round_half_away("m", 3).alias("mean_session_tokens"),
        round_half_away(s, 3).alias("std_session_tokens"),
        F.when(F.col("m") > 0, round_half_away(s / F.col("m"), 4)).otherwise(F.lit(0.0)).alias("coefficient_of_variation"),
    )
