"""Groups of users who work with the assistant in a similar way."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.operators.kinds import API_REQUEST, TOOL_RESULT, USER_PROMPT, is_name, tokens
from devpulse.session import stored

#: Random starts of the clustering, of which the one with the smallest error counts.
STARTS = 10


def user_profiles(events: DataFrame) -> DataFrame:
    """Per user, the active days and what happens on each of them on average."""
    api = is_name(API_REQUEST)
    # A row for each user and day first, so a user with very many events meets in no single task.
    days = events.groupBy("user_email", "event_date").agg(
        F.count_if(api).alias("daily_requests"),
        F.count_if(is_name(TOOL_RESULT)).alias("daily_tool_runs"),
        F.count_if(is_name(USER_PROMPT)).alias("daily_prompts"),
        F.sum(F.when(api, tokens()).otherwise(0)).alias("daily_tokens"),
    )
    means = [F.avg(c).alias(c) for c in days.columns if c.startswith("daily_")]
    return days.groupBy("user_email").agg(F.count("*").alias("active_days"), *means)


def user_segments(events: DataFrame, segments: int) -> DataFrame:
    """Each user's profile with a ``segment``, numbered from 1 by rising mean daily tokens.

    Values are compared by their logarithm, each scaled to mean 0 and deviation
    1 over all users. Fewer distinct profiles than ``segments`` have one each.
    """
    users = stored(user_profiles(events), "user-profiles")
    values = {c: F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")) for c in users.columns if c != "user_email"}
    scale = users.agg(*(F.struct(F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd")).alias(c) for c, v in values.items())).first()
    scaled = [(v - scale[c]["mean"]) / scale[c]["sd"] if scale[c]["sd"] else F.lit(0.0) for c, v in values.items()]
    points = stored(users.select("*", F.array(*scaled).alias("profile")), "scaled-profiles")
    k = points.select("profile").distinct().limit(segments).count()
    if k < 2:
        return users.select("user_email", F.lit(1).alias("segment"), *users.columns[1:])
    rows = points.withColumn("features", array_to_vector("profile"))
    fits = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, predictionCol="cluster").fit(rows) for seed in range(STARTS)]
    found = min(fits, key=lambda fit: fit.summary.trainingCost).transform(rows)
    order = [r["cluster"] for r in found.groupBy("cluster").agg(F.avg("daily_tokens").alias("mean")).orderBy("mean", "cluster").collect()]
    return found.select("user_email", F.array_position(F.lit(order), F.col("cluster")).cast("int").alias("segment"), *users.columns[1:])
