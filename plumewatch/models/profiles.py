"""Cluster stations by their daily CO profile, so that similar sites can share rules."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from plumewatch.functions.conditions import is_on_scale
from plumewatch.functions.times import utc_hour_of_day
from plumewatch.storage.scratch import materialize

HOURS_PER_DAY = 24


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return mean CO by UTC hour, normalized to a mean of 1, for stations covering all 24 hours."""
    return (
        readings.filter(is_on_scale())
        .groupBy("station", utc_hour_of_day(col("ts_ms")).alias("hour"))
        .agg(avg("co").alias("co"), count("*").alias("readings"))
        .groupBy("station")
        .agg(
            F.sum("readings").alias("reading_count"),
            avg("co").alias("level"),
            sort_array(collect_list(struct("hour", "co"))).alias("hours"),
        )
        .filter((array_size("hours") == HOURS_PER_DAY) & (col("level") > 0))
        .select(
            "station",
            "reading_count",
            transform("hours.co", lambda co: co / col("level")).alias("profile"),
        )
    )


def cluster_stations(
    readings: DataFrame, num_clusters: int = 4, num_runs: int = 8
) -> DataFrame:
    """Return each station's ``cluster_no`` and its squared distance from the cluster centroid.

    K-means can converge to a poor local optimum, so the best of several seeded runs is used.
    """
    profiles = materialize(build_daily_profiles(readings))
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    if profiles.isEmpty():
        clustered_df = profiles.withColumn("cluster_no", lit(0))
    else:
        clustered_df = _fit_best_model(profiles, num_clusters, num_runs).transform(
            profiles
        )
    hourly_means = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    centroids = clustered_df.groupBy("cluster_no").agg(hourly_means.alias("centre"))
    squared_diffs = zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: there is only one centroid per cluster.
    return clustered_df.join(broadcast(centroids), "cluster_no").select(
        "station", "reading_count", "cluster_no", squared_distance.alias("sq_distance")
    )


def _fit_best_model(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    @inheritable_thread_target(profiles.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, predictionCol="cluster_no").fit(
            profiles
        )

    with ThreadPoolExecutor(num_runs) as pool:
        return min(
            pool.map(fit, range(num_runs)), key=lambda model: model.summary.trainingCost
        )
