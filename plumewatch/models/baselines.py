"""Per-station CO baselines and anomaly detection."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    isnan,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from plumewatch.functions.conditions import is_usable
from plumewatch.functions.times import midnight_ms, utc_hour_of_day
from plumewatch.operators.feeds import union_all
from plumewatch.operators.medians import compute_median_and_mad
from plumewatch.sizing import min_slice_rows
from plumewatch.storage.scratch import materialize

# Tolerance that prevents rounding error from clipping a value exactly on the boundary.
CLIP_MARGIN = 1e-9
BASELINE_TYPES = {
    "station": "string",
    "kept_count": "bigint",
    "removed_count": "bigint",
    "round_count": "int",
    "mean_co": "double",
    "sd_co": "double",
}


def compute_sigma_clipped_baseline(readings: DataFrame, sigmas: float = 3) -> DataFrame:
    """Compute each station's mean and standard deviation after sigma clipping to convergence.

    Readings are pre-aggregated to counts per value. Low-cardinality stations are then clipped
    within a single task, and high-cardinality stations by iterative distributed aggregation.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at under one standard deviation could remove every value"
        )
    counts = materialize(readings.where(is_usable()).groupBy("station", "co").count())
    cardinalities = counts.groupBy("station").count()
    large_stations = materialize(
        cardinalities.where(col("count") > min_slice_rows(readings.sparkSession))
    )
    if large_stations.isEmpty():
        baselines = _clip_in_tasks(counts, sigmas)
    else:
        baselines = _clip_in_tasks(
            counts.join(large_stations, "station", "left_anti"), sigmas
        ).unionByName(
            _clip_by_aggregation(
                materialize(counts.join(large_stations, "station", "left_semi")), sigmas
            )
        )
    return baselines.withColumn(
        "suggested_limit", col("mean_co") + sigmas * col("sd_co")
    )


def _clip_in_tasks(counts: DataFrame, sigmas: float) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need to import this package.
    def sigma_clip(
        values: np.ndarray, weights: np.ndarray
    ) -> tuple[int, int, int, float, float]:
        total, iterations = weights.sum(), 0
        while True:
            mean = np.average(values, weights=weights) if len(values) > 1 else values[0]
            stddev = np.sqrt(np.average((values - mean) ** 2, weights=weights))
            is_outlier = np.abs(values - mean) > sigmas * stddev + CLIP_MARGIN
            if not is_outlier.any():
                return weights.sum(), total - weights.sum(), iterations, mean, stddev
            values = values[~is_outlier]
            weights = weights[~is_outlier]
            iterations = iterations + 1

    def clip_stations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (station, *sigma_clip(*arrays))
                for station, *arrays in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(rows, columns=list(BASELINE_TYPES))

    return (
        counts.groupBy("station")
        .agg(sort_array(collect_list(struct("co", "count"))).alias("histogram"))
        .select("station", "histogram.co", "histogram.count")
        .mapInPandas(clip_stations, ", ".join(map(" ".join, BASELINE_TYPES.items())))
    )


def _clip_by_aggregation(counts: DataFrame, sigmas: float) -> DataFrame:
    """Apply sigma clipping by iterative distributed aggregation.

    The inliers always form an interval, so only its bounds are carried between iterations.
    """
    active_bounds = counts.groupBy("station").agg(
        F.sum("count").alias("total"),
        F.min("co").alias("low"),
        F.max("co").alias("high"),
    )
    max_deviation = sigmas * col("sd_co") + CLIP_MARGIN
    lower_bound = col("mean_co") - max_deviation
    upper_bound = col("mean_co") + max_deviation
    has_outliers = ~isnan(lower_bound) & (
        (col("low") < lower_bound) | (col("high") > upper_bound)
    )
    converged: list[DataFrame] = []
    while not active_bounds.isEmpty():
        inliers = counts.join(active_bounds, "station").where("co BETWEEN low AND high")
        means = inliers.groupBy("station").agg(
            _weighted_mean(col("co")).alias("mean_co")
        )
        stats = materialize(
            inliers.join(means, "station")
            .groupBy("station", "total", "mean_co")
            .agg(
                F.sum("count").alias("kept_count"),
                sqrt(_weighted_mean((col("co") - col("mean_co")) ** 2)).alias("sd_co"),
                F.min("co").alias("low"),
                F.max("co").alias("high"),
            )
            .withColumns(
                {
                    "removed_count": col("total") - col("kept_count"),
                    "round_count": lit(len(converged)),
                    "is_settled": ~has_outliers | (col("low") == col("high")),
                }
            )
        )
        converged.append(stats.where("is_settled").select(*BASELINE_TYPES))
        active_bounds = stats.where(~col("is_settled")).select(
            "station",
            "total",
            greatest("low", lower_bound).alias("low"),
            least("high", upper_bound).alias("high"),
        )
    return union_all(*converged)


def _weighted_mean(value: Column) -> Column:
    """Return the mean weighted by ``count``. A single value is returned as is to avoid rounding."""
    mean = F.sum(value * col("count")) / F.sum("count")
    return when(count("*") == 1, F.min(value)).otherwise(mean)


def compute_hourly_baseline(
    readings: DataFrame, before: date, min_readings: int = 5
) -> DataFrame:
    """Compute the median CO and median absolute deviation (MAD) per station and UTC hour.

    The MAD is clamped to a minimum of 1.
    """
    group_cols = ["station", "hour_of_day"]
    history = readings.where(
        is_usable() & (col("ts_ms") < midnight_ms(before))
    ).withColumn("hour_of_day", utc_hour_of_day(col("ts_ms")))
    return (
        compute_median_and_mad(history, group_cols, "co")
        .where(col("size") >= min_readings)
        .select(*group_cols, col("median").alias("usual_co"), "spread")
        .withColumn("spread", greatest("spread", lit(1.0)))
    )


def detect_anomalous_readings(
    readings: DataFrame, since: date, mad_threshold: float = 5
) -> DataFrame:
    """Return readings more than ``mad_threshold`` MADs from their hourly baseline.

    Readings on or after ``since`` are checked against a baseline computed from earlier readings.
    """
    deviation = col("co") - col("usual_co")
    return (
        readings.where(is_usable() & (col("ts_ms") >= midnight_ms(since)))
        .withColumn("hour_of_day", utc_hour_of_day(col("ts_ms")))
        .join(
            compute_hourly_baseline(readings, before=since), ["station", "hour_of_day"]
        )
        .where(F.abs(deviation) > mad_threshold * col("spread"))
        .withColumn("direction", when(deviation > 0, "high").otherwise("low"))
        .select(
            "reading_id", "station", "ts_ms", "co", "usual_co", "spread", "direction"
        )
    )
