"""Runs of consecutive readings: episodes of high CO, and sensors stuck on one value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, min_by, struct, when

from plumewatch.functions.conditions import co_above, is_measurement, is_usable
from plumewatch.operators.series import (
    Series,
    agg_preceding,
    agg_following,
    agg_cumulative,
)
from plumewatch.thresholds import HIGH_CO


def find_high_co_episodes(readings: DataFrame, threshold: float = HIGH_CO) -> DataFrame:
    """Group each station's consecutive high-CO readings into episodes, ignoring time gaps.

    The grouping key is the next reading at or below the threshold, which clears the episode.
    """
    sort_key = struct("ts_ms", "reading_id")
    is_high = co_above(threshold)
    return (
        Series(readings, ["station"], ["ts_ms", "reading_id"])
        .running(
            readings.filter(is_usable()),
            cleared_by=agg_following(F.min, when(~is_high, sort_key)),
        )
        .filter(is_high)
        .groupBy("station", "cleared_by")
        .agg(
            F.min(sort_key)["reading_id"].alias("first_reading_id"),
            F.min("ts_ms").alias("start_ms"),
            F.max("ts_ms").alias("end_ms"),
            count("*").alias("alert_count"),
            F.max("co").alias("peak_co"),
        )
        .select(
            "first_reading_id",
            "station",
            "start_ms",
            "end_ms",
            "alert_count",
            "peak_co",
            col("cleared_by.ts_ms").alias("cleared_ms"),
        )
    )


def find_stuck_runs(readings: DataFrame, min_length: int = 6) -> DataFrame:
    """Find runs where a sensor repeats one value, using only the latest arrival per timestamp."""
    with_sort_key = readings.withColumn("countdown", bitwise_not("reading_id"))
    series = Series(with_sort_key, ["sensor_id"], ["ts_ms", "countdown"])
    deduplicated = series.running(
        series.sliced(with_sort_key.filter(is_measurement())),
        previous=agg_preceding(F.max, struct("ts_ms", "reading_id", "co")),
    ).filter(~col("ts_ms").eqNullSafe(col("previous.ts_ms")))
    is_repeat = col("co").eqNullSafe(col("previous.co"))
    return (
        series.running(
            deduplicated, start_ms=agg_cumulative(F.max, when(~is_repeat, col("ts_ms")))
        )
        .filter(is_repeat)
        .groupBy("sensor_id", "start_ms")
        .agg(
            F.max("ts_ms").alias("end_ms"),
            min_by("previous.co", "ts_ms").alias("co"),
            (count("*") + 1).alias("reading_count"),
        )
        .filter(col("reading_count") >= min_length)
    )
