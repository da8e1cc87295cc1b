"""Per-station CO time series analysis: trailing windows, exposure durations and resampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from plumewatch.functions.conditions import co_above, co_below, is_usable
from plumewatch.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    period_start,
    utc_date,
)
from plumewatch.operators.series import Series, agg_following
from plumewatch.operators.trailing import with_trailing_totals
from plumewatch.thresholds import HIGH_CO, LOW_CO


def _select_co_series(readings: DataFrame) -> DataFrame:
    return readings.filter(is_usable()).select("reading_id", "station", "ts_ms", "co")


def compute_rolling_mean(
    readings: DataFrame, window_ms: int = 8 * HOUR_MS, threshold: float = HIGH_CO
) -> DataFrame:
    """For each reading, compute its station's trailing-window count, high-CO count and mean CO."""
    windowed = with_trailing_totals(
        _select_co_series(readings),
        window_ms,
        closed="end",
        window_count=(F.sum, lit(1)),
        high_count=(F.sum, co_above(threshold).cast("int")),
        co_sum=(F.sum, col("co")),
    )
    return windowed.withColumn("mean_co", col("co_sum") / col("window_count")).drop(
        "co", "co_sum"
    )


def find_rapid_rises(
    readings: DataFrame, rise_threshold: float = 50, window_ms: int = HOUR_MS
) -> DataFrame:
    """Return readings more than ``rise_threshold`` above their station's trailing minimum."""
    lowest_then_latest = struct("co", (-col("ts_ms")).alias("age"))
    windowed = with_trailing_totals(
        _select_co_series(readings),
        window_ms,
        closed="start",
        low=(F.min, lowest_then_latest),
    )
    return (
        windowed.withColumns({"low_co": col("low.co"), "low_ts_ms": -col("low.age")})
        .filter(col("co") - col("low_co") > rise_threshold)
        .drop("low")
    )


def _steps(readings: DataFrame) -> DataFrame:
    """Keep the latest arrival per station and timestamp, and add ``next_ms`` and ``next_co``."""
    sort_key = struct("ts_ms", bitwise_not("reading_id").alias("countdown"), "co")
    return (
        Series(readings, ["station"], ["ts_ms", "reading_id"])
        .running(_select_co_series(readings), following=agg_following(F.min, sort_key))
        .withColumns(
            {"next_ms": col("following.ts_ms"), "next_co": col("following.co")}
        )
        .filter(~col("next_ms").eqNullSafe(col("ts_ms")))
    )


def compute_time_in_bands(
    readings: DataFrame,
    low_threshold: float = LOW_CO,
    high_threshold: float = HIGH_CO,
    max_hold_ms: int = HOUR_MS,
) -> DataFrame:
    """Compute the covered, high-CO and low-CO durations per station and UTC day.

    Each reading is carried forward until the next one, for at most ``max_hold_ms``.
    """
    start = col("ts_ms")
    end = col("end_ms")
    day_start = col("midnight_ms")
    day_starts = sequence(period_start(start, DAY_MS), end - 1, lit(DAY_MS))
    duration_ms = least(end, day_start + DAY_MS) - greatest(start, day_start)

    def sum_duration_if(condition: Column) -> Column:
        return F.sum(when(condition, duration_ms).otherwise(0))

    return (
        _steps(readings)
        .withColumn("end_ms", least("next_ms", start + max_hold_ms))
        .withColumn("midnight_ms", explode(day_starts))
        .groupBy("station", utc_date(day_start).alias("event_date"))
        .agg(
            F.sum(duration_ms).alias("covered_ms"),
            sum_duration_if(co_above(high_threshold)).alias("high_ms"),
            sum_duration_if(co_below(low_threshold)).alias("low_ms"),
        )
    )


def resample(
    readings: DataFrame, step_ms: int = 30 * MINUTE_MS, max_gap_ms: int = 2 * HOUR_MS
) -> DataFrame:
    """Resample station CO at multiples of ``step_ms``, interpolating gaps up to ``max_gap_ms``."""
    start, grid_ms = col("ts_ms"), col("grid_ms")
    gap_ms = col("next_ms") - start
    grid_start = period_start(start + (step_ms - 1), step_ms)
    grid_end = when(gap_ms <= max_gap_ms, col("next_ms") - 1).otherwise(start)
    interpolated_co = (
        col("co") + (col("next_co") - col("co")) * (grid_ms - start) / gap_ms
    )
    return (
        _steps(readings)
        .filter(grid_start <= grid_end)
        .withColumn("grid_ms", explode(sequence(grid_start, grid_end, lit(step_ms))))
        .select(
            "station",
            "grid_ms",
            when(grid_ms > start, interpolated_co).otherwise(col("co")).alias("co"),
            (grid_ms > start).alias("interpolated"),
        )
    )
