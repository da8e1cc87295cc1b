"""Detect sensor clock faults and measure the late data they cause under a watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_millis, when, zeroifnull

from plumewatch.functions.times import DAY_MS, MINUTE_MS, is_valid_event_time
from plumewatch.operators.series import Series, agg_preceding

# A timestamp is assumed to use another unit if converting it puts it this close to arrival time.
UNIT_TOLERANCE_MS = 30 * DAY_MS


def find_clock_faults(
    readings: DataFrame, max_lead_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Count readings per sensor whose timestamp is missing, in the wrong unit, or future-dated.

    One reading dated far past its arrival advances the sensor's watermark beyond later valid ones.
    ``late_count`` counts late readings that are not future-dated, and ``overtaken_count`` counts
    the subset that would have been on time without the future-dated readings.
    """
    event_time = col("ts_ms")
    arrival_time = unix_millis("received_at")
    has_valid_time = is_valid_event_time(event_time)
    is_future_dated = has_valid_time & (event_time > arrival_time + max_lead_ms)
    is_plausible = has_valid_time & ~is_future_dated

    def matches_time_unit(unit_ms: float) -> Column:
        return F.abs(event_time * unit_ms - arrival_time) <= UNIT_TOLERANCE_MS

    with_watermarks = Series(readings, ["sensor_id"], ["reading_id"]).running(
        readings,
        newest_ms=agg_preceding(F.max, when(has_valid_time, event_time)),
        newest_sound_ms=agg_preceding(F.max, when(is_plausible, event_time)),
    )
    is_late = is_plausible & (event_time < col("newest_ms"))
    return with_watermarks.groupBy("sensor_id").agg(
        count("*").alias("reading_count"),
        count_if(event_time.isNull() | (event_time <= 0)).alias("no_time_count"),
        count_if(matches_time_unit(1000.0) | matches_time_unit(0.001)).alias(
            "wrong_unit_count"
        ),
        count_if(is_future_dated).alias("ahead_count"),
        count_if(is_late).alias("late_count"),
        count_if(is_late & (event_time >= zeroifnull("newest_sound_ms"))).alias(
            "overtaken_count"
        ),
    )
