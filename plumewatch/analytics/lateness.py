"""Measure the cost of event-time ordering: dropped late readings and alert latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_millis,
    when,
)

from plumewatch.functions.conditions import co_below, is_usable
from plumewatch.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from plumewatch.operators.feeds import union_all
from plumewatch.operators.series import Series, agg_preceding, agg_cumulative
from plumewatch.operators.watermarks import compute_feed_progress, with_feed_progress
from plumewatch.thresholds import LOW_CO

DELAYS_MS = (0, MINUTE_MS, 10 * MINUTE_MS, HOUR_MS, 6 * HOUR_MS, DAY_MS)
SCOPE_KEYS = {"sensor": ["sensor_id"], "station": ["station"], "network": []}


def sweep_watermark_delays(
    readings: DataFrame, delays_ms: Sequence[int] = DELAYS_MS, threshold: float = LOW_CO
) -> DataFrame:
    """Count the readings and alerts that would be dropped for each watermark delay and scope.

    Readings timestamped after their arrival are ignored, as clock skew would dominate the result.
    """
    valid_readings = readings.filter(
        is_usable() & (col("ts_ms") <= unix_millis("received_at"))
    )
    delay_metrics = []
    for delay_ms in delays_ms:
        is_late = col("ts_ms") < col("progress_ms") - delay_ms
        delay_metrics.append(
            struct(
                lit(delay_ms).cast("bigint").alias("delay_ms"),
                count_if(is_late).alias("late_count"),
                count_if(is_late & co_below(threshold)).alias("lost_alerts"),
            )
        )
    return union_all(
        *(
            Series(readings, keys, ["reading_id"])
            .running(valid_readings, progress_ms=agg_preceding(F.max, col("ts_ms")))
            .agg(array(*delay_metrics).alias("outcomes"))
            .select(lit(scope).alias("progress_scope"), inline("outcomes"))
            for scope, keys in SCOPE_KEYS.items()
        )
    )


def compute_release_delays(readings: DataFrame, threshold: float = LOW_CO) -> DataFrame:
    """For each on-time low-CO alert, return the reading that releases it and the wait time.

    A feed's watermark passes a timestamp with the last reading that arrives while the watermark
    is still at or below it. Each advance is therefore placed on the timeline at the previous
    watermark, and an alert is released by the latest arrival among the advances up to its event
    time. A feed's final watermark is treated as an advance that never arrives.
    """
    usable_readings = readings.filter(is_usable()).withColumn(
        "received_ms", unix_millis("received_at")
    )
    watermark_advances = (
        with_feed_progress(usable_readings)
        .filter(isnull("progress_ms") | (col("ts_ms") > col("progress_ms")))
        .select(
            "station",
            col("progress_ms").alias("ts_ms"),
            "sensor_id",
            struct("reading_id", "received_ms").alias("arrival"),
        )
    )
    final_watermarks = compute_feed_progress(usable_readings).withColumn(
        "is_end", lit(True)
    )
    alerts = usable_readings.filter(co_below(threshold)).select(
        "station", "ts_ms", "reading_id", "received_ms"
    )
    watermark_events = watermark_advances.unionByName(
        final_watermarks, allowMissingColumns=True
    )
    timeline = alerts.unionByName(watermark_events, allowMissingColumns=True)

    series = Series(readings, ["station"], ["ts_ms", "reading_id", "sensor_id"])
    releasing_reading = when(isnull("is_stuck"), col("last_arrival"))
    return (
        series.running(
            timeline,
            last_arrival=agg_cumulative(F.max, col("arrival")),
            is_stuck=agg_cumulative(F.max, col("is_end")),
        )
        .filter(isnotnull("reading_id"))
        .select(
            "reading_id",
            "station",
            releasing_reading["reading_id"].alias("released_by"),
            (releasing_reading["received_ms"] - col("received_ms")).alias("wait_ms"),
        )
        .filter(isnull("released_by") | (col("released_by") > col("reading_id")))
    )
