"""Event time, watermarks and lateness, derived from the arrival order of readings.

These rules depend only on ``reading_id``, not on timers or batch boundaries, so a batch run and
any streaming replay of the same table produce the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    ifnull,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    timestamp_millis,
    when,
)

from plumewatch.errors import logger
from plumewatch.functions.times import is_valid_event_time
from plumewatch.operators.series import Series, agg_preceding, agg_cumulative
from plumewatch.sizing import repartition_for_window
from plumewatch.storage.output import OutputFolder

FEED_KEYS = ["station", "sensor_id"]
UNTIMED = "untimed_readings"


def with_event_time(readings: DataFrame) -> DataFrame:
    """Filter to readings with a valid timestamp and add it as ``event_time``."""
    valid_df = readings.filter(is_valid_event_time(col("ts_ms")))
    return valid_df.withColumn("event_time", timestamp_millis("ts_ms"))


def report_untimed(readings: DataFrame, out: str) -> OutputFolder:
    """Write the readings that :func:`with_event_time` filters out, and log their count."""
    reason = when(isnull("ts_ms"), "no_time").otherwise("time_out_of_range")
    invalid_df = readings.filter(isnull("ts_ms") | ~is_valid_event_time(col("ts_ms")))
    output = OutputFolder(readings.sparkSession, out)
    with output.commit() as commit:
        commit.replace(UNTIMED, invalid_df.withColumn("reason", reason))
    if count := output.read(UNTIMED).count():
        logger.warning(
            "%d readings have no believable time; see '%s' in %s", count, UNTIMED, out
        )
    return output


def _mark_late(df: DataFrame, progress: Column) -> DataFrame:
    """Flag late rows. The watermark is ``progress`` minus 1 ms, so a row at ``progress`` is on time."""
    is_late = (col("ts_ms") < progress).eqNullSafe(True)
    return df.withColumns({"watermark_ms": progress - 1, "is_late": is_late})


def with_sensor_watermark(readings: DataFrame) -> DataFrame:
    """Add ``event_time``, the per-sensor ``watermark_ms`` and ``is_late``."""
    series = Series(readings, ["sensor_id"], ["reading_id"])
    progress_df = series.running(
        with_event_time(readings), newest_ms=agg_preceding(F.max, col("ts_ms"))
    )
    return _mark_late(progress_df, col("newest_ms")).drop("newest_ms")


def compute_feed_progress(
    readings: DataFrame, start: DataFrame | None = None, **totals: Column
) -> DataFrame:
    """Return the maximum ``ts_ms`` per feed, resuming from the previous result ``start`` if given.

    ``totals`` are additional aggregates to compute in the same pass.
    """
    df = (
        readings
        if start is None
        else readings.unionByName(start, allowMissingColumns=True)
    )
    extra_aggs = (agg.alias(name) for name, agg in totals.items())
    return df.groupBy(*FEED_KEYS).agg(F.max("ts_ms").alias("ts_ms"), *extra_aggs)


def with_feed_progress(
    readings: DataFrame, start: DataFrame | None = None, sizes: DataFrame | None = None
) -> DataFrame:
    """Add ``progress_ms``, the maximum event time of the feed's preceding readings."""
    series = Series(readings, FEED_KEYS, ["reading_id"], sizes=sizes)
    df = (
        readings
        if start is None
        else readings.unionByName(start, allowMissingColumns=True)
    )
    progress_df = series.running(df, progress_ms=agg_preceding(F.max, col("ts_ms")))
    return series.stored(progress_df.filter(isnotnull("reading_id")))


def with_station_watermark(
    readings: DataFrame,
    start: DataFrame | None = None,
    end: DataFrame | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add the ``watermark_ms`` and sensor ID of the station's slowest feed, and ``is_late``.

    ``readings`` must be usable. ``start`` is the :func:`compute_feed_progress` result before them,
    with a null timestamp for an expected feed that has not reported. If already computed, pass the
    progress after them as ``end`` and their ``row_count`` per feed as ``sizes``.

    This avoids joining each reading to its station's feeds. A feed's progress at any point equals
    its next reading's ``progress_ms``, or its final progress if none follows, and never decreases.
    The slowest feed is therefore a running minimum of those values from the current reading onwards.
    """

    def with_reverse_sort_key(df: DataFrame) -> DataFrame:
        return df.withColumn("countdown", bitwise_not("reading_id"))

    series = Series(
        with_reverse_sort_key(readings), ["station"], ["countdown"], sizes=sizes
    )
    end = series.stored(compute_feed_progress(readings, start)) if end is None else end
    start = end.limit(0) if start is None else start
    final_progress = end.withColumnRenamed("ts_ms", "progress_ms")
    # Aggregate the timestamp separately, so only callers that select the sensor pay for the struct.
    aggregates = {
        "slowest_ms": agg_cumulative(F.min, ifnull("progress_ms", lit(-1))),
        "slowest": agg_cumulative(F.min, struct("progress_ms", "sensor_id")),
    }
    is_skewed = series.may_be_cut()
    regular_df = _progress_by_station(
        readings, start, final_progress, ~is_skewed, series.row_count
    )
    progress_df = with_reverse_sort_key(regular_df).withColumns(
        {name: agg.over(series.keys, series.order) for name, agg in aggregates.items()}
    )
    if series.has_cuts:
        skewed_sizes = None if sizes is None else sizes.filter(is_skewed)
        skewed_df = with_feed_progress(
            readings.filter(is_skewed), start.filter(is_skewed), skewed_sizes
        )
        skewed_df = skewed_df.unionByName(
            final_progress.filter(is_skewed), allowMissingColumns=True
        )
        progress_df = progress_df.unionByName(
            series.running(with_reverse_sort_key(skewed_df), **aggregates)
        )
    progress_df = progress_df.filter(isnotnull("reading_id"))
    return _mark_late(progress_df, nullif("slowest_ms", lit(-1))).select(
        *readings.columns,
        "watermark_ms",
        when(isnotnull("watermark_ms"), col("slowest.sensor_id")).alias(
            "slowest_sensor_id"
        ),
        "is_late",
    )


def _progress_by_station(
    readings: DataFrame,
    start: DataFrame,
    final_progress: DataFrame,
    station_filter: Column,
    row_count: int,
) -> DataFrame:
    """Return the readings with ``progress_ms``, unioned with ``final_progress``.

    ``station_filter`` selects stations that fit in one task. Rows are partitioned by station, so a
    subsequent per-station window needs no second shuffle.
    """
    df = (
        readings.unionByName(
            start.withColumn("is_start", lit(True)), allowMissingColumns=True
        )
        .unionByName(final_progress, allowMissingColumns=True)
        .filter(station_filter)
        .repartition("station")
    )
    previous_max_ts = agg_preceding(F.max, col("ts_ms")).over(FEED_KEYS, ["reading_id"])
    progress = when(isnull("reading_id"), col("progress_ms")).otherwise(previous_max_ts)
    progress_df = repartition_for_window(df, ["station"], row_count).withColumn(
        "progress_ms", progress
    )
    return progress_df.filter(isnull("is_start")).drop("is_start")
