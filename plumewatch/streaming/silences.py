"""Detect sensors that stop reporting, since they raise no alerts and stall watermarks.

The ``activity`` table has one row per interval of continuous reporting, along with the gap after
it. ``is_silence`` flags gaps that exceed the threshold, and ``resumed_us`` marks a gap's end. Rows
are partitioned by resume date, so a micro-batch rewrites only the open and recent partitions.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.times import HOUR_MS, period_index, utc_date
from plumewatch.operators.spans import Spans
from plumewatch.storage.output import Commit, OutputFolder, get_partition_names
from plumewatch.storage.scratch import materialize
from plumewatch.streaming.runner import start_commits

ACTIVITY = "activity"
NOT_RESUMED = date.max


def start(
    readings: DataFrame,
    out: str,
    silence_ms: int = 2 * HOUR_MS,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Record gaps longer than ``silence_ms``, using the latest ``received_at`` as the current time."""
    spans = Spans("sensor_id", "first_us", "last_us", silence_ms * 1000)
    heartbeats = readings.select(
        "sensor_id", unix_micros("received_at").alias("received_us")
    )
    return start_commits(
        heartbeats, out, partial(_update_activity, spans), poll_seconds
    )


def read_silences(output: OutputFolder) -> DataFrame:
    """Return all silences detected so far. ``resumed_at`` is null for ongoing ones."""
    return (
        output.read(ACTIVITY)
        .filter("is_silence")
        .select(
            "sensor_id",
            timestamp_micros("last_us").alias("silent_from"),
            timestamp_micros("resumed_us").alias("resumed_at"),
        )
    )


def _micros_to_date(micros_column: str) -> Column:
    return utc_date(period_index(col(micros_column), 1000))


def _update_activity(spans: Spans, signs: DataFrame, commit: Commit) -> None:
    batch_intervals = materialize(spans.pieces(signs, col("received_us")))
    batch_dates = get_partition_names(
        batch_intervals.withColumn("day", _micros_to_date("first_us")), "day"
    )
    # Gaps that ended before the batch's earliest date can no longer change.
    min_date = min(batch_dates, default=str(NOT_RESUMED))
    recent_dates = {
        day for day in commit.before.partitions(ACTIVITY) if day >= min_date
    }
    recent_activity = commit.before.read_or_empty(
        ACTIVITY, batch_intervals.schema, recent_dates
    )
    intervals = batch_intervals.unionByName(
        recent_activity.select(*batch_intervals.columns)
    )

    now_us = intervals.agg(F.max("last_us")).scalar()
    resumed_us = lead("first_us").over(
        Window.partitionBy("sensor_id").orderBy("first_us")
    )
    activity = (
        spans.merge(intervals)
        .withColumn("resumed_us", resumed_us)
        .withColumns(
            {
                "is_silence": coalesce("resumed_us", now_us) - col("last_us")
                > spans.gap,
                "resumed_on": coalesce(_micros_to_date("resumed_us"), lit(NOT_RESUMED)),
            }
        )
    )
    affected_dates = batch_dates | recent_dates | {str(NOT_RESUMED)}
    commit.replace_partitions(ACTIVITY, activity, "resumed_on", affected_dates)
