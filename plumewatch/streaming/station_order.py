"""Order each station's readings by event time, buffering them until its slowest feed passes them.

Spark's watermark is global to the query and advances only between micro-batches. Here each station
has its own watermark, updated with every reading, so an idle station does not block the others and
results are independent of batch boundaries.

State tables: ``feeds`` stores each feed's progress; ``counts`` stores released and late reading
counts per station; the tables of :mod:`plumewatch.streaming.backlog` store the buffered readings.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, ifnull, lit, nullif
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.conditions import is_usable
from plumewatch.operators.watermarks import (
    FEED_KEYS,
    compute_feed_progress,
    with_station_watermark,
)
from plumewatch.storage.output import Commit, OutputFolder
from plumewatch.storage.scratch import materialize, materialize_by
from plumewatch.streaming import backlog
from plumewatch.streaming.runner import (
    Step,
    finalize_stream,
    filter_in_order,
    start_commits,
)

FEEDS = "feeds"
COUNTS = "counts"
COUNTS_SCHEMA = "station string, released_count bigint, late_count bigint"
EVENT_SCHEMA = "reading_id bigint, station string, ts_ms bigint, co double"
EVENT = ["reading_id", "station", "ts_ms", "co"]


def get_expected_feeds(readings: DataFrame) -> DataFrame:
    """Return the distinct (station, sensor) pairs among the usable readings."""
    return readings.filter(is_usable()).select(*FEED_KEYS).distinct()


def start(
    readings: DataFrame,
    feeds: DataFrame,
    out: str,
    wanted: Column,
    handle: Step,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Send on-time readings matching ``wanted`` to ``handle`` once the station watermark passes them.

    ``feeds`` lists the expected (station, sensor) pairs and is read only on the first start. An
    unlisted feed is tracked only from the batch in which it appears, so its first readings may be
    older than ones already released.
    """
    output = OutputFolder(readings.sparkSession, out)
    if not output.has_table(FEEDS):
        with output.commit() as commit:
            commit.replace(
                FEEDS, feeds.select(*FEED_KEYS, lit(None).cast("bigint").alias("ts_ms"))
            )
    usable_readings = readings.filter(is_usable()).select("sensor_id", *EVENT)
    step = partial(_process_batch, wanted, handle)
    return start_commits(usable_readings, out, step, poll_seconds)


def finish(spark: SparkSession, out: str, handle: Step) -> OutputFolder:
    """Mark the end of input and flush all buffered readings. Call after the query has stopped."""

    def flush_remaining(commit: Commit) -> None:
        released = backlog.flush_buffer(commit, EVENT_SCHEMA)
        _count(released, released.limit(0), commit)
        handle(released, commit)

    return finalize_stream(spark, out, flush_remaining)


def get_released_row_counts(commit: Commit) -> DataFrame:
    """Return rows whose ``row_count`` sums, per ``station``, to the handler's input row count."""
    previous_counts = commit.before.read_or_empty(COUNTS, COUNTS_SCHEMA)
    current_counts = commit.written(COUNTS).select(
        "station", col("released_count").alias("row_count")
    )
    return current_counts.union(
        previous_counts.select("station", -col("released_count"))
    )


def _watermarks(progress: DataFrame) -> DataFrame:
    return progress.groupBy("station").agg(
        F.min(ifnull("ts_ms", lit(-1))).alias("passed_ms")
    )


def _compute_feed_progress(batch: DataFrame, progress: DataFrame) -> DataFrame:
    """Compute each feed's updated progress, along with its row count and ID range in the batch."""
    reading_id = col("reading_id")
    aggregates = {
        "row_count": count(reading_id),
        "first_id": F.min(reading_id),
        "last_id": F.max(reading_id),
    }
    return materialize(compute_feed_progress(batch, progress, **aggregates))


def _process_batch(
    wanted: Column, handle: Step, delivered: DataFrame, commit: Commit
) -> None:
    progress = commit.before.read(FEEDS)
    feed_stats = _compute_feed_progress(delivered, progress)
    bounds = feed_stats.agg(F.min("first_id"), F.max("last_id")).first()
    batch = filter_in_order(delivered, "reading_id", commit, bounds)
    if batch is not delivered:
        # Rejected out-of-order readings must not advance feed progress.
        feed_stats = _compute_feed_progress(batch, progress)
    new_progress = feed_stats.select(*FEED_KEYS, "ts_ms")
    row_counts = feed_stats.select(*FEED_KEYS, "row_count")

    # An unexpected feed starts at or above its station's watermark, which must never decrease.
    feeds_with_watermark = new_progress.join(_watermarks(progress), "station", "left")
    lower_bound = nullif("passed_ms", lit(-1))
    commit.replace(
        FEEDS,
        feeds_with_watermark.select(
            *FEED_KEYS, greatest("ts_ms", lower_bound).alias("ts_ms")
        ),
    )

    flagged = with_station_watermark(batch, progress, new_progress, row_counts)
    flagged = flagged.filter(col("is_late") | wanted)
    watermarks = _watermarks(commit.written(FEEDS))
    incoming = backlog.flag_passed_watermark(
        flagged.select(*EVENT, "is_late").join(watermarks, "station")
    )
    # Each step below reads only one subset: the late, buffered or released readings.
    incoming = materialize_by(incoming, "is_late", backlog.IS_PASSED)
    on_time = incoming.filter(~col("is_late")).drop("is_late")
    released = backlog.release_ready_rows(
        on_time, lambda df: df.join(watermarks, "station"), commit
    )
    _count(released, incoming.filter("is_late"), commit)
    handle(released, commit)


def _count(released: DataFrame, late: DataFrame, commit: Commit) -> None:
    counts = (
        commit.before.read_or_empty(COUNTS, COUNTS_SCHEMA)
        .union(released.select("station", lit(1), lit(0)))
        .union(late.select("station", lit(0), lit(1)))
    )
    sums = (F.sum(name).alias(name) for name in ("released_count", "late_count"))
    commit.replace(COUNTS, counts.groupBy("station").agg(*sums))
