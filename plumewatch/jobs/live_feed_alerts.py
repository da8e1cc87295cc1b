"""Streaming event-time job that emits each low-CO alert once its station's watermark passes it.

A feed advances past a timestamp when it delivers a later reading or ends. After finalization, the
alerts match those of :mod:`plumewatch.jobs.low_co_event_time`, and ``released_offset`` records how
far the slowest feed had to be read to emit each one. The job also writes the tables ``rejects``,
``missing_files``, ``stations`` and ``feeds`` (per-feed progress and counts).

Alerts are never joined to all of their station's feeds. Instead, each feed advance is buffered with
the alerts as a watermark event, timestamped with the feed's previous watermark, so
``released_offset`` can be computed as a running maximum.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    ifnull,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from plumewatch.errors import raise_on_findings, log_report_warnings
from plumewatch.functions.conditions import co_below
from plumewatch.functions.messages import (
    LOW_CO_ALERT_TEMPLATE,
    REJECTED_LINE_TEMPLATE,
    render,
)
from plumewatch.jobs.low_co_event_time import (
    MISSING_FILES_TABLE,
    REJECTS_TABLE,
    parse_and_flag_late_lines,
)
from plumewatch.operators.feeds import find_missing_files, tag_feeds, filter_by_layout
from plumewatch.operators.parsing import is_malformed
from plumewatch.operators.series import Series, agg_cumulative
from plumewatch.sources.follower import flush_unterminated_lines, start_following
from plumewatch.sources.replay import replay
from plumewatch.sources.text_files import (
    Feed,
    as_feed_lines,
    build_feeds_table,
    list_files,
)
from plumewatch.storage.output import Commit, OutputFolder
from plumewatch.storage.scratch import materialize
from plumewatch.storage.sinks import ALERTS
from plumewatch.streaming import backlog
from plumewatch.streaming.runner import (
    finalize_stream,
    raise_if_finalized,
    start_commits,
)
from plumewatch.thresholds import LOW_CO

FEEDS_TABLE = "feeds"
STATIONS_TABLE = "stations"
STATIONS_SCHEMA = "station string, alert_count bigint, advance_offset bigint"
EVENT_SCHEMA = (
    "station string, ts_ms bigint, feed_id bigint, byte_offset bigint, co double"
)
POLL_SECONDS = 1

_COUNT_COLUMNS = ("line_count", "rejected_count", "late_count")
_MIN_TIMESTAMP_MS = -(2**63)


def run(
    feeds: DataFrame, lines: DataFrame, out: str, threshold: float = LOW_CO
) -> OutputFolder:
    """Replay complete files as a stream, interleaved by byte offset, then finalize the output."""
    end_offsets = lines.groupBy("file_id").agg(
        F.max("byte_offset").alias("last_offset")
    )
    replay(
        lines,
        "byte_offset",
        lambda stream: start(feeds, stream, out, threshold, end_offsets),
    )
    return finish(feeds.sparkSession, out, threshold)


def start(
    feeds: DataFrame,
    lines: DataFrame,
    out: str,
    threshold: float = LOW_CO,
    end_offsets: DataFrame | None = None,
    live: bool = False,
) -> StreamingQuery:
    """Start the alert query on a stream of ``feed_lines``.

    The query fails if a file's lines arrive out of order across micro-batches.

    ``end_offsets`` holds the ``last_offset`` of each existing ``file_id``, or null if the file is
    still growing. If it is omitted, all files are treated as open until :func:`finish`. Both
    ``feeds`` and ``end_offsets`` are read only on the first start.
    """
    end_offsets = _unbounded_end_offsets(feeds) if end_offsets is None else end_offsets
    _register_feeds(feeds, end_offsets, OutputFolder(feeds.sparkSession, out))
    return start_commits(
        lines, out, partial(_process_batch, threshold), POLL_SECONDS if live else None
    )


def start_on_files(
    spark: SparkSession,
    feeds: Sequence[Feed],
    out: str,
    threshold: float = LOW_CO,
    live: bool = False,
) -> StreamingQuery:
    """Tail the feeds' text files. Files that are missing on the first start are logged."""
    feeds_df = build_feeds_table(spark, feeds)
    paths = [feed.path for feed in feeds]
    existing_files = spark.createDataFrame(list_files(spark, paths))
    output = OutputFolder(spark, out)
    _register_feeds(
        feeds_df,
        _unbounded_end_offsets(feeds_df.join(existing_files, "file_path")),
        output,
    )
    new_feeds = filter_by_layout(feeds_df, "co_first").join(
        output.read(FEEDS_TABLE), "feed_id", "left_anti"
    )
    raise_on_findings(new_feeds, f"a feed was added after the first start in {out}")
    process_batch = partial(_process_followed_batch, threshold)
    return start_following(
        spark, paths, out, process_batch, POLL_SECONDS if live else None
    )


def finish(spark: SparkSession, out: str, threshold: float = LOW_CO) -> OutputFolder:
    """Mark all files as ended and flush the buffered events. Call after the query has stopped."""
    flush_unterminated_lines(
        OutputFolder(spark, out), partial(_process_followed_batch, threshold)
    )

    def flush_events(commit: Commit) -> None:
        end_events = _build_feed_end_events(commit.before.read(FEEDS_TABLE))
        _publish_released_events(
            backlog.flush_buffer(commit, EVENT_SCHEMA).unionByName(end_events), commit
        )

    return finalize_stream(spark, out, flush_events)


def _unbounded_end_offsets(files: DataFrame) -> DataFrame:
    return files.select(
        "file_id", lit(None).cast("bigint").alias("last_offset")
    ).distinct()


def _register_feeds(
    feeds: DataFrame, end_offsets: DataFrame, output: OutputFolder
) -> None:
    raise_if_finalized(output)
    if output.has_table(FEEDS_TABLE):
        return
    feeds = filter_by_layout(feeds, "co_first")
    initial_progress = dict.fromkeys(
        ("read_offset", "progress_ms"), lit(None).cast("bigint")
    )
    initial_counts = dict.fromkeys(_COUNT_COLUMNS, lit(0).cast("bigint"))
    with output.commit() as commit:
        commit.replace(MISSING_FILES_TABLE, find_missing_files(feeds, end_offsets))
        feed_state = feeds.join(
            end_offsets.withColumn("is_awaited", lit(True)), "file_id", "left"
        )
        commit.replace(
            FEEDS_TABLE, feed_state.withColumns(initial_progress | initial_counts)
        )
        log_report_warnings(commit.written(MISSING_FILES_TABLE), MISSING_FILES_TABLE)


def _process_followed_batch(threshold: float, lines: DataFrame, commit: Commit) -> None:
    rebased_lines = lines.withColumn(
        "byte_offset", col("earlier_bytes") + col("byte_offset")
    )
    _process_batch(
        threshold, as_feed_lines(rebased_lines, commit.before.read(FEEDS_TABLE)), commit
    )


def _process_batch(threshold: float, lines: DataFrame, commit: Commit) -> None:
    feeds = commit.before.read(FEEDS_TABLE)
    newest_ms = greatest("newest_ms", "progress_ms")
    cross_batch_columns = {
        "line_no": col("line_count") + col("line_no"),
        "newest_ms": newest_ms,
        "is_late": (col("ts_ms") < newest_ms).eqNullSafe(True),
    }
    tagged = tag_feeds(
        parse_and_flag_late_lines(feeds, lines),
        feeds,
        "line_count",
        "progress_ms",
        "read_offset",
    )
    parsed_lines = materialize(tagged.withColumns(cross_batch_columns))
    raise_on_findings(
        parsed_lines.filter("byte_offset <= read_offset"),
        "a line came after a later one",
    )
    reject_columns = (
        "feed_id",
        "line_no",
        "station",
        "raw_line",
        render(REJECTED_LINE_TEMPLATE).alias("message"),
    )
    commit.append(
        REJECTS_TABLE, parsed_lines.filter(is_malformed()).select(*reject_columns)
    )
    commit.replace(FEEDS_TABLE, _update_feed_progress(feeds, parsed_lines))

    feeds = commit.written(FEEDS_TABLE)
    is_ended = (col("read_offset") >= col("last_offset")).eqNullSafe(True)
    feed_watermark = when(
        col("is_awaited") & ~is_ended, _coalesce_to_min_timestamp("progress_ms")
    )
    station_watermarks = feeds.groupBy("station").agg(
        F.min(feed_watermark).alias("passed_ms")
    )

    def with_watermark(df: DataFrame) -> DataFrame:
        return df.join(station_watermarks, "station")

    watermark_events = _build_watermark_events(
        parsed_lines.filter(col("ts_ms") > _coalesce_to_min_timestamp("newest_ms")),
        "newest_ms",
        "byte_offset",
    )
    end_events = _build_feed_end_events(
        feeds.filter(is_ended).join(parsed_lines, "feed_id", "left_semi")
    )
    alerts = parsed_lines.filter(~col("is_late") & co_below(threshold)).select(
        *end_events.columns
    )
    new_events = materialize(
        with_watermark(alerts.unionByName(watermark_events).unionByName(end_events))
    )
    _publish_released_events(
        backlog.release_ready_rows(new_events, with_watermark, commit), commit
    )


def _update_feed_progress(feeds: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    counts = zip(
        _COUNT_COLUMNS, (F.count("*"), count_if(is_malformed()), count_if("is_late"))
    )
    batch_stats = struct(
        F.max("byte_offset").alias("read_offset"),
        F.max("ts_ms").alias("progress_ms"),
        *(count.alias(name) for name, count in counts),
    )
    updated_progress = {
        name: greatest(name, f"read.{name}") for name in ("read_offset", "progress_ms")
    }
    updated_counts = {
        name: col(name) + zeroifnull(f"read.{name}") for name in _COUNT_COLUMNS
    }
    feed_stats = parsed_lines.groupBy("feed_id").agg(batch_stats.alias("read"))
    return (
        feeds.join(feed_stats, "feed_id", "left")
        .withColumns(updated_progress | updated_counts)
        .drop("read")
    )


def _coalesce_to_min_timestamp(timestamp_column: str) -> Column:
    return ifnull(timestamp_column, lit(_MIN_TIMESTAMP_MS))


def _build_watermark_events(
    df: DataFrame, prev_watermark_column: str, offset_column: str
) -> DataFrame:
    """Build events with null ``feed_id`` and ``co``, so they sort before alerts of the same time."""
    return df.select(
        "station",
        _coalesce_to_min_timestamp(prev_watermark_column).alias("ts_ms"),
        lit(None).cast("bigint").alias("feed_id"),
        col(offset_column).alias("byte_offset"),
        lit(None).cast("double").alias("co"),
    )


def _build_feed_end_events(feeds: DataFrame) -> DataFrame:
    return _build_watermark_events(feeds, "progress_ms", "read_offset")


def _publish_released_events(released_events: DataFrame, commit: Commit) -> None:
    """Update the station totals, then number and append the released alerts.

    Each station's stored totals seed the running aggregates as a row with a null timestamp, which
    sorts before its events.
    """
    is_alert = isnotnull("feed_id")
    events = released_events.withColumns(
        {
            "alert_count": is_alert.cast("bigint"),
            "advance_offset": when(~is_alert, col("byte_offset")),
        }
    ).unionByName(
        commit.before.read_or_empty(STATIONS_TABLE, STATIONS_SCHEMA),
        allowMissingColumns=True,
    )
    count = col("alert_count")
    offset = col("advance_offset")
    totals = F.sum(count).alias("alert_count"), F.max(offset).alias("advance_offset")
    commit.replace(STATIONS_TABLE, events.groupBy("station").agg(*totals))

    series = Series(
        released_events,
        ["station"],
        ["ts_ms", "feed_id", "byte_offset"],
        sorted_output=True,
    )
    numbered = series.running(
        events,
        released_offset=agg_cumulative(F.max, offset),
        alert_no=agg_cumulative(F.sum, count),
    )
    columns = (
        "feed_id",
        "byte_offset",
        "station",
        "co",
        "ts_ms",
        "released_offset",
        "alert_no",
    )
    alert = render(LOW_CO_ALERT_TEMPLATE).alias("alert")
    commit.append(ALERTS, numbered.filter(is_alert).select(*columns, alert))
