"""Sessionize each station's low-CO alerts, allowing late alerts to extend or merge sessions.

``session_window`` can only emit a session once a watermark has finalized it. Instead, the
``sessions`` table always holds the current sessions, partitioned by start date. ``session_days``
stores each partition's time range, which a batch uses for partition pruning.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.conditions import co_below, is_usable
from plumewatch.functions.times import HOUR_MS, utc_date
from plumewatch.operators.spans import Spans
from plumewatch.storage.output import Commit, OutputFolder, get_partition_names
from plumewatch.storage.scratch import materialize
from plumewatch.streaming.runner import start_commits
from plumewatch.thresholds import LOW_CO

SESSIONS = "sessions"
SESSION_DAYS = "session_days"
SESSION_DAYS_SCHEMA = "start_date date, start_ms bigint, end_ms bigint"


def start(
    readings: DataFrame,
    out: str,
    threshold: float = LOW_CO,
    gap_ms: int = HOUR_MS,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain sessions of alerts that are at most ``gap_ms`` apart in event time."""
    spans = Spans(
        "station", "start_ms", "end_ms", gap_ms, {"alert_count": F.sum, "min_co": F.min}
    )
    alerts = readings.filter(is_usable() & co_below(threshold)).select(
        "station", "ts_ms", lit(1).alias("alert_count"), col("co").alias("min_co")
    )
    return start_commits(alerts, out, partial(_merge, spans), poll_seconds)


def read_sessions(output: OutputFolder) -> DataFrame:
    """Return the current sessions, including those that may still be extended."""
    return output.read(SESSIONS).drop("start_date")


def _with_start_date(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("start_date", utc_date(col("start_ms")))


def _merge(spans: Spans, alerts: DataFrame, commit: Commit) -> None:
    partial_sessions = materialize(_with_start_date(spans.pieces(alerts, col("ts_ms"))))
    affected_dates = get_partition_names(partial_sessions, "start_date")
    if commit.before.has_table(SESSIONS):
        # A partial session is shorter than the gap, so it must start in this date range to merge.
        date_range = sequence(
            utc_date(col("start_ms") - 2 * spans.gap),
            utc_date(col("end_ms") + spans.gap),
        )
        candidates = commit.before.read(SESSION_DAYS).withColumn(
            "day", explode(date_range)
        )
        overlapping = candidates.filter(
            col("day").cast("string").isin(sorted(affected_dates))
        )
        affected_dates |= get_partition_names(overlapping, "start_date")
    existing = commit.before.read_or_empty(
        SESSIONS, partial_sessions.schema, affected_dates
    )
    merged = _with_start_date(spans.merge(partial_sessions.unionByName(existing)))
    commit.replace_partitions(SESSIONS, merged, "start_date", affected_dates)
    commit.replace(SESSION_DAYS, _compute_day_spans(commit, affected_dates))


def _compute_day_spans(commit: Commit, affected_dates: set[str]) -> DataFrame:
    existing = commit.before.read_or_empty(SESSION_DAYS, SESSION_DAYS_SCHEMA)
    unchanged = existing.filter(
        ~col("start_date").cast("string").isin(sorted(affected_dates))
    )
    sessions_by_date = commit.written(SESSIONS).groupBy("start_date")
    return unchanged.union(sessions_by_date.agg(F.min("start_ms"), F.max("end_ms")))
