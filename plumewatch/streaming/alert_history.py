"""Retention and compaction for an unbounded stream of low-CO alerts, preserving alert counts.

The stream appends to ``alerts``, partitioned by ``event_date``. Maintenance compacts small files
for retained dates and rolls expired dates up into ``daily_totals``. It runs as a single commit, so
a failure cannot lose or duplicate data, and it logs each affected date in ``upkeep``.
"""

from __future__ import annotations

import math
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, pmod, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.conditions import co_below, is_usable
from plumewatch.functions.times import DAY_MS, midnight_ms, utc_date
from plumewatch.storage.output import Commit, OutputFolder
from plumewatch.storage.sinks import ALERTS
from plumewatch.storage.totals import AggregateTable
from plumewatch.streaming.runner import STREAM_LOAD, start_commits
from plumewatch.thresholds import LOW_CO

KEEP_DAYS = 7
TARGET_FILE_BYTES = 128 << 20
BATCHES_PER_MAINTENANCE = 10

MAINTENANCE = "upkeep"
MAINTENANCE_SCHEMA = (
    "event_date date, is_expired boolean, files_before bigint, alerts_before bigint, "
    "files_after bigint, alerts_after bigint"
)
DAILY_TOTALS = AggregateTable(
    "daily_totals",
    ["station", "event_date"],
    "event_date",
    {"alert_count": F.sum, "min_co": F.min},
)
_LATEST_ARRIVAL = "newest arrival"


def start(
    readings: DataFrame,
    out: str,
    threshold: float = LOW_CO,
    keep_days: int = KEEP_DAYS,
    batches_per_upkeep: int = BATCHES_PER_MAINTENANCE,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Store all alerts, including duplicates and late arrivals, and run periodic maintenance."""

    def run_maintenance_if_due(output: OutputFolder) -> None:
        if (output.mark(STREAM_LOAD) + 1) % batches_per_upkeep == 0:
            run_maintenance(output, keep_days)

    process_batch = partial(_store_alerts, threshold)
    return start_commits(
        readings, out, process_batch, poll_seconds, after_commit=run_maintenance_if_due
    )


def run_maintenance(
    output: OutputFolder,
    keep_days: int = KEEP_DAYS,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Expire dates at least ``keep_days`` before the latest arrival, and compact small files.

    This can also run standalone while the stream is stopped. Superseded files are no longer part
    of the table, and ``output.superseded()`` lists them for deletion.
    """
    if not output.partitions(ALERTS):
        return
    cutoff_ms = output.mark(_LATEST_ARRIVAL) - keep_days * DAY_MS
    old_stats = _get_file_stats_by_date(output.read(ALERTS))
    expired = {day for day in old_stats if midnight_ms(day) <= cutoff_ms}
    target_file_counts = {
        day: target_count
        for day, (file_count, _, size) in old_stats.items()
        if day not in expired
        and (target_count := math.ceil(size / target_file_bytes)) < file_count
    }
    if not (affected := sorted(expired | target_file_counts.keys())):
        return

    with output.commit() as commit:
        if expired:
            DAILY_TOTALS.add(
                _to_daily_totals(output.read(ALERTS, set(map(str, expired)))), commit
            )
        compacted = _repartition_for_compaction(
            output.read(ALERTS, set(map(str, target_file_counts))), target_file_counts
        )
        commit.replace_partitions(
            ALERTS, compacted, "event_date", set(map(str, affected)), placed=True
        )
        new_stats = _get_file_stats_by_date(commit.written(ALERTS))
        report = [
            (d, d in expired, *old_stats[d][:2], *new_stats.get(d, (0, 0))[:2])
            for d in affected
        ]
        commit.append(
            MAINTENANCE,
            output.spark.createDataFrame(report, MAINTENANCE_SCHEMA).coalesce(1),
        )


def read_history(output: OutputFolder) -> DataFrame:
    """Return the alert count, minimum CO and number of retained raw alerts per station and date."""
    retained = _to_daily_totals(output.read(ALERTS))
    return (
        output.read_or_empty(DAILY_TOTALS.name, retained.schema)
        .withColumn("kept_count", lit(0))
        .unionByName(retained.withColumn("kept_count", lit(1)))
        .groupBy("station", "event_date")
        .agg(
            F.sum("alert_count").alias("alert_count"),
            F.min("min_co").alias("min_co"),
            F.sum("kept_count").alias("kept_count"),
        )
    )


def _store_alerts(threshold: float, batch: DataFrame, commit: Commit) -> None:
    alerts = batch.filter(is_usable() & co_below(threshold))
    alerts_with_date = alerts.withColumn("event_date", utc_date(col("ts_ms")))
    commit.append_partitions(ALERTS, alerts_with_date, "event_date")
    prev_latest_ms = lit(commit.before.mark(_LATEST_ARRIVAL))
    (latest_ms,) = batch.agg(
        greatest(unix_millis(F.max("received_at")), prev_latest_ms)
    ).first()
    if latest_ms is not None:
        commit.marks[_LATEST_ARRIVAL] = latest_ms


def _to_daily_totals(alerts: DataFrame) -> DataFrame:
    alert_count = lit(1).cast("bigint").alias("alert_count")
    return alerts.select(
        "station", "event_date", alert_count, col("co").alias("min_co")
    )


def _get_file_stats_by_date(alerts: DataFrame) -> dict[date, tuple[int, int, int]]:
    """Return the file count, alert count and total bytes for each date."""
    per_file = alerts.groupBy(
        "event_date", "_metadata.file_path", "_metadata.file_size"
    ).count()
    per_date = per_file.groupBy("event_date").agg(
        count("*"), F.sum("count"), F.sum("file_size")
    )
    return {row[0]: row[1:] for row in per_date.collect()}


def _repartition_for_compaction(
    alerts: DataFrame, target_file_counts: dict[date, int]
) -> DataFrame:
    """Repartition alerts so that each date has one write task per target file."""
    task_id, num_tasks = lit(0), 0
    for day, file_count in target_file_counts.items():
        day_task_id = num_tasks + pmod(F.hash("reading_id"), lit(file_count))
        task_id = when(col("event_date") == day, day_task_id).otherwise(task_id)
        num_tasks = num_tasks + file_count
    return alerts.repartitionById(max(num_tasks, 1), task_id)
