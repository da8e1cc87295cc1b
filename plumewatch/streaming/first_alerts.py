"""Deduplicate low-CO alerts so that each is emitted once, even when sensors resend readings.

``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch and retain every key in
the state store indefinitely. Instead, emitted keys are stored in the narrow ``raised`` table,
partitioned by date, and each batch reads only the partitions for its own event dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.conditions import co_below, is_usable
from plumewatch.functions.times import utc_date
from plumewatch.storage.output import Commit, get_partition_names
from plumewatch.storage.sinks import ALERTS
from plumewatch.storage.totals import extend_partitions
from plumewatch.streaming.runner import start_commits
from plumewatch.thresholds import LOW_CO

RAISED = "raised"
ALERT_KEY = ["sensor_id", "ts_ms"]


def start(
    readings: DataFrame,
    out: str,
    threshold: float = LOW_CO,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Append the first matching reading per sensor and timestamp to the ``alerts`` table."""
    matches = readings.filter(is_usable() & co_below(threshold)).drop("received_at")
    return start_commits(
        matches, out, _append_new_alerts, poll_seconds, ordered_by="reading_id"
    )


def _append_new_alerts(matches: DataFrame, commit: Commit) -> None:
    event_date = utc_date(col("ts_ms")).alias("event_date")
    new_alerts = (
        matches.groupBy(*ALERT_KEY)
        .agg(F.min(struct("reading_id", "station", "co")).alias("first"))
        .select(*ALERT_KEY, "first.*", event_date)
    )
    if commit.before.has_table(ALERTS):
        batch_dates = get_partition_names(matches.select(event_date), "event_date")
        new_alerts = new_alerts.join(
            commit.before.read(RAISED, batch_dates), ALERT_KEY, "left_anti"
        )
    commit.append(ALERTS, new_alerts)
    emitted_keys = commit.written(ALERTS).select(*ALERT_KEY, "event_date")
    extend_partitions(commit, RAISED, emitted_keys, "event_date")
