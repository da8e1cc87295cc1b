"""Emit only the high-CO alerts that the station's analyser confirms.

Either side may arrive first or arbitrarily late, which a watermarked stream-stream join cannot
support. Observations are aggregated per station and period, so each alert looks up a single row.

Tables: ``alerts`` is an append-only log of confirmed alerts; ``waiting`` stores unmatched alerts;
``coverage`` stores the time ranges that observations confirm. The last two are partitioned by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.conditions import co_above, has_station, is_usable
from plumewatch.functions.times import (
    MAX_EVENT_TIME_MS,
    MINUTE_MS,
    period_start,
    utc_date,
)
from plumewatch.operators.feeds import observations_as_events
from plumewatch.storage.output import Commit, count_rows_by_partition
from plumewatch.storage.scratch import materialize
from plumewatch.storage.sinks import ALERTS
from plumewatch.storage.totals import AggregateTable
from plumewatch.streaming.runner import start_commits
from plumewatch.thresholds import HIGH_CO

ALERT_COLUMNS = ["reading_id", "station", "ts_ms", "co"]
PENDING = "waiting"
# The period length equals the tolerance. Within a period, earlier observations confirm timestamps
# up to until_ms, and later observations confirm timestamps starting at from_ms.
COVERAGE = AggregateTable(
    "coverage",
    keys=["station", "period_ms"],
    partition_by="period_date",
    totals={"until_ms": F.max, "from_ms": F.min},
)


def start(
    readings: DataFrame,
    observations: DataFrame,
    out: str,
    threshold: float = HIGH_CO,
    tolerance_ms: int = 15 * MINUTE_MS,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Emit high-CO readings that have a high-CO observation within ``tolerance_ms``, inclusive."""
    event_time = col("ts_ms")
    period_ms = period_start(event_time, tolerance_ms)
    alerts = readings.filter(is_usable() & co_above(threshold)).select(
        *ALERT_COLUMNS, period_ms.alias("period_ms")
    )
    is_in_range = event_time.between(-tolerance_ms, MAX_EVENT_TIME_MS + tolerance_ms)
    period_offset = col("shift")
    confirmations = (
        observations_as_events(observations)
        .filter(has_station() & co_above(threshold) & is_in_range)
        .withColumn("shift", explode(lit([-1, 0, 1])))
        .select(
            "station",
            (period_ms + period_offset * tolerance_ms).alias("period_ms"),
            when(period_offset >= 0, event_time + tolerance_ms).alias("until_ms"),
            when(period_offset < 0, event_time - tolerance_ms).alias("from_ms"),
        )
    )
    events = alerts.unionByName(confirmations, allowMissingColumns=True).withColumn(
        "period_date", utc_date(col("period_ms"))
    )
    return start_commits(events, out, _confirm_alerts, poll_seconds)


def _confirm_alerts(events: DataFrame, commit: Commit) -> None:
    counts_by_date = count_rows_by_partition(events, "period_date")
    confirmations = events.filter(isnull("reading_id")).drop(
        "reading_id", "ts_ms", "co"
    )
    COVERAGE.add(confirmations, commit, counts_by_date)

    new_alerts = events.filter(isnotnull("reading_id")).drop(*COVERAGE.totals)
    alerts = new_alerts.unionByName(
        commit.before.read_or_empty(PENDING, new_alerts.schema, counts_by_date)
    )
    event_time = col("ts_ms")
    is_confirmed = (
        (event_time <= col("until_ms")) | (event_time >= col("from_ms"))
    ).eqNullSafe(True)
    coverage = commit.written(COVERAGE.name).drop("period_date")
    flagged_alerts = materialize(
        alerts.join(coverage, list(COVERAGE.keys), "left").select(
            *new_alerts.columns, is_confirmed.alias("is_confirmed")
        )
    )
    pending_alerts = flagged_alerts.filter(~col("is_confirmed")).drop("is_confirmed")
    commit.replace_partitions(PENDING, pending_alerts, "period_date", counts_by_date)
    commit.append(ALERTS, flagged_alerts.filter("is_confirmed").select(*ALERT_COLUMNS))
