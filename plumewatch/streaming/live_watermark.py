"""Emit event-time low-CO alerts from unbounded feeds, using one global watermark for all stations.

At each tick of a timer based on ``received_at``, the watermark advances to the maximum event time
minus the allowed delay; with multiple feeds it follows the slowest. Spark's built-in watermark
advances once per micro-batch, which would make lateness depend on backlog or cluster size.

Every low reading ends up in exactly one place: the ``alerts`` table once the watermark has passed
it, ``late`` if it arrived behind the watermark, ``quarantine`` if its timestamp is too far in the
future, or otherwise the backlog. The ``ticks`` table stores feed progress as of the last two ticks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    desc,
    greatest,
    lag,
    lit,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.conditions import co_below, is_usable
from plumewatch.functions.messages import LOW_CO_ALERT_TEMPLATE, render
from plumewatch.functions.times import MINUTE_MS, period_index
from plumewatch.operators.feeds import union_all
from plumewatch.storage.output import Commit, OutputFolder
from plumewatch.storage.scratch import materialize
from plumewatch.storage.sinks import ALERTS
from plumewatch.streaming import backlog
from plumewatch.streaming.runner import finalize_stream, start_commits
from plumewatch.thresholds import LOW_CO

TICK_MS = MINUTE_MS
DELAY_MS = 10 * MINUTE_MS
CLOCK_LEAD_MS = 10 * MINUTE_MS

LATE = "late"
QUARANTINE = "quarantine"
TICKS = "ticks"
EVENT_SCHEMA = "feed_no int, reading_id bigint, station string, ts_ms bigint, co double"
EVENT_COLUMNS = ["feed_no", "reading_id", "station", "ts_ms", "co"]


def start(
    feeds: DataFrame | Sequence[DataFrame],
    out: str,
    threshold: float = LOW_CO,
    delay_ms: int = DELAY_MS,
    clock_lead_ms: int = CLOCK_LEAD_MS,
    tick_ms: int = TICK_MS,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Append released alerts to the ``alerts`` table, sorting each batch by station and event time.

    A single fast clock would make all other stations late, so any reading timestamped more than
    ``clock_lead_ms`` after its arrival is quarantined. Results are independent of batch boundaries
    if batches arrive in ``received_at`` order; out-of-order rows are assigned to the current tick.
    """
    feeds = [feeds] if isinstance(feeds, DataFrame) else feeds
    received_ms = unix_millis("received_at").alias("received_ms")
    numbered = (
        feed.withColumn("feed_no", lit(n)) for n, feed in enumerate(feeds, start=1)
    )
    merged = union_all(
        *(
            feed.filter(is_usable()).select(*EVENT_COLUMNS, received_ms)
            for feed in numbered
        )
    )
    watermark = _PeriodicWatermark(
        len(feeds), threshold, delay_ms, clock_lead_ms, tick_ms
    )
    return start_commits(merged, out, watermark.advance, poll_seconds)


def finish(spark: SparkSession, out: str) -> OutputFolder:
    """Mark the end of input and flush all buffered alerts. Call after the query has stopped."""
    return finalize_stream(
        spark,
        out,
        lambda commit: _append_alerts(
            backlog.flush_buffer(commit, EVENT_SCHEMA), commit
        ),
    )


@dataclass(frozen=True)
class _PeriodicWatermark:
    feed_count: int
    threshold: float
    delay_ms: int
    clock_lead_ms: int
    tick_ms: int

    def advance(self, batch: DataFrame, commit: Commit) -> None:
        """Check each reading against its tick's watermark, then emit up to the latest watermark."""
        is_future_dated = col("ts_ms") > col("received_ms") + self.clock_lead_ms
        commit.append(QUARANTINE, batch.filter(is_future_dated))
        current_tick = commit.before.mark(TICKS)
        tick = greatest(
            period_index(col("received_ms"), self.tick_ms), lit(current_tick)
        )
        valid_readings = batch.filter(~is_future_dated).withColumn("tick", tick)

        ticks = self._watermarks(valid_readings, commit)
        last_tick, watermark_ms = ticks.agg(
            F.max("tick"), zeroifnull(F.max("watermark_ms"))
        ).first()
        if last_tick is not None:
            commit.marks[TICKS] = last_tick

        def with_watermark(df: DataFrame) -> DataFrame:
            return df.withColumn("passed_ms", lit(watermark_ms))

        matches = materialize(
            valid_readings.filter(co_below(self.threshold)).join(ticks, "tick")
        )
        is_late = col("ts_ms") < col("watermark_ms")
        commit.append(LATE, matches.filter(is_late).drop("tick"))
        on_time = with_watermark(matches.filter(~is_late).select(*EVENT_COLUMNS))
        _append_alerts(
            backlog.release_ready_rows(on_time, with_watermark, commit), commit
        )

    def _watermarks(self, valid_readings: DataFrame, commit: Commit) -> DataFrame:
        """Compute each tick's watermark. The unpartitioned window sees only one row per tick."""
        feed_time_columns = {
            f"newest_{feed_no}": when(col("feed_no") == feed_no, col("ts_ms"))
            for feed_no in range(1, self.feed_count + 1)
        }
        event_times = valid_readings.withColumns(feed_time_columns).select(
            "tick", *feed_time_columns
        )
        tick_window = Window.orderBy("tick")
        slowest_feed_ms = array_min(
            array(*(zeroifnull(name) for name in feed_time_columns))
        )
        ticks = materialize(
            event_times.unionByName(
                commit.before.read_or_empty(TICKS, event_times.schema)
            )
            .groupBy("tick")
            .agg(
                *(
                    F.max(F.max(name)).over(tick_window).alias(name)
                    for name in feed_time_columns
                )
            )
            .withColumn(
                "watermark_ms",
                lag(slowest_feed_ms, default=0).over(tick_window) - self.delay_ms,
            )
        )
        commit.replace(TICKS, ticks.drop("watermark_ms").orderBy(desc("tick")).limit(2))
        return ticks.select("tick", "watermark_ms")


def _append_alerts(released: DataFrame, commit: Commit) -> None:
    alerts = released.select(
        *EVENT_COLUMNS, render(LOW_CO_ALERT_TEMPLATE).alias("alert")
    )
    commit.append(ALERTS, alerts.orderBy("station", "ts_ms", "reading_id", "feed_no"))
