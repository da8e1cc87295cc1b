"""Buffer low-CO alerts until the station's slowest feed passes them, then emit in event-time order.

Released alerts are appended to the ``alerts`` table, stored alongside the state tables of
:mod:`plumewatch.streaming.station_order`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.conditions import co_below
from plumewatch.operators.series import Series, series_row_number
from plumewatch.storage.output import Commit, OutputFolder
from plumewatch.storage.sinks import ALERTS
from plumewatch.streaming import station_order
from plumewatch.streaming.station_order import COUNTS, COUNTS_SCHEMA, EVENT
from plumewatch.thresholds import LOW_CO


def start(
    readings: DataFrame,
    feeds: DataFrame,
    out: str,
    threshold: float = LOW_CO,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Start the ordered alert stream, waiting for every (station, sensor) pair in ``feeds``."""
    return station_order.start(
        readings, feeds, out, co_below(threshold), _append_alerts, poll_seconds
    )


def finish(spark: SparkSession, out: str) -> OutputFolder:
    """Mark the end of input and flush all buffered alerts. Call after the query has stopped."""
    return station_order.finish(spark, out, _append_alerts)


def _append_alerts(released: DataFrame, commit: Commit) -> None:
    """Append released alerts, continuing each station's ``alert_no`` sequence."""
    previous_counts = commit.before.read_or_empty(COUNTS, COUNTS_SCHEMA)
    row_counts = station_order.get_released_row_counts(commit)
    series = Series(released, ["station"], ["ts_ms", "reading_id"], sizes=row_counts)
    numbered = series.running(
        released.join(previous_counts, "station", "left"), place=series_row_number()
    )
    alert_no = (zeroifnull("released_count") + col("place")).alias("alert_no")
    commit.append(ALERTS, numbered.select(*EVENT, alert_no))
