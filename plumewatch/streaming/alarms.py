"""Per-station alarms with hysteresis: separate raise and clear thresholds prevent flapping.

Tables: ``changes`` is an append-only log of state transitions; ``alarms`` stores each station's
latest event time and its transition count, which is odd while the alarm is raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.conditions import is_usable
from plumewatch.operators.series import Series, agg_preceding, agg_cumulative
from plumewatch.storage.output import Commit
from plumewatch.streaming.runner import start_commits
from plumewatch.thresholds import HIGH_CO, LOW_CO

CHANGES = "changes"
ALARMS = "alarms"
ALARMS_SCHEMA = "station string, ts_ms bigint, change_no bigint"


def start(
    readings: DataFrame,
    out: str,
    raise_at: float = LOW_CO,
    clear_at: float = HIGH_CO,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Start the alarm stream, processing readings in ``reading_id`` order.

    Readings older than their station's latest event time are ignored.
    """
    if clear_at >= raise_at:
        raise ValueError("clear_at must be below raise_at")
    target_state = when(col("co") >= raise_at, True).when(col("co") <= clear_at, False)
    valid_readings = readings.filter(is_usable()).select(
        "reading_id", "station", "ts_ms", "co", target_state.alias("is_raised")
    )
    return start_commits(
        valid_readings, out, _update_alarms, poll_seconds, ordered_by="reading_id"
    )


def _update_alarms(batch: DataFrame, commit: Commit) -> None:
    alarms = commit.before.read_or_empty(ALARMS, ALARMS_SCHEMA)
    commit.append(CHANGES, _detect_alarm_changes(batch, alarms))
    commit.replace(
        ALARMS,
        alarms.unionByName(commit.written(CHANGES).select(*alarms.columns))
        .unionByName(batch.select("station", "ts_ms", lit(0).alias("change_no")))
        .groupBy("station")
        .agg(F.max("ts_ms").alias("ts_ms"), F.max("change_no").alias("change_no")),
    )


def _detect_alarm_changes(batch: DataFrame, alarms: DataFrame) -> DataFrame:
    """Return the alarm state transitions in a batch.

    Each station's series is seeded with its stored state, whose null ``reading_id`` sorts first.
    """
    series = Series(batch, ["station"], ["reading_id"])
    initial_state = alarms.withColumn("is_raised", col("change_no") % 2 == 1)
    is_state_row = isnull("reading_id")

    sliced = series.sliced(batch.unionByName(initial_state, allowMissingColumns=True))
    candidates = series.running(
        sliced, newest_ms=agg_cumulative(F.max, col("ts_ms"))
    ).filter((col("ts_ms") == col("newest_ms")) & isnotnull("is_raised"))
    transitions = series.running(
        series.stored(candidates),
        previous=agg_preceding(F.max, struct("reading_id", "is_raised")),
    ).filter(
        is_state_row | (col("is_raised") != ifnull("previous.is_raised", lit(False)))
    )
    transition_count = agg_cumulative(F.sum, ifnull("change_no", lit(1)))
    numbered = series.running(series.stored(transitions), total=transition_count)
    return numbered.filter(~is_state_row).select(
        "reading_id",
        "station",
        "ts_ms",
        "co",
        when(col("is_raised"), "raised").otherwise("cleared").alias("new_state"),
        col("total").alias("change_no"),
    )
