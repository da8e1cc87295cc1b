"""Match a multi-stage pattern on a stream, processing each station's readings in event-time order.

Completed matches are appended to the ``matches`` table. ``open_events`` stores the events consumed
by partial matches, which is the only state needed to resume them in the next batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.streaming import StreamingQuery

from plumewatch.operators.sequences import StagedPattern
from plumewatch.storage.output import Commit, OutputFolder
from plumewatch.storage.scratch import materialize
from plumewatch.streaming import station_order

MATCHES = "matches"
OPEN_EVENTS = "open_events"


def start(
    readings: DataFrame,
    feeds: DataFrame,
    out: str,
    pattern: StagedPattern,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Start sequence matching, waiting for every (station, sensor) pair in ``feeds``."""
    handler = partial(_match_sequences, pattern)
    return station_order.start(
        readings, feeds, out, pattern.is_relevant(), handler, poll_seconds
    )


def finish(spark: SparkSession, out: str, pattern: StagedPattern) -> OutputFolder:
    """Mark the end of input and match all buffered readings. Call after the query has stopped."""
    return station_order.finish(spark, out, partial(_match_sequences, pattern))


def _match_sequences(
    pattern: StagedPattern, released: DataFrame, commit: Commit
) -> None:
    events = released.unionByName(
        commit.before.read_or_empty(OPEN_EVENTS, released.schema)
    )
    attempts = materialize(pattern.attempts(events))
    commit.append(MATCHES, pattern.matches(attempts))
    partial_matches = attempts.filter(~col("is_match"))
    commit.replace(
        OPEN_EVENTS, partial_matches.select("station", inline("taken")).distinct()
    )
