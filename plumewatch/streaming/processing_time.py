"""Stateless pattern matching in processing time. Events are never considered late."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumewatch.operators.feeds import union_all, with_origin
from plumewatch.operators.patterns import (
    EVENT_FIELDS,
    Pattern,
    select_matches,
    stage_event,
)
from plumewatch.streaming.runner import start_file_sink


def start_matching(
    events: DataFrame,
    pattern: Pattern,
    out: str,
    extra_columns: Sequence[str] = (),
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Append one stream's matching events to a table, retaining ``extra_columns``."""
    fields = {name: stage_event()[name] for name in EVENT_FIELDS}
    return start_file_sink(
        select_matches(pattern.match(events, extra_columns), **fields),
        out,
        poll_seconds,
    )


def start_many(
    streams: Mapping[str, DataFrame],
    pattern: Pattern,
    out: str,
    poll_seconds: float | None = None,
) -> dict[str, StreamingQuery]:
    """Run one pattern over named streams. Each has its own folder and checkpoint in ``out``.

    Each query can therefore be stopped independently and restarted with another call.
    """
    return {
        origin: start_matching(
            with_origin(events, origin),
            pattern,
            f"{out}/{origin}",
            ["origin"],
            poll_seconds,
        )
        for origin, events in streams.items()
    }


def read_matches(spark: SparkSession, out: str, origins: Sequence[str]) -> DataFrame:
    """Return the union of the outputs of :func:`start_many`."""
    return union_all(*(spark.read.parquet(f"{out}/{origin}") for origin in origins))
