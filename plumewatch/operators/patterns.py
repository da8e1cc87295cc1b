"""Single-stage patterns and the handlers that turn their matches into alerts.

A stage evaluates one event, so matching is a stateless filter: it supports batch and streaming
DataFrames and gives the same matches whether or not the events are keyed. When a handler only
reads event fields, the optimizer eliminates the match's event array.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, get, lit, struct

from plumewatch.functions.conditions import co_above, co_below, has_station
from plumewatch.functions.messages import render

EVENT_FIELDS = ("station", "co", "ts_ms")


@dataclass(frozen=True)
class Pattern:
    """A named stage and the condition an event must satisfy to match it."""

    stage_name: str | Column
    condition: Column

    def match(self, events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns, ``stage_name`` and ``stage_events`` for each matching event.

        Use ``keep`` to pass through the key and any ids. The event struct contains the
        ``EVENT_FIELDS`` present in the input. Events are not deduplicated.
        """
        event = struct(*(name for name in EVENT_FIELDS if name in events.columns))
        return events.filter(self.condition).select(
            *keep,
            lit(self.stage_name).alias("stage_name"),
            array(event).alias("stage_events"),
        )


def low_co(threshold: float, stage_name: str = "first") -> Pattern:
    """Build a pattern for CO below a threshold. Default records match too, since their CO is 0."""
    return Pattern(stage_name, co_below(threshold))


def high_co(threshold: float, stage_name: str = "start") -> Pattern:
    """Build a pattern for CO above a threshold in events that have a station."""
    return Pattern(stage_name, co_above(threshold) & has_station())


def stage_event(index: int = 0) -> Column:
    """Return a match's event at the 0-based ``index``, or null if it is out of bounds."""
    return get("stage_events", index)


def select_matches(matches: DataFrame, **outputs: Column) -> DataFrame:
    """Return exactly one row per match, with its pass-through columns and ``outputs``."""
    return matches.withColumns(outputs).drop("stage_name", "stage_events")


def flat_map_matches(matches: DataFrame, outputs: Column, output_col: str) -> DataFrame:
    """Explode each match into zero or more rows, one per element of the ``outputs`` array."""
    return matches.withColumn(output_col, explode(outputs))


def build_text_alerts(matches: DataFrame, template: str) -> DataFrame:
    """Flatten each match's event into columns and render an ``alert`` from ``template``."""
    field_names = matches.schema["stage_events"].dataType.elementType.names
    event = {name: stage_event()[name] for name in field_names}
    return select_matches(matches, **event, alert=render(template, **event))


def build_typed_alerts(matches: DataFrame) -> DataFrame:
    """Convert each match to an alert record. ``alert_id`` is the CO value, so it is not unique."""
    event = stage_event()
    return select_matches(
        matches,
        station=event["station"],
        ts_ms=event["ts_ms"],
        alert_id=event["co"].cast("bigint"),
    )
