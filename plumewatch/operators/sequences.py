"""Match multi-stage patterns per station in event time, without a state machine."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    ifnull,
    struct,
    when,
    xxhash64,
)

from plumewatch.functions.conditions import co_above
from plumewatch.functions.times import HOUR_MS, period_index
from plumewatch.operators.patterns import Pattern
from plumewatch.operators.series import Series, agg_following
from plumewatch.storage.scratch import materialize
from plumewatch.thresholds import HIGH_CO, SEVERE_CO, VERY_HIGH_CO

ORDER_COLUMNS = ["ts_ms", "reading_id"]


@dataclass(frozen=True)
class StagedPattern:
    """A sequence pattern in which each event matching the first stage starts a match attempt.

    For each subsequent stage, the attempt selects the next event that matches it. The attempt
    succeeds if it completes in under ``within_ms`` and no event in between satisfies ``cancel``.
    """

    stages: Sequence[Pattern]
    cancel: Column
    within_ms: int

    def __post_init__(self) -> None:
        if len(self.stages) < 2 or self.within_ms <= 0:
            raise ValueError(
                "a staged pattern needs two stages and a positive time limit"
            )

    def is_relevant(self) -> Column:
        """Return whether an event matches any stage or the cancel condition."""
        return greatest(self.cancel, *(stage.condition for stage in self.stages))

    def within_reach(self, events: DataFrame) -> DataFrame:
        """Prefilter events to a superset of those that can affect an attempt's outcome.

        A complete match ends at a last-stage event, and a pending attempt ends at its station's
        latest event. Every event it spans is less than ``within_ms`` before that end, so it falls
        in the same period of that length or the previous one. Extra events do not change the
        result, so a hash of station and period is a safe join key despite collisions.
        """
        period = period_index(col("ts_ms"), self.within_ms)
        completion_period = when(self.stages[-1].condition, period)
        end_periods = events.groupBy("station", completion_period).agg(
            F.max(period).alias("end")
        )
        hashes = array(*(xxhash64("station", col("end") - offset) for offset in (0, 1)))
        periods = materialize(
            end_periods.select(explode(hashes).alias("_period")).distinct()
        )
        return events.join(
            periods, xxhash64("station", period) == col("_period"), "left_semi"
        )

    def attempts(self, events: DataFrame) -> DataFrame:
        """Return matched and pending attempts as ``station``, ``taken`` events and ``is_match``.

        Stages are resolved in reverse order. Each uses one running minimum over the following
        rows, which gives every event the earliest subsequent sequence for the remaining stages.
        """
        events = materialize(self.within_reach(events))
        series = Series(events, ["station"], ORDER_COLUMNS)
        sort_key = struct(*ORDER_COLUMNS)
        event = array(struct(*ORDER_COLUMNS, "co"))
        df = series.sliced(events).withColumn("taken", event)
        cutoff_aggs = {
            "cancelled_at": agg_following(F.min, when(self.cancel, sort_key)),
            "newest_ms": agg_following(F.max, col("ts_ms")),
        }
        for stage_index in reversed(range(1, len(self.stages))):
            suffix = agg_following(
                F.min, when(self.stages[stage_index].condition, col("taken"))
            )
            df = series.running(
                df, rest=suffix, **(cutoff_aggs if stage_index == 1 else {})
            )
            df = df.withColumn("taken", coalesce(concat(event, "rest"), event)).drop(
                "rest"
            )
            df = series.stored(df) if stage_index > 1 else df

        last_event = get("taken", len(self.stages) - 1)
        cancelled_at = col("cancelled_at")
        is_cancelled = ifnull(
            cancelled_at < last_event.dropFields("co"), cancelled_at.isNotNull()
        )
        elapsed_ms = coalesce(last_event["ts_ms"], "newest_ms", "ts_ms") - col("ts_ms")
        valid_df = df.filter(
            self.stages[0].condition & ~is_cancelled & (elapsed_ms < self.within_ms)
        )
        return valid_df.select(
            "station", "taken", last_event.isNotNull().alias("is_match")
        )

    def matches(self, attempts: DataFrame) -> DataFrame:
        """Return each complete match's ``station`` and one event column named after each stage."""
        stage_cols = (
            get("taken", i).alias(stage.stage_name)
            for i, stage in enumerate(self.stages)
        )
        return attempts.filter("is_match").select("station", *stage_cols)


def rising_co_pattern(within_ms: int = 3 * HOUR_MS) -> StagedPattern:
    """Build a pattern for CO rising from raised to high to severe without returning to normal."""
    stages = [
        Pattern("raised", co_above(HIGH_CO) & ~co_above(VERY_HIGH_CO)),
        Pattern("high", co_above(VERY_HIGH_CO) & ~co_above(SEVERE_CO)),
        Pattern("severe", co_above(SEVERE_CO)),
    ]
    return StagedPattern(stages, ~co_above(HIGH_CO), within_ms)
