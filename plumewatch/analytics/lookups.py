"""As-of joins of readings to CO limits and analyser observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, nanvl, struct, when

from plumewatch.functions.conditions import co_above, is_usable
from plumewatch.functions.times import MAX_EVENT_TIME_MS, MINUTE_MS
from plumewatch.operators.as_of import join_as_of
from plumewatch.operators.feeds import observations_as_events
from plumewatch.thresholds import HIGH_CO

READING_COLUMNS = ["reading_id", "station", "ts_ms", "co"]


def find_limit_exceedances(
    readings: DataFrame, limit_changes: DataFrame, default_limit: float = HIGH_CO
) -> DataFrame:
    """Return readings above the limit in effect for their station at their event time.

    If changes share an effective time, the highest ``change_id`` takes precedence. A change with
    a null or NaN limit restores the default.
    """
    changes = limit_changes.dropna(subset=["station", "valid_from_ms"]).select(
        "station", col("valid_from_ms").alias("ts_ms"), "change_id", "co_limit"
    )
    default = lit(float(default_limit))
    applied_limit = coalesce(nanvl("before.co_limit", default), default)
    return (
        join_as_of(
            readings.filter(is_usable()).select(*READING_COLUMNS), changes, prefer=F.max
        )
        .filter(co_above(applied_limit))
        .select(
            *READING_COLUMNS, applied_limit.alias("applied_limit"), "before.change_id"
        )
    )


def join_nearest_observations(
    readings: DataFrame,
    observations: DataFrame,
    threshold: float = HIGH_CO,
    tolerance_ms: int = 30 * MINUTE_MS,
) -> DataFrame:
    """Join each high-CO reading to its analyser's nearest observation and flag if both are high.

    Ties are broken by the earlier timestamp, then by the lower value.
    """
    event_time = col("ts_ms")
    candidates = (
        observations_as_events(observations)
        .dropna()
        .filter(event_time.between(-tolerance_ms, MAX_EVENT_TIME_MS + tolerance_ms))
    )
    alerts = readings.filter(is_usable() & co_above(threshold)).select(*READING_COLUMNS)
    matches = []
    for observation in map(col, ("before", "after")):
        distance = F.abs(observation["ts_ms"] - event_time).alias("distance")
        matches.append(
            when(distance <= tolerance_ms, struct(distance, observation.alias("seen")))
        )
    nearest = least(*matches)["seen"]
    return join_as_of(alerts, candidates, prefer=F.min, look_ahead=True).select(
        "reading_id",
        "station",
        "co",
        nearest["ts_ms"].alias("observed_ms"),
        nearest["co"].alias("observed_co"),
        (nearest["co"] > threshold).alias("agrees"),
    )
