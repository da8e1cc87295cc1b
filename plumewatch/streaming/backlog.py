"""Buffer rows until their station's watermark passes their event time.

Rows are appended to ``held``, partitioned by day, and ``held_days`` tracks the time range still
buffered per station and day. A batch reads only the partitions that a watermark has advanced into,
and releasing a row rewrites no buffered data, so an offline sensor's growing backlog does not slow
down other stations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, greatest, isnull, least, lit

from plumewatch.functions.times import DAY_MS, MAX_EVENT_TIME_MS, period_index
from plumewatch.storage.output import Commit, OutputFolder
from plumewatch.storage.totals import extend_partitions

HELD = "held"
HELD_DAYS = "held_days"
IS_PASSED = "is_passed"


def flag_passed_watermark(incoming: DataFrame) -> DataFrame:
    """Replace the ``passed_ms`` watermark with ``is_passed``, true once it has passed ``ts_ms``."""
    return incoming.withColumn(IS_PASSED, is_passed("ts_ms")).drop("passed_ms")


def release_ready_rows(
    incoming: DataFrame,
    with_watermark: Callable[[DataFrame], DataFrame],
    commit: Commit,
) -> DataFrame:
    """Return incoming and buffered rows with ``ts_ms`` behind the watermark, and buffer the rest.

    ``with_watermark`` adds the ``passed_ms`` watermark to rows with a ``station``. ``incoming``
    must already have that column or be the output of :func:`flag_passed_watermark`. The watermark
    releases all earlier timestamps, or every row if it is null, and must never decrease.
    """
    flagged = (
        incoming if IS_PASSED in incoming.columns else flag_passed_watermark(incoming)
    )
    pending = (
        flagged.filter(~col(IS_PASSED))
        .drop(IS_PASSED)
        .withColumn("held_day", _clamped_event_day())
    )
    released = flagged.filter(IS_PASSED).drop(IS_PASSED)
    span_cols = [col("ts_ms").alias(name) for name in ("from_ms", "last_ms")]
    spans = pending.select("station", "held_day", *span_cols)
    drained_days = set()

    if commit.before.has_table(HELD_DAYS):
        stored_spans = with_watermark(commit.before.read(HELD_DAYS))
        day_statuses = (
            stored_spans.groupBy(col("held_day").cast("string"))
            .agg(bool_or(is_passed("from_ms")), bool_and(is_passed("last_ms")))
            .collect()
        )
        drained_days = {day for day, _, is_drained in day_statuses if is_drained}
        buffered = commit.before.read(
            HELD, [day for day, is_due, _ in day_statuses if is_due]
        )
        released = released.unionByName(
            _filter_buffered_by_spans(buffered, stored_spans, is_passed("ts_ms"))
        )
        remaining_spans = stored_spans.filter(~is_passed("last_ms"))
        remaining_spans = remaining_spans.withColumn(
            "from_ms", greatest("from_ms", "passed_ms")
        )
        spans = spans.unionByName(remaining_spans.select(*spans.columns))

    extend_partitions(commit, HELD, pending, "held_day", dropped=drained_days)
    bounds = F.min("from_ms").alias("from_ms"), F.max("last_ms").alias("last_ms")
    commit.replace(HELD_DAYS, spans.groupBy("station", "held_day").agg(*bounds))
    return released


def flush_buffer(commit: Commit, schema: str) -> DataFrame:
    """Return all buffered rows and clear the buffer, for use at the end of the input."""
    buffered = read_buffered_rows(commit.before, schema)
    if commit.before.has_table(HELD_DAYS):
        commit.replace(HELD_DAYS, commit.before.read(HELD_DAYS).limit(0))
        commit.replace_partitions(HELD, commit.before.read(HELD, ()), "held_day")
    return buffered


def read_buffered_rows(output: OutputFolder, schema: str) -> DataFrame:
    """Return the buffered rows, or an empty DataFrame with ``schema`` if no batch has run yet."""
    if not output.has_table(HELD):
        return output.read_or_empty(HELD, schema)
    return _filter_buffered_by_spans(
        output.read(HELD), output.read(HELD_DAYS), lit(True)
    )


def is_passed(time_col: str) -> Column:
    """Return whether the row's ``passed_ms`` watermark is null or later than ``time_col``."""
    return isnull("passed_ms") | (col(time_col) < col("passed_ms"))


def _filter_buffered_by_spans(
    buffered: DataFrame, spans: DataFrame, condition: Column
) -> DataFrame:
    spans = spans.withColumnsRenamed(
        {"station": "span_station", "held_day": "span_day"}
    )
    span_conditions = [
        col("station") == col("span_station"),
        col("held_day") == col("span_day"),
        col("ts_ms") >= col("from_ms"),
    ]
    return buffered.join(spans, [*span_conditions, condition], "left_semi").drop(
        "held_day"
    )


def _clamped_event_day() -> Column:
    """Return the day index of ``ts_ms``, clamping out-of-range times to the first or last day."""
    return period_index(
        greatest(least("ts_ms", lit(MAX_EVENT_TIME_MS)), lit(0)), DAY_MS
    )
