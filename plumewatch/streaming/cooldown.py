"""Rate-limit high-CO alerts to one per station per cooldown, and count the suppressed ones.

Tables: ``alerts`` is an append-only log of sent alerts; ``cooldowns`` stores each station's match
count, the sequence number of its last sent match and the earliest time for its next alert.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.conditions import co_above, is_usable
from plumewatch.functions.times import HOUR_MS, period_index
from plumewatch.operators.feeds import union_all
from plumewatch.operators.series import Series, agg_preceding, series_row_number
from plumewatch.sizing import min_slice_rows
from plumewatch.storage.output import Commit
from plumewatch.storage.scratch import materialize
from plumewatch.storage.sinks import ALERTS
from plumewatch.streaming.runner import start_commits
from plumewatch.thresholds import HIGH_CO

COOLDOWNS = "cooldowns"
COOLDOWNS_SCHEMA = (
    "station string, match_count bigint, last_sent_no bigint, due_us bigint"
)


def start(
    readings: DataFrame,
    out: str,
    threshold: float = HIGH_CO,
    cooldown_ms: int = HOUR_MS,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Start the rate-limited alert stream, processing matches in ``reading_id`` order.

    The cooldown is measured using ``received_at``, not wall-clock time.
    """
    if cooldown_ms <= 0:
        raise ValueError("cooldown_ms must be positive")
    matches = readings.filter(is_usable() & co_above(threshold)).select(
        "reading_id", "station", "co", unix_micros("received_at").alias("received_us")
    )
    process_batch = partial(_apply_cooldowns, cooldown_ms * 1000)
    return start_commits(
        matches, out, process_batch, poll_seconds, ordered_by="reading_id"
    )


def _apply_cooldowns(cooldown_us: int, matches: DataFrame, commit: Commit) -> None:
    cooldowns = commit.before.read_or_empty(COOLDOWNS, COOLDOWNS_SCHEMA)
    # At most one alert per cooldown remains at this point, so the window partitions stay small.
    lagged_match_no = lag("match_no").over(
        Window.partitionBy("station").orderBy("match_no")
    )
    prev_sent_no = coalesce(lagged_match_no, "last_sent_no", lit(0))
    commit.append(
        ALERTS,
        _select_due_matches(matches, cooldowns.select("station", "due_us"), cooldown_us)
        .join(cooldowns, "station", "left")
        .withColumn("match_no", zeroifnull("match_count") + col("place"))
        .select(
            "reading_id",
            "station",
            "co",
            timestamp_micros("received_us").alias("received_at"),
            (col("match_no") - prev_sent_no - 1).alias("suppressed_before"),
            "match_no",
        ),
    )
    cooldown_updates = commit.written(ALERTS).select(
        "station",
        col("match_no").alias("last_sent_no"),
        (unix_micros("received_at") + cooldown_us).alias("due_us"),
    )
    count_increments = matches.select("station", lit(1).alias("match_count"))
    commit.replace(
        COOLDOWNS,
        cooldowns.unionByName(cooldown_updates, allowMissingColumns=True)
        .unionByName(count_increments, allowMissingColumns=True)
        .groupBy("station")
        .agg(
            F.sum("match_count").alias("match_count"),
            F.max("last_sent_no").alias("last_sent_no"),
            F.max("due_us").alias("due_us"),
        ),
    )


def _select_due_matches(
    matches: DataFrame, due_times: DataFrame, cooldown_us: int
) -> DataFrame:
    """Return the matches to send, with ``place`` as their per-station row number in this batch.

    Each decision depends on the previous one, so a station's matches are scanned sequentially, one
    bounded slice at a time. Stations with a single slice finish in the first pass. After that, a
    high-volume station skips to its next slice containing a due match, which takes at most one
    pass per cooldown period that the batch spans.
    """
    slices = materialize(build_candidate_slices(matches))
    if slices.filter(col("slice_no") > 0).isEmpty():
        return _scan_slices(slices.join(due_times, "station", "left"), cooldown_us)

    slice_metadata = slices.drop("matches").join(due_times, "station", "left")
    pass_results: list[DataFrame] = []
    while True:
        next_slices = (
            slice_metadata.filter(
                isnull("due_us") | (col("latest_us") >= col("due_us"))
            )
            .groupBy("station", "due_us")
            .agg(F.min("slice_no").alias("slice_no"))
        )
        slice_numbers = [
            n for (n,) in next_slices.select("slice_no").distinct().collect()
        ]
        pruned_slices = slices.filter(col("slice_no").isin(slice_numbers))
        sent = _scan_slices(
            pruned_slices.join(next_slices, ["station", "slice_no"]), cooldown_us
        )
        if not slice_numbers:
            return union_all(sent, *pass_results)
        pass_results.append(sent := materialize(sent))
        due_times = sent.groupBy("station").agg(
            (F.max("received_us") + cooldown_us).alias("due_us")
        )
        slice_metadata = slices.drop("matches").join(due_times, "station")


def build_candidate_slices(matches: DataFrame) -> DataFrame:
    """Group each station's candidate matches into arrays of bounded length.

    A match is a candidate if its arrival time exceeds that of every preceding match. No other
    match can be sent, because a preceding one would have been due first.
    """
    latest_us = agg_preceding(F.max, col("received_us"))
    slice_no = period_index(col("place") - 1, min_slice_rows(matches.sparkSession))
    return (
        Series(matches, ["station"], ["reading_id"])
        .running(matches, place=series_row_number(), latest_us=latest_us)
        .filter(isnull("latest_us") | (col("received_us") > col("latest_us")))
        .groupBy("station", slice_no.alias("slice_no"))
        .agg(
            collect_list(struct("place", "reading_id", "co", "received_us")).alias(
                "matches"
            ),
            F.max("received_us").alias("latest_us"),
        )
    )


def _scan_slices(slices: DataFrame, cooldown_us: int) -> DataFrame:
    def append_if_due(acc: Column, match: Column) -> Column:
        last_sent_us = try_element_at(acc, lit(-1))["received_us"]
        in_cooldown = match["received_us"] < coalesce(
            last_sent_us + cooldown_us, "due_us"
        )
        return when(in_cooldown, acc).otherwise(concat(acc, array(match)))

    empty_array = F.slice("matches", 1, 0)
    sent = aggregate(sort_array("matches"), empty_array, append_if_due)
    return slices.select("station", inline(sent))
