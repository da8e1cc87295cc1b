"""Validate the feed manifest and its files, and preview how a run would process them.

Line counts are pre-aggregated, so joins process one row per file regardless of file size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    lit,
    regexp_replace,
    substring_index,
    when,
    zeroifnull,
)

from plumewatch.errors import raise_on_findings
from plumewatch.functions.conditions import co_below
from plumewatch.functions.fields import has_too_few_fields
from plumewatch.operators.feeds import filter_by_layout
from plumewatch.operators.lines import (
    first_line_where,
    is_before_stop,
    with_stop_offset,
)
from plumewatch.operators.parsing import (
    CO_FIRST,
    LAYOUTS,
    TIME_FIRST,
    is_malformed,
    parse_lines,
)
from plumewatch.storage.scratch import materialize
from plumewatch.thresholds import LOW_CO_FOLDERS


def _count_per_feed(
    feeds: DataFrame, lines: DataFrame, **conditions: Column
) -> DataFrame:
    """Add one column per condition with the number of matching lines in each feed's file."""
    count_exprs = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    counts_per_file = lines.groupBy("file_id").agg(*count_exprs)
    return feeds.join(counts_per_file, "file_id", "left").fillna(0, list(conditions))


def check_manifest(feeds: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify each file as missing, unlisted, bad layout, repeated, shared by stations, or ok."""
    manifest_stats = feeds.groupBy("file_id").agg(
        count("*").alias("feed_count"),
        count_distinct("station").alias("station_count"),
        (
            every(col("layout").isin(list(LAYOUTS)))
            & (F.min("layout") == F.max("layout"))
        ).alias("has_layout"),
    )
    line_counts = lines.groupBy("file_id").agg(count("*").alias("line_count"))
    count_columns = ["feed_count", "station_count", "line_count"]
    status = (
        when(col("line_count") == 0, "missing")
        .when(col("feed_count") == 0, "unlisted")
        .when(~col("has_layout"), "bad_layout")
        .when(col("feed_count") > col("station_count"), "repeated")
        .when(col("station_count") > 1, "shared")
        .otherwise("ok")
    )
    files = manifest_stats.join(line_counts, "file_id", "full").fillna(0, count_columns)
    return files.select("file_id", *count_columns, status.alias("status"))


def detect_layouts(feeds: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer each feed's field order by majority vote, taking a line's larger value as its time."""
    vote_counts = _count_per_feed(
        feeds,
        parse_lines(lines, CO_FIRST, co_type="bigint"),
        co_first_votes=col("co") < col("ts_ms"),
        time_first_votes=col("co") > col("ts_ms"),
    )
    vote_margin = col("co_first_votes") - col("time_first_votes")
    detected_layout = when(vote_margin > 0, "co_first").when(
        vote_margin < 0, "time_first"
    )
    return vote_counts.select(
        "feed_id",
        "co_first_votes",
        "time_first_votes",
        coalesce(detected_layout, lit("unknown")).alias("detected_layout"),
        (detected_layout != col("layout")).eqNullSafe(True).alias("mismatch"),
    )


def find_short_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Report each file's lines with too few fields, which cause strict jobs to fail.

    If ``strict`` is set, raise an error when any are found.
    """
    is_short = has_too_few_fields(col("raw_line"))
    first_short_lines = materialize(first_line_where(lines, is_short))
    if strict:
        raise_on_findings(first_short_lines, "a line has too few fields")
    # Counting the lines before the first short line gives its line number without a sort.
    line_counts = (
        with_stop_offset(lines.withColumn("is_short", is_short), first_short_lines)
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            count_if("is_short").alias("short_count"),
            count_if(is_before_stop()).alias("lines_before"),
        )
    )
    is_loadable = col("short_count") == 0
    return line_counts.join(first_short_lines, "file_id", "left").select(
        "file_id",
        "line_count",
        "short_count",
        when(~is_loadable, col("lines_before") + 1).alias("first_short_line_no"),
        col("raw_line").alias("first_short_line"),
        is_loadable.alias("loadable"),
    )


def compare_bad_line_policies(
    feeds: DataFrame, lines: DataFrame, threshold: float = LOW_CO_FOLDERS
) -> DataFrame:
    """Count alerts per time-first feed under each malformed-line policy: skip, default or stop."""
    feeds = filter_by_layout(feeds, "time_first")
    lines = lines.join(feeds, "file_id", "left_semi")
    first_short_lines = materialize(
        first_line_where(lines, has_too_few_fields(col("raw_line")))
    )
    is_alert_with_default = zeroifnull("co") < threshold
    conditions = {
        "line_count": lit(True),
        "alerts_if_skipped": co_below(threshold),
        "alerts_if_defaulted": is_alert_with_default,
        "alerts_if_stopped": is_alert_with_default & is_before_stop(),
    }
    parsed_lines = with_stop_offset(parse_lines(lines, TIME_FIRST), first_short_lines)
    return _count_per_feed(feeds, parsed_lines, **conditions).select(
        "feed_id", *conditions
    )


def find_frequent_bad_line_patterns(
    lines: DataFrame, min_fraction: float = 0.01
) -> DataFrame:
    """Return the patterns that account for at least ``min_fraction`` of all malformed lines.

    A pattern is the first two fields with each run of digits replaced by '9'. Malformed lines are
    rare and reduce to few patterns before the shuffle, so counts are exact and no sketch is needed.
    """
    pattern = regexp_replace(substring_index("raw_line", ",", 2), "[0-9]+", "9")
    pattern_counts = materialize(
        parse_lines(lines, CO_FIRST, co_type="bigint")
        .filter(is_malformed())
        .groupBy(pattern.alias("line_shape"))
        .agg(count("*").alias("line_estimate"))
    )
    malformed_count = pattern_counts.agg(F.sum("line_estimate")).scalar()
    return pattern_counts.filter(col("line_estimate") / malformed_count >= min_fraction)
