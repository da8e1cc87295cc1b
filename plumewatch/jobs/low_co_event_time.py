"""Merge CO-first feeds in event time and alert on low CO, in time order per station.

Malformed lines are skipped and reported. A reading is dropped as late if an earlier line in its
feed has a later timestamp. In addition to the alerts, the job writes the ``rejects``,
``feed_counts`` and ``missing_files`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from plumewatch.errors import log_report_warnings
from plumewatch.functions.conditions import co_below
from plumewatch.functions.fields import STRAY_MARKER_PATTERN, remove_pattern
from plumewatch.functions.messages import (
    LINES_PROCESSED_TEMPLATE,
    LOW_CO_ALERT_TEMPLATE,
    REJECTED_LINE_TEMPLATE,
    render,
)
from plumewatch.operators.feeds import find_missing_files, tag_feeds, filter_by_layout
from plumewatch.operators.lines import file_series
from plumewatch.operators.parsing import CO_FIRST, is_malformed, parse_lines
from plumewatch.operators.patterns import low_co, build_text_alerts
from plumewatch.operators.series import Series, agg_preceding, series_row_number
from plumewatch.storage.output import OutputFolder
from plumewatch.storage.scratch import materialize
from plumewatch.storage.sinks import replace_alerts
from plumewatch.thresholds import LOW_CO

REJECTS_TABLE = "rejects"
FEED_COUNTS_TABLE = "feed_counts"
MISSING_FILES_TABLE = "missing_files"


def run(
    feeds: DataFrame, lines: DataFrame, out: str, threshold: float = LOW_CO
) -> OutputFolder:
    """Write the alerts and reports. Missing files are logged and do not fail the job."""
    feeds = filter_by_layout(feeds, "co_first")
    output = OutputFolder(feeds.sparkSession, out)
    with output.commit() as commit:
        commit.replace(MISSING_FILES_TABLE, find_missing_files(feeds, lines))
        parsed_lines = materialize(
            parse_and_flag_late_lines(feeds, lines).drop("newest_ms")
        )
        commit.replace(REJECTS_TABLE, get_rejected_lines(feeds, parsed_lines))
        commit.replace(
            FEED_COUNTS_TABLE, count_feed_lines(feeds, parsed_lines, threshold)
        )
        replace_alerts(
            commit,
            build_ordered_alerts(feeds, parsed_lines, threshold),
            keep_order=True,
        )
        log_report_warnings(commit.written(MISSING_FILES_TABLE), MISSING_FILES_TABLE)
    return output


def report_rejects(feeds: DataFrame, lines: DataFrame, out: str) -> OutputFolder:
    """Write only the ``rejects`` table, listing the malformed lines that the job would skip."""
    feeds = filter_by_layout(feeds, "co_first")
    output = OutputFolder(feeds.sparkSession, out)
    with output.commit() as commit:
        commit.replace(
            REJECTS_TABLE,
            get_rejected_lines(feeds, parse_and_flag_late_lines(feeds, lines)),
        )
    return output


def parse_and_flag_late_lines(feeds: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse and number the feeds' lines, flagging those older than ``newest_ms`` as late.

    Each file is processed once, even if several feeds share it. Only malformed lines retain their
    ``raw_line``.
    """
    series = file_series(lines)
    feed_lines = lines.join(feeds, "file_id", "left_semi")
    cleaned_line = remove_pattern(col("raw_line"), STRAY_MARKER_PATTERN)
    parsed_lines = parse_lines(
        feed_lines, CO_FIRST, co_type="bigint", line=cleaned_line
    ).withColumns(
        {
            "co": col("co").cast("double"),
            "raw_line": when(is_malformed(), col("raw_line")),
        }
    )
    numbered = series.running(
        parsed_lines,
        line_no=series_row_number(),
        newest_ms=agg_preceding(F.max, col("ts_ms")),
    )
    is_late = (col("ts_ms") < col("newest_ms")).eqNullSafe(True)
    columns = (
        "file_id",
        "byte_offset",
        "line_no",
        "co",
        "ts_ms",
        "raw_line",
        "newest_ms",
    )
    return numbered.select(*columns, is_late.alias("is_late"))


def build_ordered_alerts(
    feeds: DataFrame, parsed_lines: DataFrame, threshold: float = LOW_CO
) -> DataFrame:
    """Build the alerts, numbered and sorted by event time within each station."""
    pattern = low_co(threshold)
    sort_columns = ["ts_ms", "feed_id", "byte_offset"]
    events = tag_feeds(parsed_lines.filter(~col("is_late") & pattern.condition), feeds)
    series = Series(events, ["station"], sort_columns, sorted_output=True)
    numbered = series.running(events, alert_no=series_row_number())
    matches = pattern.match(numbered, keep=["feed_id", "byte_offset", "alert_no"])
    return build_text_alerts(matches, LOW_CO_ALERT_TEMPLATE).select(
        "feed_id", "byte_offset", "station", "co", "ts_ms", "alert_no", "alert"
    )


def get_rejected_lines(feeds: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Return each feed's malformed lines with their 1-based line numbers."""
    return tag_feeds(parsed_lines.filter(is_malformed()), feeds).select(
        "feed_id",
        "line_no",
        "station",
        "raw_line",
        render(REJECTED_LINE_TEMPLATE).alias("message"),
    )


def count_feed_lines(
    feeds: DataFrame, parsed_lines: DataFrame, threshold: float = LOW_CO
) -> DataFrame:
    """Count the total, rejected, late and alerting lines for each feed."""
    counts = {
        "line_count": F.count("*"),
        "rejected_count": count_if(is_malformed()),
        "late_count": count_if("is_late"),
        "alert_count": count_if(~col("is_late") & co_below(threshold)),
    }
    file_counts = parsed_lines.groupBy("file_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        feeds.join(file_counts, "file_id", "left")
        .fillna(0, list(counts))
        .select(
            "feed_id",
            "station",
            *counts,
            render(LINES_PROCESSED_TEMPLATE).alias("message"),
        )
    )
