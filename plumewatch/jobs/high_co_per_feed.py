"""Batch job that alerts on high CO in each CO-first feed independently.

A truncated line stops only its own feed. Any other malformed line becomes a default record, which
never triggers an alert. Writes the tables ``alerts`` and ``stopped_feeds``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, substring_index, when

from plumewatch.errors import raise_on_findings
from plumewatch.functions.fields import has_too_few_fields, parse_integer
from plumewatch.functions.messages import HIGH_CO_ALERT_TEMPLATE
from plumewatch.operators.feeds import tag_feeds, filter_by_layout
from plumewatch.operators.lines import (
    STOP_OFFSET_COLUMN,
    first_line_where,
    is_before_stop,
    with_stop_offset,
)
from plumewatch.operators.parsing import (
    CO_FIRST,
    replace_malformed_with_default,
    parse_lines,
)
from plumewatch.operators.patterns import high_co, build_text_alerts
from plumewatch.storage.output import OutputFolder
from plumewatch.storage.scratch import materialize, scratch_scope
from plumewatch.storage.sinks import ALERTS
from plumewatch.thresholds import HIGH_CO

STOPPED_FEEDS_TABLE = "stopped_feeds"
# Partitioning by feed would create millions of small files, so feeds share buckets of sorted files.
FEED_BUCKETS = 16


@scratch_scope()
def run(
    feeds: DataFrame,
    lines: DataFrame,
    out: str,
    threshold: float = HIGH_CO,
    strict: bool = False,
) -> OutputFolder:
    """Write high-CO alerts. With ``strict``, raise an error instead of stopping a feed."""
    feeds = filter_by_layout(feeds, "co_first")
    first_fatal_lines = materialize(first_line_where(lines, _is_fatal()))
    stopped_feeds = feeds.join(first_fatal_lines, "file_id").select(
        "feed_id", "station", "file_path", "byte_offset", "raw_line"
    )
    if strict:
        raise_on_findings(stopped_feeds, "a line is cut off")

    lines_before_stop = tag_feeds(
        lines, with_stop_offset(feeds, first_fatal_lines), STOP_OFFSET_COLUMN
    ).filter(is_before_stop())
    events = replace_malformed_with_default(parse_lines(lines_before_stop, CO_FIRST))
    matches = high_co(threshold).match(events, keep=["feed_id", "byte_offset"])
    alerts = build_text_alerts(matches, HIGH_CO_ALERT_TEMPLATE).withColumn(
        "feed_bucket", pmod("feed_id", lit(FEED_BUCKETS))
    )
    output = OutputFolder(feeds.sparkSession, out)
    with output.commit() as commit:
        commit.replace(STOPPED_FEEDS_TABLE, stopped_feeds)
        commit.replace_partitions(
            ALERTS, alerts, "feed_bucket", sort_by=["feed_id", "byte_offset"]
        )
    return output


def read_feed_alerts(output: OutputFolder, feed_id: int) -> DataFrame:
    """Read one feed's alerts, skipping other feeds via partition pruning and Parquet statistics."""
    bucket_alerts = output.read(ALERTS, partitions=[str(feed_id % FEED_BUCKETS)])
    return bucket_alerts.filter(col("feed_id") == feed_id).drop("feed_bucket")


def _is_fatal() -> Column:
    """Check whether a line is truncated: it contains only commas or ends after a valid CO value.

    A line with an invalid CO value is malformed but not fatal.
    """
    line = col("raw_line")
    has_valid_co = parse_integer(substring_index(line, ",", 1), "int").isNotNull()
    return when(has_too_few_fields(line), line.startswith(",") | has_valid_co)
