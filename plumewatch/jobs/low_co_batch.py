"""Load complete time-first files, merge them and alert on low CO.

A file is rejected entirely if any line has too few fields. Lines with an unparseable CO value are
skipped. In addition to the alerts, the job writes the ``refused_files`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from plumewatch.errors import raise_on_findings
from plumewatch.functions.fields import has_too_few_fields
from plumewatch.functions.messages import POLLUTION_ALERT_TEMPLATE
from plumewatch.operators.feeds import find_missing_files, tag_feeds, filter_by_layout
from plumewatch.operators.lines import first_line_where
from plumewatch.operators.parsing import Layout, drop_malformed, parse_lines
from plumewatch.operators.patterns import low_co, build_text_alerts
from plumewatch.storage.output import OutputFolder
from plumewatch.storage.sinks import replace_alerts
from plumewatch.thresholds import LOW_CO_FILES

REJECTED_FILES_TABLE = "refused_files"
CO_ONLY = Layout(co_field=1, time_field=None)


def run(
    feeds: DataFrame,
    lines: DataFrame,
    out: str,
    threshold: float = LOW_CO_FILES,
    strict: bool = False,
) -> OutputFolder:
    """Validate all files, then write the alerts. With ``strict``, raise if any file is rejected."""
    feeds = filter_by_layout(feeds, "time_first")
    output = OutputFolder(feeds.sparkSession, out)
    with output.commit() as commit:
        commit.replace(REJECTED_FILES_TABLE, find_rejected_files(feeds, lines))
        rejected_files = commit.written(REJECTED_FILES_TABLE)
        if strict:
            raise_on_findings(rejected_files, "a file cannot be loaded")
        accepted_lines = tag_feeds(
            lines, feeds.join(rejected_files, "feed_id", "left_anti")
        )
        events = drop_malformed(parse_lines(accepted_lines, CO_ONLY)).drop("ts_ms")
        matches = low_co(threshold).match(events, keep=["feed_id", "byte_offset"])
        replace_alerts(commit, build_text_alerts(matches, POLLUTION_ALERT_TEMPLATE))
    return output


def find_rejected_files(feeds: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the feeds whose file is 'missing' or has a 'short_line', with the first such line."""
    feed_columns = ["feed_id", "station", "file_path"]
    malformed_files = feeds.join(
        first_line_where(lines, has_too_few_fields(col("raw_line"))), "file_id"
    ).select(
        *feed_columns, lit("short_line").alias("reason"), "byte_offset", "raw_line"
    )
    missing_files = find_missing_files(feeds, lines).select(
        *feed_columns, lit("missing").alias("reason")
    )
    return malformed_files.unionByName(missing_files, allowMissingColumns=True)
