"""Configurable alerting job: parse each feed by its layout and apply every rule in a rule table.

Invalid input never fails the job. It writes the tables ``alerts``, ``quarantine`` for malformed
lines, and ``problems`` for feeds and rules that can never produce an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from plumewatch.operators.feeds import (
    find_missing_files,
    tag_feeds,
    union_all,
    filter_by_layout,
)
from plumewatch.operators.parsing import (
    LAYOUTS,
    drop_malformed,
    is_malformed,
    parse_lines,
)
from plumewatch.operators.rules import RuleSet, inactive_reason, matches_rule
from plumewatch.storage.output import OutputFolder
from plumewatch.storage.sinks import ALERTS

QUARANTINE_TABLE = "quarantine"
PROBLEMS_TABLE = "problems"


def run(feeds: DataFrame, lines: DataFrame, rules: DataFrame, out: str) -> OutputFolder:
    """Write one alert per feed, valid line and matching rule. A rerun overwrites all tables."""
    position_columns = ["feed_id", "station", "byte_offset"]
    parsed = parse_lines(tag_feeds(lines, filter_by_layout(feeds)))
    alerts = (
        RuleSet(rules, "stage_name")
        .beside(drop_malformed(parsed).select(*position_columns, "co", "ts_ms"))
        .filter(matches_rule())
        .drop("comparison", "threshold")
    )
    malformed_lines = parsed.filter(is_malformed()).select(
        *position_columns, "raw_line", col("error_kind").alias("reason")
    )
    output = OutputFolder(feeds.sparkSession, out)
    with output.commit() as commit:
        commit.replace(PROBLEMS_TABLE, find_configuration_problems(feeds, lines, rules))
        commit.replace(QUARANTINE_TABLE, malformed_lines)
        commit.replace(ALERTS, alerts)
    return output


def find_configuration_problems(
    feeds: DataFrame, lines: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find feeds with an unknown layout or a missing file, and rules that can never match."""
    unknown_layouts = feeds.filter(~col("layout").isin(list(LAYOUTS)))
    inactive_rules = rules.filter(inactive_reason().isNotNull())
    missing_files = find_missing_files(feeds, lines)
    findings = (
        unknown_layouts.select(lit("feed"), "feed_id", lit("unknown_layout"), "layout"),
        missing_files.select(lit("feed"), "feed_id", lit("missing_file"), "file_path"),
        inactive_rules.select(lit("rule"), "rule_id", inactive_reason(), "stage_name"),
    )
    return union_all(
        *(df.toDF("subject", "id", "problem", "detail") for df in findings)
    )


def summarize(output: OutputFolder) -> DataFrame:
    """Return the alert count, distinct feed count and time range per station and rule."""
    return (
        output.read(ALERTS)
        .groupBy("station", "rule_id")
        .agg(
            count("*").alias("alert_count"),
            count_distinct("feed_id").alias("feed_count"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
    )
