"""Load raw feeds of both layouts into a typed, date-partitioned table, quarantining bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, when

from plumewatch.functions.times import is_valid_event_time, utc_date
from plumewatch.operators.feeds import tag_feeds, filter_by_layout
from plumewatch.operators.parsing import parse_lines
from plumewatch.storage.output import OutputFolder, get_partition_names

READINGS = "readings"
QUARANTINE = "quarantine"


def ingest(feeds: DataFrame, lines: DataFrame, out: str) -> OutputFolder:
    """Write each line of the given feeds to either the readings table or the quarantine table.

    Existing rows with the same ``feed_id`` are replaced, so the load is idempotent. Other feeds
    are preserved, and date partitions without any of the given feeds are not rewritten.
    """
    source_cols = ["feed_id", "byte_offset", "station"]
    out_of_range = when(~is_valid_event_time(col("ts_ms")), "time_out_of_range")
    validated = parse_lines(tag_feeds(lines, filter_by_layout(feeds))).withColumn(
        "reason", coalesce("error_kind", out_of_range)
    )
    readings = validated.filter(isnull("reason")).select(
        *source_cols, "co", "ts_ms", utc_date(col("ts_ms")).alias("event_date")
    )
    bad_lines = validated.filter(isnotnull("reason")).select(
        *source_cols, "raw_line", "reason"
    )
    output = OutputFolder(feeds.sparkSession, out)
    affected_dates = None
    if output.has_table(READINGS):
        stale_readings = output.read(READINGS).join(feeds, "feed_id", "left_semi")
        affected_dates = get_partition_names(
            readings.unionByName(stale_readings), "event_date"
        )
        readings = readings.unionByName(
            _exclude_feeds(output.read(READINGS, affected_dates), feeds)
        )
        bad_lines = bad_lines.unionByName(
            _exclude_feeds(output.read(QUARANTINE), feeds)
        )
    with output.commit() as commit:
        commit.replace_partitions(READINGS, readings, "event_date", affected_dates)
        commit.replace(QUARANTINE, bad_lines)
    return output


def compute_daily_totals(output: OutputFolder) -> DataFrame:
    """Return the reading count, CO sum and timestamp range per station and day."""
    return (
        output.read(READINGS)
        .groupBy("station", "event_date")
        .agg(
            count("*").alias("reading_count"),
            F.sum("co").alias("co_sum"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
    )


def _exclude_feeds(df: DataFrame, feeds: DataFrame) -> DataFrame:
    return df.join(feeds, "feed_id", "left_anti")
