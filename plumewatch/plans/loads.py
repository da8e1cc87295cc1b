"""Loads that build and maintain stored tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumewatch.loads import (
    alert_days,
    current_readings,
    feed_table,
    rewritten_files,
    station_history,
)
from plumewatch.plans import sql
from plumewatch.sources.replay import split_into_deliveries
from plumewatch.sources.tables import read_table, read_tables
from plumewatch.storage.output import OutputFolder
from plumewatch.storage.scratch import create_scratch_folder
from plumewatch.storage.sinks import ALERTS

FIRST_LOAD_ENDS = datetime(2024, 3, 11, tzinfo=UTC)


def key_by_station(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the station history and return each reading's sequence number within its station."""
    output = station_history.store(
        read_table(spark, sf_dir, "readings"), create_scratch_folder(spark)
    )
    return output.read(station_history.HISTORY).select(
        "reading_id", "station", "ts_ms", "seq_no"
    )


KEY_BY_STATION_SQL = """
SELECT *, row_number() OVER (PARTITION BY station ORDER BY ts_ms NULLS LAST, reading_id) AS seq_no
FROM (SELECT reading_id, coalesce(station, '') AS station, ts_ms FROM readings)
"""


def ingest_feeds_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all feeds into a date-partitioned table and aggregate it by station and day."""
    feeds, lines = read_tables(spark, sf_dir, "feeds", "feed_lines")
    return feed_table.compute_daily_totals(
        feed_table.ingest(feeds, lines, create_scratch_folder(spark))
    )


INGEST_FEEDS_TO_TABLE_SQL = f"""
SELECT station, {sql.EVENT_DATE} AS event_date, count(*) AS reading_count,
    sum(co)::BIGINT AS co_sum, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM {sql.typed_feed_lines()} WHERE is_valid AND {sql.HAS_VALID_TIMESTAMP} GROUP BY ALL
"""


def merge_rewritten_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge files incrementally and return the readings from the latest version of each path."""
    output_dir = create_scratch_folder(spark)
    for batch in split_into_deliveries(
        read_table(spark, sf_dir, "dropped_files"), "drop_id"
    ):
        rewritten_files.merge_load(batch, output_dir)
    return rewritten_files.read_readings(OutputFolder(spark, output_dir))


MERGE_REWRITTEN_FILES_SQL = f"""
SELECT folder, file_name, line_no, drop_id, ts_ms, co
FROM {sql.typed_lines(sql.explode_file_lines(sql.LATEST_READABLE_FILES), co_field=1)} WHERE is_valid
"""


def alert_retractions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the alerts added and retracted by each file rewrite."""
    return rewritten_files.compute_alert_deltas(
        read_table(spark, sf_dir, "dropped_files")
    )


ALERT_RETRACTIONS_SQL = f"""
WITH alerts AS (
    SELECT drop_id AS version_id, ts_ms, co
    FROM {sql.typed_lines(sql.explode_file_lines(sql.READABLE_FILES), co_field=1)} WHERE is_valid AND co < 120),
rewrites AS (
    SELECT drop_id, lag(drop_id) OVER (PARTITION BY folder, file_name ORDER BY drop_id) AS old_id
    FROM {sql.READABLE_FILES} QUALIFY old_id IS NOT NULL)
SELECT drop_id, ts_ms, co, sum(change)::BIGINT AS delta
FROM (
    SELECT *, 1 AS change FROM rewrites JOIN alerts ON version_id = drop_id
    UNION ALL
    SELECT *, -1 FROM rewrites JOIN alerts ON version_id = old_id)
GROUP BY ALL HAVING delta <> 0
"""


def upsert_corrected_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert daily batches and return the current reading for each sensor and timestamp."""
    readings = read_table(spark, sf_dir, "readings")
    output = current_readings.upsert_daily(readings, create_scratch_folder(spark))
    return current_readings.read_current(output)


UPSERT_CORRECTED_READINGS_SQL = f"""
SELECT sensor_id, ts_ms, max(reading_id) AS reading_id, arg_max(station, reading_id) AS station,
    arg_max(co, reading_id) AS co, count(*) AS delivery_count, count(DISTINCT co) > 1 AS corrected
FROM {sql.USABLE_READINGS} GROUP BY sensor_id, ts_ms
"""


def backfill_alert_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare alert counts per station and day before and after a backfill.

    The backfill adds the readings received on or after 11 March 2024.
    """
    readings = read_table(spark, sf_dir, "readings")
    in_first_load = col("received_at") < FIRST_LOAD_ENDS
    output_dir = create_scratch_folder(spark)
    alert_days.backfill(readings.filter(in_first_load), output_dir)
    alerts_before = OutputFolder(spark, output_dir).read(ALERTS)
    days_written = alert_days.backfill(readings.filter(~in_first_load), output_dir)
    return alert_days.compare(
        alerts_before, OutputFolder(spark, output_dir).read(ALERTS), days_written
    )


BACKFILL_ALERT_DAYS_SQL = f"""
SELECT *, bool_or(alerts_after > alerts_before) OVER (PARTITION BY event_date) AS day_written
FROM (
    SELECT station, {sql.EVENT_DATE} AS event_date,
        count(*) FILTER (epoch_us(received_at) < epoch_us(DATE '2024-03-11')) AS alerts_before,
        count(*) AS alerts_after
    FROM {sql.USABLE_READINGS} WHERE co < 55 GROUP BY ALL)
"""
