"""Queries that run the alerting jobs end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumewatch.jobs import (
    configured_alerts,
    echo_readings,
    follow_files,
    high_co_per_feed,
    live_feed_alerts,
    low_co_batch,
    low_co_directories,
    low_co_event_time,
    low_co_unkeyed,
)
from plumewatch.operators.feeds import filter_by_layout
from plumewatch.plans import sql
from plumewatch.sources.replay import replay
from plumewatch.sources.tables import read_table, read_tables, stream_table
from plumewatch.storage.output import OutputFolder
from plumewatch.storage.scratch import create_scratch_folder
from plumewatch.storage.sinks import ALERTS


def job_echo_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each CO-first feed line as a reading, using the default record if it is malformed."""
    output_dir = create_scratch_folder(spark)
    feeds = read_table(spark, sf_dir, "feeds")
    lines = stream_table(spark, sf_dir, "feed_lines")
    echo_readings.start(feeds, lines, output_dir).awaitTermination()
    return OutputFolder(spark, output_dir).read(echo_readings.READINGS_TABLE)


JOB_ECHO_READINGS_SQL = f"""
SELECT *, 'station name: ' || station || ', carbon monoxide: ' || {sql.format_double("co")} AS message
FROM (
    SELECT feed_id, byte_offset, if(is_valid, station, '') AS station,
        if(is_valid, co, 0)::DOUBLE AS co, if(is_valid, ts_ms, 0) AS ts_ms
    FROM {sql.typed_feed_lines("BIGINT")} WHERE layout = 'co_first')
"""


def job_follow_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tail the station files, emitting each line once and again if its file is rewritten."""
    output_dir = create_scratch_folder(spark)
    files, folders = read_tables(spark, sf_dir, "dropped_files", "watched_folders")
    replay(
        files, "drop_id", lambda stream: follow_files.start(stream, folders, output_dir)
    )
    return (
        follow_files.finish(folders, output_dir)
        .read(echo_readings.READINGS_TABLE)
        .drop("message")
    )


_GENERATIONS = f"""(
    SELECT *, count(*) FILTER (has_grown IS NOT true) OVER so_far AS generation,
        len(regexp_extract_all(file_text, '\\r\\n|\\r|\\n')) AS ended
    FROM (
        SELECT *, starts_with(file_text, lag(file_text) OVER path) AS has_grown
        FROM {sql.READABLE_FILES} JOIN watched_folders USING (folder)
        WINDOW path AS (PARTITION BY folder, file_name ORDER BY drop_id))
    WINDOW so_far AS (PARTITION BY folder, file_name ORDER BY drop_id))"""
JOB_FOLLOW_FILES_SQL = f"""
SELECT folder, file_name, generation, line_no,
    coalesce(min(drop_id) FILTER (line_no <= ended), max(drop_id)) AS drop_id,
    arg_max(if(is_valid, station, ''), drop_id) AS station,
    arg_max(if(is_valid, co, 0)::DOUBLE, drop_id) AS co,
    arg_max(if(is_valid, ts_ms, 0), drop_id) AS ts_ms
FROM {sql.typed_lines(sql.explode_file_lines(_GENERATIONS), co_field=1, co_type="BIGINT")} GROUP BY ALL
"""

_TRACKED_LINES = f"""(
SELECT *, row_number() OVER earlier AS line_no,
    is_valid AND coalesce(ts_ms < max(if(is_valid, ts_ms, NULL)) OVER earlier, false) AS is_late
FROM {sql.typed_feed_lines("BIGINT", "replace(raw_line, '//s', '')")} WHERE layout = 'co_first'
WINDOW earlier AS (PARTITION BY feed_id ORDER BY byte_offset))"""


def job_low_co_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert on CO below 55 in CO-first feeds, dropping late lines and ordering per station."""
    feeds, lines = read_tables(spark, sf_dir, "feeds", "feed_lines")
    return low_co_event_time.run(feeds, lines, create_scratch_folder(spark)).read(
        ALERTS
    )


JOB_LOW_CO_EVENT_TIME_SQL = f"""
SELECT feed_id, byte_offset, station, co::DOUBLE AS co, ts_ms,
    row_number() OVER (PARTITION BY station ORDER BY ts_ms, feed_id, byte_offset) AS alert_no,
    printf('Low CO Alert: %f, Station Name: %s', co::DOUBLE, station) AS alert
FROM {_TRACKED_LINES} WHERE is_valid AND NOT is_late AND co < 55
"""


def job_live_feed_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream feed lines and return each event-time alert with the offset it was emitted at."""
    feeds, lines = read_tables(spark, sf_dir, "feeds", "feed_lines")
    return live_feed_alerts.run(feeds, lines, create_scratch_folder(spark)).read(ALERTS)


JOB_LIVE_FEED_ALERTS_SQL = f"""
WITH alerts AS MATERIALIZED ({JOB_LOW_CO_EVENT_TIME_SQL}),
passes AS (
    SELECT a.feed_id, a.byte_offset, coalesce(
        min(t.byte_offset) FILTER (t.is_valid AND t.ts_ms > a.ts_ms), max(t.byte_offset)) AS passed
    FROM alerts a JOIN {_TRACKED_LINES} t USING (station)
    GROUP BY a.feed_id, a.byte_offset, t.feed_id)
SELECT feed_id, byte_offset, station, co, ts_ms, max(passed) AS released_offset, alert_no, alert
FROM alerts JOIN passes USING (feed_id, byte_offset) GROUP BY ALL
"""


def reject_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines rejected by the event-time job, with their feed and line number."""
    feeds, lines = read_tables(spark, sf_dir, "feeds", "feed_lines")
    output = low_co_event_time.report_rejects(
        feeds, lines, create_scratch_folder(spark)
    )
    return output.read(low_co_event_time.REJECTS_TABLE)


REJECT_REPORT_SQL = f"""
SELECT feed_id, line_no, station, raw_line,
    station || ' - Error with line number: ' || line_no AS message
FROM {_TRACKED_LINES} WHERE NOT is_valid
"""


def feed_line_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the event-time job's total, rejected, late and alerting lines per CO-first feed."""
    feeds, lines = read_tables(spark, sf_dir, "feeds", "feed_lines")
    feeds = filter_by_layout(feeds, "co_first")
    return low_co_event_time.count_feed_lines(
        feeds, low_co_event_time.parse_and_flag_late_lines(feeds, lines)
    )


FEED_LINE_COUNTS_SQL = f"""
SELECT feed_id, f.station, count(line_no) AS line_count,
    count(*) FILTER (NOT is_valid) AS rejected_count, count(*) FILTER (is_late) AS late_count,
    count(*) FILTER (is_valid AND NOT is_late AND co < 55) AS alert_count,
    f.station || ' - Number of lines processed: ' || count(line_no) AS message
FROM feeds f LEFT JOIN {_TRACKED_LINES} USING (feed_id)
WHERE f.layout = 'co_first' GROUP BY feed_id, f.station
"""


def job_high_co_per_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert on CO above 50 in each CO-first feed, stopping at its first truncated line."""
    feeds, lines = read_tables(spark, sf_dir, "feeds", "feed_lines")
    output = high_co_per_feed.run(feeds, lines, create_scratch_folder(spark))
    return output.read(ALERTS).drop("feed_bucket")


JOB_HIGH_CO_PER_FEED_SQL = f"""
SELECT feed_id, byte_offset, station, co, ts_ms,
    'Station alert - CO: ' || co || ', Name: ' || station AS alert
FROM {sql.typed_feed_lines()} WHERE layout = 'co_first'
QUALIFY is_valid AND co > 50 AND station <> '' AND NOT bool_or(
    regexp_full_match(raw_line, ',+') OR co IS NOT NULL AND {sql.IS_SHORT}
) OVER (PARTITION BY feed_id ORDER BY byte_offset)
"""


def job_low_co_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert on CO below 100 in time-first files, skipping files where a line has too few fields."""
    feeds, lines = read_tables(spark, sf_dir, "feeds", "feed_lines")
    return low_co_batch.run(feeds, lines, create_scratch_folder(spark)).read(ALERTS)


JOB_LOW_CO_BATCH_SQL = f"""
SELECT feed_id, byte_offset, station, co,
    'Pollution Alert: ' || station || ', carbon: ' || co AS alert
FROM {sql.typed_feed_lines()} WHERE layout = 'time_first' AND co < 100
    AND file_id NOT IN (SELECT file_id FROM feed_lines WHERE {sql.IS_SHORT})
"""


def job_low_co_directories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return typed alerts for CO below 120 from every file version in the station folders."""
    output_dir = create_scratch_folder(spark)
    files = stream_table(spark, sf_dir, "dropped_files")
    folders = read_table(spark, sf_dir, "watched_folders")
    low_co_directories.start(files, folders, output_dir).awaitTermination()
    return OutputFolder(spark, output_dir).read(ALERTS)


_WATCHED_FILES = (
    f"dropped_files JOIN watched_folders USING (folder) WHERE NOT {sql.IS_HIDDEN}"
)
JOB_LOW_CO_DIRECTORIES_SQL = f"""
SELECT drop_id, line_no, if(is_valid, station, '') AS station, if(is_valid, ts_ms, 0) AS ts_ms,
    if(is_valid, co, 0)::BIGINT AS alert_id
FROM {sql.typed_lines(sql.explode_file_lines(_WATCHED_FILES), co_field=1)}
QUALIFY alert_id < 120 AND NOT bool_or({sql.IS_SHORT}) OVER (PARTITION BY drop_id ORDER BY line_no)
"""


def job_low_co_unkeyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alert on CO below 200, parsed as a double, in the first version of each file."""
    output_dir = create_scratch_folder(spark)
    files = read_table(spark, sf_dir, "dropped_files")
    replay(files, "drop_id", lambda stream: low_co_unkeyed.start(stream, output_dir))
    return OutputFolder(spark, output_dir).read(ALERTS)


_FIRST_VERSIONS = f"""dropped_files WHERE NOT {sql.IS_HIDDEN}
    QUALIFY drop_id = min(drop_id) OVER (PARTITION BY folder, file_name)"""
JOB_LOW_CO_UNKEYED_SQL = f"""
SELECT *, 'Low pollution alert: ' || {sql.format_double("co")} AS alert
FROM (
    SELECT drop_id, line_no, if(is_valid, co, 0) AS co, if(is_valid, ts_ms, 0) AS ts_ms
    FROM {sql.typed_lines(sql.explode_file_lines(_FIRST_VERSIONS), co_field=1, co_type="DOUBLE")})
WHERE co < 200
"""


def job_configured_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all rules to all feeds and aggregate the alerts by station and rule."""
    feeds, lines, rules = read_tables(
        spark, sf_dir, "feeds", "feed_lines", "alert_rules"
    )
    output = configured_alerts.run(feeds, lines, rules, create_scratch_folder(spark))
    return configured_alerts.summarize(output)


JOB_CONFIGURED_ALERTS_SQL = f"""
SELECT station, rule_id, count(*) AS alert_count, count(DISTINCT feed_id) AS feed_count,
    min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM {sql.typed_feed_lines()} JOIN alert_rules ON is_valid AND {sql.RULE_MATCHES} GROUP BY ALL
"""
