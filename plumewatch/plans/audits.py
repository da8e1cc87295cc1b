"""Data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumewatch.audits import clocks, copies, feeds, station_names
from plumewatch.plans import sql
from plumewatch.sources.tables import read_table, read_tables


def require_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each file's lines with too few fields, which would fail a strict job."""
    return feeds.find_short_lines(read_table(spark, sf_dir, "feed_lines"))


REQUIRE_FIELDS_SQL = f"""
SELECT file_id, count(*) AS line_count, count(*) FILTER (is_short) AS short_count,
    min(line_no) FILTER (is_short) AS first_short_line_no,
    arg_min(raw_line, line_no) FILTER (is_short) AS first_short_line,
    NOT bool_or(is_short) AS loadable
FROM (
    SELECT *, {sql.IS_SHORT} AS is_short,
        row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) AS line_no
    FROM feed_lines)
GROUP BY file_id
"""


def feed_manifest_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each file's status in the feed manifest: missing, unlisted, repeated, shared, etc."""
    return feeds.check_manifest(*read_tables(spark, sf_dir, "feeds", "feed_lines"))


FEED_MANIFEST_AUDIT_SQL = """
SELECT file_id, count(feed_id) AS feed_count, count(DISTINCT station) AS station_count,
    coalesce(any_value(lines), 0) AS line_count,
    CASE WHEN line_count = 0 THEN 'missing' WHEN feed_count = 0 THEN 'unlisted'
        WHEN count(DISTINCT layout) > 1 OR bool_or(layout NOT IN ('co_first', 'time_first'))
            THEN 'bad_layout'
        WHEN feed_count > station_count THEN 'repeated' WHEN station_count > 1 THEN 'shared'
        ELSE 'ok' END AS status
FROM feeds
FULL JOIN (SELECT file_id, count(*) AS lines FROM feed_lines GROUP BY file_id) USING (file_id)
GROUP BY file_id
"""


def detect_file_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each feed's field order from its lines and flag mismatches with the declared layout."""
    return feeds.detect_layouts(*read_tables(spark, sf_dir, "feeds", "feed_lines"))


DETECT_FILE_LAYOUT_SQL = f"""
SELECT feed_id, count(*) FILTER (co < ts_ms) AS co_first_votes,
    count(*) FILTER (co > ts_ms) AS time_first_votes,
    CASE sign(co_first_votes - time_first_votes)
        WHEN 1 THEN 'co_first' WHEN -1 THEN 'time_first' ELSE 'unknown' END AS detected_layout,
    detected_layout NOT IN ('unknown', layout) AS mismatch
FROM feeds LEFT JOIN {sql.typed_lines("feed_lines", co_field=0, co_type="BIGINT")} USING (file_id)
GROUP BY feed_id, layout
"""


def bad_line_policy_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count alerts per time-first feed under each policy for handling malformed lines."""
    return feeds.compare_bad_line_policies(
        *read_tables(spark, sf_dir, "feeds", "feed_lines")
    )


BAD_LINE_POLICY_AUDIT_SQL = f"""
SELECT feed_id, count(raw_line) AS line_count,
    count(*) FILTER (is_valid AND co < 120) AS alerts_if_skipped,
    count(*) FILTER (NOT is_valid OR co < 120) AS alerts_if_defaulted,
    count(*) FILTER ((NOT is_valid OR co < 120) AND NOT is_stopped) AS alerts_if_stopped
FROM feeds LEFT JOIN (
    SELECT *, bool_or({sql.IS_SHORT}) OVER (PARTITION BY file_id ORDER BY byte_offset) AS is_stopped
    FROM {sql.typed_lines("feed_lines", co_field=1)}) USING (file_id)
WHERE layout = 'time_first' GROUP BY feed_id
"""


def frequent_reject_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the patterns that account for at least one percent of all malformed lines."""
    return feeds.find_frequent_bad_line_patterns(
        read_table(spark, sf_dir, "feed_lines")
    )


FREQUENT_REJECT_SHAPES_SQL = f"""
SELECT regexp_replace(regexp_extract(raw_line, '^[^,]*(,[^,]*)?'), '[0-9]+', '9', 'g')
    AS line_shape, count(*) AS line_estimate
FROM {sql.typed_lines("feed_lines", co_field=0, co_type="BIGINT")} WHERE NOT is_valid
GROUP BY line_shape QUALIFY 100 * line_estimate >= sum(count(*)) OVER ()
"""


def duplicate_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files delivered with identical lines under multiple paths."""
    return copies.find_duplicate_files(read_table(spark, sf_dir, "dropped_files"))


DUPLICATE_FILES_SQL = f"""
SELECT drop_id, folder, file_name, min(drop_id) OVER (PARTITION BY content) AS original_drop_id,
    count(*) OVER (PARTITION BY content) AS group_size
FROM (
    SELECT drop_id, folder, file_name, list(raw_line ORDER BY line_no) AS content
    FROM {sql.explode_file_lines(sql.LATEST_READABLE_FILES)} GROUP BY ALL)
QUALIFY group_size > 1
"""


def shared_source_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group stations connected by shared source files, whose alerts are not independent."""
    return copies.group_stations_by_shared_files(read_table(spark, sf_dir, "feeds"))


SHARED_SOURCE_GROUPS_SQL = """
WITH RECURSIVE named AS (SELECT * FROM feeds WHERE station <> ''),
linked AS (
    SELECT station, station AS other FROM named
    UNION
    SELECT linked.station, b.station
    FROM linked JOIN named a ON a.station = other JOIN named b USING (file_id))
SELECT linked.station, min(feed_id) AS group_feed_id, count(DISTINCT other) AS station_count,
    count(DISTINCT file_id) AS file_count
FROM linked JOIN named ON named.station = other GROUP BY ALL
"""


def station_name_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest the closest registered name for each unregistered station name in the readings."""
    return station_names.suggest_name_corrections(
        *read_tables(spark, sf_dir, "readings", "stations")
    )


def sensor_clock_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each sensor's faulty timestamps and the valid readings they cause to be marked late."""
    return clocks.find_clock_faults(read_table(spark, sf_dir, "readings"))


SENSOR_CLOCK_AUDIT_SQL = f"""
WITH marked AS (
    SELECT *, epoch_us(received_at) // 1000 AS arrival, {sql.HAS_VALID_TIMESTAMP} AS is_timed,
        is_timed AND ts_ms <= arrival + 600000 AS is_sound
    FROM readings),
tracked AS (
    SELECT *, is_sound AND ts_ms < max(ts_ms) FILTER (is_timed) OVER so_far AS is_late,
        ts_ms = max(ts_ms) FILTER (is_sound) OVER so_far AS is_newest_sound
    FROM marked WINDOW so_far AS (PARTITION BY sensor_id ORDER BY reading_id))
SELECT sensor_id, count(*) AS reading_count,
    count(*) FILTER (coalesce(ts_ms, 0) <= 0) AS no_time_count,
    count(*) FILTER (least(abs(ts_ms * 1e3 - arrival), abs(ts_ms / 1e3 - arrival)) <= 30 * 864e5)
        AS wrong_unit_count,
    count(*) FILTER (is_timed AND NOT is_sound) AS ahead_count,
    count(*) FILTER (is_late) AS late_count,
    count(*) FILTER (is_late AND is_newest_sound) AS overtaken_count
FROM tracked GROUP BY sensor_id
"""
