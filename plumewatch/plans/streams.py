"""Queries that run the stateful streaming jobs over entire stored tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumewatch.plans import sql
from plumewatch.sources.replay import replay
from plumewatch.sources.tables import read_table, stream_table
from plumewatch.storage.output import OutputFolder
from plumewatch.storage.scratch import create_scratch_folder
from plumewatch.storage.sinks import ALERTS
from plumewatch.streaming import (
    alarms,
    alert_history,
    confirmed_alerts,
    cooldown,
    file_changes,
    first_alerts,
    sessions,
    silences,
    summaries,
)

_EVENT = ("station", "co", "ts_ms")


def _replay_readings(
    spark: SparkSession,
    sf_dir: str,
    start: Callable[[DataFrame, str], StreamingQuery],
    *columns: str,
) -> OutputFolder:
    """Replay readings through a streaming job in arrival order, copying only required columns."""
    out = create_scratch_folder(spark)
    readings = read_table(spark, sf_dir, "readings").select("reading_id", *columns)
    replay(readings, "reading_id", lambda stream: start(stream, out))
    return OutputFolder(spark, out)


def watch_file_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each file version as new, appended, rewritten, unchanged, hidden or unreadable."""
    out = create_scratch_folder(spark)
    files = read_table(spark, sf_dir, "dropped_files")
    replay(files, "drop_id", lambda stream: file_changes.start(stream, out))
    changes = OutputFolder(spark, out).read(file_changes.CHANGES)
    return changes.select("drop_id", "version_no", "status", "text_bytes")


WATCH_FILE_CHANGES_SQL = f"""
SELECT drop_id, version_no,
    CASE WHEN {sql.IS_HIDDEN} THEN 'hidden' WHEN file_text IS NULL THEN 'unreadable'
        WHEN previous IS NULL THEN 'new' WHEN file_text = previous THEN 'unchanged'
        WHEN starts_with(file_text, previous) THEN 'appended' ELSE 'rewritten' END AS status,
    strlen(file_text) AS text_bytes
FROM (
    SELECT *, row_number() OVER path AS version_no,
        lag(file_text IGNORE NULLS) OVER path AS previous
    FROM dropped_files WINDOW path AS (PARTITION BY folder, file_name ORDER BY drop_id))
"""


def stream_folder_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count file versions, lines and malformed lines per folder and day."""
    out = create_scratch_folder(spark)
    files = stream_table(spark, sf_dir, "dropped_files")
    summaries.start_folder_health(files, out).awaitTermination()
    return summaries.read_folder_health(OutputFolder(spark, out))


STREAM_FOLDER_HEALTH_SQL = f"""
SELECT f.folder, make_timestamp(epoch_us(f.modified_at))::DATE AS drop_date,
    count(DISTINCT drop_id) AS version_count,
    count(*) FILTER (file_text IS NULL) AS unreadable_count, count(line_no) AS line_count,
    count(*) FILTER (NOT is_valid) AS bad_count, max(ts_ms) FILTER (is_valid) AS newest_ts_ms
FROM dropped_files f
LEFT JOIN {sql.typed_lines(sql.explode_file_lines("dropped_files"), co_field=1)} USING (drop_id, file_name)
WHERE NOT {sql.IS_HIDDEN} GROUP BY ALL
"""


def stream_hourly_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate CO statistics and alert counts per station and hour, including late data."""
    output = _replay_readings(spark, sf_dir, summaries.start_hourly_summary, *_EVENT)
    return summaries.read_hourly_summary(output)


STREAM_HOURLY_SUMMARY_SQL = f"""
SELECT station, ts_ms // 3600000 * 3600000 AS hour_ms, count(*) AS reading_count,
    count(*) FILTER (co < 55) AS low_alerts, count(*) FILTER (co > 50) AS high_alerts,
    min(co) AS min_co, max(co) AS max_co, avg(co) AS mean_co
FROM {sql.USABLE_READINGS} GROUP BY ALL
"""


def stream_station_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest reading, last high-CO alert time and running counts for each station."""
    output = _replay_readings(spark, sf_dir, summaries.start_station_status, *_EVENT)
    return summaries.read_station_status(output)


STREAM_STATION_STATUS_SQL = f"""
SELECT station, reading_id, ts_ms, co, co > 50 AS is_high, count(*) OVER s AS reading_count,
    count(*) FILTER (co > 50) OVER s AS high_alerts,
    max(ts_ms) FILTER (co > 50) OVER s AS last_high_ms
FROM {sql.USABLE_READINGS} WINDOW s AS (PARTITION BY station)
QUALIFY row_number() OVER (PARTITION BY station ORDER BY ts_ms DESC, reading_id DESC) = 1
"""


def stream_first_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate low-CO alerts by sensor and event time, keeping the first to arrive."""
    output = _replay_readings(spark, sf_dir, first_alerts.start, "sensor_id", *_EVENT)
    return output.read(ALERTS).drop("event_date")


STREAM_FIRST_ALERTS_SQL = f"""
SELECT sensor_id, ts_ms, reading_id, station, co FROM {sql.USABLE_READINGS} WHERE co < 55
QUALIFY reading_id = min(reading_id) OVER (PARTITION BY sensor_id, ts_ms)
"""


def stream_alert_cooldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Throttle high-CO alerts to one per hour per station, counting suppressed alerts between."""
    output = _replay_readings(spark, sf_dir, cooldown.start, "received_at", *_EVENT)
    return output.read(ALERTS).drop("match_no")


STREAM_ALERT_COOLDOWN_SQL = f"""
WITH RECURSIVE matches AS MATERIALIZED (
    SELECT *, epoch_us(received_at) AS received_us,
        row_number() OVER (PARTITION BY station ORDER BY reading_id) AS match_no
    FROM {sql.USABLE_READINGS} WHERE co > 50),
sent AS (
    SELECT station, match_no, received_us, 0::BIGINT AS suppressed_before
    FROM matches WHERE match_no = 1
    UNION ALL
    SELECT s.station, min(m.match_no), arg_min(m.received_us, m.match_no),
        min(m.match_no) - s.match_no - 1
    FROM sent s JOIN matches m ON m.station = s.station AND m.match_no > s.match_no
        AND m.received_us >= s.received_us + 3600000000
    GROUP BY s.station, s.match_no)
SELECT reading_id, station, co, received_at, suppressed_before
FROM sent JOIN matches USING (station, match_no)
"""


def stream_alarm_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's alarm state transitions: raised at CO >= 55, cleared at CO <= 50."""
    return _replay_readings(spark, sf_dir, alarms.start, *_EVENT).read(alarms.CHANGES)


STREAM_ALARM_STATE_SQL = f"""
WITH on_time AS (
    SELECT * FROM {sql.USABLE_READINGS}
    QUALIFY ts_ms = max(ts_ms) OVER (PARTITION BY station ORDER BY reading_id)),
changes AS (
    SELECT reading_id, station, ts_ms, co, if(co >= 55, 'raised', 'cleared') AS new_state
    FROM on_time WHERE co >= 55 OR co <= 50
    QUALIFY (co >= 55) <> lag(co >= 55, 1, false) OVER (PARTITION BY station ORDER BY reading_id))
SELECT *, row_number() OVER (PARTITION BY station ORDER BY reading_id) AS change_no FROM changes
"""


def stream_alert_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each station's low-CO alerts with a maximum gap of one hour."""
    return sessions.read_sessions(
        _replay_readings(spark, sf_dir, sessions.start, *_EVENT)
    )


STREAM_ALERT_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY station ORDER BY ts_ms) AS gap
    FROM {sql.USABLE_READINGS} WHERE co < 55),
numbered AS (
    SELECT *, count(*) FILTER (gap > 3600000) OVER (PARTITION BY station ORDER BY ts_ms) AS number
    FROM gaps)
SELECT station, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS alert_count,
    min(co) AS min_co
FROM numbered GROUP BY station, number
"""


def stream_silent_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps of over two hours in each sensor's arrival times, including ongoing gaps."""
    output = _replay_readings(spark, sf_dir, silences.start, "sensor_id", "received_at")
    return silences.read_silences(output)


STREAM_SILENT_SENSORS_SQL = """
SELECT sensor_id, received_at AS silent_from,
    lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS resumed_at
FROM readings
QUALIFY epoch_us(coalesce(resumed_at, max(received_at) OVER ())) - epoch_us(received_at) > 7200e6
"""


def stream_confirmed_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return high-CO alerts confirmed by the station's analyser within 15 minutes."""
    out = create_scratch_folder(spark)
    streams = (
        stream_table(spark, sf_dir, name) for name in ("readings", "observations")
    )
    confirmed_alerts.start(*streams, out).awaitTermination()
    return OutputFolder(spark, out).read(ALERTS)


STREAM_CONFIRMED_ALERTS_SQL = f"""
SELECT reading_id, station, ts_ms, co FROM {sql.USABLE_READINGS} WHERE co > 50 AND EXISTS (
    SELECT 1 FROM observations WHERE station_id = station AND carbon_monoxide > 50
        AND time_interval BETWEEN ts_ms::HUGEINT - 900000 AND ts_ms::HUGEINT + 900000)
"""


def compact_alert_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize low-CO alerts per station and day from the compacted alert history.

    Individual alerts are retained for the last week only.
    """
    start = partial(alert_history.start, batches_per_upkeep=1)
    output = _replay_readings(spark, sf_dir, start, "received_at", *_EVENT)
    return alert_history.read_history(output)


COMPACT_ALERT_HISTORY_SQL = f"""
SELECT station, event_date, count(*) AS alert_count, min(co) AS min_co, count(*) FILTER (
    event_date > (SELECT make_timestamp(epoch_us(max(received_at)))::DATE - 7 FROM readings)
) AS kept_count
FROM (SELECT *, {sql.EVENT_DATE} AS event_date FROM {sql.USABLE_READINGS} WHERE co < 55)
GROUP BY station, event_date
"""
