"""Event-time queries: watermarks, late readings and ordered release."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from plumewatch.analytics import lateness
from plumewatch.functions.conditions import is_usable
from plumewatch.operators import watermarks
from plumewatch.operators.sequences import rising_co_pattern
from plumewatch.plans import sql
from plumewatch.sources.replay import replay
from plumewatch.sources.tables import read_table
from plumewatch.storage.scratch import create_scratch_folder
from plumewatch.storage.sinks import ALERTS
from plumewatch.streaming import (
    live_watermark,
    ordered_release,
    sequences,
    station_order,
)


def assign_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings with a valid ``ts_ms``, adding it as an ``event_time`` timestamp."""
    valid_df = watermarks.with_event_time(read_table(spark, sf_dir, "readings"))
    return valid_df.select("reading_id", "ts_ms", "event_time")


ASSIGN_EVENT_TIME_SQL = f"""
SELECT reading_id, ts_ms, epoch_ms(ts_ms) AS event_time FROM readings WHERE {sql.HAS_VALID_TIMESTAMP}
"""


def ascending_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading's event time and per-sensor watermark. Invalid timestamps are logged."""
    readings = read_table(spark, sf_dir, "readings")
    watermarks.report_untimed(readings, create_scratch_folder(spark))
    return watermarks.with_sensor_watermark(readings).select(
        "reading_id", "sensor_id", "event_time", "watermark_ms", "is_late"
    )


ASCENDING_WATERMARK_SQL = f"""
SELECT *, coalesce(epoch_ms(event_time) <= watermark_ms, false) AS is_late
FROM (
    SELECT reading_id, sensor_id, epoch_ms(ts_ms) AS event_time, max(ts_ms) OVER (
        PARTITION BY sensor_id ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - 1 AS watermark_ms
    FROM readings WHERE {sql.HAS_VALID_TIMESTAMP})
"""


def drop_late_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop readings whose timestamp is invalid or older than a previous one from the same sensor."""
    readings = read_table(spark, sf_dir, "readings")
    watermarked = watermarks.with_sensor_watermark(readings)
    return watermarked.filter(~col("is_late")).select(*readings.columns)


DROP_LATE_EVENTS_SQL = f"""
SELECT * FROM readings WHERE {sql.HAS_VALID_TIMESTAMP}
QUALIFY ts_ms = max(ts_ms) OVER (PARTITION BY sensor_id ORDER BY reading_id)
"""


def merged_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading's station watermark and the slowest feed, which determines it."""
    readings = read_table(spark, sf_dir, "readings").filter(is_usable())
    return watermarks.with_station_watermark(readings).select(
        "reading_id", "station", "watermark_ms", "slowest_sensor_id", "is_late"
    )


_STATION_FEEDS = (
    f"(SELECT DISTINCT station, sensor_id AS feed FROM {sql.USABLE_READINGS})"
)
MERGED_WATERMARK_SQL = f"""
SELECT reading_id, station, progress - 1 AS watermark_ms,
    if(progress IS NULL, NULL, feed) AS slowest_sensor_id,
    coalesce(ts_ms < progress, false) AS is_late
FROM (
    SELECT *, max(if(sensor_id = feed, ts_ms, NULL)) OVER (PARTITION BY station, feed
        ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress
    FROM {sql.USABLE_READINGS} JOIN {_STATION_FEEDS} USING (station))
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY progress NULLS FIRST, feed) = 1
"""


def match_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream low-CO alerts, emitting them in event-time order as the station watermark advances."""
    output_dir = create_scratch_folder(spark)
    readings = read_table(spark, sf_dir, "readings").drop("received_at")
    feeds = station_order.get_expected_feeds(readings)
    replay(
        readings,
        "reading_id",
        lambda stream: ordered_release.start(stream, feeds, output_dir),
    )
    return ordered_release.finish(spark, output_dir).read(ALERTS)


MATCH_EVENT_TIME_SQL = f"""
SELECT reading_id, station, ts_ms, co,
    row_number() OVER (PARTITION BY station ORDER BY ts_ms, reading_id) AS alert_no
FROM readings JOIN ({MERGED_WATERMARK_SQL}) USING (reading_id, station)
WHERE NOT is_late AND co < 55
"""


def match_event_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect CO rising from raised through high to severe within three hours, without clearing."""
    output_dir = create_scratch_folder(spark)
    pattern = rising_co_pattern()
    readings = read_table(spark, sf_dir, "readings").drop("received_at")
    feeds = station_order.get_expected_feeds(readings)
    replay(
        readings,
        "reading_id",
        lambda stream: sequences.start(stream, feeds, output_dir, pattern),
    )
    matches = sequences.finish(spark, output_dir, pattern).read(sequences.MATCHES)
    return matches.select(
        col("raised.reading_id").alias("raised_id"),
        col("high.reading_id").alias("high_id"),
        col("severe.reading_id").alias("severe_id"),
        "station",
        col("raised.ts_ms").alias("start_ms"),
        col("severe.ts_ms").alias("end_ms"),
        col("severe.co").alias("severe_co"),
    )


MATCH_EVENT_SEQUENCE_SQL = f"""
WITH events AS MATERIALIZED (
    SELECT reading_id, station, ts_ms, co, row_number() OVER in_time AS place,
        count(*) FILTER (co <= 50) OVER in_time AS clearings
    FROM readings JOIN ({MERGED_WATERMARK_SQL}) USING (reading_id, station) WHERE NOT is_late
    WINDOW in_time AS (PARTITION BY station ORDER BY ts_ms, reading_id))
SELECT r.reading_id AS raised_id, h.reading_id AS high_id, s.reading_id AS severe_id, r.station,
    r.ts_ms AS start_ms, s.ts_ms AS end_ms, s.co AS severe_co
FROM (FROM events WHERE co > 50 AND co <= 120) r
ASOF JOIN (FROM events WHERE co > 120 AND co <= 200) h
    ON r.station = h.station AND r.place < h.place
ASOF JOIN (FROM events WHERE co > 200) s ON h.station = s.station AND h.place < s.place
WHERE s.ts_ms - r.ts_ms < 10800000 AND s.clearings = r.clearings
"""


def live_watermark_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the low-CO alerts that are on time under a global watermark updated every minute."""
    output_dir = create_scratch_folder(spark)
    readings = read_table(spark, sf_dir, "readings").drop("sensor_id")
    with_arrival_time = readings.withColumn("received_us", unix_micros("received_at"))
    replay(
        with_arrival_time, "received_us", partial(live_watermark.start, out=output_dir)
    )
    return live_watermark.finish(spark, output_dir).read(ALERTS).drop("feed_no")


LIVE_WATERMARK_ALERTS_SQL = f"""
SELECT reading_id, station, ts_ms, co,
    printf('Low CO Alert: %f, Station Name: %s', co, station) AS alert
FROM {sql.USABLE_READINGS} WHERE ts_ms <= epoch_us(received_at) // 1000 + 600000
QUALIFY co < 55 AND ts_ms + 600000 >= coalesce(max(ts_ms) OVER (
    ORDER BY floor(epoch_us(received_at) / 60e6) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), 0)
"""


def lateness_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the readings and alerts that would be dropped for each watermark delay and scope."""
    return lateness.sweep_watermark_delays(read_table(spark, sf_dir, "readings"))


LATENESS_SWEEP_SQL = f"""
WITH lags AS (
    SELECT co, MAP {{
        'sensor': max(ts_ms) OVER (PARTITION BY sensor_id ORDER BY reading_id) - ts_ms,
        'station': max(ts_ms) OVER (PARTITION BY station ORDER BY reading_id) - ts_ms,
        'network': max(ts_ms) OVER (ORDER BY reading_id) - ts_ms}} AS lag_ms
    FROM {sql.USABLE_READINGS} WHERE ts_ms * 1000 <= epoch_us(received_at)),
choices AS (
    SELECT progress_scope, unnest([0, 60000, 600000, 3600000, 21600000, 86400000]) AS delay_ms
    FROM (SELECT unnest(['sensor', 'station', 'network']) AS progress_scope))
SELECT progress_scope, delay_ms::BIGINT AS delay_ms, count(co) AS late_count,
    count(*) FILTER (co < 55) AS lost_alerts
FROM choices LEFT JOIN lags ON lag_ms[progress_scope] > delay_ms GROUP BY ALL
"""


def alert_release_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how long ordered release buffers each low-CO alert waiting for the slowest feed."""
    return lateness.compute_release_delays(read_table(spark, sf_dir, "readings"))


ALERT_RELEASE_DELAY_SQL = f"""
WITH passes AS (
    SELECT a.reading_id, a.station, a.received_at, feed, min(b.reading_id) AS passed_by
    FROM {sql.USABLE_READINGS} a JOIN {_STATION_FEEDS} USING (station)
    LEFT JOIN {sql.USABLE_READINGS} b ON b.station = a.station AND b.sensor_id = feed AND b.ts_ms > a.ts_ms
    WHERE a.co < 55 GROUP BY ALL),
releases AS (
    SELECT reading_id, station, received_at,
        if(count(passed_by) = count(*), max(passed_by), NULL) AS released_by
    FROM passes GROUP BY ALL)
SELECT a.reading_id, a.station, released_by,
    epoch_us(b.received_at) // 1000 - epoch_us(a.received_at) // 1000 AS wait_ms
FROM releases a LEFT JOIN readings b ON b.reading_id = released_by
WHERE released_by IS NULL OR released_by > a.reading_id
"""
