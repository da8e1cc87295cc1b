"""Alerts and reports over the typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumewatch.analytics import (
    exposure,
    lookups,
    neighbours,
    rankings,
    rule_reports,
    runs,
    threshold_choice,
)
from plumewatch.plans import sql
from plumewatch.sources.tables import read_table, read_tables
from plumewatch.storage.scratch import create_scratch_folder


def rule_set_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count matches by rule, station and day, and report the most extreme CO value."""
    return rule_reports.count_daily_matches(
        *read_tables(spark, sf_dir, "readings", "alert_rules")
    )


RULE_SET_DAILY_COUNTS_SQL = f"""
SELECT rule_id, station, event_date, count(*) AS match_count, reading_count,
    first(co ORDER BY if(comparison = '<', co, -co)) AS worst_co,
    first(ts_ms ORDER BY if(comparison = '<', co, -co), ts_ms) AS worst_ts_ms
FROM (
    SELECT *, {sql.EVENT_DATE} AS event_date,
        count(*) OVER (PARTITION BY station, {sql.EVENT_DATE}) AS reading_count
    FROM {sql.USABLE_READINGS})
JOIN alert_rules ON {sql.RULE_MATCHES} GROUP BY ALL
"""


def approx_alerting_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct stations that trigger each rule, per day and overall."""
    readings, rules = read_tables(spark, sf_dir, "readings", "alert_rules")
    output = rule_reports.store_daily_sketches(
        readings, rules, create_scratch_folder(spark)
    )
    return rule_reports.estimate_alerting_stations(output)


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the alerts that each threshold from 0 to 300 would have raised per station."""
    return threshold_choice.sweep_thresholds(read_table(spark, sf_dir, "readings"))


THRESHOLD_SWEEP_SQL = f"""
SELECT station, threshold, count(*) FILTER (co < threshold) AS below_count,
    count(*) FILTER (co > threshold) AS above_count,
    count(DISTINCT {sql.EVENT_DATE}) FILTER (co > threshold) AS days_above
FROM (SELECT *, unnest(range(0, 301, 5))::INT AS threshold FROM {sql.USABLE_READINGS}) GROUP BY ALL
"""


def approx_co_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate CO percentiles (5th to 99th) for each station."""
    return threshold_choice.estimate_percentiles(read_table(spark, sf_dir, "readings"))


def station_limit_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings that exceed their station's limit as of the event time."""
    return lookups.find_limit_exceedances(
        *read_tables(spark, sf_dir, "readings", "limit_changes")
    )


STATION_LIMIT_ALERTS_SQL = f"""
SELECT reading_id, r.station, ts_ms, co,
    if(co_limit IS NULL OR isnan(co_limit), 50, co_limit) AS applied_limit, change_id
FROM {sql.USABLE_READINGS} r LEFT JOIN limit_changes c ON c.station = r.station AND valid_from_ms <= ts_ms
QUALIFY co > applied_limit AND 1 = row_number() OVER (
    PARTITION BY reading_id ORDER BY valid_from_ms DESC, change_id DESC)
"""


def nearest_observation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each high-CO alert to its station's nearest analyser observation within 30 minutes."""
    return lookups.join_nearest_observations(
        *read_tables(spark, sf_dir, "readings", "observations")
    )


NEAREST_OBSERVATION_SQL = f"""
SELECT reading_id, station, co, time_interval AS observed_ms, carbon_monoxide AS observed_co,
    carbon_monoxide > 50 AS agrees
FROM {sql.USABLE_READINGS} LEFT JOIN observations ON station_id = station AND carbon_monoxide IS NOT NULL
    AND abs(time_interval::HUGEINT - ts_ms) <= 1800000
WHERE co > 50
QUALIFY 1 = row_number() OVER (
    PARTITION BY reading_id ORDER BY abs(time_interval - ts_ms), time_interval, carbon_monoxide)
"""


def alert_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of consecutive high-CO alerts per station, with start, peak and time cleared."""
    return runs.find_high_co_episodes(read_table(spark, sf_dir, "readings"))


ALERT_EPISODES_SQL = f"""
SELECT first(reading_id ORDER BY ts_ms, reading_id) AS first_reading_id, station,
    min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS alert_count, max(co) AS peak_co,
    last(next_ms ORDER BY ts_ms, reading_id) AS cleared_ms
FROM (
    SELECT *, count(*) FILTER (co <= 50) OVER w AS clearings, lead(ts_ms) OVER w AS next_ms
    FROM {sql.USABLE_READINGS} WINDOW w AS (PARTITION BY station ORDER BY ts_ms, reading_id))
WHERE co > 50 GROUP BY station, clearings
"""


def stuck_sensor_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of at least six consecutive identical values from the same sensor."""
    return runs.find_stuck_runs(read_table(spark, sf_dir, "readings"))


STUCK_SENSOR_RUNS_SQL = f"""
WITH kept AS (
    SELECT * FROM readings WHERE isfinite(co) AND {sql.HAS_VALID_TIMESTAMP}
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY sensor_id, ts_ms))
SELECT sensor_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, co, count(*) AS reading_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms)
        - row_number() OVER (PARTITION BY sensor_id, co ORDER BY ts_ms) AS run
    FROM kept)
GROUP BY sensor_id, co, run HAVING count(*) >= 6
"""


def rapid_rise_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings with CO more than 50 above their station's minimum in the preceding hour."""
    return exposure.find_rapid_rises(read_table(spark, sf_dir, "readings"))


RAPID_RISE_ALERTS_SQL = f"""
SELECT reading_id, station, ts_ms, co, low.co AS low_co, -low.age AS low_ts_ms
FROM (
    SELECT *, min({{'co': co, 'age': -ts_ms}}) OVER (PARTITION BY station ORDER BY ts_ms
        RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING) AS low
    FROM {sql.USABLE_READINGS})
WHERE co - low.co > 50
"""


def rolling_eight_hour_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading with its station's trailing eight-hour mean CO and alert count."""
    return exposure.compute_rolling_mean(read_table(spark, sf_dir, "readings"))


ROLLING_EIGHT_HOUR_MEAN_SQL = f"""
SELECT reading_id, station, ts_ms, count(*) OVER w AS window_count,
    count(*) FILTER (co > 50) OVER w AS high_count, avg(co) OVER w AS mean_co
FROM {sql.USABLE_READINGS}
WINDOW w AS (PARTITION BY station ORDER BY ts_ms RANGE BETWEEN 28799999 PRECEDING AND CURRENT ROW)
"""

_STEPS = f"""(
SELECT *, lead(ts_ms) OVER w AS next_ms, lead(co) OVER w AS next_co
FROM (SELECT station, ts_ms, arg_max(co, reading_id) AS co FROM {sql.USABLE_READINGS} GROUP BY ALL)
WINDOW w AS (PARTITION BY station ORDER BY ts_ms))"""


def time_above_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the time spent in the high and low CO bands per station and day."""
    return exposure.compute_time_in_bands(read_table(spark, sf_dir, "readings"))


TIME_ABOVE_THRESHOLD_SQL = f"""
WITH spans AS (
    SELECT *, least(next_ms, ts_ms + 3600000) AS end_ms,
        (ts_ms // 86400000 + 1) * 86400000 AS midnight
    FROM {_STEPS}),
parts AS (
    SELECT station, co, ts_ms, least(end_ms, midnight) - ts_ms AS held FROM spans
    UNION ALL
    SELECT station, co, midnight, end_ms - midnight FROM spans WHERE end_ms > midnight)
SELECT station, {sql.EVENT_DATE} AS event_date, sum(held)::BIGINT AS covered_ms,
    sum(if(co > 50, held, 0))::BIGINT AS high_ms, sum(if(co < 55, held, 0))::BIGINT AS low_ms
FROM parts GROUP BY ALL
"""


def resample_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each station's CO to 30-minute intervals, interpolating gaps of up to two hours."""
    return exposure.resample(read_table(spark, sf_dir, "readings"))


RESAMPLE_READINGS_SQL = f"""
SELECT station, ts_ms AS grid_ms, co, false AS interpolated FROM {_STEPS} WHERE ts_ms % 1800000 = 0
UNION ALL
SELECT station, grid_ms, co + (next_co - co) * (grid_ms - ts_ms) / (next_ms - ts_ms), true
FROM (
    SELECT *, unnest(range((ts_ms // 1800000 + 1) * 1800000, next_ms, 1800000)) AS grid_ms
    FROM {_STEPS} WHERE next_ms - ts_ms <= 7200000)
"""


def district_alert_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up low and high alert counts by station, district and network, per day and in total."""
    return rankings.roll_up_by_area(*read_tables(spark, sf_dir, "readings", "stations"))


DISTRICT_ALERT_ROLLUP_SQL = f"""
SELECT area_kind, area, period_name, count(*) AS reading_count,
    count(*) FILTER (co < 55) AS low_alerts, count(*) FILTER (co > 50) AS high_alerts,
    count(DISTINCT station) FILTER (co > 50) AS high_stations
FROM (
    SELECT *, unnest(['station', 'district', 'network']) AS area_kind,
        unnest([station, coalesce(district, ''), '']) AS area
    FROM (SELECT *, unnest([{sql.EVENT_DATE}::VARCHAR, 'all']) AS period_name FROM {sql.USABLE_READINGS})
    LEFT JOIN stations USING (station))
GROUP BY ALL
"""


def top_alerting_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten stations per day by number of hours with high-CO alerts."""
    return rankings.rank_top_stations(read_table(spark, sf_dir, "readings"))


TOP_ALERTING_STATIONS_SQL = f"""
SELECT event_date, row_number() OVER (
        PARTITION BY event_date ORDER BY alert_hours DESC, peak_co DESC, station)::INT AS rank_no,
    station, alert_hours, peak_co
FROM (
    SELECT {sql.EVENT_DATE} AS event_date, station,
        count(DISTINCT ts_ms // 3600000)::INT AS alert_hours, max(co) AS peak_co
    FROM {sql.USABLE_READINGS} WHERE co > 50 GROUP BY ALL)
QUALIFY rank_no <= 10
"""


def alert_review_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 high-CO alerts per station."""
    return rankings.sample_alerts_for_review(read_table(spark, sf_dir, "readings"))


_NEARBY = """(
SELECT a.station, b.station AS other FROM stations a JOIN stations b ON a.station <> b.station
    AND (a.x_m::DOUBLE - b.x_m) ** 2 + (a.y_m::DOUBLE - b.y_m) ** 2 <= 1500 ** 2)"""


def neighbour_confirmed_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return severe station-hours, flagging those where a station within 1500 m was also severe."""
    return neighbours.count_neighbour_confirmations(
        *read_tables(spark, sf_dir, "readings", "stations")
    )


NEIGHBOUR_CONFIRMED_ALERTS_SQL = f"""
WITH hours AS (
    SELECT station, ts_ms // 3600000 * 3600000 AS hour_ms, max(co) AS peak_co
    FROM {sql.USABLE_READINGS} GROUP BY ALL)
SELECT a.station, a.hour_ms, a.peak_co, count(b.station) AS neighbours_reporting,
    count(*) FILTER (b.peak_co >= 200) AS neighbours_severe, neighbours_severe > 0 AS confirmed
FROM hours a LEFT JOIN {_NEARBY} USING (station)
LEFT JOIN hours b ON b.station = other AND b.hour_ms = a.hour_ms
WHERE a.peak_co >= 200 GROUP BY a.station, a.hour_ms, a.peak_co
"""


def pollution_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster severe readings into incidents by spatial and temporal proximity."""
    return neighbours.cluster_incidents(
        *read_tables(spark, sf_dir, "readings", "stations")
    )


POLLUTION_INCIDENTS_SQL = f"""
WITH RECURSIVE severe AS MATERIALIZED (
    SELECT *, ts_ms // 3600000 AS hour_no,
        min(reading_id) OVER (PARTITION BY station, ts_ms // 3600000) AS node
    FROM {sql.USABLE_READINGS} WHERE co >= 200),
nodes AS MATERIALIZED (SELECT DISTINCT station, hour_no, node FROM severe),
links AS MATERIALIZED (
    SELECT a.node AS source, b.node AS target
    FROM nodes a JOIN (FROM {_NEARBY} UNION SELECT station, station FROM nodes) USING (station)
    JOIN nodes b ON b.station = other AND abs(a.hour_no - b.hour_no) <= 1),
reached AS (
    SELECT node, node AS other FROM nodes
    UNION
    SELECT node, target FROM reached JOIN links ON source = other)
SELECT first_reading_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, max(co) AS peak_co,
    count(*) AS reading_count, count(DISTINCT station) AS station_count
FROM severe
JOIN (SELECT node, min(other) AS first_reading_id FROM reached GROUP BY node) USING (node)
GROUP BY first_reading_id
"""
