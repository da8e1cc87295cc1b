"""Models trained on the readings. Models with a hold-out set train on the days before it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumewatch.models import baselines, calibration, faults, forecast, profiles
from plumewatch.plans import sql
from plumewatch.sources.tables import read_table, read_tables

HOLD_OUT_FROM = date(2024, 3, 11)


def clipped_station_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each station's sigma-clipped CO mean, standard deviation and suggested limit."""
    return baselines.compute_sigma_clipped_baseline(
        read_table(spark, sf_dir, "readings")
    )


CLIPPED_STATION_BASELINE_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT station, list(co) AS kept, count(*) AS total, 0 AS round_count
    FROM {sql.USABLE_READINGS} GROUP BY station
    UNION ALL
    SELECT station, list_filter(kept, lambda co: abs(co - mean) <= 3 * sd + 1e-9) AS remaining,
        total, round_count + 1
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS sd FROM steps)
    WHERE greatest(list_max(kept) - mean, mean - list_min(kept)) > 3 * sd + 1e-9)
SELECT station, len(kept) AS kept_count, total - len(kept) AS removed_count, round_count,
    list_avg(kept) AS mean_co, list_stddev_pop(kept) AS sd_co,
    mean_co + 3 * sd_co AS suggested_limit
FROM steps QUALIFY round_count = max(round_count) OVER (PARTITION BY station)
"""


def unusual_for_hour_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return held-out readings that are outliers for their station and hour of day."""
    return baselines.detect_anomalous_readings(
        read_table(spark, sf_dir, "readings"), HOLD_OUT_FROM
    )


UNUSUAL_FOR_HOUR_ALERTS_SQL = f"""
WITH timed AS (
    SELECT *, ts_ms // 3600000 % 24 AS hour_no, ts_ms < epoch_ms(DATE '{HOLD_OUT_FROM}') AS is_past
    FROM {sql.USABLE_READINGS}),
model AS (
    SELECT station, hour_no, median(co) AS usual_co, greatest(mad(co), 1) AS spread
    FROM timed WHERE is_past GROUP BY ALL HAVING count(*) >= 5)
SELECT reading_id, station, ts_ms, co, usual_co, spread,
    if(co > usual_co, 'high', 'low') AS direction
FROM timed JOIN model USING (station, hour_no)
WHERE NOT is_past AND abs(co - usual_co) > 5 * spread
"""


def calibrate_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each sensor's gain and offset against its station's analyser."""
    return calibration.calibrate(
        *read_tables(spark, sf_dir, "readings", "observations")
    )


CALIBRATE_SENSORS_SQL = f"""
WITH pairs AS (
    FROM (
        SELECT sensor_id, station, ts_ms // 3600000 AS hour_no, avg(co) AS x
        FROM {sql.IN_RANGE_READINGS} GROUP BY ALL)
    JOIN (
        SELECT station_id AS station, time_interval // 3600000 AS hour_no, avg(carbon_monoxide) AS y
        FROM observations
        WHERE carbon_monoxide BETWEEN 0 AND 1000 AND time_interval BETWEEN 0 AND 4000000000000
        GROUP BY ALL) USING (station, hour_no)),
lines AS (
    SELECT sensor_id, station, count(*) AS hour_count, regr_slope(y, x) AS slope,
        regr_intercept(y, x) AS intercept
    FROM pairs GROUP BY ALL HAVING count(*) >= 24 AND max(x) - min(x) > 0.001)
SELECT lines.*, sqrt(avg((y - slope * x - intercept) ** 2)) AS rmse
FROM lines JOIN pairs USING (sensor_id, station) GROUP BY ALL
"""


def forecast_next_hour_co(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the mean CO for each held-out station-hour from the preceding hours."""
    return forecast.forecast_next_hour(
        read_table(spark, sf_dir, "readings"), HOLD_OUT_FROM
    )


def classify_sensor_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability of a sensor fault on the day of each held-out inspection."""
    readings, inspections = read_tables(spark, sf_dir, "readings", "inspections")
    return faults.score_inspections(readings, inspections, HOLD_OUT_FROM)


def cluster_daily_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster stations into four groups by the shape of their daily CO profile."""
    return profiles.cluster_stations(read_table(spark, sf_dir, "readings"))
