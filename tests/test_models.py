"""Test models for holdout accuracy, data leakage, and handling of insufficient data."""

import math
import random
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from plumewatch.functions.times import DAY_MS, HOUR_MS, midnight_ms
from plumewatch.models import faults, forecast, profiles
from plumewatch.plans.models import (
    HOLD_OUT_FROM,
    classify_sensor_faults,
    forecast_next_hour_co,
)
from plumewatch.sources.tables import read_table, read_tables
from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.inputs import make_reading

SECOND_DAY = date(1970, 1, 2)


def perturb_readings_from(readings, cutoff_ms):
    should_perturb = col("ts_ms") >= cutoff_ms
    return readings.withColumn(
        "co", when(should_perturb, 1000 - col("co")).otherwise(col("co"))
    )


@pytest.fixture(scope="module")
def forecasts(spark, larger_tables):
    return forecast_next_hour_co(spark, larger_tables)


@pytest.fixture(scope="module")
def fault_scores(spark, larger_tables):
    return classify_sensor_faults(spark, larger_tables)


def test_forecast_outperforms_naive_baseline(forecasts):
    by_station_hour = {(row.station, row.hour_ms): row for row in forecasts.collect()}
    pairs = [
        (row, by_station_hour[station, hour_ms - HOUR_MS])
        for (station, hour_ms), row in by_station_hour.items()
        if (station, hour_ms - HOUR_MS) in by_station_hour
    ]
    model_error = sum(abs(row.predicted_co - row.actual_co) for row, _ in pairs)
    naive_error = sum(
        abs(previous.actual_co - row.actual_co) for row, previous in pairs
    )
    assert len(pairs) > 1000 and model_error < 0.9 * naive_error
    assert all(row.warn == (row.predicted_co > 50) for row in by_station_hour.values())


def test_forecast_learns_daily_seasonality_per_station(frame):
    rng = random.Random(0)
    series = {
        f"Site {peak}": [
            60 + 40 * math.cos((hour - peak) * math.pi / 12) for hour in range(24 * 7)
        ]
        for peak in range(0, 24, 3)
    }
    rows = [
        make_reading(hour, co, hour * HOUR_MS, station=name)
        for name, values in series.items()
        for hour, value in enumerate(values)
        for co in (
            value + rng.gauss(0, 1),
            rng.choice([None, math.nan, -999.0, 9999.0]),
        )
    ]
    result = collect_sorted_rows(
        forecast.forecast_next_hour(frame("readings", rows), date(1970, 1, 6))
    )
    model_error = sum(abs(predicted - actual) for _, _, actual, predicted, _ in result)
    naive_error = sum(
        abs(series[name][hour_ms // HOUR_MS - 1] - co)
        for name, hour_ms, co, _, _ in result
    )
    assert len(result) == 48 * len(series) and model_error < 0.5 * naive_error


def test_forecast_has_no_leakage_from_target_or_future_hours(
    spark, larger_tables, forecasts
):
    cutoff_ms = midnight_ms(HOLD_OUT_FROM) + 30 * HOUR_MS
    perturbed_readings = perturb_readings_from(
        read_table(spark, larger_tables, "readings"), cutoff_ms
    )
    before, after = (
        collect_sorted_rows(
            result.filter(col("hour_ms") <= cutoff_ms),
            "station",
            "hour_ms",
            "predicted_co",
        )
        for result in (
            forecasts,
            forecast.forecast_next_hour(perturbed_readings, HOLD_OUT_FROM),
        )
    )
    assert before == after


def test_forecast_falls_back_to_previous_hour_without_training_data(frame, caplog):
    values = [
        (23, 40.0),
        (23, 80.0),
        (23, 9999.0),
        (24, 0.0),
        (25, 7.0),
        (26, math.nan),
        (27, 1.0),
    ]
    readings = frame(
        "readings", [make_reading(0, co, hour * HOUR_MS) for hour, co in values]
    )
    assert collect_sorted_rows(forecast.forecast_next_hour(readings, SECOND_DAY)) == [
        ("Quay", 24 * HOUR_MS, 0.0, pytest.approx(60), True),
        ("Quay", 25 * HOUR_MS, 7.0, pytest.approx(0), False),
    ]
    assert "nothing to learn" in caplog.text


def test_forecast_fits_single_training_example(frame):
    rows = [
        make_reading(0, co, hour * HOUR_MS)
        for hour, co in enumerate([10, 30, 0], start=22)
    ]
    readings = frame("readings", rows)
    (predicted,) = collect_sorted_values(
        forecast.forecast_next_hour(readings, SECOND_DAY), "predicted_co"
    )
    assert predicted == pytest.approx(70, abs=0.01)


def test_faulty_days_score_higher(fault_scores):
    faulty_scores = collect_sorted_values(fault_scores.filter("faulty"), "fault_score")
    healthy_scores = collect_sorted_values(
        fault_scores.filter("NOT faulty"), "fault_score"
    )
    roc_auc = np.mean(
        [faulty > healthy for faulty in faulty_scores for healthy in healthy_scores]
    )
    assert min(len(faulty_scores), len(healthy_scores)) >= 10 and roc_auc > 0.85
    assert all(0 <= score <= 1 for score in faulty_scores + healthy_scores)


def test_classifier_learns_each_fault_type(frame):
    rng = random.Random(0)
    behaviours = [
        lambda co, hour: co,
        lambda co, hour: 47.0 if hour > 10 else co,
        lambda co, hour: 0.0 if hour % 5 == 4 else co,
        lambda co, hour: co * rng.lognormvariate(0, 0.6),
        lambda co, hour: co + 5 * hour,
    ]
    readings = [make_reading(-1, math.inf, 0), make_reading(-2, 5.0, None)]
    inspections = []
    for sensor_id, day in product(range(40), range(3)):
        fault_type = sensor_id % 5 if day == 1 + sensor_id % 2 else 0
        inspections.append(
            (len(inspections), sensor_id, date(1970, 1, 1 + day), fault_type > 0)
        )
        for hour in range(24):
            co = behaviours[fault_type](rng.gauss(50, 2), hour)
            readings.append(
                make_reading(
                    len(readings), co, day * DAY_MS + hour * HOUR_MS, sensor_id
                )
            )
    scores = faults.score_inspections(
        frame("readings", readings), frame("inspections", inspections), date(1970, 1, 3)
    )
    ranked_labels = [
        faulty for _, faulty in collect_sorted_rows(scores, "fault_score", "faulty")
    ]
    assert ranked_labels == [False] * 24 + [True] * 16


def test_fault_scores_have_no_leakage_from_holdout_labels_or_future_days(
    spark, larger_tables, fault_scores
):
    readings, inspections = read_tables(spark, larger_tables, "readings", "inspections")
    is_held_out = col("inspected_on") >= HOLD_OUT_FROM
    perturbed_scores = faults.score_inspections(
        perturb_readings_from(readings, midnight_ms(HOLD_OUT_FROM + timedelta(days=1))),
        inspections.withColumn("faulty", col("faulty") != is_held_out),
        HOLD_OUT_FROM,
    )
    is_first_day = col("inspected_on") == HOLD_OUT_FROM
    before, after = (
        collect_sorted_rows(scores.filter(is_first_day), "inspection_id", "fault_score")
        for scores in (fault_scores, perturbed_scores)
    )
    assert before and before == after


def test_fault_symptoms_increase_score_without_training_labels(frame):
    series = {1: [40.0, 41.0, 43.0, 42.0], 2: [40.0] * 4, 3: [-999.0], 4: [math.nan]}
    readings = [
        make_reading(
            10 * sensor_id + hour, co, DAY_MS + hour * HOUR_MS, sensor_id, station=None
        )
        for sensor_id, values in series.items()
        for hour, co in enumerate(values)
    ]
    inspected_sensor_ids = [*series, 2, None]
    inspections = [
        (i, sensor_id, SECOND_DAY, None)
        for i, sensor_id in enumerate(inspected_sensor_ids)
    ]
    scores = faults.score_inspections(
        frame("readings", readings), frame("inspections", inspections), SECOND_DAY
    )
    score_by_id = dict(collect_sorted_rows(scores, "inspection_id", "fault_score"))
    assert list(score_by_id) == [0, 1, 2, 4]
    assert (
        0 <= score_by_id[2] <= 1 and score_by_id[0] < score_by_id[1] == score_by_id[4]
    )


def make_hourly_readings(daily_profiles):
    return [
        make_reading(0, co, hour * HOUR_MS, station=f"Site {i}")
        for i, profile in enumerate(daily_profiles)
        for hour, co in enumerate(profile)
    ]


def test_clustering_cost_is_near_optimal(frame):
    rng = random.Random(0)
    peaks = [rng.uniform(0, 24) for _ in range(8)]
    daily_profiles = np.array(
        [[10 + 90 / (1 + (h - peak) ** 2 / 9) for h in range(24)] for peak in peaks]
    )
    invalid_profiles = [[5.0] * 23, [0.0] * 24, [5.0] * 23 + [9999.0]]
    readings = frame(
        "readings", make_hourly_readings([*daily_profiles.tolist(), *invalid_profiles])
    )
    result = collect_sorted_rows(profiles.cluster_stations(readings))
    points = daily_profiles / daily_profiles.mean(axis=1, keepdims=True)

    def compute_squared_distances(labels):
        same_cluster = np.equal.outer(labels, labels)
        centroids = same_cluster @ points / same_cluster.sum(axis=1, keepdims=True)
        return ((points - centroids) ** 2).sum(axis=1)

    _, counts, labels, actual_distances = zip(*result)
    optimal_cost = min(
        compute_squared_distances((0, *other_labels)).sum()
        for other_labels in product(range(4), repeat=7)
    )
    assert counts == (24,) * 8 and set(labels) == {0, 1, 2, 3}
    assert actual_distances == pytest.approx(compute_squared_distances(labels))
    assert sum(actual_distances) <= 1.25 * optimal_cost


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_cluster_count_equals_distinct_profile_count_up_to_k(frame, distinct):
    daily_profiles = [
        [8.0 if hour == peak else 4.0 for hour in range(24)] for peak in range(distinct)
    ]
    result = profiles.cluster_stations(
        frame(
            "readings", make_hourly_readings(daily_profiles + daily_profiles[:1] * 40)
        )
    )
    assert set(collect_sorted_values(result, "cluster_no")) == set(
        range(min(distinct, 4))
    )
