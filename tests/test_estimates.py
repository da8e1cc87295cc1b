"""Test that approximate aggregations and samples stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from plumewatch.analytics import rankings, rule_reports, threshold_choice
from plumewatch.functions.times import DAY_MS
from tests.compare import collect_sorted_rows
from tests.inputs import make_reading

INVALID_READINGS = [
    make_reading(-1, math.nan, 0),
    make_reading(-2, math.inf, 0),
    make_reading(-3, 60.0, None),
    make_reading(-4, 60.0, 0, station=""),
    make_reading(-5, 60.0, 0, station=None),
]


def test_percentile_ranks_are_within_one_percent(frame):
    rng = random.Random(0)
    co_by_station = {
        "Quay": sorted(rng.lognormvariate(4, 1) for _ in range(20_000)),
        "Stuck": [-999.0, *[7.0] * 200, 9999.0],
        "Single": [3.0],
    }
    rows = [
        make_reading(0, co, 0, station=name)
        for name, values in co_by_station.items()
        for co in values
    ]
    rng.shuffle(rows)
    estimates = collect_sorted_rows(
        threshold_choice.estimate_percentiles(
            frame("readings", rows + INVALID_READINGS)
        )
    )

    assert len(estimates) == len(co_by_station) * len(threshold_choice.PERCENTILES)
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for station, pct, count, co in estimates:
        assert count == len(co_by_station[station]) and co in co_by_station[station]
        assert bisect_left(co_by_station[station], co) <= (pct + 1) * count / 100
        assert bisect_right(co_by_station[station], co) >= (pct - 1) * count / 100


def test_daily_sketches_estimate_distinct_stations_over_date_ranges(frame, tmp_path):
    station_ids_by_day = {0: range(9000), 1: range(6000, 15_000), 2: range(3)}
    rows = [
        make_reading(0, 60.0, day * DAY_MS, station=f"Site {station_id}")
        for day, station_ids in station_ids_by_day.items()
        for station_id in station_ids
    ]
    rules_df = frame(
        "alert_rules", [(1, "high", ">", 50.0, None), (2, "low", "<", 60.0, None)]
    )
    readings_df = frame("readings", rows + rows[:10] + INVALID_READINGS)
    for date_filter in (f"ts_ms <= {DAY_MS}", f"ts_ms >= {DAY_MS} OR ts_ms IS NULL"):
        output = rule_reports.store_daily_sketches(
            readings_df.filter(date_filter), rules_df, str(tmp_path)
        )

    assert collect_sorted_rows(rule_reports.estimate_alerting_stations(output)) == [
        (1, "1970-01-01", 9010, pytest.approx(9000, rel=0.03)),
        (1, "1970-01-02", 9000, pytest.approx(9000, rel=0.03)),
        (1, "1970-01-03", 3, 3),
        (1, "all", 18_013, pytest.approx(15_000, rel=0.03)),
    ]
    range_estimates = collect_sorted_rows(
        rule_reports.estimate_alerting_stations(output, first=date(1970, 1, 2))
    )
    assert range_estimates[-1] == (1, "all", 9003, pytest.approx(9003, rel=0.03))


def test_review_sample_is_uniform_and_deterministic(frame):
    alert_counts = {
        "Few": 7,
        **{f"Site {station_id}": 100 for station_id in range(100)},
    }
    rows = [
        make_reading(1000 * station_index + offset, 51.0 + offset, offset, station=name)
        for station_index, (name, count) in enumerate(alert_counts.items())
        for offset in range(count)
    ]
    readings_df = frame(
        "readings", [*rows, *INVALID_READINGS, make_reading(-9, 50.0, 0, station="Few")]
    )
    sample = collect_sorted_rows(rankings.sample_alerts_for_review(readings_df))

    sample_sizes = Counter(
        (station, alert_count) for _, station, _, _, alert_count in set(sample)
    )
    assert sample_sizes == {
        (name, count): min(count, 20) for name, count in alert_counts.items()
    }
    in_first_half = [
        offset < 50 for _, _, offset, _, alert_count in sample if alert_count == 100
    ]
    assert sum(in_first_half) / len(in_first_half) == pytest.approx(0.5, abs=0.04)
    assert sample == collect_sorted_rows(
        rankings.sample_alerts_for_review(readings_df.repartition(13))
    )
    assert sample != collect_sorted_rows(
        rankings.sample_alerts_for_review(readings_df, seed=1)
    )
