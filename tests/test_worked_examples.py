"""Test queries against hand-calculated results on small synthetic datasets."""

from datetime import date

import pytest

from plumewatch.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from plumewatch.plans import audits, event_time, loads, models, reports, streams
from tests.awkward_tables import to_utc_datetime, write_tables
from tests.compare import collect_sorted_rows
from tests.inputs import make_reading

FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)
HALF_HOUR_MS = 30 * MINUTE_MS


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given tables and collects the selected columns."""
    return lambda query, columns="", **tables: collect_sorted_rows(
        query(spark, write_tables(tmp_path, **tables)), *columns.split()
    )


def make_series(*pairs):
    """Build readings for one sensor from (timestamp, CO) pairs, with IDs starting at 1."""
    return [
        make_reading(reading_id, float(co), ts_ms)
        for reading_id, (ts_ms, co) in enumerate(pairs, start=1)
    ]


def make_feed_lines(file_id, *lines):
    return [(file_id, offset, line) for offset, line in enumerate(lines)]


def make_dropped_files(*versions):
    """Build dropped_files rows for one folder from (name, content) pairs, with IDs starting at 1."""
    return [
        (n, "data", name, to_utc_datetime(0), content)
        for n, (name, content) in enumerate(versions, start=1)
    ]


def test_reading_exactly_at_watermark_is_not_late(run):
    timestamps = [MINUTE_MS + 1, 1, 0]
    rows = [
        make_reading(n, 54.0 + n % 2, ts_ms, received_ms=DAY_MS)
        for n, ts_ms in enumerate(timestamps)
    ]
    sweep_rows = run(
        event_time.lateness_sweep, "delay_ms late_count lost_alerts", readings=rows
    )
    assert sweep_rows[::3][:3] == [(0, 2, 1), (MINUTE_MS, 1, 1), (10 * MINUTE_MS, 0, 0)]


def test_alert_is_released_once_all_feeds_pass_its_event_time(run):
    arrivals = [(1, 10, 1.0), (2, 10, 99.0), (1, 11, 99.0), (2, 15, 2.0), (1, 9, 3.0)]
    rows = [
        make_reading(n, co, ts_ms, sensor_id)
        for n, (sensor_id, ts_ms, co) in enumerate(arrivals, start=1)
    ]
    delays = run(
        event_time.alert_release_delay, "reading_id released_by wait_ms", readings=rows
    )
    assert delays == [(1, 4, 5), (4, None, None)]


def test_limit_change_effective_timestamp_is_inclusive(run):
    changes = [(1, "Quay", 10, 99.0), (2, "Quay", 10, 70.0), (3, "Quay", 20, None)]
    alerts = run(
        reports.station_limit_alerts,
        "reading_id applied_limit change_id",
        readings=make_series((9, 60), (10, 70), (19, 71), (20, 60)),
        limit_changes=changes,
    )
    assert alerts == [(1, 50, None), (3, 70, 2), (4, 50, 3)]


def test_nearest_observation_breaks_ties_by_earliest_timestamp(run):
    matches = run(
        reports.nearest_observation,
        "reading_id observed_ms observed_co agrees",
        readings=make_series(
            (HALF_HOUR_MS, 60), (HALF_HOUR_MS + 1, 60), (3 * HALF_HOUR_MS + 1, 60)
        ),
        observations=[("Quay", 80, 0), ("Quay", 50, 0), ("Quay", 51, HOUR_MS)],
    )
    assert matches == [(1, 0, 50, False), (2, HOUR_MS, 51, True), (3, None, None, None)]


def test_alert_episode_spans_data_gaps_and_clears_at_50(run):
    rows = make_series((0, 51), (DAY_MS, 80), (DAY_MS, 50), (DAY_MS, 60))
    episodes = run(
        reports.alert_episodes, "start_ms alert_count peak_co cleared_ms", readings=rows
    )
    assert episodes == [(0, 2, 80, DAY_MS), (DAY_MS, 1, 60, None)]


def test_stuck_sensor_run_requires_six_distinct_timestamps(run):
    pairs_with_duplicate = [(ts_ms, 7) for ts_ms in (0, 1, 2, 3, 4, 4)]
    rows = make_series(*pairs_with_duplicate, *((ts_ms, 8) for ts_ms in range(5, 11)))
    assert run(reports.stuck_sensor_runs, readings=rows) == [(1, 5, 10, 8, 6)]


def test_rolling_mean_excludes_reading_exactly_eight_hours_earlier(run):
    rows = make_series((0, 100), (1, 60), (8 * HOUR_MS, 50), (8 * HOUR_MS, 10))
    means = run(
        reports.rolling_eight_hour_mean, "reading_id high_count mean_co", readings=rows
    )
    assert means == [(1, 1, 100), (2, 2, 80), (3, 1, 40), (4, 1, 40)]


def test_rapid_rise_lookback_is_exactly_one_hour(run):
    rows = make_series((0, 10), (HOUR_MS, 60), (HOUR_MS, 61), (HOUR_MS + 1, 110))
    alerts = run(
        reports.rapid_rise_alerts, "reading_id low_co low_ts_ms", readings=rows
    )
    assert alerts == [(3, 10, 0)]


def test_reading_duration_is_split_at_midnight_and_capped_at_one_hour(run):
    rows = make_series((DAY_MS - 10, 52), (DAY_MS + 5, 55))
    assert run(reports.time_above_threshold, readings=rows) == [
        ("Quay", FIRST_DAY, 10, 10, 10),
        ("Quay", SECOND_DAY, HOUR_MS + 5, HOUR_MS + 5, 5),
    ]


def test_resampling_only_interpolates_gaps_up_to_two_hours(run):
    rows = make_series((0, 0), (2 * HOUR_MS, 40), (4 * HOUR_MS + 1, 99))
    expected = [(step * HALF_HOUR_MS, 10 * step, 0 < step < 4) for step in range(5)]
    assert (
        run(reports.resample_readings, "grid_ms co interpolated", readings=rows)
        == expected
    )


def test_rollup_counts_each_station_once_per_level(run):
    rollup_rows = run(
        reports.district_alert_rollup,
        "period_name area_kind area reading_count low_alerts high_stations",
        readings=[
            *make_series((0, 52), (DAY_MS, 55)),
            make_reading(3, 50.0, 0, station="Yard"),
        ],
        stations=[("Quay", "Port", None, None)],
    )
    assert [row[1:] for row in rollup_rows if row[0] == "all"] == [
        ("district", "", 1, 1, 0),
        ("district", "Port", 2, 1, 1),
        ("network", "", 3, 2, 1),
        ("station", "Quay", 2, 1, 1),
        ("station", "Yard", 1, 1, 0),
    ]


def test_stations_rank_by_hours_then_peak_then_name(run):
    alerts = [("b", 0, 60), ("B", 0, 60), ("d", 0, 70), ("d", 1, 70)]
    alerts += [("c", 0, 51), ("c", HOUR_MS, 51)]
    rows = [
        make_reading(n, float(co), ts_ms, station=name)
        for n, (name, ts_ms, co) in enumerate(alerts)
    ]
    rankings = run(reports.top_alerting_stations, "rank_no station", readings=rows)
    assert rankings == [(1, "c"), (2, "d"), (3, "B"), (4, "b")]


def test_reading_equal_to_threshold_is_neither_below_nor_above(run):
    rows = make_series((0, 5), (1, 6), (DAY_MS, 301))
    columns = "threshold below_count above_count days_above"
    sweep_rows = run(reports.threshold_sweep, columns, readings=rows)
    assert sweep_rows[:3] + sweep_rows[-1:] == [
        (0, 0, 3, 2),
        (5, 0, 2, 2),
        (10, 2, 1, 1),
        (300, 2, 1, 1),
    ]


def test_worst_match_depends_on_rule_operator(run):
    counts = run(
        reports.rule_set_daily_counts,
        "rule_id match_count reading_count worst_co worst_ts_ms",
        readings=make_series((4, 10), (3, 10), (2, 50), (1, 90)),
        alert_rules=[
            (n, "stage", operator, 50.0, None)
            for n, operator in enumerate(["<", ">", "<="])
        ],
    )
    assert counts == [(0, 2, 4, 10, 3), (1, 1, 4, 90, 1)]


def test_manifest_audit_assigns_first_matching_status(run):
    manifest = [
        (1, "A", "?"),
        (3, "A", "co_first"),
        (3, "A", "time_first"),
        (6, "", "co_first"),
    ]
    manifest += [
        (file_id, station, "co_first") for file_id, station in zip((4, 4, 5, 5), "AAAa")
    ]
    audit_rows = run(
        audits.feed_manifest_audit,
        "file_id status",
        feeds=[
            (n, station, file_id, "a.csv", layout)
            for n, (file_id, station, layout) in enumerate(manifest)
        ],
        feed_lines=[(file_id, 0, "") for file_id in range(2, 7)],
    )
    expected_statuses = [
        "missing",
        "unlisted",
        "bad_layout",
        "repeated",
        "shared",
        "ok",
    ]
    assert audit_rows == list(enumerate(expected_statuses, start=1))


def test_layout_detection_treats_larger_field_as_timestamp(run):
    layouts = run(
        audits.detect_file_layout,
        feeds=[(n, "Quay", n, "a.csv", "co_first") for n in (1, 2)],
        feed_lines=make_feed_lines(1, "9,1", "9,1", "1,9", "5,5", "1, 9")
        + make_feed_lines(2, "1,2", "2,1"),
    )
    assert layouts == [(1, 1, 2, "time_first", True), (2, 1, 1, "unknown", False)]


def test_alert_count_differs_by_bad_line_policy(run):
    counts = run(
        audits.bad_line_policy_audit,
        feeds=[(1, "Quay", 1, "a.csv", "time_first")],
        feed_lines=make_feed_lines(1, "time,co", "1,119", "2,120", "3,", "4,1", "5,1"),
    )
    assert counts == [(1, 6, 3, 5, 2)]


def test_reject_shape_is_truncated_at_second_comma(run):
    rows = make_feed_lines(1, "1,2", "10,4.5,x", "7,40.25", "", "n/a")
    shapes = run(audits.frequent_reject_shapes, feed_lines=rows)
    assert shapes == [("", 1), ("9,9.9", 2), ("n/a", 1)]


def test_duplicate_files_may_differ_only_in_line_endings(run):
    files = make_dropped_files(
        ("a", "x"), ("b", "1\r\n2"), ("a", "1\n2\n"), ("c", "1\n2\n\n"), ("d", "x")
    )
    duplicates = run(
        audits.duplicate_files,
        "drop_id original_drop_id group_size",
        dropped_files=files,
    )
    assert duplicates == [(2, 2, 2), (3, 2, 2)]


def test_file_rewrite_retracts_and_adds_alerts_by_occurrence_count(run):
    files = make_dropped_files(
        ("a", "1,10\n1,10\n2,20"), ("a", None), ("a", "2,20,x\r1,10\r3,119\r4,120")
    )
    assert run(loads.alert_retractions, dropped_files=files) == [
        (3, 1, 10, -1),
        (3, 3, 119, 1),
    ]


def test_alarm_ignores_hysteresis_band_values_and_late_readings(run):
    rows = make_series((1, 54), (2, 55), (3, 51), (2, 0), (3, 50), (4, 54), (5, 99))
    transitions = run(
        streams.stream_alarm_state, "change_no reading_id new_state", readings=rows
    )
    assert transitions == [(1, 2, "raised"), (2, 5, "cleared"), (3, 7, "raised")]


def test_folder_health_counts_all_lines_of_every_file_version(run):
    files = make_dropped_files(
        ("a", "5,1\n\n"), ("a", "5,1\n9,x"), ("b", None), ("c", ""), ("_d", "7,1")
    )
    health = run(streams.stream_folder_health, dropped_files=files)
    assert health == [("data", FIRST_DAY, 4, 1, 4, 2, 5)]


def test_baseline_clipping_removes_masked_outliers(run):
    rows = make_series(*enumerate([9, 11] * 10 + [100, 10_000]))
    baselines = run(models.clipped_station_baseline, readings=rows)
    assert baselines == [("Quay", 20, 2, 2, 10, 1, 13)]


def test_calibration_requires_24_hours_of_data(run):
    rows = make_series(*((hour * HOUR_MS, hour) for hour in range(24)))
    rows += [
        make_reading(100 + hour, float(hour), hour * HOUR_MS, sensor_id=2)
        for hour in range(23)
    ]
    observations = [("Quay", 2 * hour + 3, hour * HOUR_MS + 9) for hour in range(24)]
    columns = "sensor_id hour_count slope intercept rmse"
    calibrations = run(
        models.calibrate_sensors, columns, readings=rows, observations=observations
    )
    assert calibrations == [pytest.approx((1, 24, 2, 3, 0), abs=1e-6)]
