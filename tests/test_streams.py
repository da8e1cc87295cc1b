"""Tests for streaming output between micro-batches and recovery after a restart."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import size, unix_micros, unix_millis

from plumewatch.functions.conditions import co_below, is_usable
from plumewatch.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from plumewatch.operators.feeds import observations_as_events
from plumewatch.operators.patterns import high_co
from plumewatch.operators.sequences import rising_co_pattern
from plumewatch.plans.event_time import LIVE_WATERMARK_ALERTS_SQL, live_watermark_alerts
from plumewatch.sizing import SLICE_ROWS_SETTING
from plumewatch.sources.replay import DELIVERIES_SETTING
from plumewatch.storage.files import FileSystem
from plumewatch.storage.output import Commit, OutputFolder
from plumewatch.storage.sinks import ALERTS
from plumewatch.streaming import (
    alarms,
    alert_history,
    backlog,
    confirmed_alerts,
    cooldown,
    file_changes,
    first_alerts,
    live_watermark,
    ordered_release,
    processing_time,
    sequences,
    sessions,
    silences,
    station_order,
    summaries,
)
from plumewatch.streaming.runner import OUT_OF_ORDER, STREAM_LOAD
from tests.awkward_tables import generate_edge_case_rows, to_utc_datetime, write_tables
from tests.compare import assert_matches_sql, collect_sorted_rows, collect_sorted_values
from tests.inputs import StreamSource, make_reading, read_records


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamSource(spark, tmp_path / "readings")


@pytest.fixture
def resume(spark, inbox, out):
    """Deliver readings and restart a stream from its checkpoint to process them."""

    def run(start, *rows):
        if rows:
            inbox.deliver(*rows)
        start(inbox.stream, out=out).awaitTermination()
        return OutputFolder(spark, out)

    return run


@pytest.fixture
def crash(resume, monkeypatch):
    """Like ``resume``, but inject a failure just before or just after publishing the batch."""

    def run(start, *rows, published):
        original_rename = FileSystem.rename

        def failing_rename(fs, source, target):
            if published:
                original_rename(fs, source, target)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(FileSystem, "rename", failing_rename)
            resume(start, *rows)

    return run


@pytest.fixture
def opened(monkeypatch):
    """Record the stored table folders that are read, each as ``commit/table/partition``."""
    folders = []
    original_locations = OutputFolder.locations

    def record_locations(output, *args):
        locations = original_locations(output, *args)
        folders.extend(folder.removeprefix(f"{output.path}/") for folder in locations)
        return locations

    monkeypatch.setattr(OutputFolder, "locations", record_locations)
    return folders


@pytest.mark.parametrize("published", [False, True])
def test_replayed_batch_is_counted_exactly_once(resume, crash, published):
    start = summaries.start_station_status
    resume(start, make_reading(1, 60.0, 2000))
    crash(
        start,
        make_reading(2, 10.0, 3000),
        make_reading(3, 70.0, 1000),
        published=published,
    )
    status_df = summaries.read_station_status(resume(start))
    assert collect_sorted_rows(status_df) == [
        ("Quay", 2, 3000, 10.0, False, 3, 2, 2000)
    ]


def test_resume_fails_when_checkpoint_is_missing(spark, resume, out):
    with OutputFolder(spark, out).commit(STREAM_LOAD):
        pass
    with pytest.raises(ValueError, match="lost its checkpoint"):
        resume(summaries.start_station_status)


def test_late_reading_rewrites_only_its_day_partition(resume):
    start = summaries.start_hourly_summary
    resume(start, make_reading(1, 60.0, 0), make_reading(2, 10.0, DAY_MS))
    output = resume(start, make_reading(3, 40.0, HOUR_MS - 1))
    assert collect_sorted_rows(summaries.read_hourly_summary(output))[0] == (
        "Quay",
        0,
        2,
        1,
        1,
        40,
        60,
        50,
    )
    assert output.partitions(summaries.HOURS.name) == {
        "1970-01-01": "commit-000001",
        "1970-01-02": "commit-000000",
    }


def test_alerts_wait_for_slowest_feed_per_station(spark, frame, resume, crash, out):
    feeds_df = frame(
        "station string, sensor_id bigint", [("Quay", 1), ("Quay", 2), ("Park", 3)]
    )

    def start(stream, out):
        return ordered_release.start(stream, feeds_df, out)

    def collect_alerts(output):
        return collect_sorted_rows(
            output.read(ALERTS), "station", "alert_no", "reading_id"
        )

    park_rows = [
        make_reading(3, 1.0, 10, 3, "Park"),
        make_reading(4, 99.0, 20, 3, "Park"),
    ]
    output = resume(
        start, make_reading(1, 1.0, 3000), make_reading(2, 1.0, 9000), *park_rows
    )
    assert collect_alerts(output) == [("Park", 1, 3)]

    slow_feed_rows = [
        make_reading(5, 1.0, 1000, 2),
        make_reading(6, 99.0, 5000, 2),
        make_reading(7, 1.0, 4999, 2),
    ]
    crash(start, *slow_feed_rows, make_reading(8, 1.0, 5000), published=True)
    output = resume(start)
    assert collect_alerts(output) == [("Park", 1, 3), ("Quay", 1, 5), ("Quay", 2, 1)]
    assert collect_sorted_values(
        backlog.read_buffered_rows(output, station_order.EVENT_SCHEMA), "reading_id"
    ) == [2, 8]

    ordered_release.finish(spark, out)
    output = ordered_release.finish(spark, out)
    assert collect_alerts(output)[3:] == [("Quay", 3, 8), ("Quay", 4, 2)]
    assert collect_sorted_rows(output.read(station_order.COUNTS)) == [
        ("Park", 1, 0),
        ("Quay", 4, 1),
    ]
    with pytest.raises(ValueError, match="finished"):
        resume(start)


def test_backlog_blocked_by_idle_sensor_is_not_read_or_rewritten(frame, resume, opened):
    feeds_df = frame(
        "station string, sensor_id bigint", [("Quay", 1), ("Quay", 2), ("Park", 3)]
    )

    def start(stream, out):
        return ordered_release.start(stream, feeds_df, out)

    resume(
        start,
        make_reading(1, 1.0, 0),
        make_reading(2, 2.0, DAY_MS),
        make_reading(3, 3.0, DAY_MS, 3, "Park"),
    )
    output = resume(
        start, make_reading(4, 4.0, 1), make_reading(5, 99.0, DAY_MS + 1, 3, "Park")
    )
    assert [f for f in opened if "/held/" in f] == [
        "commit-000001/held/held_day_part=1"
    ]
    assert collect_sorted_values(output.read_since(backlog.HELD, 2), "reading_id") == [
        4
    ]
    assert collect_sorted_values(output.read(ALERTS), "reading_id") == [3]


def test_unexpected_feed_does_not_cause_duplicate_alerts(spark, frame, resume, out):
    def start(stream, out):
        return ordered_release.start(
            stream, frame("station string, sensor_id bigint", []), out
        )

    resume(start, make_reading(1, 1.0, 10))
    resume(start, make_reading(2, 2.0, 20), make_reading(3, 3.0, 0, 9, "Park"))
    resume(start, make_reading(4, 4.0, 5, sensor_id=2))
    assert collect_sorted_values(
        ordered_release.finish(spark, out).read(ALERTS), "reading_id"
    ) == [1, 2, 3, 4]


def test_batch_is_not_rescanned_for_ids_or_sizes(frame, resume, configure, rows_read):
    configure(SLICE_ROWS_SETTING, 400)
    feeds_df = frame(
        "station string, sensor_id bigint", [(f"Site {n}", 1) for n in range(25)]
    )
    rows = [make_reading(n, 1.0, n, station=f"Site {n % 25}") for n in range(10_000)]

    def start(stream, out):
        return ordered_release.start(stream, feeds_df, out)

    # Four scans: two to aggregate and flag the batch, two to count and number the released rows.
    assert rows_read(lambda: resume(start, *rows)) < 4.1 * len(rows)


def test_out_of_order_or_invalid_readings_do_not_advance_feed_watermark(
    spark, frame, resume, out
):
    feeds_df = frame("station string, sensor_id bigint", [("Quay", None)])

    def start(stream, out):
        return ordered_release.start(stream, feeds_df, out)

    resume(
        start, *[make_reading(5, 1.0, 10, None)] * 2, make_reading(99, None, 900, None)
    )
    resume(start, make_reading(5, 1.0, 900, None), make_reading(6, 1.0, 20, None))
    resume(start, make_reading(98, 1.0, 900, None, None))
    resume(start, make_reading(7, 1.0, 30, None), make_reading(8, 1.0, 29, None))
    output = ordered_release.finish(spark, out)
    alerts = collect_sorted_rows(output.read(ALERTS), "alert_no", "reading_id")
    assert alerts == [(1, 5), (2, 5), (3, 6), (4, 7)]
    assert collect_sorted_rows(output.read(OUT_OF_ORDER)) == [
        (None, 5, "Quay", 900, 1.0)
    ]
    assert collect_sorted_rows(output.read(station_order.COUNTS)) == [("Quay", 4, 1)]


def test_partial_match_survives_restarts_and_completes_once(
    spark, frame, resume, crash, out
):
    feeds_df = frame("station string, sensor_id bigint", [("Quay", 1)])

    def start(stream, out):
        return sequences.start(stream, feeds_df, out, rising_co_pattern(within_ms=10))

    def collect_matches(output):
        id_columns = (f"{stage}.reading_id" for stage in ("raised", "high", "severe"))
        return collect_sorted_rows(output.read(sequences.MATCHES), *id_columns)

    def make_readings(*pairs):
        return [make_reading(ts_ms, float(co), ts_ms) for ts_ms, co in pairs]

    resume(
        start, *make_readings((1, 60), (2, 50), (3, 51), (4, 120), (5, 201), (6, 200))
    )
    crash(start, *make_readings((7, 121), (13, 201), (14, 60)), published=True)
    assert collect_matches(resume(start, *make_readings((15, 130), (16, 300)))) == [
        (4, 6, 13)
    ]
    assert collect_matches(sequences.finish(spark, out, rising_co_pattern(10))) == [
        (4, 6, 13),
        (14, 15, 16),
    ]


def test_buffering_and_late_counts_do_not_scan_full_batch(
    spark, frame, resume, rows_read, monkeypatch, out
):
    feeds_df = frame("station string, sensor_id bigint", [("Quay", 1)])
    original_count = station_order._count
    original_extend = backlog.extend_partitions
    rows_scanned = {}

    def measure_and_count(released_df, late_df, commit):
        commit.finish()
        rows_scanned["late"] = rows_read(late_df.collect)
        original_count(released_df, late_df, commit)

    def measure_and_buffer(commit, name, pending_df, *args, **kwargs):
        rows_scanned["waiting"] = rows_read(pending_df.collect)
        original_extend(commit, name, pending_df, *args, **kwargs)

    monkeypatch.setattr(station_order, "_count", measure_and_count)
    monkeypatch.setattr(backlog, "extend_partitions", measure_and_buffer)
    rows = [
        *(make_reading(n, 60.0, n) for n in range(1000)),
        make_reading(1000, 60.0, 0),
    ]
    output = resume(
        lambda stream, out: sequences.start(stream, feeds_df, out, rising_co_pattern()),
        *rows,
    )
    assert collect_sorted_rows(output.read(station_order.COUNTS)) == [("Quay", 999, 1)]
    assert rows_scanned == {"late": 1, "waiting": 1}


def test_sequences_handle_duplicates_nulls_and_batches_without_output(
    spark, frame, resume, out
):
    feeds_df = frame("station string, sensor_id bigint", [("Quay", None)])

    def start(stream, out):
        return sequences.start(stream, feeds_df, out, rising_co_pattern())

    invalid_rows = [
        make_reading(1, None, 1),
        make_reading(2, 60.0, None),
        make_reading(3, 60.0, 1, station=None),
    ]
    buffered_rows = [make_reading(4, 60.0, 10, None)] * 2
    later_values = [
        (6, 150.0),
        (7, 250.0),
        (8, 60.0),
        (8, 60.0),
        (9, 150.0),
        (10, 250.0),
    ]
    remaining_rows = [
        make_reading(5, 10.0, 9, None),
        *(make_reading(n, co, 10 + n, None) for n, co in later_values),
    ]
    for batch in (invalid_rows, buffered_rows, remaining_rows):
        resume(start, *batch)
    output = sequences.finish(spark, out, rising_co_pattern())
    matches = collect_sorted_rows(
        output.read(sequences.MATCHES), "raised.reading_id", "severe.reading_id"
    )
    # Partial matches are deduplicated when they are persisted across batches.
    assert matches == [(4, 7), (4, 7), (8, 10)]
    assert collect_sorted_rows(output.read(station_order.COUNTS)) == [("Quay", 8, 1)]


def test_shared_watermark_buffers_releases_and_drops_readings(
    spark, resume, crash, out
):
    def start(stream, out):
        return live_watermark.start(stream, out, delay_ms=0, tick_ms=1)

    def run_and_collect_alerts(tick, *pairs):
        rows = (
            make_reading(co, float(co), ts_ms, received_ms=tick) for co, ts_ms in pairs
        )
        return collect_sorted_values(resume(start, *rows).read(ALERTS), "co")

    crash(start, make_reading(10, 10.0, 3000, received_ms=0), published=True)
    assert run_and_collect_alerts(1, (11, 4000), (12, 5000)) == []
    assert run_and_collect_alerts(
        2, (13, 2000), (14, 5000), (15, 4999), (16, 6000)
    ) == [10, 11]
    assert run_and_collect_alerts(2, (17, 5500)) == [10, 11]
    assert run_and_collect_alerts(3, (99, 9000)) == [10, 11, 12, 14, 17]
    output = live_watermark.finish(spark, out)
    assert collect_sorted_values(output.read(ALERTS), "co") == [10, 11, 12, 14, 16, 17]
    assert collect_sorted_values(output.read(live_watermark.LATE), "co") == [13, 15]


def test_shared_watermark_follows_slowest_feed(spark, tmp_path, resume):
    second_source = StreamSource(spark, tmp_path / "other")

    def start(stream, out):
        return live_watermark.start(
            [stream, second_source.stream], out, delay_ms=0, tick_ms=1
        )

    def make_readings(tick, *pairs):
        return [
            make_reading(co, float(co), ts_ms, received_ms=tick) for co, ts_ms in pairs
        ]

    second_source.deliver(*make_readings(0, (1, 1000), (3, 3000)))
    output = resume(
        start, *make_readings(0, (1, 1000), (2, 9000)), *make_readings(1, (4, 2000))
    )
    assert collect_sorted_rows(output.read(ALERTS), "feed_no", "co") == [(1, 1), (2, 1)]
    second_source.deliver(*make_readings(1, (99, 20_000)))
    resume(
        start, *make_readings(1, (5, 4000), (98, 20_000)), *make_readings(2, (97, 0))
    )
    assert [row["co"] for row in read_records(tmp_path / "out", ALERTS)] == [
        1,
        1,
        3,
        5,
        2,
    ]


def test_every_low_reading_is_released_late_quarantined_or_buffered(frame, resume):
    rows = sorted(generate_edge_case_rows(seed=2)["readings"], key=lambda row: row[-1])
    for batch in (rows[:800], rows[800:1600]):
        output = resume(live_watermark.start, *batch)
    output_dfs = [
        output.read(name)
        for name in (ALERTS, live_watermark.LATE, live_watermark.QUARANTINE)
    ]
    output_dfs.append(backlog.read_buffered_rows(output, live_watermark.EVENT_SCHEMA))
    expected_ids, *ids_per_output = (
        collect_sorted_values(df.filter(is_usable() & co_below(55)), "reading_id")
        for df in (frame("readings", rows[:1600]), *output_dfs)
    )
    assert all(ids_per_output) and sorted(sum(ids_per_output, [])) == expected_ids


@pytest.mark.parametrize("deliveries", [1, 5])
def test_live_alerts_are_independent_of_batch_boundaries(
    spark, sample_tables, configure, deliveries
):
    configure(DELIVERIES_SETTING, deliveries)
    alerts_df = live_watermark_alerts(spark, sample_tables)
    assert_matches_sql(alerts_df, LIVE_WATERMARK_ALERTS_SQL, sample_tables)


def test_future_timestamp_does_not_make_other_stations_late(spark, tmp_path):
    future_reading = make_reading(1, 1.0, 365 * DAY_MS, station="Park", received_ms=0)
    rows = [future_reading, make_reading(9, 2.0, HOUR_MS)]
    alerts_df = live_watermark_alerts(spark, write_tables(tmp_path, readings=rows))
    assert collect_sorted_values(alerts_df, "alert") == [
        "Low CO Alert: 2.000000, Station Name: Quay"
    ]


def test_out_of_order_rows_are_reported(resume, caplog):
    resume(first_alerts.start, make_reading(9, 9.0, 0))
    output = resume(
        first_alerts.start, make_reading(1, 1.0, 0), make_reading(10, 10.0, 1)
    )
    assert collect_sorted_values(output.read(ALERTS), "reading_id") == [9, 10]
    assert collect_sorted_values(output.read(OUT_OF_ORDER), "reading_id") == [1]
    assert "reading_id 1 came after 9" in caplog.text


@pytest.mark.parametrize("start", [first_alerts.start, sessions.start])
def test_small_late_batch_reads_only_its_day_partition(resume, opened, start):
    resume(
        start,
        *(make_reading(day, 1.0, day * DAY_MS + 12 * HOUR_MS) for day in range(4)),
    )
    resume(start, make_reading(9, 1.0, DAY_MS + 12 * HOUR_MS))
    assert {folder[-10:] for folder in opened if "session_days" not in folder} == {
        "1970-01-02"
    }


def test_file_change_reads_only_its_bucket(spark, tmp_path, opened, out):
    source = StreamSource(spark, tmp_path / "files", "dropped_files")
    versions = ["a", "ab", "ab", None, "b"]
    initial_rows = [(n, "data", f"{n}.csv", to_utc_datetime(0), "") for n in range(50)]
    for batch in (
        initial_rows,
        [
            (50 + n, "data", "7.csv", to_utc_datetime(0), t)
            for n, t in enumerate(versions)
        ],
    ):
        source.deliver(*batch)
        file_changes.start(source.stream, out).awaitTermination()
    assert len(set(opened)) == 1
    changes_df = (
        OutputFolder(spark, out)
        .read(file_changes.CHANGES)
        .filter("file_name = '7.csv'")
    )
    statuses = ["new", "appended", "appended", "unchanged", "unreadable", "rewritten"]
    assert collect_sorted_rows(changes_df, "version_no", "status") == list(
        enumerate(statuses, start=1)
    )


def test_maintenance_compacts_expires_and_recovers_from_failure(
    spark, resume, monkeypatch, out
):
    def failing_rename(*_):
        raise OSError("power cut")

    resume(
        alert_history.start,
        *(make_reading(day, 5.0, day * DAY_MS) for day in (0, 1, 2)),
    )
    output = resume(
        alert_history.start,
        make_reading(3, 4.0, DAY_MS),
        make_reading(4, None, 7 * DAY_MS),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "rename", failing_rename)
        alert_history.run_maintenance(output)
    alert_history.run_maintenance(OutputFolder(spark, out))
    output = resume(alert_history.start, make_reading(5, 3.0, 0))
    for _ in range(2):
        alert_history.run_maintenance(output)

    history = [
        row[2:] for row in collect_sorted_rows(alert_history.read_history(output))
    ]
    assert history == [(2, 3, 0), (2, 4, 2), (1, 5, 1)]
    assert output.partitions(ALERTS) == {
        "1970-01-02": "commit-000002",
        "1970-01-03": "commit-000000",
    }
    report = [
        row[1:] for row in collect_sorted_rows(output.read(alert_history.MAINTENANCE))
    ]
    assert report == [(True, 1, 1, 0, 0), (True, 1, 1, 0, 0), (False, 2, 2, 1, 2)]


def test_alarms_plan_avoids_redundant_scans(small_slices, monkeypatch, capsys, resume):
    original_append = Commit.append

    def explain_and_append(commit, name, df):
        df.explain()
        original_append(commit, name, df)

    monkeypatch.setattr(Commit, "append", explain_and_append)
    resume(alarms.start, *(make_reading(n, 45.0 + n % 3 * 5, n) for n in range(2000)))
    plan = capsys.readouterr().out
    assert "slice_" in plan and plan.count("Scan ") <= 2


def test_cooldown_splits_skewed_station_into_bounded_slices(frame, small_slices):
    matches_df = frame(
        "readings", [make_reading(n, 60.0, n * MINUTE_MS) for n in range(4000)]
    )
    timestamped_df = matches_df.withColumn("received_us", unix_micros("received_at"))
    slices_df = cooldown.build_candidate_slices(timestamped_df)
    assert set(
        collect_sorted_values(slices_df.select(size("matches").alias("size")), "size")
    ) == {40}


def test_pattern_streams_restart_independently(spark, tmp_path, inbox, out):
    analyser_source = StreamSource(spark, tmp_path / "observations", "observations")
    streams = {
        "sensor": inbox.stream,
        "analyser": observations_as_events(analyser_source.stream),
    }

    def run(*origins):
        selected_streams = {origin: streams[origin] for origin in origins}
        for query in processing_time.start_many(
            selected_streams, high_co(50), out
        ).values():
            query.awaitTermination()
        return collect_sorted_values(
            processing_time.read_matches(spark, out, list(streams)), "co"
        )

    inbox.deliver(make_reading(1, 51.0, None))
    analyser_source.deliver(("Quay", 61, 0))
    assert run("sensor", "analyser") == [51, 61]
    inbox.deliver(make_reading(2, 52.0, None))
    analyser_source.deliver(("Quay", 62, 0))
    assert run("analyser") == [51, 61, 62]
    assert run("sensor") == [51, 52, 61, 62]


def test_late_alert_merges_sessions_across_midnight(resume):
    event_times = (DAY_MS - HOUR_MS, DAY_MS + HOUR_MS, 5 * DAY_MS)
    output = resume(
        sessions.start, *(make_reading(ts_ms, 9.0, ts_ms) for ts_ms in event_times)
    )
    assert sessions.read_sessions(output).count() == 3
    output = resume(sessions.start, make_reading(6 * DAY_MS, 1.0, DAY_MS))
    assert collect_sorted_rows(sessions.read_sessions(output)) == [
        ("Quay", event_times[0], event_times[1], 3, 1.0),
        ("Quay", event_times[2], event_times[2], 1, 9.0),
    ]
    assert output.partitions(sessions.SESSIONS)["1970-01-06"] == "commit-000000"


def test_silence_is_recorded_while_open_and_closed_when_sensor_resumes(resume):
    def run_and_collect_silences(*heartbeats):
        rows = (
            make_reading(0, None, None, sensor_id, None, hour * HOUR_MS)
            for sensor_id, hour in heartbeats
        )
        silences_df = silences.read_silences(resume(silences.start, *rows))
        hour_columns = {
            name: unix_millis(name) / HOUR_MS for name in ("silent_from", "resumed_at")
        }
        return collect_sorted_rows(silences_df.withColumns(hour_columns))

    assert run_and_collect_silences((1, 0), (2, 2)) == []
    assert run_and_collect_silences((2, 3)) == [(1, 0, None)]
    assert run_and_collect_silences((1, 50)) == [(1, 0, 50), (2, 3, None)]
    assert run_and_collect_silences((1, 25)) == [(1, 0, 25), (1, 25, 50), (2, 3, None)]


def test_confirmation_join_matches_in_either_arrival_order(spark, tmp_path, resume):
    analyser_source = StreamSource(spark, tmp_path / "observations", "observations")
    tolerance_ms = 15 * MINUTE_MS

    def start(stream, out):
        return confirmed_alerts.start(stream, analyser_source.stream, out)

    analyser_source.deliver(("Quay", 51, 9 * DAY_MS))
    output = resume(
        start, make_reading(1, 60.0, DAY_MS - 1), make_reading(2, 60.0, DAY_MS - 2)
    )
    assert collect_sorted_values(
        output.read(confirmed_alerts.PENDING), "reading_id"
    ) == [1, 2]
    analyser_source.deliver(
        ("Quay", 51, DAY_MS - 1 + tolerance_ms), ("Quay", 50, DAY_MS)
    )
    resume(start, make_reading(3, 60.0, 9 * DAY_MS + tolerance_ms))
    analyser_source.deliver(("Quay", 99, DAY_MS - 1 + tolerance_ms))
    output = resume(start)
    assert collect_sorted_values(output.read(ALERTS), "reading_id") == [1, 3]
    assert collect_sorted_values(
        output.read(confirmed_alerts.PENDING), "reading_id"
    ) == [2]


def test_state_persists_across_batch_without_station_matches(resume):
    resume(cooldown.start, make_reading(1, 60.0, 0), make_reading(2, 60.0, 1))
    resume(cooldown.start, make_reading(3, None, 2))
    output = resume(
        cooldown.start,
        make_reading(4, 60.0, HOUR_MS - 1),
        make_reading(5, 60.0, HOUR_MS),
    )
    assert collect_sorted_rows(
        output.read(ALERTS), "reading_id", "suppressed_before"
    ) == [(1, 0), (5, 2)]


def test_invalid_settings_are_rejected(inbox, out):
    with pytest.raises(ValueError, match="clear_at"):
        alarms.start(inbox.stream, out, raise_at=50, clear_at=50)
    with pytest.raises(ValueError, match="cooldown_ms"):
        cooldown.start(inbox.stream, out, cooldown_ms=0)
