"""End-to-end job tests on real files. All input lines, including malformed ones, are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from plumewatch.audits.feeds import find_short_lines
from plumewatch.errors import BadInputError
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
from plumewatch.sources.text_files import Feed, open_feeds
from plumewatch.storage.output import OutputFolder
from plumewatch.storage.sinks import ALERT_TEXT, ALERTS
from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.inputs import append, read_text_lines, write_file_atomically

CO_FIRST_LINES = [
    *(
        "carbon_monoxide,timestamp",
        "54,1000",
        "55,2000",
        "50,3000",
        "51,3000",
        "-5,4000",
    ),
    *(
        "+7,5000,extra",
        "40.5,6000",
        " 40,7000",
        "",
        "3000000000,8000",
        "4//s2,9000",
        "10,2500",
    ),
    "60,abc",
]
TIME_FIRST_LINES = [
    *(
        "timestamp,carbon_monoxide",
        "1000,99",
        "2000,100",
        "3000,119",
        "4000,120",
        "5000,199.5",
    ),
    *("6000,200", "abc,42", "7000, 42", "8000,NaN", "9000,1e2", "10000,-3,extra"),
]
SHORT_LINES = ["42", "42,", ",", "abc", ""]


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def assign_feed_ids(feeds):
    """Return the feeds with sequential IDs starting at 1."""
    return [
        feed._replace(feed_id=feed_id) for feed_id, feed in enumerate(feeds, start=1)
    ]


def write_feeds_with_short_lines(directory, layout):
    """Write one feed per short-line case, placing it between two lines that would trigger alerts."""
    return [
        Feed(
            write_file_atomically(
                directory / f"{feed_id}.csv", ["60,60", line, "70,70"]
            ),
            "Quay",
            layout,
            feed_id,
        )
        for feed_id, line in enumerate(SHORT_LINES, start=1)
    ]


def test_echo_prints_every_line_and_resumes(spark, tmp_path, out):
    feeds = [
        Feed(
            write_file_atomically(tmp_path / "first, 1.csv", CO_FIRST_LINES),
            "Quay",
            "co_first",
            feed_id=1,
        ),
        Feed(str(tmp_path / "later/second.csv"), "Park", "co_first"),
    ]
    echo_readings.start_on_files(spark, feeds, str(out)).awaitTermination()
    expected_co = [None, "54.0", "55.0", "50.0", "51.0", "-5.0", "7.0"]
    expected_co += [None, None, None, "3.0E9", None, "10.0", None]
    expected = [
        f"station name: {'Quay' if co else ''}, carbon monoxide: {co or '0.0'}"
        for co in expected_co
    ]
    assert read_text_lines(out, echo_readings.MESSAGES_TABLE) == expected
    bad_lines = OutputFolder(spark, str(out)).read(echo_readings.BAD_LINES_TABLE)
    assert collect_sorted_rows(bad_lines)[0] == (
        1,
        1,
        0,
        "Quay",
        CO_FIRST_LINES[0],
        "bad_co",
    )
    assert bad_lines.count() == 6

    write_file_atomically(tmp_path / "later/second.csv", ["-0,1"])
    echo_readings.start_on_files(spark, feeds, str(out)).awaitTermination()
    expected.append("station name: Park, carbon monoxide: 0.0")
    assert read_text_lines(out, echo_readings.MESSAGES_TABLE) == expected


def test_echo_handles_file_appends_and_rewrites(spark, tmp_path, out):
    def run_and_get_co_values(path):
        feeds = [Feed(path, "Quay", "co_first")]
        echo_readings.start_on_files(spark, feeds, str(out)).awaitTermination()
        return [
            line.split()[-1]
            for line in read_text_lines(out, echo_readings.MESSAGES_TABLE)
        ]

    assert run_and_get_co_values(append(tmp_path / "log.csv", "1,1\n2,2")) == [
        "1.0",
        "2.0",
    ]
    assert run_and_get_co_values(append(tmp_path / "log.csv", "\n3,3\n")) == [
        "1.0",
        "2.0",
        "3.0",
    ]
    rewritten_path = write_file_atomically(tmp_path / "log.csv", ["1,1", "9,2", "3,3"])
    assert run_and_get_co_values(rewritten_path)[3:] == ["1.0", "9.0", "3.0"]


def test_follow_files_prints_readings_and_reports_bad_lines(spark, tmp_path, out):
    write_file_atomically(tmp_path / "quay/a.csv", ["time,co\n1,10\n2,2"], ending="")
    write_file_atomically(tmp_path / "quay/archive/b.csv", ["1,99"])
    station_by_path = {
        str(tmp_path / "quay"): "Quay",
        write_file_atomically(tmp_path / "park.csv", ["1,30"]): "Park",
    }
    follow_files.start_on_files(spark, station_by_path, str(out)).awaitTermination()
    append(tmp_path / "quay/a.csv", "0")
    follow_files.start_on_files(
        spark, station_by_path, str(out), input_ends=True
    ).awaitTermination()

    expected_readings = [("Park", 30), ("", 0), ("Quay", 10), ("Quay", 20)]
    expected = [
        f"station name: {station}, carbon monoxide: {co}.0"
        for station, co in expected_readings
    ]
    assert read_text_lines(out, echo_readings.MESSAGES_TABLE) == expected
    bad_lines = OutputFolder(spark, str(out)).read(echo_readings.BAD_LINES_TABLE)
    assert collect_sorted_rows(bad_lines, "file_name", "line_no", "raw_line") == [
        ("a.csv", 1, "time,co")
    ]


def test_final_live_feed_alerts_match_batch_job(spark, tmp_path, out, caplog):
    fast_path = tmp_path / "fast.csv"
    slow_path = tmp_path / "slow.csv"
    paths = [
        write_file_atomically(fast_path, CO_FIRST_LINES[:7]),
        write_file_atomically(slow_path, ["2,1500", "99,3000"]),
        "absent.csv",
    ]
    feeds = assign_feed_ids(Feed(path, "Quay", "co_first") for path in paths)

    def run_and_get_alerts(input_feeds=feeds):
        live_feed_alerts.start_on_files(spark, input_feeds, str(out)).awaitTermination()
        return collect_sorted_rows(
            OutputFolder(spark, str(out)).read(ALERTS), "alert_no", "co"
        )

    assert run_and_get_alerts() == [(1, 54), (2, 2)]
    append(fast_path, "\n".join(CO_FIRST_LINES[7:]))
    append(slow_path, "3,2999\n4,4500\n")
    assert run_and_get_alerts()[2:] == [(3, 50), (4, 51), (5, -5)]
    with pytest.raises(BadInputError, match="added after the first start"):
        run_and_get_alerts([Feed(str(fast_path), "Park", "co_first")])

    live_output = live_feed_alerts.finish(spark, str(out))
    assert "Quay - File not found" in caplog.text
    batch_output = low_co_event_time.run(
        *open_feeds(spark, feeds), str(tmp_path / "batch")
    )
    for table in (
        ALERTS,
        low_co_event_time.REJECTS_TABLE,
        low_co_event_time.MISSING_FILES_TABLE,
    ):
        assert collect_sorted_rows(
            live_output.read(table).drop("released_offset")
        ) == collect_sorted_rows(batch_output.read(table))
    counts = collect_sorted_rows(
        live_output.read(live_feed_alerts.FEEDS_TABLE),
        "feed_id",
        "line_count",
        "late_count",
    )
    assert counts == [(1, 14, 1), (2, 4, 1), (3, 0, 0)]


def test_event_time_job_writes_ordered_alerts_and_reports(spark, tmp_path, out, caplog):
    shared_path = write_file_atomically(tmp_path / "shared.csv", CO_FIRST_LINES)
    feeds = [
        Feed(shared_path, "Quay", "co_first"),
        Feed(shared_path, "Park", "co_first"),
        Feed(
            write_file_atomically(tmp_path / "other.csv", ["1,3500"]),
            "Park",
            "co_first",
        ),
        Feed(str(tmp_path / "absent.csv"), "Yard", "co_first"),
    ]
    output = low_co_event_time.run(*open_feeds(spark, assign_feed_ids(feeds)), str(out))

    expected_co_by_station = {
        "Park": [54, 50, 51, 1, -5, 7, 42],
        "Quay": [54, 50, 51, -5, 7, 42],
    }
    assert read_text_lines(out, ALERT_TEXT) == [
        f"Low CO Alert: {co}.000000, Station Name: {station}"
        for station, values in expected_co_by_station.items()
        for co in values
    ]
    rejects = output.read(low_co_event_time.REJECTS_TABLE).filter("feed_id = 1")
    assert collect_sorted_rows(rejects, "line_no", "message") == [
        (line_no, f"Quay - Error with line number: {line_no}")
        for line_no in (1, 8, 9, 10, 14)
    ]
    counts = collect_sorted_rows(output.read(low_co_event_time.FEED_COUNTS_TABLE))
    assert counts[0] == (1, "Quay", 14, 5, 1, 6, "Quay - Number of lines processed: 14")
    assert counts[3] == (4, "Yard", 0, 0, 0, 0, "Yard - Number of lines processed: 0")
    assert collect_sorted_values(
        output.read(low_co_event_time.MISSING_FILES_TABLE), "feed_id"
    ) == [4]
    assert "Yard - File not found" in caplog.text


def test_high_co_alerts_are_stored_per_feed(spark, tmp_path, out):
    path = write_file_atomically(tmp_path / "shared.csv", CO_FIRST_LINES)
    feeds = [Feed(path, station, "co_first") for station in ("Quay", "", " ")]
    output = high_co_per_feed.run(
        *open_feeds(spark, assign_feed_ids(feeds)), str(out), strict=True
    )
    for feed_id, feed in enumerate(feeds, start=1):
        expected = [
            f"Station alert - CO: {co}, Name: {feed.station}" for co in (51, 54, 55)
        ]
        alerts = collect_sorted_values(
            high_co_per_feed.read_feed_alerts(output, feed_id), "alert"
        )
        assert alerts == (expected if feed.station else [])


def test_truncated_line_stops_only_its_own_feed(spark, tmp_path, out):
    inputs = open_feeds(spark, write_feeds_with_short_lines(tmp_path, "co_first"))
    with pytest.raises(BadInputError, match="cut off"):
        high_co_per_feed.run(*inputs, str(out), strict=True)
    output = high_co_per_feed.run(*inputs, str(out))
    stopped_feeds = output.read(high_co_per_feed.STOPPED_FEEDS_TABLE)
    assert collect_sorted_rows(stopped_feeds, "feed_id", "raw_line") == [
        (1, "42"),
        (2, "42,"),
        (3, ","),
    ]
    assert collect_sorted_values(output.read(ALERTS), "feed_id") == [
        1,
        2,
        3,
        4,
        4,
        5,
        5,
    ]


def test_batch_job_rejects_invalid_files_entirely(spark, tmp_path, out):
    feeds = write_feeds_with_short_lines(tmp_path, "time_first")
    feeds.append(Feed(str(tmp_path / "absent.csv"), "Yard", "time_first"))
    feeds.append(
        Feed(
            write_file_atomically(tmp_path / "good.csv", TIME_FIRST_LINES),
            "Park",
            "time_first",
        )
    )
    feeds_df, lines_df = open_feeds(spark, assign_feed_ids(feeds))
    with pytest.raises(BadInputError, match="file_id=.*raw_line="):
        find_short_lines(lines_df, strict=True)
    with pytest.raises(BadInputError, match="cannot be loaded"):
        low_co_batch.run(feeds_df, lines_df, str(out), strict=True)
    assert read_text_lines(out, ALERT_TEXT) == []

    rejected_files = low_co_batch.run(feeds_df, lines_df, str(out)).read(
        low_co_batch.REJECTED_FILES_TABLE
    )
    assert collect_sorted_rows(rejected_files, "feed_id", "reason", "raw_line") == [
        *(
            (feed_id, "short_line", line)
            for feed_id, line in enumerate(SHORT_LINES, start=1)
        ),
        (6, "missing", None),
    ]
    expected = [f"Pollution Alert: Park, carbon: {co}" for co in (-3, 42, 99)]
    assert sorted(read_text_lines(out, ALERT_TEXT)) == expected


def test_directory_watcher_reprocesses_modified_files(spark, tmp_path, out):
    station_by_dir = {str(tmp_path / "quay"): "Quay", str(tmp_path / "park"): "Park"}

    def run_and_get_new_alerts():
        previous_commit_count = OutputFolder(spark, str(out)).commit_count
        low_co_directories.watch(spark, station_by_dir, str(out))
        alerts = OutputFolder(spark, str(out)).read_since(ALERTS, previous_commit_count)
        return [
            row[1:]
            for row in collect_sorted_rows(alerts, "line_no", "station", "alert_id")
        ]

    write_file_atomically(tmp_path / "quay/a.csv", TIME_FIRST_LINES)
    write_file_atomically(tmp_path / "quay/archive/b.csv", ["1,1"])
    expected_ids = (0, 99, 100, 119, 0, 0, 0, 0, 0, -3)
    assert run_and_get_new_alerts() == [
        ("Quay" if alert_id else "", alert_id) for alert_id in expected_ids
    ]
    write_file_atomically(tmp_path / "quay/a.csv", ["1000,99", "42,", "2000,1"])
    assert run_and_get_new_alerts() == [("Quay", 99)]
    stopped_files = OutputFolder(spark, str(out)).read(
        low_co_directories.STOPPED_FILES_TABLE
    )
    assert collect_sorted_rows(stopped_files, "file_name", "line_no", "raw_line") == [
        ("a.csv", 2, "42,")
    ]


def test_directory_watcher_fails_on_short_line_in_strict_mode(spark, tmp_path, out):
    write_file_atomically(tmp_path / "quay/a.csv", ["1,1", "abc"])
    with pytest.raises(StreamingQueryException, match="too few fields"):
        low_co_directories.watch(
            spark, {str(tmp_path / "quay"): "Quay"}, str(out), strict=True
        )
    assert not OutputFolder(spark, str(out)).has_table(ALERTS)


def test_recursive_scan_reads_each_file_once_in_line_order(spark, tmp_path, out):
    root = tmp_path / "data"
    lines = [line.replace(",", "|") for line in TIME_FIRST_LINES + SHORT_LINES]
    write_file_atomically(root / "_deep/.down/a.csv", lines, ending="\r\n")
    low_co_unkeyed.start_on_files(
        spark, str(root), str(out), delimiter="|"
    ).awaitTermination()
    write_file_atomically(root / "_deep/.down/a.csv", ["1|1"])
    write_file_atomically(root / "_part=1.csv", ["1|1"])
    write_file_atomically(root / "b.csv", ["1|1e-4", "2|-0", "3|-Infinity"])
    low_co_unkeyed.start_on_files(
        spark, str(root), str(out), delimiter="|"
    ).awaitTermination()

    expected_co = [
        "0.0",
        "99.0",
        "100.0",
        "119.0",
        "120.0",
        "199.5",
        "0.0",
        "42.0",
        "100.0",
        "-3.0",
    ]
    expected_co += ["0.0"] * len(SHORT_LINES) + ["1.0E-4", "-0.0", "-Infinity"]
    assert read_text_lines(out, ALERT_TEXT) == [
        f"Low pollution alert: {co}" for co in expected_co
    ]


def test_configured_job_reports_problems_and_is_idempotent(frame, out):
    feeds = [
        (1, "Quay", 1, "a.csv", "co_first"),
        (2, "Quay", 1, "a.csv", "sideways"),
        (3, "Park", 2, "b.csv", "time_first"),
    ]
    lines = [(1, 0, "42"), (1, 3, "10,1000")]
    rules = [
        (1, "low", "<", 55.0, None),
        (2, "draft", ">", None, None),
        (3, "old", "", 1.0, None),
    ]
    inputs = (
        frame("feeds", feeds),
        frame("feed_lines", lines),
        frame("alert_rules", rules),
    )
    configured_alerts.run(*inputs, str(out))
    output = configured_alerts.run(*inputs, str(out))

    assert collect_sorted_rows(output.read(ALERTS)) == [
        (1, "Quay", 3, 10, 1000, 1, "low")
    ]
    quarantine = output.read(configured_alerts.QUARANTINE_TABLE)
    assert collect_sorted_rows(quarantine) == [(1, "Quay", 0, "42", "too_few_fields")]
    assert collect_sorted_rows(output.read(configured_alerts.PROBLEMS_TABLE)) == [
        ("feed", 2, "unknown_layout", "sideways"),
        ("feed", 3, "missing_file", "b.csv"),
        ("rule", 2, "no_threshold", "draft"),
        ("rule", 3, "switched_off", "old"),
    ]
