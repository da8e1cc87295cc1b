"""Test that loads are idempotent, order-independent, and preserve unaffected data."""

import re

import pytest

from plumewatch.functions.times import DAY_MS
from plumewatch.loads import (
    alert_days,
    current_readings,
    feed_table,
    rewritten_files,
    station_history,
)
from plumewatch.plans.ingestion import tag_station
from plumewatch.sources.tables import read_table, read_tables
from plumewatch.sources.text_files import Feed, open_feeds
from plumewatch.storage.files import FileSystem
from plumewatch.storage.output import Commit, OutputFolder
from plumewatch.storage.sinks import ALERTS
from tests.awkward_tables import to_utc_datetime
from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.inputs import make_reading, read_records, write_file_atomically


@pytest.fixture
def out(tmp_path):
    return str(tmp_path)


def test_each_feed_line_is_written_to_exactly_one_table(spark, awkward_tables, out):
    inputs = read_tables(spark, awkward_tables, "feeds", "feed_lines")
    feed_table.ingest(*inputs, out)
    output = feed_table.ingest(*inputs, out)
    key_columns = ("feed_id", "byte_offset")
    valid_df = output.read(feed_table.READINGS)
    quarantined_df = output.read(feed_table.QUARANTINE)
    written_keys = sorted(
        collect_sorted_rows(valid_df, *key_columns)
        + collect_sorted_rows(quarantined_df, *key_columns)
    )
    assert written_keys == collect_sorted_rows(
        tag_station(spark, awkward_tables), *key_columns
    )
    reasons = {"too_few_fields", "bad_co", "bad_time", "time_out_of_range"}
    assert set(collect_sorted_values(quarantined_df, "reason")) == reasons


def test_feed_reload_overwrites_only_its_own_feeds(frame, out):
    def load(feed_id, *raw_lines):
        feeds = frame("feeds", [(feed_id, "Quay", 1, "a.csv", "co_first")])
        lines = frame(
            "feed_lines", [(1, offset, line) for offset, line in enumerate(raw_lines)]
        )
        return feed_table.ingest(feeds, lines, out)

    load(1, "10,0", "header")
    load(2, "20,0", f"21,{DAY_MS}", "header")
    output = load(2, f"22,{2 * DAY_MS}")
    assert collect_sorted_rows(output.read(feed_table.READINGS), "feed_id", "co") == [
        (1, 10),
        (2, 22),
    ]
    assert collect_sorted_values(output.read(feed_table.QUARANTINE), "feed_id") == [1]


def test_loading_new_files_preserves_existing_data(spark, tmp_path):
    quay, park = (
        Feed(write_file_atomically(tmp_path / name, ["1,1"]), name, "co_first")
        for name in ("Q", "P")
    )
    for feeds in ([quay], [park], [park]):
        output = feed_table.ingest(*open_feeds(spark, feeds), str(tmp_path / "out"))
    assert collect_sorted_values(output.read(feed_table.READINGS), "station") == [
        "P",
        "Q",
    ]


def test_history_files_are_sorted_by_station_and_sequence_number(
    spark, awkward_tables, configure, small_slices, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    readings = read_table(spark, awkward_tables, "readings")
    output = station_history.store(readings, str(tmp_path))
    files = output.read(station_history.HISTORY).inputFiles()
    stored_rows = read_records(tmp_path, station_history.HISTORY)
    sort_keys = [(row["station"], row["seq_no"]) for row in stored_rows]

    assert len(files) > 1 and sort_keys == sorted(sort_keys)
    assert list(stored_rows[0]) == [*readings.columns, "seq_no"]
    station_keys = (
        station_history.read_station_history(output, "100% N/S")
        .select("station", "seq_no")
        .collect()
    )
    assert station_keys == [key for key in sort_keys if key[0] == "100% N/S"]


def test_stale_duplicate_and_interrupted_file_loads_leave_table_unchanged(
    spark, frame, out, monkeypatch
):
    def load(*versions):
        rows = [
            (day, "data", name, to_utc_datetime(day * DAY_MS), text)
            for day, name, text in versions
        ]
        rewritten_files.merge_load(frame("dropped_files", rows), out)

    def collect_readings():
        return collect_sorted_rows(
            rewritten_files.read_readings(OutputFolder(spark, out)), "file_name", "co"
        )

    def raise_os_error(*_):
        raise OSError("power cut")

    initial_versions = [(1, "a", "1,10\n2,11"), (2, "b", "1,20")]
    load(*initial_versions)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "rename", raise_os_error)
        load((5, "a", ""))
    assert collect_readings() == [("a", 10), ("a", 11), ("b", 20)]

    load((5, "a", ""))
    load(*initial_versions, (4, "a", "1,12"))
    assert collect_readings() == [("b", 20)]
    output = OutputFolder(spark, out)
    assert output.commit_count == 2
    assert output.partitions(rewritten_files.READINGS) == {
        "1970-01-03": "commit-000000"
    }


def test_upsert_is_idempotent_and_order_independent(frame, out):
    day1_rows = [make_reading(1, 10.0, 5), make_reading(2, None, 6)]
    day2_rows = [make_reading(3, 11.0, 5, received_ms=DAY_MS)]
    current_readings.upsert_load(frame("readings", day2_rows), out)
    current_readings.upsert_daily(frame("readings", day1_rows + day2_rows), out)
    output = current_readings.upsert_load(frame("readings", day1_rows), out)
    assert collect_sorted_rows(current_readings.read_current(output)) == [
        (1, 5, 3, "Quay", 11.0, 2, True)
    ]
    quarantine = output.read(current_readings.QUARANTINE)
    assert collect_sorted_rows(quarantine, "reading_id", "reason") == [(2, "bad_co")]


def test_partial_then_full_day_upsert_matches_single_load(frame, out):
    day_rows = [
        make_reading(1, 12.0, 4),
        make_reading(2, 10.0, 5),
        make_reading(3, 11.0, 5),
        make_reading(4, 13.0, 6),
    ]
    current_readings.upsert_daily(frame("readings", day_rows[1:2]), out)
    for _ in range(2):
        output = current_readings.upsert_daily(frame("readings", day_rows), out)
    current_rows = collect_sorted_rows(
        current_readings.read_current(output), "ts_ms", "co", "delivery_count"
    )
    assert (
        current_rows == [(4, 12, 1), (5, 11, 2), (6, 13, 1)]
        and output.commit_count == 2
    )


def test_upserting_one_late_row_does_not_shuffle_existing_partition(
    frame, configure, monkeypatch, capsys, out
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    current_readings.upsert_load(
        frame("readings", [make_reading(n, 1.0, n) for n in range(99)]), out
    )
    original_replace_partitions = Commit.replace_partitions

    def explain_and_write(commit, name, df, *args, **kwargs):
        if name == current_readings.CURRENT.name:
            df.explain()
        original_replace_partitions(commit, name, df, *args, **kwargs)

    monkeypatch.setattr(Commit, "replace_partitions", explain_and_write)
    output = current_readings.upsert_load(
        frame("readings", [make_reading(100, 2.0, 7)]), out
    )
    assert re.search(
        r"^   \+- BroadcastHashJoin .*LeftAnti", capsys.readouterr().out, re.MULTILINE
    )
    assert collect_sorted_values(current_readings.read_current(output), "co") == [
        1
    ] * 98 + [2]


def test_daily_upsert_avoids_full_scans_for_load_sizes_and_edge_case_rows(
    frame, rows_read, out
):
    rows = [make_reading(n, 1.0, n // 1000 * DAY_MS + n) for n in range(1000, 3000)]
    rows += [make_reading(0, 1.0, 0), make_reading(3000, None, DAY_MS)]
    rows += [
        make_reading(3000 + day, 2.0, 0, received_ms=day * DAY_MS) for day in (1, 2)
    ]
    readings = frame("readings", rows)
    # Allow two full scans: one for the current readings table and one for the applied IDs table.
    assert rows_read(lambda: current_readings.upsert_daily(readings, out)) < 2.1 * len(
        rows
    )


def test_daily_upsert_handles_duplicates_nulls_and_clock_skew(frame, out):
    now_ms = 100 * DAY_MS
    rows = [
        make_reading(1, 1.0, now_ms),
        make_reading(1, 1.0, now_ms),
        make_reading(2, 2.0, now_ms, received_ms=2 * now_ms),
    ]
    rows += [
        make_reading(3 + day, 3.0, now_ms, None, received_ms=now_ms + day * DAY_MS)
        for day in (0, 1)
    ]
    rows += [
        make_reading(5, 5.0, 7, received_ms=now_ms),
        make_reading(6, 6.0, None),
        make_reading(7, None, now_ms),
    ]
    empty_output = current_readings.upsert_daily(frame("readings", []), out)
    assert collect_sorted_rows(current_readings.read_current(empty_output)) == []

    output = current_readings.upsert_daily(frame("readings", rows), out)
    assert set(current_readings.read_current(output).collect()) == {
        (1, now_ms, 2, "Quay", 2.0, 3, True),
        (None, now_ms, 4, "Quay", 3.0, 2, False),
        (1, 7, 5, "Quay", 5.0, 1, False),
    }
    quarantine = output.read(current_readings.QUARANTINE)
    assert quarantine.columns == [*frame("readings", []).columns, "reason"]
    assert collect_sorted_rows(quarantine, "reading_id", "reason") == [
        (6, "bad_time"),
        (7, "bad_co"),
    ]
    assert collect_sorted_values(
        output.read(current_readings.APPLIED), "reading_id"
    ) == [1, *range(1, 8)]


def test_backfill_rewrites_only_partitions_with_new_alerts(spark, frame, out):
    def list_partition_files(day):
        return OutputFolder(spark, out).read(ALERTS, [day]).inputFiles()

    initial_rows = [make_reading(1, 1.0, 0), make_reading(2, 1.0, DAY_MS)]
    backfill_df = frame(
        "readings",
        [initial_rows[0], make_reading(3, 99.0, 0), make_reading(4, 1.0, DAY_MS)],
    )
    alert_days.backfill(frame("readings", initial_rows), out)
    original_files = list_partition_files("1970-01-01")

    assert alert_days.backfill(backfill_df, out) == {"1970-01-02"}
    assert alert_days.backfill(backfill_df, out) == set()
    assert list_partition_files("1970-01-01") == original_files
    assert collect_sorted_values(
        OutputFolder(spark, out).read(ALERTS), "reading_id"
    ) == [1, 2, 4]
