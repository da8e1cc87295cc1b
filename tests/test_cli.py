"""Test the CLI with synthetic input data."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from plumewatch.cli import main
from plumewatch.storage.output import OutputFolder
from plumewatch.storage.sinks import ALERTS
from tests.awkward_tables import write_tables
from tests.compare import collect_sorted_values
from tests.inputs import make_reading, read_records, write_file_atomically

RULE = '{"rule_id": 4, "stage_name": "warm", "comparison": ">", "threshold": 1}'


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``@`` with ``tmp_path``."""
    write_file_atomically(tmp_path / "data/a.csv", ["52,53"])
    write_file_atomically(tmp_path / "rules.json", [RULE])
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()], spark
    )


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("echo --feed @/data/a.csv Quay", "station name: Quay, carbon monoxide: 52.0"),
        (
            "low-co-event-time --feed @/data/a.csv Q",
            "Low CO Alert: 52.000000, Station Name: Q",
        ),
        ("follow --path @/data Quay", "station name: Quay, carbon monoxide: 53.0"),
        (
            "live-feed-alerts --feed @/data/a.csv Q --finish",
            "Low CO Alert: 52.000000, Station Name: Q",
        ),
        (
            "high-co-per-feed --feed @/data/a.csv Quay",
            "Station alert - CO: 52, Name: Quay",
        ),
        ("low-co-batch --feed @/data/a.csv Quay", "Pollution Alert: Quay, carbon: 53"),
        ("low-co-batch --feed @/data/a.csv Quay --threshold 53", ""),
        ("low-co-directories --folder @/data Quay", "Alert{id=53}"),
        ("low-co-unkeyed --root @/data", "Low pollution alert: 53.0"),
        (
            "configured-alerts --feed @/data/a.csv Quay time_first --rules @/rules.json",
            "Rule 4 (warm) - CO: 53, Name: Quay",
        ),
    ],
)
def test_jobs_print_alerts(run, capsys, command, printed):
    assert run(f"{command} --out @/out --print") == 0
    assert capsys.readouterr().out.strip() == printed


def test_strict_mode_fails_on_missing_input(run, capsys):
    assert run("low-co-batch --feed @/absent.csv Quay --out @/out --strict") == 1
    assert "absent.csv" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        (
            "low-co-unkeyed --root @/data",
            ["Low pollution alert: 53.0", "Low pollution alert: 2.0"],
        ),
        ("low-co-directories --folder @/data Quay", ["Alert{id=53}", "Alert{id=2}"]),
    ],
)
def test_streaming_job_processes_new_files_until_stopped(
    spark, run, tmp_path, capsys, command, printed
):
    def wait_for_alerts(count):
        deadline = time.monotonic() + 120
        while len(read_records(tmp_path / "out", ALERTS)) < count:
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.2)

    def wait_for_two_progress_updates():
        (query,) = spark.streams.active
        initial_count = len(query.recentProgress)
        while len(query.recentProgress) < initial_count + 2:
            assert not query.awaitTermination(0.2)

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(run, f"{command} --out @/out --live --print")
        try:
            wait_for_alerts(1)
            write_file_atomically(tmp_path / "data/b.csv", ["1,2"])
            wait_for_alerts(2)
            wait_for_two_progress_updates()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert job.result() == 0
    assert capsys.readouterr().out.splitlines() == printed


def test_stream_load_and_query_commands_run_on_stored_tables(spark, run, tmp_path):
    write_tables(
        tmp_path / "tables",
        readings=[make_reading(1, 10.0, 0), make_reading(2, 60.0, 0)],
    )
    run("stream first-alerts --tables @/tables --out @/stream")
    run("ordered-alerts --tables @/tables --out @/ordered --finish")
    run("climbs --tables @/tables --out @/climbs --finish")
    run("stream alert-history --tables @/tables --out @/history")
    run("upkeep --out @/history")
    run("load alert-days --tables @/tables --out @/load")
    run("query filter_above --tables @/tables --save @/query")
    for output_dir in ("stream", "ordered", "history", "load"):
        assert collect_sorted_values(
            OutputFolder(spark, str(tmp_path / output_dir)).read(ALERTS), "co"
        ) == [10]
    assert collect_sorted_values(spark.read.parquet(str(tmp_path / "query")), "co") == [
        60
    ]
