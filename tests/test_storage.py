"""Tests for atomic output commits and scratch space in the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error, repeat

from plumewatch.storage import totals
from plumewatch.storage.output import OutputFolder
from plumewatch.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from plumewatch.storage.sinks import reconcile_alerts, write_alerts
from tests.compare import collect_sorted_rows, collect_sorted_values


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out, [a] {b} 100%")


def test_commit_replaces_or_appends_to_tables(spark, out):
    for start in (0, 10):
        with OutputFolder(spark, out).commit() as commit:
            commit.replace("latest", spark.range(start, start + 2))
            commit.append("log", spark.range(start, start + 2))
    output = OutputFolder(spark, out)
    assert collect_sorted_values(output.read("latest"), "id") == [10, 11]
    assert collect_sorted_values(output.read("log"), "id") == [0, 1, 10, 11]
    assert collect_sorted_values(output.read_since("log", 1), "id") == [10, 11]
    assert output.superseded() == [f"{out}/commit-000000/latest"]
    with pytest.raises(FileNotFoundError, match="other"):
        output.read("other")


def test_incremental_read_preserves_write_order(spark, out):
    increasing_size_df = spark.range(0, 8, numPartitions=4).withColumn(
        "text", repeat(lit("ab"), "id")
    )
    output = OutputFolder(spark, out)
    with output.commit() as commit:
        commit.append("log", increasing_size_df)
    assert [row.id for row in output.read_since("log", 0).collect()] == list(range(8))
    assert output.read_since("log", 1).isEmpty()


def test_failed_write_publishes_nothing(spark, out):
    output = OutputFolder(spark, out)
    with output.commit("first") as commit:
        commit.append("log", spark.range(1))
    with pytest.raises(Exception, match="disk full"), output.commit("second") as commit:
        commit.append("log", spark.range(5))
        commit.replace(
            "state", spark.range(1).filter(raise_error(lit("disk full")).isNull())
        )

    for reader in (output, OutputFolder(spark, out)):
        assert collect_sorted_values(reader.read("log"), "id") == [0]
        assert reader.has_load("first") and not reader.has_load("second")
        assert not reader.has_table("state")


def test_only_specified_partitions_are_overwritten(spark, frame, out):
    output = OutputFolder(spark, out)

    def write(rows, partitions=None):
        with output.commit() as commit:
            commit.replace_partitions(
                "days", frame("day int, co int", rows), "day", partitions
            )

    write([(-1, 10), (2, 20), (3, 30)])
    write([(2, 21), (4, 40)], partitions={"2", "3", "4"})
    with pytest.raises(ValueError, match="outside"):
        write([(-1, 11)], partitions={"2"})

    assert collect_sorted_rows(output.read("days")) == [(-1, 10), (2, 21), (4, 40)]
    assert collect_sorted_rows(output.read("days", partitions={"3", "4"})) == [(4, 40)]
    assert output.partitions("days")["-1"] == "commit-000000"
    assert output.superseded() == [
        f"{out}/commit-000000/days/day_part={day}" for day in (2, 3)
    ]


def test_partition_appends_are_compacted_periodically(spark, frame, monkeypatch, out):
    monkeypatch.setattr(totals, "MAX_APPENDS", 2)
    output = OutputFolder(spark, out)
    for rows in ([(1, 10), (2, 20)], [(1, 11)], [(2, 21)]):
        with output.commit() as commit:
            totals.extend_partitions(
                commit, "days", frame("day int, co int", rows), "day"
            )
    assert collect_sorted_values(output.read("days"), "co") == [10, 11, 20, 21]
    assert output.partitions("days") == {
        "1": "commit-000002",
        "2": "commit-000000 commit-000002",
    }
    assert output.superseded() == [
        f"{out}/commit-00000{n}/days/day_part=1" for n in (0, 1)
    ]


def test_rerun_overwrites_text_and_table_outputs(frame, out):
    write_alerts(frame("alert string", [("old",)]), out)
    messages = ['a, "b" \\ ', 'a, "b" \\ ', "two\r\nlines", "ø" * 20_000]
    output = write_alerts(frame("alert string", zip(messages)), out)
    expected = [(messages[0], 2, 2), ("two  lines", 1, 1), (messages[3], 1, 1)]
    assert collect_sorted_rows(reconcile_alerts(output)) == expected


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second and second.startswith(get_checkpoint_folder(spark))
    files = materialize(spark.range(3)).inputFiles()
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_folder = Path(create_scratch_folder(spark).removeprefix("file:"))
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark)
        spark.range(1).write.parquet(f"{scoped_folder}/rows")
    assert (
        unscoped_folder.exists()
        and not Path(scoped_folder.removeprefix("file:")).exists()
    )


def test_cluster_requires_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
