"""Tests for file sources, folder watchers and table replay."""

import gzip
import os
import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from plumewatch.operators.feeds import tag_feeds
from plumewatch.operators.lines import explode_lines
from plumewatch.sizing import BLOCK_BYTES_SETTING, TRIGGER_BYTES_SETTING
from plumewatch.sources.follower import flush_unterminated_lines, start_following
from plumewatch.sources.replay import DELIVERIES_SETTING, replay
from plumewatch.sources.tables import stream_table
from plumewatch.sources.text_files import (
    Feed,
    build_feeds_table,
    open_feeds,
    read_feed_files,
    read_lines,
)
from plumewatch.sources.watcher import FILES, FolderWatcher
from plumewatch.storage.output import OutputFolder
from plumewatch.streaming.runner import start_commits, start_file_sink
from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.inputs import StreamSource, append, make_reading, write_file_atomically


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_read_lines_preserves_order_across_partitions(
    spark, configure, tmp_path, ending
):
    configure(BLOCK_BYTES_SETTING, 29)
    lines = ["" if n % 7 == 0 else "ø" * (n % 23) + str(n) for n in range(900)]
    write_file_atomically(tmp_path / "long.csv", lines, ending)
    offsets = accumulate((len((line + ending).encode()) for line in lines), initial=0)

    lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.select(spark_partition_id()).distinct().count() > 4
    actual = lines_df.select("line_no", "byte_offset", "raw_line").collect()
    assert actual == list(zip(range(1, 901), offsets, lines))


def test_read_lines_matches_explode_lines(spark, frame, tmp_path, capsys):
    file_contents = {
        "_old/a.csv": "\ufeffheader\r\n1\r\n",
        "_h.csv": "2\r\r3\x0b4",
        ".git/.b": "\n" + "x" * 3_000_000 + "\n5",
        "empty.csv": "",
    }
    paths = [
        f"file:{write_file_atomically(tmp_path / name, [text], '')}"
        for name, text in file_contents.items()
    ]
    files_df = frame(
        "file_path string, file_text string", zip(paths, file_contents.values())
    )
    table_lines_df = explode_lines(files_df)
    disk_lines_df = read_lines(spark, str(tmp_path))
    assert collect_sorted_rows(
        disk_lines_df, *table_lines_df.columns
    ) == collect_sorted_rows(table_lines_df)

    disk_lines_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "raw_line" in columns for columns in shuffle_inputs
    )


def test_open_feeds_handles_shared_missing_and_compressed_files(spark, tmp_path):
    shared_path = write_file_atomically(tmp_path / "a+b 100% [ø], {1}.csv", ["1", "2"])
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"3\n4"))
    paths = [
        shared_path,
        shared_path,
        str(tmp_path / "absent.csv"),
        str(tmp_path / "packed.csv.gz"),
    ]
    feeds_df, lines_df = open_feeds(
        spark, [Feed(path, "Quay", "co_first") for path in paths]
    )
    file_ids = [feed.file_id for feed in feeds_df.collect()]
    assert (
        len(set(collect_sorted_values(feeds_df, "feed_id"))) == 4
        and len(set(file_ids)) == 3
    )
    indexed_lines = sorted(
        (file_ids.index(file_id), *line) for file_id, *line in lines_df.collect()
    )
    assert indexed_lines == [(0, 0, "1"), (0, 2, "2"), (3, 0, "3"), (3, 2, "4")]


def test_feed_id_is_independent_of_list_order(spark):
    quay = Feed("a.csv", "Quay", "co_first")
    park = Feed("a.csv", "Park", "co_first")
    forward_df, reversed_df = (
        build_feeds_table(spark, feeds) for feeds in ([quay, park], [park, quay])
    )
    assert forward_df.collect() == reversed_df.collect()[::-1]


def test_open_feeds_returns_no_lines_when_all_files_are_missing(spark, tmp_path):
    _, lines_df = open_feeds(
        spark, [Feed(str(tmp_path / "absent.csv"), "Quay", "co_first")]
    )
    assert lines_df.count() == 0


def test_feed_paths_resolve_relative_to_root(frame, tmp_path):
    write_file_atomically(tmp_path / "exports/ærø/co log.csv", ["1,2"])
    write_file_atomically(tmp_path / "exports/unlisted.csv", ["3,4"])
    feeds_df = frame("feeds", [(1, "Ærø", 9, "exports/ærø/co log.csv", "co_first")])
    assert collect_sorted_rows(read_feed_files(feeds_df, str(tmp_path))) == [
        (9, 0, "1,2")
    ]


def test_feed_lines_are_never_broadcast(frame, tmp_path, capsys):
    write_file_atomically(tmp_path / "shared.csv", ["1,2", "3,4"])
    feeds_df = frame(
        "feeds",
        [(feed_id, "Quay", 9, "shared.csv", "co_first") for feed_id in range(500)],
    )
    tagged_df = tag_feeds(read_feed_files(feeds_df, str(tmp_path)), feeds_df)
    assert len(tagged_df.collect()) == 1000
    tagged_df.explain("formatted")
    assert not re.search(
        r"\) BroadcastExchange\nInput .*raw_line", capsys.readouterr().out
    )


def test_read_feed_files_reads_only_files_under_root_without_listing(
    frame, tmp_path, monkeypatch
):
    monkeypatch.delattr("plumewatch.sources.text_files.list_files")
    for name in ("outside.csv", "root/in/a+b 100%.csv", "root/.b.crc", "root/_c.csv"):
        write_file_atomically(tmp_path / name, [name])
    paths = [
        "in/a+b 100%.csv",
        "_c.csv",
        "absent.csv",
        "in",
        "",
        ".b.crc",
        "../outside.csv",
    ]
    paths += ["./_c.csv", "/_c.csv", "_c.csv/d", "_c\0.csv", "x" * 300, None]
    feeds_df = frame(
        "feeds", [(n, "Quay", n, path, "co_first") for n, path in enumerate(paths)] * 2
    )
    lines_df = read_feed_files(feeds_df, str(tmp_path / "root"))
    assert collect_sorted_rows(lines_df) == [
        (0, 0, "root/in/a+b 100%.csv"),
        (1, 0, "root/_c.csv"),
    ]


def test_watcher_reads_each_file_once_regardless_of_age(spark, tmp_path, out):
    root, seen = tmp_path / "data", []

    def run_watcher():
        def record_files(files_df, commit):
            seen.extend(collect_sorted_rows(files_df, "file_name", "length"))

        FolderWatcher([str(root)], once=True).start(
            spark, out, record_files
        ).awaitTermination()
        return seen

    write_file_atomically(root / "_old/.b/first.csv", ["1"])
    write_file_atomically(root / "_unfinished.csv", ["2"])
    assert run_watcher() == [("first.csv", 2)]
    write_file_atomically(root / "_old/.b/first.csv", ["1", "3"])
    os.utime(write_file_atomically(root / "archived.csv", ["44"]), (1000, 1000))
    assert run_watcher() == [("first.csv", 2), ("archived.csv", 3)]


def test_watcher_emits_each_file_version_once(spark, configure, tmp_path, out):
    configure(TRIGGER_BYTES_SETTING, 4)
    root = tmp_path / "data"

    def poll():
        batches = []
        FolderWatcher([str(root), str(root / "sub")]).poll(
            OutputFolder(spark, out),
            lambda files_df, _: batches.append(
                collect_sorted_rows(files_df, "folder", "file_name", "length")
            ),
        )
        return batches

    assert poll() == []
    write_file_atomically(root / "a b.csv", ["1"])
    write_file_atomically(root / ".unfinished", ["2"])
    assert (poll(), poll()) == ([[(f"file:{root}", "a b.csv", 2)]], [])
    write_file_atomically(root / "a b.csv", [])
    os.utime(write_file_atomically(root / "sub/archived.csv", ["4444"]), (1000, 1000))
    assert poll() == [
        [(f"file:{root}/sub", "archived.csv", 5)],
        [(f"file:{root}", "a b.csv", 0)],
    ]
    assert OutputFolder(spark, out).read(FILES).count() == 2


def test_follower_emits_each_line_once_per_generation(spark, tmp_path, out):
    path, lines = tmp_path / "log.csv", []

    def record_lines(batch_df, commit):
        lines.extend(
            collect_sorted_rows(
                batch_df, "generation", "line_no", "byte_offset", "raw_line"
            )
        )

    def append_and_follow(text, **options):
        lines.clear()
        start_following(
            spark, [append(path, text)], out, record_lines, **options
        ).awaitTermination()
        return lines

    assert append_and_follow("a\r") == [(1, 1, 0, "a")]
    assert append_and_follow("\nb\r\nc") == [(1, 2, 3, "b")]
    assert append_and_follow("c\r\nd", hold_unended=False) == [
        (1, 3, 6, "cc"),
        (1, 4, 10, "d"),
    ]
    assert append_and_follow("\ne") == []
    path.write_bytes(b"x\n" + b"y" * 11)
    assert append_and_follow("") == [(1, 5, 12, "e"), (2, 1, 0, "x")]
    for _ in range(2):
        flush_unterminated_lines(OutputFolder(spark, out), record_lines)
    assert lines[2:] == [(2, 2, 2, "y" * 11)]


def test_backlog_is_streamed_in_bounded_batches(spark, configure, tmp_path, out):
    configure(TRIGGER_BYTES_SETTING, 1)
    source = StreamSource(spark, tmp_path / "readings.parquet")
    batch_sizes = []
    source.deliver(make_reading(1, 1.0, 1))
    source.deliver(make_reading(2, 1.0, 1))
    stream = stream_table(spark, str(tmp_path), "readings")
    start_commits(
        stream, out, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert batch_sizes == [1, 1]


def test_multi_file_table_can_be_streamed(spark, tmp_path):
    source = StreamSource(spark, tmp_path / "readings.parquet")
    source.deliver(make_reading(1, 1.0, 1))
    source.deliver(make_reading(2, 1.0, 1))
    out = str(tmp_path / "out")
    start_file_sink(
        stream_table(spark, str(tmp_path), "readings"), out
    ).awaitTermination()
    assert collect_sorted_values(spark.read.parquet(out), "reading_id") == [1, 2]


def test_replay_delivers_every_row_in_order(frame, configure, tmp_path):
    configure(DELIVERIES_SETTING, 5)
    ids = [2**63 - 1, 7, -(2**63), 0]
    batches = []

    def record_batch(batch_df, commit):
        batches.append(collect_sorted_values(batch_df, "id"))

    df = frame("id bigint", zip(ids)).withColumn("other", lit(1))
    replay(df, "id", lambda stream: start_commits(stream, str(tmp_path), record_batch))
    assert batches == [[-(2**63)], [0, 7], [2**63 - 1]]
