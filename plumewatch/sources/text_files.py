"""Read UTF-8 text files as lines with exact positions, even when a file is split across tasks."""

from __future__ import annotations

import errno
import hashlib
import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from plumewatch.sizing import task_count
from plumewatch.sources.blocks import read_file_lines
from plumewatch.sources.tables import table_from_rows
from plumewatch.storage.files import qualify
from plumewatch.storage.scratch import materialize
from plumewatch.workers import resolve_filesystem, ship_package

LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "length": pa.int64(), "modified_ns": pa.int64()}
)
# A relative path is invalid if it contains a NUL or a segment that is empty, '.' or '..'.
_UNSAFE_PATH_PATTERN = r"\x00|(\A|/)\.{0,2}(/|\z)"


class Feed(NamedTuple):
    """An input file with its station and field layout.

    If ``feed_id`` is omitted, a deterministic ID is derived from the path and station.
    """

    path: str
    station: str
    layout: str
    feed_id: int | None = None


def list_files(
    spark: SparkSession,
    paths: Iterable[str],
    recursive: bool = True,
    unfinished: bool = True,
) -> pa.Table:
    """List the existing files at the given file or folder paths, sorted by qualified path.

    If ``unfinished`` is false, folder listings exclude file names that start with '.' or '_'.
    """

    def list_path(root: str) -> list[tuple[str, FileInfo]]:
        fs, base = resolve_filesystem(root)
        entries = [fs.get_file_info(base)]
        if not entries[0].is_file:
            children = fs.get_file_info(FileSelector(base, True, recursive))
            entries = [
                e
                for e in children
                if e.is_file and _is_data_file(e.base_name, unfinished)
            ]
        return [(root + entry.path.removeprefix(base), entry) for entry in entries]

    # List paths concurrently, since remote stores have high per-request latency.
    with ThreadPoolExecutor() as pool:
        listings = pool.map(list_path, {qualify(spark, path) for path in paths})
        file_infos = dict(chain.from_iterable(listings))
    paths = sorted(file_infos)
    sizes = [file_infos[path].size for path in paths]
    mtimes = [file_infos[path].mtime_ns for path in paths]
    return pa.table([paths, sizes, mtimes], schema=LISTING_SCHEMA)


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read numbered lines from text files or folders, regardless of file name or line ending."""
    files = spark.createDataFrame(list_files(spark, paths))
    return read_file_lines(files, "file_path").drop("is_ended")


def build_feeds_table(spark: SparkSession, feeds: Sequence[Feed]) -> DataFrame:
    """Build a DataFrame with the ``feeds`` schema. Shared files and duplicate feeds are allowed."""
    rows, occurrences = [], Counter()
    for feed in feeds:
        path = qualify(spark, feed.path)
        occurrences[path, feed.station] += 1
        derived_id = _stable_id(path, feed.station, occurrences[path, feed.station])
        feed_id = derived_id if feed.feed_id is None else feed.feed_id
        rows.append((feed_id, feed.station, _stable_id(path), path, feed.layout))
    return table_from_rows(spark, "feeds", rows)


def as_feed_lines(lines: DataFrame, feeds: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert lines with a ``file_path`` to the ``feed_lines`` schema, plus ``extra_columns``."""
    files = feeds.select("file_path", "file_id").distinct()
    return lines.join(files, "file_path").select(
        "file_id", "byte_offset", "raw_line", *extra_columns
    )


def open_feeds(
    spark: SparkSession, feeds: Sequence[Feed]
) -> tuple[DataFrame, DataFrame]:
    """Return the ``feeds`` and ``feed_lines`` job inputs. Missing files produce no lines.

    Jobs scan the lines several times, so they are materialized to isolate them from logger writes.
    """
    feeds_df = build_feeds_table(spark, feeds)
    existing_files = spark.createDataFrame(
        list_files(spark, [feed.path for feed in feeds])
    )
    files = existing_files.join(
        feeds_df.select("file_path", "file_id").distinct(), "file_path"
    )
    return feeds_df, materialize(_read_unnumbered_lines(files))


def read_feed_files(feeds: DataFrame, root: str) -> DataFrame:
    """Read ``feed_lines`` for a feeds table of any size, resolving paths relative to ``root``.

    File lookups run on the executors. Spark underestimates the size of the lines based on the file
    listing, so a merge hint prevents it from broadcasting them in the downstream join.
    """
    safe_paths = feeds.select("file_path", "file_id").filter(
        ~col("file_path").rlike(_UNSAFE_PATH_PATTERN)
    )
    files = safe_paths.repartition(
        task_count(feeds.sparkSession), "file_path"
    ).distinct()
    return _read_unnumbered_lines(materialize(_find_existing_files(root, files))).hint(
        "merge"
    )


def _find_existing_files(root: str, files: DataFrame) -> DataFrame:
    """Filter to files that exist under ``root``, qualifying ``file_path`` and adding ``length``."""
    root = qualify(files.sparkSession, root)

    def add_file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve_filesystem(root)
        for batch in batches:
            paths = batch["file_path"].to_pylist()
            lengths = [_get_file_size(fs, f"{base}/{path}") for path in paths]
            yield batch.append_column("length", pa.array(lengths, pa.int64()))

    ship_package(files.sparkSession)
    file_sizes = files.mapInArrow(
        add_file_sizes, f"{files.schema.toDDL()}, length bigint"
    )
    qualified_path = concat(lit(f"{root}/"), "file_path")
    return file_sizes.dropna(subset="length").withColumn("file_path", qualified_path)


def _get_file_size(fs: FileSystem, path: str) -> int | None:
    try:
        entry = fs.get_file_info(path)
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return None
    return (
        entry.size
        if entry.is_file and _is_data_file(entry.base_name, unfinished=True)
        else None
    )


def _read_unnumbered_lines(files: DataFrame) -> DataFrame:
    return read_file_lines(files, "file_id", numbered=False).drop("is_ended")


def _is_data_file(name: str, unfinished: bool) -> bool:
    is_checksum = name.startswith(".") and name.endswith(".crc")
    return not is_checksum and (unfinished or not name.startswith((".", "_")))


def _stable_id(*parts: str | int) -> int:
    return int.from_bytes(hashlib.sha256(json.dumps(parts).encode()).digest()[:8]) >> 1
