"""A job's output folder, where all tables of a run or micro-batch are committed atomically.

Spark's native writers write the tables to a hidden staging folder, published by a single rename::

    out/commit-000000/alerts/part-*.parquet
    out/commit-000000/rejects/part-*.parquet
    out/commit-000000/_tables.json
    out/commit-000001/...

The latest ``_tables.json`` maps each table or partition to its commits. A failure before the
rename leaves the previous state readable, and published files are never modified or deleted. A
folder supports one writer at a time and, like a streaming checkpoint, requires atomic renames.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import product
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from plumewatch.storage.files import FileSystem, escape_glob
from plumewatch.storage.scratch import scratch_scope

INDEX_FILE = "_tables.json"
COMMIT_GLOB = "commit-*"
MAX_FILES_PER_TASK = 8


class OutputFolder:
    """A snapshot of the tables under ``path``. Reopen it to see another writer's overwrites."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, self.path)
        matches = (
            re.fullmatch(r"commit-(\d+)", name)
            for name in self._files.names_in(self.path)
        )
        self.commit_count = max(
            (int(match[1]) + 1 for match in matches if match), default=0
        )
        self._loads: dict[str, int] = {}
        self._tables: dict[str, dict[str, Any]] = {}
        if self.commit_count:
            latest_commit_path = f"{self.path}/{_commit_name(self.commit_count - 1)}"
            index = json.loads(
                self._files.read_text(f"{latest_commit_path}/{INDEX_FILE}")
            )
            self._loads = index["loads"]
            self._tables = index["tables"]

    def has_load(self, load_name: str, batch_id: int = 0) -> bool:
        """Return whether the named load (for a stream, the given micro-batch) was committed."""
        return self._loads.get(load_name, -1) >= batch_id

    def mark(self, name: str) -> int | None:
        """Return the latest ``Commit.marks`` value for ``name``, or a load's last batch ID."""
        return self._loads.get(name)

    def has_table(self, name: str) -> bool:
        """Return whether any commit has written the table."""
        return name in self._tables

    def partitions(self, name: str) -> dict[str, str]:
        """Map each partition of a table to the space-separated commits that contain its data."""
        return dict(self._tables.get(name, {}).get("commits", {}))

    def locations(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return glob patterns for a table's folders, optionally limited to ``partitions``."""
        metadata = self._table(name)
        root = escape_glob(self.path)
        if "partition_by" not in metadata:
            return [f"{root}/{metadata['commit']}/{name}"]
        return [
            f"{root}/{commit}/{name}/{_folder_column(metadata['partition_by'])}={value}"
            for value, commits in sorted(metadata["commits"].items())
            if partitions is None or value in partitions
            for commit in commits.split()
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version of a table. A text table has a single ``value`` column."""
        return self._load(name, self.locations(name, partitions))

    def read_or_empty(
        self,
        name: str,
        schema: StructType | str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        if self.has_table(name):
            return self.read(name, partitions)
        return self._no_rows(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

    def read_since(self, name: str, commit_count: int) -> DataFrame:
        """Read Parquet rows written after the first ``commit_count`` commits, in write order."""
        commit_names = map(_commit_name, range(commit_count, self.commit_count))
        folders = (f"{self.path}/{commit}/{name}" for commit in commit_names)
        locations = [
            escape_glob(folder) for folder in folders if self._files.exists(folder)
        ]
        df = self._load(name, locations)
        return (
            df.orderBy("_metadata.file_path", "_metadata.row_index")
            if locations
            else df
        )

    def superseded(self) -> list[str]:
        """List the folders that no current table references, which a retention job may delete."""
        unreferenced = []
        for commit, (name, metadata) in product(
            map(_commit_name, range(self.commit_count)), self._tables.items()
        ):
            folder = f"{self.path}/{commit}/{name}"
            if "partition_by" in metadata:
                for value, entry in _list_partition_folders(
                    self._files, folder
                ).items():
                    if commit not in metadata["commits"].get(value, "").split():
                        unreferenced.append(f"{folder}/{entry}")
            elif metadata["commit"] not in (commit, COMMIT_GLOB) and self._files.exists(
                folder
            ):
                unreferenced.append(folder)
        return sorted(unreferenced)

    @contextmanager
    def commit(
        self, load_name: str | None = None, batch_id: int = 0
    ) -> Iterator[Commit]:
        """Atomically publish the block's writes, or nothing if the block or any write fails.

        ``load_name`` and ``batch_id`` are recorded for :meth:`has_load`. Scratch tables created
        inside the block are deleted on exit.
        """
        name = _commit_name(self.commit_count)
        staging_path = f"{self.path}/_pending/{uuid4().hex}"
        with scratch_scope(), ThreadPoolExecutor() as thread_pool:
            commit = Commit(self, name, staging_path, thread_pool)
            yield commit
            tables = self._tables | commit.finish()
        loads = (
            self._loads
            | commit.marks
            | ({} if load_name is None else {load_name: batch_id})
        )
        index = json.dumps({"loads": loads, "tables": tables})
        self._files.create_text(f"{staging_path}/{INDEX_FILE}", index)
        self._files.rename(staging_path, f"{self.path}/{name}")
        self._loads, self._tables = loads, tables
        self.commit_count += 1

    def _table(self, name: str) -> dict[str, Any]:
        if not self.has_table(name):
            raise FileNotFoundError(
                f"no table '{name}' has been written to {self.path}"
            )
        return self._tables[name]

    def _load(self, name: str, locations: list[str]) -> DataFrame:
        metadata = self._table(name)
        schema = StructType.fromJson(metadata["schema"])
        if not locations:
            return self._no_rows(schema)
        return self.spark.read.load(
            locations, metadata["format"], schema, recursiveFileLookup=True
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins."""
        columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
        return self.spark.range(0).select(*columns).limit(0)


class Commit:
    """The writes of one run, load or micro-batch, executed concurrently in background threads.

    ``before`` is the table snapshot as of the previous commit. Each table may be written once.
    Values stored in ``marks`` are committed together with the tables.
    """

    def __init__(
        self,
        before: OutputFolder,
        name: str,
        folder: str,
        thread_pool: ThreadPoolExecutor,
    ) -> None:
        self.before = before
        self.marks: dict[str, int] = {}
        self._name = name
        self._folder = folder
        self._threads = thread_pool
        self._writes: dict[str, Future[None]] = {}
        self._tables: dict[str, dict[str, Any]] = {}
        self._replaced: dict[str, Collection[str] | None] = {}
        self._appended: set[str] = set()

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Overwrite the entire table with ``df``."""
        self._start(name, df.write, df.schema, file_format, commit=self._name)

    def append(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Add rows to an append-only table."""
        self._start(name, df.write, df.schema, file_format, commit=COMMIT_GLOB)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        partitions: Collection[str] | None = None,
        sort_by: Sequence[str] = (),
        placed: bool = False,
    ) -> None:
        """Overwrite the given partitions of a table (all by default), leaving the rest unchanged.

        ``partition_by`` must be a non-null date or integer column. Rows are distributed with
        :func:`repartition_for_write`, unless ``placed`` indicates that the caller already did so.
        """
        folder_col = _folder_column(partition_by)
        repartitioned_df = (
            df if placed else repartition_for_write(df, partition_by, partitions)
        )
        output_df = repartitioned_df.withColumn(folder_col, col(partition_by))
        writer = output_df.sortWithinPartitions(folder_col, *sort_by).write.partitionBy(
            folder_col
        )
        self._start(name, writer, df.schema, "parquet", partition_by=partition_by)
        self._replaced[name] = partitions

    def append_partitions(
        self, name: str, df: DataFrame, partition_by: str, dropped: Collection[str] = ()
    ) -> None:
        """Append rows to a partitioned table, after truncating the ``dropped`` partitions."""
        self.replace_partitions(
            name,
            repartition_for_write(df, partition_by),
            partition_by,
            dropped,
            placed=True,
        )
        self._appended.add(name)

    def written(self, name: str) -> DataFrame:
        """Wait for this commit's write to a table, then read back the staged rows."""
        self._writes[name].result()
        metadata = self._tables[name]
        reader = self.before.spark.read.schema(StructType.fromJson(metadata["schema"]))
        folder = escape_glob(f"{self._folder}/{name}")
        return reader.load(folder, metadata["format"], recursiveFileLookup=True)

    def finish(self) -> dict[str, dict[str, Any]]:
        """Wait for all writes and return their table metadata for the index."""
        for future in self._writes.values():
            future.result()
        for name, replaced in self._replaced.items():
            self._tables[name]["commits"] = self._partitions_after(name, replaced)
        return self._tables

    def _start(
        self,
        name: str,
        writer: DataFrameWriter,
        schema: StructType,
        file_format: str,
        **layout: str,
    ) -> None:
        # The thread inherits the caller's job group, so that stopping a stream cancels its writes.
        save = inheritable_thread_target(self.before.spark)(writer.save)
        self._writes[name] = self._threads.submit(
            save, f"{self._folder}/{name}", file_format
        )
        self._tables[name] = {
            "format": file_format,
            "schema": schema.jsonValue(),
            **layout,
        }

    def _partitions_after(
        self, name: str, replaced: Collection[str] | None
    ) -> dict[str, str]:
        folder = f"{self._folder}/{name}"
        partition_folders = _list_partition_folders(
            FileSystem(self.before.spark, folder), folder
        )
        written = dict.fromkeys(partition_folders, self._name)
        if replaced is None:
            return written
        if name not in self._appended and (
            unexpected := written.keys() - set(replaced)
        ):
            raise ValueError(
                f"rows of '{name}' fall outside the partitions named: {unexpected}"
            )
        existing = self.before.partitions(name).items()
        retained = {p: commits for p, commits in existing if p not in replaced}
        return retained | {
            p: f"{retained.get(p, '')} {self._name}".lstrip() for p in written
        }


def repartition_for_write(
    df: DataFrame, partition_by: str, partitions: Collection[str] | None = None
) -> DataFrame:
    """Rebalance by ``partition_by``, unless only a few ``partitions`` are being written.

    A small partition goes to a single task, while a large one is split across several.
    """
    has_few_partitions = (
        partitions is not None and len(partitions) <= MAX_FILES_PER_TASK
    )
    return df if has_few_partitions else df.hint("rebalance", partition_by)


def count_rows_by_partition(df: DataFrame, partition_by: str) -> dict[str, int]:
    """Return row counts keyed by partition name."""
    return dict(df.groupBy(col(partition_by).cast("string")).count().collect())


def get_partition_names(df: DataFrame, partition_by: str) -> set[str]:
    """Return the distinct partition names, collecting one value per day or bucket, not per row."""
    values_df = (
        df.select(partition_by).distinct().select(col(partition_by).cast("string"))
    )
    return {value for (value,) in values_df.collect()}


def _commit_name(number: int) -> str:
    return f"commit-{number:06d}"


def _list_partition_folders(fs: FileSystem, folder: str) -> dict[str, str]:
    return {
        entry.partition("=")[2]: entry for entry in fs.names_in(folder) if "=" in entry
    }


def _folder_column(partition_by: str) -> str:
    """Return the name of the partition column's copy, which is used in folder names.

    Partitioning by a copy keeps the original column in the data files.
    """
    return f"{partition_by}_part"
