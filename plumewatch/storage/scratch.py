"""Scratch storage and lineage truncation using the cluster's shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from plumewatch.session import temporary_setting
from plumewatch.storage.files import FileSystem, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It may be left unset only in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is accessible to all executors.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    parent = get_checkpoint_folder(spark)
    return FileSystem(spark, parent).create_temporary_folder(parent, _scope.get())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in a scratch table that survives executor loss.

    This also gives Spark accurate size statistics, so it broadcasts the result only if it is small.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession))


def materialize_by(df: DataFrame, *flag_cols: str) -> DataFrame:
    """Like :func:`materialize`, but partition by ``flag_cols`` to enable partition pruning.

    Pass only a few non-null boolean columns, since each combination gets its own folder.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    # Allow more concurrent writers than partitions, so tasks do not sort their rows by partition.
    with (
        temporary_setting(spark, _OPEN_FILES_SETTING, 2 ** len(flag_cols) + 1),
        temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"),
    ):
        df.write.partitionBy(*flag_cols).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_reload(step(), folder)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{folder}/rows"
    # The table supersedes the shuffle files, so delete them without waiting for garbage collection.
    with temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
