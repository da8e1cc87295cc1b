"""Split files into lines and track their paths, line numbers and byte offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_replace,
    struct,
    substring_index,
    xxhash64,
)

from plumewatch.functions.fields import is_hidden, split_lines
from plumewatch.operators.series import Series, series_row_number

PATH = ("folder", "file_name")
PATH_BUCKETS = 16
STOP_OFFSET_COLUMN = "stop_offset"


def path_bucket() -> Column:
    """Return the hash bucket of a row's path, used to partition tables keyed by path."""
    return pmod(xxhash64(*PATH), lit(PATH_BUCKETS)).alias("path_bucket")


def with_path_parts(df: DataFrame) -> DataFrame:
    """Add the ``folder`` and ``file_name`` of each ``file_path``."""
    folder = regexp_replace("file_path", r"/[^/]*\z", "")
    file_name = substring_index("file_path", "/", -1)
    return df.withColumns({"folder": folder, "file_name": file_name})


def file_series(lines: DataFrame) -> Series:
    """Return a series of lines keyed by file and ordered by byte offset."""
    return Series(lines, ["file_id"], ["byte_offset"])


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file."""
    return file_series(lines).running(lines, line_no=series_row_number())


def first_line_where(lines: DataFrame, condition: Column) -> DataFrame:
    """Return the ``byte_offset`` and ``raw_line`` of each file's first matching line."""
    return (
        lines.filter(condition)
        .groupBy("file_id")
        .agg(F.min(struct("byte_offset", "raw_line")).alias("line"))
        .select("file_id", "line.*")
    )


def with_stop_offset(df: DataFrame, stop_lines: DataFrame) -> DataFrame:
    """Add ``stop_offset`` to lines or feeds: the byte offset of their file's stop line, or null."""
    return df.join(
        stop_lines.select("file_id", col("byte_offset").alias(STOP_OFFSET_COLUMN)),
        "file_id",
        "left",
    )


def is_before_stop() -> Column:
    """Return whether a line precedes its file's stop offset. True if the file has none."""
    return isnull(STOP_OFFSET_COLUMN) | (col("byte_offset") < col(STOP_OFFSET_COLUMN))


def filter_finished_uploads(files: DataFrame) -> DataFrame:
    """Filter out hidden files, whose names indicate an upload in progress."""
    return files.filter(~is_hidden(col("file_name")))


def filter_readable_versions(files: DataFrame) -> DataFrame:
    """Return the finished uploads whose text could be read."""
    return filter_finished_uploads(files).filter(isnotnull("file_text"))


def explode_lines(
    files: DataFrame, lines: Column | None = None, outer: bool = False
) -> DataFrame:
    """Explode whole files into rows with a 1-based ``line_no`` and ``raw_line``, without a shuffle.

    ``lines`` defaults to all lines of ``file_text``. With ``outer``, a file without lines keeps
    one row in which both columns are null.
    """
    lines = split_lines(col("file_text")) if lines is None else lines
    explode = posexplode_outer if outer else posexplode
    return (
        files.select("*", explode(lines).alias("line_no", "raw_line"))
        .withColumn("line_no", col("line_no").cast("bigint") + 1)
        .drop("file_text")
    )
