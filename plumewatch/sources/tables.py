"""Schemas and readers for the sensor network's tables, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumewatch.sizing import bytes_per_trigger
from plumewatch.storage.files import escape_glob

SCHEMAS = {
    "feeds": "feed_id bigint, station string, file_id bigint, file_path string, layout string",
    "feed_lines": "file_id bigint, byte_offset bigint, raw_line string",
    "watched_folders": "folder string, station string",
    "dropped_files": (
        "drop_id bigint, folder string, file_name string, modified_at timestamp, file_text string"
    ),
    "readings": (
        "reading_id bigint, sensor_id bigint, station string, co double, ts_ms bigint, "
        "received_at timestamp"
    ),
    "observations": "station_id string, carbon_monoxide int, time_interval bigint",
    "stations": "station string, district string, x_m int, y_m int",
    "alert_rules": (
        "rule_id bigint, stage_name string, comparison string, threshold double, "
        "channels array<string>"
    ),
    "limit_changes": "change_id bigint, station string, valid_from_ms bigint, co_limit double",
    "inspections": "inspection_id bigint, sensor_id bigint, inspected_on date, faulty boolean",
}

# By default, a file stream skips files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(str(folder))}/{name}.parquet"
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, folder, name) for name in names]


def table_from_rows(
    spark: SparkSession, name: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the named table's schema and known size statistics."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a table's existing and new files in size-limited micro-batches, oldest first."""
    # A file stream rejects the path of a single file, but accepts a glob that matches one.
    pattern = f"{escape_glob(str(folder))}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    return reader.option("maxBytesPerTrigger", bytes_per_trigger(spark)).parquet(
        pattern
    )
