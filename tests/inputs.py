"""Test helpers for creating input files and streams and reading job output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from plumewatch.sources.tables import SCHEMAS
from tests.awkward_tables import Row, make_arrow_table, to_utc_datetime


def make_reading(
    reading_id: int,
    co: float | None,
    ts_ms: int | None,
    sensor_id: int = 1,
    station: str | None = "Quay",
    received_ms: int | None = None,
) -> Row:
    """Build a row of the readings table. The arrival time defaults to the event time."""
    received_at = to_utc_datetime((ts_ms or 0) if received_ms is None else received_ms)
    return (reading_id, sensor_id, station, co, ts_ms, received_at)


def write_file_atomically(path: Path, lines: Iterable[str], ending: str = "\n") -> str:
    """Write lines to a hidden temporary file, then atomically rename it to ``path``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_bytes("".join(line + ending for line in lines).encode())
    return str(temp_path.replace(path))


def append(path: Path, text: str) -> str:
    """Append text to a file in place, as a logger would."""
    with path.open("ab") as file:
        file.write(text.encode())
    return str(path)


def read_text_lines(out: Path, table: str) -> list[str]:
    """Read the lines of a committed text table, in file order."""
    files = sorted(out.glob(f"commit-*/{table}/part-*"))
    return [line for file in files for line in file.read_text().split("\n")[:-1]]


def read_records(out: Path, table: str) -> list[dict[str, Any]]:
    """Read the rows of a committed Parquet table, in file order."""
    files = sorted(out.glob(f"commit-*/{table}/part-*"))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


class StreamSource:
    """A Parquet file stream with a source table's schema, to which tests can append rows."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: str = "readings"
    ) -> None:
        folder.mkdir()
        self._folder, self._table = folder, table
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(folder))

    def deliver(self, *rows: Sequence[Any]) -> None:
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            make_arrow_table(self._table, rows), self._folder / f"{file_index}.parquet"
        )
