"""Store all readings sorted by station and time to support per-station replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from plumewatch.operators.series import Series, series_row_number
from plumewatch.storage.output import OutputFolder

HISTORY = "history"


def store(readings: DataFrame, out: str) -> OutputFolder:
    """Number each station's readings by timestamp, nulls last, and write them in sorted order.

    Files are range-partitioned by station and ``seq_no``. A partition directory per station would
    create small files for most stations and would not distinguish an empty name from null.
    """
    keyed = readings.fillna({"station": ""}).withColumn("is_untimed", isnull("ts_ms"))
    series = Series(
        keyed, ["station"], ["is_untimed", "ts_ms", "reading_id"], sorted_output=True
    )
    output = OutputFolder(readings.sparkSession, out)
    with output.commit() as commit:
        commit.replace(
            HISTORY,
            series.running(keyed, seq_no=series_row_number()).drop("is_untimed"),
        )
    return output


def read_station_history(output: OutputFolder, station: str) -> DataFrame:
    """Return one station's readings in order, using Parquet statistics to skip other files."""
    return output.read(HISTORY).filter(col("station") == station).orderBy("seq_no")
