"""Running aggregates per station and hour, per station and per folder.

Readings are counted no matter how late they arrive, so a watermark could never finalize these
aggregates. They are stored in tables instead of the state store, and each micro-batch is merged
into the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.conditions import co_above, co_below, is_usable
from plumewatch.functions.times import HOUR_MS, period_start, utc_date
from plumewatch.operators.lines import explode_lines, filter_finished_uploads
from plumewatch.operators.parsing import TIME_FIRST, is_malformed, parse_lines
from plumewatch.storage.output import OutputFolder
from plumewatch.storage.totals import AggregateTable
from plumewatch.streaming.runner import start_commits
from plumewatch.thresholds import HIGH_CO, LOW_CO

STATUS_BUCKETS = 8

HOURS = AggregateTable(
    "hours",
    keys=["station", "hour_ms"],
    partition_by="event_date",
    totals={
        "reading_count": F.sum,
        "low_alerts": F.sum,
        "high_alerts": F.sum,
        "min_co": F.min,
        "max_co": F.max,
        "co_sum": F.sum,
    },
)
STATUS = AggregateTable(
    "status",
    keys=["station"],
    partition_by="bucket",
    totals={
        "newest": F.max,
        "reading_count": F.sum,
        "high_alerts": F.sum,
        "last_high_ms": F.max,
    },
)
FOLDER_HEALTH = AggregateTable(
    "folder_health",
    keys=["folder", "drop_date"],
    partition_by="drop_date",
    totals={
        "version_count": F.sum,
        "unreadable_count": F.sum,
        "line_count": F.sum,
        "bad_count": F.sum,
        "newest_ts_ms": F.max,
    },
)


def _one_if(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def start_hourly_summary(
    readings: DataFrame,
    out: str,
    low: float = LOW_CO,
    high: float = HIGH_CO,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain hourly CO statistics and alert counts per station. Late readings update their hour."""
    increments = readings.filter(is_usable()).select(
        "station",
        period_start(col("ts_ms"), HOUR_MS).alias("hour_ms"),
        utc_date(col("ts_ms")).alias("event_date"),
        lit(1).alias("reading_count"),
        _one_if(co_below(low)).alias("low_alerts"),
        _one_if(co_above(high)).alias("high_alerts"),
        *(col("co").alias(name) for name in ("min_co", "max_co", "co_sum")),
    )
    return start_commits(increments, out, HOURS.add, poll_seconds)


def read_hourly_summary(output: OutputFolder) -> DataFrame:
    """Return the current hourly aggregates, including mean CO."""
    hourly_totals = output.read(HOURS.name)
    return hourly_totals.withColumn(
        "mean_co", col("co_sum") / col("reading_count")
    ).drop("event_date", "co_sum")


def start_station_status(
    readings: DataFrame,
    out: str,
    high: float = HIGH_CO,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain each station's latest reading by event time, last high-alert time and counts."""
    is_high = co_above(high)
    increments = readings.filter(is_usable()).select(
        "station",
        pmod(xxhash64("station"), lit(STATUS_BUCKETS)).alias("bucket"),
        struct("ts_ms", "reading_id", "co", is_high.alias("is_high")).alias("newest"),
        lit(1).alias("reading_count"),
        _one_if(is_high).alias("high_alerts"),
        when(is_high, col("ts_ms")).alias("last_high_ms"),
    )
    return start_commits(increments, out, STATUS.add, poll_seconds)


def read_station_status(output: OutputFolder) -> DataFrame:
    """Return the current status of every station that has reported."""
    latest_columns = (
        f"newest.{name}" for name in ("reading_id", "ts_ms", "co", "is_high")
    )
    return output.read(STATUS.name).select(
        "station", *latest_columns, "reading_count", "high_alerts", "last_high_ms"
    )


def start_folder_health(
    files: DataFrame, out: str, poll_seconds: float | None = None
) -> StreamingQuery:
    """Count file versions, lines and malformed lines per folder and arrival date."""
    versions = filter_finished_uploads(files).withColumn(
        "is_unreadable", isnull("file_text")
    )
    lines = parse_lines(explode_lines(versions, outer=True), TIME_FIRST)
    is_line = isnotnull("line_no")
    increments = lines.select(
        "folder",
        utc_date(unix_millis("modified_at")).alias("drop_date"),
        _one_if(~is_line | (col("line_no") == 1)).alias("version_count"),
        _one_if(col("is_unreadable")).alias("unreadable_count"),
        _one_if(is_line).alias("line_count"),
        _one_if(is_line & is_malformed()).alias("bad_count"),
        col("ts_ms").alias("newest_ts_ms"),
    )
    return start_commits(increments, out, FOLDER_HEALTH.add, poll_seconds)


def read_folder_health(output: OutputFolder) -> DataFrame:
    """Return the current health metrics per folder and arrival date."""
    return output.read(FOLDER_HEALTH.name)
