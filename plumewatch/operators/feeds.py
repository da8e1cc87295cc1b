"""Tag lines with their station, and union feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from plumewatch.functions.conditions import has_station, is_finite
from plumewatch.functions.messages import FILE_NOT_FOUND_TEMPLATE, render
from plumewatch.operators.parsing import LAYOUTS

Transform = Callable[[DataFrame], DataFrame]


def filter_by_layout(feeds: DataFrame, layout: str | None = None) -> DataFrame:
    """Return the feeds with the given layout, or with any known layout by default."""
    return feeds.filter(col("layout").isin([layout] if layout else list(LAYOUTS)))


def tag_feeds(lines: DataFrame, feeds: DataFrame, *columns: str) -> DataFrame:
    """Join each line to its file's feeds, adding the feed id, station, layout and ``columns``.

    The feed table grows with the number of files, so there is no broadcast hint. Spark broadcasts
    it while it is small, and otherwise uses a shuffle join that splits partitions skewed by large
    files.
    """
    return lines.join(
        feeds.select("file_id", "feed_id", "station", "layout", *columns), "file_id"
    )


def find_missing_files(feeds: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the feeds whose file has no lines, each with a file-not-found message."""
    return feeds.join(
        lines.select("file_id").distinct(), "file_id", "left_anti"
    ).select(
        "feed_id",
        "station",
        "file_path",
        render(FILE_NOT_FOUND_TEMPLATE).alias("message"),
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union batch or streaming DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def transform_and_union(*inputs: tuple[DataFrame, Transform]) -> DataFrame:
    """Map inputs to a common schema and union them. Each transform may emit any number of rows."""
    return union_all(*(transform(df) for df, transform in inputs))


def observations_as_events(observations: DataFrame) -> DataFrame:
    """Rename analyser observation columns to match readings. CO remains an integer."""
    return observations.select(
        col("station_id").alias("station"),
        col("carbon_monoxide").alias("co"),
        col("time_interval").alias("ts_ms"),
    )


def with_origin(events: DataFrame, origin: str) -> DataFrame:
    """Project events to the common sensor and analyser schema, tagged with ``origin``."""
    return events.select(
        lit(origin).alias("origin"), "station", col("co").cast("double"), "ts_ms"
    )


def union_instrument_events(readings: DataFrame, observations: DataFrame) -> DataFrame:
    """Union sensor and analyser events, dropping incomplete events and default records."""
    is_complete = has_station() & is_finite(col("co")) & isnotnull("ts_ms")

    def to_sensor_events(df: DataFrame) -> DataFrame:
        return with_origin(df, "sensor").filter(is_complete)

    def to_analyser_events(df: DataFrame) -> DataFrame:
        return with_origin(observations_as_events(df), "analyser").filter(is_complete)

    return transform_and_union(
        (readings, to_sensor_events), (observations, to_analyser_events)
    )
