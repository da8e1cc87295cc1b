"""Detect data that is ingested more than once and would trigger duplicate alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct

from plumewatch.functions.conditions import has_station
from plumewatch.functions.fields import normalize_line_endings
from plumewatch.operators.components import with_component
from plumewatch.operators.lines import PATH, filter_readable_versions
from plumewatch.storage.scratch import materialize


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return paths whose latest version has the same lines as another path's latest version.

    File contents are shuffled only as SHA-256 digests, and grouping avoids pairwise comparison.
    """
    digest = sha2(normalize_line_endings(col("file_text")), 256).alias("digest")
    latest_versions = materialize(
        filter_readable_versions(files)
        .select(*PATH, struct("drop_id", digest).alias("version"))
        .groupBy(*PATH)
        .agg(F.max("version").alias("version"))
        .select(*PATH, "version.*")
    )
    duplicate_groups = (
        latest_versions.groupBy("digest")
        .agg(F.min("drop_id").alias("original_drop_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return latest_versions.join(duplicate_groups, "digest").select(
        "drop_id", *PATH, "original_drop_id", "group_size"
    )


def group_stations_by_shared_files(feeds: DataFrame) -> DataFrame:
    """Group stations that are connected, directly or transitively, by shared files."""
    station_feeds = feeds.filter(has_station())
    stations = materialize(
        station_feeds.groupBy("station").agg(F.min("feed_id").alias("node"))
    )
    file_stations = station_feeds.join(stations, "station").select("file_id", "node")
    # Linking a file's stations to the lowest node id connects them without generating all pairs.
    files = materialize(
        file_stations.groupBy("file_id").agg(F.min("node").alias("first_reader"))
    )
    edges = file_stations.join(files, "file_id").select(
        col("node").alias("a"), col("first_reader").alias("b")
    )
    file_counts = files.groupBy(col("first_reader").alias("node")).agg(
        count("*").alias("files")
    )
    station_components = with_component(stations, edges)
    component_stats = (
        station_components.join(file_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_feed_id"),
            count("*").alias("station_count"),
            F.sum("files").alias("file_count"),
        )
    )
    return station_components.join(component_stats, "component").drop(
        "component", "node"
    )
