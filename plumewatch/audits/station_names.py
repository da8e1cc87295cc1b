"""Find misspelled station names that split a grouping key, and suggest the registered name."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, translate, trim

from plumewatch.functions.conditions import has_station
from plumewatch.operators.similar_names import find_closest_within_two_edits
from plumewatch.storage.scratch import materialize


def _normalize_name(name: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)


def suggest_name_corrections(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Count readings per unregistered name and suggest the closest match within 2 edits."""
    unregistered = materialize(
        readings.filter(has_station())
        .groupBy("station")
        .agg(count("*").alias("reading_count"))
        .join(stations, "station", "left_anti")
        .withColumn("name", _normalize_name(col("station")))
    )
    registered = stations.groupBy(
        _normalize_name(col("station")).alias("known_name")
    ).agg(F.min("station").alias("label"))
    matches = find_closest_within_two_edits(
        unregistered.select("name").distinct(), registered
    )
    return unregistered.join(matches, "name", "left").select(
        "station",
        "reading_count",
        col("label").alias("suggested_station"),
        "edit_distance",
    )
