"""Spatiotemporal analysis of severe CO: neighbour confirmation and incident clustering.

Both reports first aggregate readings by station and hour, then find neighbours with equi-joins on
hour and grid cell. Stations with identical coordinates are treated as one weighted point.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from plumewatch.functions.conditions import is_usable
from plumewatch.functions.times import HOUR_MS, period_index, period_start
from plumewatch.operators.components import with_component
from plumewatch.storage.scratch import materialize
from plumewatch.thresholds import SEVERE_CO

RADIUS_M = 1500
PATCHES_PER_CELL_SIDE = 8


def _add_coordinates(station_hours: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``. Both are null if the station is missing either coordinate."""
    coordinates = stations.dropna(subset=["x_m", "y_m"]).select(
        "station",
        col("x_m").cast("bigint").alias("x"),
        col("y_m").cast("bigint").alias("y"),
    )
    return station_hours.join(coordinates, "station", "left")


def _grid_cell_columns(side: float, prefix: str = "cell") -> dict[str, Column]:
    return {f"{prefix}_{axis}": floor(col(axis) / side) for axis in "xy"}


def _is_within_radius(dx: Column, dy: Column, radius_m: int) -> Column:
    return dx * dx + dy * dy <= radius_m**2


def _explode_offsets(
    df: DataFrame, columns: list[str], offsets: list[tuple[int, ...]]
) -> DataFrame:
    """Replicate each row once per offset, adding the offset to the given columns.

    Spark's size estimate ignores the extra rows, so a merge join hint prevents a broadcast.
    """
    offset_array = array(*(lit(list(offset)) for offset in offsets))
    shifted_columns = {
        name: col(name) + col("shift")[index] for index, name in enumerate(columns)
    }
    exploded = (
        df.withColumn("shift", explode(offset_array))
        .withColumns(shifted_columns)
        .drop("shift")
    )
    return exploded.hint("merge")


def count_neighbour_confirmations(
    readings: DataFrame,
    stations: DataFrame,
    severe_threshold: float = SEVERE_CO,
    radius_m: int = RADIUS_M,
) -> DataFrame:
    """For each severe station-hour, count the neighbours that reported and those also severe.

    Points are grouped into small subcells (patches). A patch entirely within the radius uses its
    pre-aggregated totals, so only patches crossing the boundary need per-point distance checks.
    """
    station_hours = materialize(
        _add_coordinates(
            readings.filter(is_usable())
            .groupBy("station", period_start(col("ts_ms"), HOUR_MS).alias("hour_ms"))
            .agg(F.max("co").alias("peak_co")),
            stations,
        ).withColumns(
            {
                "is_severe": col("peak_co") >= severe_threshold,
                **_grid_cell_columns(radius_m),
            }
        )
    )
    cell_keys = ["hour_ms", "cell_x", "cell_y"]
    patches = (
        station_hours.dropna(subset="x")
        .groupBy(*cell_keys, "x", "y")
        .agg(count("*").alias("reporting"), count_if("is_severe").alias("severe"))
        .groupBy(
            *cell_keys, *_grid_cell_columns(radius_m / PATCHES_PER_CELL_SIDE).values()
        )
        .agg(
            *(F.min(axis).alias(f"min_{axis}") for axis in "xy"),
            *(F.max(axis).alias(f"max_{axis}") for axis in "xy"),
            F.sum("reporting").alias("reporting"),
            F.sum("severe").alias("severe"),
            collect_list(struct("x", "y", "reporting", "severe")).alias("points"),
        )
    )
    max_deltas = (
        greatest(col(axis) - col(f"min_{axis}"), col(f"max_{axis}") - col(axis))
        for axis in "xy"
    )
    min_deltas = (
        greatest(col(f"min_{axis}") - col(axis), col(axis) - col(f"max_{axis}"), lit(0))
        for axis in "xy"
    )
    is_contained = _is_within_radius(*max_deltas, radius_m)
    intersects = _is_within_radius(*min_deltas, radius_m)

    def count_neighbours(weight_col: str) -> Column:
        def add_if_near(acc: Column, point: Column) -> Column:
            is_near = _is_within_radius(
                point["x"] - col("x"), point["y"] - col("y"), radius_m
            )
            return acc + when(is_near, point[weight_col]).otherwise(0)

        pointwise_count = aggregate("points", lit(0).cast("bigint"), add_if_near)
        count_with_self = F.sum(
            when(is_contained, col(weight_col)).when(intersects, pointwise_count)
        )
        return zeroifnull(count_with_self - 1)

    neighbour_offsets = list(product((-1, 0, 1), repeat=2))
    return (
        _explode_offsets(
            station_hours.filter("is_severe"), ["cell_x", "cell_y"], neighbour_offsets
        )
        .join(patches, cell_keys, "left")
        .groupBy("station", "hour_ms", "peak_co")
        .agg(
            count_neighbours("reporting").alias("neighbours_reporting"),
            count_neighbours("severe").alias("neighbours_severe"),
        )
        .withColumn("confirmed", col("neighbours_severe") > 0)
    )


def cluster_incidents(
    readings: DataFrame,
    stations: DataFrame,
    severe_threshold: float = SEVERE_CO,
    radius_m: int = RADIUS_M,
) -> DataFrame:
    """Cluster nearby severe readings in the same or adjacent hours into connected components.

    Cells are small enough that all stations in a cell are neighbours. Each cell-hour is therefore
    one graph node, with a bounded number of edges regardless of its station count. A station
    without coordinates gets its own cell.
    """
    cell_size = radius_m / math.sqrt(2)
    station_hours = (
        readings.filter(is_usable() & (col("co") >= severe_threshold))
        .groupBy("station", period_index(col("ts_ms"), HOUR_MS).alias("hour"))
        .agg(
            F.min("reading_id").alias("first_reading_id"),
            F.min("ts_ms").alias("start_ms"),
            F.max("ts_ms").alias("end_ms"),
            F.max("co").alias("peak_co"),
            count("*").alias("reading_count"),
        )
    )
    gridded_hours = materialize(
        _add_coordinates(station_hours, stations)
        .withColumn("lone_station", when(isnull("x"), col("station")).otherwise(""))
        .fillna(0, ["x", "y"])
        .withColumns(_grid_cell_columns(cell_size))
    )
    cell_keys = ["lone_station", "hour", "cell_x", "cell_y"]
    nodes = materialize(_build_cell_nodes(gridded_hours, cell_keys))

    def is_near(point: Column, other: Column) -> Column:
        return _is_within_radius(
            point["x"] - other["x"], point["y"] - other["y"], radius_m
        )

    forward_offsets = [
        offset
        for offset in product((0, 1), range(-2, 3), range(-2, 3))
        if offset > (0, 0, 0)
    ]
    edges = (
        _explode_offsets(
            nodes.withColumnsRenamed({"node": "a", "spots": "own_spots"}),
            cell_keys[1:],
            forward_offsets,
        )
        .join(nodes.withColumnRenamed("node", "b"), cell_keys)
        .filter(
            exists(
                "own_spots",
                lambda point: exists("spots", lambda other: is_near(point, other)),
            )
        )
        .select("a", "b")
    )
    return (
        gridded_hours.join(
            with_component(nodes.drop("spots"), edges).hint("merge"), cell_keys
        )
        .groupBy("component")
        .agg(
            F.min("first_reading_id").alias("first_reading_id"),
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.max("peak_co").alias("peak_co"),
            F.sum("reading_count").alias("reading_count"),
            count_distinct("station").alias("station_count"),
        )
        .drop("component")
    )


def _build_cell_nodes(station_hours: DataFrame, cell_keys: list[str]) -> DataFrame:
    """Return a ``node`` id and the boundary station coordinates (``spots``) for each cell-hour.

    The point nearest to any location outside the cell is an endpoint of its row or column, so
    interior points can be dropped. This leaves at most four points per metre of cell side length.
    """

    def is_endpoint(axis: str, fixed_axis: str) -> Column:
        window = Window.partitionBy(*cell_keys, fixed_axis)
        return col(axis).isin(F.min(axis).over(window), F.max(axis).over(window))

    return (
        station_hours.groupBy(*cell_keys, "x", "y")
        .agg(F.min("first_reading_id").alias("node"))
        .repartition(*cell_keys)
        .withColumn(
            "spot",
            when(is_endpoint("x", "y") | is_endpoint("y", "x"), struct("x", "y")),
        )
        .groupBy(*cell_keys)
        .agg(F.min("node").alias("node"), collect_list("spot").alias("spots"))
    )
