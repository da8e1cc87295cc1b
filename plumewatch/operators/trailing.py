"""Sliding time-window aggregates with a bounded cost per row, regardless of station density."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, when

from plumewatch.functions.times import DAY_MS, period_index
from plumewatch.operators.series import Aggregate, Series, agg_preceding, agg_following
from plumewatch.sizing import min_slice_rows, repartition_for_window
from plumewatch.storage.scratch import materialize

Closed = Literal["start", "end"]
Totals = dict[str, tuple[Aggregate, Column]]

DENSE_ROWS_PER_DAY = 1_000


def with_trailing_totals(
    readings: DataFrame,
    width_ms: int,
    closed: Closed,
    **aggregates: tuple[Aggregate, Column],
) -> DataFrame:
    """Add per-station aggregates over a trailing ``width_ms`` window ending at each reading.

    ``closed`` names the window's only inclusive bound. Each aggregate is a pair such as
    ``(F.min, F.col("co"))``.

    Spark recomputes a sliding frame for every row. That is cheapest for most stations but
    quadratic for dense ones, so those are detected first and processed separately.
    """
    dense_threshold = min(DENSE_ROWS_PER_DAY, min_slice_rows(readings.sparkSession))
    period_counts = readings.groupBy(
        "station", period_index(col("ts_ms"), max(width_ms, DAY_MS))
    ).count()
    is_dense = (F.max("count") > dense_threshold).alias("is_dense")
    station_stats = materialize(
        period_counts.groupBy("station").agg(is_dense, F.sum("count").alias("count"))
    )
    row_counts_by_density = dict(
        station_stats.groupBy("is_dense").sum("count").collect()
    )

    def aggregate_sparse(df: DataFrame) -> DataFrame:
        repartitioned = repartition_for_window(
            df, ["station"], row_counts_by_density.get(False, 0)
        )
        return _aggregate_by_sliding_window(repartitioned, width_ms, closed, aggregates)

    if True not in row_counts_by_density:
        return aggregate_sparse(readings)
    dense_stations = materialize(station_stats.filter("is_dense").select("station"))
    sparse_df = aggregate_sparse(readings.join(dense_stations, "station", "left_anti"))
    dense_df = _aggregate_by_time_blocks(
        readings.join(dense_stations, "station", "left_semi"),
        width_ms,
        closed,
        aggregates,
    )
    return sparse_df.unionByName(dense_df).select(*readings.columns, *aggregates)


def _aggregate_by_sliding_window(
    readings: DataFrame, width_ms: int, closed: Closed, aggregates: Totals
) -> DataFrame:
    bounds = (1 - width_ms, 0) if closed == "end" else (-width_ms, -1)
    window = Window.partitionBy("station").orderBy("ts_ms").rangeBetween(*bounds)
    return readings.withColumns(
        {
            name: aggregate(value).over(window)
            for name, (aggregate, value) in aggregates.items()
        }
    )


def _aggregate_by_time_blocks(
    readings: DataFrame, width_ms: int, closed: Closed, aggregates: Totals
) -> DataFrame:
    """Compute trailing aggregates by splitting time into blocks of ``width_ms``.

    Each window consists of the head of the reading's own block and the tail of the previous one,
    both of which are running aggregates.
    """
    block = period_index(col("ts_ms"), width_ms)
    offset = pmod("ts_ms", lit(width_ms))
    # Explode each reading into head, tail and query rows. The role numbers break ties at equal
    # offsets, which determines the inclusive bound.
    head_role = 1
    tail_role = 2
    query_role = 3 if closed == "end" else 0
    role = col("_role")
    exploded = readings.withColumn(
        "_role", explode(lit([head_role, tail_role, query_role]))
    ).withColumns(
        {"_block": block + (role == tail_role).cast("int"), "_offset": offset}
    )

    partial_aggs = {}
    for name, (aggregate, value) in aggregates.items():
        partial_aggs[f"{name}_head"] = agg_preceding(
            aggregate, when(role == head_role, value)
        )
        partial_aggs[f"{name}_tail"] = agg_following(
            aggregate, when(role == tail_role, value)
        )
    series = Series(exploded, ["_block", "station"], ["_offset", "_role", "reading_id"])
    combined_cols = (
        partial_aggs[f"{name}_head"]
        .combine(col(f"{name}_head"), col(f"{name}_tail"))
        .alias(name)
        for name in aggregates
    )
    return (
        series.running(exploded, **partial_aggs)
        .filter(role == query_role)
        .select(*readings.columns, *combined_cols)
    )
