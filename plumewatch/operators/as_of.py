"""As-of joins that look up the nearest row in time without a range join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    get,
    inline,
    isnull,
    sort_array,
    struct,
)

from plumewatch.operators.search import with_rank_in
from plumewatch.operators.series import Aggregate, Series, agg_following, agg_cumulative
from plumewatch.sizing import max_broadcast_rows


def join_as_of(
    readings: DataFrame,
    lookup_df: DataFrame,
    prefer: Aggregate,
    look_ahead: bool = False,
) -> DataFrame:
    """Add ``before``: the station's latest lookup row at or before each reading's ``ts_ms``.

    ``lookup_df`` has ``station``, ``ts_ms`` and value columns. ``prefer`` (``F.min`` or ``F.max``)
    breaks timestamp ties on the value columns. ``before`` is a struct of the timestamp and value
    columns, or null. With ``look_ahead``, ``after`` likewise holds the first later lookup row.

    Triggers a count of ``lookup_df``. A small table is broadcast to avoid shuffling the readings;
    otherwise both sides are unioned and sorted into one series per station.
    """
    keys = ["station", "ts_ms"]
    record = struct("ts_ms", *(name for name in lookup_df.columns if name not in keys))
    deduped_df = lookup_df.groupBy(*keys).agg(prefer(record).alias("mark"))
    output_cols = ["before", "after"] if look_ahead else ["before"]
    if (lookup_count := lookup_df.count()) <= max_broadcast_rows(
        lookup_df.sparkSession
    ):
        return _join_by_binary_search(readings, deduped_df, lookup_count).select(
            *readings.columns, *output_cols
        )

    def union_readings(other_df: DataFrame) -> DataFrame:
        return readings.unionByName(other_df, allowMissingColumns=True)

    # Lookup rows have a null reading_id, so they sort before readings with the same timestamp.
    series = Series(
        union_readings(lookup_df.select(*keys)), ["station"], ["ts_ms", "reading_id"]
    )
    aggs = {
        "before": agg_cumulative(F.max, col("mark")),
        "after": agg_following(F.min, col("mark")),
    }
    merged_df = series.running(
        union_readings(deduped_df), **{name: aggs[name] for name in output_cols}
    )
    return merged_df.filter(isnull("mark")).drop("mark")


def _join_by_binary_search(
    readings: DataFrame, lookup_df: DataFrame, lookup_count: int
) -> DataFrame:
    station_arrays = (
        lookup_df.groupBy("station")
        .agg(sort_array(collect_list("mark")).alias("marks"))
        .withColumn("times", col("marks.ts_ms"))
    )
    joined_df = readings.join(broadcast(station_arrays), "station", "left")
    rank = col("passed")
    neighbours = struct(
        get("marks", rank - 1).alias("before"), get("marks", rank).alias("after")
    )
    # The inline generator blocks predicate pushdown into the binary search.
    ranked_df = with_rank_in(joined_df, "passed", "times", col("ts_ms"), lookup_count)
    return ranked_df.select(*readings.columns, inline(array(neighbours)))
