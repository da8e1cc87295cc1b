"""Per-station backtests and percentiles for tuning alert thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
    zeroifnull,
)

from plumewatch.functions.conditions import is_usable
from plumewatch.functions.times import utc_date

PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def sweep_thresholds(
    readings: DataFrame, step: int = 5, max_threshold: int = 300
) -> DataFrame:
    """Count readings below, readings above and days above each threshold, per station.

    Thresholds range from 0 to ``max_threshold``. To avoid comparing every reading with every
    threshold, counts are cumulative sums over a histogram whose even buckets are the thresholds
    and whose odd buckets are the intervals between them.
    """
    max_index = max_threshold // step
    clamped_co = greatest(least("co", lit(max_index * step + 1)), lit(-1))
    bucket = col("rung")
    count = col("count")
    peak_days = col("peaks")
    histogram = (
        readings.filter(is_usable())
        .withColumn(
            "rung", floor(floor(clamped_co) / step) + ceil(ceil(clamped_co) / step)
        )
        .groupBy("station", utc_date(col("ts_ms")).alias("day"), bucket)
        .count()
        .repartition("station")
        .withColumn(
            "is_peak",
            bucket == F.max(bucket).over(Window.partitionBy("station", "day")),
        )
        .groupBy("station", bucket)
        .agg(F.sum(count).alias("count"), count_if("is_peak").alias("peaks"))
    )

    desc_window = Window.partitionBy("station").orderBy(desc("rung"))
    higher_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Each non-empty bucket covers thresholds up to the next one; the lowest also covers all below.
    first_index = when(lead(bucket).over(desc_window).isNull(), 0).otherwise(
        ceil(bucket / 2)
    )
    last_index = least(ceil(lag(bucket).over(desc_window) / 2) - 1, lit(max_index))
    threshold_bucket = 2 * col("number")

    def add_if(total_col: str, increment: Column, condition: Column) -> Column:
        return zeroifnull(total_col) + when(condition, increment).otherwise(0)

    return (
        histogram.withColumns(
            {
                "first": first_index,
                "last": last_index,
                "count_lower": F.sum(count).over(full_window)
                - F.sum(count).over(desc_window),
                "count_higher": F.sum(count).over(higher_window),
                "peaks_higher": F.sum(peak_days).over(higher_window),
            }
        )
        .filter(col("first") <= col("last"))
        .withColumn("number", explode(sequence("first", "last")))
        .select(
            "station",
            (col("number") * step).cast("int").alias("threshold"),
            add_if("count_lower", count, bucket < threshold_bucket).alias(
                "below_count"
            ),
            add_if("count_higher", count, bucket > threshold_bucket).alias(
                "above_count"
            ),
            add_if("peaks_higher", peak_days, bucket > threshold_bucket).alias(
                "days_above"
            ),
        )
    )


def estimate_percentiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate each station's CO percentiles using mergeable, bounded-size sketches."""
    estimates = percentile_approx(
        "co", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return (
        readings.filter(is_usable())
        .groupBy("station")
        .agg(F.count("*").alias("reading_count"), estimates.alias("co"))
        .withColumn("pct", lit(list(percentiles)))
        .select("station", "reading_count", inline(arrays_zip("pct", "co")))
        .select("station", "pct", "reading_count", "co")
    )
