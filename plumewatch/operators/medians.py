"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, median, zeroifnull

from plumewatch.operators.series import Series, agg_preceding, agg_following
from plumewatch.storage.scratch import materialize


def compute_median_and_mad(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``median``, median absolute deviation (``spread``) and ``size``.

    Even-sized groups use the mean of the two middle values. The built-in median holds a whole
    group in memory, so it is used only if every group fits in a single task.
    """
    abs_deviation = F.abs(col(value_col) - col("median"))
    if not Series(df, keys, [value_col]).has_cuts:
        return (
            df.withColumn("median", median(value_col).over(Window.partitionBy(*keys)))
            .groupBy(*keys, "median")
            .agg(median(abs_deviation).alias("spread"), F.count("*").alias("size"))
        )
    counts = materialize(df.groupBy(*keys, value_col).count())
    medians = _weighted_median(counts, keys, [value_col], "median").drop("size")
    deviations = materialize(
        counts.join(medians, list(keys)).withColumn("distance", abs_deviation)
    )
    return _weighted_median(
        deviations, [*keys, "median"], ["distance", value_col], "spread"
    )


def _weighted_median(
    counts: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the median of the first column in ``order_cols``, weighted by ``count``.

    A middle value has at most half of its group's weight on either side, which is checked with
    two running sums.
    """
    count = col("count")
    below = zeroifnull("below")
    above = zeroifnull("above")
    return (
        Series(counts, keys, order_cols)
        .running(
            counts, below=agg_preceding(F.sum, count), above=agg_following(F.sum, count)
        )
        .filter(F.abs(below - above) <= count)
        .groupBy(*keys)
        .agg(
            avg(order_cols[0]).alias(output_col),
            F.max(below + count + above).alias("size"),
        )
    )
