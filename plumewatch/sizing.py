"""Sizing of partitions, broadcasts, file blocks and micro-batches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SLICE_ROWS_SETTING = "spark.plumewatch.minSliceRows"
DEFAULT_SLICE_ROWS = 250_000
SLICES_PER_BROADCAST = 4
SORT_ROWS_SETTING = "spark.plumewatch.sortRows"
DEFAULT_SORT_ROWS = 250_000

BLOCK_BYTES_SETTING = "spark.plumewatch.blockBytes"
DEFAULT_BLOCK_BYTES = 32 << 20
TRIGGER_BYTES_SETTING = "spark.plumewatch.bytesPerTrigger"
TRIGGER_BYTES_PER_TASK = 256 << 20


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is never split across tasks."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the broadcast row limit, assuming rows of a few numeric columns."""
    return SLICES_PER_BROADCAST * min_slice_rows(spark)


def task_count(spark: SparkSession) -> int:
    """Return the session's target parallelism for a large stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def sort_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to sort ``row_count`` rows with low memory per task."""
    return math.ceil(
        row_count / int(spark.conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))
    )


def repartition_for_window(
    df: DataFrame, keys: Sequence[str], row_count: int, by_range: bool = False
) -> DataFrame:
    """Repartition as needed for a window over ``keys``, given an approximate ``row_count``.

    Spark coalesces a window's small partitions but never splits large ones, so with the session's
    fixed shuffle partition count, the data per task would keep growing with the table.
    """
    spark = df.sparkSession
    required_tasks = sort_task_count(spark, row_count)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return df.repartitionByRange(*keys) if by_range else df
    repartition = df.repartitionByRange if by_range else df.repartition
    return repartition(max(required_tasks, task_count(spark)), *keys)


def block_bytes(spark: SparkSession) -> int:
    """Return the block size in bytes used to split a text file across tasks."""
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))


def bytes_per_trigger(spark: SparkSession) -> int:
    """Return the soft limit on input bytes per micro-batch. Excess input goes to later batches."""
    default = TRIGGER_BYTES_PER_TASK * task_count(spark)
    return int(spark.conf.get(TRIGGER_BYTES_SETTING, str(default)))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to decide if data fits in one task."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
