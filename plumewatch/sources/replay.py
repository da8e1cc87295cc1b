"""Replay a stored table through a streaming job in arrival order."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from plumewatch.sizing import bytes_per_trigger, estimated_bytes
from plumewatch.storage.files import FileSystem, escape_glob
from plumewatch.storage.scratch import create_scratch_folder, scratch_scope

DELIVERIES_SETTING = "spark.plumewatch.replayDeliveries"
# By default, a delivery is about one micro-batch. The delivery count does not affect job results.
MIN_DELIVERIES = 2
MAX_DELIVERIES = 1_000


def split_into_deliveries(df: DataFrame, order_col: str) -> list[DataFrame]:
    """Split a DataFrame into consecutive ranges of the integer column ``order_col``."""
    delivery_count, delivery_index = _assign_deliveries(df, order_col)
    return [df.filter(delivery_index == i) for i in range(delivery_count)]


def replay(
    df: DataFrame, order_col: str, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Run a streaming job over an entire table, for a backfill or to test new settings.

    A file stream processes files in arrival order, regardless of their contents, so the table is
    copied once, without a shuffle, into ordered deliveries (see :func:`split_into_deliveries`).
    After each delivery, ``start_query`` is called to resume the job from its checkpoint. It must
    return a query that terminates once all available data is processed.
    """
    spark = df.sparkSession
    delivery_count, delivery_index = _assign_deliveries(df, order_col)
    with scratch_scope():
        folder = create_scratch_folder(spark)
        fs = FileSystem(spark, folder)
        df.withColumn("part", delivery_index).write.partitionBy("part").parquet(
            f"{folder}/queue"
        )
        staged_paths = [f"{folder}/queue/part={i}" for i in range(delivery_count)]
        if not any(map(fs.exists, staged_paths)):
            # Deliver an empty table too, so that the job still creates its output.
            df.write.parquet(staged_paths[0])

        stream = spark.readStream.schema(df.schema).parquet(
            f"{escape_glob(folder)}/delivered-*"
        )
        for i, staged_path in enumerate(filter(fs.exists, staged_paths)):
            fs.rename(staged_path, f"{folder}/delivered-{i}")
            start_query(stream).awaitTermination()


def _assign_deliveries(df: DataFrame, order_col: str) -> tuple[int, Column]:
    """Return the delivery count and an expression for each row's delivery index."""
    spark = df.sparkSession
    estimated_batches = math.ceil(estimated_bytes(df) / bytes_per_trigger(spark))
    default = min(max(estimated_batches, MIN_DELIVERIES), MAX_DELIVERIES)
    delivery_count = int(spark.conf.get(DELIVERIES_SETTING, str(default)))
    low, high = df.agg(
        zeroifnull(F.min(order_col)), zeroifnull(F.max(order_col))
    ).first()
    fraction = (col(order_col).cast("double") - float(low)) / float(high - low + 1)
    return delivery_count, least(
        floor(fraction * delivery_count), lit(delivery_count - 1)
    )
