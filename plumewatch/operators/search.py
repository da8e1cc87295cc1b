"""Binary search in a sorted array column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when


def with_rank_in(
    df: DataFrame, output_col: str, array_col: str, value: Column, max_size: int
) -> DataFrame:
    """Add ``output_col``: the number of elements in the sorted ``array_col`` at or below ``value``.

    Each search step is a separate projection. Unlike a higher-order function, projections stay in
    the whole-stage codegen of a preceding broadcast join, so the array is never copied. Do not
    filter on the result directly: predicate pushdown duplicates each step in every later step.
    """
    rank = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_size.bit_length())):
        should_advance = get(array_col, rank + (2**bit - 1)) <= value
        df = df.withColumn(output_col, rank + when(should_advance, 2**bit).otherwise(0))
    return df
