"""Skew-resistant running aggregates over ordered series.

A plain window sends all rows of a key to one task, and the largest station or file may hold a
third of a table. :class:`Series` samples the table and splits each skewed series into slices of
similar size. Windows run within each slice, and are then combined with the aggregate of the
preceding slices. Sampling only affects the slice boundaries; results are always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from plumewatch.operators.search import with_rank_in
from plumewatch.sizing import (
    estimated_bytes,
    min_slice_rows,
    sort_task_count,
    repartition_for_window,
    task_count,
)
from plumewatch.storage.scratch import materialize

TYPICAL_ROW_BYTES = 32
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32
# Caps the sample size and the broadcast boundaries and slice aggregates, regardless of table size.
MAX_SLICES = 65_536

Aggregate = Callable[[Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


_COMBINE = {F.sum: _null_safe_add, F.max: greatest, F.min: least}


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.max`` or ``F.min`` of a value over the preceding or following rows."""

    aggregate: Aggregate
    value: Column
    looks_back: bool
    with_own_row: bool

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be null if it covers no rows."""
        return _COMBINE[self.aggregate](left, right)

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Build the window expression. Looking ahead reverses the sort, so the frame only grows."""
        direction = asc if self.looks_back else desc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        frame_end = Window.currentRow if self.with_own_row else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def agg_preceding(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over the preceding rows, excluding the current row."""
    return RunningAggregate(aggregate, value, looks_back=True, with_own_row=False)


def agg_cumulative(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over the preceding rows and the current row."""
    return RunningAggregate(aggregate, value, looks_back=True, with_own_row=True)


def agg_following(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over the following rows, excluding the current row."""
    return RunningAggregate(aggregate, value, looks_back=False, with_own_row=False)


def series_row_number() -> RunningAggregate:
    """Number the rows of each series, starting at 1."""
    return agg_cumulative(F.sum, lit(1))


class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    ``df`` is counted and sampled unless it is small. The slice boundaries are also valid for any
    subset of it, so pass the DataFrame from before any expensive transformations. Rows that tie in
    ``order`` stay in one slice, so the order should end in a unique column. With ``sorted_output``,
    slices are range-partitioned instead of hash-partitioned, which leaves results sorted by keys
    and order.

    Precomputed counts can be passed as ``sizes``: the keys, and a ``row_count`` that sums to each
    series' length. ``df`` is then scanned only if a series is large enough to split.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sorted_output: bool = False,
        sizes: DataFrame | None = None,
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        self.slice_column = f"slice_{uuid4().hex[:8]}"
        self._sorted_output = sorted_output
        self._cut_flag = f"{self.slice_column}_is_cut"
        self.row_count, max_series_rows = _count_if_large(df, self.keys, sizes)
        self._cuts = _find_slice_boundaries(
            df, self.keys, self.order, self.row_count, max_series_rows
        )

    @property
    def has_cuts(self) -> bool:
        """Whether any series is too large for one task."""
        return self._cuts is not None

    def may_be_cut(self) -> Column:
        """Return a non-null predicate on the keys alone that matches at least all split series."""
        condition = lit(self.has_cuts)
        for key in self.keys if self.has_cuts else ():
            values = self._cuts[key].unique().drop_null().to_pylist()
            condition &= col(key).isin(values) | isnull(key)
        return condition

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``slice_column``, the zero-based slice index within each series.

        :meth:`running` does this automatically. Slicing first lets several calls share one shuffle.
        """
        if self._cuts is None:
            return df.withColumn(self.slice_column, lit(0))
        joined = _left_join_null_safe(
            df, df.sparkSession.createDataFrame(self._cuts), self.keys
        )
        max_boundaries = max(map(len, self._cuts["_cuts"]))
        ranked = with_rank_in(
            joined, self.slice_column, "_cuts", struct(*self.order), max_boundaries
        )
        return ranked.withColumn(self._cut_flag, isnotnull("_cuts")).drop("_cuts")

    def running(self, df: DataFrame, **totals: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate. An empty or all-null frame yields null."""
        if not self.has_cuts:
            return self._within_groups(df, self.keys, totals)
        if self.slice_column not in df.columns:
            return self.running(self.sliced(df), **totals).drop(
                self.slice_column, self._cut_flag
            )

        slice_keys = [*self.keys, self.slice_column]
        combined_cols = {
            name: agg.combine(col(name), col("_carried")[name])
            for name, agg in totals.items()
        }
        within_slice = self._within_groups(df, slice_keys, totals)
        carryover = self._carried(df, totals)
        return (
            _left_join_null_safe(within_slice, carryover, slice_keys)
            .withColumns(combined_cols)
            .drop("_carried")
        )

    def stored(self, df: DataFrame) -> DataFrame:
        """Materialize a :meth:`running` result for use in another call, if any series is split.

        With split series each call scans its input twice, so scans would double per chained call.
        """
        return materialize(df) if self.has_cuts else df

    def _within_groups(
        self, df: DataFrame, keys: list[str], totals: dict[str, RunningAggregate]
    ) -> DataFrame:
        window_cols = {name: agg.over(keys, self.order) for name, agg in totals.items()}
        result = repartition_for_window(
            df, keys, self.row_count, self._sorted_output
        ).withColumns(window_cols)
        return (
            result.sortWithinPartitions(*keys, *self.order)
            if self._sorted_output
            else result
        )

    def _carried(self, df: DataFrame, totals: dict[str, RunningAggregate]) -> DataFrame:
        """Aggregate the preceding or following slices for each slice of a split series."""
        # Key filters are pushed down to the scan, so this extra pass skips the small series.
        per_slice = (
            df.filter(self.may_be_cut() & col(self._cut_flag))
            .groupBy(*self.keys, self.slice_column)
            .agg(
                *(agg.aggregate(agg.value).alias(name) for name, agg in totals.items())
            )
        )
        carryover_cols = (
            replace(agg, value=col(name), with_own_row=False)
            .over(self.keys, [self.slice_column])
            .alias(name)
            for name, agg in totals.items()
        )
        return per_slice.select(
            *self.keys, self.slice_column, struct(*carryover_cols).alias("_carried")
        )


def _get_slice_threshold(df: DataFrame, keys: list[str]) -> int:
    """Return the minimum slice size. Without keys the table is one series, split at any size."""
    return min_slice_rows(df.sparkSession) if keys else 1


def _count_if_large(
    df: DataFrame, keys: list[str], sizes: DataFrame | None
) -> tuple[int, int]:
    """Return the row count and an upper bound on series length, or zeros if too small to split."""
    if estimated_bytes(df) < 2 * _get_slice_threshold(df, keys) * TYPICAL_ROW_BYTES:
        return 0, 0
    if sizes is None:
        row_count = df.count()
        return row_count, row_count
    lengths = sizes.groupBy(*keys).agg(F.sum("row_count").alias("length"))
    return tuple(
        lengths.agg(zeroifnull(F.sum("length")), zeroifnull(F.max("length"))).first()
    )


def _find_slice_boundaries(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    row_count: int,
    max_series_rows: int,
) -> pa.Table | None:
    """Return the keys of each skewed series and the ``order`` values where its slices start."""
    spark = df.sparkSession
    slice_count = min(
        SLICES_PER_TASK * max(task_count(spark), sort_task_count(spark, row_count)),
        MAX_SLICES,
    )
    rows_per_slice = max(_get_slice_threshold(df, keys), row_count // slice_count)
    if row_count < 2 * rows_per_slice or max_series_rows <= rows_per_slice:
        return None

    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    # Collect the boundaries to the driver, since resampling on a task retry could change them.
    boundaries = (
        df.select(*keys, struct(*order).alias("cut"))
        .sample(fraction=samples_per_slice / rows_per_slice, seed=0)
        .withColumn(
            "place", row_number().over(Window.partitionBy(*keys).orderBy("cut"))
        )
        .filter(col("place") % samples_per_slice == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("cut")).alias("_cuts"))
        .toArrow()
    )
    return boundaries if len(boundaries) else None


def _left_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table, bounded in size by ``MAX_SLICES``, using null-safe equality."""
    if not keys:
        return df.withColumn(lookup_df.columns[0], lookup_df.scalar())
    aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    joined = df.join(
        broadcast(lookup_df.withColumnsRenamed(aliases)), join_conditions, "left"
    )
    return joined.drop(*aliases.values())
