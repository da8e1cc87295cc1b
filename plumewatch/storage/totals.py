"""Incrementally updated tables whose write cost scales with the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct

from plumewatch.sizing import max_broadcast_rows
from plumewatch.storage.output import (
    Commit,
    repartition_for_write,
    count_rows_by_partition,
)
from plumewatch.storage.scratch import materialize

MAX_APPENDS = 16


@dataclass(frozen=True)
class AggregateTable:
    """A table unique on ``keys``, with values aggregated by ``F.sum``, ``F.min`` or ``F.max``.

    These aggregates are independent of row order and of how rows are split across loads. The keys
    must determine ``partition_by``; a load rewrites only the affected partitions.
    """

    name: str
    keys: Sequence[str]
    partition_by: str
    totals: Mapping[str, Callable[[Column], Column]]

    def add(
        self, rows: DataFrame, commit: Commit, sizes: Mapping[str, int] | None = None
    ) -> None:
        """Upsert rows into the aggregates. ``sizes`` gives their maximum count per partition.

        For existing partitions that receive few rows, the incoming keys are broadcast. Only the
        matching stored rows are then shuffled, and the rest are copied unchanged.
        """
        if sizes is None:
            rows = materialize(self._combine(rows))
            sizes = count_rows_by_partition(rows, self.partition_by)
        row_limit = max_broadcast_rows(rows.sparkSession) / max(len(sizes), 1)
        existing_parts = commit.before.partitions(self.name)
        broadcast_parts = {
            p for p, size in sizes.items() if p in existing_parts and size <= row_limit
        }

        read_parts = partial(commit.before.read_or_empty, self.name, rows.schema)
        # Cast the partition names rather than the column, so scans can skip other partitions' files.
        partition_type = rows.schema[self.partition_by].dataType
        partition_values = [
            lit(p).cast(partition_type) for p in sorted(broadcast_parts)
        ]
        small_updates = rows.filter(col(self.partition_by).isin(partition_values))
        keys = broadcast(small_updates.select(struct(*self.keys).alias("added_key")))
        matched, unmatched = (
            read_parts(broadcast_parts).join(
                keys, struct(*self.keys) == col("added_key"), how
            )
            for how in ("left_semi", "left_anti")
        )
        merged = self._combine(
            rows.unionByName(matched).unionByName(
                read_parts(sizes.keys() - broadcast_parts)
            )
        )
        output_df = repartition_for_write(merged, self.partition_by, sizes).unionByName(
            unmatched
        )
        commit.replace_partitions(
            self.name, output_df, self.partition_by, sizes, placed=True
        )

    def _combine(self, rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy(*dict.fromkeys([*self.keys, self.partition_by]))
        return grouped.agg(
            *(agg(col(name)).alias(name) for name, agg in self.totals.items())
        )


def extend_partitions(
    commit: Commit,
    name: str,
    rows: DataFrame,
    partition_by: str,
    dropped: Collection[str] = (),
) -> None:
    """Append to a table's partitions, compacting any that span ``MAX_APPENDS`` or more commits."""
    existing = commit.before.partitions(name).items()
    fragmented = {
        value for value, commits in existing if len(commits.split()) >= MAX_APPENDS
    }
    to_compact = commit.before.read_or_empty(
        name, rows.schema, fragmented - set(dropped)
    )
    commit.append_partitions(
        name, rows.unionByName(to_compact), partition_by, {*fragmented, *dropped}
    )
