"""Sessionize events into time spans separated by an inactivity gap."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from plumewatch.functions.times import period_index
from plumewatch.operators.series import Aggregate


@dataclass(frozen=True)
class Spans:
    """Sessions per ``key``, from ``start`` to ``end``, with no inactivity longer than ``gap``.

    ``totals`` maps additional columns to the aggregate function that merges them.
    """

    key: str
    start: str
    end: str
    gap: int
    totals: dict[str, Aggregate] = field(default_factory=dict)

    def pieces(self, events: DataFrame, event_time: Column) -> DataFrame:
        """Pre-aggregate events into one partial span per key and time bucket of length ``gap``.

        This is a plain aggregation that leaves at most one row per key and bucket, regardless of
        the number of events.
        """
        point_spans = events.withColumns({self.start: event_time, self.end: event_time})
        return self._summarize(
            point_spans.groupBy(self.key, period_index(col(self.start), self.gap))
        )

    def merge(self, spans: DataFrame) -> DataFrame:
        """Merge partial and existing spans that overlap or are at most ``gap`` apart."""
        window = Window.partitionBy(self.key).orderBy(self.start)
        previous_max_end = F.max(self.end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        numbered = spans.withColumn(
            "_opens", col(self.start) > previous_max_end + self.gap
        ).withColumn("_span", count_if("_opens").over(window))
        return self._summarize(numbered.groupBy(self.key, "_span"))

    def _summarize(self, grouped: GroupedData) -> DataFrame:
        aggregates = {self.start: F.min, self.end: F.max, **self.totals}
        merged = grouped.agg(
            *(
                aggregate(col(name)).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
        return merged.select(self.key, *aggregates)
