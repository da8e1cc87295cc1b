"""Maintain a date-partitioned table of low-CO alerts, rewriting only changed partitions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from plumewatch.functions.conditions import co_below, is_usable
from plumewatch.functions.times import utc_date
from plumewatch.storage.output import OutputFolder, get_partition_names
from plumewatch.storage.scratch import materialize, scratch_scope
from plumewatch.storage.sinks import ALERTS
from plumewatch.thresholds import LOW_CO


@scratch_scope()
def backfill(readings: DataFrame, out: str, threshold: float = LOW_CO) -> set[str]:
    """Insert missing alerts, regardless of age, and return the date partitions written."""
    output = OutputFolder(readings.sparkSession, out)
    alerts = readings.filter(is_usable() & co_below(threshold)).withColumn(
        "event_date", utc_date(col("ts_ms"))
    )
    if not output.has_table(ALERTS):
        with output.commit() as commit:
            commit.replace_partitions(ALERTS, alerts, "event_date")
        return set(output.partitions(ALERTS))

    existing_alerts = output.read(ALERTS, get_partition_names(alerts, "event_date"))
    new_alerts = materialize(alerts.join(existing_alerts, "reading_id", "left_anti"))
    if affected_dates := get_partition_names(new_alerts, "event_date"):
        with output.commit() as commit:
            merged_alerts = new_alerts.unionByName(output.read(ALERTS, affected_dates))
            commit.replace_partitions(
                ALERTS, merged_alerts, "event_date", affected_dates
            )
    return affected_dates


def compare(
    before: DataFrame, after: DataFrame, written_dates: Collection[str]
) -> DataFrame:
    """Count alerts per station and day in two snapshots of the table."""
    is_after = col("is_after")
    return (
        before.withColumn("is_after", lit(False))
        .unionByName(after.withColumn("is_after", lit(True)))
        .groupBy("station", "event_date")
        .agg(
            count_if(~is_after).alias("alerts_before"),
            count_if(is_after).alias("alerts_after"),
        )
        .withColumn(
            "day_written", col("event_date").cast("string").isin(list(written_dates))
        )
    )
