"""Upsert the latest reading per sensor and time, deduplicating resends and applying corrections.

The ``applied`` table records every loaded reading id, partitioned by arrival date. Loads are
therefore idempotent and may overlap, cover part of a day or arrive out of order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_millis,
    when,
)

from plumewatch.functions.conditions import unusable_reason
from plumewatch.functions.times import utc_date
from plumewatch.session import temporary_setting
from plumewatch.storage.files import escape_glob
from plumewatch.storage.output import (
    OutputFolder,
    get_partition_names,
    count_rows_by_partition,
)
from plumewatch.storage.scratch import materialize, create_scratch_folder, scratch_scope
from plumewatch.storage.totals import AggregateTable, extend_partitions

APPLIED = "applied"
QUARANTINE = "quarantine"
CURRENT = AggregateTable(
    "current",
    keys=["sensor_id", "ts_ms"],
    partition_by="event_date",
    totals={"latest": F.max, "delivery_count": F.sum, "min_co": F.min, "max_co": F.max},
)
# Event dates more than this many days from the load date share one partition, since incorrect
# clocks could otherwise create an unbounded number of partitions.
NEAR_DAYS = 7


@scratch_scope()
def upsert_load(readings: DataFrame, out: str) -> OutputFolder:
    """Upsert the readings as a single load, skipping any that were already applied."""
    output = OutputFolder(readings.sparkSession, out)
    new_readings = materialize(_validate_new_readings(readings, output))
    _upsert_load(
        new_readings, output, count_rows_by_partition(new_readings, "event_date")
    )
    return output


@scratch_scope()
def upsert_daily(readings: DataFrame, out: str) -> OutputFolder:
    """Upsert like :func:`upsert_load`, with one load per UTC date of ``received_at``.

    New readings are first staged in partitions by that date, so each load reads only its own rows.
    Event dates near the load date get their own subpartitions, which scans for other rows prune.
    """
    spark = readings.sparkSession
    output = OutputFolder(spark, out)
    is_near_load_date = F.abs(datediff("load_date", "event_date")) <= NEAR_DAYS
    new_readings = _validate_new_readings(readings, output).withColumn(
        "near_date", when(is_near_load_date, col("event_date"))
    )
    staging_path = f"{create_scratch_folder(spark)}/loads"
    new_readings.write.partitionBy("load_date", "near_date").parquet(staging_path)
    read_backlog = partial(
        spark.read.schema(new_readings.schema).parquet, escape_glob(staging_path)
    )

    counts_by_load = _count_rows_per_load(spark, read_backlog)
    backlog = read_backlog().drop("near_date")
    for load_date in sorted(counts_by_load) or [None]:
        _upsert_load(
            backlog.filter(col("load_date") == load_date),
            output,
            counts_by_load[load_date],
        )
    return output


def read_current(output: OutputFolder) -> DataFrame:
    """Return the current readings with their delivery count and whether CO was corrected."""
    return output.read(CURRENT.name).select(
        *CURRENT.keys,
        "latest.*",
        "delivery_count",
        (col("min_co") != col("max_co")).alias("corrected"),
    )


def _validate_new_readings(readings: DataFrame, output: OutputFolder) -> DataFrame:
    """Return new readings with a ``load_date`` and a rejection ``reason`` or an ``event_date``."""
    validated = readings.withColumn("reason", unusable_reason()).withColumns(
        {
            "event_date": when(isnull("reason"), utc_date(col("ts_ms"))),
            "load_date": utc_date(unix_millis("received_at")),
        }
    )
    if not output.has_table(CURRENT.name):
        return validated
    applied = output.read(APPLIED, get_partition_names(validated, "load_date"))
    return validated.join(applied, "reading_id", "left_anti")


def _count_rows_per_load(
    spark: SparkSession, read_backlog: Callable[[], DataFrame]
) -> dict[date, dict[str | None, int]]:
    """Return row counts keyed by load date, then by event date."""
    # Aggregate pushdown counts whole partitions from Parquet footers, but only if the table is
    # opened with these settings in effect.
    with (
        temporary_setting(spark, "spark.sql.sources.useV1SourceList", ""),
        temporary_setting(spark, "spark.sql.parquet.aggregatePushdown", "true"),
    ):
        backlog = read_backlog()
        near_groups = backlog.filter(isnotnull("near_date")).groupBy(
            "load_date", "near_date"
        )
        other_groups = backlog.filter(isnull("near_date")).groupBy(
            "load_date", "event_date"
        )
        counts = near_groups.count().union(other_groups.count()).collect()
    counts_by_load = defaultdict(dict)
    for load_date, event_date, count in counts:
        counts_by_load[load_date][event_date and event_date.isoformat()] = count
    return counts_by_load


def _upsert_load(
    validated: DataFrame, output: OutputFolder, row_counts: Mapping[str | None, int]
) -> None:
    if not row_counts and output.has_table(CURRENT.name):
        return
    updates = validated.filter(isnull("reason")).select(
        *CURRENT.keys,
        "event_date",
        struct("reading_id", "station", "co").alias("latest"),
        lit(1).cast("bigint").alias("delivery_count"),
        col("co").alias("min_co"),
        col("co").alias("max_co"),
    )
    rejected = validated.filter(isnotnull("reason")).drop("event_date", "load_date")
    with output.commit() as commit:
        CURRENT.add(
            updates, commit, {day: count for day, count in row_counts.items() if day}
        )
        commit.append(QUARANTINE, rejected)
        extend_partitions(
            commit, APPLIED, validated.select("reading_id", "load_date"), "load_date"
        )
