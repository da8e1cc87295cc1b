"""Track rewritten files by storing their latest rows or emitting deltas between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    stack,
    struct,
    unix_millis,
    when,
)

from plumewatch.functions.conditions import co_below
from plumewatch.functions.times import utc_date
from plumewatch.operators.lines import PATH, explode_lines, filter_readable_versions
from plumewatch.operators.parsing import TIME_FIRST, drop_malformed, parse_lines
from plumewatch.operators.series import Series, agg_preceding, agg_following
from plumewatch.storage.output import OutputFolder, get_partition_names
from plumewatch.storage.scratch import materialize, scratch_scope
from plumewatch.thresholds import LOW_CO_FOLDERS

READINGS = "readings"
VERSIONS = "versions"


@scratch_scope()
def merge_load(files: DataFrame, out: str) -> OutputFolder:
    """Merge a batch of ``dropped_files`` into the ``readings`` table.

    The ``versions`` table tracks each path's current version, even if it has no valid lines, so a
    stale or repeated load is a no-op. Both tables are partitioned by version date: a load rewrites
    the partitions of the new versions and of the versions they supersede.
    """
    output = OutputFolder(files.sparkSession, out)
    path_cols = list(PATH)
    incoming_versions = (
        filter_readable_versions(files)
        .groupBy(*path_cols)
        .agg(
            F.max("drop_id").alias("drop_id"),
            max_by(utc_date(unix_millis("modified_at")), "drop_id").alias("drop_date"),
        )
    )
    current_versions = output.read_or_empty(VERSIONS, incoming_versions.schema).select(
        *path_cols, struct("drop_id", "drop_date").alias("replaced")
    )
    updates = materialize(
        incoming_versions.join(current_versions, path_cols, "left").filter(
            isnull("replaced") | (col("drop_id") > col("replaced.drop_id"))
        )
    )
    version_dates = explode(array_compact(array("drop_date", "replaced.drop_date")))
    affected_dates = get_partition_names(
        updates.select(version_dates.alias("drop_date")), "drop_date"
    )
    if not affected_dates and output.has_table(READINGS):
        return output

    versions = updates.drop("replaced")
    lines = explode_lines(
        versions.join(files.select("drop_id", "file_text"), "drop_id")
    )
    readings = drop_malformed(parse_lines(lines, TIME_FIRST)).drop("raw_line")
    with output.commit() as commit:
        for table, new_rows in ((VERSIONS, versions), (READINGS, readings)):
            unchanged_rows = output.read_or_empty(
                table, new_rows.schema, affected_dates
            ).join(updates, path_cols, "left_anti")
            commit.replace_partitions(
                table, new_rows.unionByName(unchanged_rows), "drop_date", affected_dates
            )
    return output


def read_readings(output: OutputFolder) -> DataFrame:
    """Return the valid readings from each path's current version."""
    return output.read(READINGS).select(*PATH, "line_no", "drop_id", "ts_ms", "co")


def compute_alert_deltas(
    files: DataFrame, threshold: float = LOW_CO_FOLDERS
) -> DataFrame:
    """Return the alerts added or retracted by each version after a path's first, as a ``delta``.

    Consecutive versions are linked using only their ids. Each version is then parsed once, and its
    alerts count +1 for that version and -1 for the next. Single-version files are never parsed.
    """
    versions = filter_readable_versions(files)
    drop_id = col("drop_id")
    linked_versions = materialize(
        Series(files, PATH, ["drop_id"])
        .running(
            versions.select("drop_id", *PATH),
            previous_id=agg_preceding(F.max, drop_id),
            next_id=agg_following(F.min, drop_id),
        )
        .filter(isnotnull("previous_id") | isnotnull("next_id"))
    )
    lines = explode_lines(
        linked_versions.join(versions.select("drop_id", "file_text"), "drop_id")
    )
    current_id = when(isnotnull("previous_id"), drop_id)
    deltas = stack(lit(2), current_id, lit(1), "next_id", lit(-1)).alias(
        "drop_id", "delta"
    )
    return (
        parse_lines(lines, TIME_FIRST)
        .filter(co_below(threshold))
        .select(deltas, "ts_ms", "co")
        .filter(isnotnull("drop_id"))
        .groupBy("drop_id", "ts_ms", "co")
        .agg(F.sum("delta").alias("delta"))
        .filter(col("delta") != 0)
    )
