"""Sinks that write alerts as typed tables and text files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from plumewatch.functions.messages import to_single_line
from plumewatch.storage.output import Commit, OutputFolder

ALERTS = "alerts"
ALERT_TEXT = "alert_text"


def text_lines(df: DataFrame, column: str = "alert") -> DataFrame:
    """Format a column as lines for a text file, without quoting or escaping."""
    return df.select(to_single_line(col(column)).alias("value"))


def replace_alerts(commit: Commit, alerts: DataFrame, keep_order: bool = False) -> None:
    """Overwrite a job's alert table and text output."""
    _write_table_and_text(commit, commit.replace, alerts, keep_order)


def append_alerts(commit: Commit, alerts: DataFrame, keep_order: bool = False) -> None:
    """Append to a job's alert table and text output."""
    _write_table_and_text(commit, commit.append, alerts, keep_order)


def _write_table_and_text(
    commit: Commit, write_fn: Callable[..., None], alerts: DataFrame, keep_order: bool
) -> None:
    """Write alerts as both a table and text.

    Reading the table back avoids recomputing the alerts for the text output, but a scan does not
    preserve file order, so ``keep_order`` recomputes them instead.
    """
    write_fn(ALERTS, alerts)
    write_fn(
        ALERT_TEXT, text_lines(alerts if keep_order else commit.written(ALERTS)), "text"
    )


def write_alerts(alerts: DataFrame, out: str) -> OutputFolder:
    """Write rows with an ``alert`` column as a table and as text. A rerun overwrites both."""
    output = OutputFolder(alerts.sparkSession, out)
    with output.commit() as commit:
        replace_alerts(commit, alerts)
    return output


def reconcile_alerts(output: OutputFolder) -> DataFrame:
    """Count the occurrences of each alert message in the text output and in the table."""
    text_df = output.read(ALERT_TEXT).withColumn("is_text", lit(True))
    table_df = text_lines(output.read(ALERTS)).withColumn("is_text", lit(False))
    return (
        text_df.unionByName(table_df)
        .groupBy(col("value").alias("alert"))
        .agg(
            count_if("is_text").alias("text_copies"),
            count_if(~col("is_text")).alias("table_copies"),
        )
    )
