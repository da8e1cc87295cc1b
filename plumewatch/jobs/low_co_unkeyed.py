"""Watch a folder recursively, read each file once and alert on low decimal CO values.

Readings are not keyed by station. A malformed line is replaced by a default record, which triggers
an alert with CO 0.0. Alerts are written as a table and as text, and the text output preserves line
order within each source file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.messages import (
    LOW_POLLUTION_ALERT_TEMPLATE,
    render,
    shortest_digits,
)
from plumewatch.operators.lines import (
    PATH,
    explode_lines,
    filter_finished_uploads,
    path_bucket,
)
from plumewatch.operators.parsing import (
    TIME_FIRST,
    replace_malformed_with_default,
    parse_lines,
)
from plumewatch.operators.patterns import low_co, select_matches, stage_event
from plumewatch.sources.blocks import read_file_lines
from plumewatch.sources.watcher import FolderWatcher
from plumewatch.storage.output import Commit, get_partition_names
from plumewatch.storage.scratch import materialize
from plumewatch.storage.sinks import append_alerts
from plumewatch.storage.totals import extend_partitions
from plumewatch.streaming.runner import start_commits
from plumewatch.thresholds import LOW_CO_TREE

FILES_READ_TABLE = "files_read"
POLL_SECONDS = 1


def start(
    files: DataFrame,
    out: str,
    delimiter: str = ",",
    threshold: float = LOW_CO_TREE,
    live: bool = False,
) -> StreamingQuery:
    """Start the alert query on a stream of ``dropped_files``.

    Files are deduplicated by path using the ``files_read`` table, so later versions are ignored.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        new_files = batch.groupBy(*PATH).agg(
            F.min("drop_id").alias("drop_id"), path_bucket()
        )
        if commit.before.has_table(FILES_READ_TABLE):
            buckets = get_partition_names(batch.select(path_bucket()), "path_bucket")
            new_files = new_files.join(
                commit.before.read(FILES_READ_TABLE, buckets), list(PATH), "left_anti"
            )
        new_files = materialize(new_files)
        extend_partitions(commit, FILES_READ_TABLE, new_files, "path_bucket")
        # There is no shuffle after a file is exploded, so its alerts stay in line order.
        lines = explode_lines(batch.join(new_files, "drop_id", "left_semi"))
        append_alerts(
            commit,
            _build_alerts(lines, "drop_id", delimiter, threshold),
            keep_order=True,
        )

    poll_seconds = POLL_SECONDS if live else None
    return start_commits(
        filter_finished_uploads(files),
        out,
        process_batch,
        poll_seconds,
        ordered_by="drop_id",
    )


def start_on_files(
    spark: SparkSession,
    root: str,
    out: str,
    delimiter: str = ",",
    threshold: float = LOW_CO_TREE,
    live: bool = False,
) -> StreamingQuery:
    """Start the alert query on text files of any size, discovered recursively under ``root``."""

    def process_batch(files: DataFrame, commit: Commit) -> None:
        lines = read_file_lines(files, "file_path")
        append_alerts(
            commit,
            _build_alerts(lines, "file_path", delimiter, threshold),
            keep_order=True,
        )

    return FolderWatcher([root], once=True).start(
        spark, out, process_batch, POLL_SECONDS if live else None
    )


def _build_alerts(
    lines: DataFrame, file_column: str, delimiter: str, threshold: float
) -> DataFrame:
    parsed_lines = parse_lines(lines, TIME_FIRST, co_type="double", delimiter=delimiter)
    matches = low_co(threshold).match(
        replace_malformed_with_default(parsed_lines), keep=[file_column, "line_no"]
    )
    event = stage_event()
    alert = render(LOW_POLLUTION_ALERT_TEMPLATE, co=shortest_digits(event["co"]))
    return select_matches(matches, co=event["co"], ts_ms=event["ts_ms"], alert=alert)
