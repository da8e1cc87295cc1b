"""Watch the stations' folders and emit a typed alert for each low CO value.

Every version of a file is read from the start, up to the first line with too few fields. A line
with an unparseable number is replaced by a default record, which triggers an alert with id 0. The
job writes the ``alerts`` and ``stopped_files`` tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by
from pyspark.sql.streaming import StreamingQuery

from plumewatch.errors import raise_on_findings
from plumewatch.functions.fields import has_too_few_fields
from plumewatch.operators.lines import PATH, explode_lines, filter_finished_uploads
from plumewatch.operators.parsing import (
    TIME_FIRST,
    replace_malformed_with_default,
    parse_lines,
)
from plumewatch.operators.patterns import low_co, build_typed_alerts
from plumewatch.sources.blocks import read_file_lines
from plumewatch.sources.tables import table_from_rows
from plumewatch.sources.watcher import FolderWatcher
from plumewatch.storage.files import qualify
from plumewatch.storage.output import Commit
from plumewatch.storage.sinks import ALERTS
from plumewatch.streaming.runner import start_commits
from plumewatch.thresholds import LOW_CO_FOLDERS

STOPPED_FILES_TABLE = "stopped_files"
POLL_SECONDS = 1


def start(
    files: DataFrame,
    folders: DataFrame,
    out: str,
    threshold: float = LOW_CO_FOLDERS,
    strict: bool = False,
    live: bool = False,
) -> StreamingQuery:
    """Start the alert query on a stream of ``dropped_files`` directly under ``watched_folders``.

    With ``strict``, a line with too few fields fails the query before its micro-batch is committed.
    """
    process_batch = partial(
        _process_batch, _explode_file_lines, folders, threshold, strict
    )
    return start_commits(
        filter_finished_uploads(files),
        out,
        process_batch,
        POLL_SECONDS if live else None,
    )


def watch(
    spark: SparkSession,
    station_by_folder: Mapping[str, str],
    out: str,
    threshold: float = LOW_CO_FOLDERS,
    strict: bool = False,
    live: bool = False,
) -> None:
    """Run the job on new and modified files in the given filesystem folders."""
    folder_rows = [
        (qualify(spark, folder), station)
        for folder, station in station_by_folder.items()
    ]
    folders = table_from_rows(spark, "watched_folders", folder_rows)
    process_batch = partial(_process_batch, read_file_lines, folders, threshold, strict)
    watcher = FolderWatcher(list(station_by_folder), recursive=False)
    watcher.start(
        spark, out, process_batch, POLL_SECONDS if live else None
    ).awaitTermination()


def _process_batch(
    lines_of: Callable[..., DataFrame],
    folders: DataFrame,
    threshold: float,
    strict: bool,
    files: DataFrame,
    commit: Commit,
) -> None:
    """Append the alerts and stopped files for one micro-batch.

    ``lines_of`` expands files into numbered lines, preserving the given columns.
    """
    watched = files.join(folders, "folder")
    commit.append(
        STOPPED_FILES_TABLE,
        _find_first_short_lines(lines_of(watched, "drop_id", *PATH, "station")),
    )
    stopped_files = commit.written(STOPPED_FILES_TABLE)
    if strict:
        raise_on_findings(stopped_files, "a line has too few fields")
    cutoffs = stopped_files.select("drop_id", col("line_no").alias("stop_line_no"))
    lines = lines_of(
        watched.join(cutoffs, "drop_id", "left"), "drop_id", "station", "stop_line_no"
    )
    accepted_lines = lines.filter(
        isnull("stop_line_no") | (col("line_no") < col("stop_line_no"))
    )
    events = replace_malformed_with_default(parse_lines(accepted_lines, TIME_FIRST))
    matches = low_co(threshold).match(events, keep=["drop_id", "line_no"])
    commit.append(ALERTS, build_typed_alerts(matches))


def _explode_file_lines(files: DataFrame, *keep: str) -> DataFrame:
    return explode_lines(files.select(*keep, "file_text"))


def _find_first_short_lines(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(has_too_few_fields(col("raw_line")))
        .groupBy("drop_id", *PATH, "station")
        .agg(
            F.min("line_no").alias("line_no"),
            min_by("raw_line", "line_no").alias("raw_line"),
        )
    )
