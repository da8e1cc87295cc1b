"""Log file changes in a watched folder: new, appended, rewritten, unchanged, hidden or unreadable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.fields import is_hidden
from plumewatch.operators.lines import PATH
from plumewatch.storage.output import Commit
from plumewatch.streaming.runner import start_commits
from plumewatch.streaming.versions import with_previous_version

CHANGES = "changes"


def start(
    files: DataFrame, out: str, poll_seconds: float | None = None
) -> StreamingQuery:
    """Log a stream of ``dropped_files`` to the ``changes`` table in ``drop_id`` order."""
    return start_commits(
        files.drop("modified_at"),
        out,
        _log_file_changes,
        poll_seconds,
        ordered_by="drop_id",
    )


def _log_file_changes(files: DataFrame, commit: Commit) -> None:
    status = (
        when(is_hidden(col("file_name")), "hidden")
        .when(isnull("current"), "unreadable")
        .when(isnull("previous"), "new")
        .when(col("current.digest") == col("previous.digest"), "unchanged")
        .when(col("has_grown"), "appended")
        .otherwise("rewritten")
    )
    output_columns = [
        "drop_id",
        *PATH,
        "current.text_bytes",
        "current.digest",
        "version_no",
    ]
    versioned_files = with_previous_version(files, commit)
    commit.append(
        CHANGES, versioned_files.select(*output_columns, status.alias("status"))
    )
