"""Tail files, emitting each appended line once and re-reading rewritten files in full.

The ``followed`` state table stores each path's generation, content digest, resume offset and any
unterminated last line. A change counts as an append only if the file's prefix still matches the
stored digest, so even a rewrite that keeps the same length is detected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from plumewatch.sources.blocks import digest_files, read_file_lines
from plumewatch.sources.watcher import FolderWatcher
from plumewatch.storage.output import Commit, OutputFolder
from plumewatch.storage.scratch import materialize
from plumewatch.streaming.runner import Step

FOLLOWED = "followed"
FOLLOWED_SCHEMA = (
    "file_path string, drop_id bigint, generation bigint, earlier_bytes bigint, length bigint, "
    "digest bigint, line_count bigint, next_offset bigint, unended string, is_held boolean"
)
_VERSION_COLUMNS = ["file_path", "drop_id", "generation", "earlier_bytes"]


def start_following(
    spark: SparkSession,
    paths: Sequence[str],
    out: str,
    step: Step,
    poll_seconds: float | None = None,
    hold_unended: bool = True,
) -> StreamingQuery:
    """Tail the given files and folders (non-recursively), passing new lines to ``step``.

    Each line has ``file_path``, ``drop_id``, one-based ``generation`` and ``line_no``,
    ``byte_offset`` and ``raw_line``. Add ``earlier_bytes`` to get offsets that increase across
    generations. An unterminated line is buffered until it is terminated, the file is rewritten or
    :func:`flush_unterminated_lines` is called. If ``hold_unended`` is false, it is flushed after
    each poll and emitted again only if it turns out to have been incomplete.
    """
    return FolderWatcher(paths, recursive=False).start(
        spark,
        out,
        lambda changed_files, commit: step(
            _read_new_lines(changed_files, commit), commit
        ),
        poll_seconds,
        lambda output: None if hold_unended else flush_unterminated_lines(output, step),
    )


def flush_unterminated_lines(output: OutputFolder, step: Step) -> None:
    """Pass any buffered unterminated lines to ``step``."""
    state = output.read_or_empty(FOLLOWED, FOLLOWED_SCHEMA)
    if not (buffered_lines := _get_buffered_lines(state)).isEmpty():
        with output.commit() as commit:
            commit.replace(FOLLOWED, state.withColumn("is_held", lit(False)))
            step(buffered_lines, commit)


def _get_buffered_lines(state: DataFrame) -> DataFrame:
    return state.filter("is_held").select(
        *_VERSION_COLUMNS,
        (col("line_count") + 1).alias("line_no"),
        col("next_offset").alias("byte_offset"),
        col("unended").alias("raw_line"),
    )


def _read_new_lines(changed_files: DataFrame, commit: Commit) -> DataFrame:
    state = commit.before.read_or_empty(FOLLOWED, FOLLOWED_SCHEMA)
    files = materialize(_resolve_resume_offsets(changed_files, state))
    is_new = (col("line_no") > 1) | ~col("raw_line").eqNullSafe(col("handed_over"))
    lines = materialize(
        read_file_lines(files, *_VERSION_COLUMNS, "line_count", "handed_over")
        .withColumns({"is_new": is_new, "line_no": col("line_count") + col("line_no")})
        .drop("line_count", "handed_over")
    )
    unchanged_state = state.join(files, "file_path", "left_anti")
    commit.replace(
        FOLLOWED, unchanged_state.unionByName(_compute_file_progress(files, lines))
    )
    terminated_lines = lines.filter(col("is_ended") & col("is_new")).drop(
        "is_ended", "is_new"
    )
    return _get_buffered_lines(files.select("replaced.*")).unionByName(terminated_lines)


def _resolve_resume_offsets(changed_files: DataFrame, state: DataFrame) -> DataFrame:
    """Return each changed file's resume offset, with its old state in ``replaced`` if rewritten."""
    previous_state = state.select("file_path", struct("*").alias("old"))
    files = changed_files.join(previous_state, "file_path", "left")
    digests = digest_files(
        files.select(
            "file_path", "length", zeroifnull("old.length").alias("prefix_length")
        )
    )
    is_append = col("prefix_digest").eqNullSafe(col("old.digest"))

    def when_appended(append_value: Column, rewrite_value: Column | int = 0) -> Column:
        return when(is_append, append_value).otherwise(zeroifnull(lit(rewrite_value)))

    generation = col("old.generation")
    earlier_bytes = col("old.earlier_bytes")
    cumulative_bytes = earlier_bytes + col("old.next_offset") + 1
    return files.join(digests, "file_path").select(
        "file_path",
        "drop_id",
        "length",
        "digest",
        when_appended(generation, zeroifnull(generation) + 1).alias("generation"),
        when_appended(earlier_bytes, cumulative_bytes).alias("earlier_bytes"),
        when_appended(col("old.line_count")).alias("line_count"),
        when_appended(col("old.next_offset")).alias("first"),
        when(is_append & ~col("old.is_held"), col("old.unended")).alias("handed_over"),
        when(~is_append, col("old")).alias("replaced"),
    )


def _compute_file_progress(files: DataFrame, lines: DataFrame) -> DataFrame:
    is_unterminated = ~col("is_ended")
    progress = lines.groupBy("file_path").agg(
        count_if("is_ended").alias("ended"),
        # Resuming mid-line skips the rest of that line, including the LF of a split CRLF.
        F.max(col("byte_offset") + col("is_ended").cast("int")).alias("next_offset"),
        F.max(when(is_unterminated, col("raw_line"))).alias("unended"),
        bool_or(is_unterminated & col("is_new")).alias("is_held"),
    )
    return files.join(progress, "file_path", "left").select(
        *_VERSION_COLUMNS,
        "length",
        "digest",
        (col("line_count") + zeroifnull("ended")).alias("line_count"),
        coalesce("next_offset", "first").alias("next_offset"),
        "unended",
        "is_held",
    )
