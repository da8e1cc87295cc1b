"""Tail logger files, emitting each appended reading once and reprocessing rewritten files in full.

A path's ``generation`` increments whenever its previous content is not a prefix of its new content.
An unterminated line is buffered until it is terminated, its file is rewritten or the input ends.
Writes the tables ``readings`` and ``bad_lines`` and the text folder ``messages``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    lit,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.fields import split_lines
from plumewatch.jobs.echo_readings import POLL_SECONDS, write_readings
from plumewatch.operators.lines import (
    PATH,
    explode_lines,
    path_bucket,
    filter_readable_versions,
    with_path_parts,
)
from plumewatch.operators.parsing import TIME_FIRST, Layout
from plumewatch.operators.series import Series, agg_cumulative
from plumewatch.sources.follower import start_following
from plumewatch.sources.tables import table_from_rows
from plumewatch.storage.files import qualify
from plumewatch.storage.output import Commit, OutputFolder, count_rows_by_partition
from plumewatch.storage.scratch import materialize
from plumewatch.storage.totals import AggregateTable
from plumewatch.streaming.runner import finalize_stream, start_commits
from plumewatch.streaming.versions import PATHS, with_previous_version

GENERATIONS_TABLE = AggregateTable(
    "generations", PATH, "path_bucket", {"rewrites": F.sum}
)
POSITION_COLUMNS = [*PATH, "generation", "line_no", "drop_id"]


def start(
    files: DataFrame,
    folders: DataFrame,
    out: str,
    layout: Layout = TIME_FIRST,
    live: bool = False,
) -> StreamingQuery:
    """Tail a stream of ``dropped_files`` located directly in one of ``watched_folders``."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        lines = _extract_new_lines(batch.join(folders, "folder", "left_semi"), commit)
        write_readings(lines.join(folders, "folder"), POSITION_COLUMNS, layout, commit)

    versions = filter_readable_versions(files).drop("modified_at")
    return start_commits(
        versions,
        out,
        process_batch,
        POLL_SECONDS if live else None,
        ordered_by="drop_id",
    )


def finish(folders: DataFrame, out: str, layout: Layout = TIME_FIRST) -> OutputFolder:
    """Finalize the stream and flush unterminated lines. Call after the query has stopped."""

    def flush_buffered_lines(commit: Commit) -> None:
        if commit.before.has_table(PATHS.name):
            paths, generations = map(
                commit.before.read, (PATHS.name, GENERATIONS_TABLE.name)
            )
            paths = paths.join(generations, list(PATH))
            lines = _select_unterminated_lines(paths, col("latest"), col("rewrites"))
            write_readings(
                lines.join(folders, "folder"), POSITION_COLUMNS, layout, commit
            )

    return finalize_stream(folders.sparkSession, out, flush_buffered_lines)


def start_on_files(
    spark: SparkSession,
    station_by_path: Mapping[str, str],
    out: str,
    layout: Layout = TIME_FIRST,
    live: bool = False,
    input_ends: bool = False,
) -> StreamingQuery:
    """Tail the given files, and the files directly in the given folders, in line order."""
    path_station_pairs = [
        (qualify(spark, path), station) for path, station in station_by_path.items()
    ]
    stations = table_from_rows(spark, "watched_folders", path_station_pairs).toDF(
        "named_path", "station"
    )

    def process_batch(lines: DataFrame, commit: Commit) -> None:
        keyed_lines = with_path_parts(lines).withColumn(
            "named_path", explode(array("file_path", "folder"))
        )
        write_readings(
            keyed_lines.join(stations, "named_path"),
            POSITION_COLUMNS,
            layout,
            commit,
            in_order=True,
        )

    poll_seconds = POLL_SECONDS if live else None
    return start_following(
        spark, list(station_by_path), out, process_batch, poll_seconds, not input_ends
    )


def _extract_new_lines(files: DataFrame, commit: Commit) -> DataFrame:
    text = col("file_text")
    lines = split_lines(text)
    is_unterminated = (text != "") & ~text.endswith("\n") & ~text.endswith("\r")
    files_with_previous = with_previous_version(
        files,
        commit,
        ended=zeroifnull(array_size(lines)) - is_unterminated.cast("int"),
        unended=when(is_unterminated, try_element_at(lines, lit(-1))),
    )
    processed_count = when(col("has_grown"), col("previous.ended")).otherwise(0)
    versions = materialize(
        files_with_previous.select(
            "drop_id",
            *PATH,
            path_bucket(),
            "previous",
            (~col("has_grown")).cast("bigint").alias("rewrites"),
            processed_count.alias("known"),
            F.slice(
                lines, processed_count + 1, col("current.ended") - processed_count
            ).alias("lines"),
        )
    )
    versions = versions.join(_assign_generations(versions, commit), "drop_id")
    terminated_lines = explode_lines(versions, col("lines"))
    terminated_lines = terminated_lines.withColumn(
        "line_no", col("known") + col("line_no")
    )
    rewritten = versions.filter(col("rewrites") == 1)
    unterminated_lines = _select_unterminated_lines(
        rewritten, col("previous"), col("generation") - 1
    )
    return terminated_lines.select(*unterminated_lines.columns).unionByName(
        unterminated_lines
    )


def _assign_generations(versions: DataFrame, commit: Commit) -> DataFrame:
    rewrites = versions.select("drop_id", *PATH, "path_bucket", "rewrites")
    buckets = count_rows_by_partition(rewrites, "path_bucket")
    GENERATIONS_TABLE.add(rewrites.drop("drop_id"), commit, buckets)
    previous_totals = commit.before.read_or_empty(
        GENERATIONS_TABLE.name, rewrites.schema, buckets
    )
    history = rewrites.unionByName(previous_totals, allowMissingColumns=True)
    series = Series(rewrites, PATH, ["drop_id"])
    generations = series.running(
        history, generation=agg_cumulative(F.sum, col("rewrites"))
    )
    return generations.select("drop_id", "generation")


def _select_unterminated_lines(
    df: DataFrame, version: Column, generation: Column
) -> DataFrame:
    return df.filter(version["unended"].isNotNull()).select(
        *PATH,
        generation.alias("generation"),
        (version["ended"] + 1).cast("bigint").alias("line_no"),
        version["drop_id"].alias("drop_id"),
        version["unended"].alias("raw_line"),
    )
