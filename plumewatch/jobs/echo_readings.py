"""Stream CO-first feeds and echo every reading, with a default record for each malformed line.

Writes the tables ``readings`` and ``bad_lines`` and the text folder ``messages``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.messages import READING_TEMPLATE, render, shortest_digits
from plumewatch.operators.feeds import tag_feeds, filter_by_layout
from plumewatch.operators.parsing import (
    CO_FIRST,
    Layout,
    replace_malformed_with_default,
    is_malformed,
    parse_lines,
)
from plumewatch.sources.follower import start_following
from plumewatch.sources.text_files import Feed, as_feed_lines, build_feeds_table
from plumewatch.storage.output import Commit
from plumewatch.storage.sinks import text_lines
from plumewatch.streaming.runner import start_commits

READINGS_TABLE = "readings"
MESSAGES_TABLE = "messages"
BAD_LINES_TABLE = "bad_lines"
POLL_SECONDS = 60


def start(
    feeds: DataFrame, lines: DataFrame, out: str, live: bool = False
) -> StreamingQuery:
    """Echo a stream of ``feed_lines``. Unless ``live``, stop after processing available input."""
    return start_commits(
        lines, out, partial(_process_batch, feeds), POLL_SECONDS if live else None
    )


def start_on_files(
    spark: SparkSession, feeds: Sequence[Feed], out: str, live: bool = False
) -> StreamingQuery:
    """Echo feed files in line order, emitting appended lines once and reprocessing rewritten files.

    When ``live``, an unterminated last line is deferred, as the logger may still be writing it.
    """
    feeds_df = build_feeds_table(spark, feeds)

    def process_batch(lines: DataFrame, commit: Commit) -> None:
        position_columns = ["feed_id", "generation", "byte_offset"]
        tagged = _tag_co_first_lines(
            feeds_df, as_feed_lines(lines, feeds_df, "generation")
        )
        write_readings(tagged, position_columns, CO_FIRST, commit, in_order=True)

    paths = [feed.path for feed in feeds]
    return start_following(
        spark, paths, out, process_batch, POLL_SECONDS if live else None, live
    )


def write_readings(
    lines: DataFrame,
    position_columns: Sequence[str],
    layout: Layout,
    commit: Commit,
    in_order: bool = False,
) -> None:
    """Parse lines tagged with a ``station`` and append them to the three outputs.

    The ``readings`` and ``bad_lines`` tables include ``position_columns`` to locate each line.
    """
    parsed = parse_lines(lines, layout, co_type="bigint")
    malformed_lines = parsed.filter(is_malformed()).select(
        *position_columns, "station", "raw_line", "error_kind"
    )
    commit.append(BAD_LINES_TABLE, malformed_lines)

    co = col("co").cast("double")
    message = render(READING_TEMPLATE, co=shortest_digits(co)).alias("message")
    readings = replace_malformed_with_default(parsed).select(
        *position_columns, "station", co, "ts_ms", message
    )
    if in_order:
        readings = readings.orderBy(*position_columns)
    commit.append(READINGS_TABLE, readings)
    message_source = readings if in_order else commit.written(READINGS_TABLE)
    commit.append(MESSAGES_TABLE, text_lines(message_source, "message"), "text")


def _process_batch(feeds: DataFrame, lines: DataFrame, commit: Commit) -> None:
    write_readings(
        _tag_co_first_lines(feeds, lines), ["feed_id", "byte_offset"], CO_FIRST, commit
    )


def _tag_co_first_lines(feeds: DataFrame, lines: DataFrame) -> DataFrame:
    return tag_feeds(lines, filter_by_layout(feeds, "co_first"))
