"""Alert on carbon-monoxide readings from files, folders and stored tables."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from plumewatch.errors import BadInputError
from plumewatch.functions.messages import RULE_ALERT_TEMPLATE, TYPED_ALERT_TEMPLATE
from plumewatch.jobs import (
    configured_alerts,
    echo_readings,
    follow_files,
    high_co_per_feed,
    live_feed_alerts,
    low_co_batch,
    low_co_directories,
    low_co_event_time,
    low_co_unkeyed,
)
from plumewatch.loads import (
    alert_days,
    current_readings,
    feed_table,
    rewritten_files,
    station_history,
)
from plumewatch.operators.parsing import LAYOUTS
from plumewatch.operators.sequences import rising_co_pattern
from plumewatch.plans.catalog import get_all_queries
from plumewatch.session import build_session
from plumewatch.sources.tables import SCHEMAS, read_table, read_tables, stream_table
from plumewatch.sources.text_files import Feed, open_feeds
from plumewatch.storage.console import printing
from plumewatch.storage.output import OutputFolder
from plumewatch.storage.sinks import ALERTS
from plumewatch.streaming import (
    alarms,
    alert_history,
    confirmed_alerts,
    cooldown,
    file_changes,
    first_alerts,
    live_watermark,
    ordered_release,
    sequences,
    sessions,
    silences,
    station_order,
    summaries,
)
from plumewatch.thresholds import (
    HIGH_CO,
    LOW_CO,
    LOW_CO_FILES,
    LOW_CO_FOLDERS,
    LOW_CO_TREE,
)

# Maps each name to its entry point and the input tables passed before the output folder.
STREAMS = {
    "alarms": (alarms.start, ["readings"]),
    "alert-history": (alert_history.start, ["readings"]),
    "confirmed-alerts": (confirmed_alerts.start, ["readings", "observations"]),
    "cooldown": (cooldown.start, ["readings"]),
    "file-changes": (file_changes.start, ["dropped_files"]),
    "first-alerts": (first_alerts.start, ["readings"]),
    "folder-health": (summaries.start_folder_health, ["dropped_files"]),
    "hourly-summary": (summaries.start_hourly_summary, ["readings"]),
    "live-watermark": (live_watermark.start, ["readings"]),
    "sessions": (sessions.start, ["readings"]),
    "silences": (silences.start, ["readings"]),
    "station-status": (summaries.start_station_status, ["readings"]),
}
BATCH_LOADS = {
    "alert-days": (alert_days.backfill, ["readings"]),
    "current-readings": (current_readings.upsert_daily, ["readings"]),
    "feed-table": (feed_table.ingest, ["feeds", "feed_lines"]),
    "rewritten-files": (rewritten_files.merge_load, ["dropped_files"]),
    "station-history": (station_history.store, ["readings"]),
}
OPTIONS: dict[str, dict[str, Any]] = {
    "--out": {
        "required": True,
        "help": "the output folder; use it again to resume or rerun",
    },
    "--tables": {"required": True, "help": "the folder of the stored tables"},
    "--live": {
        "action": "store_true",
        "help": "keep polling for input until interrupted",
    },
    "--poll-seconds": {"type": float, "help": "keep running, and poll this often"},
    "--strict": {
        "action": "store_true",
        "help": "fail on input that is otherwise reported",
    },
    "--finish": {
        "action": "store_true",
        "help": "end the input, and release all that is held",
    },
    "--print": {"action": "store_true", "help": "also print the new output lines"},
}
PATH_AND_STATION_OPTION: dict[str, Any] = {
    "nargs": 2,
    "action": "append",
    "required": True,
    "metavar": ("PATH", "STATION"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session()
    should_print = getattr(options, "print", False)
    try:
        with (
            printing(spark, options.out, *options.printed)
            if should_print
            else nullcontext()
        ):
            options.run(spark, options)
    except BadInputError as error:
        print(f"plumewatch: {error}", file=sys.stderr)
        return 1
    return 0


def _parse_feed_options(options: Namespace) -> list[Feed]:
    return [Feed(*values, *options.implied_layout) for values in options.feed]


def _load_feeds_and_lines(
    spark: SparkSession, options: Namespace
) -> Sequence[DataFrame]:
    if options.tables:
        return read_tables(spark, options.tables, "feeds", "feed_lines")
    return open_feeds(spark, _parse_feed_options(options))


def _run_echo(spark: SparkSession, options: Namespace) -> None:
    """Print every reading of CO-first feeds."""
    if options.tables:
        feeds = read_table(spark, options.tables, "feeds")
        lines = stream_table(spark, options.tables, "feed_lines")
        query = echo_readings.start(feeds, lines, options.out, options.live)
    else:
        query = echo_readings.start_on_files(
            spark, _parse_feed_options(options), options.out, options.live
        )
    query.awaitTermination()


def _run_follow(spark: SparkSession, options: Namespace) -> None:
    """Print each reading that is appended to the stations' files, and rewritten files again."""
    layout = LAYOUTS[options.layout]
    follow_files.start_on_files(
        spark, dict(options.path), options.out, layout, options.live, options.finish
    ).awaitTermination()


def _run_live_feed_alerts(spark: SparkSession, options: Namespace) -> None:
    """Alert on low CO in growing CO-first files, as soon as all of a station's have passed it."""
    live_feed_alerts.start_on_files(
        spark,
        _parse_feed_options(options),
        options.out,
        options.threshold,
        options.live,
    ).awaitTermination()
    if options.finish:
        live_feed_alerts.finish(spark, options.out, options.threshold)


def _run_low_co_event_time(spark: SparkSession, options: Namespace) -> None:
    """Alert on low CO in CO-first feeds, in time order and without late readings."""
    low_co_event_time.run(
        *_load_feeds_and_lines(spark, options), options.out, options.threshold
    )


def _run_high_co_per_feed(spark: SparkSession, options: Namespace) -> None:
    """Alert on high CO in each CO-first feed by itself."""
    feeds, lines = _load_feeds_and_lines(spark, options)
    high_co_per_feed.run(feeds, lines, options.out, options.threshold, options.strict)


def _run_low_co_batch(spark: SparkSession, options: Namespace) -> None:
    """Alert on low CO in finished time-first files."""
    feeds, lines = _load_feeds_and_lines(spark, options)
    low_co_batch.run(feeds, lines, options.out, options.threshold, options.strict)


def _run_low_co_directories(spark: SparkSession, options: Namespace) -> None:
    """Alert on low CO in the new and changed files of the stations' folders."""
    low_co_directories.watch(
        spark,
        dict(options.folder),
        options.out,
        options.threshold,
        options.strict,
        options.live,
    )


def _run_low_co_unkeyed(spark: SparkSession, options: Namespace) -> None:
    """Alert on low decimal CO in every file of a folder tree."""
    low_co_unkeyed.start_on_files(
        spark,
        options.root,
        options.out,
        options.delimiter,
        options.threshold,
        options.live,
    ).awaitTermination()


def _run_configured_alerts(spark: SparkSession, options: Namespace) -> None:
    """Apply a set of threshold rules to feeds of both layouts."""
    file_format = "parquet" if options.rules.endswith(".parquet") else "json"
    rules = spark.read.load(
        options.rules, file_format, SCHEMAS["alert_rules"], mode="FAILFAST"
    )
    configured_alerts.run(*_load_feeds_and_lines(spark, options), rules, options.out)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a stateful stream's output up to date with the files of the stored tables."""
    start_stream, table_names = STREAMS[options.name]
    inputs = (stream_table(spark, options.tables, name) for name in table_names)
    start_stream(
        *inputs, options.out, poll_seconds=options.poll_seconds
    ).awaitTermination()


def _run_ordered_alerts(spark: SparkSession, options: Namespace) -> None:
    """Release low-CO alerts in time order, waiting for the feeds that are in the readings now."""
    feeds = station_order.get_expected_feeds(
        read_table(spark, options.tables, "readings")
    )
    readings = stream_table(spark, options.tables, "readings")
    query = ordered_release.start(
        readings, feeds, options.out, poll_seconds=options.poll_seconds
    )
    query.awaitTermination()
    if options.finish:
        ordered_release.finish(spark, options.out)


def _run_climbs(spark: SparkSession, options: Namespace) -> None:
    """Find CO that climbs from raised through high to severe without clearing in between."""
    feeds = station_order.get_expected_feeds(
        read_table(spark, options.tables, "readings")
    )
    readings = stream_table(spark, options.tables, "readings")
    sequences.start(
        readings, feeds, options.out, rising_co_pattern(), options.poll_seconds
    ).awaitTermination()
    if options.finish:
        sequences.finish(spark, options.out, rising_co_pattern())


def _run_maintenance(spark: SparkSession, options: Namespace) -> None:
    """Merge small files and expire old alerts in the output of a stopped alert-history stream."""
    alert_history.run_maintenance(
        OutputFolder(spark, options.out), options.keep_days, options.file_bytes
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Build or update a table from the stored tables."""
    run_load, table_names = BATCH_LOADS[options.name]
    run_load(*read_tables(spark, options.tables, *table_names), options.out)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over the stored tables."""
    result = get_all_queries()[options.name](spark, options.tables)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="plumewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., None], *flags: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **OPTIONS[flag])
        return subparser

    def add_job(
        name: str,
        handler: Callable[..., None],
        *flags: str,
        threshold: float | None = None,
    ) -> ArgumentParser:
        subparser = add_command(name, handler, "--out", "--print", *flags)
        subparser.set_defaults(printed=(ALERTS, "{alert}"))
        if threshold is not None:
            subparser.add_argument(
                "--threshold", type=float, default=threshold, help="%(default)s"
            )
        return subparser

    echo_parser = add_job("echo", _run_echo, "--live")
    echo_parser.set_defaults(printed=(echo_readings.READINGS_TABLE, "{message}"))
    _add_feed_arguments(echo_parser, "co_first")
    _add_feed_arguments(
        add_job("low-co-event-time", _run_low_co_event_time, threshold=LOW_CO),
        "co_first",
    )
    follow_parser = add_job("follow", _run_follow, "--live", "--finish")
    follow_parser.add_argument(
        "--path", help="a file or folder; may be repeated", **PATH_AND_STATION_OPTION
    )
    follow_parser.add_argument("--layout", choices=LAYOUTS, default="time_first")
    follow_parser.set_defaults(printed=(echo_readings.READINGS_TABLE, "{message}"))
    live_feed_parser = add_job(
        "live-feed-alerts",
        _run_live_feed_alerts,
        "--live",
        "--finish",
        threshold=LOW_CO,
    )
    live_feed_parser.add_argument(
        "--feed", help="may be repeated", **PATH_AND_STATION_OPTION
    )
    live_feed_parser.set_defaults(implied_layout=["co_first"])
    per_feed_parser = add_job(
        "high-co-per-feed", _run_high_co_per_feed, "--strict", threshold=HIGH_CO
    )
    _add_feed_arguments(per_feed_parser, "co_first")
    batch_parser = add_job(
        "low-co-batch", _run_low_co_batch, "--strict", threshold=LOW_CO_FILES
    )
    _add_feed_arguments(batch_parser, "time_first")

    directories_parser = add_job(
        "low-co-directories",
        _run_low_co_directories,
        "--strict",
        "--live",
        threshold=LOW_CO_FOLDERS,
    )
    directories_parser.add_argument(
        "--folder", help="may be repeated", **PATH_AND_STATION_OPTION
    )
    directories_parser.set_defaults(printed=(ALERTS, TYPED_ALERT_TEMPLATE))

    unkeyed_parser = add_job(
        "low-co-unkeyed", _run_low_co_unkeyed, "--live", threshold=LOW_CO_TREE
    )
    unkeyed_parser.add_argument(
        "--root", required=True, help="the folder to watch, at any depth"
    )
    unkeyed_parser.add_argument(
        "--delimiter", default=",", help="the text between fields"
    )

    configured_parser = add_job("configured-alerts", _run_configured_alerts)
    configured_parser.add_argument(
        "--rules", required=True, help="a Parquet or JSON-lines rule table"
    )
    configured_parser.set_defaults(printed=(ALERTS, RULE_ALERT_TEMPLATE))
    _add_feed_arguments(configured_parser)

    for name, handler in (
        ("ordered-alerts", _run_ordered_alerts),
        ("climbs", _run_climbs),
    ):
        add_command(name, handler, "--tables", "--out", "--poll-seconds", "--finish")
    maintenance_parser = add_command("upkeep", _run_maintenance, "--out")
    maintenance_parser.add_argument(
        "--keep-days", type=int, default=alert_history.KEEP_DAYS
    )
    maintenance_parser.add_argument(
        "--file-bytes", type=int, default=alert_history.TARGET_FILE_BYTES
    )
    stream_parser = add_command(
        "stream", _run_stream, "--tables", "--out", "--poll-seconds"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    add_command("load", _load, "--tables", "--out").add_argument(
        "name", choices=BATCH_LOADS
    )
    query_parser = add_command("query", _run_query, "--tables")
    query_parser.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--save", help="a new folder for the whole result, instead of a preview"
    )
    return parser


def _add_feed_arguments(parser: ArgumentParser, *implied_layout: str) -> None:
    metavars = ("PATH", "STATION") if implied_layout else ("PATH", "STATION", "LAYOUT")
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--feed",
        nargs=len(metavars),
        action="append",
        metavar=metavars,
        help="may be repeated",
    )
    source_group.add_argument(
        "--tables", help="a folder with the tables feeds and feed_lines"
    )
    parser.set_defaults(implied_layout=implied_layout)
