"""Print a running job's output to the console."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

from plumewatch.functions.messages import render, to_single_line
from plumewatch.storage.output import OutputFolder

POLL_SECONDS = 1


@contextmanager
def printing(
    spark: SparkSession, out: str, table: str, template: str
) -> Iterator[None]:
    """Print rows committed to ``table`` while the context is active, formatted with ``template``.

    Intended for monitoring a few feeds interactively. Output is not truncated, so rows are fetched
    one partition at a time. Programs should read the output folder instead.
    """
    stop_event = Event()

    def print_new_rows(printed_commits: int) -> None:
        while True:
            is_last_poll = stop_event.wait(POLL_SECONDS)
            output = OutputFolder(spark, out)
            if output.commit_count > printed_commits and output.has_table(table):
                new_rows = output.read_since(table, printed_commits)
                for (line,) in new_rows.select(
                    to_single_line(render(template))
                ).toLocalIterator():
                    print(line, flush=True)
                printed_commits = output.commit_count
            if is_last_poll:
                return

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(print_new_rows, OutputFolder(spark, out).commit_count)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
