"""Watch files and folders for new and modified files.

Spark's file streams never reprocess a path, so this watcher lists the files on each trigger
instead. An unchanged listing needs no further work. Otherwise it is compared with the ``files``
state table, which has one small row per path and is committed together with the job's output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.times import period_index
from plumewatch.operators.lines import PATH, with_path_parts
from plumewatch.operators.series import Series, agg_preceding, series_row_number
from plumewatch.sizing import bytes_per_trigger
from plumewatch.sources.text_files import LISTING_SCHEMA, list_files
from plumewatch.storage.output import OutputFolder, get_partition_names
from plumewatch.storage.scratch import materialize, scratch_scope
from plumewatch.streaming.runner import Step, start_timer

FILES = "files"
IDS_PER_POLL = 2**32


@dataclass(frozen=True)
class FolderWatcher:
    """Polls the files and folders in ``paths``, including subfolders if ``recursive``.

    In-progress uploads in folders are skipped. File versions are identified by modification time
    and length. If ``once`` is set, only the first version of each path is processed.
    """

    paths: Sequence[str]
    recursive: bool = True
    once: bool = False

    def start(
        self,
        spark: SparkSession,
        out: str,
        step: Step,
        poll_seconds: float | None = None,
        after_poll: Callable[[OutputFolder], None] = lambda output: None,
    ) -> StreamingQuery:
        """Poll once, or every ``poll_seconds`` until the query is stopped. See :meth:`poll`."""
        output, previous_listing = OutputFolder(spark, out), None

        def poll_if_changed() -> None:
            nonlocal previous_listing
            listing = list_files(spark, self.paths, self.recursive, unfinished=False)
            if listing != previous_listing:
                self._take_changes(spark.createDataFrame(listing), output, step)
            previous_listing = listing
            after_poll(output)

        return start_timer(spark, poll_if_changed, poll_seconds)

    def poll(self, output: OutputFolder, step: Step) -> None:
        """Pass file versions not yet recorded in ``output`` to ``step``, oldest first.

        ``step`` receives ``drop_id``, ``folder``, ``file_name``, ``file_path`` and ``length``, and
        reads the files itself. A backlog is split into size-limited commits.
        """
        listing = list_files(output.spark, self.paths, self.recursive, unfinished=False)
        self._take_changes(output.spark.createDataFrame(listing), output, step)

    @scratch_scope()
    def _take_changes(
        self, listing: DataFrame, output: OutputFolder, step: Step
    ) -> None:
        join_keys = ["file_path"] if self.once else LISTING_SCHEMA.names
        changed_files = listing.join(
            output.read_or_empty(FILES, listing.schema), join_keys, "left_anti"
        )
        queue = materialize(
            _build_queue_entries(
                changed_files.withColumn("poll", lit(output.commit_count))
            )
        )
        for batch_no in sorted(map(int, get_partition_names(queue, "batch_no"))):
            batch = queue.filter(col("batch_no") == batch_no).drop("batch_no")
            with output.commit() as commit:
                state = output.read_or_empty(FILES, listing.schema)
                unchanged_state = state.join(batch, "file_path", "left_anti")
                commit.replace(
                    FILES,
                    unchanged_state.unionByName(batch.select(*LISTING_SCHEMA.names)),
                )
                step(batch, commit)


def _build_queue_entries(changed_files: DataFrame) -> DataFrame:
    batch_bytes = bytes_per_trigger(changed_files.sparkSession)
    series = Series(changed_files, ["poll"], ["modified_ns", "file_path"])
    ranked = series.running(
        changed_files,
        place=series_row_number(),
        before=agg_preceding(F.sum, col("length")),
    )
    return with_path_parts(ranked).select(
        (col("poll") * IDS_PER_POLL + col("place")).alias("drop_id"),
        *PATH,
        *LISTING_SCHEMA.names,
        period_index(zeroifnull("before"), batch_bytes).alias("batch_no"),
    )
