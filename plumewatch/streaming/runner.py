"""Start streaming queries with exactly-once output across restarts.

Every query stores its checkpoint inside its output folder. With ``poll_seconds`` it runs until
stopped; otherwise it processes the available input and terminates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plumewatch.errors import logger
from plumewatch.storage.files import FileSystem
from plumewatch.storage.output import Commit, OutputFolder
from plumewatch.storage.scratch import create_scratch_folder

STREAM_LOAD = "stream"
END_OF_INPUT = "end-of-input"
OUT_OF_ORDER = "out_of_order"
CHECKPOINT = "_checkpoint"

Step = Callable[[DataFrame, Commit], None]


def start_file_sink(
    stream: DataFrame,
    out: str,
    poll_seconds: float | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append a stream's rows to a plain folder using Spark's built-in exactly-once file sink."""
    return (
        _build_stream_writer(stream, out, poll_seconds).format(file_format).start(out)
    )


def start_commits(
    stream: DataFrame,
    out: str,
    step: Step,
    poll_seconds: float | None = None,
    ordered_by: str | None = None,
    after_commit: Callable[[OutputFolder], None] = lambda output: None,
) -> StreamingQuery:
    """Run ``step`` on each micro-batch, writing one commit per batch to an :class:`OutputFolder`.

    A step reads its state from previously committed tables and commits state and results
    together. Because state is an ordinary table, it needs no watermark to bound it, it can be
    queried directly, and a hot key's rows are distributed across tasks like any others.

    Set ``ordered_by`` if the step requires that ID column to increase across batches. Rows that
    violate the order are logged and routed to the ``out_of_order`` table instead.
    """
    output = OutputFolder(stream.sparkSession, out)
    raise_if_finalized(output)
    has_checkpoint = FileSystem(stream.sparkSession, out).exists(f"{out}/{CHECKPOINT}")
    if output.has_load(STREAM_LOAD) and not has_checkpoint:
        # Batch IDs would restart at 0, so new batches would be skipped as already committed.
        raise ValueError(f"{out} has lost its checkpoint; start again in a new folder")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if output.has_load(STREAM_LOAD, batch_id):
            # Replay of a committed batch. Upstream stateful operators still need to process it.
            batch.write.format("noop").mode("append").save()
            return
        with output.commit(STREAM_LOAD, batch_id) as commit:
            step(
                filter_in_order(batch, ordered_by, commit) if ordered_by else batch,
                commit,
            )
        after_commit(output)

    return (
        _build_stream_writer(stream, out, poll_seconds)
        .foreachBatch(process_batch)
        .start()
    )


def start_timer(
    spark: SparkSession, action: Callable[[], None], poll_seconds: float | None = None
) -> StreamingQuery:
    """Run ``action`` on each trigger. It tracks its own progress, so the checkpoint is temporary."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = _build_stream_writer(ticks, create_scratch_folder(spark), poll_seconds)
    return writer.foreachBatch(lambda *_: action()).start()


def finalize_stream(
    spark: SparkSession, out: str, final_step: Callable[[Commit], None]
) -> OutputFolder:
    """Mark the end of input for a stopped stream. ``final_step`` runs only on the first call."""
    output = OutputFolder(spark, out)
    if not output.has_load(END_OF_INPUT):
        with output.commit(END_OF_INPUT) as commit:
            final_step(commit)
    return output


def raise_if_finalized(output: OutputFolder) -> None:
    """Raise if :func:`finalize_stream` has run, since new input could predate the flushed rows."""
    if output.has_load(END_OF_INPUT):
        raise ValueError(f"the stream in {output.path} has been finished")


def filter_in_order(
    batch: DataFrame, id_column: str, commit: Commit, bounds: Row | None = None
) -> DataFrame:
    """Return rows whose ``id_column`` exceeds all earlier batches' IDs, or ``batch`` itself if all do.

    Other rows are logged and written to ``out_of_order``. Pass the batch's minimum and maximum ID
    as ``bounds`` if they have already been computed.
    """
    previous_max_id = commit.before.mark(id_column)
    min_id, max_id = (
        batch.agg(F.min(id_column), F.max(id_column)).first()
        if bounds is None
        else bounds
    )
    if min_id is None:
        return batch
    commit.marks[id_column] = (
        max_id if previous_max_id is None else max(previous_max_id, max_id)
    )
    if previous_max_id is None or min_id > previous_max_id:
        return batch
    message = "%s %d came after %d; see '%s' in %s"
    logger.warning(
        message, id_column, min_id, previous_max_id, OUT_OF_ORDER, commit.before.path
    )
    commit.append(OUT_OF_ORDER, batch.filter(col(id_column) <= previous_max_id))
    return batch.filter(col(id_column) > previous_max_id)


def _build_stream_writer(
    stream: DataFrame, out: str, poll_seconds: float | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", f"{out}/{CHECKPOINT}")
    if poll_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{round(poll_seconds * 1000)} milliseconds")
