"""Block-based text file reader for jobs that need exact line positions.

Spark's text source exposes neither line offsets nor terminators, drops a byte order mark, skips
names that start with '.' or '_', and cannot resume mid-file. This reader explodes a file listing
into blocks, and each task reads the lines that start in its blocks. Lines are never shuffled.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    sequence,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from plumewatch.sizing import block_bytes, task_count
from plumewatch.workers import resolve_filesystem, ship_package

CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

_CHUNK_BYTES = 1 << 20
# Not configurable, because persisted digests depend on this size.
_DIGEST_BYTES = 32 << 20

Block = dict[str, Any]


def read_file_lines(files: DataFrame, *keep: str, numbered: bool = True) -> DataFrame:
    """Read lines from the first ``length`` bytes of each ``file_path``, in path and offset order.

    Returns the ``keep`` columns, a one-based ``line_no`` if ``numbered``, the exact
    ``byte_offset``, ``raw_line`` and ``is_ended``. If ``files`` has a ``first`` column, only lines
    starting at or after that offset are read and counted. Numbering a multi-block file reads it
    twice. A compressed file is a single block, with offsets into the decompressed text. Missing
    files produce no rows.
    """
    first_offset = col("first") if "first" in files.columns else lit(0)
    is_compressed = substring_index("file_path", ".", -1).isin(list(CODECS))
    block_size = block_bytes(files.sparkSession)
    last_offset = when(is_compressed, first_offset).otherwise(
        greatest(col("length") - 1, first_offset)
    )
    blocks = (
        files.withColumn(
            "start",
            explode(
                sequence(first_offset.cast("bigint"), last_offset, lit(block_size))
            ),
        )
        .withColumn("length", when(is_compressed, sys.maxsize).otherwise(col("length")))
        .withColumn(
            "stop",
            when(is_compressed, sys.maxsize).otherwise(col("start") + block_size),
        )
        .withColumn("lines_before", lit(0))
    )
    if numbered:
        window = Window.partitionBy(*files.columns).orderBy("start")
        line_counts = _map_blocks(blocks, _count_lines, blocks.columns, "lines bigint")
        blocks = line_counts.withColumn(
            "lines_before", F.sum("lines").over(window) - col("lines")
        )
    output_ddl = "line_no bigint, byte_offset bigint, raw_line binary, is_ended boolean"
    lines = _map_blocks(blocks, _read_line_records, list(keep), output_ddl).withColumn(
        "raw_line", make_valid_utf8(col("raw_line").cast("string"))
    )
    return lines if numbered else lines.drop("line_no")


def digest_files(files: DataFrame) -> DataFrame:
    """Compute digests of the first ``length`` and ``prefix_length`` bytes of each ``file_path``."""
    start_offsets = sequence(lit(0).cast("bigint"), col("length"), lit(_DIGEST_BYTES))
    blocks = files.withColumn("start", explode(start_offsets))
    digests = _map_blocks(
        blocks, _compute_digests, ["file_path"], "digest bigint, prefix_digest bigint"
    )
    return digests.groupBy("file_path").agg(
        bit_xor("digest").alias("digest"),
        bit_xor("prefix_digest").alias("prefix_digest"),
    )


def _map_blocks(
    blocks: DataFrame,
    read_block: Callable[[Block], Iterator[list]],
    keep: list[str],
    output_ddl: str,
) -> DataFrame:
    """Apply ``read_block`` to each block, returning the ``keep`` and ``output_ddl`` columns."""
    schema = StructType(
        [*(blocks.schema[name] for name in keep), *StructType.fromDDL(output_ddl)]
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                for columns in read_block(block):
                    passthrough = [
                        pa.repeat(batch[name][row_index], len(columns[0]))
                        for name in keep
                    ]
                    yield pa.record_batch([*passthrough, *columns], names=schema.names)

    ship_package(blocks.sparkSession)
    partitioned = blocks.repartitionByRange(
        task_count(blocks.sparkSession), "file_path", "start"
    )
    return partitioned.sortWithinPartitions("file_path", "start").mapInArrow(
        read_partition, schema
    )


def _count_lines(block: Block) -> Iterator[list]:
    is_last = block["stop"] >= block["length"]
    yield [[0 if is_last else sum(len(lines) for _, lines in _split_lines(block))]]


def _read_line_records(block: Block) -> Iterator[list]:
    line_no = block["lines_before"] + 1
    for offsets, lines in _split_lines(block):
        raw = pa.array(lines, pa.binary())
        stripped = pc.ascii_rtrim(raw.view(pa.string()), "\r\n").view(pa.binary())
        yield [
            np.arange(line_no, line_no + len(lines)),
            offsets,
            stripped,
            pc.not_equal(raw, stripped),
        ]
        line_no += len(lines)


def _split_lines(block: Block) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield the offsets and bytes of the lines that start in a block.

    Reading begins one byte early to detect whether the block starts on a line boundary.
    """
    codec = CODECS.get(block["file_path"].rpartition(".")[2])
    position = 0 if codec else max(block["start"] - 1, 0)
    remainder = b""
    for chunk in chain(
        _read_chunks(block["file_path"], position, block["length"], codec), [b""]
    ):
        lines = (remainder + chunk).splitlines(keepends=True)
        remainder = lines.pop() if chunk else b""
        offsets = np.cumsum([position, *map(len, lines)])
        low, high = offsets[:-1].searchsorted([block["start"], block["stop"]])
        if low < high:
            yield offsets[low:high], lines[low:high]
        if (position := offsets[-1]) >= block["stop"]:
            return


def _compute_digests(block: Block) -> Iterator[list]:
    start, digests = block["start"], []
    for length in (block["length"], block["prefix_length"]):
        digest = hashlib.sha256(start.to_bytes(8))
        for chunk in _read_chunks(
            block["file_path"], start, min(length, start + _DIGEST_BYTES)
        ):
            digest.update(chunk)
        digests.append(
            [int.from_bytes(digest.digest()[:8], signed=True) * (start < length)]
        )
    yield digests


def _read_chunks(
    file_path: str, start: int, stop: int, codec: str | None = None
) -> Iterator[bytes]:
    fs, path = resolve_filesystem(file_path)
    with suppress(FileNotFoundError), fs.open_input_file(path) as input_file:
        input_file.seek(min(start, input_file.size()))
        stream = pa.CompressedInputStream(input_file, codec) if codec else input_file
        while start < stop and (chunk := stream.read(min(_CHUNK_BYTES, stop - start))):
            start += len(chunk)
            yield chunk
