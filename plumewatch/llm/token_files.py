"""Read and write a tokenized corpus as Simple-8b files, sorted by ascending document id.

A corpus is a folder of ``.s8b`` files and a Parquet ``manifest`` that lists them in order. Each
task attempt writes to a unique file name, and only the attempt that Spark commits is listed, so a
lost executor leaves at worst an orphan file that is never read.

A file is a sequence of segments, each containing whole documents. All numbers are little-endian:

    header          "S8B1", then as uint32: the counts of documents, ids, words and escaped ids,
                    the bytes per escaped id, and the CRC-32 of the rest of the segment
    words           uint64, see :mod:`plumewatch.llm.simple8b`
    document ids    int64
    lengths         uint32, the token count of each document
    word offsets    uint32, one per block plus an end offset
    escape offsets  uint32, one per block plus an end offset
    escaped ids     unsigned, with the width given in the header
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import BinaryIO, NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plumewatch.llm.batches import Batches, map_batches
from plumewatch.llm.columns import sanitized_text
from plumewatch.llm.ragged import lengths_to_offsets, to_bytes, to_lists
from plumewatch.llm.simple8b import IDS_PER_BLOCK, PackedIds, pack
from plumewatch.llm.tokenizing import load_tokenizer
from plumewatch.sizing import task_count
from plumewatch.storage.files import escape_glob, qualify
from plumewatch.workers import resolve_filesystem

_MAGIC = b"S8B1"
_HEADER = struct.Struct("<4s6I")
_MANIFEST_SCHEMA = "shard bigint, file string, n_documents bigint, n_tokens bigint"


class Segment(NamedTuple):
    """A batch of documents: their ids, token counts and packed tokens."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: PackedIds


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    by_word: bool = False,
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write the corpus to a new ``folder``.

    The folder must be accessible to both Spark and Arrow from every executor: a shared mount,
    HDFS, S3 or GCS. ``tokenizer_path`` is read on the driver. ``by_word`` is many times faster,
    but requires a tokenizer that drops whitespace and splits punctuation from letters.

    Null or empty text is encoded as just ``eos_id``. Rows with duplicate ids are all written,
    ordered by text. Rows with a null id cannot be ordered and are dropped. Other columns are
    ignored, and an empty input produces a corpus with no token files.
    """
    spark = docs.sparkSession
    folder = qualify(spark, folder)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_segment(batch: pa.RecordBatch) -> Segment:
        tokenizer = load_tokenizer(tokenizer_json.value)
        ids, offsets = (tokenizer.encode_by_word if by_word else tokenizer.encode)(
            batch["text"]
        )
        tokens = pack(np.insert(ids, offsets[1:], eos_id))
        return Segment(np.asarray(batch["doc_id"]), np.diff(offsets) + 1, tokens)

    def write_shard(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is not None:
            entry = _write_file(
                folder, map(encode_segment, chain([first_batch], batches))
            )
            yield pa.RecordBatch.from_pylist([entry])

    texts = docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    ).dropna()
    # Shuffle and sort before tokenizing, since the text is smaller than its token ids.
    partitioned = texts.repartitionByRange(task_count(spark), "doc_id")
    manifest = map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"),
        write_shard,
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    With ``packed``, the last column is ``packed_ids`` instead: little-endian 32-bit integers.
    """
    folder = qualify(spark, folder)
    col_name, col_type = (
        ("packed_ids", "binary") if packed else ("token_ids", "array<int>")
    )

    def read_shards(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            for doc_ids, lengths, tokens in _read_file(
                folder, entry["file"], entry["n_tokens"]
            ):
                ids = tokens.unpack().astype("<i4")
                offsets = lengths_to_offsets(lengths)
                token_column = (
                    to_bytes(ids, offsets) if packed else to_lists(ids, offsets)
                )
                starts = start + offsets[:-1]
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": starts, col_name: token_column}
                )
                start += tokens.count

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{escape_glob(folder)}/manifest"
    )
    # The unpartitioned window runs over one row per file, not one per document.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    files = manifest.withColumn("start", start).repartition(task_count(spark))
    return map_batches(
        files, read_shards, f"doc_id bigint, start bigint, {col_name} {col_type}"
    )


def write_segment(stream: BinaryIO, segment: Segment) -> None:
    """Append a segment to an open file."""
    doc_ids, lengths, tokens = segment
    sizes = (len(doc_ids), tokens.count, len(tokens.words), len(tokens.escaped))
    escape_width = tokens.escaped.itemsize
    arrays = (
        tokens.words,
        doc_ids,
        lengths,
        tokens.word_offsets,
        tokens.escape_offsets,
    )
    body = np.array(
        (*arrays, tokens.escaped), _segment_body_dtype(*sizes, escape_width)
    ).tobytes()
    stream.write(_HEADER.pack(_MAGIC, *sizes, escape_width, zlib.crc32(body)) + body)


def read_segments(stream: BinaryIO) -> Iterator[Segment]:
    """Yield the segments of an open file. Raises ValueError if the file is corrupt."""
    while header := stream.read(_HEADER.size):
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise ValueError("not a segment of a token file")
        _, n_documents, n_tokens, *sizes, checksum = _HEADER.unpack(header)
        body_dtype = _segment_body_dtype(n_documents, n_tokens, *sizes)
        body = stream.read(body_dtype.itemsize)
        if zlib.crc32(body) != checksum:
            raise ValueError("a segment of a token file is damaged")
        words, doc_ids, lengths, *offsets, escaped = np.frombuffer(body, body_dtype)[0]
        yield Segment(doc_ids, lengths, PackedIds(n_tokens, words, escaped, *offsets))


def _segment_body_dtype(
    n_documents: int, n_tokens: int, n_words: int, n_escaped: int, escape_width: int
) -> np.dtype:
    n_blocks = math.ceil(n_tokens / IDS_PER_BLOCK)
    return np.dtype(
        [
            ("words", "<u8", (n_words,)),
            ("doc_ids", "<i8", (n_documents,)),
            ("lengths", "<u4", (n_documents,)),
            ("word_offsets", "<u4", (n_blocks + 1,)),
            ("escape_offsets", "<u4", (n_blocks + 1,)),
            ("escaped", f"<u{escape_width}", (n_escaped,)),
        ]
    )


def _write_file(folder: str, segments: Iterator[Segment]) -> dict[str, int | str]:
    shard = TaskContext.get().partitionId()
    name = f"tokens-{shard:06d}-{uuid4().hex}.s8b"
    fs, path = resolve_filesystem(f"{folder}/{name}")
    n_documents = n_tokens = 0
    with fs.open_output_stream(path) as stream:
        for segment in segments:
            write_segment(stream, segment)
            n_documents += len(segment.doc_ids)
            n_tokens += segment.tokens.count
    return {
        "shard": shard,
        "file": name,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }


def _read_file(folder: str, name: str, n_tokens: int) -> Iterator[Segment]:
    fs, path = resolve_filesystem(f"{folder}/{name}")
    with fs.open_input_stream(path) as stream:
        for segment in read_segments(stream):
            n_tokens -= segment.tokens.count
            yield segment
    if n_tokens:
        raise ValueError(
            f"{name} does not hold as many ids as the manifest of {folder} lists"
        )
