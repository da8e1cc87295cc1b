"""Build sets of hashed word shingles and count the shingles exclusive to each document."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plumewatch.llm.batches import Batches, map_batches
from plumewatch.llm.parcels import PACKED_BLOCKS_SCHEMA, get_block_id, pack, unpack
from plumewatch.llm.ragged import (
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    split_words,
)
from plumewatch.sizing import task_count

_RECORDS_PER_BLOCK = 1_000_000


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one
    shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that a short text still forms one full shingle.
    starts = lengths_to_offsets(lengths + shingle_size - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    hashes = padded
    for shift in range(1, shingle_size):
        hashes = mix64(hashes[:-1]) + padded[shift:]

    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = hashes[concat_ranges(starts[:-1], counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first)
    return shingles[distinct_indices[:-1]], distinct_indices.searchsorted(offsets)


def count_exclusive_shingles(
    texts: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Return ``n_private`` per ``doc_id``: a lower bound on its shingles found in no other row.

    The count is exact over shingles with a non-negative hash; skipping the rest halves the shuffle.
    Postings are packed and shuffled into fixed-size blocks, at most two per shingle from each batch.
    The per-block counts are then packed and shuffled the same way, and summed by document.
    """
    num_blocks = max(1, math.ceil(total_shingles / 2 / _RECORDS_PER_BLOCK))

    def emit_postings(batches: Batches) -> Batches:
        for batch in batches:
            shingles, offsets = build_shingle_sets(batch["text"], shingle_size)
            doc_ids = np.repeat(batch["doc_id"], np.diff(offsets))
            postings = pa.table({"shingle": shingles, "doc_id": doc_ids}).filter(
                shingles >= 0
            )
            yield from _pack_by_block(
                _cap_postings_per_shingle(postings), "shingle", num_blocks
            )

    def emit_partial_counts(batches: Batches) -> Batches:
        for postings in _reduce_blocks(batches, _cap_postings_per_shingle):
            runs = run_offsets(np.asarray(postings["shingle"]))
            doc_ids = postings["doc_id"].take(runs[:-1][np.diff(runs) == 1])
            unit_counts = pa.table(
                {"doc_id": doc_ids, "n_private": np.ones(len(doc_ids), np.int64)}
            )
            yield from _pack_by_block(
                _sum_private_counts(unit_counts), "doc_id", num_blocks
            )

    def merge_counts(batches: Batches) -> Batches:
        for counts in _reduce_blocks(batches, _sum_private_counts):
            yield from counts.to_batches()

    postings = map_batches(
        texts.select("doc_id", "text"), emit_postings, PACKED_BLOCKS_SCHEMA
    )
    counts = map_batches(
        _repartition_by_block(postings), emit_partial_counts, PACKED_BLOCKS_SCHEMA
    )
    return map_batches(
        _repartition_by_block(counts), merge_counts, "doc_id bigint, n_private bigint"
    )


def _pack_by_block(
    records: pa.Table, key: str, num_blocks: int
) -> list[pa.RecordBatch]:
    return pack(
        records, get_block_id(np.asarray(records[key]), num_blocks)
    ).to_batches()


def _repartition_by_block(packed_df: DataFrame) -> DataFrame:
    """Assign blocks to partitions round-robin rather than by hash, since they are equally sized."""
    partitioned = packed_df.repartitionById(task_count(packed_df.sparkSession), "block")
    return partitioned.sortWithinPartitions("block")


def _reduce_blocks(
    batches: Batches, reducer: Callable[[pa.Table], pa.Table]
) -> Iterator[pa.Table]:
    """Apply ``reducer`` to each block, incrementally so that a hot key cannot overfill the buffer."""
    packed_rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
    for _, block in groupby(packed_rows, itemgetter(0)):
        buffer, rows_added = [], 0
        for _, payload in block:
            buffer.append(unpack([payload]))
            if (rows_added := rows_added + len(buffer[-1])) > 2 * _RECORDS_PER_BLOCK:
                buffer = [reducer(pa.concat_tables(buffer))]
                rows_added = 0
        yield reducer(pa.concat_tables(buffer))


def _cap_postings_per_shingle(postings: pa.Table) -> pa.Table:
    """Sort postings by shingle and keep at most two per shingle, enough to rule out exclusivity."""
    shingles = np.asarray(postings["shingle"])
    order = shingles.argsort()
    shingles = shingles[order]
    keep_mask = np.ones(len(order), bool)
    keep_mask[2:] = shingles[2:] != shingles[:-2]
    return postings.take(order[keep_mask])


def _sum_private_counts(counts: pa.Table) -> pa.Table:
    sums = counts.group_by("doc_id", use_threads=False).aggregate(
        [("n_private", "sum")]
    )
    return sums.rename_columns({"n_private_sum": "n_private"})
