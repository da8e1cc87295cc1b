"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is a substring of the minimum match length, and its *anchor* (minimizer) is its n-gram
with the lowest hash. Equal windows have equal anchors, so sharding by anchor loses no matches:

1. Count the anchors. Text whose anchor occurs once cannot be a duplicate and is not sent to a shard.
2. Assign every other anchor to the shard of one of its occurrences. All anchors of a duplicated
   passage pick the same shard, so each copy is shuffled as a single segment.
3. Find the duplicate windows in each shard with a suffix array and its LCP array.

An anchor with too many occurrences for one shard is a *hot* anchor. Its segments are deduplicated,
and the distinct ones go through the same steps with longer n-grams, up to the full window length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from plumewatch.llm.batches import Batches, map_batches, map_column, rebatch_by_group
from plumewatch.llm.columns import named, sanitized_text
from plumewatch.llm.induced_sort import build_permuted_lcp_array, build_suffix_array
from plumewatch.llm.ragged import (
    sliding_uint64_view,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    mix64,
)
from plumewatch.storage.scratch import materialize, materialize_step

# N-gram lengths as fractions of the window: one for the first pass, the rest for hot anchors.
_GRAM_FRACTIONS = (0.32, 0.88, 1.0)
_MIN_GRAM_BYTES = 8
_SECTION_BYTES = 8192
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"

# A segment is the ``data`` starting at byte offset ``base`` of the text with this id and hash.
_SEGMENT_KEY = ["doc_id", "version", "base"]
_SEGMENT_KEY_FIELDS = "doc_id bigint, version bigint, base bigint"
_RESULT_FIELDS = (
    "n_bytes bigint, n_removed bigint, spans array<array<bigint>>, kept binary"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    max_places: int = 64,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Returns the ``keep`` columns of every row, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` as [start, end) UTF-8 byte offsets, and the ``kept`` bytes. All occurrences are
    removed, including overlapping ones and those within one document; matches never cross document
    boundaries. ``max_places`` limits shard size and does not affect the result.

    Null text is treated as empty, and text shorter than ``min_bytes`` is left unchanged. Every row
    counts as a document, even with a null or duplicate id, so duplicate rows have their text
    removed. Result columns replace any ``keep`` columns of the same name.
    """
    if min_bytes < _MIN_GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {_MIN_GRAM_BYTES}")
    spans = materialize_step(
        docs.sparkSession, lambda: _find_duplicate_spans(docs, min_bytes, max_places)
    )
    keyed_docs = docs.select(
        struct(*map(named, keep)).alias("row"), *_keyed_text_columns()
    )
    with_spans = keyed_docs.join(spans, ["doc_id", "version"], "left")
    passthrough_cols = [
        col("row")[name].alias(name) for name in keep if name.lower() != "kept"
    ]
    with_spans = with_spans.select(
        *passthrough_cols, struct("data", "spans").alias("kept")
    )
    return map_column(with_spans, col("kept"), _remove_spans, _RESULT_FIELDS, keep)


def _keyed_text_columns() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(-1)).alias("doc_id"),
        xxhash64("text").alias("version"),
        sanitized_text().cast("binary").alias("data"),
    ]


def _find_duplicate_spans(docs: DataFrame, window: int, max_places: int) -> DataFrame:
    """Return the duplicate ``spans`` of each text that has any. Spans may touch or overlap."""
    spark = docs.sparkSession
    texts = docs.select(*_keyed_text_columns(), lit(0).cast("long").alias("base"))
    span_dfs = []
    for gram in sorted(
        {max(_MIN_GRAM_BYTES, round(fraction * window)) for fraction in _GRAM_FRACTIONS}
    ):
        segments = materialize_step(
            spark, partial(_find_candidate_segments, texts, window, gram, max_places)
        )
        span_dfs.append(
            _search_shards(segments.filter(col("shard").isNotNull()), window)
        )
        hot_segments = segments.filter(col("shard").isNull())
        if hot_segments.isEmpty():
            break
        duplicate_spans, texts = _deduplicate_segments(hot_segments)
        span_dfs.append(duplicate_spans)
    else:
        # Distinct segments that still share an anchor are single-byte runs, at most one per length.
        shard = xxhash64(substring("data", 1, window))
        span_dfs.append(_search_shards(texts.withColumn("shard", shard), window))
    grouped_spans = reduce(DataFrame.unionByName, span_dfs).groupBy("doc_id", "version")
    return grouped_spans.agg(collect_set(array("start", "end")).alias("spans"))


def _find_candidate_segments(
    texts: DataFrame, window: int, gram: int, max_places: int
) -> DataFrame:
    """Return segments whose anchors occur more than once. ``shard`` is null for hot anchors."""
    schema = f"{_SEGMENT_KEY_FIELDS}, anchor bigint, first int, stop int, places int"
    anchors = materialize(
        map_batches(texts, partial(_extract_anchors, window, gram), schema)
    )
    section_hash = xxhash64(*_SEGMENT_KEY, floor(col("first") / _SECTION_BYTES))
    anchor_shards = materialize(
        anchors.groupBy("anchor")
        .agg(F.sum("places").alias("places"), F.min(section_hash).alias("shard"))
        .filter(col("places") > 1)
        .select(
            "anchor", when(col("places") <= max_places, col("shard")).alias("shard")
        )
    )
    candidate_runs = materialize(
        anchors.join(anchor_shards, "anchor")
        .groupBy(_SEGMENT_KEY)
        .agg(sort_array(collect_set(struct("first", "stop", "shard"))).alias("runs"))
    )
    schema = f"{_SEGMENT_KEY_FIELDS}, shard bigint, data binary"
    return map_batches(
        texts.join(candidate_runs, _SEGMENT_KEY),
        partial(_extract_segments, window),
        schema,
    )


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact-duplicate segments, and the segments deduplicated by content."""
    hashed = segments.withColumn("digest", unhex(sha2("data", 256)))
    distinct = materialize(
        hashed.groupBy("digest").agg(
            F.count("*").alias("copies"),
            F.min(struct(*_SEGMENT_KEY, "data")).alias("piece"),
        )
    )
    duplicates = hashed.join(distinct.filter(col("copies") > 1), "digest", "left_semi")
    end = col("base") + F.length("data")
    spans = duplicates.select(
        "doc_id", "version", col("base").alias("start"), end.alias("end")
    )
    return spans, distinct.select("piece.*")


def _search_shards(segments: DataFrame, window: int) -> DataFrame:
    def search_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "shard"):
            contents = batch["data"].to_pylist()
            spans_by_content = _find_segment_repeats(Counter(contents), window)
            spans = [spans_by_content[content] for content in contents]
            rows = batch.select(_SEGMENT_KEY).take(
                offsets_to_parent_indices(lengths_to_offsets(list(map(len, spans))))
            )
            start, end = np.concatenate(spans).T + np.asarray(rows["base"])
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "version": rows["version"],
                    "start": start,
                    "end": end,
                }
            )

    by_shard = segments.repartition("shard").sortWithinPartitions("shard")
    return map_batches(
        by_shard,
        search_partition,
        "doc_id bigint, version bigint, start bigint, end bigint",
    )


def _find_segment_repeats(
    segment_counts: Counter[bytes], window: int
) -> dict[bytes, np.ndarray]:
    """Find the duplicate spans of each distinct segment, using one suffix array for all of them."""
    text = np.frombuffer(_SEPARATOR.join(segment_counts) + _SEPARATOR, np.uint8)
    suffix_array = build_suffix_array(text)
    match_ranks = np.flatnonzero(
        (build_permuted_lcp_array(text, suffix_array) >= window)[suffix_array]
    )
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffix_array[match_ranks]] = is_duplicate[
        suffix_array[match_ranks - 1]
    ] = True

    spans, offset = {}, 0
    for segment, count in segment_counts.items():
        is_match_start = is_duplicate[offset : offset + len(segment) - window + 1] | (
            count > 1
        )
        boundaries = np.flatnonzero(
            np.diff(is_match_start, prepend=False, append=False)
        )
        spans[segment] = boundaries.reshape(-1, 2) + [0, window - 1]
        offset += len(segment) + 1
    return spans


def _extract_anchors(window: int, gram: int, batches: Batches) -> Batches:
    for batch in batches:
        runs_by_row = {
            row: _find_anchor_runs(data, window, gram)
            for row, data in enumerate(batch["data"].to_pylist())
            if len(data) >= window
        }
        if runs_by_row:
            rows = np.repeat(
                list(runs_by_row), [len(runs[0]) for runs in runs_by_row.values()]
            )
            anchors, *run_fields = map(
                np.concatenate, zip(*runs_by_row.values(), strict=True)
            )
            columns = [
                *batch.select(_SEGMENT_KEY).take(rows).columns,
                anchors,
                *np.int32(run_fields),
            ]
            yield pa.record_batch(
                columns, names=[*_SEGMENT_KEY, "anchor", "first", "stop", "places"]
            )


def _find_anchor_runs(data: bytes, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, window range and occurrence count of each run of same-anchor windows.

    A run counts as two occurrences if the anchor itself recurs within it, as in periodic text.
    """
    hashes = mix64(sliding_uint64_view(data))
    for step in _doubling_steps(_MIN_GRAM_BYTES, gram):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    # Pack each n-gram's position into the low bits so the minimum locates the leftmost lowest hash.
    minimizers = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window - gram + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    boundaries = run_offsets(minimizers)
    anchors = hashes[minimizers[boundaries[:-1]].astype(np.uint32)].view(np.int64)
    # Split long periodic runs so that their anchor becomes hot instead of overloading a shard.
    runs = run_offsets(anchors, boundaries[:-1] // window)
    return (
        anchors[runs[:-1]],
        boundaries[runs[:-1]],
        boundaries[runs[1:]],
        np.minimum(np.diff(runs), 2),
    )


def _doubling_steps(length: int, target_length: int) -> Iterator[int]:
    while length < target_length:
        yield (step := min(length, target_length - length))
        length += step


def _extract_segments(window: int, batches: Batches) -> Batches:
    for batch in batches:
        parent_rows = np.asarray(batch["runs"].value_parent_indices())
        first, stop, shards = batch["runs"].flatten().flatten()
        first, stop = np.asarray(first), np.asarray(stop)
        # Merge adjacent runs for the same shard. Hot runs stay separate so they can be deduplicated.
        is_boundary = np.asarray(shards.is_null()) | (first != np.roll(stop, 1))
        offsets = run_offsets(
            parent_rows, np.asarray(shards.fill_null(0)), is_boundary.cumsum()
        )
        rows, starts, ends = (
            parent_rows[offsets[:-1]],
            first[offsets[:-1]],
            stop[offsets[1:] - 1] + window - 1,
        )

        texts = batch["data"].to_pylist()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "version": batch["version"].take(rows),
                "base": np.asarray(batch["base"])[rows] + starts,
                "shard": shards.take(offsets[:-1]),
                "data": [
                    texts[row][a:b]
                    for row, a, b in zip(rows, starts, ends, strict=True)
                ],
            }
        )


def _remove_spans(texts: pa.StructArray) -> list[tuple]:
    results = []
    for data, spans in zip(
        *(column.to_pylist() for column in texts.flatten()), strict=True
    ):
        merged: list[list[int]] = []
        for start, end in sorted(spans or []):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        boundaries = [0, *(offset for span in merged for offset in span), len(data)]
        kept = b"".join(
            data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        results.append((len(data), len(data) - len(kept), merged, kept))
    return list(zip(*results, strict=True))
