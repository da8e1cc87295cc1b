"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid under :meth:`Vocabulary.join`, so a piece of text is encoded by encoding
its halves and joining them. The join relies on this invariant: a token sequence is the encoding of
its bytes if and only if every adjacent pair of tokens is unchanged when re-encoded in isolation.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumewatch.llm.batches import map_column
from plumewatch.llm.columns import sanitized_text
from plumewatch.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
    to_lists,
)

# Pre-tokenization pattern for byte-level rank files. Merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES = 4
_DECODED_CHILDREN = 16
_CACHED_PIECE_BYTES = 48 << 20
_CACHED_NODES = 100_000
_LONGEST_CACHED = 48

_PIECES = pa.schema({"piece": pa.binary(), "ids": pa.list_(pa.int32())})

Tokens = tuple[bytes, ...]


def encode_documents(
    docs: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning ``keep`` and ``token_ids``.

    ``ranks_path`` is a rank file on the driver, with one base64 token and its rank per line. There
    are no special tokens. Null and empty texts produce no ids, and a single piece of any length is
    encoded in near-linear time. Rows are encoded independently, even if their ids are null or
    duplicated. A ``keep`` column named ``token_ids`` is replaced. Letter and number classes depend
    on the Unicode version of the ``regex`` module.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [load_vocabulary(ranks.value).encode(texts)]

    return map_column(docs, sanitized_text(), encode, "token_ids array<int>", keep)


def decode_documents(
    encoded: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids``, returning the ``keep`` columns and the ``decoded`` bytes.

    A null list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def decode(id_lists: pa.Array) -> list[pa.Array]:
        return [load_vocabulary(ranks.value).decode(id_lists)]

    return map_column(encoded, col("token_ids"), decode, "decoded binary", keep)


def round_trip(
    docs: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode documents in one pass so that the stored ids can be verified.

    Combines :func:`encode_documents` and :func:`decode_documents`. Returns the ``keep`` columns,
    ``packed_ids`` as little-endian 32-bit integers, and ``decoded``.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def encode_and_decode(texts: pa.Array) -> list[Sequence]:
        vocabulary = load_vocabulary(ranks.value)
        encoded = vocabulary.encode(texts)
        ids, offsets = from_lists(encoded)
        return [to_bytes(ids.astype("<u4"), offsets), vocabulary.decode(encoded)]

    return map_column(
        docs,
        sanitized_text(),
        encode_and_decode,
        "packed_ids binary, decoded binary",
        keep,
    )


@lru_cache(maxsize=1)
def load_vocabulary(rank_file: bytes) -> Vocabulary:
    """Parse a rank file once per worker, so the vocabulary's caches are reused across tasks."""
    entries = (line.split() for line in rank_file.splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})


class Vocabulary:
    """A ranked BPE vocabulary. The lowest-ranked pair merges first, with ties broken left to right."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known = pa.RecordBatch.from_pylist([], _PIECES)
        self._reduce_short = lru_cache(_CACHED_NODES)(self._reduce)
        self._merge_short = lru_cache(_CACHED_NODES)(self._merge)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        piece_lists = pa.array(
            map(self._split, texts.to_pylist()), pa.list_(pa.binary())
        )
        pieces = piece_lists.flatten().dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return to_lists(ids.flatten(), ids.offsets.take(piece_lists.offsets))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains an unknown id.

        The tree reduction is vectorized across all lists, one level at a time.
        """
        ids = id_lists.flatten()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        nodes = self._tokens.take(pc.if_else(is_in_range, ids, None))
        node_counts = np.asarray(id_lists.value_lengths().fill_null(0))
        while node_counts.max(initial=0) > _DECODED_CHILDREN:
            parent_counts = -(-node_counts // _DECODED_CHILDREN)
            relative_offsets = _DECODED_CHILDREN * concat_ranges(
                np.zeros_like(parent_counts), parent_counts
            )
            child_offsets = (
                lengths_to_offsets(node_counts)[:-1].repeat(parent_counts)
                + relative_offsets
            )
            nodes = pc.binary_join(
                to_lists(nodes, np.append(child_offsets, len(nodes))), b""
            )
            node_counts = parent_counts
        return pc.binary_join(to_lists(nodes, lengths_to_offsets(node_counts)), b"")

    def tokens_of(self, data: bytes) -> Tokens:
        """Return the BPE tokens for ``data``, caching the result for short inputs."""
        return (
            self._reduce_short(data)
            if len(data) <= _LONGEST_CACHED
            else self._reduce(data)
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes.

        A window around the boundary is re-encoded, and doubled on each side whose outermost token
        changed. Once both sides are stable, every adjacent pair in the result is also adjacent in
        some valid encoding, which guarantees that nothing outside the window can change.
        """
        if not left or not right:
            return left + right
        left_width = right_width = 1
        while True:
            data = b"".join(left[-left_width:] + right[:right_width])
            window = (
                self._merge_short(data)
                if len(data) <= _LONGEST_CACHED
                else self._merge(data)
            )
            is_left_stable = left_width >= len(left) or window[0] == left[-left_width]
            is_right_stable = (
                right_width >= len(right) or window[-1] == right[right_width - 1]
            )
            if is_left_stable and is_right_stable:
                return left[:-left_width] + window + right[right_width:]
            left_width *= 1 if is_left_stable else 2
            right_width *= 1 if is_right_stable else 2

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct pieces, encoding only those not already cached."""
        if self._known.nbytes > _CACHED_PIECE_BYTES:
            # Frequent pieces tend to be cached first, so evict the newer half.
            self._known = self._known[: len(self._known) // 2]
        cache_hits = self._known.filter(pc.is_in(self._known["piece"], pieces))
        cache_misses = pieces.filter(pc.invert(pc.is_in(pieces, cache_hits["piece"])))
        ids = list(map(self._encode_piece, cache_misses.to_numpy(zero_copy_only=False)))
        new_entries = pa.record_batch([cache_misses, ids], schema=_PIECES)
        self._known = pa.concat_batches([self._known, new_entries])
        lookup = pa.concat_batches([cache_hits, new_entries])
        return lookup["ids"].take(pc.index_in(pieces, lookup["piece"]))

    def _encode_piece(self, piece: bytes) -> list[int]:
        # A piece in the vocabulary encodes as one token, even if no merge sequence produces it.
        tokens = (piece,) if piece in self._ranks else self._reduce(piece)
        return [self._ranks[token] for token in tokens]

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) <= _LEAF_BYTES:
            return self._merge(data)
        middle = len(data) // 2
        return self.join(self.tokens_of(data[:middle]), self.tokens_of(data[middle:]))

    def _merge(self, data: bytes) -> Tokens:
        """Apply BPE merges in rank order to a leaf or a boundary window."""
        size, get_rank = len(data), self._ranks.get
        # Current token spans: end offsets indexed by start offset, and vice versa.
        token_ends = list(range(1, size + 1))
        token_starts = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, boundary, end = heappop(merge_heap)
            if token_ends[start] != boundary or token_ends[boundary] != end:
                continue
            token_ends[start], token_ends[boundary], token_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(data[token_starts[start] : end])) is not None
            ):
                heappush(merge_heap, (rank, token_starts[start], start, end))
            if (
                end < size
                and (rank := get_rank(data[start : token_ends[end]])) is not None
            ):
                heappush(merge_heap, (rank, start, end, token_ends[end]))
        return tuple([data[start:end] for start, end in enumerate(token_ends) if end])
