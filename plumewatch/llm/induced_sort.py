"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) construction for one shard.

See Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009).
"""

from __future__ import annotations

import numpy as np

from plumewatch.llm.ragged import sliding_uint64_view, lengths_to_offsets, run_offsets

_PENDING = -1
_INITIAL_LOOKAHEAD = 256


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes, in lexicographic order."""
    terminated = np.zeros(len(text) + 1, np.uint16)
    terminated[:-1] = text
    terminated[:-1] += 1
    return _sort_suffixes(terminated)[1:]


def build_permuted_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous text
    position. Only the remaining (irreducible) pairs are compared directly.
    """
    size = len(text)
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array[1:]], predecessors[suffix_array[:1]] = (
        suffix_array[:-1],
        size,
    )
    irreducible = (predecessors == 0) | (predecessors == size)
    irreducible[:1] = True
    irreducible[1:] |= text[:-1] != text[predecessors[1:] - 1]

    starts = np.flatnonzero(irreducible)
    predecessor_starts = predecessors[starts]
    ends = np.zeros_like(suffix_array)
    limits = size - np.maximum(starts, predecessor_starts)
    ends[starts] = starts + _common_prefix_lengths(
        text, starts, predecessor_starts, limits
    )
    return np.maximum.accumulate(ends) - np.arange(size, dtype=ends.dtype)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]).astype(np.int32) + 1
    buckets = _Buckets(text, is_s_type)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    lms_index = np.full(len(text), -1, np.int32)
    lms_index[lms_starts] = np.arange(len(lms_starts))
    lms_order = lms_index.take(
        buckets.induce(lms_starts[text[lms_starts].argsort(kind="stable")])
    )
    lms_order = lms_order.compress(lms_order >= 0)

    reduced_text = _name_lms_substrings(text, lms_starts, lms_order)
    if int(reduced_text.max()) + 1 < len(lms_starts):
        lms_order = _sort_suffixes(reduced_text)
    return buckets.induce(lms_starts[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next one). The last suffix is S-type."""
    runs = run_offsets(text)
    symbols = text[runs[:-1]]
    return np.append(symbols[:-1] < symbols[1:], True).repeat(np.diff(runs))


def _name_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its dense rank."""
    starts = lms_starts[lms_order]
    lengths = np.diff(lms_starts, append=lms_starts[-1])[lms_order] + 1
    limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
    ranks = lengths_to_offsets(
        _common_prefix_lengths(text, starts[1:], starts[:-1], limits) < lengths[1:]
    )
    reduced_text = np.empty(len(lms_starts), np.min_scalar_type(ranks[-1]))
    reduced_text[lms_order] = ranks
    return reduced_text


class _Buckets:
    """Suffix array buckets keyed by first symbol, with L-type suffixes before S-type in each."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        sizes = np.bincount(
            2 * text.astype(np.intp) + is_s_type, None, 2 * int(text.max()) + 2
        )
        self._text = text
        self._bounds = lengths_to_offsets(sizes)[::2]
        self._smaller_slots = np.tile(np.int8([0, 1]), len(sizes) // 2).repeat(sizes)
        self._smaller_before = np.roll(text * is_s_type, 1)
        self._larger_before = np.roll(text * ~is_s_type, 1)

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from LMS suffixes already sorted by first symbol."""
        size = len(self._text)
        # A slot that stays empty holds suffix 0, which has no predecessor and so induces nothing.
        suffix_array = self._smaller_slots.astype(np.int32) + _PENDING
        symbols = self._text[lms_suffixes[::-1]]
        suffix_array[self._bounds[1:][symbols] - 1 - _positions_in_runs(symbols)] = (
            lms_suffixes[::-1]
        )
        _induce_suffixes(suffix_array, self._bounds[:-1].copy(), self._larger_before)

        suffix_array |= self._smaller_slots * np.int8(_PENDING)
        suffix_array[0] = size - 1
        reversed_array = suffix_array[::-1].copy()
        _induce_suffixes(reversed_array, size - self._bounds[1:], self._smaller_before)
        return reversed_array[::-1]


def _induce_suffixes(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan ``suffix_array``, inserting each suffix's predecessor at the head of its bucket.

    All slots before the first pending one are final, so each step processes them as one batch.
    """
    position, lookahead = 0, _INITIAL_LOOKAHEAD
    while position < len(suffix_array):
        batch = suffix_array[position : position + lookahead]
        if batch[min_index := batch.argmin()] == _PENDING:
            batch = batch[:min_index]
        position = position + len(batch)
        lookahead = 2 * len(batch) + _INITIAL_LOOKAHEAD

        symbols = prev_symbols.take(batch)
        (source_indices,) = symbols.astype(bool).nonzero()
        source_indices = source_indices.take(
            symbols.take(source_indices).argsort(kind="stable")
        )
        symbols = symbols.take(source_indices).astype(np.intp)
        slots = bucket_heads.take(symbols) + _positions_in_runs(symbols)
        suffix_array[slots] = batch.take(source_indices) - 1
        np.add.at(bucket_heads, symbols, 1)


def _positions_in_runs(symbols: np.ndarray) -> np.ndarray:
    positions = np.arange(len(symbols))
    run_starts = positions.copy()
    run_starts[1:] *= symbols[1:] != symbols[:-1]
    return positions - np.maximum.accumulate(run_starts)


def _common_prefix_lengths(
    text: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return each suffix pair's LCP length, capped at ``limits``. Compares eight bytes per step."""
    words = sliding_uint64_view(text.tobytes() + bytes(8))[:: text.itemsize]
    symbol_bits = 8 * text.itemsize
    lengths = np.zeros(len(limits), np.int32)
    active_pairs, depth = np.flatnonzero(limits), 0
    while len(active_pairs):
        diff_bits = (
            words[left_starts[active_pairs] + depth]
            ^ words[right_starts[active_pairs] + depth]
        )
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lengths[active_pairs] += trailing_zeros // symbol_bits
        depth += 64 // symbol_bits
        active_pairs = active_pairs.compress(
            (diff_bits == 0) & (limits[active_pairs] > depth)
        )
    return np.minimum(lengths, limits)
