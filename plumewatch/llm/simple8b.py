"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each word has a selector in its top 4 bits and a 60-bit payload of equal-width codes, with the first
code in the lowest bits. A code is its id plus one. Code 0 is the escape code: its id is read from a
separate exception list, so a rare large id does not increase the bit width of its neighbours. Words
never span two blocks of ``IDS_PER_BLOCK`` ids, and each block's word and escape offsets are stored,
so any range of ids can be decoded without decoding the blocks before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from plumewatch.llm.ragged import lengths_to_offsets

IDS_PER_BLOCK = 1024

# Codes per word and bits per code, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8
)

_PAYLOAD_BITS = np.uint64(60)


@dataclass(frozen=True)
class PackedIds:
    """``count`` encoded ids. Both offset arrays have one entry per block plus an end offset."""

    count: int
    words: np.ndarray
    escaped: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    def unpack(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the ids in [``start``, ``stop``), decoding only the blocks that contain them."""
        stop = self.count if stop is None else stop
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"ids {start} to {stop} are not among {self.count}")
        start_block = start // IDS_PER_BLOCK
        stop_block = -(-stop // IDS_PER_BLOCK)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[stop_block]
        ]
        selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
        code_offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
        codes = np.empty(code_offsets[-1], np.uint64)
        for selector in np.flatnonzero(np.bincount(selectors)):
            word_indices = np.flatnonzero(selectors == selector)
            slots, shifts = _get_word_layout(selector)
            mask = np.uint64((1 << int(SELECTOR_BIT_WIDTHS[selector])) - 1)
            codes[code_offsets[word_indices] + slots] = (
                words[word_indices] >> shifts
            ) & mask
        ids = (codes - np.uint64(1)).astype(np.uint32)
        ids[codes == 0] = self.escaped[
            self.escape_offsets[start_block] : self.escape_offsets[stop_block]
        ]
        return ids[
            start - start_block * IDS_PER_BLOCK : stop - start_block * IDS_PER_BLOCK
        ]


def pack(ids: np.ndarray, escape_bits: int = 15) -> PackedIds:
    """Pack unsigned 32-bit ids, escaping those whose code needs more than ``escape_bits`` bits."""
    codes = ids.astype(np.uint64) + np.uint64(1)
    escape_indices = np.flatnonzero(codes >= 1 << escape_bits)
    codes[escape_indices] = 0
    block_starts = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))

    densest_selectors = _find_densest_selectors(codes)
    word_starts = _find_word_starts(densest_selectors, block_starts)
    selectors = densest_selectors[word_starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts = _get_word_layout(selector)
        words[word_indices] |= np.bitwise_or.reduce(
            codes[word_starts[word_indices] + slots] << shifts
        )

    escaped = ids[escape_indices].astype(np.min_scalar_type(ids.max(initial=0)))
    word_offsets, escape_offsets = (
        indices.searchsorted(block_starts) for indices in (word_starts, escape_indices)
    )
    return PackedIds(len(ids), words, escaped, word_offsets, escape_offsets)


def _get_word_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot indices and bit shifts for a selector, as column vectors."""
    slots = np.arange(SELECTOR_COUNTS[selector])[:, None]
    return slots, (slots * SELECTOR_BIT_WIDTHS[selector]).astype(np.uint64)


def _find_densest_selectors(codes: np.ndarray) -> np.ndarray:
    """For each start position, find the selector that packs the most codes within the block."""
    sentinel_width = SELECTOR_BIT_WIDTHS[-1] + 1
    bit_widths = np.frexp(codes)[1].astype(np.uint8)
    max_widths = np.pad(
        bit_widths,
        (0, -len(bit_widths) % IDS_PER_BLOCK),
        constant_values=sentinel_width,
    )
    max_widths = max_widths.reshape(-1, IDS_PER_BLOCK)
    selectors = np.full(max_widths.shape, len(SELECTOR_COUNTS) - 1, np.uint8)
    # If a selector fits, so does every sparser one, so decrementing once per fit gives the densest.
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        extra_codes = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_codes], max_widths[:, extra_codes:]
        )
        selectors[:, : max_widths.shape[1]] -= (
            max_widths <= SELECTOR_BIT_WIDTHS[selector]
        )
    return selectors.ravel()


def _find_word_starts(selectors: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Return the positions where greedy packing starts a new word, vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_starts[:-1]
    ends = block_starts[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)
