"""T-occurrence search over the inverted lists of one tile of documents.

See Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches"
(2008), for MergeSkip and DivideSkip.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

from plumewatch.llm.ragged import offsets_to_parent_indices, run_offsets

# The paper's cost ratio of a binary search to a heap operation. Sets how many lists count as long.
_PROBE_COST = 0.0085
_PARITY_BITS = 2048


class InvertedIndex:
    """An index from each shingle to the sorted ids of the sets that contain it."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        order = shingles.argsort(kind="stable")
        self._offsets = offsets
        self._bounds = run_offsets(shingles[order])
        self._members = offsets_to_parent_indices(offsets)[order]
        list_ids = offsets_to_parent_indices(self._bounds)
        self._list_of = np.empty_like(list_ids)
        self._list_of[order] = list_ids
        # Flatten the inverted lists into one sorted array so that many can be probed in one call.
        self._entries = list_ids * len(offsets) + self._members

    def search(
        self, query: int, threshold: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for sets sharing at least ``threshold`` shingles with ``query``.

        Sets whose flag in ``candidate_mask`` is 0 are skipped. Flags may be cleared during the search.
        """
        list_ids = self._list_of[self._offsets[query] : self._offsets[query + 1]]
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        sorted_list_ids = list_ids[np.argsort(-lengths)][
            : np.count_nonzero(lengths > 1)
        ]
        estimated_long_count = threshold / (_PROBE_COST * math.log2(lengths.max()) + 1)
        long_count = min(threshold - 1, int(estimated_long_count))
        long_list_base_keys = sorted_list_ids[:long_count] * len(self._offsets)

        short_list_ids = sorted_list_ids[long_count:]
        for candidate, overlap in self._merge_skip(
            short_list_ids, threshold - long_count, candidate_mask
        ):
            probe_keys = long_list_base_keys + candidate
            found_keys = self._entries.take(
                self._entries.searchsorted(probe_keys), mode="clip"
            )
            if (
                overlap := overlap + np.count_nonzero(found_keys == probe_keys)
            ) >= threshold:
                yield candidate, overlap

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        postings = self._members.data
        heap: list[tuple[int, int, int]] = []
        spans = zip(
            self._bounds[list_ids].tolist(),
            self._bounds[list_ids + 1].tolist(),
            strict=True,
        )
        popped, target_id = [(0, pos, end) for pos, end in spans], 0
        while (target_id := candidate_mask.find(1, target_id)) >= 0:
            for _, pos, end in popped:
                if (pos := bisect_left(postings, target_id, pos, end)) < end:
                    heappush(heap, (postings[pos], pos, end))
            if len(heap) < threshold:
                return
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                if candidate_mask[min_id]:
                    yield min_id, len(popped)
                target_id = min_id + 1
            else:
                # Skip to the head of the threshold-th list: no smaller id occurs in enough lists.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target_id = heap[0][0]


def find_similar_pairs(
    shingles: np.ndarray,
    offsets: np.ndarray,
    components: np.ndarray,
    threshold_pct: int,
    spanning: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield set pairs with Jaccard similarity of at least ``threshold_pct``, and their overlaps.

    Sets with the same label in ``components`` are not compared. With ``spanning``, sets that become
    connected during the search are also skipped, so a cluster of near-duplicates costs one search
    per member rather than one per pair.
    """
    sizes = np.diff(offsets)
    components = components.copy()
    signatures = _compute_parity_signatures(shingles, offsets)
    index = None
    for query in range(len(sizes) - 1):
        min_overlap = -(
            -threshold_pct * (sizes + sizes[query]) // (100 + threshold_pct)
        )
        is_candidate = components != components[query]
        is_candidate &= np.minimum(sizes, sizes[query]) >= min_overlap
        is_candidate[:query] = False
        if not len(candidates := np.flatnonzero(is_candidate)):
            continue
        # The Hamming distance between signatures is a lower bound on the symmetric difference size.
        hamming_distances = np.bitwise_count(
            signatures[candidates] ^ signatures[query]
        ).sum(axis=1)
        is_candidate[candidates] = (
            hamming_distances <= (sizes + sizes[query] - 2 * min_overlap)[candidates]
        )
        if not is_candidate.any():
            continue

        index = index or InvertedIndex(shingles, offsets)
        candidate_mask = bytearray(is_candidate)
        for candidate, overlap in index.search(
            query, int(min_overlap[is_candidate].min()), candidate_mask
        ):
            if overlap < min_overlap[candidate]:
                continue
            yield query, candidate, overlap
            if spanning:
                component_mask = components == components[candidate]
                components[component_mask] = components[query]
                np.frombuffer(candidate_mask, bool)[component_mask] = False


def _compute_parity_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a bitmap for each set, where each bit is the parity of a hash bucket's shingle count."""
    bits = np.zeros((len(offsets) - 1) * _PARITY_BITS, np.uint8)
    np.add.at(
        bits,
        offsets_to_parent_indices(offsets) * _PARITY_BITS
        + (shingles & _PARITY_BITS - 1),
        np.uint8(1),
    )
    return np.packbits(bits & 1).view(np.uint64).reshape(len(offsets) - 1, -1)
