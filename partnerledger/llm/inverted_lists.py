"""T-occurrence search using DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms", 2008).

A set that shares T shingles with a query appears in at least T - L of the query's posting lists after the
L longest are excluded. Only the short lists are therefore merged, using a heap to skip entries that appear
in too few, and the remaining candidates are looked up in the long lists by binary search. Each entry is a
bitmask over a page of 64 sets, so a cluster of near-duplicates costs one step per page rather than per set.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

PAGE_SIZE = 64

# The paper's coefficient for choosing how many posting lists to treat as long.
LONG_LIST_COEFFICIENT = 0.0085


class InvertedIndex:
    """Maps each shingle to the sets that contain it. At least one input set must be non-empty."""

    def __init__(self, sets: Sequence[np.ndarray]):
        set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
        self.shingles, list_ids, self.lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self.page_count = len(sets) // PAGE_SIZE + 1
        self.entries, entry_ids = np.unique(
            list_ids * self.page_count + set_ids // PAGE_SIZE, return_inverse=True
        )
        self.masks = np.zeros(len(self.entries), "<u8")
        np.bitwise_or.at(
            self.masks,
            entry_ids,
            np.uint64(1) << (set_ids % PAGE_SIZE).astype(np.uint64),
        )
        self.starts = np.searchsorted(
            self.entries, np.arange(len(self.shingles) + 1) * self.page_count
        )
        self.pages = (self.entries % self.page_count).tolist()

    def search(
        self, query: np.ndarray, min_overlap: int, among: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of sets that share at least ``min_overlap`` shingles with ``query``.

        Only the first ``among`` sets are searched.
        """
        list_ids = _find_positions(self.shingles, query)
        overlaps = np.zeros((self.page_count, PAGE_SIZE), np.int64)
        if len(list_ids) >= min_overlap:
            list_ids = list_ids[np.argsort(-self.lengths[list_ids])]
            long_count = min(
                int(
                    min_overlap
                    / (LONG_LIST_COEFFICIENT * math.log2(self.lengths[list_ids[0]]) + 1)
                ),
                min_overlap - 1,
            )
            long_offsets = list_ids[:long_count] * self.page_count
            short_ids = list_ids[long_count:]
            for page, entries in self._merge_skip(short_ids, min_overlap - long_count):
                if page * PAGE_SIZE >= among:
                    break
                overlaps[page] = self._tally(entries)
                if overlaps[page].max() + long_count >= min_overlap:
                    overlaps[page] += self._tally(
                        _find_positions(self.entries, long_offsets + page)
                    )
        set_ids = np.flatnonzero(overlaps.ravel()[:among] >= min_overlap)
        return set_ids, overlaps.ravel()[set_ids]

    def _merge_skip(
        self, list_ids: np.ndarray, min_lists: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield each page found in at least ``min_lists`` of the given lists, in ascending order, with its entries.

        If the smallest page is in too few lists, no page before the head of the ``min_lists``-th list can
        qualify, so the preceding lists skip forward to that page.
        """
        pages = self.pages
        spans = zip(self.starts[list_ids].tolist(), self.starts[list_ids + 1].tolist())
        heap = sorted((pages[start], start, end) for start, end in spans)
        while len(heap) >= min_lists:
            page = heap[0][0]
            popped = [heapq.heappop(heap) for _ in range(min_lists - 1)]
            if (next_page := heap[0][0]) == page:
                while heap and heap[0][0] == page:
                    popped.append(heapq.heappop(heap))
                yield page, [entry for _, entry, _ in popped]
                next_page += 1
            for _, entry, end in popped:
                if (entry := bisect_left(pages, next_page, entry, end)) < end:
                    heapq.heappush(heap, (pages[entry], entry, end))

    def _tally(self, entries: Sequence[int]) -> np.ndarray:
        """Count how many of ``entries`` contain each set in a page."""
        bits = np.unpackbits(self.masks[entries].view(np.uint8), bitorder="little")
        return bits.reshape(-1, PAGE_SIZE).sum(axis=0, dtype=np.int32)


def _find_positions(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of ``targets`` in ``sorted_values``, skipping any that are missing."""
    positions = np.searchsorted(sorted_values, targets, "right") - 1
    return positions[sorted_values[positions] == targets]
