"""T-occurrence search with DivideSkip: find the sets that appear in at least T of a query's posting lists.

The algorithm is from Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches"
(ICDE 2008). The L longest lists are set aside, and the short lists are merged with a heap, skipping entries that cannot
occur T - L times. The remaining candidates are probed in the long lists by binary search.

Here each list entry is a bitmap over a page of consecutive sets. Near-duplicates appear in almost all the same lists,
so they share heap operations and probes.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from txnmart.llm.arrays import find_runs

PAGE_SIZE = 256
# Cost of a binary search probe relative to a heap operation. Determines how many lists are treated as long.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token to the indices of the sets that contain it. Each set is an array of distinct tokens."""

    def __init__(self, sets: Sequence[np.ndarray]):
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        pages, page_offsets = np.divmod(
            np.repeat(np.arange(len(sets)), list(map(len, sets)))[order], PAGE_SIZE
        )
        entry_starts, entry_sizes = find_runs(tokens, pages)

        self._size = len(sets)
        self._pages = pages[entry_starts].tolist()
        self._bits = np.zeros(
            (len(entry_starts), (min(len(sets), PAGE_SIZE) + 7) // 8), np.uint8
        )
        byte_indices = (
            np.repeat(np.arange(len(entry_starts)), entry_sizes) * self._bits.shape[1]
            + page_offsets // 8
        )
        np.add.at(
            self._bits.ravel(),
            byte_indices,
            (0x80 >> page_offsets % 8).astype(np.uint8),
        )
        self._starts, lengths = find_runs(tokens[entry_starts])
        self._ends = self._starts + lengths
        self._tokens = tokens[entry_starts[self._starts]]
        self._holders = np.add.reduceat(entry_sizes, self._starts)
        self._list_and_page = (
            np.repeat(np.arange(len(lengths)), lengths) << 32 | pages[entry_starts]
        )

    def search(
        self, query: np.ndarray, threshold: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and overlaps of ``eligible`` sets sharing at least ``threshold`` tokens with the query."""
        overlaps = np.zeros(self._size, np.int64)
        list_ids = _find_in_sorted(self._tokens, query)
        if len(list_ids) >= threshold:
            list_ids = list_ids[np.argsort(-self._holders[list_ids])]
            num_long = min(
                int(threshold / (_PROBE_COST * log2(self._holders[list_ids[0]]) + 1)),
                threshold - 1,
            )
            long_lists = np.sort(list_ids[:num_long])
            short_lists = list_ids[num_long:]
            for page, entries in self._merge_skip(short_lists, threshold - num_long):
                page_slice = slice(
                    page * PAGE_SIZE, min((page + 1) * PAGE_SIZE, self._size)
                )
                counts = self._count(entries, page_slice)
                if (eligible[page_slice] & (counts >= threshold - num_long)).any():
                    overlaps[page_slice] = counts + self._count(
                        _find_in_sorted(self._list_and_page, long_lists << 32 | page),
                        page_slice,
                    )
        matches = np.flatnonzero(eligible & (overlaps >= threshold))
        return matches, overlaps[matches]

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield each page that appears in at least ``threshold`` of the lists, along with its entries in them."""
        pages = self._pages
        heap = [
            (pages[pos], pos, end)
            for pos, end in zip(
                self._starts[list_ids].tolist(), self._ends[list_ids].tolist()
            )
        ]
        heapify(heap)
        while len(heap) >= threshold:
            page, popped = heap[0][0], []
            while heap and heap[0][0] == page:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                yield page, [pos for _, pos, _ in popped]
                page += 1
            else:
                # Skip ahead: no page before the head of the next list can appear in enough lists.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                page = heap[0][0]
            for _, pos, end in popped:
                if (pos := bisect_left(pages, page, pos, end)) < end:
                    heappush(heap, (pages[pos], pos, end))

    def _count(self, entries: Sequence[int], page_slice: slice) -> np.ndarray:
        """Count, for each set in a page, how many of the entries have its bit set."""
        return np.unpackbits(
            self._bits[entries], axis=1, count=page_slice.stop - page_slice.start
        ).sum(axis=0, dtype=np.int32)


def _find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Binary search for the targets and return the positions of those that are present."""
    positions = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return positions[sorted_values[positions] == targets]
