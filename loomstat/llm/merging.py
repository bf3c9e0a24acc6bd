"""Vectorised byte-pair encoding (BPE) merges over batches of symbol sequences."""

import heapq
from array import array
from dataclasses import dataclass

import numpy as np
import pandas as pd

from loomstat.llm.ragged import lengths_to_offsets

NO_MERGE = np.iinfo(np.int32).max

# Each round copies a whole sequence to merge one pair, so the rare sequences above this length use a heap instead.
MAX_ROUND_SYMBOLS = 256
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class MergeTable:
    """Maps symbol ``pairs`` to merge ``ranks`` and merged symbols (``products``), with a final no-merge sentinel."""

    pairs: pd.Index
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int, int]]) -> "MergeTable":
        """Build a table from (left symbol, right symbol, rank, merged symbol) entries. Lower ranks merge first."""
        left, right, ranks, merged_symbols = np.array(merges, np.int64).reshape(-1, 4).T
        return cls(
            pd.Index(left << _POSITION_BITS | right),
            np.append(ranks, NO_MERGE),
            np.append(merged_symbols, -1),
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the table index of each pair, or -1 if it has no merge."""
        return self.pairs.get_indexer(left << _POSITION_BITS | right)

    def count_survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each non-empty sequence's length after merging pairs, lowest rank first and leftmost on ties."""
        counts = lengths.copy()
        offsets = lengths_to_offsets(lengths)
        is_long = lengths > MAX_ROUND_SYMBOLS
        counts[~is_long] = self._merge_in_rounds(
            symbols[np.repeat(~is_long, lengths)], lengths[~is_long]
        )
        if is_long.any():
            merges = dict(
                zip(
                    self.pairs.tolist(),
                    zip(self.ranks.tolist(), self.products.tolist()),
                )
            )
            for index in np.flatnonzero(is_long):
                sequence = symbols[offsets[index] : offsets[index + 1]]
                counts[index] = _merge_from_heap(array("q", sequence.tobytes()), merges)
        return counts

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge each sequence's lowest-rank pair per round, dropping finished sequences. Return the final lengths."""
        counts = lengths.copy()
        active = np.arange(len(lengths))
        entries = self.find(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            entries[offsets[1:] - 1] = -1
            best = np.minimum.reduceat(
                self.ranks[entries] << _POSITION_BITS | np.arange(len(symbols)),
                offsets[:-1],
            )
            has_merge = best >> _POSITION_BITS != NO_MERGE
            positions = best[has_merge] & _POSITION_MASK
            symbols[positions] = self.products[entries[positions]]

            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            entries = entries[keep_mask]
            active = active[has_merge]
            lengths = lengths[has_merge] - 1
            counts[active] = lengths

            positions += lengths_to_offsets(lengths)[:-1] - offsets[:-1][has_merge]
            changed = np.concatenate([positions - 1, positions])
            entries[changed] = self.find(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )
        return counts


def _merge_from_heap(symbols: array, merges: dict[int, tuple[int, int]]) -> int:
    """Apply BPE merges to one long sequence in O(n log n) time and return its final length."""
    count = end = len(symbols)
    prev_pos = array("q", range(-1, end))
    next_pos = array("q", range(1, end + 1))

    def find_merge(pos: int) -> tuple[int, int] | None:
        return (
            merges.get(symbols[pos] << _POSITION_BITS | symbols[next_pos[pos]])
            if next_pos[pos] < end
            else None
        )

    heap = [
        merge[0] << _POSITION_BITS | pos
        for pos in range(end)
        if (merge := find_merge(pos))
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 1 << _POSITION_BITS)
        if (merge := find_merge(pos)) and merge[0] == rank:
            removed_pos = next_pos[pos]
            symbols[pos], next_pos[pos], next_pos[removed_pos] = (
                merge[1],
                next_pos[removed_pos],
                end,
            )
            prev_pos[next_pos[pos]] = pos
            count -= 1
            for changed in (prev_pos[pos], pos):
                if changed >= 0 and (merge := find_merge(changed)):
                    heapq.heappush(heap, merge[0] << _POSITION_BITS | changed)
    return count
