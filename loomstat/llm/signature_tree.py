"""Signature trees over blocks of token sets, and a dual-tree traversal that finds all similar pairs."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from loomstat.llm.ragged import lengths_to_offsets
from loomstat.operators.batches import row_slices

FAN_OUT = 4


@dataclass(frozen=True)
class Level:
    """The nodes at one depth. Each stores the bitwise OR of its subtree's token bitmaps and their set size range."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.smallest)

    def parents(self) -> "Level":
        """Build the parent level, in which the children of node i start at index ``FAN_OUT * i``."""
        child_starts = np.arange(0, len(self), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_starts),
            np.minimum.reduceat(self.smallest, child_starts),
            np.maximum.reduceat(self.largest, child_starts),
        )


@dataclass(frozen=True)
class SignatureTree:
    """A tree of token bitmaps. ``levels`` runs from the leaves to the root; ``order`` maps leaves to set indices."""

    levels: list[Level]
    order: np.ndarray

    @classmethod
    def build(
        cls, tokens: np.ndarray, sizes: np.ndarray, vocabulary: np.ndarray
    ) -> "SignatureTree":
        """Build a tree from non-empty sets concatenated in ``tokens``, each sorted in ascending order.

        Each token in the sorted, non-empty ``vocabulary`` gets its own bit, so leaf bitmaps are exact. The vocabulary
        must contain every token that two compared sets can share. Leaves are sorted by their lowest token (a MinHash
        that similar sets tend to share) and then by size, which keeps the signatures of their ancestors selective.
        """
        order = np.lexsort((sizes, tokens[lengths_to_offsets(sizes)[:-1]]))
        bits = np.minimum(np.searchsorted(vocabulary, tokens), len(vocabulary) - 1)
        in_vocabulary = vocabulary[bits] == tokens
        leaves = np.repeat(np.argsort(order), sizes)[in_vocabulary]
        bits = bits[in_vocabulary]
        bitmaps = np.zeros((len(sizes), -(-len(vocabulary) // 64)), np.uint64)
        np.add.at(
            bitmaps.ravel(),
            leaves * bitmaps.shape[1] + (bits >> 6),
            1 << (bits & 63).astype(np.uint64),
        )
        levels = [Level(bitmaps, sizes[order], sizes[order])]
        while len(levels[-1]) > 1:
            levels.append(levels[-1].parents())
        return cls(levels, order)

    def level(self, height: int) -> Level:
        """Return the level at ``height`` above the leaves, clamped to the root."""
        return self.levels[min(height, len(self.levels) - 1)]


def may_be_similar(
    left: Level, right: Level, i: np.ndarray, j: np.ndarray, min_percent: int
) -> np.ndarray:
    """Check whether sets under ``left[i]`` and ``right[j]`` can reach the similarity threshold. Exact for leaves.

    The overlap is bounded by the tokens common to both signatures and by the largest set size of either node. The
    Jaccard upper bound assumes that overlap and the smallest sets that the size ranges allow.
    """
    overlap = np.bitwise_count(left.bitmaps[i] & right.bitmaps[j]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(overlap, np.minimum(left.largest[i], right.largest[j]))
    union = (
        np.maximum(left.smallest[i], overlap)
        + np.maximum(right.smallest[j], overlap)
        - overlap
    )
    return 100 * overlap >= min_percent * union


def find_similar_pairs(
    left: SignatureTree, right: SignatureTree, min_percent: int
) -> Iterator[np.ndarray]:
    """Yield all set pairs with a Jaccard similarity of at least ``min_percent``, in (2, n) batches of set indices.

    Both trees are traversed together, pruning node pairs that cannot contain a similar pair. In a self-join (the same
    tree on both sides), each pair is yielded once and self-pairs are excluded.
    """
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)

    def descend(height: int, i: np.ndarray, j: np.ndarray) -> Iterator[np.ndarray]:
        left_level = left.level(height)
        right_level = right.level(height)
        is_valid = (i < len(left_level)) & (j < len(right_level))
        if left is right:
            is_valid &= i <= j if height else i < j
        i, j = i[is_valid], j[is_valid]
        is_candidate = may_be_similar(left_level, right_level, i, j, min_percent)
        i, j = i[is_candidate], j[is_candidate]
        if height == 0:
            yield np.stack([left.order[i], right.order[j]])
            return
        for chunk in row_slices(len(i), FAN_OUT**2 * (left_level.bitmaps.shape[1] + 8)):
            children = (
                FAN_OUT * i[chunk, None] + left_offsets,
                FAN_OUT * j[chunk, None] + right_offsets,
            )
            yield from descend(height - 1, *(nodes.ravel() for nodes in children))

    roots = np.zeros(1, np.int64)
    return descend(max(len(left.levels), len(right.levels)) - 1, roots, roots)
