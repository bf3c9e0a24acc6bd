"""Per-shard suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), and repeated substring search."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from loomstat.llm.ragged import lengths_to_offsets, ragged_range
from loomstat.operators.batches import row_slices


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions of ``data``, sorted by the first ``depth`` bytes of each suffix.

    Only S-type suffixes (smaller than their successors) are sorted directly, at the end of their first byte's bucket.
    L-type suffixes sort after their successors, so one scan of the buckets places them by induced sorting.
    """
    is_s_type = _s_type_mask(data)
    bounds = lengths_to_offsets(np.bincount(data, minlength=256))
    s_type_suffixes = _sort_suffixes_directly(data, np.flatnonzero(is_s_type), depth)
    s_type_counts = np.bincount(data[s_type_suffixes], minlength=256)
    s_type_starts = bounds[1:] - s_type_counts
    order = np.empty(len(data), np.int64)
    order[np.repeat(s_type_starts, s_type_counts) + ragged_range(s_type_counts)] = (
        s_type_suffixes
    )
    bucket_heads = bounds[:-1].copy()

    def induce_from(successors: np.ndarray) -> None:
        predecessors = successors[successors > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        counts = np.bincount(data[predecessors], minlength=256)
        order[np.repeat(bucket_heads, counts) + ragged_range(counts)] = predecessors
        bucket_heads[:] += counts

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bounds)):
        scan_start = bounds[byte]
        # A run of this byte appends to the bucket currently being scanned.
        while scan_start < (scan_end := bucket_heads[byte]):
            induce_from(order[scan_start:scan_end])
            scan_start = scan_end
        induce_from(order[s_type_starts[byte] : bounds[byte + 1]])
    return order


def common_prefix_lengths(
    data: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes in ``order``, capped at ``depth`` bytes."""
    prefixes = _prefixes(data, depth)
    lengths = np.empty(max(len(order) - 1, 0), np.int64)
    for chunk in row_slices(len(lengths), depth):
        rows = prefixes[order[chunk.start : chunk.stop + 1]]
        is_mismatch = rows[1:] != rows[:-1]
        first_mismatch = is_mismatch.argmax(axis=1)
        lengths[chunk] = np.where(
            is_mismatch[np.arange(len(first_mismatch)), first_mismatch],
            first_mismatch,
            depth,
        )
    return np.minimum(lengths, len(data) - np.maximum(order[1:], order[:-1]))


def repeated_starts(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Flag the start of each repeated ``length``-byte substring. Matches never cross text boundaries (``offsets``)."""
    sizes = np.diff(offsets)
    order = build_suffix_array(data, length)
    order = order[(np.repeat(sizes, sizes) - ragged_range(sizes) >= length)[order]]
    matches = np.flatnonzero(common_prefix_lengths(data, order, length) == length)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[order[matches]] = is_repeated[order[matches + 1]] = True
    return is_repeated


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than their successors): those whose leading run is followed by a higher byte."""
    run_ends = np.flatnonzero(data[1:] != data[:-1])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)


def _sort_suffixes_directly(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    keys = pa.py_buffer(np.ascontiguousarray(_prefixes(data, depth)[positions]))
    return positions[
        pc.sort_indices(
            pa.Array.from_buffers(pa.binary(depth), len(positions), [None, keys])
        ).to_numpy()
    ]
