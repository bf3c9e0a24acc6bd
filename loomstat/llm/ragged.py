"""Ragged array helpers that store text batches as flat NumPy arrays with offsets for vectorised processing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for the arrays derived from one slice to fit in the CPU cache.
SLICE_BYTES = 256 << 10

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

# Entry n keeps the first n bytes of a little-endian 64-bit word.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_range(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each n in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def to_list_array(
    parent_indices: np.ndarray, n_lists: int, values: pa.Array | np.ndarray
) -> pa.Array:
    """Group ``values`` into ``n_lists`` lists. ``parent_indices`` gives each value's list and must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive binary slices of about ``max_bytes`` without splitting any text. Nulls become empty values."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    slice_ids = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // max_bytes
    starts = np.flatnonzero(differs_from_previous(slice_ids)).tolist() or [0]
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:stop]


def map_slices(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> pa.Array:
    """Apply ``func``, which returns one result per text, to each slice of ``texts`` and concatenate the results."""
    return pa.concat_arrays(
        [func(text_slice) for text_slice in iter_text_slices(texts, max_bytes)]
    )


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and text offsets of a binary array. The array must not contain nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a uint64 view of the eight bytes starting at each position, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty and may overlap."""
    n_chunks = (lengths + 7) >> 3
    chunk_indices = ragged_range(n_chunks)
    last_indices = np.cumsum(n_chunks) - 1
    chunks = sliding_uint64_view(data)[np.repeat(starts, n_chunks) + 8 * chunk_indices]
    chunks[last_indices] &= BYTE_MASKS[((lengths - 1) & 7) + 1]
    prefix_sums = np.cumsum(
        mix64(chunks + (chunk_indices + 1).view(np.uint64) * GOLDEN_RATIO_64)
    )[last_indices]
    return mix64(np.diff(prefix_sums, prepend=np.uint64(0)) + lengths.astype(np.uint64))


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words. ``starts`` and ``ends`` index into ``data``, the ASCII-lowercased texts."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    owners: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split ``texts`` into words on the bytes in ``separators``, which must include the space character."""
        padded, offsets = byte_buffer(pc.binary_join_element_wise(texts, b"", b" "))
        data = padded.tobytes().lower()
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        counts = np.diff(np.searchsorted(starts, offsets))
        hashes = hash_ranges(np.frombuffer(data, np.uint8), starts, ends - starts)
        return cls(
            data,
            starts,
            ends,
            hashes,
            counts,
            np.repeat(np.arange(len(texts)), counts),
            ragged_range(counts),
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each ``width``-word shingle. A shorter text forms one shingle."""
        n_remaining = self.counts[self.owners] - self.positions
        shingle_hashes = np.zeros(len(n_remaining), np.uint64)
        for offset, factor in enumerate(
            mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
        ):
            valid_range = slice(max(len(n_remaining) - offset, 0))
            shingle_hashes[valid_range] += (
                self.hashes[offset:] * factor * (n_remaining[valid_range] > offset)
            )
        start_indices = np.flatnonzero((n_remaining >= width) | (self.positions == 0))
        return start_indices, mix64(shingle_hashes[start_indices]).view(np.int64)
