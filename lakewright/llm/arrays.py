"""NumPy utilities for ragged arrays: strings or lists stored as one flat array plus offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and its odd increment.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag rows that differ from the previous row in any column. The first row is always true."""
    is_changed = np.zeros(len(columns[0]), bool)
    is_changed[:1] = True
    for column in columns:
        is_changed[1:] |= column[1:] != column[:-1]
    return is_changed


def runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs that begin where ``is_start`` is true."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative keys. Key and index must pack into 64 bits."""
    index_bits = np.uint64(max(len(keys) - 1, 0).bit_length())
    packed = keys.astype(np.uint64) << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (np.uint64(1) << index_bits) - np.uint64(1)
    return packed.view(np.int64)


def bounded_slices(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Group consecutive items into slices with a total size of at most ``max_size``.

    An item larger than ``max_size`` gets its own slice.
    """
    offsets = lengths_to_offsets(sizes)
    slices = []
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        slices.append(slice(start, end))
        start = end
    return slices


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into a byte array and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, content = values.buffers()
    if not len(values) or content is None:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into a value array and offsets, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return np.asarray(lists.flatten()), lengths_to_offsets(
        np.asarray(lists.value_lengths().fill_null(0))
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``items``, split at the item offsets."""
    byte_offsets = pa.array(offsets * items.itemsize, pa.int32()).buffers()[1]
    buffers = [
        None,
        byte_offsets,
        pa.py_buffer(np.ascontiguousarray(items).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``items`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def eight_byte_view(content: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a sliding view with one uint64 per byte offset, zero-padded at the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values ^= values >> np.uint64(27)
    values *= _MIX_SECOND
    values ^= values >> np.uint64(31)
    return values


def hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    words = eight_byte_view(content, "<")
    hashes = mix64(words[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        block_counts = (lengths[long_idx] - 1) // 8
        block_offsets = 8 * concat_ranges(np.ones_like(block_counts), block_counts)
        block_sizes = np.minimum(
            np.repeat(lengths[long_idx], block_counts) - block_offsets, 8
        )
        blocks = (
            words[np.repeat(starts[long_idx], block_counts) + block_offsets]
            & _LOW_BYTES[block_sizes]
        )
        blocks = mix64(mix64(blocks) + block_offsets.astype(np.uint64))
        hashes[long_idx] += np.add.reduceat(
            blocks, lengths_to_offsets(block_counts)[:-1]
        )
    return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64


def is_white_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (content == 32) | (content - np.uint8(9) < 5)


def word_spans(
    is_word_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of every word, and each text's offset into those arrays."""
    is_continuation = np.zeros(len(is_word_byte) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    return starts, ends - starts, np.searchsorted(starts, offsets)


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component.

    ``adjacency`` must be a symmetric boolean matrix.
    """
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
