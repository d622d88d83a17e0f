"""Burrows-Wheeler transform (BWT) construction, inversion and merging for sharded strings.

Each shard sorts its suffixes once, and merging never re-sorts them. Instead, it iteratively refines
an interleave of the shards' rows that preserves the order within each shard (Holt and McMillan
2014). The pass in which two adjacent rows first differ gives their longest common prefix (LCP)
(Egidi and Manzini 2017).

Byte b is encoded as symbol b + 1, and 0 is the string terminator. Bytes 254 and 255, which never
occur in UTF-8, map to the same symbol.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lakewright.llm import arrays

# Two ranks and a position must fit in 64 bits, and so must a shard, four symbols and a position.
MAX_SYMBOLS, MAX_SHARDS = 1 << 18, 1 << 14

_BYTE_LIMITS = 256 ** np.arange(8, dtype=np.uint64)


def concat_with_terminators(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Encode spans of ``content`` as symbols and concatenate them, terminating each with 0."""
    symbols = content.take(arrays.concat_ranges(starts, lengths + 1), mode="clip")
    symbols = np.minimum(symbols, 254) + np.uint8(1)
    symbols[np.cumsum(lengths + 1) - 1] = 0
    return symbols


def transform(
    symbols: np.ndarray, lengths: np.ndarray, shard_ids: np.ndarray
) -> np.ndarray:
    """Return the concatenated BWTs of consecutive shards of terminated strings.

    Suffixes are sorted by prefix doubling, and each round only sorts groups that are still tied.
    Equal suffixes keep the order of their strings.
    """
    size = len(symbols)
    suffix_lengths = np.repeat(np.cumsum(lengths + 1) - 1, lengths + 1) - np.arange(
        size
    )
    depth = 4
    keys = (arrays.eight_byte_view(symbols, ">") >> np.uint64(32)).astype(np.int64)
    short_suffixes = np.flatnonzero(suffix_lengths < depth)
    keys[short_suffixes] &= -1 << 8 * (depth - suffix_lengths[short_suffixes])
    keys |= np.repeat(shard_ids.astype(np.int64) << 32, lengths + 1)

    suffixes = np.arange(size)
    rank = np.zeros(size, np.int64)
    rows, tied = np.arange(size), np.arange(size)
    while len(rows):
        order = arrays.stable_argsort(keys)
        tied = suffixes[rows] = tied[order]
        starts, sizes = arrays.runs(arrays.changes(keys[order]))
        ranks = rank[tied] = np.repeat(rows[starts], sizes)
        unresolved = np.flatnonzero(np.repeat(sizes > 1, sizes))
        rows, tied = rows[unresolved], tied[unresolved]
        next_ranks = np.where(
            suffix_lengths[tied] < depth, tied, rank.take(tied + depth, mode="clip")
        )
        keys = ranks[unresolved] * size + next_ranks
        depth *= 2
    return symbols[suffixes - 1]


def invert(
    transforms: np.ndarray,
    row_offsets: np.ndarray,
    lengths: np.ndarray,
    string_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Invert the shards' BWTs, returning the terminated strings and each row's suffix offset.

    A shard's first rows correspond to its string terminators. Starting from those rows, the
    last-to-first (LF) mapping traverses all strings backwards at once.

    Args:
        row_offsets: Start offset of each shard in ``transforms``.
        string_offsets: Start offset of each shard in ``lengths``.
    """
    shard_keys = np.repeat(np.arange(len(row_offsets) - 1) << 8, np.diff(row_offsets))
    lf_mapping = np.empty(len(transforms), np.int32)
    lf_mapping[arrays.stable_argsort(shard_keys | transforms)] = np.arange(
        len(transforms)
    )

    longest_first = np.argsort(-lengths)
    rows = arrays.concat_ranges(row_offsets[:-1], np.diff(string_offsets))[
        longest_first
    ]
    ends = (np.cumsum(lengths + 1) - 1)[longest_first].astype(np.int32)
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max() + 1), "right"
    )
    suffix_starts = np.empty(len(transforms), np.int32)
    for step, count in enumerate(active_counts.tolist()):
        rows = rows[:count]
        suffix_starts[rows] = ends[:count] - step
        rows = lf_mapping[rows]
    symbols = np.empty_like(transforms)
    symbols[suffix_starts - 1] = transforms
    return symbols, suffix_starts


class MergedSuffixes(NamedTuple):
    """Suffix offsets in merged order, and each suffix's LCP length with its predecessor."""

    starts: np.ndarray
    common: np.ndarray


def merge(symbols: np.ndarray, starts: np.ndarray, depth: int) -> MergedSuffixes:
    """Merge the rows of several shards by the first ``depth`` symbols of their suffixes.

    ``starts`` lists the rows in shard order and forms the initial interleave, a single block.
    Each pass compares as many further symbols as fit in a machine word alongside the block id.
    Each shard's rows are already sorted within a block, so the pass only merges those runs and
    splits the block where the new symbols differ. Singleton blocks are final and skip later passes.

    Every suffix must have at least ``depth`` symbols. LCP lengths are capped at ``depth``.
    """
    words = arrays.eight_byte_view(symbols, ">")
    interleave = starts.copy()
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    slots = np.arange(len(starts), dtype=np.int32)
    is_block_start = lcp == 0
    sorted_depth = 0
    while sorted_depth < depth and len(slots):
        keys = np.cumsum(is_block_start, dtype=np.uint64)
        width = min((64 - int(keys[-1]).bit_length()) // 8, depth - sorted_depth)
        keys <<= np.uint64(8 * width)
        keys |= words[sorted_depth:][starts] >> np.uint64(64 - 8 * width)
        if np.any(keys[1:] < keys[:-1]):
            # For 64-bit keys, NumPy's stable sort is a natural merge sort that reuses sorted runs.
            order = np.argsort(keys, kind="stable")
            keys, starts = keys[order], starts[order]
            interleave[slots] = starts
        splits = np.flatnonzero(arrays.changes(keys) & ~is_block_start)
        tail_lengths = np.searchsorted(
            _BYTE_LIMITS, keys[splits] ^ keys[splits - 1], "right"
        )
        sorted_depth += width
        lcp[slots[splits]] = sorted_depth - tail_lengths
        is_block_start[splits] = True
        is_tied = ~(is_block_start & np.append(is_block_start[1:], True))
        slots = slots[is_tied]
        starts = starts[is_tied]
        is_block_start = is_block_start[is_tied]
    return MergedSuffixes(interleave, lcp)
