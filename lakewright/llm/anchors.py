"""Minimizer-based partitioning that co-locates text so every duplicate window can be found.

A window's anchor is the minimum hash of its shorter, fixed-length substrings (a minimizer; Roberts
et al. 2004). Identical windows have the same anchor, and adjacent windows usually share one, forming
a run. A run whose anchor appears in no other document cannot contain a duplicate. All other runs
are routed by the position of their anchor's first occurrence, so a long shared passage is shuffled
as a unit. Hash collisions only increase the amount of text shuffled.

A run is represented by the ``start`` offset of its first window and its window ``count``. Runs are
shuffled as one row of array columns per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakewright.llm import arrays
from lakewright.llm.workers import pack_by_bucket, rebatch

ANCHORED_SCHEMA = "bucket int, doc_id array<long>, start array<int>, count array<short>, tag array<int>"
ROUTED_SCHEMA = "bucket int, doc_id array<long>, start array<int>, count array<short>, route array<int>"
CANDIDATE_SCHEMA = (
    "doc_id long, start array<int>, count array<int>, route array<int>, symbols long"
)

BATCH_BYTES = 8 << 20
CHUNK_BYTES = 1 << 15
MAX_WINDOWS = 1024


@dataclass(frozen=True)
class RoutingConfig:
    """Duplicate window length, plus load-balancing limits that do not affect the result.

    Attributes:
        batch_crowd: Hot-key threshold. An anchor with more occurrences than this in one batch is
            resolved within that batch first.
        anchor_bytes: An anchor covering more text than this is split across multiple routes.
        bucket_symbols: Approximate amount of text to merge at a time.
    """

    window: int = 50
    batch_crowd: int = 32
    anchor_bytes: int = 1 << 16
    bucket_symbols: int = 1 << 19

    @property
    def coarse_anchor(self) -> int:
        """Anchor length short enough to yield few anchors, yet rarely shared by unrelated texts."""
        return max(self.window // 2 - 1, 1)

    @property
    def fine_anchor(self) -> int:
        """Anchor length long enough that few distinct windows can share an anchor."""
        return max(self.window - 4, 1)


def is_split(routes: np.ndarray) -> np.ndarray:
    """Return a mask of the routes that receive only a subset of their anchors' occurrences."""
    return routes & 1 == 1


def _window_min_hashes(
    words: np.ndarray, window_len: int, anchor_len: int
) -> np.ndarray:
    """Compute the minimizer of each full window, given the 64-bit word at every byte offset."""
    words = (words << np.uint64(8 * max(8 - anchor_len, 0))) * arrays.GOLDEN_RATIO_64
    words ^= words >> np.uint64(32)
    hashes = np.zeros(len(words) - anchor_len + 1, np.uint64)
    for offset in (*range(0, anchor_len - 8, 8), max(anchor_len - 8, 0)):
        hashes += words[offset : offset + len(hashes)]
        hashes *= arrays.GOLDEN_RATIO_64
    width = 1
    target_width = window_len - anchor_len + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def find_anchor_runs(
    content: np.ndarray, offsets: np.ndarray, window_len: int, anchor_len: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group windows into runs by anchor. Return each run's text index, start, count and anchor."""
    words = arrays.eight_byte_view(content, "<")
    num_windows = max(len(content) - window_len + 1, 0)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for pos in range(0, num_windows, CHUNK_BYTES):
        minimizers = _window_min_hashes(
            words[pos : pos + CHUNK_BYTES + window_len - 1], window_len, anchor_len
        )
        is_start = arrays.changes(minimizers)
        is_start[
            offsets[slice(*np.searchsorted(offsets, (pos, pos + len(minimizers))))]
            - pos
        ] = True
        run_starts = np.flatnonzero(is_start)
        starts.append(pos + run_starts)
        anchors.append(arrays.mix64(minimizers[run_starts]))
    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)
    text_idx = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets))
    )
    count = (
        np.minimum(
            np.append(start[1:], num_windows), offsets[text_idx + 1] - window_len + 1
        )
        - start
    )
    is_valid = count > 0
    return (
        text_idx[is_valid],
        (start - offsets[text_idx])[is_valid],
        count[is_valid],
        anchor[is_valid],
    )


def split_long_runs(
    start: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs longer than ``MAX_WINDOWS``. Return each part's run index, start and count."""
    num_parts = -(-np.maximum(count, 0).astype(np.int64) // MAX_WINDOWS)
    run_idx = np.repeat(np.arange(len(start)), num_parts)
    offset = MAX_WINDOWS * arrays.concat_ranges(np.zeros_like(num_parts), num_parts)
    return (
        run_idx,
        start[run_idx] + offset,
        np.minimum(count[run_idx] - offset, MAX_WINDOWS),
    )


def _joined(
    start: np.ndarray, count: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge contiguous runs with equal keys. Return each merged run's first index and count."""
    is_start = arrays.changes(*keys)
    is_start[1:] |= start[1:] != start[:-1] + count[:-1]
    first_idx = np.flatnonzero(is_start)
    return first_idx, np.add.reduceat(count, first_idx, dtype=np.int32)


def _pack_runs_by_bucket(
    bucket: np.ndarray,
    doc_id: np.ndarray,
    start: np.ndarray,
    count: np.ndarray,
    **extra_cols: np.ndarray,
) -> pa.RecordBatch:
    int32_cols = {name: values.astype(np.int32) for name, values in extra_cols.items()}
    start = start.astype(np.int32)
    count = count.astype(np.int16)
    return pack_by_bucket(bucket, doc_id=doc_id, start=start, count=count, **int32_cols)


def _flatten_list_columns(rows: pa.Table) -> list[np.ndarray]:
    return [arrays.flatten_lists(column)[0] for column in rows.columns[1:]]


def _hash_position(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    block_idx = (start // MAX_WINDOWS).astype(np.uint64)
    return arrays.mix64(doc_id.astype(np.uint64) * arrays.GOLDEN_RATIO_64 + block_idx)


def deal_anchors(
    routing: RoutingConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract runs from batches of ``doc_id`` and ``text``, and hash-partition them by anchor.

    Runs with hot anchors are grouped under a synthetic per-batch anchor. A zero-length sentinel run
    is emitted for each affected anchor to signal that its bucket is missing some occurrences.
    """
    for docs in rebatch(batches, "text", BATCH_BYTES):
        content, offsets = arrays.flatten_bytes(docs["text"])
        text_idx, start, count, anchor = find_anchor_runs(
            content, offsets, routing.window, routing.coarse_anchor
        )
        if not len(text_idx):
            continue
        doc_ids, sorted_anchors, max_freq = (
            np.asarray(docs["doc_id"]),
            np.sort(anchor),
            routing.batch_crowd,
        )
        hot_anchors = sorted_anchors[max_freq:][
            sorted_anchors[max_freq:] == sorted_anchors[:-max_freq]
        ]
        hot_anchors = np.append(
            hot_anchors[arrays.changes(hot_anchors)], sorted_anchors.sum(keepdims=True)
        )
        hot_anchors[-1:] += _hash_position(doc_ids[:1], start[:1])
        anchor[np.asarray(pc.is_in(anchor, pa.array(hot_anchors)))] = hot_anchors[-1]

        first_idx, count = _joined(start, count, text_idx, anchor)
        run_idx, start, count = split_long_runs(start[first_idx], count)
        source_idx, sentinels = first_idx[run_idx], np.zeros(len(hot_anchors), np.int64)
        anchor = np.append(anchor[source_idx], hot_anchors)
        columns = (
            np.append(col, sentinels)
            for col in (doc_ids[text_idx[source_idx]], start, count)
        )
        yield _pack_runs_by_bucket(
            (anchor >> np.uint64(32)) % np.uint64(buckets), *columns, tag=anchor
        )


def route_shared(routing: RoutingConfig, buckets: int, rows: pa.Table) -> pa.Table:
    """Assign routes to one bucket's runs with shared anchors, and repartition them by document."""
    doc_id, start, count, tag = _flatten_list_columns(rows)
    order = arrays.stable_argsort(tag.view(np.uint32))
    is_start = arrays.changes(tag[order])
    is_repeated = ~(is_start & np.append(is_start[1:], True))
    doc_id, start, count = (col[order[is_repeated]] for col in (doc_id, start, count))
    group_starts, group_sizes = arrays.runs(is_start[is_repeated])

    def agg_over_anchor(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(ufunc.reduceat(values, group_starts), group_sizes)

    first_doc = agg_over_anchor(np.minimum, np.where(count > 0, doc_id, 2**63 - 1))
    first_start = agg_over_anchor(
        np.minimum, np.where(doc_id == first_doc, start, 2**31 - 1)
    )
    total_bytes = agg_over_anchor(np.add, count.astype(np.int64) + routing.window)
    # Round up to a power of two so adjacent anchors split the same way and passages stay intact.
    num_splits = np.exp2(
        np.ceil(np.log2(np.maximum(total_bytes / routing.anchor_bytes, 1)))
    ).astype(np.uint64)
    is_hot = agg_over_anchor(np.minimum, count) == 0
    route = arrays.mix64(
        _hash_position(first_doc, first_start)
        + _hash_position(doc_id, start) % num_splits
    )
    route = route << np.uint64(1) | (is_hot | (num_splits > 1))
    is_shared = (count > 0) & (
        is_hot | (agg_over_anchor(np.maximum, doc_id) > first_doc)
    )

    doc_id, start, count, route = (
        col[is_shared] for col in (doc_id, start, count, route)
    )
    bucket = arrays.mix64(doc_id.astype(np.uint64)) % np.uint64(buckets)
    return pa.table(_pack_runs_by_bucket(bucket, doc_id, start, count, route=route))


def join_into_passages(routing: RoutingConfig, rows: pa.Table) -> pa.Table:
    """Merge contiguous runs with the same route into passages, returning one row per document."""
    doc_id, start, count, route = _flatten_list_columns(rows)
    order = np.lexsort((start, doc_id))
    order = order[
        arrays.changes(doc_id[order], start[order], count[order], route[order])
    ]
    first_idx, count = _joined(start[order], count[order], doc_id[order], route[order])
    doc_id, start, route = (col[order[first_idx]] for col in (doc_id, start, route))
    doc_starts = np.flatnonzero(arrays.changes(doc_id))
    list_cols = (
        arrays.list_array(col, np.append(doc_starts, len(col)))
        for col in (start, count, route)
    )
    symbol_counts = np.add.reduceat(count.astype(np.int64) + routing.window, doc_starts)
    return pa.table(
        [doc_id[doc_starts], *list_cols, symbol_counts],
        ["doc_id", "start", "count", "route", "symbols"],
    )
