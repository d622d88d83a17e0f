"""Exact substring deduplication across documents by merging Burrows-Wheeler transforms (BWTs).

1. ``anchors`` routes every candidate passage so that identical windows are assigned to the same
   bucket.
2. Each task sorts the suffixes of its own passages and sends one BWT shard to each bucket.
3. Each bucket merges its shards. An interval of rows whose common prefix is at least one window
   long represents one repeated string. All occurrences outside the document with the lowest ID are
   removed.
4. To handle skew, text that is too frequent for one bucket is split across several. The first
   occurrences in each of those buckets are rerouted, keyed on nearly the whole window, and merged
   in a second pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    collect_set,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)

from lakewright.llm import anchors, arrays, bwt
from lakewright.llm.anchors import RoutingConfig
from lakewright.llm.frames import heavy_step, let, join_results
from lakewright.llm.workers import apply_per_bucket, prepare_workers, rebatch
from lakewright.scratch import materialize
from lakewright.sqltext import col

BYTES_PER_ANCHOR_BUCKET = 12 << 20
# Per-anchor budget shared by all batches: with more batches, each may send fewer occurrences.
OCCURRENCES_PER_ANCHOR = 1 << 21

_SHARD_SCHEMA = """bucket int, transform binary, doc_id array<long>, version array<long>, start array<int>,
    length array<int>, split array<boolean>"""
# Each row is a span to remove or, if content is set, an unresolved passage for the second pass.
_MERGE_RESULT_SCHEMA = "doc_id long, version long, start int, end int, content binary"


class _Passages(NamedTuple):
    """Byte spans in a batch, each with its document, offset in that document and routing key."""

    at: np.ndarray
    length: np.ndarray
    doc_id: np.ndarray
    version: np.ndarray
    start: np.ndarray
    route: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    routing: RoutingConfig = RoutingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every window of UTF-8 bytes that also occurs in a document with a lower ID.

    Windows are matched on the original text and never cross document boundaries. Adds
    ``removed_spans`` (maximal byte ranges with ``start`` and exclusive ``end``), ``kept_bytes``
    (the remaining bytes, concatenated) and ``kept_text`` (the remaining text, excluding partially
    removed characters).

    Null text stays null and has empty ``kept_bytes``. Text shorter than one window is unchanged,
    and repeats within a single document are preserved. Rows with the same ID are not deduplicated
    against each other, so duplicate rows get identical results. Rows with a null ID are left
    unchanged and do not affect other rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    join_keys = {"doc_id": col(id_col).cast("long"), "version": xxhash64(col(text_col))}
    keyed_df = docs.select(
        *(key.alias(name) for name, key in join_keys.items()),
        col(text_col).alias("text"),
    )
    keyed_df = keyed_df.filter(
        F.col("doc_id").isNotNull() & (octet_length("text") >= routing.window)
    )
    with heavy_step(spark) as step:
        candidates_df = materialize(_find_candidate_passages(keyed_df, routing))
        joined_df = keyed_df.join(
            candidates_df.drop("symbols").hint("shuffle_hash"), "doc_id"
        )
        first_pass_df = materialize(
            _build_and_merge_shards(
                joined_df,
                _extract_candidate_passages,
                _collect_sum(candidates_df, "symbols"),
                routing,
            )
        )

        unresolved_df = first_pass_df.filter("content IS NOT NULL")
        # A fine anchor covers about three windows, and each of its passages stores a full window.
        num_windows = _collect_sum(unresolved_df, f"end - start - {routing.window - 1}")
        second_pass_df = _build_and_merge_shards(
            unresolved_df,
            _split_unresolved_passages,
            num_windows * routing.window // 3,
            routing,
        )
        spans_df = (
            first_pass_df.filter("content IS NULL")
            .union(second_pass_df)
            .groupBy(*join_keys)
            .agg(collect_set(struct("start", "end")).alias("spans"))
            .withColumn("spans", _merge_spans(F.col("spans")))
        )
        results_df = step.keep(materialize(spans_df))
    return join_results(
        docs,
        results_df,
        join_keys,
        lambda result: _remove_spans(col(text_col), result["spans"]),
    )


def _collect_sum(df: DataFrame, expr: str) -> int:
    return df.agg(F.sum(F.expr(expr))).first()[0] or 0


def _find_candidate_passages(docs: DataFrame, routing: RoutingConfig) -> DataFrame:
    num_buckets = max(
        math.ceil(_collect_sum(docs, "octet_length(text)") / BYTES_PER_ANCHOR_BUCKET),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    max_per_batch = min(
        routing.batch_crowd, max(OCCURRENCES_PER_ANCHOR // num_buckets, 1)
    )
    partition_anchors = partial(
        anchors.deal_anchors, replace(routing, batch_crowd=max_per_batch), num_buckets
    )
    route_anchors = partial(anchors.route_shared, routing, num_buckets)
    # Hot anchors are detected per batch, so row order must be deterministic across task retries.
    sorted_df = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    anchored_df = sorted_df.mapInArrow(partition_anchors, anchors.ANCHORED_SCHEMA)
    routed_df = apply_per_bucket(
        anchored_df, num_buckets, route_anchors, anchors.ROUTED_SCHEMA
    )
    return apply_per_bucket(
        routed_df,
        num_buckets,
        partial(anchors.join_into_passages, routing),
        anchors.CANDIDATE_SCHEMA,
    )


def _build_and_merge_shards(
    df: DataFrame, extract_passages: Callable, num_symbols: int, routing: RoutingConfig
) -> DataFrame:
    num_buckets = num_symbols // routing.bucket_symbols + 1

    def generate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content, passages in extract_passages(routing, batches):
            yield from _build_shards(content, passages, num_buckets)

    merge_shards = partial(_merge_bucket, routing.window)
    return apply_per_bucket(
        df.mapInArrow(generate_shards, _SHARD_SCHEMA),
        num_buckets,
        merge_shards,
        _MERGE_RESULT_SCHEMA,
    )


def _extract_candidate_passages(
    routing: RoutingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, _Passages]]:
    for batch in rebatch(batches, "text", anchors.BATCH_BYTES):
        content, offsets = arrays.flatten_bytes(batch["text"])
        (start, list_offsets), (count, _), (route, _) = (
            arrays.flatten_lists(batch[name]) for name in ("start", "count", "route")
        )
        doc_idx = np.repeat(np.arange(len(batch)), np.diff(list_offsets))
        # Texts with the same ID also get each other's candidates, which adds no false positives.
        max_windows = np.diff(offsets)[doc_idx] - routing.window + 1 - start
        run_idx, start, count = anchors.split_long_runs(
            start, np.minimum(count, max_windows)
        )
        doc_idx = doc_idx[run_idx]
        doc_keys = (np.asarray(batch[name])[doc_idx] for name in ("doc_id", "version"))
        length = count + routing.window - 1
        yield content, _Passages(
            offsets[doc_idx] + start, length, *doc_keys, start, route[run_idx]
        )


def _split_unresolved_passages(
    routing: RoutingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, _Passages]]:
    for batch in rebatch(batches, "content", anchors.BATCH_BYTES // 8):
        content, offsets = arrays.flatten_bytes(batch["content"])
        runs = anchors.find_anchor_runs(
            content, offsets, routing.window, routing.fine_anchor
        )
        run_idx, start, count = anchors.split_long_runs(*runs[1:3])
        row_idx, route = runs[0][run_idx], (runs[3][run_idx] << np.uint64(1)).astype(
            np.int32
        )
        *doc_keys, base_offset = (
            np.asarray(batch[name])[row_idx] for name in ("doc_id", "version", "start")
        )
        length = count + routing.window - 1
        yield content, _Passages(
            offsets[row_idx] + start, length, *doc_keys, base_offset + start, route
        )


def _build_shards(
    content: np.ndarray, passages: _Passages, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    bucket = (passages.route.view(np.uint32) >> 1) % num_buckets
    order = arrays.stable_argsort(bucket)
    padded_sizes = np.maximum(
        passages.length[order] + 1, bwt.MAX_SYMBOLS // bwt.MAX_SHARDS
    )
    for row_slice in arrays.bounded_slices(padded_sizes, bwt.MAX_SYMBOLS):
        chunk = _Passages(*(values[order[row_slice]] for values in passages))
        is_shard_start = arrays.changes(bucket[order[row_slice]])
        shard_offsets = np.append(np.flatnonzero(is_shard_start), len(is_shard_start))
        symbols = bwt.concat_with_terminators(content, chunk.at, chunk.length)
        transforms = bwt.transform(symbols, chunk.length, np.cumsum(is_shard_start) - 1)
        passage_metadata = {
            "doc_id": chunk.doc_id,
            "version": chunk.version,
            "start": chunk.start.astype(np.int32),
            "length": chunk.length.astype(np.int32),
            "split": anchors.is_split(chunk.route),
        }
        yield pa.record_batch(
            {
                "bucket": bucket[order[row_slice]][is_shard_start].astype(np.int32),
                "transform": arrays.binary_array(
                    transforms,
                    arrays.lengths_to_offsets(chunk.length + 1)[shard_offsets],
                ),
                **{
                    name: arrays.list_array(values, shard_offsets)
                    for name, values in passage_metadata.items()
                },
            }
        )


def _merge_bucket(window: int, shards: pa.Table) -> pa.Table:
    length, shard_offsets = arrays.flatten_lists(shards["length"])
    doc_id, version, start, is_split = (
        arrays.flatten_lists(shards[name])[0]
        for name in ("doc_id", "version", "start", "split")
    )
    symbols, suffix_starts = bwt.invert(
        *arrays.flatten_bytes(shards["transform"]), length, shard_offsets
    )
    offsets = arrays.lengths_to_offsets(length + 1)
    is_window_start = np.zeros(len(symbols), bool)
    is_window_start[arrays.concat_ranges(offsets[:-1], length - window + 1)] = True
    merged = bwt.merge(symbols, suffix_starts[is_window_start[suffix_starts]], window)

    suffix_doc_ids = np.repeat(doc_id, length + 1)[merged.starts]
    interval_starts, interval_sizes = arrays.runs(merged.common < window)
    is_duplicate = np.zeros(len(symbols), bool)
    is_duplicate[merged.starts] = suffix_doc_ids > np.repeat(
        np.minimum.reduceat(suffix_doc_ids, interval_starts), interval_sizes
    )

    def build_span_table(window_mask: np.ndarray, with_content: bool) -> pa.Table:
        run_starts, run_ends = arrays.find_true_runs(window_mask)
        passage_idx = np.searchsorted(offsets, run_starts, "right") - 1
        sizes = run_ends - run_starts + window - 1
        content = pa.nulls(len(run_starts), pa.binary())
        if with_content:
            span_bytes = symbols[arrays.concat_ranges(run_starts, sizes)] - np.uint8(1)
            content = arrays.binary_array(span_bytes, arrays.lengths_to_offsets(sizes))
        span_starts = (start[passage_idx] + run_starts - offsets[passage_idx]).astype(
            np.int32
        )
        columns = [
            doc_id[passage_idx],
            version[passage_idx],
            span_starts,
            span_starts + sizes.astype(np.int32),
            content,
        ]
        return pa.table(columns, ["doc_id", "version", "start", "end", "content"])

    is_unresolved = is_window_start & ~is_duplicate & np.repeat(is_split, length + 1)
    return pa.concat_tables(
        [build_span_table(is_duplicate, False), build_span_table(is_unresolved, True)]
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    With starts and ends sorted independently, a start after the previous end begins a new span.
    """

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return coalesce(get(starts, i) > get(ends, i - 1), lit(True))

        merged_starts = F.filter(starts, lambda _, i: has_gap_before(i))
        return zip_with(
            merged_starts, F.filter(ends, lambda _, i: has_gap_before(i + 1)), _span
        )

    sorted_bounds = _span(sort_array(spans["start"]), sort_array(spans["end"]))
    return let(
        sorted_bounds,
        lambda bounds: merge_sorted_bounds(bounds["start"], bounds["end"]),
    )


def _remove_spans(text: Column, spans: Column) -> dict[str, Column]:
    def extract_kept_parts(content: Column) -> Column:
        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], F.length(content)),
            lambda start, end: substr(content, start + 1, end - start).cast("string"),
        )

    def trim_partial_chars(part: Column) -> Column:
        trimmed = btrim(make_valid_utf8(part), lit("\N{REPLACEMENT CHARACTER}"))
        return coalesce(try_validate_utf8(part), trimmed)

    parts = let(text.cast("binary"), extract_kept_parts)
    is_unchanged = spans.isNull()
    kept_content = when(is_unchanged, coalesce(text, lit(""))).otherwise(
        array_join(parts, "")
    )
    valid_text = array_join(transform(parts, trim_partial_chars), "")
    return {
        "removed_spans": coalesce(spans, array()),
        "kept_bytes": kept_content.cast("binary"),
        "kept_text": when(is_unchanged, text).otherwise(valid_text),
    }
