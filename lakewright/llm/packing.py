"""Pack documents, in order, into fixed-length training sequences.

Documents are concatenated, and dynamic programming selects the sequence boundaries with the lowest
total cost: the padding in every sequence plus a penalty for every cut inside a document. The corpus
is range-partitioned by id into blocks that are packed independently, at an overhead of less than
one sequence per block.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    floor,
    lit,
    octet_length,
    shiftright,
    xxhash64,
)

from lakewright.llm import arrays
from lakewright.llm.word_tokens import WordTokenizer
from lakewright.llm.workers import prepare_workers, rebatch
from lakewright.operators.lookups import join_dimension
from lakewright.scratch import materialize
from lakewright.sqltext import col

PIECES_SCHEMA = """doc_id long, start long, length long, token_ids {}, doc_tokens long, sequence_id long,
    offset long"""
MAX_BLOCKS = 1 << 16
SAMPLES_PER_BLOCK = 16
# Maximum amount of text a task packs per batch, regardless of block size.
BATCH_BYTES = 6 << 20

_BLOCK_SHIFT = 40


@dataclass(frozen=True)
class PackingRules:
    """Sequence length and the penalties for splitting a document, measured in padding tokens.

    Attributes:
        end_id: End-of-document token id, appended to every document.
        sentence_cut_penalty: Penalty for a cut between two sentences of a document.
        inner_cut_penalty: Penalty for a cut inside a sentence. Only sentences longer than 1/16 of
            the sequence length may be cut, at intervals of 1/128 of the sequence length.
    """

    sequence_tokens: int = 2048
    end_id: int = 1
    sentence_cut_penalty: int = 16
    inner_cut_penalty: int = 64


def find_min_cost_cuts(
    positions: np.ndarray, penalties: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the minimum-cost subset of ascending ``positions``, including the first and last.

    Consecutive cuts may be at most ``max_length`` apart. The total length is fixed, so padding is
    ``max_length`` per sequence minus a constant. A position's optimal predecessor is therefore the
    lowest-cost one in range, which a monotonic queue yields in constant time. Ties resolve to the
    latest position.
    """
    position = positions.tolist()
    penalty = penalties.tolist()
    cost = [0] * len(position)
    previous = [0] * len(position)
    min_queue = deque([0])
    for i in range(1, len(position)):
        while position[min_queue[0]] < position[i] - max_length:
            min_queue.popleft()
        best = previous[i] = min_queue[0]
        total = cost[i] = cost[best] + max_length + penalty[i]
        while cost[min_queue[-1]] >= total:
            min_queue.pop()
        min_queue.append(i)
    path = [len(position) - 1]
    while path[-1]:
        path.append(previous[path[-1]])
    return positions[path[::-1]]


def find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return every token position where a sequence may end, and the penalty for each."""
    bounds = np.concatenate([doc_offsets, sentence_ends])
    bounds.sort()
    gaps = np.diff(bounds)
    stride = max(rules.sequence_tokens // 128, 1)
    counts = np.where(
        gaps > max(rules.sequence_tokens // 16, 1), (gaps - 1) // stride, 0
    )
    inner_cuts = np.repeat(bounds[:-1], counts) + stride * arrays.concat_ranges(
        np.ones_like(counts), counts
    )
    cuts_by_type = (doc_offsets, sentence_ends, inner_cuts)
    penalties = (0, rules.sentence_cut_penalty, rules.inner_cut_penalty)
    positions, first_indices = np.unique(
        np.concatenate(cuts_by_type), return_index=True
    )
    return positions, np.repeat(penalties, list(map(len, cuts_by_type)))[first_indices]


def _pack_block(
    tokenizer: Broadcast[WordTokenizer],
    rules: PackingRules,
    as_bytes: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    num_sequences = 0
    for docs in rebatch(batches, "text", BATCH_BYTES):
        ids, offsets, sentence_ends = tokenizer.value.tokenize(docs["text"])
        ids = np.insert(ids, offsets[1:], rules.end_id)
        # Keep the end-of-document token with the document's last sentence.
        sentence_ends = sentence_ends + np.searchsorted(
            offsets[1:], sentence_ends, "right"
        )
        offsets = offsets + np.arange(len(offsets))
        cuts = find_min_cost_cuts(
            *find_candidate_cuts(offsets, sentence_ends, rules), rules.sequence_tokens
        )

        bounds = np.union1d(cuts, offsets)
        starts = bounds[:-1]
        doc_idx, seq_idx = (
            np.searchsorted(edges, starts, "right") - 1 for edges in (offsets, cuts)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].combine_chunks().take(doc_idx),
                "start": starts - offsets[doc_idx],
                "length": np.diff(bounds),
                "token_ids": (arrays.binary_array if as_bytes else arrays.list_array)(
                    ids, bounds
                ),
                "doc_tokens": np.diff(offsets)[doc_idx],
                "sequence_id": (docs["block"][0].as_py() << _BLOCK_SHIFT)
                + num_sequences
                + seq_idx,
                "offset": starts - cuts[seq_idx],
            }
        )
        num_sequences += len(cuts) - 1


def _estimate_block_bounds(docs: DataFrame, block_bytes: int) -> np.ndarray:
    """Estimate id boundaries for blocks of roughly equal size from a size-weighted sample."""
    doc_bytes = coalesce(octet_length("text"), lit(0)) + 1
    total_bytes = docs.agg(F.sum(doc_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return np.zeros(0, np.int64)
    bytes_per_sample = max(block_bytes, total_bytes / MAX_BLOCKS) / SAMPLES_PER_BLOCK
    weight = floor(
        doc_bytes / bytes_per_sample + F.col("draw") / 2.0**64 + 0.5
    ).alias("times")
    sample = (
        docs.select("place", weight)
        .filter("times > 0")
        .groupBy("place")
        .sum("times")
        .toArrow()
    )
    sampled_ids = np.sort(np.repeat(*map(np.asarray, sample.columns)))
    return sampled_ids[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK].copy()


def _assign_block(bounds: Broadcast[np.ndarray]) -> Column:
    def find_block(keys: pa.Array, hashes: pa.Array) -> pa.Array:
        first, last = (
            np.searchsorted(bounds.value, keys, side) for side in ("left", "right")
        )
        # If a skewed id spans several blocks, distribute its rows across them by hash.
        return pa.array(first + np.asarray(hashes) % (last - first + 1), pa.int32())

    return arrow_udf(find_block, "int")("place", "draw")


def pack_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    rules: PackingRules = PackingRules(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_bytes: int = 3 << 20,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them in id order, using a single shuffle.

    Returns one row per document piece, with ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``token_ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    Other input columns are dropped. Sequence ids increase in document order but have gaps between
    blocks; ``number_sequences`` makes them consecutive. The result is independent of the input's
    partitioning. With ``as_bytes``, token ids are encoded as little-endian 32-bit integers, the
    format a training job memory-maps.

    A null or empty text yields only the end-of-document token, and a long text spans multiple
    sequences. Every row is packed, including duplicates. Rows with the same id are adjacent and
    ordered by a hash of their text, and null ids sort last. Empty input produces empty output.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = docs.select(
        col(doc_id).cast("long").alias("doc_id"), col(text).alias("text")
    )
    rows = rows.withColumns(
        {
            "place": coalesce("doc_id", lit(2**63 - 1)),
            "draw": xxhash64("doc_id", "text"),
        }
    )
    bounds = _estimate_block_bounds(rows, block_bytes)
    broadcast = spark.sparkContext.broadcast
    pack_partition = partial(_pack_block, broadcast(tokenizer), rules, as_bytes)
    return (
        rows.withColumn(
            "block", _assign_block(broadcast(bounds)) if len(bounds) else lit(0)
        )
        .repartitionById(len(bounds) + 1, F.col("block"))
        .sortWithinPartitions("place", "draw")
        .mapInArrow(
            pack_partition, PIECES_SCHEMA.format("binary" if as_bytes else "array<int>")
        )
    )


def number_sequences(pieces: DataFrame) -> DataFrame:
    """Renumber the ``sequence_id`` of packed pieces consecutively from 0, preserving order."""
    pieces = materialize(
        pieces.withColumn("_block", shiftright("sequence_id", _BLOCK_SHIFT))
    )
    local_id = F.col("sequence_id").bitwiseAND((1 << _BLOCK_SHIFT) - 1)
    # There is one row per block, so the unpartitioned window handles at most about MAX_BLOCKS rows.
    sizes = pieces.groupBy("_block").agg((F.max(local_id) + 1).alias("size"))
    start_id = F.sum("size").over(Window.orderBy("_block")) - F.col("size")
    block_offsets = materialize(sizes.select("_block", start_id.alias("_first")))
    renumbered = join_dimension(pieces, block_offsets, ["_block"], "inner").withColumn(
        "sequence_id", F.col("_first") + local_id
    )
    return renumbered.drop("_block", "_first")
