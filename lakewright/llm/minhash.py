"""Shingling, MinHash signatures, and pruning and exact verification of candidate pairs.

Pruning uses the BayesLSH-Lite sequential test (Satuluri and Parthasarathy, VLDB 2012).
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakewright.llm import arrays

MAX_BANDS, MAX_BAND_ROWS = 36, 16
HASHES_PER_BATCH = 32
SHINGLES_PER_BATCH = 512
# Signatures store one byte per hash, so unrelated hashes collide with this probability.
COLLISION_PROBABILITY = 1 / 256

SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, buckets array<long>, signature binary"
)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and false negative tolerance for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
        miss_probability: Upper bound on both the probability that a pair at the threshold shares
            no band and the posterior probability that a pruned pair meets the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must lie in (0, 100] and miss_probability in (0, 1)"
            )
        if self._bands_needed(1) > MAX_BANDS:
            raise ValueError("so low a similarity needs a higher miss_probability")

    def _bands_needed(self, rows: int) -> int:
        p_miss = 1 - (self.percent / 100) ** rows
        return (
            math.ceil(math.log(self.miss_probability, p_miss)) if 0 < p_miss < 1 else 1
        )

    @cached_property
    def band_rows(self) -> int:
        """Number of hashes per LSH band, maximized to reduce false positives."""
        rows = 1
        while rows < MAX_BAND_ROWS and self._bands_needed(rows + 1) <= MAX_BANDS:
            rows += 1
        return rows

    @cached_property
    def bands(self) -> int:
        """Number of LSH bands needed to satisfy ``miss_probability``."""
        return self._bands_needed(self.band_rows)

    @cached_property
    def hashes(self) -> int:
        """Signature length, rounded up to a multiple of ``HASHES_PER_BATCH``."""
        return HASHES_PER_BATCH * math.ceil(
            self.bands * self.band_rows / HASHES_PER_BATCH
        )

    @cached_property
    def least_agreements(self) -> list[int]:
        """Minimum number of matching hashes a pair needs after each batch to remain a candidate.

        With a uniform prior, m matches in n hashes give the match rate a Beta(m + 1, n - m + 1)
        posterior, whose mass above t is the probability of at most m successes in n + 1 trials
        with success probability t.
        """
        rate = 1 - (1 - self.percent / 100) * (1 - COLLISION_PROBABILITY)
        min_matches = []
        for trials in range(HASHES_PER_BATCH + 1, self.hashes + 2, HASHES_PER_BATCH):
            pmf = (
                math.comb(trials, m) * rate**m * (1 - rate) ** (trials - m)
                for m in range(trials - 1)
            )
            min_matches.append(
                sum(cdf < self.miss_probability for cdf in accumulate(pmf))
            )
        return min_matches


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``words_per_shingle`` words yields a single shingle, and a text with no words yields none.
    """
    content, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    starts, lengths, offsets = arrays.word_spans(
        ~arrays.is_white_space(content), offsets
    )
    word_hashes = arrays.mix64(arrays.hash_spans(content, starts, lengths))

    def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
        combined = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
        for step in range(size):
            combined *= arrays.GOLDEN_RATIO_64
            combined += hashes[step : step + len(combined)]
        return arrays.mix64(combined)

    shingles = hash_ngrams(word_hashes, words_per_shingle)
    sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if end - start < words_per_shingle:
            sets.append(hash_ngrams(word_hashes[start:end], max(end - start, 1)))
        else:
            sorted_shingles = np.sort(shingles[start : end - words_per_shingle + 1])
            sets.append(sorted_shingles[arrays.changes(sorted_shingles)])
    return sets


def sketch(resemblance: MinHashConfig, texts: pa.Array) -> pa.Array:
    """Compute each text's shingle count, set digest, LSH buckets and 8-bit MinHash signature."""
    sets = shingle_sets(texts, resemblance.shingle_words)
    seeds = arrays.mix64(np.arange(1, resemblance.hashes + 1, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32) | np.uint32(1)
    minima = np.full((len(sets), resemblance.hashes), 2**32 - 1, np.uint32)
    for row, shingles in zip(minima, sets):
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            batch = shingles[start : start + SHINGLES_PER_BATCH].astype(np.uint32)
            np.minimum(row, (batch[:, None] * multipliers).min(axis=0), out=row)

    bands = resemblance.bands
    offsets = np.arange(len(sets) + 1)
    buckets = np.tile(seeds[:bands], (len(sets), 1))
    for row in range(resemblance.band_rows):
        buckets = arrays.mix64(buckets + minima[:, row * bands : (row + 1) * bands])
    return arrays.struct_array(
        n_shingles=np.fromiter(map(len, sets), np.int64),
        fingerprint=pa.array(
            [hashlib.blake2b(hashes, digest_size=16).digest() for hashes in sets],
            "binary",
        ),
        buckets=arrays.list_array(buckets.view(np.int64).ravel(), offsets * bands),
        signature=arrays.binary_array(
            (minima >> 4).astype(np.uint8), offsets * resemblance.hashes
        ),
    )


def filter_candidate_pairs(
    resemblance: MinHashConfig,
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures in batches, pruning pairs once they are unlikely to meet the threshold."""
    match_counts = np.zeros(len(left), np.int64)
    for index, min_matches in enumerate(resemblance.least_agreements):
        batch = signatures[:, index * HASHES_PER_BATCH : (index + 1) * HASHES_PER_BATCH]
        match_counts += np.count_nonzero(batch[left] == batch[right], axis=1)
        keep_mask = match_counts >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        match_counts = match_counts[keep_mask]
    return left, right


def verify_candidate_pairs(
    resemblance: MinHashConfig,
    shingles: np.ndarray,
    offsets: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Filter a boolean candidate matrix to pairs whose exact Jaccard similarity is high enough."""
    sizes = np.diff(offsets)
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    # Allocate one bit for each shingle that occurs in at least two sets.
    is_shared = counts[inverse] > 1
    column = np.cumsum(counts > 1)[inverse]
    bitsets = np.zeros((len(sizes), column.max() // 64 + 1), np.uint64)
    set_index = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    column = column[is_shared]
    np.add.at(
        bitsets,
        (set_index, column // 64),
        np.uint64(1) << (column % 64).astype(np.uint64),
    )

    verified = np.zeros_like(candidates)
    for left in np.flatnonzero(candidates.any(axis=1)):
        right = np.flatnonzero(candidates[left])
        intersection = np.bitwise_count(bitsets[right] & bitsets[left]).sum(
            axis=1, dtype=np.int64
        )
        verified[left, right] = 100 * intersection >= resemblance.percent * (
            sizes[left] + sizes[right] - intersection
        )
    return verified
