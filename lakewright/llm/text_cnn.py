"""A small convolutional text classifier in NumPy (based on Kim 2014).

Each word embedding is the sum of four rows of a hashed embedding table: two for the whole word, to
limit the effect of a single collision, and two for its prefixes, which generalise to inflected
forms. Filters of several widths are convolved over the embeddings, followed by k-max pooling
(Kalchbrenner et al. 2014), which distinguishes an isolated word from several occurrences. A
logistic output layer combines the pooled activations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakewright.llm import arrays

STEM_BYTES = (4, 6)
WORDS_PER_BATCH = 1 << 12
# Row 0 of the embedding table is reserved for the padding between texts and is always zero.
PADDING = 0
# The high bits of a hash code select its table row. The rest distinguish codes that share a row.
CODE_BITS = 31


@dataclass(frozen=True)
class CnnConfig:
    """Network architecture and training hyperparameters."""

    table_bits: int = 20
    dimensions: int = 8
    filter_widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    pooled_maxima: int = 3
    epochs: int = 3
    min_steps: int = 300
    batch_texts: int = 32
    learning_rate: float = 0.02
    table_learning_rate: float = 0.02
    seed: int = 0


class HashedWords(NamedTuple):
    """Hash codes of shape (4, positions) for left-padded texts, with the offset of each text."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, text_codes: Sequence[np.ndarray]) -> HashedWords:
        """Concatenate the hash codes of several texts into one batch."""
        return cls(
            np.hstack(text_codes),
            arrays.lengths_to_offsets([codes.shape[1] for codes in text_codes]),
        )

    def split(self) -> list[np.ndarray]:
        """Split the batch into one array of hash codes per text."""
        return np.hsplit(self.codes, self.offsets[1:-1])


def hash_words(texts: pa.Array | pa.ChunkedArray, shape: CnnConfig) -> HashedWords:
    """Split texts into lowercase alphanumeric words and hash them."""
    content, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    in_word = (
        (content >= 128) | (content - np.uint8(97) < 26) | (content - np.uint8(48) < 10)
    )
    # These UTF-8 lead bytes cover the Latin-1 symbols and the punctuation and symbol blocks.
    for lead, size in ((0xC2, 2), (0xE2, 3)):
        np.put(
            in_word,
            np.flatnonzero(content == lead)[:, None] + np.arange(size),
            False,
            "clip",
        )
    starts, lengths, text_offsets = arrays.word_spans(in_word, offsets)
    word_hashes = arrays.mix64(arrays.hash_spans(content, starts, lengths))
    stems = [
        arrays.hash_spans(content, starts, np.minimum(lengths, size))
        for size in STEM_BYTES
    ]
    features = [
        word_hashes,
        word_hashes << np.uint64(32),
        stems[0],
        stems[1] * arrays.GOLDEN_RATIO_64,
    ]

    word_counts = np.diff(text_offsets)
    padding = max(shape.filter_widths) + shape.pooled_maxima
    padded_offsets = arrays.lengths_to_offsets(word_counts + padding)
    positions = arrays.concat_ranges(padded_offsets[:-1] + padding, word_counts)
    codes = np.full((len(features), padded_offsets[-1]), PADDING, np.int32)
    for feature_codes, hashes in zip(codes, features):
        feature_codes[positions] = hashes >> np.uint64(64 - CODE_BITS)
    return HashedWords(codes, padded_offsets)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class TextCnn:
    """The network's weights, with its forward and backward passes."""

    def __init__(self, shape: CnnConfig) -> None:
        rng = np.random.default_rng(shape.seed)
        widths = np.repeat(shape.filter_widths, shape.filters_per_width)
        self.shape = shape
        self.span = max(shape.filter_widths)
        # All filters are padded to the maximum width; this mask keeps their unused taps at zero.
        self.taps = (np.arange(self.span)[:, None, None] < widths[:, None]).astype(
            np.float32
        )
        self.table = np.zeros((1 << shape.table_bits, shape.dimensions), np.float32)
        # An owned row is reserved for one code, or long texts would collide with positive features.
        self.owners = np.zeros(len(self.table), np.int32)
        self.filters = self.taps * rng.normal(
            0, 0.2, (self.span, len(widths), shape.dimensions)
        )
        self.filters = self.filters.astype(np.float32)
        self.filter_bias = np.zeros((len(widths), 1))
        self.weights = np.full((len(widths), shape.pooled_maxima), 1 / len(widths))
        self.bias = np.zeros(1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each full text, treating null as empty."""
        codes, offsets = hash_words(texts, self.shape)
        rows = self.rows_of(codes)
        pooled = np.full((len(texts), *self.weights.shape), -np.inf)
        k = self.shape.pooled_maxima
        for start in range(0, offsets[-1], WORDS_PER_BATCH):
            end = min(start + WORDS_PER_BATCH, offsets[-1])
            feature_maps = self._convolve(
                self._embed(rows[:, start : end + self.span]), end - start
            )
            batch_offsets = np.clip(offsets, start, end) - start
            for text_idx in np.flatnonzero(np.diff(batch_offsets)):
                text_maps = feature_maps[
                    :, batch_offsets[text_idx] : batch_offsets[text_idx + 1]
                ]
                candidates = np.hstack(
                    [pooled[text_idx], text_maps], dtype=text_maps.dtype
                )
                candidates.partition(-k)
                pooled[text_idx] = candidates[:, -k:]
        return self._output(np.sort(pooled))[1]

    def rows_of(self, codes: np.ndarray) -> np.ndarray:
        """Map each hash code to its embedding table row, or to padding if another code owns it."""
        rows = codes >> (CODE_BITS - self.shape.table_bits)
        owner = self.owners.take(rows)
        return np.where((owner == 0) | (owner == codes), rows, PADDING)

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        embeddings = np.zeros(
            (rows.shape[1] + self.span, self.shape.dimensions), self.table.dtype
        )
        for indices in rows:
            embeddings[: len(indices)] += self.table.take(indices, axis=0)
        return embeddings

    def _convolve(self, embeddings: np.ndarray, num_positions: int) -> np.ndarray:
        feature_maps = self.filters[0] @ embeddings[:num_positions].T
        for tap in range(1, self.span):
            feature_maps += self.filters[tap] @ embeddings[tap : tap + num_positions].T
        return feature_maps

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, _sigmoid(np.tensordot(hidden, self.weights) + self.bias)

    @property
    def dense(self) -> tuple[np.ndarray, ...]:
        """All trainable parameters except the embedding table."""
        return self.filters, self.filter_bias, self.weights, self.bias

    def gradients(
        self, words: HashedWords, labels: np.ndarray
    ) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the gradients for ``dense``, the affected embedding table rows and their gradients.
        Only the windows selected by k-max pooling contribute.
        """
        rows = self.rows_of(words.codes)
        offsets = words.offsets
        embeddings = self._embed(rows)
        feature_maps = self._convolve(embeddings, rows.shape[1])
        k = self.shape.pooled_maxima
        filter_idx = np.arange(len(feature_maps))[:, None]
        spans = zip(offsets, offsets[1:])
        top_idx = np.array(
            [a + feature_maps[:, a:b].argpartition(-k)[:, -k:] for a, b in spans]
        )
        top_idx = np.take_along_axis(
            top_idx, feature_maps[filter_idx, top_idx].argsort(), axis=2
        )
        hidden, predicted = self._output(feature_maps[filter_idx, top_idx])

        grad_logits = (predicted - labels) / len(labels)
        grad_pooled = grad_logits[:, None, None] * self.weights * (hidden > 0)
        windows = np.add.outer(np.arange(self.span), top_idx)
        grad_embeddings = np.einsum("bfk,tfd->tbfkd", grad_pooled, self.filters)
        active_rows = np.pad(rows, ((0, 0), (0, self.span)))[:, windows]
        is_word = np.any(active_rows != PADDING, axis=0)
        dense_grads = (
            np.einsum("bfk,tbfkd->tfd", grad_pooled, embeddings[windows]) * self.taps,
            grad_pooled.sum(axis=(0, 2))[:, None],
            np.tensordot(grad_logits, hidden, 1),
            grad_logits.sum(keepdims=True),
        )
        return dense_grads, active_rows[:, is_word], grad_embeddings[is_word]


def _deduplicate_examples(
    text_codes: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return the indices of texts that share no trigram MinHash with an earlier one of their class.

    Near-duplicates would otherwise make all their rare words look predictive of their class.
    """
    signatures = np.zeros((4, len(labels)), np.uint64)
    salts = (
        np.arange(len(signatures), dtype=np.uint64)[:, None] * arrays.GOLDEN_RATIO_64
    )
    for i, codes in enumerate(text_codes):
        words = np.append(codes[0], [0, 0]).astype(np.uint64)
        trigrams = (
            words[:-2] * arrays.GOLDEN_RATIO_64 + words[1:-1]
        ) * arrays.GOLDEN_RATIO_64 + words[2:]
        signatures[:, i] = arrays.mix64(trigrams[trigrams > 0] + salts).min(
            axis=1, initial=2**63
        )
    is_first = np.zeros(signatures.shape, bool)
    for mask, minhashes in zip(is_first, signatures):
        mask[np.unique(minhashes + labels.astype(np.uint64), return_index=True)[1]] = (
            True
        )
    return np.flatnonzero(is_first.all(axis=0))


def _find_positive_features(
    text_codes: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return codes that may predict the positive class and their posteriors, lowest posterior first.

    Each distinct word counts once per text. A predictive code is assumed to be 50 times as frequent
    in positive texts as in negative ones, with a prior of 1 in 10,000.
    """
    codes_by_class: tuple[list, list] = [], []
    for label, codes in zip(labels, text_codes):
        codes_by_class[label].append(
            codes[:, np.unique(codes[0], return_index=True)[1]].ravel()
        )
    negative, positive = (np.sort(np.concatenate(parts)) for parts in codes_by_class)
    codes = positive[arrays.changes(positive) & (positive != PADDING)]
    counts = [
        arr.searchsorted(codes, "right") - arr.searchsorted(codes)
        for arr in (negative, positive)
    ]
    baseline = np.array([len(negative), len(positive)])
    predictive = baseline * (1, 50)
    log_ratio = np.log(predictive / predictive.sum() * baseline.sum() / baseline)
    posterior = _sigmoid(log_ratio @ counts - np.log(10_000))
    selected = np.flatnonzero(posterior > 0.01)
    selected = selected[np.argsort(posterior[selected], kind="stable")]
    return codes[selected], posterior[selected]


def train_cnn(texts: pa.ChunkedArray, labels: np.ndarray, shape: CnnConfig) -> TextCnn:
    """Train a network on texts with labels 0 and 1, using class-balanced batches.

    A single word can determine the label of a long text, and max pooling rarely finds it from a
    random initialisation. The first embedding dimension is therefore initialised from word counts,
    and every filter starts with extra weight on it. The embedding table is then trained with SGD
    and the other weights with Adam.
    """
    sizes = np.asarray(pc.binary_length(texts).fill_null(0))
    chunks = [
        hash_words(texts[rows], shape) for rows in arrays.bounded_slices(sizes, 1 << 20)
    ]
    text_codes = [codes for chunk in chunks for codes in chunk.split()]
    unique_idx = _deduplicate_examples(text_codes, labels)
    text_codes, labels = [text_codes[i] for i in unique_idx], labels[unique_idx]

    model = TextCnn(shape)
    positive_codes, posterior = _find_positive_features(text_codes, labels)
    positive_rows = model.rows_of(positive_codes)
    model.table[positive_rows, 0], model.owners[positive_rows] = (
        posterior,
        positive_codes,
    )
    model.filters[0, :, 0] += 1
    rng = np.random.default_rng(shape.seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    moments = [np.zeros((2, *weights.shape)) for weights in model.dense]
    num_steps = max(shape.min_steps, shape.epochs * len(labels) // shape.batch_texts)
    for step in range(1, num_steps + 1):
        batch = np.concatenate(
            [rng.choice(idx, shape.batch_texts // 2) for idx in class_indices]
        )
        batch_words = HashedWords.joined([text_codes[i] for i in batch])
        dense_grads, active_rows, table_grads = model.gradients(
            batch_words, labels[batch]
        )
        lr_scale = 1 - (step - 1) / num_steps
        for weights, gradient, (mean, mean_sq) in zip(
            model.dense, dense_grads, moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            direction = (
                mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.999**step)) + 1e-8)
            )
            weights -= lr_scale * shape.learning_rate * direction
        table_grads = (
            (lr_scale * shape.table_learning_rate * table_grads)
            .astype(np.float32)
            .ravel()
        )
        for rows in active_rows:
            flat_idx = np.add.outer(
                rows * shape.dimensions, np.arange(shape.dimensions)
            ).ravel()
            np.subtract.at(model.table.reshape(-1), flat_idx, table_grads)
        model.table[PADDING] = 0
    return model
