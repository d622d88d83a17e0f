"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after one escape from each longer context in the tree. Escapes use
method C with exclusions (Cleary and Witten 1984; Moffat 1990). The predicted language is the one
that encodes the text in the fewest bits.

The counts are fixed after training, so the exact cost of every byte and escape is precomputed and
scoring takes one table lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, octet_length, struct, when

from lakewright.llm import arrays
from lakewright.llm.frames import (
    heavy_step,
    let,
    sample_training_data,
    with_struct_fields,
)
from lakewright.llm.workers import prepare_workers, make_arrow_udf
from lakewright.scratch import materialize
from lakewright.sqltext import col

UNDETERMINED = "und"
MAX_ORDER = 6
CHUNK_BYTES = 1 << 17

# A byte string is packed into an integer: a leading 1 followed by its bytes in base 256. Dropping
# the last byte gives its parent in the tree. The root (the empty string) is 1.
_BITS_PER_BYTE = np.uint64(8)


def _last_bytes(ngrams: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    sentinel_bit = np.uint64(1) << (_BITS_PER_BYTE * np.asarray(num_bytes, np.uint64))
    return ngrams & (sentinel_bit - np.uint64(1)) | sentinel_bit


def _ngram_lengths(ngrams: np.ndarray) -> np.ndarray:
    return np.searchsorted(256 ** np.arange(1, 8, dtype=np.uint64), ngrams, "right")


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of n-grams and text offsets.

    Each n-gram is one byte plus up to ``order`` preceding bytes from the same text.
    """
    content, offsets = arrays.flatten_bytes(texts)
    trailing_windows = arrays.eight_byte_view(
        np.concatenate([np.zeros(7, np.uint8), content]), ">"
    )
    for start in range(0, len(content), CHUNK_BYTES):
        end = min(start + CHUNK_BYTES, len(content))
        ngrams = _last_bytes(trailing_windows[start:end].astype(np.uint64), order + 1)
        for context_length in range(order):
            indexes = offsets[:-1] + context_length
            indexes = (
                indexes[(indexes < offsets[1:]) & (indexes >= start) & (indexes < end)]
                - start
            )
            ngrams[indexes] = _last_bytes(ngrams[indexes], context_length + 1)
        yield ngrams, np.clip(offsets, start, end) - start


@dataclass(frozen=True)
class LanguageModel:
    """PPM context trees for all languages, merged into shared lookup tables.

    Attributes:
        grams: All n-grams (context plus next byte) observed in any language.
        gram_bits: Code length of the last byte per language and n-gram, including escapes.
        contexts: All contexts observed in any language.
        escape_bits: Escape cost per language and context. A byte unseen in that context costs
            this plus its cost in the next shorter context.
    """

    languages: tuple[str, ...]
    order: int
    grams: pd.Index
    gram_bits: np.ndarray
    contexts: pd.Index
    escape_bits: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: Mapping[str, tuple[np.ndarray, np.ndarray]], order: int
    ) -> LanguageModel:
        """Build a model from each language's n-grams (of all lengths) and their counts."""
        languages = tuple(sorted(counts))
        ngrams = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *(g for g, _ in counts.values())])
        )
        contexts, context_ids = np.unique(ngrams >> _BITS_PER_BYTE, return_inverse=True)
        lengths = _ngram_lengths(ngrams)
        backoff_ngram = np.searchsorted(ngrams, _last_bytes(ngrams, lengths - 1))
        backoff_context = np.zeros(len(contexts), np.int64)
        backoff_context[context_ids] = context_ids[backoff_ngram]

        gram_bits = np.zeros((len(languages), len(ngrams)))
        escape_bits = np.zeros((len(languages), len(contexts)))
        for language, bits, escapes in zip(languages, gram_bits, escape_bits):
            count = np.zeros(len(ngrams))
            count[np.searchsorted(ngrams, counts[language][0])] = counts[language][1]
            num_distinct = np.bincount(context_ids, count > 0)
            weight = np.bincount(context_ids, count) + num_distinct
            # After an escape, bytes seen in the longer context are excluded from the shorter one.
            # The root backs off to a uniform distribution over all bytes.
            excluded = np.bincount(context_ids, (count > 0) * count[backoff_ngram])
            backoff_weight = weight[backoff_context]
            excluded[0], backoff_weight[0] = num_distinct[0], 256
            valid = (num_distinct > 0) & (excluded < backoff_weight)
            escapes[valid] = -np.log2(
                num_distinct[valid]
                / weight[valid]
                * backoff_weight[valid]
                / (backoff_weight - excluded)[valid]
            )
            for length in range(1, order + 2):
                indexes = np.flatnonzero(lengths == length)
                bits[indexes] = escapes[context_ids[indexes]] + (
                    bits[backoff_ngram[indexes]] if length > 1 else 8
                )
                seen = indexes[count[indexes] > 0]
                bits[seen] = -np.log2(count[seen] / weight[context_ids[seen]])
        return cls(
            languages,
            order,
            pd.Index(ngrams),
            gram_bits,
            pd.Index(contexts),
            escape_bits,
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits per text (row) and language (column). Nulls count as empty."""
        bits = np.zeros((len(self.languages), len(texts)))
        for ngrams, offsets in (
            _iter_ngrams(texts, self.order) if self.languages else ()
        ):
            while len(ngrams):
                indexes = self.grams.get_indexer(ngrams)
                _accumulate_costs(bits, self.gram_bits, indexes, offsets)
                unseen = np.flatnonzero(indexes < 0)
                ngrams = ngrams[unseen]
                offsets = np.searchsorted(unseen, offsets)
                _accumulate_costs(
                    bits,
                    self.escape_bits,
                    self.contexts.get_indexer(ngrams >> _BITS_PER_BYTE),
                    offsets,
                )
                lengths = _ngram_lengths(ngrams)
                bits += 8 * np.diff(
                    np.searchsorted(np.flatnonzero(lengths == 1), offsets)
                )
                higher_order = np.flatnonzero(lengths > 1)
                ngrams = _last_bytes(ngrams[higher_order], lengths[higher_order] - 1)
                offsets = np.searchsorted(higher_order, offsets)
        return bits.T

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language, with its posterior probability and code length."""
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        return arrays.struct_array(
            language=pa.array(self.languages).take(bits.argmin(axis=1)),
            score=1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            bits=min_bits,
        )


def _accumulate_costs(
    totals: np.ndarray, costs: np.ndarray, indexes: np.ndarray, offsets: np.ndarray
) -> None:
    """Add the costs at ``indexes`` to the per-text totals in place, ignoring indexes of -1."""
    non_empty = np.flatnonzero(np.diff(offsets))
    missing = np.flatnonzero(indexes < 0)
    for total, cost in zip(totals, costs):
        byte_costs = cost[indexes]
        byte_costs[missing] = 0
        total[non_empty] += np.add.reduceat(byte_costs, offsets[non_empty])


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    order: int = 4,
    bytes_per_language: int = 2 << 20,
    max_model_bytes: int = 256 << 20,
) -> LanguageModel:
    """Train a PPM model by counting byte n-grams in a random sample of each language's texts.

    Rows with no text or language are ignored, and duplicate rows are counted once. If no valid
    rows remain, the model has no languages.

    Args:
        order: Maximum context length, in bytes.
        bytes_per_language: Sample size limit for each language.
        max_model_bytes: Larger models are rejected, as the model is broadcast to every executor.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    spark = docs.sparkSession
    prepare_workers(spark)
    training_df = docs.select(
        col(language_col).cast("string").alias("language"), col(text_col).alias("text")
    )
    with heavy_step(spark):
        sample_df = sample_training_data(training_df, ["language"], bytes_per_language)
        counts_df = materialize(
            sample_df.mapInArrow(
                partial(_count_ngrams, order), "language string, gram long, n long"
            )
            .groupBy("language", "gram")
            .agg(F.sum("n").alias("n"))
        )
        num_ngrams, num_languages = counts_df.agg(
            *map(count_distinct, ("gram", "language"))
        ).first()
        if 16 * num_ngrams * (num_languages + 1) > max_model_bytes:
            raise ValueError(
                "the model would be too large; lower order or bytes_per_language"
            )
        table = counts_df.toArrow()
    counts_by_language = {
        language: (group["gram"].to_numpy().astype(np.uint64), group["n"].to_numpy())
        for language, group in _group_by_language(table)
    }
    return LanguageModel.from_counts(counts_by_language, order)


def _group_by_language(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table]]:
    for language in table["language"].unique():
        yield language.as_py(), table.filter(pc.equal(table["language"], language))


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, group in _group_by_language(batch):
            full_ngrams = np.concatenate(
                [ngrams for ngrams, _ in _iter_ngrams(group["text"], order)]
            )
            full_ngrams, counts = np.unique(full_ngrams, return_counts=True)
            for length in range(1, order + 2):
                length_mask = _ngram_lengths(full_ngrams) >= length
                ngrams, inverse = np.unique(
                    _last_bytes(full_ngrams[length_mask], length), return_inverse=True
                )
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(ngrams)),
                        "gram": ngrams.astype(np.int64),
                        "n": np.bincount(inverse, counts[length_mask]).astype(np.int64),
                    }
                )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Predict the language of each full text by minimum code length. Does not shuffle.

    Adds ``lang_pred``, ``score`` (its posterior probability under a uniform prior) and
    ``bits_per_byte``. Ties go to the language that sorts first. Text that is null or contains no
    letters gets ``und``, 0 and null respectively, as does all text if the model has no languages.
    Duplicate rows get identical results.
    """
    result = struct(
        lit(UNDETERMINED).alias("lang_pred"),
        lit(0.0).alias("score"),
        lit(None).cast("double").alias("bits_per_byte"),
    )
    if model.languages:
        model_bc = docs.sparkSession.sparkContext.broadcast(model)
        predict_udf = make_arrow_udf(
            docs.sparkSession,
            lambda texts: model_bc.value.predict(texts),
            "language string, score double, bits double",
        )
        undetermined = result
        result = let(
            predict_udf(col(text_col)),
            lambda prediction: when(
                col(text_col).rlike(r"\p{L}"),
                struct(
                    prediction["language"].alias("lang_pred"),
                    prediction["score"].alias("score"),
                    (prediction["bits"] / octet_length(col(text_col))).alias(
                        "bits_per_byte"
                    ),
                ),
            ).otherwise(undetermined),
        )
    return with_struct_fields(docs, result)
