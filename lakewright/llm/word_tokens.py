"""Fast, cached tokenization for tokenizers that encode each word independently."""

from __future__ import annotations

from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from lakewright.llm import arrays

MAX_CACHED_WORDS = 800_000
MAX_CACHE_KEY_LENGTH = 48
WORDS_PER_CALL = 200
# Matches a word, including its trailing whitespace, that ends a sentence or a line.
SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)\]]*\s*$|\n"""


class TokenizedBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with text offsets and sentence end offsets."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class WordTokenizer:
    """A wrapper around a ``tokenizers`` definition that encodes each distinct word once.

    The tokenizer must discard whitespace and split a period or comma from the preceding letters.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._known = pa.table(
            {"word": pa.array([], "string"), "ids": pa.array([], "binary")}
        )
        # Lowercase ASCII words can skip normalisation, which is most of the tokenizer's work.
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        pangram = "the quick brown fox jumps over a lazy dog"
        if _encode_text(self._bare, pangram) != _encode_text(self._tokenizer, pangram):
            self._bare = self._tokenizer
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
        ] = True
        sample = " One\ttwo,  three.\n"
        if self.tokenize(pa.array([sample])).ids.tolist() != _encode_text(
            self._tokenizer, sample
        ):
            raise ValueError(
                "the tokenizer must drop white space and encode words by themselves"
            )

    @classmethod
    def from_file(cls, path: str) -> WordTokenizer:
        """Load a tokenizer from a ``tokenizer.json`` file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def tokenize(self, texts: pa.Array | pa.ChunkedArray) -> TokenizedBatch:
        """Tokenize each text without truncating it or adding special tokens."""
        content, offsets = arrays.flatten_bytes(texts)
        punctuation = np.flatnonzero((content == ord(".")) | (content == ord(",")))
        after_letter = punctuation[
            (content[punctuation - 1] | 32) - np.uint8(ord("a")) < 26
        ]
        starts = arrays.word_spans(
            ~arrays.is_white_space(content), np.append(offsets, after_letter)
        )[0]
        text_offsets = np.searchsorted(starts, offsets)
        words = arrays.binary_array(
            content, np.append(starts, len(content))
        ).dictionary_encode()
        packed, word_offsets = arrays.flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        word_offsets //= 4
        matches = pc.match_substring_regex(
            words.dictionary.view(pa.string()), SENTENCE_END_PATTERN
        )
        ends_sentence = np.asarray(matches.take(words.indices))
        ids = np.frombuffer(packed.tobytes(), np.int32)
        return TokenizedBatch(
            ids, word_offsets[text_offsets], word_offsets[1:][ends_sentence]
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding any cache misses."""
        trimmed = pc.ascii_rtrim_whitespace(
            distinct_words.view(pa.string())
        ).dictionary_encode()
        words = trimmed.dictionary
        positions = pc.index_in(self._known["word"], words)
        hits = np.asarray(positions.drop_null())
        misses = np.delete(np.arange(len(words)), hits)
        is_ascii_lower, is_alpha = (
            np.asarray(pc.match_substring_regex(words.take(misses), pattern))
            for pattern in ("^[a-z]+$", r"^\pL+$")
        )
        groups = (
            misses[is_ascii_lower],
            misses[is_alpha & ~is_ascii_lower],
            misses[~is_alpha],
        )
        encoded = [
            self._encode(batch, fast_path_tokenizer)
            for group, fast_path_tokenizer in zip(
                groups, (self._bare, self._tokenizer, None)
            )
            for batch in batched(
                words.take(group).view(pa.binary()).to_numpy(False), WORDS_PER_CALL
            )
        ]
        misses = np.concatenate(groups)
        new_entries = pa.table(
            {"word": words.take(misses), "ids": pa.chunked_array(encoded, "binary")}
        )
        ids = pa.concat_tables([self._known.filter(positions.is_valid()), new_entries])[
            "ids"
        ]
        self._remember(new_entries)
        return ids.combine_chunks().take(
            np.argsort(np.append(hits, misses))[trimmed.indices]
        )

    def _remember(self, new_entries: pa.Table) -> None:
        if len(self._known) > MAX_CACHED_WORDS:
            # Evict the newest entries, since the earliest words tend to be the most frequent.
            self._known = self._known[: MAX_CACHED_WORDS * 3 // 4]
        is_short = pc.less_equal(
            pc.binary_length(new_entries["word"]), MAX_CACHE_KEY_LENGTH
        )
        self._known = pa.concat_tables(
            [self._known, new_entries.filter(is_short).combine_chunks()]
        )

    def _encode(
        self, words: tuple[bytes, ...], fast_path_tokenizer: Tokenizer | None
    ) -> pa.Array:
        """Encode each word as packed token ids.

        Encoding one string is twice as fast as encoding a list, so alphabetic words are first joined
        and passed to ``fast_path_tokenizer``. That result is used only if it has exactly one
        end-of-word token per word.
        """
        if fast_path_tokenizer:
            ids = np.array(
                _encode_text(fast_path_tokenizer, b" ".join(words).decode()), np.int32
            )
            if len(ends := np.flatnonzero(self._ends_word[ids]) + 1) == len(words):
                return arrays.binary_array(ids, np.append(0, ends))
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return arrays.binary_array(np.array(encoding.ids, np.int32), offsets)
