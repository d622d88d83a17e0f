"""Byte-level byte-pair encoding (BPE) implemented as a tree reduction.

Encodings form a monoid: two encodings can be combined into the encoding of the concatenated text by
re-encoding around their boundary. A text is therefore split in half, each half is encoded
recursively, and the results are joined. Identical halves are encoded once, and even a very long
word costs at most a few joins per byte.

The join relies on this invariant: a token sequence is the encoding of its bytes if and only if
every adjacent pair is the encoding of its own bytes, because the first merge across a token
boundary would also occur for that pair in isolation. Once the re-encoded window is compatible with
the tokens on both sides, no token outside it can change.
"""

from __future__ import annotations

import base64
import heapq
import struct
import unicodedata
from collections.abc import Callable, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from lakewright.llm import arrays
from lakewright.llm.frames import with_struct_fields
from lakewright.llm.workers import make_arrow_udf
from lakewright.sqltext import col

# Splits text into contractions, words, numbers, punctuation and whitespace. No token spans a split.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CACHE_ENTRIES = 250_000
MAX_CACHE_KEY_LENGTH = 48
DECODE_BATCH_SIZE = 1 << 14

Tokens = tuple[int, ...]


class _BoundedCache(dict):
    """Memoizes a function for short keys, evicting the newest half of the entries when full."""

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, key: str | bytes) -> object:
        result = self._function(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MAX_CACHE_ENTRIES:
                for _ in range(len(self) // 2):
                    self.popitem()
            self[key] = result
        return result


def _has_unassigned_code_points(text: str) -> bool:
    """Return whether ``text`` has a code point unassigned in this interpreter's Unicode database."""
    if text.isascii() or text.replace("\n", "").isprintable():
        return False
    return any(unicodedata.category(char) == "Cn" for char in set(text))


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary in which a token's id is also its merge rank."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks, self._pattern = dict(ranks), pattern
        self._spelling: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._spelling[rank] = token
        self._split = regex.compile(pattern)
        if self._split.groups:
            raise ValueError("the split pattern may not have capturing groups")
        self._pieces = _BoundedCache(self._encode_piece)
        self._halves = _BoundedCache(self.encode_bytes)
        self._windows = _BoundedCache(self._merge_by_rank)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __reduce__(self) -> tuple:
        return type(self), (self._ranks, self._pattern)

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token ids. Each match of the split pattern is encoded independently."""
        packed = b"".join(map(self._pieces.__getitem__, self._matches(text)))
        return np.frombuffer(packed, "<i4")

    def _matches(self, text: str) -> list[str]:
        """Pre-tokenize ``text``, classifying letters and digits the same way as tiktoken.

        The ``regex`` package also recognizes newer Unicode letters and digits. The slower
        ``tokenizers`` engine does not, so it handles the few texts where the two could differ.
        """
        if _has_unassigned_code_points(text):
            return [
                match for match, _ in self._conservative_split.pre_tokenize_str(text)
            ]
        return self._split.findall(text)

    @cached_property
    def _conservative_split(self) -> Split:
        return Split(Regex(self._pattern), "removed", invert=True)

    def _encode_piece(self, piece: str) -> bytes:
        content = piece.encode()
        token_id = self._ranks.get(content)
        tokens = self.encode_bytes(content) if token_id is None else (token_id,)
        return struct.pack(f"<{len(tokens)}i", *tokens)

    def encode_bytes(self, content: bytes) -> Tokens:
        """BPE-encode ``content`` by recursively encoding each half and joining the results."""
        if len(content) < 2:
            return (self._ranks[content],) if content else ()
        middle = len(content) // 2
        return self.join(self._halves[content[:middle]], self._halves[content[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Encode the concatenated bytes of two encodings. Associative, with identity ``()``."""
        if not left or not right or self._fit(left[-1], right[0]):
            return left + right
        left_width = right_width = 1
        while True:
            boundary_tokens = left[-left_width:] + right[:right_width]
            window = self._windows[
                b"".join(map(self._spelling.__getitem__, boundary_tokens))
            ]
            prefix = left[:-left_width]
            suffix = right[right_width:]
            if prefix and not self._fit(prefix[-1], window[0]):
                left_width *= 2
            elif suffix and not self._fit(window[-1], suffix[0]):
                right_width *= 2
            else:
                return prefix + window + suffix

    def _fit(self, first: int, second: int) -> bool:
        return self._windows[self._spelling[first] + self._spelling[second]] == (
            first,
            second,
        )

    def _merge_by_rank(self, content: bytes) -> Tokens:
        """Encode a byte window by repeatedly merging the lowest-rank pair, leftmost first."""
        get_rank, size = self._ranks.get, len(content)
        # Linked list indexed by token start: its end (0 once merged) and the previous token's start.
        ends = list(range(1, size + 1))
        previous = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(content[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (rank := get_rank(content[previous[start] : end])) is not None:
                heapq.heappush(heap, (rank, previous[start], start, end))
            if (
                end < size
                and (rank := get_rank(content[start : ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return tuple(
            [get_rank(content[start:end]) for start, end in enumerate(ends) if end]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, recursively halving inputs over ``DECODE_BATCH_SIZE``."""
        if len(ids) > DECODE_BATCH_SIZE:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        if np.all((ids >= 0) & (ids < len(self._spelling))):
            tokens = self._spelling_array.take(ids)
            if not tokens.null_count:
                return arrays.flatten_bytes(tokens)[0].tobytes()
        raise ValueError("an id is not in the vocabulary")

    @cached_property
    def _spelling_array(self) -> pa.Array:
        return pa.array(self._spelling, pa.large_binary())

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Nulls are treated as empty strings."""
        encoded = [self.encode(text or "") for text in texts.to_pylist()]
        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
        return arrays.list_array(
            np.concatenate([np.zeros(0, np.int32), *encoded]), offsets
        )

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Nulls are treated as empty lists."""
        ids, offsets = arrays.flatten_lists(id_lists)
        decoded = [
            self.decode(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(decoded, pa.binary())


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each full text. Does not shuffle.

    Null or empty text yields an empty array. Special tokens are encoded as ordinary text, and
    invalid UTF-8 is replaced with U+FFFD. Merges of equal rank are applied left to right.
    Duplicate rows get identical results.
    """
    spark = docs.sparkSession
    codec_bc = spark.sparkContext.broadcast(codec)
    encode_udf = make_arrow_udf(
        spark, lambda texts: codec_bc.value.encode_all(texts), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(make_valid_utf8(col(text_col))))


def decode_tokens(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes decoded from the token ids.

    The result is binary because a partial encoding may end in the middle of a character. A null or
    empty list yields empty bytes, and an out-of-vocabulary id raises an error.
    """
    spark = df.sparkSession
    codec_bc = spark.sparkContext.broadcast(codec)
    decode_udf = make_arrow_udf(
        spark, lambda id_lists: codec_bc.value.decode_all(id_lists), "binary"
    )
    return df.withColumn("decoded", decode_udf(col(ids_col)))


def encode_and_decode(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` in one pass for round-trip corpus validation.

    Adds ``token_bytes`` (the token ids as little-endian 32-bit integers) and ``decoded`` (the bytes
    they decode to). Both are empty for null or empty text.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec_bc.value.encode_all(texts)
        packed = arrays.binary_array(*arrays.flatten_lists(ids))
        return arrays.struct_array(
            token_bytes=packed, decoded=codec_bc.value.decode_all(ids)
        )

    round_trip_udf = make_arrow_udf(
        docs.sparkSession, round_trip, "token_bytes binary, decoded binary"
    )
    return with_struct_fields(docs, round_trip_udf(make_valid_utf8(col(text_col))))
