import base64
import hashlib
import struct
import sys
import unicodedata
from pathlib import Path
from random import Random

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm import queries
from lakewright.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from tests.expected import assert_rows
from tests.llm.prose import words


def build_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codecs() -> tuple[BytePairCodec, tiktoken.Encoding]:
    path = queries.get_tokenizer_path(queries.BYTE_VOCABULARY)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return BytePairCodec.from_file(path), build_reference_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.text() | st.text("ab é'\n\t\x1c\x85\xa01"))
def test_encoding_matches_tiktoken_and_round_trips(codecs, text):
    codec, reference = codecs
    assert codec.encode(text).tolist() == reference.encode_ordinary(text)
    assert codec.decode(codec.encode(text)) == text.encode()


def test_splits_new_unicode_letters_and_digits_like_tiktoken(codecs):
    codec, reference = codecs
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    newly_assigned = [
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    ]
    for character in [*newly_assigned, chr(sys.maxunicode)]:
        text = f"it{character}'s  {character}the 1{character}2.\n\n{character}'ll"
        assert codec.encode(text).tolist() == reference.encode_ordinary(text)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.tuples(*[st.text("ab", max_size=40)] * 3),
)
def test_join_is_correct_and_associative_for_any_ranks(merges, parts):
    tokens = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    codec, text = BytePairCodec(ranks), "".join(parts)
    a, b, c = (codec.encode_bytes(part.encode()) for part in parts)
    assert codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c))
    assert codec.join(codec.join(a, b), c) == codec.encode_bytes(text.encode())
    assert codec.encode(text).tolist() == build_reference_encoding(
        ranks
    ).encode_ordinary(text)


def test_handles_edge_case_rows(table, codecs):
    codec, reference = codecs
    texts = [
        None,
        "",
        "<|endoftext|>",
        "same",
        "same",
        "a" * 30_001,
        "".join(words(Random(1), 20_000)),
    ]
    docs = table(
        [(None, text, "x") for text in texts],
        "doc_id long, text string, token_ids string",
    )
    df = decode_tokens(encode_texts(docs, codec), codec).select("token_ids", "decoded")
    assert_rows(
        df,
        [
            (reference.encode_ordinary(text or ""), (text or "").encode())
            for text in texts
        ],
    )
    fused_rows = (
        encode_and_decode(docs, codec).select("token_bytes", "decoded").collect()
    )
    assert_rows(
        df,
        [(np.frombuffer(ids, "<u4").tolist(), decoded) for ids, decoded in fused_rows],
    )
    assert encode_and_decode(table([]), codec).collect() == []
    assert decode_tokens(encode_texts(table([]), codec), codec).collect() == []
    assert (
        decode_tokens(table([(None,)], "token_ids array<int>"), codec).first().decoded
        == b""
    )


@pytest.mark.parametrize("unknown", [-1, 60_000])
def test_rejects_unknown_token_id(codecs, unknown):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codecs[0].decode(np.array([5, unknown]))


def test_report_matches_tiktoken(spark, small_data, codecs):
    expected = []
    for row in spark.read.parquet(f"{small_data}/documents.parquet").collect():
        ids = codecs[1].encode_ordinary(row.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), row.text.encode()
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(queries.byte_pair_round_trip(spark, small_data), expected)


def test_encodes_invalid_utf8_as_replacement_character(table, codecs):
    # The middle byte is intentionally invalid UTF-8.
    docs = table([(b"a\xffb",)], "content binary").selectExpr("string(content) AS text")
    assert (
        encode_and_decode(docs, codecs[0]).select("decoded").first()[0].decode()
        == "a\ufffdb"
    )
