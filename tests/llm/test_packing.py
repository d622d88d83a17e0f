import struct
import zlib
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakewright.llm import queries
from lakewright.llm.packing import (
    PackingRules,
    find_min_cost_cuts,
    number_sequences,
    pack_documents,
)
from lakewright.llm.word_tokens import WordTokenizer
from tests.expected import assert_rows, to_multiset
from tests.llm.prose import prose


@pytest.fixture(scope="module")
def tokenizer() -> WordTokenizer:
    return WordTokenizer.from_file(queries.get_tokenizer_path(queries.WORD_VOCABULARY))


@pytest.fixture(scope="module")
def ids_of():
    reference = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_VOCABULARY))
    return lambda text: [*reference.encode(text or "", add_special_tokens=False).ids, 1]


def check_sequence_lengths(chunks: list, max_length: int) -> list[int]:
    """Return token counts per sequence, asserting chunks are contiguous and fit ``max_length``."""
    lengths = []
    for index, (sequence_id, group) in enumerate(
        groupby(chunks, lambda chunk: chunk.sequence_id)
    ):
        lengths.append(0)
        for chunk in group:
            assert (sequence_id, chunk.offset) == (
                index,
                lengths[-1],
            ) and chunk.length > 0
            lengths[-1] += chunk.length
    assert max(lengths) <= max_length
    return lengths


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=40)
)
def test_min_cost_cuts_match_quadratic_dp_optimum(steps):
    offsets = np.cumsum([0, *(gap for gap, _ in steps)])
    penalties = [0, *(p for _, p in steps)]
    penalty = dict(zip(offsets, penalties))
    min_cost = {0: 0}
    for end in offsets[1:]:
        costs = [
            cost + 10 - (end - start)
            for start, cost in min_cost.items()
            if end - start <= 10
        ]
        min_cost[end] = min(costs) + penalty[end]
    cuts = find_min_cost_cuts(offsets, np.array(penalties), 10)
    assert (cuts[0], cuts[-1]) == (0, offsets[-1]) and np.diff(cuts).max() <= 10
    assert (
        sum(10 - (b - a) + penalty[b] for a, b in zip(cuts, cuts[1:]))
        == min_cost[offsets[-1]]
    )


def test_splits_at_sentence_boundaries(table, tokenizer, ids_of):
    text = " ".join(f"{prose(Random(n), 1 + n % 5)}." for n in range(400))
    chunks = pack_documents(table([(1, text)]), tokenizer, PackingRules(512)).collect()
    assert len(chunks) > 3
    assert {chunk.token_ids[-1] for chunk in chunks} == set(ids_of("."))


@pytest.mark.parametrize("block_bytes", [40_000, 1 << 30])
def test_packs_edge_case_rows_losslessly_and_in_order(
    table, tokenizer, ids_of, block_bytes
):
    edge_cases = [
        None,
        "",
        " \n",
        "e \u0301 ΟΔΟΣ İ\xa0it's\x1c<|endoftext|>42.",
        "x" * 5000,
        "漢字。" * 300,
    ]
    rows = [
        *enumerate(edge_cases),
        (9, prose(Random(1), 30_000)),
        (None, "no id"),
        (None, None),
    ]
    rows += [(7, "the same row.")] * 3 + [(8, prose(Random(n), 99)) for n in range(200)]
    docs = table(
        [(*row, "x") for row in rows], "doc_id long, text string, block string"
    )

    def pack(df):
        return pack_documents(df, tokenizer, PackingRules(256), block_bytes=block_bytes)

    chunks = number_sequences(pack(docs)).orderBy("sequence_id", "offset").collect()
    check_sequence_lengths(chunks, 256)
    rebuilt = []
    for chunk in chunks:
        if chunk.start == 0:
            rebuilt.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.start, chunk.length) == (
            len(rebuilt[-1][2]),
            len(chunk.token_ids),
        )
        rebuilt[-1][2].extend(chunk.token_ids)
    assert to_multiset(rebuilt) == to_multiset(
        (doc_id, len(ids_of(text)), ids_of(text)) for doc_id, text in rows
    )
    doc_ids = [doc_id for doc_id, _, _ in rebuilt]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert_rows(pack(docs.repartition(5)), pack(docs))


def test_empty_input_returns_no_rows(table, tokenizer):
    assert number_sequences(pack_documents(table([]), tokenizer)).collect() == []


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))


def test_report_covers_all_tokens_with_low_padding(spark, small_data, ids_of):
    docs = spark.read.parquet(f"{small_data}/documents.parquet").collect()
    remaining = {doc.doc_id: ids_of(doc.text) for doc in docs}
    chunks = (
        queries.packed_sequences(spark, small_data)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    for chunk in chunks:
        ids = remaining[chunk.doc_id][: chunk.length]
        del remaining[chunk.doc_id][: chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(struct.pack(f"<{chunk.length}I", *ids))
    assert not any(remaining.values())
    assert np.mean(check_sequence_lengths(chunks, 2048)) > 0.98 * 2048
