import hashlib
import re
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm import arrays, bwt, queries
from lakewright.llm.anchors import RoutingConfig
from lakewright.llm.repeated_passages import remove_repeated_passages
from tests.expected import assert_rows
from tests.llm.prose import replace_random_words, prose

FINE_GRAINED_ROUTING = RoutingConfig(
    batch_crowd=4, anchor_bytes=300, bucket_symbols=20_000
)


def brute_force_repeated_passages(rows: list, window: int = 50) -> list[tuple]:
    """Return the expected document ID, removed spans and remaining bytes for each row."""
    rows, min_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, content in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(content) - window + 1):
            min_doc_ids.setdefault(content[offset : offset + window], doc_id)
    results = []
    for doc_id, content in rows:
        mask = bytearray(len(content))
        for offset in range(len(content) - window + 1):
            if (
                doc_id is not None
                and min_doc_ids[content[offset : offset + window]] < doc_id
            ):
                mask[offset : offset + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (doc_id, spans, bytes(b for b, masked in zip(content, mask) if not masked))
        )
    return results


def outcome(df):
    return df.select("doc_id", "removed_spans", "kept_bytes")


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=40), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 20),
)
def test_bwt_merge_matches_naive_suffix_sort(shards, depth):
    strings = [text.encode() for shard in shards for text in shard]
    lengths = np.array([*map(len, strings)])
    counts = np.array([*map(len, shards)])
    content = np.frombuffer(b"".join(strings) + b".", np.uint8)
    symbols = bwt.concat_with_terminators(
        content, arrays.lengths_to_offsets(lengths)[:-1], lengths
    )
    transforms = bwt.transform(
        symbols, lengths, np.repeat(np.arange(len(shards)), counts)
    )
    shard_offsets = arrays.lengths_to_offsets(counts)
    restored, starts = bwt.invert(
        transforms,
        arrays.lengths_to_offsets(lengths + 1)[shard_offsets],
        lengths,
        shard_offsets,
    )
    assert restored.tolist() == symbols.tolist()

    prefixes = [
        symbols[offset : offset + depth].tobytes() for offset in range(len(symbols))
    ]
    offsets = [offset for offset in starts.tolist() if 0 not in prefixes[offset]]
    merged = bwt.merge(symbols, np.array(offsets, np.int32), depth)
    offsets.sort(key=prefixes.__getitem__)
    assert merged.starts.tolist() == offsets
    lcp = [
        len(commonprefix([prefixes[a], prefixes[b]]))
        for a, b in zip(offsets, offsets[1:])
    ]
    assert merged.common[1:].tolist() == lcp


@pytest.mark.parametrize(
    "routing", [RoutingConfig(), FINE_GRAINED_ROUTING, RoutingConfig(window=13)]
)
def test_duplicates_and_frequent_lines_match_brute_force_for_any_routing(
    table, routing
):
    rng = Random(1)
    base = prose(rng, 500)
    line = prose(rng, 12)
    rare = prose(rng, 9, "east")
    texts = [base] * 30 + [replace_random_words(rng, base, 8) for _ in range(40)]
    texts += [f"{prose(rng, 9)}\n{line}\n{prose(rng, 9)}" for _ in range(300)]
    texts += [prose(rng, 20, "east") + rare + prose(rng, 5, "east") for _ in range(9)]
    rng.shuffle(texts)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    deduplicated_df = remove_repeated_passages(table(rows), routing)
    assert_rows(
        outcome(deduplicated_df), brute_force_repeated_passages(rows, routing.window)
    )


def test_handles_edge_case_rows(table):
    digits = "".join(f"{n:02}" for n in range(25))
    long_text = prose(Random(2), 60_000)
    body = prose(Random(3), 20, "north")
    rows = [
        *enumerate(
            [None, "", digits, digits[:49], digits, f"<{digits}{digits}>", body + body]
        ),
        *[(10, digits[:25]), (11, digits[25:]), (None, digits)],
        *[(20, long_text), (21, f"new {long_text} end")],
        *[
            (30, "a" * 70_000),
            (31, "b" + "a" * 3000),
            (40, "\0" * 60),
            (40, "\0" * 60),
            (40, body),
        ],
        *[(50, "é" + digits[::-1] + "é"), (51, "ũ" + digits[::-1] + "è!")],
    ]
    docs_df = table(
        [(*row, 1, 2) for row in rows],
        "doc_id long, text string, start int, kept_text int",
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    assert_rows(outcome(deduplicated_df), brute_force_repeated_passages(rows))
    subset_df = deduplicated_df.filter("doc_id IN (0, 1, 4, 5, 21, 51)").select(
        "kept_text", "start"
    )
    assert_rows(
        subset_df, [(text, 1) for text in (None, "", "", "<>", "new  end", "!")]
    )


def test_report_matches_brute_force(spark, small_data):
    rows = (
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = []
    for doc_id, spans, kept in brute_force_repeated_passages(rows):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept),
                n_removed,
                len(spans),
                hashlib.sha256(kept).hexdigest(),
            )
        )
    assert_rows(queries.repeated_passage_removal(spark, small_data), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, prose(Random(1), 99)), (2, prose(Random(2), 99))]]
)
def test_empty_or_duplicate_free_input_is_unchanged(table, rows):
    assert_rows(
        remove_repeated_passages(table(rows)).select("doc_id", "kept_text"), rows
    )
