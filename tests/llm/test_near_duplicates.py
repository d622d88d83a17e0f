import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lakewright.llm import arrays, minhash, near_duplicates, queries
from lakewright.llm.minhash import MinHashConfig
from lakewright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.expected import assert_rows
from tests.llm.prose import replace_random_words, prose


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))} - {()}


def brute_force_near_duplicates(rows: list, threshold_pct: int) -> list[tuple]:
    shingled = [(doc_id, shingles(text)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [doc for doc in shingled if doc[0] is not None], 2
    ):
        if (
            left
            and right
            and 100 * min(map(len, (left, right))) >= threshold_pct * len(left)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                low, high = sorted((component[left_id], component[right_id]))
                component = {
                    node: low if root == high else root
                    for node, root in component.items()
                }
    return [
        (doc_id, len(ngrams), component[doc_id], component[doc_id] == doc_id)
        for doc_id, ngrams in shingled
    ]


def report(groups_df):
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


@pytest.mark.parametrize("block_documents", [16, 256])
def test_clusters_chains_and_singletons_match_brute_force_at_any_tile_size(
    table, block_documents
):
    rng = Random(1)
    base, chain = prose(rng, 150), [prose(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = (
        [replace_random_words(rng, base, rng.randint(1, 5)) for _ in range(150)]
        + chain
        + [base] * 40
    )
    texts += [prose(rng, 60) for _ in range(30)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    groups_df = find_near_duplicates(
        table(rows), MinHashConfig(85), block_documents=block_documents
    )
    assert_rows(report(groups_df), brute_force_near_duplicates(rows, 85))


def test_skips_tiling_for_documents_sharing_only_a_common_passage(table, monkeypatch):
    rng = Random(5)
    tiled_ids = []
    build_tiles = near_duplicates._tiles_across_groups
    passage = prose(rng, 150)
    rows = [(n, f"{passage} {prose(rng, 50)}") for n in range(300)]
    rows += [(300, rows[-1][1] + " more")]

    def spy_on_tiling(members_df, tile_size):
        tiled_ids.extend(row.doc_id for row in members_df.collect())
        return build_tiles(members_df, tile_size)

    monkeypatch.setattr(near_duplicates, "_tiles_across_groups", spy_on_tiling)
    assert_rows(
        report(find_near_duplicates(table(rows))), brute_force_near_duplicates(rows, 80)
    )
    assert set(tiled_ids) == {299, 300}


def test_handles_edge_case_rows(table):
    numbers = [str(n) for n in range(24)]
    long_text = prose(Random(2), 200_000)
    short_text = prose(Random(3), 50)
    rows = [
        *enumerate(
            [
                None,
                "",
                " \t\n",
                "",
                "Two WORDS",
                "two\x0bwords ",
                "É",
                "é",
                "a\xa0b",
                "a b",
            ]
        ),
        (20, " ".join(numbers)),
        (
            21,
            " ".join(numbers[:21]),
        ),  # Shares 17 of 20 shingles, exactly the Jaccard threshold
        (22, " ".join(numbers[4:])),
        (30, long_text),
        (31, replace_random_words(Random(4), long_text, 50)),
        (32, long_text[: len(long_text) // 2]),
        *[
            (None, short_text),
            (41, short_text),
            (41, short_text),
            (41, "two words"),
            (42, short_text + " more"),
        ],
    ]
    docs = table(
        [(*row, "x", 1) for row in rows],
        "doc_id long, text string, kept string, group int",
    )
    groups_df = find_near_duplicates(docs, MinHashConfig(85))
    assert_rows(report(groups_df), brute_force_near_duplicates(rows, 85))
    assert groups_df.columns == [
        "doc_id",
        "text",
        "kept",
        "group",
        "n_shingles",
        "component_id",
    ]


def test_deduplication_keeps_one_row_per_group(table):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    assert_rows(drop_near_duplicates(table(rows)), [rows[0], *rows[3:]])


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config, pair_counts = MinHashConfig(85), Counter()
    for overlap in (370, 200):
        texts = [
            " ".join(
                f"{pair}-{n if n < overlap + 4 else (n, side)}".replace(" ", "")
                for n in range(402)
            )
            for pair in range(200)
            for side in range(2)
        ]
        signatures = minhash.sketch(config, pa.array(texts)).field("signature")
        signatures = arrays.flatten_bytes(signatures)[0].reshape(len(texts), -1)
        left = np.arange(0, len(texts), 2)
        pair_counts[overlap] = len(
            minhash.filter_candidate_pairs(config, signatures, left, left + 1)[0]
        )
    assert pair_counts == {370: 200, 200: 0}


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_lsh_bands_satisfy_miss_probability_bound(percent):
    config = MinHashConfig(percent)
    assert (
        1 - (percent / 100) ** config.band_rows
    ) ** config.bands <= config.miss_probability


def test_report_matches_brute_force(spark, tiny_data):
    rows = (
        spark.read.parquet(f"{tiny_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        queries.near_duplicate_groups(spark, tiny_data),
        brute_force_near_duplicates(rows, 85),
    )


def test_empty_input_returns_no_rows(table):
    assert find_near_duplicates(table([])).collect() == []
