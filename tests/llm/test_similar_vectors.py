import math

import numpy as np
import pyarrow as pa
import pytest

from lakewright.llm import arrays, hnsw, queries
from lakewright.llm.similar_vectors import (
    Shard,
    VectorSearchConfig,
    find_similar_vectors,
    index_shard,
)
from tests.expected import assert_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_similar_vectors(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (units(vectors) @ units(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = np.arange(len(vectors))
    while np.any(
        (min_roots := np.where(adjacency, roots, len(vectors)).min(axis=1)) < roots
    ):
        roots = min_roots
    return [
        (i, adjacency[i].sum() - 1, root, root == i) for i, root in enumerate(roots)
    ]


def report(groups_df):
    return groups_df.select("vec_id", "n_links", "component_id", "kept")


@pytest.mark.parametrize("shard_vectors", [200, 8192])
def test_pairs_clusters_and_duplicates_match_brute_force_at_any_shard_size(
    table, shard_vectors
):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(1000, 32))
    similar = [base[:100], np.tile(base[200], (400, 1))]
    similar = [
        x + rng.normal(scale=scale, size=x.shape)
        for x, scale in zip(similar, (0.35, 0.25))
    ]
    vectors = rng.permutation(np.vstack([base, *similar, np.tile(base[0], (50, 1))]))
    labels = rng.integers(2, size=len(vectors))
    vectors_df = table(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    groups_df = find_similar_vectors(
        vectors_df, VectorSearchConfig(shard_vectors=shard_vectors)
    )
    assert_rows(report(groups_df), brute_force_similar_vectors(vectors, labels))


def test_audit_increases_beam_width_when_recall_is_low():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 64))
    vector_array = arrays.list_array(vectors.ravel(), 64 * np.arange(3001))
    config = VectorSearchConfig(first_beam=1)
    shard = Shard(
        index_shard(
            config, pa.table({"fingerprint": range(3000), "vector": vector_array})
        ),
        config,
    )
    probes = units(
        vectors[-hnsw.BATCH_SIZE :] + rng.normal(scale=0.2, size=(hnsw.BATCH_SIZE, 64))
    )
    beam_width = shard.audited_beam(probes)
    assert 1 < beam_width < 500
    assert shard.links(probes, 1).any(axis=1).mean() < 0.9
    assert shard.links(probes, beam_width).any(axis=1).mean() > 0.97


def test_handles_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 1),
        (23, [1.0], 0),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows] + [(None, 0, None, True)]
    rows += [
        (None, [1.0, 1.0], 0),
        (30, [1e300, 1e300], 0),
        *[(31, [1e-300, 1e-300], 0)] * 2,
    ]
    expected += [(30, 2, 30, True), *[(31, 2, 30, False)] * 2]
    name_clash_df = table(
        [(*row, "x", 5) for row in rows], f"{SCHEMA}, n_links string, shard int"
    )
    groups_df = find_similar_vectors(name_clash_df)
    assert_rows(report(groups_df), expected)
    assert_rows(groups_df.select("shard").distinct(), [(5,)])
    assert find_similar_vectors(table([], SCHEMA)).count() == 0


def test_report_matches_brute_force(spark, tiny_data):
    rows = (
        spark.read.parquet(f"{tiny_data}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    expected = brute_force_similar_vectors(
        *(np.array([row[column] for row in rows]) for column in ("embedding", "label"))
    )
    assert_rows(queries.similar_embedding_groups(spark, tiny_data), expected)
