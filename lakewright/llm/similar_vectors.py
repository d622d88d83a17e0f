"""Cluster near-duplicate embeddings by cosine similarity.

Identical vectors are counted and deduplicated. The distinct vectors are hash-partitioned into
shards of bounded size, each with its own HNSW index. Every vector queries every shard with the same
label. The beam width is doubled until recall against brute-force search meets the target, and each
match is verified in double precision. Tasks emit only link counts and a spanning forest, never the
full set of matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lakewright.llm import arrays, hnsw
from lakewright.llm.frames import heavy_step, join_results
from lakewright.llm.workers import prepare_workers
from lakewright.operators.components import connected_components
from lakewright.operators.lookups import join_dimension
from lakewright.scratch import materialize
from lakewright.session import parallelism
from lakewright.sqltext import col

MAX_BEAM_WIDTH = 512

_VECTOR_SPACE_KEYS = ("label", "dimensions")
_NODES_SCHEMA = """label string, dimensions int, shards long, shard long, fingerprint string, first long,
    copies long, vector array<double>, neighbours binary"""


@dataclass(frozen=True)
class VectorSearchConfig:
    """Similarity threshold for linking two vectors, and HNSW index and search settings.

    Attributes:
        shard_vectors: Target vectors per shard. A label with n shards needs n (n + 1) / 2 tasks.
        degree: Number of edges created for a new node in each layer.
        min_recall: Minimum mean recall that the probe queries must reach.
        audit_probes: Number of probes of each kind used to measure recall: real queries, and
            synthetic vectors rotated away from a node by just under the threshold angle.
    """

    min_cosine: float = 0.93
    shard_vectors: int = 8192
    degree: int = 16
    build_beam: int = 32
    first_beam: int = 16
    min_recall: float = 0.98
    audit_probes: int = 128


class Shard:
    """A searchable HNSW index over one shard's rows, ordered by fingerprint."""

    def __init__(self, rows: pa.Table, config: VectorSearchConfig) -> None:
        self.search = config
        self.units = _unit_vectors(rows)
        sizes = hnsw.layer_sizes(len(rows), config.degree)
        adjacency, offsets = arrays.flatten_bytes(rows["neighbours"])
        adjacency = adjacency.view(np.int32).reshape(-1, 2 * config.degree)
        starts = offsets[:-1] // adjacency[0].nbytes
        layers = [
            adjacency[starts[:size] + level]
            for level, size in enumerate(reversed(sizes))
        ]
        self.graph = hnsw.HnswGraph(self.units.astype(np.float32), layers[::-1])
        # Two vectors that match the same query are within twice the threshold angle of each other.
        self._reach = math.cos(min(2 * math.acos(config.min_cosine), math.pi)) - 1e-5
        self._islands = self.graph.islands(self._reach)
        self._widest_beam = min(len(rows), MAX_BEAM_WIDTH)

    def links(
        self, queries: np.ndarray, beam: int, query_nodes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a boolean matrix of the nodes that match each query.

        A cluster can have thousands of nodes, far more than the beam holds. Each close hit, and the
        query's own node if ``query_nodes`` is given, is therefore expanded to its connected
        component over the graph's short edges. Falls back to a full scan when the beam is too wide
        to save any work.
        """
        candidates = np.full((len(queries), len(self.units)), beam > self._widest_beam)
        if beam <= self._widest_beam:
            nodes, cosines = self.graph.search(queries.astype(np.float32), beam)
            query_idx, hit_idx = np.nonzero(cosines >= self._reach)
            candidates[query_idx, self._islands[nodes[query_idx, hit_idx]]] = True
            if query_nodes is not None:
                candidates[np.arange(len(query_nodes)), self._islands[query_nodes]] = (
                    True
                )
            candidates = candidates[:, self._islands]
        node_idx = np.flatnonzero(candidates.any(axis=0))
        candidates[:, node_idx] &= (
            queries @ self.units[node_idx].T >= self.search.min_cosine
        )
        return candidates

    def audited_beam(self, queries: np.ndarray) -> int:
        """Double the beam width until both probe sets reach ``min_recall``, and return it."""
        beam = self.search.first_beam
        for probes in self._probes(queries):
            expected = np.count_nonzero(
                probes @ self.units.T >= self.search.min_cosine, axis=1
            )
            probes = probes[expected > 0]
            expected = expected[expected > 0]
            while len(probes) and beam <= self._widest_beam:
                if (
                    np.mean(self.links(probes, beam).sum(axis=1) / expected)
                    >= self.search.min_recall
                ):
                    break
                beam *= 2
        return beam

    def _probes(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        rng = np.random.default_rng(0)
        num_probes = self.search.audit_probes
        nodes = self.units[rng.choice(len(self.units), num_probes)]
        orthogonal = rng.normal(size=nodes.shape)
        orthogonal -= nodes * np.sum(orthogonal * nodes, axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9
        )
        angle = 0.999 * math.acos(self.search.min_cosine)
        yield math.cos(angle) * nodes + math.sin(angle) * orthogonal
        yield queries[rng.permutation(len(queries))[:num_probes]]


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = arrays.flatten_lists(rows["vector"])[0].reshape(len(rows), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def index_shard(config: VectorSearchConfig, rows: pa.Table) -> pa.Table:
    """Sort a shard by ``fingerprint`` and add each row's HNSW ``neighbours``, lowest layer first."""
    rows = rows.sort_by("fingerprint")
    unit_vectors = _unit_vectors(rows).astype(np.float32)
    layers = hnsw.HnswGraph.build(
        unit_vectors, config.degree, config.build_beam
    ).layers[::-1]
    node_idx = np.concatenate([np.arange(len(layer)) for layer in layers])
    offsets = arrays.lengths_to_offsets(np.bincount(node_idx)) * 2 * config.degree
    packed = arrays.binary_array(
        np.vstack(layers)[arrays.stable_argsort(node_idx)], offsets
    )
    return rows.append_column("neighbours", packed)


def _link_shards(config: VectorSearchConfig, rows: pa.Table) -> pa.Table:
    """Find links within one shard or between two shards. A match in either direction counts."""
    rows = rows.sort_by([("shard", "ascending"), ("fingerprint", "ascending")])
    starts, sizes = arrays.runs(arrays.changes(np.asarray(rows["shard"])))
    shards = [
        Shard(rows.slice(start, size), config) for start, size in zip(starts, sizes)
    ]
    left, right = shards[0], shards[-1]
    linked = np.zeros((sizes[0], sizes[-1]), bool)
    for source, target, matches in [(left, right, linked), (right, left, linked.T)][
        : len(shards)
    ]:
        beam = target.audited_beam(source.units)
        for start in range(0, len(matches), hnsw.BATCH_SIZE):
            batch = np.arange(start, min(start + hnsw.BATCH_SIZE, len(matches)))
            hits = target.links(
                source.units[batch], beam, batch if source is target else None
            )
            query_idx, node_idx = np.nonzero(hits)
            matches[batch[query_idx], node_idx] = True
            if source is target:
                matches[node_idx, batch[query_idx]] = node_idx != batch[query_idx]

    copies = np.asarray(rows["copies"])
    ids = np.asarray(rows["first"])
    link_counts = np.zeros(len(rows), np.int64)
    min_ids = ids.copy()
    for left_idx in np.flatnonzero(linked.any(axis=1)):
        neighbours = starts[-1] + np.flatnonzero(linked[left_idx])
        link_counts[left_idx] += copies[neighbours].sum()
        if left is not right:
            link_counts[neighbours] += copies[left_idx]
        if len(roots := np.union1d(min_ids[neighbours], min_ids[left_idx])) > 1:
            min_ids[np.isin(min_ids, roots)] = roots[0]
    result = {
        "fingerprint": rows["fingerprint"],
        "first": ids,
        "links": link_counts,
        "lowest": min_ids,
    }
    return pa.table(result).filter(link_counts > 0)


def find_similar_vectors(
    rows: DataFrame,
    config: VectorSearchConfig = VectorSearchConfig(),
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    Only vectors with the same label and dimension are compared. If ``label_col`` is None, only the
    dimension must match. Linked vectors have a cosine similarity at or above the threshold.

    A row has no links if its id, label or vector is null, or its vector is empty, all zeros or has
    a null or non-finite element. Such rows are kept. Every row counts as a vector, so duplicate
    rows are linked to each other. Rows with the same id belong to the same component.
    """
    spark = rows.sparkSession
    prepare_workers(spark)
    ids = col(id_col).cast("long")
    vector = col(embedding_col).cast("array<double>")
    label = col(label_col).cast("string") if label_col else lit("")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = (
        ids.isNotNull()
        & label.isNotNull()
        & is_finite
        & exists(vector, lambda x: x != 0)
    )
    hashes = xxhash64(label, vector), xxhash64(lit(1), vector, label)
    join_keys = {"vec_id": ids, "fingerprint": concat_ws(":", *map(F.hex, hashes))}
    vectors = rows.filter(is_valid).select(
        *(key.alias(name) for name, key in join_keys.items()),
        label.alias("label"),
        F.size(vector).alias("dimensions"),
        vector.alias("vector"),
    )
    with heavy_step(spark) as step:
        distinct_vectors = materialize(
            vectors.groupBy(*_VECTOR_SPACE_KEYS, "fingerprint", "vector").agg(
                F.min("vec_id").alias("first"), count("*").alias("copies")
            )
        )
        links = materialize(
            _query_shard_pairs(
                materialize(_build_shard_indexes(distinct_vectors, config)), config
            )
        )
        members = materialize(_with_link_counts(vectors, distinct_vectors, links))
        edges = links.select("first", "lowest").union(members.select("vec_id", "first"))
        components = connected_components(edges, "first", "lowest").withColumnRenamed(
            "node", "vec_id"
        )
        results = step.keep(materialize(members.join(components, "vec_id", "left")))

    def build_output_columns(result: Column) -> dict[str, Column]:
        component = coalesce(result["component"], ids)
        return {
            "n_links": coalesce(result["links"], lit(0)),
            "component_id": component,
            "kept": component.eqNullSafe(ids),
        }

    return join_results(rows, results, join_keys, build_output_columns)


def _build_shard_indexes(
    distinct_vectors: DataFrame, config: VectorSearchConfig
) -> DataFrame:
    num_shards = ceil(count("*") / config.shard_vectors).alias("shards")
    with_shard_counts = join_dimension(
        distinct_vectors,
        materialize(distinct_vectors.groupBy(*_VECTOR_SPACE_KEYS).agg(num_shards)),
        _VECTOR_SPACE_KEYS,
        "inner",
    )
    shard_id = pmod(xxhash64("fingerprint"), F.col("shards")).alias("shard")
    return (
        with_shard_counts.select(
            *_VECTOR_SPACE_KEYS,
            "shards",
            shard_id,
            "fingerprint",
            "first",
            "copies",
            "vector",
        )
        .repartition(
            parallelism(distinct_vectors.sparkSession), *_VECTOR_SPACE_KEYS, "shard"
        )
        .groupBy(*_VECTOR_SPACE_KEYS, "shard")
        .applyInArrow(lambda rows: index_shard(config, rows), _NODES_SCHEMA)
    )


def _query_shard_pairs(nodes: DataFrame, config: VectorSearchConfig) -> DataFrame:
    pair_keys = (*_VECTOR_SPACE_KEYS, "low_shard", "high_shard")
    return (
        nodes.withColumn("other", explode(sequence(lit(0), F.col("shards") - 1)))
        .selectExpr(
            "*",
            "least(shard, other) AS low_shard",
            "greatest(shard, other) AS high_shard",
        )
        .repartition(parallelism(nodes.sparkSession), *pair_keys)
        .groupBy(*pair_keys)
        .applyInArrow(
            lambda rows: _link_shards(config, rows),
            "fingerprint string, first long, links long, lowest long",
        )
    )


def _with_link_counts(
    vectors: DataFrame, distinct_vectors: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each id and fingerprint with its vector's lowest id (``first``) and ``links`` count."""
    totals = links.groupBy("fingerprint").agg(F.sum("links").alias("links"))
    link_counts = distinct_vectors.join(totals, "fingerprint", "left").selectExpr(
        "fingerprint", "first", "copies - 1 + coalesce(links, 0) AS links"
    )
    vector_keys = vectors.select("vec_id", "fingerprint")
    return join_dimension(
        vector_keys.distinct(),
        materialize(link_counts),
        ["fingerprint"],
        "inner",
        vector_keys,
    )
