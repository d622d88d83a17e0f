"""Hierarchical navigable small-world (HNSW) graph over unit vectors (Malkov and Yashunin 2018).

Insertions and searches are batched so that each step is a single vectorized operation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakewright.llm import arrays

BATCH_SIZE = 256
NO_NODE = -1


@dataclass
class HnswGraph:
    """Randomly ordered vectors and their adjacency lists for each layer, top layer first.

    Each layer contains a prefix of the vectors, which is equivalent to assigning each vector a
    random level.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Link each vector to ``degree`` neighbours. Later inserts may add up to ``degree`` more."""
        graph = cls(vectors, [])
        for size in layer_sizes(len(vectors), degree):
            upper = (
                graph.layers[-1]
                if graph.layers
                else np.zeros((0, 2 * degree), np.int32)
            )
            layer = np.pad(
                upper, ((0, size - len(upper)), (0, 0)), constant_values=NO_NODE
            )
            graph.layers.append(layer)
            inserted = max(len(upper), 1)
            while inserted < size:
                nodes = np.arange(
                    inserted, min(inserted + min(inserted, BATCH_SIZE), size)
                )
                graph._insert(nodes, degree, beam_width)
                inserted += len(nodes)
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` nearest nodes found per query and their similarities, unsorted."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:-1]:
            nodes, _ = self._search_layer(layer, queries, nodes, 1)
        return self._search_layer(self.layers[-1], queries, nodes, beam_width)

    def cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's cosine similarity to the nodes in its row, or -inf for ``NO_NODE``."""
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, cosines)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.pad(
            entry_points, ((0, 0), (0, beam_width - 1)), constant_values=NO_NODE
        )
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        cosines[:, :1] = self.cosines(queries, entry_points)
        unexpanded = nodes != NO_NODE
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points[:, 0]] = True
        while len(active):
            best = np.where(unexpanded[active], cosines[active], -np.inf).argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = layer[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True
            neighbour_cosines = self.cosines(queries[active], neighbours)
            top_k = np.argpartition(
                -np.hstack([cosines[active], neighbour_cosines]), beam_width
            )[:, :beam_width]
            for state, new in (
                (nodes, neighbours),
                (cosines, neighbour_cosines),
                (unexpanded, neighbours != NO_NODE),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), top_k, axis=1
                )
            active = active[unexpanded[active].any(axis=1)]
        return nodes, cosines

    def _insert(self, nodes: np.ndarray, degree: int, beam_width: int) -> None:
        layer = self.layers[-1]
        vectors = self.vectors[nodes]
        # Graph search cannot reach nodes in the same batch, so compare each with the earlier ones.
        batch_cosines = np.where(
            np.tri(len(nodes), k=-1, dtype=bool), vectors @ vectors.T, -np.inf
        )
        earlier_nodes = nodes[np.argsort(-batch_cosines)[:, :degree]]
        earlier_nodes[earlier_nodes >= nodes[:, None]] = NO_NODE
        neighbours = self._choose(
            nodes,
            np.hstack([self.search(vectors, beam_width)[0], earlier_nodes]),
            degree,
        )
        layer[nodes, : neighbours.shape[1]] = neighbours

        rows, columns = np.nonzero(neighbours != NO_NODE)
        order = np.lexsort((columns, neighbours[rows, columns]))
        sources = nodes[rows[order]]
        targets = neighbours[rows, columns][order]
        starts, counts = arrays.runs(arrays.changes(targets))
        counts = np.minimum(counts, degree)
        targets = targets[starts]
        backlinks = np.full((len(targets), counts.max()), NO_NODE, np.int32)
        backlinks[np.arange(counts.max()) < counts[:, None]] = sources[
            arrays.concat_ranges(starts, counts)
        ]
        candidates = -np.sort(-np.hstack([layer[targets], backlinks]))
        layer[targets] = candidates[:, : 2 * degree]
        to_prune = np.flatnonzero(candidates[:, 2 * degree] != NO_NODE)
        for start in range(0, len(to_prune), BATCH_SIZE):
            batch = to_prune[start : start + BATCH_SIZE]
            layer[targets[batch]] = self._choose(
                targets[batch], candidates[batch], 2 * degree
            )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours nearest first, preferring those closer to the node than to any selected.

        This preserves edges leading out of dense clusters. The nearest pruned candidates fill any
        remaining slots.
        """
        cosines = self.cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, kind="stable")
        candidates, cosines = (
            np.take_along_axis(values, order, axis=1)
            for values in (candidates, cosines)
        )
        vectors = self.vectors.take(candidates, axis=0)
        closer_to_node = vectors @ vectors.transpose(0, 2, 1) < cosines[:, None, :]
        selected = candidates != NO_NODE
        for i in range(candidates.shape[1] - 1):
            selected[:, i + 1 :] &= (
                closer_to_node[:, i, i + 1 :] | ~selected[:, i, None]
            )
        order = np.argsort(~selected, kind="stable")[:, :max_neighbours]
        return np.take_along_axis(candidates, order, axis=1)

    def islands(self, min_similarity: float) -> np.ndarray:
        """Label each node with the lowest node id in its connected component.

        Only edges with a cosine similarity of at least ``min_similarity`` are considered.
        """
        layer = self.layers[-1]
        labels = np.arange(len(self.vectors))
        batches = [
            slice(start, start + BATCH_SIZE)
            for start in range(0, len(layer), BATCH_SIZE)
        ]
        cosines = np.vstack(
            [self.cosines(self.vectors[batch], layer[batch]) for batch in batches]
        )
        sources, columns = np.nonzero(cosines >= min_similarity)
        targets = layer[sources, columns]
        while np.any(labels[sources] != labels[targets]):
            endpoint_labels = labels[sources], labels[targets]
            np.minimum.at(
                labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
            )
            while np.any(labels != labels[labels]):
                labels = labels[labels]
        return labels


def layer_sizes(num_nodes: int, degree: int) -> list[int]:
    """Return the number of nodes in each layer, top layer first."""
    sizes = [num_nodes]
    while sizes[0] >= 2 * degree:
        sizes.insert(0, sizes[0] // degree)
    return sizes
