"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

This follows Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs", 2018. For NumPy vectorization, searches run in lockstep and
nodes are inserted in batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_INSERT_BATCH_SIZE = 256
_MAX_BLOCK_CELLS = 4 * 1024 * 1024


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index. ``layers[0]`` holds the adjacency lists of all nodes; each higher layer covers only a prefix."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph from ``vectors``, which must be in random order because position determines their layers."""
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        widths = [2 * degree] + [degree] * len(sizes)
        graph = cls(
            vectors.astype(np.float32),
            [np.full(shape, NO_NODE, np.int32) for shape in zip(sizes, widths)],
        )
        start = 1
        while start < len(vectors):
            end = min(
                2 * start,
                start + _INSERT_BATCH_SIZE,
                *(size for size in sizes if size > start),
            )
            graph._insert(np.arange(start, end), degree, beam)
            start = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` most similar nodes found per query, padded with ``NO_NODE``, and their similarities."""
        queries, nodes = queries.astype(np.float32), np.zeros(
            (len(queries), 1), np.int32
        )
        for layer in reversed(self.layers[1:]):
            nodes, _ = self._search_layer(layer, queries, nodes, 1)
        return self._search_layer(self.layers[0], queries, nodes, beam)

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        """Insert a batch of nodes. They are not in the graph yet, so they are also compared with each other."""
        queries = self.vectors[batch]
        peers = np.tile(batch, (len(batch), 1))
        peer_similarities = queries @ queries.T
        np.fill_diagonal(peer_similarities, -np.inf)
        nodes = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers):
            in_layer = batch[0] < len(layer)
            nodes, similarities = self._search_layer(
                layer, queries, nodes, beam if in_layer else 1
            )
            if in_layer:
                _, nearest = _top_k(
                    beam,
                    np.hstack([similarities, peer_similarities]),
                    np.hstack([nodes, peers]),
                )
                layer[batch, :degree] = self._diverse(
                    batch, np.where(nearest == batch[:, None], NO_NODE, nearest), degree
                )
                self._link_back(layer, batch, degree)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search. At each step, every active query expands the best open node in its beam."""
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        similarities = np.full(nodes.shape, -np.inf, np.float32)
        is_open = np.zeros(nodes.shape, bool)
        active = np.arange(len(queries))
        candidates = entry_points
        while active.size:
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            candidates = np.where(is_new, candidates, NO_NODE)
            similarities[active], nodes[active], is_open[active] = _top_k(
                beam,
                np.hstack(
                    [
                        similarities[active],
                        self._similarities(queries[active], candidates),
                    ]
                ),
                np.hstack([nodes[active], candidates]),
                np.hstack([is_open[active], is_new]),
            )
            active = active[is_open[active].any(axis=1)]
            best = np.where(is_open[active], similarities[active], -np.inf).argmax(
                axis=1
            )
            is_open[active, best] = False
            candidates = layer[nodes[active, best]]
        return nodes, similarities

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == NO_NODE,
            -np.inf,
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours per node using the HNSW diversity heuristic.

        Candidates closer to the node than to any selected neighbour come first, and pruned candidates
        fill the remaining slots. This preserves edges that lead out of a dense cluster.
        """
        similarities = self._similarities(self.vectors[nodes], candidates)
        order = np.argsort(-similarities, axis=1)
        candidates, similarities = (
            np.take_along_axis(values, order, 1)
            for values in (candidates, similarities)
        )
        candidate_vectors = self.vectors.take(candidates, axis=0)
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            >= similarities[:, None, :]
        )
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1]):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :count], 1
        )

    def _link_back(self, layer: np.ndarray, batch: np.ndarray, degree: int) -> None:
        """Add up to ``degree`` reverse edges from each neighbour to the batch, pruning overfull adjacency lists."""
        sources = np.tile(batch, degree)
        targets = layer[batch, :degree].T.ravel()
        is_new = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(axis=1)
        order = np.argsort(targets[is_new], kind="stable")
        sources = sources[is_new][order]
        targets = targets[is_new][order]
        nodes, group_starts, rows = np.unique(
            targets, return_index=True, return_inverse=True
        )
        ranks = np.arange(len(targets)) - group_starts[rows]
        new_neighbours = np.full((len(nodes), degree), NO_NODE, np.int32)
        new_neighbours[rows[ranks < degree], ranks[ranks < degree]] = sources[
            ranks < degree
        ]

        width = layer.shape[1]
        candidates = -np.sort(-np.hstack([layer[nodes], new_neighbours]), axis=1)
        layer[nodes] = candidates[:, :width]
        overfull = np.flatnonzero(candidates[:, width] != NO_NODE)
        block_size = max(
            1,
            _MAX_BLOCK_CELLS
            // (candidates.shape[1] * max(candidates.shape[1], self.vectors.shape[1])),
        )
        for block in (
            overfull[start : start + block_size]
            for start in range(0, len(overfull), block_size)
        ):
            layer[nodes[block]] = self._diverse(nodes[block], candidates[block], width)


def _top_k(k: int, similarities: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Return the top ``k`` similarities per row, unsorted, and the corresponding entries of ``arrays``."""
    indices = np.argpartition(-similarities, k - 1, axis=1)[:, :k]
    indices += np.arange(len(indices))[:, None] * similarities.shape[1]
    return [values.take(indices) for values in (similarities, *arrays)]
