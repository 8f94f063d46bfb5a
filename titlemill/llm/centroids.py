"""In-memory part of the vector index: balanced centroids on the unit sphere and a proximity graph to search them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPLIT_ITERATIONS = 6
_REFINEMENT_ITERATIONS = 3
_GRAPH_DEGREE = 16
_CANDIDATE_NEIGHBOURS = 48
_MAX_BLOCK_CELLS = 1 << 21


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. Zero rows stay zero."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def fit_balanced_centroids(points: np.ndarray, max_centroids: int) -> np.ndarray:
    """Cluster the unit vectors ``points`` into similarly sized clusters and return at most ``max_centroids`` centroids.

    Uses bisecting 2-means with each split forced at a fixed rank, so dense regions get centroids in proportion to
    their share of the points. A few k-means iterations then refine the clusters.
    """
    rng = np.random.default_rng(0)
    centroids = []
    stack = [(points, min(max_centroids, len(points)))]
    while stack:
        members, n_clusters = stack.pop()
        if n_clusters == 1:
            centroids.append(members.mean(axis=0))
            continue
        split_index = len(members) * (n_clusters // 2) // n_clusters
        direction = rng.normal(size=points.shape[1])
        for _ in range(_SPLIT_ITERATIONS):
            left, right = np.split(
                members[np.argsort(members @ direction, kind="stable")], [split_index]
            )
            direction = right.mean(axis=0) - left.mean(axis=0)
        stack += [(left, n_clusters // 2), (right, n_clusters - n_clusters // 2)]
    centroids = normalize_rows(np.array(centroids))
    for _ in range(_REFINEMENT_ITERATIONS):
        sums = np.zeros_like(centroids)
        for block in split_into_blocks(points, len(centroids)):
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        centroids = normalize_rows(sums[sums.any(axis=1)]) if sums.any() else centroids
    return centroids


def split_into_blocks(rows: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    """Split ``rows`` into contiguous blocks to bound memory use."""
    block_size = max(1, _MAX_BLOCK_CELLS // cells_per_row)
    return np.split(rows, range(block_size, len(rows), block_size))


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids and the indices of their ``neighbours``. Each links to the next centroid, so all are reachable."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build the graph, preferring neighbours not occluded by a closer one, as in a relative neighbourhood graph."""
        adjacency = []
        for node, centroid in enumerate(centroids):
            similarity = centroids @ centroid
            successor = (node + 1) % len(centroids)
            candidates = np.argsort(-similarity, kind="stable")[:_CANDIDATE_NEIGHBOURS]
            candidates = candidates[(candidates != node) & (candidates != successor)]
            occludes = (
                centroids[candidates] @ centroids[candidates].T > similarity[candidates]
            )
            is_occluded = np.zeros(len(candidates), bool)
            for rank in range(len(candidates)):
                is_occluded[rank + 1 :] |= (
                    occludes[rank, rank + 1 :] & ~is_occluded[rank]
                )
            adjacency.append(
                [
                    successor,
                    *candidates[np.argsort(is_occluded, kind="stable")][
                        : _GRAPH_DEGREE - 1
                    ],
                ]
            )
        return cls(centroids, np.array(adjacency))

    def nearest(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the ``beam`` approximate nearest centroids for each unit vector."""
        beam, cells_per_row = (
            min(beam, len(self.centroids)),
            len(self.centroids) + _GRAPH_DEGREE * points.shape[1],
        )
        nodes, similarity = zip(
            *(
                self._walk(block, beam)
                for block in split_into_blocks(points, cells_per_row)
            ),
            strict=True,
        )
        return np.concatenate(nodes), np.sqrt(
            np.maximum(2 - 2 * np.concatenate(similarity), 1e-12)
        )

    def _walk(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized best-first beam search. Each iteration expands every point's best unexpanded node."""
        entry_nodes = np.arange(beam) * len(self.centroids) // beam
        nodes = np.tile(entry_nodes, (len(points), 1))
        similarity = points @ self.centroids[entry_nodes].T
        is_open = np.ones(nodes.shape, bool)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[:, entry_nodes] = True
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best = np.where(is_open[active], similarity[active], -np.inf).argmax(axis=1)
            is_open[active, best] = False
            candidates = self.neighbours[nodes[active, best]]
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            candidate_similarity = np.where(
                is_new,
                np.einsum("nkd,nd->nk", self.centroids[candidates], points[active]),
                -np.inf,
            )
            top_k = np.argsort(
                -np.hstack((similarity[active], candidate_similarity)),
                axis=1,
                kind="stable",
            )[:, :beam]
            for state, new_values in (
                (nodes, candidates),
                (similarity, candidate_similarity),
                (is_open, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack((state[active], new_values)), top_k, axis=1
                )
        return nodes, similarity
