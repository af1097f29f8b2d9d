"""In-memory part of the vector index: balanced centroids and a nearest-neighbor graph for searching them.

All vectors are L2-normalized. The metric is cosine distance, which equals half the squared Euclidean distance.
"""

import numpy as np

from claimtrail.llm.ragged import Ragged
from claimtrail.llm.vectors import normalize_rows

_BLOCK_ROWS = 256
_SPLIT_PASSES = 6
_REFINING_PASSES = 5
_GRAPH_DEGREE = 16
_BEAM_WIDTH = 16
# Keeps distance ratios finite when a vector coincides with a centroid.
_MIN_DISTANCE = 1e-9


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_BLOCK_ROWS, len(rows), _BLOCK_ROWS))


def _balanced_bisecting_kmeans(vectors: np.ndarray, k: int) -> list[np.ndarray]:
    """Return the centers of ``k`` equal-sized clusters, using recursive size-constrained 2-means splits."""
    if k == 1:
        # Use the median: one outlier could pull the mean out of a tight cluster, leaving it to other centroids.
        return [np.median(vectors, axis=0)]
    split_index = len(vectors) * (k // 2) // k
    direction = vectors[-1] - vectors[0]
    for _ in range(_SPLIT_PASSES):
        lower, upper = np.split(
            vectors[np.argsort(vectors @ direction, kind="stable")], [split_index]
        )
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    return _balanced_bisecting_kmeans(lower, k // 2) + _balanced_bisecting_kmeans(
        upper, k - k // 2
    )


def fit_balanced_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids that partition ``sample`` into clusters of roughly equal size.

    As in k-means, each iteration assigns vectors to their nearest centroid. It then reallocates the centroids in
    proportion to cluster size, so oversized clusters are split and undersized ones are dropped.
    """
    k = min(k, len(sample))
    centroids = normalize_rows(np.array(_balanced_bisecting_kmeans(sample, k)))
    for _ in range(_REFINING_PASSES):
        assignments = np.concatenate(
            [
                (block @ centroids.T).argmax(axis=1)
                for block in _split_into_blocks(sample)
            ]
        )
        clusters = Ragged.gathered([(assignments, np.arange(len(sample)))], k)
        quotas, remainders = np.divmod(clusters.lengths * k, len(sample))
        quotas[np.argsort(-remainders, kind="stable")[: k - quotas.sum()]] += 1
        centers = [
            _balanced_bisecting_kmeans(sample[members], quota)
            for members, quota in zip(clusters, quotas)
            if quota
        ]
        centroids = normalize_rows(np.vstack(centers))
    return centroids


class CentroidGraph:
    """Undirected k-nearest-neighbor graph of centroids, with ring edges to keep the graph connected."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        nearest = [
            np.argsort(self.distances(block))[:, : _GRAPH_DEGREE + 1]
            for block in _split_into_blocks(centroids)
        ]
        adjacency = [set() for _ in centroids]
        for node, neighbors in enumerate(np.vstack(nearest).tolist()):
            for neighbor in [*neighbors, (node + 1) % len(centroids)]:
                adjacency[node].add(neighbor)
                adjacency[neighbor].add(node)
        self._links = [np.array(sorted(neighbors)) for neighbors in adjacency]

    def __len__(self) -> int:
        return len(self.centroids)

    def distances(
        self, vectors: np.ndarray, nodes: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the cosine distances from one or more vectors to the centroids in ``nodes`` (all by default)."""
        return np.maximum(1 - vectors @ self.centroids[nodes].T, _MIN_DISTANCE)

    def search(self, query: np.ndarray, ratio: float) -> tuple[np.ndarray, int]:
        """Run a beam search for the centroids nearest to ``query``.

        Each step expands the `_BEAM_WIDTH` nearest visited nodes and all those within ``ratio`` times the minimum
        distance. Returns the visited centroids, nearest first, and the number that are within that ratio.
        """
        is_visited, is_expanded = np.zeros((2, len(self)), bool)
        visited = np.zeros(0, np.int64)
        distances = np.zeros(0)
        frontier = np.arange(0, len(self), max(len(self) // _BEAM_WIDTH, 1))
        while True:
            is_visited[frontier] = True
            visited = np.append(visited, frontier)
            distances = np.append(distances, self.distances(query, frontier))
            order = np.argsort(distances, kind="stable")
            visited = visited[order]
            distances = distances[order]
            num_within_ratio = int(
                np.searchsorted(distances, ratio * distances[0], "right")
            )
            beam = visited[: max(num_within_ratio, _BEAM_WIDTH)]
            beam = beam[~is_expanded[beam]]
            if not len(beam):
                return visited, num_within_ratio
            is_expanded[beam] = True
            neighbors = np.concatenate([self._links[node] for node in beam])
            frontier = np.unique(neighbors[~is_visited[neighbors]])

    def assign(
        self, vectors: np.ndarray, max_replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's ``max_replicas`` nearest centroids and a mask of the posting lists it is assigned to.

        A vector is always assigned to its nearest centroid. A vector near a cluster boundary is also replicated to
        centroids within ``ratio`` times that distance. A candidate is pruned if it is closer to an already selected
        centroid than to the vector, since it would cover no new direction.
        """
        candidates, assignment_masks = [], []
        for block in _split_into_blocks(vectors):
            all_distances = self.distances(block)
            num_candidates = min(max_replicas, len(self))
            nearest = np.argpartition(all_distances, np.arange(num_candidates), axis=1)[
                :, :num_candidates
            ]
            distances = np.take_along_axis(all_distances, nearest, axis=1)
            is_assigned = distances <= ratio * distances[:, :1]
            pairwise_distances = 1 - self.centroids[nearest] @ self.centroids[
                nearest
            ].transpose(0, 2, 1)
            for rank in range(1, num_candidates):
                is_redundant = is_assigned[:, :rank] & (
                    pairwise_distances[:, rank, :rank] < distances[:, rank, None]
                )
                is_assigned[:, rank] &= ~is_redundant.any(axis=1)
            candidates.append(nearest)
            assignment_masks.append(is_assigned)
        return np.vstack(candidates), np.vstack(assignment_masks)
