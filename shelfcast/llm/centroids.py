"""The vector index's centroids and their nearest-neighbour graph, held in memory by every task.

All points and centroids are unit vectors, so a larger dot product means a smaller distance.
"""

import heapq
from bisect import insort

import numpy as np

_KMEANS_ITERATIONS = 10

# Number of nearest neighbours linked to each centroid, and the minimum beam width of a search.
_GRAPH_DEGREE = 16
_BEAM_WIDTH = 16

# Maximum number of cells in the dot product matrix of one batch.
MAX_MATRIX_CELLS = 2**21


def row_batch_slices(num_rows: int, num_columns: int) -> list[slice]:
    """Split a matrix's rows into batch slices sized to fit ``MAX_MATRIX_CELLS``."""
    batch_size = max(MAX_MATRIX_CELLS // max(num_columns, 1), 1)
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _distance(dot: np.ndarray) -> np.ndarray:
    """Convert dot products to Euclidean distances, clamped above 0 so that ratios are defined."""
    return np.sqrt(np.maximum(2 - 2 * dot, 1e-12))


def fit_balanced_centroids(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit the centroids of ``k`` equally sized clusters using balanced bisecting k-means."""
    if k == 1:
        return l2_normalise(points.mean(axis=0, keepdims=True))
    left_size = len(points) * (k // 2) // k
    direction = rng.normal(size=points.shape[1])
    for _ in range(_KMEANS_ITERATIONS):
        is_left = np.zeros(len(points), bool)
        is_left[np.argpartition(points @ direction, left_size)[:left_size]] = True
        direction = (
            np.where(is_left, -1 / left_size, 1 / (len(points) - left_size)) @ points
        )
    halves = ((points[is_left], k // 2), (points[~is_left], k - k // 2))
    return np.vstack(
        [fit_balanced_centroids(half, half_k, rng) for half, half_k in halves]
    )


class CentroidGraph:
    """An undirected k-NN graph of centroids, kept connected by also linking each to the next."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        adjacency = [set() for _ in centroids]
        for batch in row_batch_slices(len(centroids), len(centroids)):
            nearest, _ = self._nearest(centroids[batch], _GRAPH_DEGREE + 1)
            for node, neighbours in enumerate(nearest.tolist(), batch.start):
                for neighbour in (*neighbours, (node + 1) % len(adjacency)):
                    adjacency[node].add(neighbour)
                    adjacency[neighbour].add(node)
        self._links = [np.array(sorted(neighbours)) for neighbours in adjacency]
        self._entries = np.arange(
            0, len(centroids), max(len(centroids) // _BEAM_WIDTH, 1)
        )

    def assign(
        self, points: np.ndarray, max_replicas: int, boundary_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's candidate posting lists, nearest first, and an assignment mask.

        A point is assigned to its nearest list and replicated to lists within ``boundary_ratio``
        times that distance. A list is skipped if it is closer to an already assigned list than to
        the point, because queries tend to probe both lists together.
        """
        list_ids, distances = self._nearest(points, 2 * max_replicas)
        assigned = distances <= boundary_ratio * distances[:, :1]
        candidates = self.centroids[list_ids]
        pair_distances = _distance(candidates @ candidates.transpose(0, 2, 1))
        for rank in range(1, list_ids.shape[1]):
            redundant = assigned[:, :rank] & (
                pair_distances[:, rank, :rank] < distances[:, [rank]]
            )
            at_replica_limit = assigned[:, :rank].sum(axis=1) >= max_replicas
            assigned[:, rank] &= ~(redundant.any(axis=1) | at_replica_limit)
        return list_ids, assigned

    def select(
        self, query: np.ndarray, ratio: float, sizes: np.ndarray, min_points: int
    ) -> np.ndarray:
        """Select posting lists within ``ratio`` times the nearest distance, by best-first search.

        More lists are added, nearest first, until their ``sizes`` sum to at least ``min_points``.
        """
        visited = np.zeros(len(self.centroids), bool)
        frontier = []
        results = []
        num_points = 0
        new_nodes = self._entries
        while True:
            visited[new_nodes] = True
            for entry in zip(
                _distance(self.centroids[new_nodes] @ query).tolist(),
                new_nodes.tolist(),
            ):
                heapq.heappush(frontier, entry)
            if not frontier:
                break
            distance, node = heapq.heappop(frontier)
            can_stop = num_points >= min_points and len(results) >= _BEAM_WIDTH
            if can_stop and distance > max(
                results[_BEAM_WIDTH - 1][0], ratio * results[0][0]
            ):
                break
            insort(results, (distance, node))
            num_points += sizes[node]
            new_nodes = self._links[node][~visited[self._links[node]]]
        distances, list_ids = map(np.array, zip(*results))
        is_required = np.cumsum(sizes[list_ids]) - sizes[list_ids] < min_points
        return list_ids[is_required | (distances <= ratio * distances[0])]

    def _nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        k = min(k, len(self.centroids))
        dots = points @ self.centroids.T
        list_ids = np.argpartition(-dots, k - 1, axis=1)[:, :k]
        dots = np.take_along_axis(dots, list_ids, axis=1)
        order = np.lexsort((list_ids, -dots), axis=1)
        return np.take_along_axis(list_ids, order, 1), _distance(
            np.take_along_axis(dots, order, 1)
        )
