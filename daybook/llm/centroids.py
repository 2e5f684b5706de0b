"""The in-memory part of a posting-list index: balanced centroids and a graph to search them."""

import numpy as np

from daybook.llm.arrays import batch_slices

_MAX_CELLS_PER_BATCH = 1 << 20
_SPLIT_STEPS, _LLOYD_STEPS = 3, 6
_GRAPH_DEGREE = 24
_ENTRY_POINTS = 32
_EXPANDED_AT_ONCE = 8


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, trading precision for speed."""
    sq_dists = -2 * queries @ points.T
    sq_dists += (queries**2).sum(axis=1)[:, None]
    sq_dists += (points**2).sum(axis=1)
    return np.maximum(sq_dists, 0, out=sq_dists)


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest points, nearest first."""
    k = min(k, len(points))
    indices = np.empty((len(queries), k), np.int64)
    distances = np.empty((len(queries), k))
    for batch in batch_slices(np.full(len(queries), len(points)), _MAX_CELLS_PER_BATCH):
        sq_dists = squared_distances(queries[batch], points)
        top_k = np.argpartition(sq_dists, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(sq_dists, top_k, axis=1), axis=1)
        indices[batch] = np.take_along_axis(top_k, order, axis=1)
        distances[batch] = np.sqrt(np.take_along_axis(sq_dists, indices[batch], axis=1))
    return indices, distances


def balanced_centroids(points: np.ndarray, cluster_size: int) -> np.ndarray:
    """Compute centroids of balanced clusters averaging at most ``cluster_size`` points.

    Recursive median splits give equal-sized initial clusters. Lloyd iterations then refine them,
    with a penalty that grows with cluster size to keep them balanced.
    """
    centroids = np.array(
        [cluster.mean(axis=0) for cluster in _bisect_at_median(points, cluster_size)]
    )
    penalties = np.ones(len(centroids))
    labels = np.empty(len(points), np.int64)
    for _ in range(_LLOYD_STEPS):
        for batch in batch_slices(
            np.full(len(points), len(centroids)), _MAX_CELLS_PER_BATCH
        ):
            labels[batch] = (
                squared_distances(points[batch], centroids) * penalties
            ).argmin(axis=1)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        penalties *= ((sizes + 1) / (sizes.mean() + 1)) ** 0.01
    return centroids[sizes > 0]


def _bisect_at_median(points: np.ndarray, cluster_size: int) -> list[np.ndarray]:
    if len(points) <= cluster_size:
        return [points]
    direction = points[0] - points[-1]
    for _ in range(_SPLIT_STEPS):
        low, high = np.array_split(points[np.argsort(points @ direction)], 2)
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _bisect_at_median(low, cluster_size) + _bisect_at_median(high, cluster_size)


class CentroidGraph:
    """A nearest-neighbour graph of centroids, with a few long-range edges to keep it connected."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        size = len(centroids)
        long_links = (
            np.arange(size)[:, None] + 2 ** np.arange(size.bit_length())
        ) % size
        self._links = np.hstack(
            [find_k_nearest(centroids, centroids, _GRAPH_DEGREE + 1)[0], long_links]
        )
        self._entry_points = np.unique(
            np.linspace(0, size - 1, _ENTRY_POINTS).astype(int)
        )

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Approximate ``find_k_nearest`` with a best-first beam search, vectorised over queries."""
        size = len(self.centroids)
        rows = np.arange(len(queries))[:, None]
        beam_width = min(size, k + _ENTRY_POINTS)
        beam = np.zeros((len(queries), beam_width), np.int64)
        distances = np.full(beam.shape, np.inf)
        is_open = np.zeros(beam.shape, bool)
        is_visited = np.zeros((len(queries), size), bool)
        candidates = np.tile(self._entry_points, (len(queries), 1))
        while True:
            is_new = ~is_visited[rows, candidates] & (
                np.diff(candidates, axis=1, prepend=-1) > 0
            )
            is_visited[rows, candidates] = True
            candidate_distances = np.full(candidates.shape, np.inf)
            deltas = queries[np.nonzero(is_new)[0]] - self.centroids[candidates[is_new]]
            candidate_distances[is_new] = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))

            distances = np.hstack([distances, candidate_distances])
            nearest = np.argsort(distances, axis=1, kind="stable")[:, :beam_width]
            beam = np.hstack([beam, candidates])[rows, nearest]
            distances = distances[rows, nearest]
            is_open = np.hstack([is_open, is_new])[rows, nearest]
            if not is_open.any():
                return beam[:, :k], distances[:, :k]
            to_expand = np.argsort(~is_open, axis=1, kind="stable")[
                :, :_EXPANDED_AT_ONCE
            ]
            is_open[rows, to_expand] = False
            candidates = np.sort(
                self._links[beam[rows, to_expand]].reshape(len(queries), -1), axis=1
            )
