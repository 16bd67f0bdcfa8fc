"""Balanced centroids and their nearest-neighbour graph: the part of a vector index replicated to every task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from clicktable.llm.batches import concat_aranges, run_offsets

_NUM_NEIGHBOURS = 16
_BEAM_WIDTH = 16
_SPLIT_STEPS, _REFINE_STEPS = 4, 3
_POINT_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CentroidGraph:
    """A search graph where ``links[c]`` is the adjacency list of centroid c. Distances are squared Euclidean."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: int) -> "CentroidGraph":
        """Partition the distinct sample points into balanced clusters, refine the centroids, and build the graph."""
        points = np.unique(sample, axis=0)
        centroids = np.array(
            list(_balanced_bisecting_kmeans(points, min(num_clusters, len(points))))
        )
        for _ in range(_REFINE_STEPS):
            assignments = np.concatenate(
                [
                    block.argmin(axis=1)
                    for block in _iter_distance_blocks(points, centroids)
                ]
            )
            order = np.argsort(assignments, kind="stable")
            offsets = run_offsets(assignments[order])
            means = (
                np.add.reduceat(points[order], offsets[:-1]) / np.diff(offsets)[:, None]
            )
            centroids[assignments[order[offsets[:-1]]]] = means
        num_nodes = len(centroids)
        degree = min(num_nodes, _NUM_NEIGHBOURS + 1)
        knn_links = [
            block.argpartition(degree - 1)[:, :degree].copy()
            for block in _iter_distance_blocks(centroids, centroids)
        ]
        # Skip links at power-of-four offsets in bisection order keep the graph connected and its paths short.
        skip_links = (
            np.arange(num_nodes)[:, None]
            + 4 ** np.arange((num_nodes.bit_length() + 1) // 2)
        ) % num_nodes
        return cls(centroids, np.hstack([np.vstack(knn_links), skip_links]))

    def search(
        self, points: np.ndarray, ratio: float, most: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the centroids within ``ratio`` times the distance from each point to its nearest centroid.

        Return point and centroid indices, sorted by point and then distance. If set, ``most`` caps the number of
        centroids per point, and the search expands only candidates in the beam.
        """
        results = [np.empty((2, 0), np.int64)]
        for start in range(0, len(points), _POINT_BATCH_SIZE):
            batch = points[start : start + _POINT_BATCH_SIZE]
            point_idx, centroid_idx, distances, min_distances = self._walk(
                batch, 1.0 if most else ratio
            )
            is_selected = distances / ratio**2 <= min_distances[point_idx]
            if most:
                is_selected &= concat_aranges(np.bincount(point_idx)) < most
            results.append(np.stack([point_idx + start, centroid_idx])[:, is_selected])
        return tuple(np.hstack(results))

    def _walk(self, points: np.ndarray, ratio: float) -> tuple[np.ndarray, ...]:
        """Run a batched beam search, expanding every centroid that is in the beam or within the distance ratio.

        Return the point indices, centroid indices and distances of those candidates, sorted by point and distance,
        along with each point's minimum distance.
        """
        num_nodes = len(self.centroids)
        entry_nodes = np.arange(0, num_nodes, int(num_nodes**0.5))
        frontier = (np.arange(len(points))[:, None] * num_nodes + entry_nodes).ravel()
        visited = np.zeros(len(points) * num_nodes, bool)
        beam = np.full((len(points), _BEAM_WIDTH), np.inf, np.float32)
        candidates = []
        while len(frontier):
            visited[frontier] = True
            point_idx, centroid_idx = np.divmod(frontier, num_nodes)
            distances = self._distances(points, point_idx, centroid_idx)
            column_idx = concat_aranges(np.bincount(point_idx))
            new_distances = np.full(
                (len(points), column_idx.max() + 1), np.inf, np.float32
            )
            new_distances[point_idx, column_idx] = distances
            beam = np.sort(np.hstack([beam, new_distances]))[:, :_BEAM_WIDTH]
            is_candidate = (distances <= beam[point_idx, -1]) | (
                distances / ratio**2 <= beam[point_idx, 0]
            )
            candidates.append(
                (
                    point_idx[is_candidate],
                    centroid_idx[is_candidate],
                    distances[is_candidate],
                )
            )
            frontier = (
                point_idx[is_candidate, None] * num_nodes
                + self.links[centroid_idx[is_candidate]]
            ).ravel()
            frontier = np.sort(frontier[~visited[frontier]])
            frontier = frontier[run_offsets(frontier)[:-1]]
        point_idx, centroid_idx, distances = map(np.concatenate, zip(*candidates))
        order = np.lexsort((distances, point_idx))
        return point_idx[order], centroid_idx[order], distances[order], beam[:, 0]

    def _distances(
        self, points: np.ndarray, point_idx: np.ndarray, centroid_idx: np.ndarray
    ) -> np.ndarray:
        distances = np.empty(len(point_idx), np.float32)
        for start in range(0, len(point_idx), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            differences = points.take(point_idx[batch], axis=0) - self.centroids.take(
                centroid_idx[batch], axis=0
            )
            distances[batch] = np.einsum("ij,ij->i", differences, differences)
        return distances


def _iter_distance_blocks(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield row blocks of the point-to-centroid squared distance matrix, omitting each point's squared norm."""
    squared_norms = np.square(centroids).sum(axis=1)
    for start in range(0, len(points), _POINT_BATCH_SIZE):
        yield squared_norms - 2 * points[
            start : start + _POINT_BATCH_SIZE
        ] @ centroids.T


def _balanced_bisecting_kmeans(
    points: np.ndarray, num_clusters: int
) -> Iterator[np.ndarray]:
    """Yield centroids by recursive 2-means bisection, sizing each side in proportion to its number of clusters."""
    if num_clusters == 1:
        yield points.mean(axis=0)
        return
    split_idx = len(points) * (num_clusters // 2) // num_clusters
    direction = points[-1] - points[len(points) // 3]
    for _ in range(_SPLIT_STEPS):
        points = points[np.argsort(points @ direction, kind="stable")]
        direction = points[split_idx:].mean(axis=0) - points[:split_idx].mean(axis=0)
    yield from _balanced_bisecting_kmeans(points[:split_idx], num_clusters // 2)
    yield from _balanced_bisecting_kmeans(
        points[split_idx:], num_clusters - num_clusters // 2
    )
