"""The in-memory part of a vector index: balanced centroids and a neighbour graph for searching them.

All vectors are L2-normalised. Distances are squared Euclidean, which gives the same ranking as cosine distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from matchlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

NO_LIST = -1

_NUM_NEIGHBOUR_LINKS = 24
_NUM_ENTRY_POINTS = 16
_ROWS_PER_BLOCK = 512
_EPSILON = 1e-9


class SearchParams(NamedTuple):
    """The beam `width` of the graph search, and the maximum `ratio` of a probed centroid's distance to the nearest."""

    width: int
    ratio: float


@dataclass(frozen=True)
class CentroidGraph:
    """Posting list centroids, their graph links, and the replication settings for boundary vectors."""

    centroids: np.ndarray
    links: np.ndarray
    max_replicas: int
    replica_ratio: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, max_replicas: int, replica_ratio: float
    ) -> "CentroidGraph":
        """Cluster a sample into `num_lists` posting lists of about equal size, and link their centroids.

        Each centroid links to its nearest neighbours and to the centroids at index offsets 1, 2, 4 and so on.
        These skip links keep the graph connected across distant clusters.
        """
        centroids = _refine_centroids(sample, np.array(_bisect(sample, num_lists)))
        neighbour_links = [
            np.argsort(distances, axis=1)[:, : _NUM_NEIGHBOUR_LINKS + 1]
            for distances in _iter_distance_blocks(centroids, centroids)
        ]
        skip_links = (
            np.arange(num_lists)[:, None] + 2 ** np.arange(num_lists.bit_length())
        ) % num_lists
        return cls(
            centroids,
            np.hstack([np.vstack(neighbour_links), skip_links]).astype(np.int32),
            max_replicas,
            replica_ratio,
        )

    def lists_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of assigned posting list ids per vector, padded with `NO_LIST`.

        A vector is assigned to its nearest centroid and replicated to others within `replica_ratio` of that distance.
        A candidate closer to an already selected centroid than to the vector is pruned, as the same queries probe both.
        """
        num_candidates = min(4 * self.max_replicas, len(self.centroids))
        assignments = [np.empty((0, num_candidates), np.int32)]
        for distances in _iter_distance_blocks(vectors, self.centroids):
            candidates = np.argpartition(distances, num_candidates - 1, axis=1)[
                :, :num_candidates
            ]
            candidates = np.take_along_axis(
                candidates,
                np.argsort(np.take_along_axis(distances, candidates, 1), axis=1),
                1,
            )
            distances = np.take_along_axis(distances, candidates, 1)
            candidate_centroids = self.centroids[candidates]
            is_occluded = (
                2 - 2 * candidate_centroids @ candidate_centroids.transpose(0, 2, 1)
                < distances[:, :, None]
            )
            selected = distances <= self.replica_ratio * distances[:, :1]
            for rank in range(1, num_candidates):
                already_selected = selected[:, :rank]
                selected[:, rank] &= ~(
                    already_selected & is_occluded[:, rank, :rank]
                ).any(1) & (already_selected.sum(1) < self.max_replicas)
            assignments.append(np.where(selected, candidates, NO_LIST).astype(np.int32))
        return np.vstack(assignments)

    def search(self, query: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `width` nearest centroids found by beam search, and their distances relative to the nearest."""
        visited = np.zeros(len(self.centroids), bool)
        frontier = np.arange(0, len(visited), max(len(visited) // _NUM_ENTRY_POINTS, 1))
        beam, distances = frontier[:0], np.zeros(0)
        while len(frontier):
            visited[frontier] = True
            candidates = np.concatenate([beam, frontier])
            distances = np.concatenate(
                [
                    distances,
                    np.maximum(2 - 2 * self.centroids[frontier] @ query, _EPSILON),
                ]
            )
            top_k = np.argsort(distances, kind="stable")[:width]
            neighbours = self.links[candidates[top_k[top_k >= len(beam)]]].ravel()
            beam = candidates[top_k]
            distances = distances[top_k]
            frontier = np.unique(neighbours[~visited[neighbours]])
        return beam, distances / distances[0]

    def probe(self, query: np.ndarray, params: SearchParams) -> np.ndarray:
        """Return the posting lists to scan for a query: fewer inside a cluster, more near cluster boundaries."""
        list_ids, ratios = self.search(query, params.width)
        return list_ids[ratios <= params.ratio]


def _iter_distance_blocks(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the vector-to-centroid distance matrix, one block of rows at a time."""
    for start in range(0, len(vectors), _ROWS_PER_BLOCK):
        yield np.maximum(
            2
            - 2
            * vectors[start : start + _ROWS_PER_BLOCK].astype(np.float32)
            @ centroids.T,
            _EPSILON,
        )


def _bisect(vectors: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    """Split `vectors` into equal-sized clusters by hierarchical 2-means, and return each cluster's vector sum."""
    if num_clusters == 1:
        return [vectors.sum(axis=0)]
    split_index = len(vectors) * (num_clusters // 2) // num_clusters
    direction = vectors[0] - vectors[np.argmin(vectors @ vectors[0])]
    for _ in range(6):
        order = np.argpartition(vectors @ direction, split_index)
        left = vectors[order[:split_index]]
        right = vectors[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, num_clusters // 2) + _bisect(
        right, num_clusters - num_clusters // 2
    )


def _refine_centroids(sample: np.ndarray, cluster_sums: np.ndarray) -> np.ndarray:
    """Run a few k-means iterations, penalising distances to large clusters to keep sizes balanced."""
    size_penalty = np.ones(len(cluster_sums), np.float32)
    for _ in range(3):
        labels = np.concatenate(
            [
                (block * size_penalty).argmin(axis=1)
                for block in _iter_distance_blocks(sample, _l2_normalize(cluster_sums))
            ]
        )
        sizes = np.bincount(labels, minlength=len(cluster_sums))
        cluster_sums[sizes > 0] = np.add.reduceat(
            sample[np.argsort(labels)], (np.cumsum(sizes) - sizes)[sizes > 0]
        )
        size_penalty *= ((sizes + 1) / (sizes.mean() + 1)) ** 0.05
    return _l2_normalize(cluster_sums)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON)
    ).astype(np.float32)
