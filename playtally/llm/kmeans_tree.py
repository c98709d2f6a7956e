"""Hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2014)."""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between rows. Fast, but precision is limited by that of the squared norms."""
    return (
        (left * left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + (right * right).sum(axis=1)
    )


@dataclass(frozen=True)
class KMeansTree:
    """A tree of centroids rooted at node 0. `children[node]` holds a node's child indices and is empty for a leaf."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: float, seed: int
    ) -> "KMeansTree":
        """Split the sample with k-means until each cluster has at most `leaf_size` vectors or only identical ones."""
        rng = np.random.default_rng(seed)
        centres = [sample.mean(axis=0)]
        children = []
        queue = deque([sample])
        while queue:
            vectors = queue.popleft()
            clusters = _kmeans_partition(
                vectors, min(branching, math.ceil(len(vectors) / leaf_size)), rng
            )
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(centres), len(centres) + len(clusters)))
            centres += [cluster.mean(axis=0) for cluster in clusters]
            queue += clusters
        return cls(np.array(centres), children)

    @property
    def leaf_count(self) -> int:
        return sum(not children for children in self.children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest centroid."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self.children[node]:
                nearest = squared_distances(
                    vectors[rows], self.centres[children.start : children.stop]
                ).argmin(axis=1)
                stack += [
                    (children[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def leaves_near(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, always expanding the nearest queued node regardless of its depth."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                distances = np.square(
                    self.centres[children.start : children.stop] - vector
                ).sum(axis=1)
                for entry in zip(distances.tolist(), children, strict=True):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _kmeans_partition(
    vectors: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return at most `max_clusters` non-empty clusters using Lloyd's algorithm with k-means++ initialization."""
    centres = []
    min_sq_distances = np.full(len(vectors), np.inf)
    while len(centres) < max_clusters and min_sq_distances.any():
        centres.append(
            vectors[np.argmax(min_sq_distances / rng.exponential(size=len(vectors)))]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(vectors - centres[-1]).sum(axis=1)
        )
    for _ in range(_LLOYD_ITERATIONS if len(centres) > 1 else 1):
        nearest = squared_distances(vectors, np.array(centres)).argmin(axis=1)
        clusters = [vectors[nearest == centre] for centre in np.unique(nearest)]
        centres = [cluster.mean(axis=0) for cluster in clusters]
    return clusters
