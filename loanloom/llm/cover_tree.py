"""In-memory cover trees over normalized vectors, with dual-tree similarity search.

Based on Beygelzimer, Kakade and Langford (2006). Distances are Euclidean between unit vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from loanloom.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

RowPairs = tuple[np.ndarray, np.ndarray]

# Exceeds the rounding error of a distance, so pruning never discards a true match.
TOLERANCE = 1e-6

_LEAF_SIZE = 16
_BLOCK_NODES = 256


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def distance_to_cosine(distance: np.ndarray | float) -> np.ndarray | float:
    """Convert Euclidean distance between unit vectors to cosine similarity."""
    return 1 - distance**2 / 2


@dataclass(frozen=True)
class CoverTree:
    """Cover tree storing each node's centre, radius and child range in breadth-first order.

    A node's first child shares its centre. The children cover the node's points within half its
    radius and are separated by more than that. Once few enough points remain, each becomes a leaf.
    """

    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> CoverTree:
        """Build a tree from a non-empty array of vectors."""
        points = normalize_vectors(vectors)
        nodes = [np.arange(len(vectors))]
        radii, n_children = [], []
        for members in nodes:
            radius, children = (
                _split_node(points[members]) if len(members) > 1 else (0.0, [])
            )
            nodes.extend(members[child] for child in children)
            radii.append(radius)
            n_children.append(len(children))
        centres = np.array([members[0] for members in nodes])
        first_children = 1 + lengths_to_offsets(n_children)[:-1]
        return cls(
            vectors, centres, np.array(radii), first_children, np.array(n_children)
        )

    def pairs_with(self, other: CoverTree, cosine: float) -> Iterator[RowPairs]:
        """Yield batches of row pairs from this tree and ``other`` with similarity >= ``cosine``.

        A node pair is expanded only if its distance minus both radii is within the threshold.
        """
        max_distance = cosine_to_distance(cosine) + TOLERANCE
        root = np.zeros(1, np.int64)
        stack = [(root, root)]
        while stack:
            left, right = stack.pop()
            if len(left) > _BLOCK_NODES:
                stack += [(left[:_BLOCK_NODES], right), (left[_BLOCK_NODES:], right)]
                continue
            left, right, cosines = self._within(max_distance, left, other, right)
            left_is_leaf = self.n_children[left] == 0
            right_is_leaf = other.n_children[right] == 0
            if (is_match := left_is_leaf & right_is_leaf & (cosines >= cosine)).any():
                yield self.centres[left[is_match]], other.centres[right[is_match]]

            internal_nodes = left[~left_is_leaf]
            candidates = right[~left_is_leaf]
            for start, length in zip(*find_runs(internal_nodes)):
                neighbours = candidates[start : start + length]
                stack.append(
                    (self._opened(internal_nodes[[start]]), other._opened(neighbours))
                )
            if (expand_right := left_is_leaf & ~right_is_leaf).any():
                stack.append(
                    (
                        np.unique(left[expand_right]),
                        other._opened(np.unique(right[expand_right])),
                    )
                )

    def _within(
        self, max_distance: float, left: np.ndarray, other: CoverTree, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return node pairs within ``max_distance`` plus both radii, and their centres' cosines.

        A first pass using the largest radius in ``right`` prunes most pairs.
        """
        cosines = (
            self._points[self.centres[left]] @ other._points[other.centres[right]].T
        )
        upper_bounds = max_distance + self.radii[left, None] + other.radii[right].max()
        rows, columns = np.divmod(
            np.flatnonzero(cosines >= distance_to_cosine(upper_bounds)), len(right)
        )
        left = left[rows]
        right = right[columns]
        cosines = cosines[rows, columns]
        in_range = cosines >= distance_to_cosine(
            max_distance + self.radii[left] + other.radii[right]
        )
        return left[in_range], right[in_range], cosines[in_range]

    def _opened(self, nodes: np.ndarray) -> np.ndarray:
        """Expand internal nodes into their children, keeping leaves unchanged."""
        child_counts = self.n_children[nodes]
        return concat_ranges(
            np.where(child_counts > 0, self.first_children[nodes], nodes),
            np.maximum(child_counts, 1),
        )

    @cached_property
    def _points(self) -> np.ndarray:
        return normalize_vectors(self.vectors)


def _split_node(points: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Return the radius around the first point and each child's point indices, centre first."""
    radius = float(cosine_to_distance((points @ points[0]).min()))
    if len(points) <= _LEAF_SIZE or radius < TOLERANCE:
        return radius, list(np.arange(len(points))[:, None])
    children = []
    uncovered = np.ones(len(points), dtype=bool)
    while len(remaining := np.flatnonzero(uncovered)):
        centres = remaining[:_BLOCK_NODES]
        range_masks = points[centres] @ points[remaining].T >= distance_to_cosine(
            radius / 2
        )
        for centre, in_range in zip(centres, range_masks):
            if uncovered[centre]:
                uncovered[centre] = False
                covered = remaining[in_range][uncovered[remaining[in_range]]]
                uncovered[covered] = False
                children.append(np.append(centre, covered))
    return radius, children
