"""Find vector pairs whose cosine similarity meets a threshold, evaluating as few dimensions as possible.

Vectors are normalized to unit length and rotated onto their principal axes, which preserves cosines.
Each dot product is then accumulated starting from the leading dimensions. The remaining dimensions add
at most the product of the two suffix norms, so a pair is pruned once that upper bound is below the threshold.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from chunkwell.functions.matrices import normalize_rows

# Number of leading axes used to sort vectors and to compute the bounding box of a group of vectors.
BOUNDING_BOX_AXES = 8

# The first pruning checkpoint is where a typical pair's squared distance is this many times the squared link radius.
FIRST_CHECKPOINT_CONTRAST = 4
CHECKPOINT_GROWTH = 1.5

# Per-dimension tolerance for the bounds, which are computed in single precision.
FLOAT32_TOLERANCE = 32 * float(np.finfo(np.float32).eps)


class PrincipalAxes(NamedTuple):
    """The principal axes of unit vectors, stored as the columns of ``directions`` by descending ``variances``."""

    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize vectors and project them onto the axes.

        Vectors of a different dimension are only normalized, which makes the search slower but still exact.
        """
        normalized = unit_vectors(vectors)
        return (
            (normalized - self.mean) @ self.directions
            if normalized.shape[1] == len(self.mean)
            else normalized
        )

    def stops(self, dimension: int, threshold: float) -> list[int]:
        """Return the pruning checkpoints, each as the number of dimensions evaluated so far."""
        variances = (
            self.variances
            if dimension == len(self.mean)
            else np.full(dimension, 1 / dimension)
        )
        checkpoint = 1 + int(
            np.searchsorted(
                np.cumsum(variances), FIRST_CHECKPOINT_CONTRAST * (1 - threshold)
            )
        )
        checkpoints = []
        checkpoint = min(checkpoint, math.ceil(dimension / 2))
        while checkpoint < dimension:
            checkpoints.append(checkpoint)
            checkpoint = math.ceil(checkpoint * CHECKPOINT_GROWTH)
        return [*checkpoints, dimension]


class VectorTile:
    """A few hundred vectors, laid out so that each checkpoint updates all pairwise bounds with one matrix product.

    For centered coordinates c, the cosine is ``base + base' + c . c'``, where base is ``(1 - c . c) / 2``.
    Each checkpoint adds its dimensions and the new product of suffix norms, and subtracts the previous product.
    """

    def __init__(
        self, vectors: np.ndarray, axes: PrincipalAxes, threshold: float
    ) -> None:
        self.vectors = vectors
        points = axes.coordinates(vectors)
        self.low, self.high = bounding_box(points)
        base = (1 - np.vecdot(points, points)) / 2
        ones = np.ones(len(points))
        left_terms = [base, ones]
        right_terms = [ones, base]
        self.as_left = []
        self.as_right = []
        for start, stop in pairwise([0, *axes.stops(points.shape[1], threshold)]):
            suffix_norms = np.sqrt(np.vecdot(points[:, stop:], points[:, stop:]))
            self.as_left.append(
                np.column_stack(
                    [points[:, start:stop], suffix_norms, *left_terms]
                ).astype(np.float32)
            )
            self.as_right.append(
                np.column_stack(
                    [points[:, start:stop], suffix_norms, *right_terms]
                ).astype(np.float32)
            )
            left_terms = [suffix_norms]
            right_terms = [-suffix_norms]


class LinkMatrix(NamedTuple):
    """Boolean adjacency matrix ``linked`` between selected ``rows`` of one tile and ``columns`` of another."""

    rows: np.ndarray
    columns: np.ndarray
    linked: np.ndarray


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return normalize_rows(_rescale_vectors(vectors))


def link_radius(threshold: float) -> float:
    """Return an upper bound on the Euclidean distance between unit vectors that meet the cosine threshold."""
    return math.sqrt(2 - 2 * threshold) + 1e-6


def bounding_box(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return points[:, :BOUNDING_BOX_AXES].min(axis=0), points[:, :BOUNDING_BOX_AXES].max(
        axis=0
    )


def find_candidate_pairs(
    left: VectorTile, right: VectorTile, threshold: float, stops: int | None = None
) -> LinkMatrix | None:
    """Return the pairs that can still meet the threshold after ``stops`` checkpoints (default: all), or None.

    A row or column is pruned as soon as it has no candidates left. In a self-join, each pair is returned once.
    """
    gaps = np.maximum(np.maximum(left.low - right.high, right.low - left.high), 0)
    if gaps @ gaps > link_radius(threshold) ** 2:
        return None
    cutoff = threshold - FLOAT32_TOLERANCE * (left.vectors.shape[1] + BOUNDING_BOX_AXES)
    rows = np.arange(len(left.vectors))
    columns = np.arange(len(right.vectors))
    upper_bound = left.as_left[0] @ right.as_right[0].T
    if left is right:
        upper_bound[rows[:, None] >= columns] = -np.inf
    for checkpoint_idx in range(stops or len(left.as_left)):
        if checkpoint_idx:
            upper_bound += (
                left.as_left[checkpoint_idx][rows]
                @ right.as_right[checkpoint_idx][columns].T
            )
        if not (has_candidate := upper_bound.max(axis=1) >= cutoff).any():
            return None
        rows = rows[has_candidate]
        upper_bound = upper_bound[has_candidate]
        has_candidate = upper_bound.max(axis=0) >= cutoff
        columns = columns[has_candidate]
        upper_bound = upper_bound.compress(has_candidate, axis=1)
    return LinkMatrix(rows, columns, upper_bound >= cutoff)


def find_links(
    left: VectorTile, right: VectorTile, threshold: float
) -> LinkMatrix | None:
    """Find candidate pairs and verify each in double precision against the original vectors."""
    if (candidates := find_candidate_pairs(left, right, threshold)) is None:
        return None
    a = _rescale_vectors(left.vectors[candidates.rows])
    b = _rescale_vectors(right.vectors[candidates.columns])
    cosines = a @ b.T / np.sqrt(np.outer(np.vecdot(a, a), np.vecdot(b, b)))
    return candidates._replace(linked=candidates.linked & (cosines >= threshold))


class UnionFind:
    """Disjoint sets, each rooted at its smallest node. Edges come as matrices, so cliques need no edge list."""

    def __init__(self, size: int) -> None:
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        parent = self._parent
        ancestors = parent[nodes]
        while (parent[ancestors] != ancestors).any():
            parent[ancestors] = parent[parent[ancestors]]
            ancestors = parent[ancestors]
        parent[nodes] = ancestors
        return ancestors

    def join(self, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray) -> None:
        """Union connected nodes, merging along one cross-component edge per node each round until none remain."""
        while True:
            left_roots = self.roots(left)
            right_roots = self.roots(right)
            cross_edges = adjacency & (left_roots[:, None] != right_roots)
            if not (rows := cross_edges.any(axis=1)).any():
                return
            columns = cross_edges.any(axis=0)
            src_roots = np.concatenate([left_roots[rows], right_roots[columns]])
            dst_roots = np.concatenate(
                [
                    right_roots[cross_edges.argmax(axis=1)[rows]],
                    left_roots[cross_edges.argmax(axis=0)[columns]],
                ]
            )
            np.minimum.at(
                self._parent,
                np.maximum(src_roots, dst_roots),
                np.minimum(src_roots, dst_roots),
            )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    vectors = vectors.astype(np.float64, copy=False)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
