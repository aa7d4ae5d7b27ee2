"""Spherical k-means on weighted points that fit in one task's memory. Each point is a sum of unit vectors."""

from __future__ import annotations

import numpy as np

from chunkwell.functions.matrices import (
    distance_ticks,
    slabs,
    pack_vectors,
    normalize_rows,
    factorize,
)

MAX_ITERATIONS = 12
SEED_TRIALS = 4

# Sum this many dimensions at a time to bound memory, as bincount needs an index array as large as the values.
SUM_BLOCK_DIMENSIONS = 32


def fit_centres(
    points: np.ndarray, weights: np.ndarray, max_centres: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit up to ``max_centres`` centres and return them with their weights.

    Uses greedy k-means++ initialization (Arthur and Vassilvitskii, 2007), followed by Lloyd iterations.
    """
    is_nonzero = points.any(axis=1)
    if not is_nonzero.any():
        return points[:1], weights[:1]
    points = points[is_nonzero]
    weights = weights[is_nonzero]
    unit_vectors = normalize_rows(points)
    rng = np.random.default_rng(0)
    seeds = [weights.argmax()]
    costs = weights * distance_ticks(unit_vectors @ unit_vectors[seeds[0]])
    while len(seeds) < max_centres and costs.any():
        candidates = rng.choice(len(unit_vectors), SEED_TRIALS, p=costs / costs.sum())
        candidate_costs = np.minimum(
            costs, weights * distance_ticks(unit_vectors[candidates] @ unit_vectors.T)
        )
        best = candidate_costs.sum(axis=1).argmin()
        seeds.append(candidates[best])
        costs = candidate_costs[best]
    sums, labels = unit_vectors[seeds], None
    for _ in range(MAX_ITERATIONS):
        previous_labels = labels
        labels = (unit_vectors @ normalize_rows(sums).T).argmax(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        sums, cluster_weights = _sum_by_group(points, weights, labels)
    return normalize_rows(sums), cluster_weights


def build_coreset(
    points: np.ndarray, weights: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum duplicate points. If more than ``max_size`` remain, sample that many seeds and sum by nearest seed."""
    points, weights = _sum_by_group(points, weights, factorize(pack_vectors(points)))
    if len(points) <= max_size:
        return points, weights
    seeds = normalize_rows(
        points[np.random.default_rng(0).choice(len(points), max_size, replace=False)]
    ).astype(np.float32)
    nearest = [
        (points[block].astype(np.float32) @ seeds.T).argmax(axis=1)
        for block in slabs(len(points), max_size)
    ]
    return _sum_by_group(points, weights, np.concatenate(nearest))


def _sum_by_group(
    points: np.ndarray, weights: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_groups, groups = np.unique(groups, return_inverse=True)
    sums = np.empty((len(unique_groups), points.shape[1]))
    for start in range(0, points.shape[1], SUM_BLOCK_DIMENSIONS):
        block = points[:, start : start + SUM_BLOCK_DIMENSIONS]
        width = block.shape[1]
        flat_indices = groups[:, None] * width + np.arange(width)
        sums[:, start : start + width] = np.bincount(
            flat_indices.ravel(), block.ravel()
        ).reshape(-1, width)
    return sums, np.bincount(groups, weights).astype(np.int64)
