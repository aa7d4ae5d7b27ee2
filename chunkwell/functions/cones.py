"""Exact branch-and-bound nearest-neighbour search within one task (Fukunaga and Narendra, 1975).

Records are clustered into cones, each defined by a centre and an angular radius. The angle from a query
to the centre, minus the radius, is a lower bound on its angle to any member. Once a query has k hits from
its nearest cone, every cone whose bound exceeds the k-th distance can be pruned. A cone whose bound equals
that distance is still searched, so ties are preserved.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from chunkwell.functions.kmeans import fit_centres
from chunkwell.functions.matrices import (
    distance_ticks,
    rounded_distance,
    run_starts,
    slabs,
    normalize_rows,
)

# Minimum queries per cone, and minimum query-record pairs, needed to amortize the cost of building cones.
QUERIES_PER_CONE = 4
MIN_PAIRS_FOR_PRUNING = 1 << 17

# Records sampled per cone to fit the centres. The radii are then computed over all records.
FIT_SAMPLES_PER_CONE = 8

# Records more than this many radians beyond their cone's median angle would loosen its bound, so they are
# moved to a separate outlier cone.
OUTLIER_ANGLE = 0.25

# Safety margin for floating-point error in angles.
ANGLE_TOLERANCE = 1e-6

# If more than this fraction of records survives pruning, one full matrix product is cheaper than many small ones.
UNPRUNED_FRACTION_THRESHOLD = 0.7

# A cone's radius and a query's search radius are each at least about 0.75 times the nearest-neighbour angle.
# A typical record can therefore be pruned only if it is this many times as far away as the nearest neighbour.
MIN_CLUSTER_CONTRAST = 1.5

QUERY_BATCH_SIZE = 4_096


class Hits(NamedTuple):
    query: np.ndarray
    record: np.ndarray
    similarity: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Hits]) -> Hits:
        return cls(
            *map(
                np.concatenate,
                zip((np.zeros(0, int), np.zeros(0, int), np.zeros(0)), *parts),
            )
        )

    def take(self, rows: np.ndarray) -> Hits:
        return Hits(*(column[rows] for column in self))


# Takes query indices, their unit vectors and ascending record indices. Returns each query's best hits among them.
Scorer = Callable[[np.ndarray, np.ndarray, np.ndarray], Hits]


class Cones(NamedTuple):
    centres: np.ndarray
    radii: np.ndarray
    members: list[np.ndarray]


def similarity_to_angle(similarity: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(similarity, -1, 1))


def distance_lower_bound(similarity: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Return a lower bound on the rounded distance from a query to any record within ``radii`` of a centre.

    ``similarity`` is the cosine similarity between the query and that centre.
    """
    return rounded_distance(
        np.cos(np.maximum(similarity_to_angle(similarity) - radii - ANGLE_TOLERANCE, 0))
    )


def build_cones(unit_vectors: np.ndarray, max_cones: int) -> Cones:
    """Cluster the vectors into up to ``max_cones`` cones, plus a final cone of radius pi for outliers."""
    sample_indices = np.random.default_rng(0).permutation(len(unit_vectors))[
        : max_cones * FIT_SAMPLES_PER_CONE
    ]
    centres = fit_centres(
        unit_vectors[sample_indices], np.ones(len(sample_indices)), max_cones
    )[0]
    similarity = unit_vectors @ centres.T
    labels = similarity.argmax(axis=1)
    angles = similarity_to_angle(similarity.max(axis=1))
    for label in np.unique(labels):
        in_cone = labels == label
        labels[in_cone & (angles > np.median(angles[in_cone]) + OUTLIER_ANGLE)] = len(
            centres
        )
    members = [np.flatnonzero(labels == label) for label in range(len(centres) + 1)]
    radii = [*(angles[indices].max(initial=0) for indices in members[:-1]), math.pi]
    return Cones(
        np.vstack([centres, np.zeros(unit_vectors.shape[1])]), np.array(radii), members
    )


def has_cluster_structure(unit_vectors: np.ndarray) -> bool:
    """Return whether the vectors are clustered enough for effective pruning. Expects a few thousand at most."""
    if len(unit_vectors) < 3:
        return False
    ranks = [len(unit_vectors) // 2, len(unit_vectors) - 2]
    median_angle, neighbour_angle = similarity_to_angle(
        np.partition(unit_vectors @ unit_vectors.T, ranks, axis=1)[:, ranks]
    ).T
    return bool(
        np.mean(median_angle <= MIN_CLUSTER_CONTRAST * neighbour_angle)
        <= UNPRUNED_FRACTION_THRESHOLD
    )


def search_cones(
    queries: np.ndarray,
    unit_vectors: np.ndarray,
    k: int,
    scorer: Scorer,
    groups: np.ndarray,
) -> Iterator[Hits]:
    """Yield each query's ``k`` nearest vectors, deduplicated by ``groups``. Ties go to the lower vector index."""
    cones = _build_cones_if_worthwhile(unit_vectors, len(queries), k)
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        query_batch = normalize_rows(queries[start : start + QUERY_BATCH_SIZE])

        def score_subset(query_indices: np.ndarray, candidates: np.ndarray) -> Hits:
            hits = (
                scorer(start + query_indices, query_batch[query_indices], candidates)
                if len(query_indices) and len(candidates)
                else Hits.joined([])
            )
            return hits._replace(query=hits.query - start)

        if cones is None:
            hits = score_subset(
                np.arange(len(query_batch)), np.arange(len(unit_vectors))
            )
        else:
            hits = _top_k_hits(
                _search_within_bounds(
                    query_batch @ cones.centres.T, cones, k, score_subset
                ),
                k,
                groups,
            )
        yield hits._replace(query=hits.query + start)


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre. Ties go to the first, so equal vectors share a cell."""
    unit_centres = normalize_rows(centres)

    def score_nearest(
        query_indices: np.ndarray, query_vectors: np.ndarray, candidates: np.ndarray
    ) -> Hits:
        candidate_matrix = unit_centres[candidates].T
        results = []
        for block in slabs(len(query_indices), len(candidates)):
            similarity = query_vectors[block] @ candidate_matrix
            nearest = distance_ticks(similarity).argmin(axis=1)
            results.append(
                Hits(
                    query_indices[block],
                    candidates[nearest],
                    similarity[np.arange(len(nearest)), nearest],
                )
            )
        return Hits.joined(results)

    return Hits.joined(
        search_cones(
            vectors, unit_centres, 1, score_nearest, np.arange(len(unit_centres))
        )
    ).record


def search_radius(
    queries: np.ndarray, unit_vectors: np.ndarray, radius: float
) -> Iterator[Hits]:
    """Yield all query-vector pairs whose rounded distance is at most ``radius``, one block at a time."""
    cones = _build_cones_if_worthwhile(unit_vectors, len(queries), 1)
    all_records = np.arange(len(unit_vectors))
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        query_batch = normalize_rows(queries[start : start + QUERY_BATCH_SIZE])
        scans = [(np.arange(len(query_batch)), all_records)]
        if cones is not None:
            unpruned = (
                distance_lower_bound(query_batch @ cones.centres.T, cones.radii)
                <= radius
            )
            needs_full_scan = unpruned @ list(
                map(len, cones.members)
            ) > UNPRUNED_FRACTION_THRESHOLD * len(unit_vectors)
            scans = [
                (np.flatnonzero(needs_full_scan), all_records),
                *zip(map(np.flatnonzero, unpruned.T & ~needs_full_scan), cones.members),
            ]
        for query_indices, candidates in scans:
            if not (len(query_indices) and len(candidates)):
                continue
            candidate_matrix = (
                unit_vectors if candidates is all_records else unit_vectors[candidates]
            ).T
            for block in slabs(len(query_indices), len(candidates)):
                similarity = query_batch[query_indices[block]] @ candidate_matrix
                rows, cols = np.nonzero(rounded_distance(similarity) <= radius)
                yield Hits(
                    start + query_indices[block][rows],
                    candidates[cols],
                    similarity[rows, cols],
                )


def _build_cones_if_worthwhile(
    unit_vectors: np.ndarray, num_queries: int, k: int
) -> Cones | None:
    num_cones = min(
        math.isqrt(len(unit_vectors)),
        num_queries // QUERIES_PER_CONE,
        len(unit_vectors) // (2 * k),
    )
    return (
        build_cones(unit_vectors, num_cones)
        if num_cones > 1 and num_queries * len(unit_vectors) >= MIN_PAIRS_FOR_PRUNING
        else None
    )


def _search_within_bounds(
    similarity: np.ndarray, cones: Cones, k: int, score_subset: Callable[..., Hits]
) -> Hits:
    sizes = np.array([len(members) for members in cones.members])
    seed_cone = np.where(sizes >= k, similarity, -2).argmax(axis=1)
    seed_hits = Hits.joined(
        score_subset(np.flatnonzero(seed_cone == cone), members)
        for cone, members in enumerate(cones.members)
    )
    upper_bound = np.where(
        np.bincount(seed_hits.query, minlength=len(seed_cone)) < k, np.inf, 0
    )
    np.maximum.at(upper_bound, seed_hits.query, rounded_distance(seed_hits.similarity))

    unpruned = distance_lower_bound(similarity, cones.radii) <= upper_bound[:, None]
    unpruned[np.arange(len(seed_cone)), seed_cone] = False
    needs_full_scan = unpruned @ sizes > UNPRUNED_FRACTION_THRESHOLD * sizes.sum()
    results = [
        seed_hits.take(~needs_full_scan[seed_hits.query]),
        score_subset(np.flatnonzero(needs_full_scan), np.arange(sizes.sum())),
    ]
    for cone, members in enumerate(cones.members):
        hits = score_subset(
            np.flatnonzero(unpruned[:, cone] & ~needs_full_scan), members
        )
        results.append(
            hits.take(rounded_distance(hits.similarity) <= upper_bound[hits.query])
        )
    return Hits.joined(results)


def _top_k_hits(hits: Hits, k: int, groups: np.ndarray) -> Hits:
    hits = hits.take(
        np.lexsort((hits.record, rounded_distance(hits.similarity), hits.query))
    )
    hits = hits.take(
        np.sort(
            np.unique(
                hits.query * len(groups) + groups[hits.record], return_index=True
            )[1]
        )
    )
    starts = run_starts(hits.query)
    return hits.take(
        np.arange(len(hits.query))
        - np.repeat(starts, np.diff(starts, append=len(hits.query)))
        < k
    )
