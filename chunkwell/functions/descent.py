"""Vectorized beam search over a centroid tree."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from chunkwell.functions.matrices import rounded_distance, run_starts, normalize_rows

# Extra distance allowed for branch nodes, whose centres are coarser approximations than those of leaves.
BRANCH_MARGIN = 0.2

NO_NODE = -1

# Takes each vector's nodes and distances, nearest first. Returns a mask of required nodes and a distance
# cutoff for the optional ones.
NodeSelector = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class TreeSearchResult(NamedTuple):
    """Per-vector ``leaves`` and ``distances``, nearest first and padded. ``met`` counts the centres compared."""

    leaves: np.ndarray
    distances: np.ndarray
    met: np.ndarray


class CentroidTree:
    """A tree of centroids defined by dotted paths such as 3.0.7. A node's ID is its index in ``paths``.

    A search starts at the nodes whose parent is not in ``paths`` and ends at the leaves.
    """

    def __init__(self, paths: Sequence[str], centres: np.ndarray) -> None:
        path_to_index = {path: index for index, path in enumerate(paths)}
        parents, _, sibling_numbers = zip(*(path.rpartition(".") for path in paths))
        # Top-level nodes get a virtual root at index len(paths). NO_NODE indexes the childless slot after it.
        parents = np.array(
            [path_to_index.get(parent, len(paths)) for parent in parents]
        )
        self._root = len(paths)
        self._fan_out = np.bincount(parents, minlength=len(paths) + 2)
        self._first = np.cumsum(self._fan_out) - self._fan_out
        self._children = np.lexsort((list(map(int, sibling_numbers)), parents))
        self._centres = normalize_rows(centres[self._children])

    def descend(
        self, vectors: np.ndarray, selector: NodeSelector, beam_widths: np.ndarray | int
    ) -> TreeSearchResult:
        """Expand, level by level, the nearest branches whose children fit the beam, plus any that ``selector`` requires.

        Ties go to the earlier sibling, so equal vectors follow the same path regardless of node input order.
        """
        unit_vectors = normalize_rows(vectors)
        num_comparisons = 0
        nodes = np.full((len(unit_vectors), 1), self._root)
        distances = np.zeros((len(unit_vectors), 1))
        while (fan_out := self._fan_out[nodes]).any():
            num_comparisons += fan_out.sum(axis=1)
            nodes, distances = _sort_by_distance(
                *self._open(unit_vectors, nodes, distances)
            )
            required, cutoff = selector(nodes, distances)
            fan_out = self._fan_out[nodes]
            within_cutoff = distances <= cutoff[:, None] + BRANCH_MARGIN * (fan_out > 0)
            in_beam = (fan_out == 0) | (
                np.cumsum(fan_out, axis=1) <= np.reshape(beam_widths, (-1, 1))
            )
            nodes[~(required | within_cutoff & in_beam)] = NO_NODE
        return TreeSearchResult(
            nodes, np.where(nodes == NO_NODE, np.inf, distances), num_comparisons
        )

    def nearest_leaves(self, vectors: np.ndarray, beam_width: int) -> TreeSearchResult:
        """Find each vector's approximate nearest leaf by beam search. That leaf comes first in the result."""

        def select_nearest(
            nodes: np.ndarray, distances: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return np.arange(nodes.shape[1]) == 0, distances[:, 0]

        return self.descend(vectors, select_nearest, beam_width)

    def _open(
        self, unit_vectors: np.ndarray, nodes: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each branch with its children, computing distances with one matrix product per branch."""
        rows, cols = np.nonzero(nodes != NO_NODE)
        node_ids = nodes[rows, cols]
        widths = np.maximum(self._fan_out[nodes], nodes != NO_NODE)
        offsets = (np.cumsum(widths, axis=1) - widths)[rows, cols]
        next_nodes = np.full((len(unit_vectors), widths.sum(axis=1).max()), NO_NODE)
        next_distances = np.full(next_nodes.shape, np.inf)
        next_nodes[rows, offsets], next_distances[rows, offsets] = (
            node_ids,
            distances[rows, cols],
        )
        branches = np.flatnonzero(self._fan_out[node_ids])
        branches = branches[np.argsort(node_ids[branches], kind="stable")]
        for group in np.split(branches, run_starts(node_ids[branches]))[1:]:
            start = self._first[node_ids[group[0]]]
            num_children = self._fan_out[node_ids[group[0]]]
            target = rows[group, None], offsets[group, None] + np.arange(num_children)
            next_nodes[target] = self._children[start : start + num_children]
            next_distances[target] = rounded_distance(
                unit_vectors[rows[group]]
                @ self._centres[start : start + num_children].T
            )
        return next_nodes, next_distances


def _sort_by_distance(
    nodes: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(distances, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(distances, order, 1)
