"""Hierarchical navigable small-world (HNSW) graph for inner product search (Malkov and Yashunin, 2020).

Nodes arrive in random order and each layer holds a prefix of the layer below, so a layer is just
a neighbour matrix and node 0 is the entry point. Searches and insertions are vectorized in batches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from chunkwell.llm.kernels.arrays import segment_ids, concat_ranges, run_offsets

NO_LINK = -1
BATCH_SIZE = 256
EXPANSIONS_PER_STEP = 4

# float32 can represent the products of vectors whose magnitudes differ by up to this factor.
SINGLE_PRECISION_RANGE = 1e12


class HnswGraph(NamedTuple):
    """HNSW graph with bottom-up ``layers``. Each node's last link points to the next node, so all are reachable."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found per query, or all nodes if there are fewer.

        Expects at most ``BATCH_SIZE`` queries.
        """
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            self.vectors.dtype
        )
        nearest = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers[1:]):
            nearest, _ = self._walk(layer, queries, nearest, 1)
        # High-norm vectors can rank first for almost any query, so also use them as bottom-layer entry points.
        high_norm_nodes = np.argsort(
            -np.vecdot(self.vectors, self.vectors), kind="stable"
        )[: beam_width // 2].astype(np.int32)
        entry_points = np.hstack(
            [nearest, np.where(high_norm_nodes == nearest, NO_LINK, high_norm_nodes)]
        )
        return self._walk(
            self.layers[0], queries, entry_points, min(beam_width, len(self.vectors))
        )[0]

    def insert(self, start: int, end: int, degree: int, beam_width: int) -> None:
        """Link the nodes in ``[start, end)`` to earlier nodes and each other. They must share the same top layer."""
        new_nodes = np.arange(start, end, dtype=np.int32)
        queries = self.vectors[start:end]
        nearest = np.zeros((len(new_nodes), 1), np.int32)
        batch_scores = queries @ queries.T
        np.fill_diagonal(batch_scores, -np.inf)
        for layer in reversed(self.layers):
            links = layer[:, :-1]
            in_layer = start < len(layer)
            nearest, scores = self._walk(
                links, queries, nearest, beam_width if in_layer else 1
            )
            if in_layer:
                candidates = np.hstack(
                    [nearest, np.broadcast_to(new_nodes, batch_scores.shape)]
                )
                selected = self._diverse(
                    new_nodes,
                    *_top_k_nodes(
                        candidates, np.hstack([scores, batch_scores]), beam_width
                    ),
                    degree,
                )
                links[start:end, :degree] = selected
                self._link_back(links, new_nodes, selected)

    def _walk(
        self, links: np.ndarray, queries: np.ndarray, nodes: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search of one layer from ``nodes`` until every node in each query's beam is expanded."""
        nodes, scores = _top_k_nodes(nodes, self._score(queries, nodes), beam_width)
        visited = np.zeros((len(queries), len(links) + 1), dtype=bool)
        np.put_along_axis(visited, nodes, True, axis=1)
        visited[:, NO_LINK] = True
        unexpanded = nodes != NO_LINK
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            discovered = []
            for _ in range(min(EXPANSIONS_PER_STEP, beam_width)):
                slot = unexpanded[active].argmax(axis=1)
                unexpanded[active, slot] = False
                neighbours = links[nodes[active, slot]]
                discovered.append(
                    np.where(visited[active[:, None], neighbours], NO_LINK, neighbours)
                )
                visited[active[:, None], neighbours] = True
            candidates = np.hstack(discovered)
            merged_scores = np.hstack(
                [scores[active], self._score(queries[active], candidates)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argsort(-merged_scores, axis=1, kind="stable")[:, :beam_width],
            )
            scores[active] = merged_scores[top_k]
            nodes[active] = np.hstack([nodes[active], candidates])[top_k]
            unexpanded[active] = np.hstack([unexpanded[active], candidates != NO_LINK])[
                top_k
            ]
        return nodes, scores

    def _score(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.full(nodes.shape, -np.inf, self.vectors.dtype)
        is_valid = nodes != NO_LINK
        repeated_queries = np.repeat(queries, is_valid.sum(axis=1), axis=0)
        scores[is_valid] = np.einsum(
            "nd,nd->n", repeated_queries, self.vectors.take(nodes[is_valid], axis=0)
        )
        return scores

    def _diverse(
        self,
        base_nodes: np.ndarray,
        candidates: np.ndarray,
        scores: np.ndarray,
        max_degree: int,
    ) -> np.ndarray:
        """Select diverse neighbours: ranked candidates closer in angle to the base node than to any selected one."""
        candidate_vectors = self.vectors[candidates]
        transposed = candidate_vectors.mT.copy()
        occludes = (
            _normalize_vectors(candidate_vectors) @ transposed
            > _normalize_vectors(self.vectors[base_nodes, None]) @ transposed
        )
        is_selected = candidates != NO_LINK
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                occludes[:, rank, rank + 1 :] & is_selected[:, rank, None]
            )
        # Always keep the nearest candidates, regardless of diversity.
        is_selected[:, : max_degree // 4] = True
        return _top_k_nodes(
            candidates, np.where(is_selected, scores, -np.inf), max_degree
        )[0]

    def _link_back(
        self, links: np.ndarray, new_nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse links from the selected neighbours to the new nodes, and prune lists that overflow."""
        max_degree = links.shape[1]
        sources = np.repeat(new_nodes, selected.shape[1])
        targets = selected.ravel()
        missing = np.flatnonzero(
            (targets != NO_LINK) & (links[targets] != sources[:, None]).all(axis=1)
        )
        missing = missing[np.lexsort((missing % selected.shape[1], targets[missing]))]
        offsets = run_offsets(targets[missing])
        base_nodes = targets[missing[offsets[:-1]]]
        row = segment_ids(np.diff(offsets))
        slot = concat_ranges(0, np.diff(offsets))
        reverse_links = np.full((len(base_nodes), max_degree), NO_LINK, np.int32)
        in_bounds = slot < max_degree
        reverse_links[row[in_bounds], slot[in_bounds]] = sources[missing[in_bounds]]
        merged = np.sort(np.hstack([links[base_nodes], reverse_links]), axis=1)[:, ::-1]
        links[base_nodes] = merged[:, :max_degree]
        if (overflow := merged[:, max_degree] != NO_LINK).any():
            max_candidates = (merged != NO_LINK).sum(axis=1).max()
            scores = self._score(self.vectors[base_nodes[overflow]], merged[overflow])
            links[base_nodes[overflow]] = self._diverse(
                base_nodes[overflow],
                *_top_k_nodes(merged[overflow], scores, max_candidates),
                max_degree,
            )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by one factor so products cannot overflow, using a dtype that avoids underflow."""
    magnitudes = np.abs(vectors).max(axis=1)
    fits_float32 = magnitudes.max() / SINGLE_PRECISION_RANGE <= magnitudes.min()
    return (vectors / magnitudes.max()).astype(
        np.float32 if fits_float32 else np.float64
    )


def layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(num_nodes, 2 * degree + 1)]
    while shapes[-1][0] > degree:
        shapes.append((shapes[-1][0] // degree, degree + 1))
    return shapes


def graph_from_flat(
    vectors: np.ndarray, neighbours: np.ndarray, degree: int
) -> HnswGraph:
    """Create a graph from the layers stored consecutively in the flat ``neighbours`` array."""
    shapes = layer_shapes(len(vectors), degree)
    parts = np.split(
        neighbours, np.cumsum([rows * width for rows, width in shapes])[:-1]
    )
    return HnswGraph(
        rescale_vectors(vectors),
        [part.reshape(shape) for part, shape in zip(parts, shapes)],
    )


def build_flat_graph(vectors: np.ndarray, degree: int, beam_width: int) -> np.ndarray:
    """Insert the vectors in order, in batches no larger than the current graph, and return the flat neighbours."""
    neighbours = np.full(
        sum(rows * width for rows, width in layer_shapes(len(vectors), degree)),
        NO_LINK,
        "<i4",
    )
    graph = graph_from_flat(vectors, neighbours, degree)
    start = 1
    for layer in reversed(graph.layers):
        while start < len(layer):
            end = min(start + min(start, BATCH_SIZE), len(layer))
            graph.insert(start, end, degree, beam_width)
            start = end
    for layer in graph.layers:
        successors = np.roll(np.arange(len(layer)), -1)
        layer[layer == successors[:, None]] = NO_LINK
        layer[:, -1] = successors
    return neighbours


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.vecdot(vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[..., None]


def _top_k_nodes(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` nodes and their scores, padding the nodes to ``k`` columns with ``NO_LINK``."""
    padding = ((0, 0), (0, max(k - nodes.shape[1], 0)))
    nodes = np.pad(nodes, padding)
    scores = np.pad(scores, padding, constant_values=-np.inf)
    top_k = (
        np.arange(len(nodes))[:, None],
        np.argsort(-scores, axis=1, kind="stable")[:, :k],
    )
    return np.where(scores[top_k] > -np.inf, nodes[top_k], NO_LINK), scores[top_k]
