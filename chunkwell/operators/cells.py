"""Inverted-file (IVF) index operations (Jégou et al., 2011): assign records to cells, and route queries.

The cells are the leaves of a centroid tree from ``operators.centres``: a table of nodes with a dotted
``path`` and an ``embedding``, in which only leaves have a ``cell`` ID. Vectors traverse it by beam search
(Nistér and Stewénius, 2006), so the centroid comparisons per vector grow logarithmically with the cell count.
Each value of the ``scope`` columns has its own tree; without them, one tree covers all records.

A tree that is too large to broadcast is split into pages of a few levels. Vectors are then joined to
successive pages, and no task holds more than one page at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.functions.descent import NO_NODE, CentroidTree
from chunkwell.functions.matrices import (
    paired_similarity,
    factorize_jointly,
    to_list_array,
    pack_vectors,
)
from chunkwell.operators.blocks import Block, BlockJoin, Pairs
from chunkwell.operators.shells import shell_index
from chunkwell.settings import EMBEDDING_DIM, TOP_K

# A query's top k hits are expected in the nearest cells that together hold 2 * k records. It probes
# every cell whose centroid is at most PROBE_MARGIN farther than the last of those, and always
# enough cells to provide CANDIDATES_PER_HIT candidates per hit.
PROBE_MARGIN = 0.15
CANDIDATES_PER_HIT = 20

# Maximum centroids compared per tree level, for a record and for a query with the default margin.
ASSIGNMENT_BEAM_WIDTH = 96
PROBE_BEAM_WIDTH = 128

# Tree levels per page. Each node has about eight children.
PAGE_LEVELS = 4

# Number of vectors per tree traversal batch.
DESCENT_BATCH_SIZE = 4_096

ROUTE_SCHEMA = "_visits array<struct<node: bigint, size: bigint, distance: double>>, _limit double, _met bigint, embedding binary"


def assign_cells(
    records: DataFrame,
    tree: DataFrame,
    scope: Sequence[str] = (),
    dimension: int = EMBEDDING_DIM,
    *,
    exact: bool = False,
    with_shell: bool = False,
) -> DataFrame:
    """Assign each valid record to the nearest ``cell`` found by beam search, and pack its vector as binary.

    With ``exact``, double-precision vectors are left unpacked, and each record gets its ``similarity`` to the centroid.
    ``with_shell`` adds the record's ``shell`` within its cell.
    """
    keep_doubles = exact and dict(records.dtypes)["embedding"] == "array<double>"

    def kernel(page: Block, record_block: Block) -> Iterator[Pairs]:
        page_tree = CentroidTree(page.rows["_path"].to_pylist(), page.vectors)
        for batch_indices in _batch_indices(record_block):
            vectors = record_block.vectors[batch_indices]
            leaves = page_tree.nearest_leaves(vectors, ASSIGNMENT_BEAM_WIDTH).leaves[
                :, 0
            ]
            encoded = (
                to_list_array(vectors, np.float64)
                if keep_doubles
                else pack_vectors(vectors)
            )
            similarity = paired_similarity(vectors, page.vectors[leaves])
            yield Pairs(
                leaves,
                batch_indices,
                (page.rows["_node"].take(leaves), similarity, encoded),
            )

    values_ddl = f"_reached bigint, _similarity double, embedding {'array<double>' if keep_doubles else 'binary'}"
    assigned_df = records.withColumn("_reached", _page_id(F.lit("")))
    for page_join in _build_page_joins(tree, scope, dimension):
        assigned_df = page_join.apply(
            assigned_df.select(*records.columns, F.col("_reached").alias("_page")),
            kernel,
            values_ddl,
        )
    added_cols = [
        F.col("_reached").alias("cell"),
        *([F.col("_similarity").alias("similarity")] if exact else []),
    ]
    added_cols += (
        [shell_index(F.col("_similarity")).alias("shell")] if with_shell else []
    )
    return assigned_df.select(*records.columns, *added_cols)


def route_queries(
    queries: DataFrame,
    tree: DataFrame,
    scope: Sequence[str] = (),
    k: int = TOP_K,
    dimension: int = EMBEDDING_DIM,
    own_paper: str | None = None,
) -> DataFrame:
    """Add to each query the ``cell`` array to probe, its number of ``candidates``, and the number of ``centres`` compared.

    Probing is adaptive: a specific query probes few cells, an ambiguous one many. A ``margin`` column
    overrides ``PROBE_MARGIN`` and widens the beam proportionally; a margin of 2 probes every cell. The cells
    always hold at least ``k`` records if the scope does, excluding those of the paper in the ``own_paper`` column.
    """
    has_margin = "margin" in queries.columns
    min_candidates = k * CANDIDATES_PER_HIT

    def kernel(page: Block, query_block: Block) -> Iterator[Pairs]:
        page_tree = CentroidTree(page.rows["_path"].to_pylist(), page.vectors)
        node_ids, sizes = (
            _values_by_node(page, column) for column in ("_node", "cell_size")
        )
        margins = (
            query_block.rows["margin"].to_numpy()
            if has_margin
            else np.full(len(query_block.vectors), PROBE_MARGIN)
        )
        beam_widths = np.where(
            margins >= 2,
            np.inf,
            PROBE_BEAM_WIDTH * np.maximum(margins / PROBE_MARGIN, 1),
        )
        # A zero vector is equidistant from everything, so any candidates will do.
        margins = np.where(
            query_block.vectors.any(axis=1) | (margins >= 2), margins, -1.0
        )
        if own_paper:
            query_papers, dominant_papers = factorize_jointly(
                query_block.rows[own_paper], page.rows["main_paper"]
            )
            dominant_sizes = _values_by_node(page, "main_size")

        def count_eligible(nodes: np.ndarray) -> np.ndarray:
            if not own_paper:
                return sizes[nodes]
            # If the query's paper is not a node's dominant paper, it accounts for at most half of the records.
            return (
                sizes[nodes]
                - (query_papers[batch_indices, None] == dominant_papers[nodes])
                * dominant_sizes[nodes]
            )

        def select_nodes(
            nodes: np.ndarray, distances: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            counts = count_eligible(nodes)
            preceding = np.cumsum(counts, axis=1) - counts
            return (preceding < min_candidates) & (counts > 0), np.where(
                preceding < 2 * k, distances, 0
            ).max(axis=1) + margins[batch_indices]

        for batch_indices in _batch_indices(query_block):
            leaves, distances, n_compared = page_tree.descend(
                query_block.vectors[batch_indices],
                select_nodes,
                beam_widths[batch_indices],
            )
            counts = count_eligible(leaves)
            is_probed = counts > 0
            probes = pa.StructArray.from_arrays(
                [
                    node_ids[leaves[is_probed]],
                    sizes[leaves[is_probed]],
                    distances[is_probed],
                ],
                ["node", "size", "distance"],
            )
            probe_lists = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(is_probed.sum(axis=1))), probes
            )
            distance_limits = np.maximum(
                select_nodes(leaves, distances)[1],
                np.where(is_probed, distances, 0).max(axis=1),
            )
            distance_limits[counts.sum(axis=1) < min_candidates] = np.inf
            yield Pairs(
                np.zeros_like(batch_indices),
                batch_indices,
                (
                    probe_lists,
                    distance_limits,
                    n_compared,
                    pack_vectors(query_block.vectors[batch_indices]),
                ),
            )

    root_join, *lower_joins = _build_page_joins(
        tree,
        scope,
        dimension,
        "cell_size",
        *(["main_paper", "main_size"] if own_paper else []),
    )
    routed_df = root_join.apply(
        queries.withColumn("_page", _page_id(F.lit(""))), kernel, ROUTE_SCHEMA
    )
    for page_join in lower_joins:
        exploded_df = routed_df.select(
            *queries.columns,
            F.col("_met").alias("_above"),
            F.explode("_visits.node").alias("_page"),
        )
        routed_df = _merge_pages(
            page_join.apply(exploded_df, kernel, ROUTE_SCHEMA),
            queries.drop("embedding").columns,
        )
    candidate_count = F.aggregate(
        "_visits.size", F.lit(0).cast("long"), lambda acc, size: acc + size
    )
    routing_cols = {
        "cell": F.col("_visits.node"),
        "candidates": candidate_count,
        "centres": F.col("_met"),
    }
    return routed_df.withColumns(routing_cols).select(*queries.columns, *routing_cols)


def update_cell_sizes(
    tree: DataFrame, scope: Sequence[str], added: DataFrame, removed: DataFrame | None
) -> DataFrame:
    """Incrementally update each node's ``cell_size`` from the added and removed entries, preserving ``first_size``.

    New entries set bits in a cell's ``shells`` bitmask. Bits are never cleared, as probing an empty shell is harmless.
    """
    cell_keys = [*scope, "cell"]
    node_keys = [*scope, "path"]
    deltas_df = added.select(
        *cell_keys,
        F.lit(1).alias("_change"),
        F.expr("shiftleft(1, shell)").alias("_shells"),
    )
    deltas_df = (
        deltas_df
        if removed is None
        else deltas_df.union(removed.select(*cell_keys, F.lit(-1), F.lit(0)))
    )
    totals_df = deltas_df.groupBy(*cell_keys).agg(
        F.sum("_change").alias("_change"), F.bit_or("_shells").alias("_shells")
    )
    joined_df = tree.join(totals_df, cell_keys, "left")

    def col_or_default(name: str, default: Column) -> Column:
        return F.coalesce(name, default) if name in joined_df.columns else default

    size = F.when(
        F.col("cell").isNotNull(),
        col_or_default("cell_size", F.lit(0)) + col_or_default("_change", F.lit(0)),
    )
    shells = col_or_default("shells", F.lit(0)).bitwiseOR(
        col_or_default("_shells", F.lit(0))
    )
    node_struct = F.struct(
        "cell",
        "embedding",
        col_or_default("first_size", size).alias("first_size"),
        shells.alias("shells"),
    )
    exploded_df = joined_df.withColumn("_above", explode_ancestor_paths()).select(
        *scope,
        F.col("_above").alias("path"),
        size.alias("cell_size"),
        F.when(F.col("_above") == F.col("path"), node_struct).alias("_node"),
    )
    rollup_df = exploded_df.groupBy(*node_keys).agg(
        F.sum("cell_size").alias("cell_size"), F.first("_node", True).alias("_node")
    )
    return rollup_df.select(
        *node_keys,
        "_node.cell",
        "_node.embedding",
        "cell_size",
        "_node.first_size",
        "_node.shells",
    )


def with_dominant_papers(
    tree: DataFrame, entries: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the non-empty nodes with their subtree's most frequent paper (``main_paper``) and its count (``main_size``)."""
    cell_keys = [*scope, "cell"]
    node_keys = [*scope, "path"]
    cell_counts_df = (
        entries.groupBy(*cell_keys, "doc_id")
        .count()
        .join(tree.select(*cell_keys, "path"), cell_keys)
    )
    node_counts_df = (
        cell_counts_df.withColumn("path", explode_ancestor_paths())
        .groupBy(*node_keys, "doc_id")
        .agg(F.sum("count").alias("count"))
    )
    agg_exprs = [
        F.max(F.struct("count", "doc_id"))["doc_id"].alias("main_paper"),
        F.max("count").alias("main_size"),
    ]
    return tree.join(node_counts_df.groupBy(*node_keys).agg(*agg_exprs), node_keys)


def explode_ancestor_paths() -> Column:
    """Explode a node's ``path`` into one row for the node itself and one for each ancestor."""
    segments = F.split("path", r"\.")
    return F.explode(
        F.transform(
            segments, lambda segment, i: F.array_join(F.slice(segments, 1, i + 1), ".")
        )
    )


def drop_excess_duplicates(entries: DataFrame, k: int = TOP_K) -> DataFrame:
    """Drop duplicate vectors that can never be among the ``k`` nearest neighbours from other papers.

    Identical vectors tie, and ties go to the lowest id. So only a paper's first ``k`` duplicates can qualify,
    and of those only the first ``2 * k`` overall, since a query excludes at most one paper. Duplicates
    cannot be split across cells, so this avoids a self-join on a very large group of them.
    """

    def limit_per_group(df: DataFrame, limit: int, *extra_keys: str) -> DataFrame:
        window = Window.partitionBy(
            "collection_name", "cell", "_vector", *extra_keys
        ).orderBy("id")
        return (
            df.withColumn("_copy", F.row_number().over(window))
            .filter(F.col("_copy") <= limit)
            .drop("_copy")
        )

    return limit_per_group(
        limit_per_group(
            entries.withColumn("_vector", F.xxhash64("embedding")), k, "doc_id"
        ),
        2 * k,
    ).drop("_vector")


def cell_tie_break_order(cells: Block) -> np.ndarray:
    """Return the tie-breaking order of the cells. It must not depend on the input row order."""
    return np.argsort(cells.rows["cell"].to_numpy())


def _build_page_joins(
    tree: DataFrame, scope: Sequence[str], dimension: int, *extra_cols: str
) -> list[BlockJoin]:
    """Build one join per layer of pages, root first. A page's leaves hold the next page ID or the cell ID in ``_node``."""

    def build_join(nodes_df: DataFrame, start_depth: int, node_id: Column) -> BlockJoin:
        page_cols = {
            "_page": _page_id(F.substring_index("path", ".", start_depth)),
            "_path": F.col("path"),
            "_node": node_id,
        }
        pages_df = nodes_df.withColumns(page_cols).select(
            *scope, *page_cols, *extra_cols, "embedding"
        )
        return BlockJoin(
            pages_df,
            [*scope, "_page"],
            dimension,
            may_split=False,
            for_kernel=pages_df.columns,
        )

    cell = F.col("cell")
    depth = F.size(F.split("path", r"\."))
    if (full_tree_join := build_join(tree, 0, cell)).broadcast_rows is not None:
        return [full_tree_join]
    *upper_depths, last_depth = range(
        0, tree.agg(F.max(depth)).first()[0] or 1, PAGE_LEVELS
    )
    if not upper_depths:
        return [full_tree_join]

    def select_layer(start_depth: int) -> DataFrame:
        """Select a layer's nodes. Shallower cells become single-node pages, so all vectors go through the same joins."""
        return tree.filter(
            (depth <= start_depth + PAGE_LEVELS)
            & ((depth > start_depth) | cell.isNotNull())
        )

    return [
        *(
            build_join(select_layer(start), start, _page_id(F.col("path")))
            for start in upper_depths
        ),
        build_join(select_layer(last_depth), last_depth, cell),
    ]


def _merge_pages(routed_df: DataFrame, query_cols: list[str]) -> DataFrame:
    """Merge per-page results into one row per query, applying the smallest distance limit of any page with enough candidates."""
    merged_df = routed_df.groupBy(*query_cols).agg(
        F.flatten(F.collect_list("_visits")).alias("_visits"),
        F.min("_limit").alias("_limit"),
        (F.max("_above") + F.sum("_met")).alias("_met"),
        F.first("embedding").alias("embedding"),
    )
    return merged_df.withColumn(
        "_visits",
        F.filter("_visits", lambda probe: probe["distance"] <= F.col("_limit")),
    )


def _page_id(path: Column) -> Column:
    return F.xxhash64(path)


def _values_by_node(page: Block, column: str) -> np.ndarray:
    """Return an integer column as an array indexed by node, with 0 for nulls and for ``NO_NODE``."""
    values = np.zeros(len(page.vectors) + 1, np.int64)
    values[:NO_NODE] = page.rows[column].fill_null(0).to_numpy()
    return values


def _batch_indices(block: Block) -> list[np.ndarray]:
    return np.split(
        np.arange(len(block.vectors)),
        range(DESCENT_BATCH_SIZE, len(block.vectors), DESCENT_BATCH_SIZE),
    )
