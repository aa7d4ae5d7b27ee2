"""Train an index's centroid tree on all records, using coresets to bound the memory of each task.

Each scope is clustered top-down. At each level, tasks reduce their batches of a region's records
to coresets of weighted points, which are merged until they fit in one task (Guha et al., 2003).
Spherical k-means then splits the region into clusters and allocates its cells among them by weight.
Every cluster becomes a node of the tree that ``operators.cells`` traverses.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.functions.cones import nearest_centres
from chunkwell.functions.kmeans import build_coreset, fit_centres
from chunkwell.functions.matrices import (
    argsort_by_keys,
    to_list_array,
    pack_vectors,
    normalize_rows,
    extract_valid_vectors,
    cast_large_strings,
)
from chunkwell.operators.cells import explode_ancestor_paths, assign_cells
from chunkwell.operators.skew import lookup_join
from chunkwell.runtime import truncate_lineage
from chunkwell.settings import EMBEDDING_DIM

# Maximum clusters per region split, points per coreset, and coresets merged per task.
FAN_OUT = 64
SUMMARY_POINTS = 1_024
MERGED_SUMMARIES = 8

# In a tree with more than one region, similar clusters are grouped under branch nodes with about this many children.
BRANCHING_FACTOR = 8

# A cell is oversized once it reaches this multiple of the expected cell size for its scope.
OVERSIZED_CELL_FACTOR = 4


def default_cell_count(records: int) -> int:
    """Return the cell count for a scope with this many records. It grows sublinearly to keep the tree small."""
    return math.ceil(math.sqrt(records) / 2)


def train_tree(
    records: DataFrame,
    scope: Sequence[str] = (),
    dimension: int = EMBEDDING_DIM,
    cell_count_fn: Callable[[int], int] = default_cell_count,
) -> DataFrame:
    """Train a tree per scope. Nodes have a ``path`` and a centroid ``embedding``; leaves also have a 0-based ``cell`` ID.

    ``cell_count_fn`` maps a scope's record count to its number of leaves. There are fewer leaves only if the
    vectors have too few distinct directions.
    """
    return _split_recursively(
        records.select(*scope, F.lit("").alias("_region"), "embedding"),
        scope,
        dimension,
        cell_count_fn,
    )


def train_centres(
    records: DataFrame,
    scope: Sequence[str] = (),
    dimension: int = EMBEDDING_DIM,
    cell_count_fn: Callable[[int], int] = default_cell_count,
) -> DataFrame:
    """Return only the leaves of ``train_tree``: each ``cell`` with its centroid ``embedding``."""
    return (
        train_tree(records, scope, dimension, cell_count_fn)
        .filter(F.col("cell").isNotNull())
        .drop("path")
    )


def build_tree_from_centres(
    centres: DataFrame, scope: Sequence[str] = (), dimension: int = EMBEDDING_DIM
) -> DataFrame:
    """Build a tree with the given cells as its leaves, for centroids that have moved since training."""
    fan_out = FAN_OUT
    branch_size = BRANCHING_FACTOR
    cell_keys = [*scope, "cell"]
    branches_df = train_tree(
        centres,
        scope,
        dimension,
        lambda count: count // branch_size if count > fan_out else 1,
    )
    branches_df = truncate_lineage(branches_df)
    assigned_df = assign_cells(
        centres.withColumnRenamed("cell", "_leaf"), branches_df, scope, dimension
    ).drop("embedding")
    paths_df = (
        assigned_df.join(branches_df, cell_keys)
        .select(*scope, "_leaf", F.concat_ws(".", "path", "_leaf"))
        .toDF(*cell_keys, "path")
    )
    leaves_df = truncate_lineage(paths_df.join(centres, cell_keys))
    ancestors_df = branches_df.drop("cell").join(
        leaves_df.withColumn("path", explode_ancestor_paths()), [*scope, "path"], "semi"
    )
    return leaves_df.unionByName(ancestors_df, allowMissingColumns=True)


def find_oversized_cells(tree: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each oversized ``cell`` with its path as ``_region`` and the number of ``_cells`` to split it into.

    A cell must also have doubled in size since its creation, so unsplittable cells of duplicates are rarely retried.
    """
    size = F.col("cell_size")
    expected_size = 2 * F.sqrt(F.sum(size).over(Window.partitionBy(*scope)))
    leaves_df = tree.filter(F.col("cell").isNotNull()).withColumn(
        "_cells", F.floor(F.try_divide(size, expected_size))
    )
    is_oversized = (F.col("_cells") >= OVERSIZED_CELL_FACTOR) & (
        size >= 2 * F.col("first_size")
    )
    return leaves_df.filter(is_oversized).select(
        *scope, "cell", F.col("path").alias("_region"), "_cells"
    )


def with_parts(
    tree: DataFrame,
    members: DataFrame,
    scope: Sequence[str],
    dimension: int = EMBEDDING_DIM,
) -> DataFrame:
    """Split each oversized ``cell`` in ``members``, turning it into a branch node over new cells with unused IDs."""
    cell_keys = [*scope, "cell"]
    new_nodes_df = _split_recursively(
        members.select(*scope, "_region", "_cells", "embedding"),
        scope,
        dimension,
        default_cell_count,
    )
    flagged_df = tree.join(
        members.select(*cell_keys, "_cells").distinct(), cell_keys, "left"
    )
    is_new = F.col("cell_size").isNull()
    next_cell_id = (
        F.max(F.when(~is_new, F.col("cell"))).over(Window.partitionBy(*scope)) + 1
    )
    cell_id = F.when(
        F.col("_cells").isNull(),
        F.col("cell") + F.when(is_new, next_cell_id).otherwise(0),
    )
    return (
        flagged_df.unionByName(new_nodes_df, allowMissingColumns=True)
        .withColumn("cell", cell_id)
        .drop("_cells")
    )


def assign_cell_ids(
    centres: DataFrame, scope: Sequence[str], *order_cols: str
) -> DataFrame:
    """Assign the centroids sequential 0-based ``cell`` IDs within each scope."""
    cell_id = F.row_number().over(Window.partitionBy(*scope).orderBy(*order_cols)) - 1
    return centres.select(*scope, cell_id.cast("long").alias("cell"), "embedding")


def _split_recursively(
    members: DataFrame,
    scope: Sequence[str],
    dimension: int,
    cell_count_fn: Callable[[int], int],
) -> DataFrame:
    """Split each ``_region`` level by level, into ``_cells`` cells if that column exists, else as ``cell_count_fn`` specifies."""
    region_keys, levels = [*scope, "_region"], []
    while True:
        levels.append(
            truncate_lineage(
                _split_regions(
                    _summarize_regions(members, region_keys, dimension),
                    region_keys,
                    dimension,
                    cell_count_fn,
                )
            )
        )
        pending_df = levels[-1].filter("_cells > 1")
        if pending_df.isEmpty():
            break
        hashed_df = members.drop("_cells").withColumn("_row", F.xxhash64("embedding"))
        assigned_df = assign_cells(hashed_df, levels[-1], region_keys, dimension)
        cluster_keys = [*region_keys, "cell"]
        next_level_df = lookup_join(
            assigned_df,
            pending_df.select(*cluster_keys, "path", "_cells"),
            cluster_keys,
            spread_by=["_row"],
        )
        members = truncate_lineage(
            next_level_df.select(
                *scope, F.col("path").alias("_region"), "_cells", "embedding"
            )
        )
    nodes_df = reduce(DataFrame.union, levels)
    if "_cells" not in members.columns:
        # Each scope was a single region and was split only once, so its cell IDs are already sequential from 0.
        return nodes_df.select(*scope, "path", "cell", "embedding")
    # A cluster that was due to be split but received no records remains a leaf.
    parents_df = nodes_df.select(
        *scope, F.col("_region").alias("path"), F.lit(True).alias("_split")
    ).distinct()
    nodes_df = nodes_df.join(parents_df, [*scope, "path"], "left")
    is_leaf = F.col("cell").isNotNull() & F.col("_split").isNull()
    cell_id = F.count_if(is_leaf).over(Window.partitionBy(*scope).orderBy("path")) - 1
    return nodes_df.select(
        *scope, "path", F.when(is_leaf, cell_id).alias("cell"), "embedding"
    )


def _summarize_regions(
    members: DataFrame, region_keys: list[str], dimension: int
) -> DataFrame:
    """Reduce each region to a coreset that fits in one task. Each point is the sum of ``_weight`` unit vectors.

    For points flagged ``_unmerged``, the final merge is deferred to that task to avoid a shuffle.
    """
    key_cols = members.drop("embedding").columns
    coreset_size = SUMMARY_POINTS
    schema = (
        members.select(*key_cols)
        .schema.toNullable()
        .add("_weight", "long")
        .add("embedding", "binary")
    )

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_indices, vectors = extract_valid_vectors(
                batch["embedding"], dimension
            )
            rows = pa.table(batch.select(key_cols)).take(valid_indices)
            for indices in np.split(*argsort_by_keys(rows, region_keys))[1:]:
                coreset = _summary_columns(
                    normalize_rows(vectors[indices]),
                    np.ones(len(indices)),
                    coreset_size,
                )
                yield from _with_group_keys(
                    rows.slice(indices[0]), key_cols, coreset
                ).to_batches()

    def merge_coresets(rows: pa.Table) -> pa.Table:
        return _with_group_keys(
            rows,
            key_cols,
            _summary_columns(*_sort_deterministically(rows, dimension), coreset_size),
        )

    points_df = truncate_lineage(members.mapInArrow(summarize_batches, schema))
    finished_dfs = []
    while True:
        bucket_counts_df = points_df.groupBy(*region_keys).agg(
            F.ceil(F.count("*") / (coreset_size * MERGED_SUMMARIES)).alias("_shares")
        )
        if bucket_counts_df.filter("_shares > 1").isEmpty():
            return reduce(
                DataFrame.union,
                finished_dfs,
                points_df.withColumn("_unmerged", F.lit(False)),
            )
        indexed_df = points_df.withColumn("_row", F.monotonically_increasing_id())
        bucketed_df = lookup_join(
            indexed_df,
            truncate_lineage(bucket_counts_df),
            region_keys,
            spread_by=["_row"],
        )
        finished_dfs.append(
            bucketed_df.filter("_shares = 1").select(*points_df.columns, F.lit(True))
        )
        bucketed_df = bucketed_df.filter("_shares > 1").withColumn(
            "_row", F.pmod(F.xxhash64("_row"), "_shares")
        )
        points_df = truncate_lineage(
            bucketed_df.groupBy(*region_keys, "_row").applyInArrow(
                merge_coresets, schema
            )
        )


def _summary_columns(
    points: np.ndarray, weights: np.ndarray, coreset_size: int
) -> dict:
    points, weights = build_coreset(points, weights, coreset_size)
    return {"_weight": weights, "embedding": pack_vectors(points)}


def _split_regions(
    points_df: DataFrame,
    region_keys: list[str],
    dimension: int,
    cell_count_fn: Callable[[int], int],
) -> DataFrame:
    """Cluster each region and return the nodes below it. Each cluster has a local ``cell`` ID and a ``_cells`` quota."""
    fan_out = FAN_OUT
    branch_size = BRANCHING_FACTOR
    coreset_size = SUMMARY_POINTS

    def split_region(rows: pa.Table) -> pa.Table:
        (points, weights), parent_path = (
            _sort_deterministically(rows, dimension),
            rows["_region"][0].as_py(),
        )
        if rows["_unmerged"][0].as_py():
            points, weights = _sort_deterministically(
                pa.table(_summary_columns(points, weights, coreset_size)), dimension
            )
        target_cells = (
            rows["_cells"][0].as_py()
            if "_cells" in rows.column_names
            else cell_count_fn(weights.sum())
        )
        centres, sizes = fit_centres(points, weights, min(target_cells, fan_out))
        remaining_cells = (
            target_cells - len(centres)
            if len(centres) > 1 and target_cells > fan_out
            else 0
        )
        quotas = 1 + np.diff(
            np.cumsum(sizes) * remaining_cells // sizes.sum(), prepend=0
        )
        prefix = f"{parent_path}." if parent_path else ""
        cluster_ids = range(len(centres))
        paths = [f"{prefix}{cluster_id}" for cluster_id in cluster_ids]
        if (parent_path or remaining_cells) and len(centres) >= 2 * branch_size:
            branch_centres = fit_centres(
                centres, np.ones(len(centres)), len(centres) // branch_size
            )[0]
            used_branches, branch_ids = np.unique(
                nearest_centres(centres, branch_centres), return_inverse=True
            )
            paths = [
                f"{prefix}{branch_id}.{cluster_id}"
                for cluster_id, branch_id in enumerate(branch_ids)
            ] + paths[: len(used_branches)]
            centres = np.vstack([centres, branch_centres[used_branches]])
        null_padding = [None] * (len(paths) - len(cluster_ids))
        nodes = {
            "path": paths,
            "cell": [*cluster_ids, *null_padding],
            "_cells": [*quotas, *null_padding],
            "embedding": to_list_array(centres),
        }
        return _with_group_keys(rows, region_keys, nodes)

    node_ddl = "path string, cell bigint, _cells bigint, embedding array<float>"
    return points_df.groupBy(*region_keys).applyInArrow(
        split_region, f"{points_df.select(*region_keys).schema.toDDL()}, {node_ddl}"
    )


def _with_group_keys(rows: pa.Table, key_cols: list[str], columns: dict) -> pa.Table:
    """Build a table from ``columns``, prepending the group key values from the first row of ``rows``."""
    key_arrays = {
        name: pa.repeat(rows[name][0], len(columns["embedding"])) for name in key_cols
    }
    return cast_large_strings(pa.table(key_arrays | columns))


def _sort_deterministically(
    rows: pa.Table, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return points and weights in an order independent of the shuffle, so that a retried task fits the same centroids."""
    rows = rows.sort_by([("embedding", "ascending"), ("_weight", "ascending")])
    return (
        extract_valid_vectors(rows["embedding"], dimension)[1],
        rows["_weight"].to_numpy(),
    )
