"""Partition records by vector direction, so that an exact search can prune most of them before the shuffle.

Records are assigned to the cells of a tree. A cell's members are bounded by a cone around its centre, and its
few outliers by a wider one. Neighbouring cones are packed into tile-sized parts. A query searches its home
part first, and then only the parts with a cone that may contain a record at least as close as its current hits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.functions.cones import (
    OUTLIER_ANGLE,
    has_cluster_structure,
    distance_lower_bound,
)
from chunkwell.functions.matrices import (
    run_starts,
    iter_similarity_blocks,
    normalize_rows,
    extract_valid_vectors,
    cast_large_strings,
)
from chunkwell.operators.blocks import Block, BlockJoin, TileGrid, Pairs
from chunkwell.operators.cells import assign_cells
from chunkwell.operators.centres import train_tree, default_cell_count
from chunkwell.operators.skew import lookup_join
from chunkwell.runtime import truncate_lineage

PART_COLUMN = "_part"
BY_DIRECTION_COLUMN = "_by_direction"

# A tile fits at least this many average-sized cells. Parts leave one cell of headroom, so they rarely overflow.
CELLS_PER_TILE = 4

# Angles to a centre are bucketed into rings of this width, in radians.
RING_ANGLE = 0.05

# Partitioning by direction shuffles each row a few times, so it pays off once plain tiling replicates rows this often.
WIDE_SCOPE_STRIPS = 6

# Approximate sample size for testing whether a scope has cluster structure. Scopes above the maximum size are not
# tested: they may have too many clusters to show in the sample, and needless partitioning is comparatively cheap there.
TRIAL_RECORDS = 2_048
MAX_TRIAL_SCOPE_SIZE = 128 * TRIAL_RECORDS


def choose_layouts_by_size(grid: TileGrid) -> DataFrame:
    """Return the grid's strips with a ``_by_direction`` flag for scopes large enough to partition by direction."""
    return grid.strips.withColumn(
        BY_DIRECTION_COLUMN, F.least("_lefts", "_rights") >= WIDE_SCOPE_STRIPS
    )


def choose_layouts_by_trial(
    records: DataFrame,
    record_key: Sequence[str],
    scope: Sequence[str],
    dimension: int,
    grid: TileGrid,
) -> DataFrame:
    """Like ``choose_layouts_by_size``, but clear the flag for scopes whose sample is too uniform to allow pruning."""

    def evaluate_sample(sample: pa.Table) -> pa.Table:
        is_clustered = has_cluster_structure(
            normalize_rows(extract_valid_vectors(sample["embedding"], dimension)[1])
        )
        return cast_large_strings(
            sample.drop_columns("embedding").slice(0, 1)
        ).append_column(BY_DIRECTION_COLUMN, [[is_clustered]])

    by_size = choose_layouts_by_size(grid)
    strip_cols = grid.strips.columns
    scope_size = F.col("_rights").cast("long") * grid.side
    needs_trial = F.col(BY_DIRECTION_COLUMN) & scope_size.between(
        TRIAL_RECORDS, MAX_TRIAL_SCOPE_SIZE
    )
    is_sampled = (
        F.pmod(F.xxhash64(*record_key), F.greatest(scope_size, F.lit(1)))
        < TRIAL_RECORDS
    )
    samples = (
        lookup_join(records, by_size, scope, spread_by=record_key)
        .filter(needs_trial & is_sampled)
        .select(*strip_cols, "embedding")
    )
    schema = (
        samples.select(*strip_cols)
        .schema.toNullable()
        .add(BY_DIRECTION_COLUMN, "boolean")
    )
    layout_flags = by_size.union(
        samples.groupBy(*strip_cols).applyInArrow(evaluate_sample, schema)
    )
    return truncate_lineage(
        layout_flags.groupBy(*strip_cols).agg(
            F.bool_and(BY_DIRECTION_COLUMN).alias(BY_DIRECTION_COLUMN)
        )
    )


class DirectionalParts:
    """The valid ``records``, materialized once, each assigned to a ``_part`` of its scope by direction."""

    def __init__(
        self,
        records: DataFrame,
        record_key: Sequence[str],
        scope: Sequence[str],
        side: int,
        dimension: int,
    ) -> None:
        def cell_count(record_count: int) -> int:
            return max(
                default_cell_count(record_count),
                math.ceil(CELLS_PER_TILE * record_count / side),
            )

        self._scope = list(scope)
        self._dimension = dimension
        cell_key = [*scope, "_cell"]
        self._tree = truncate_lineage(train_tree(records, scope, dimension, cell_count))
        assigned = truncate_lineage(self._file(records))
        rings = truncate_lineage(
            _pack_rings(assigned, self._scope, side - side // CELLS_PER_TILE)
        )
        with_parts = lookup_join(
            assigned,
            rings.select(*cell_key, "_ring", PART_COLUMN),
            [*cell_key, "_ring"],
            spread_by=record_key,
        )
        self.records = with_parts.select(*records.columns, PART_COLUMN)
        cones = rings.groupBy(*cell_key, PART_COLUMN, "_stray").agg(
            F.max("_angle").alias("_radius")
        )
        self._cores = cones.filter(~F.col("_stray")).select(*cell_key, PART_COLUMN)
        with_centres = cones.join(
            self._tree.withColumnRenamed("cell", "_cell"), cell_key
        )
        self._cones = truncate_lineage(
            with_centres.select(
                *scope, F.col(PART_COLUMN).alias("_target"), "_radius", "embedding"
            )
        )

    def homes(self, queries: DataFrame, query_key: Sequence[str]) -> DataFrame:
        """Return the valid queries, each with its home ``_part``: that of its cell, or null if the cell is empty."""
        with_parts = lookup_join(
            self._file(queries),
            self._cores,
            [*self._scope, "_cell"],
            "left",
            spread_by=query_key,
        )
        return truncate_lineage(with_parts.select(*queries.columns, PART_COLUMN))

    def within_reach(
        self, queries: DataFrame, last_hits: DataFrame, query_key: Sequence[str]
    ) -> DataFrame:
        """Return the queries that must search beyond their home part, with the unpruned parts as a ``_part`` array.

        ``last_hits`` holds the ``distance`` threshold of each query that already has a full set of hits.
        """
        return find_candidate_parts(
            queries, last_hits, self._cones, self._scope, query_key, self._dimension
        )

    def within_radius(
        self, queries: DataFrame, radius: float, query_key: Sequence[str]
    ) -> DataFrame:
        """Return the queries that may have a record within ``radius``, with the candidate parts as a ``_part`` array."""
        return find_candidate_parts(
            truncate_lineage(queries),
            radius,
            self._cones,
            self._scope,
            query_key,
            self._dimension,
        )

    def _file(self, df: DataFrame) -> DataFrame:
        """Add ``_cell``, ``_angle`` and ``_ring``. Passthrough columns are temporarily renamed to avoid collisions."""
        passthrough_cols = [
            name for name in df.columns if name not in (*self._scope, "embedding")
        ]
        temp_names = {
            name: f"_own{index}" for index, name in enumerate(passthrough_cols)
        }
        assigned = assign_cells(
            df.withColumnsRenamed(temp_names),
            self._tree,
            self._scope,
            self._dimension,
            exact=True,
        )
        angle = F.acos(F.greatest(F.least("similarity", F.lit(1.0)), F.lit(-1.0)))
        new_cols = {
            "_cell": F.col("cell"),
            "_angle": angle,
            "_ring": F.floor(angle / RING_ANGLE),
        }
        restored_cols = (
            F.col(temp_name).alias(name) for name, temp_name in temp_names.items()
        )
        return assigned.withColumns(new_cols).select(
            *self._scope, *restored_cols, "embedding", *new_cols
        )


def find_candidate_parts(
    queries: DataFrame,
    max_distance: DataFrame | float,
    cones: DataFrame,
    scope: Sequence[str],
    query_key: Sequence[str],
    dimension: int,
) -> DataFrame:
    """Return the queries that may have a record within ``max_distance``, with the candidate parts as a ``_part`` array.

    ``max_distance`` is either one threshold for all queries, or a DataFrame with a ``distance`` per query,
    where missing queries are unbounded. Each cone has a centre ``embedding``, a ``_radius`` and its part in
    ``_target``. A query's home ``_part`` is excluded.
    """

    def kernel(cone_block: Block, query_block: Block) -> Iterator[Pairs]:
        cone_block = cone_block.take(np.argsort(cone_block.rows["_target"].to_numpy()))
        targets, radii = (
            cone_block.rows[name].to_numpy() for name in ("_target", "_radius")
        )
        part_starts = run_starts(targets)
        home_parts = query_block.rows[PART_COLUMN].fill_null(-1).to_numpy()
        thresholds = query_block.rows["_reach"].fill_null(2).to_numpy()
        for span, similarity in iter_similarity_blocks(
            query_block.vectors, cone_block.vectors
        ):
            lower_bounds = np.minimum.reduceat(
                distance_lower_bound(similarity, radii), part_starts, axis=1
            )
            query_idx, part_idx = np.nonzero(
                (lower_bounds <= thresholds[span, None])
                & (targets[part_starts] != home_parts[span, None])
            )
            query_starts = run_starts(query_idx)
            part_lists = pa.ListArray.from_arrays(
                np.append(query_starts, len(query_idx)), targets[part_starts[part_idx]]
            )
            yield Pairs(
                np.zeros_like(query_starts),
                span.start + query_idx[query_starts],
                (part_lists,),
            )

    with_home_part = (
        queries
        if PART_COLUMN in queries.columns
        else queries.withColumn(PART_COLUMN, F.lit(None).cast("long"))
    )
    search_key = list(dict.fromkeys([*scope, *query_key]))
    bounded_queries = with_home_part.select(*search_key, PART_COLUMN, "embedding")
    if isinstance(max_distance, DataFrame):
        query_thresholds = max_distance.select(
            *query_key, F.col("distance").alias("_reach")
        )
        bounded_queries = lookup_join(
            bounded_queries, query_thresholds, query_key, "left", spread_by=query_key
        )
    else:
        bounded_queries = bounded_queries.withColumn(
            "_reach", F.lit(float(max_distance))
        )
    join = BlockJoin(cones, scope, dimension, for_kernel=["_target", "_radius"])
    parts = F.array_distinct(F.flatten(F.collect_list("_visits"))).alias(PART_COLUMN)
    candidate_parts = truncate_lineage(
        join.apply(bounded_queries, kernel, "_visits array<bigint>")
        .groupBy(*search_key)
        .agg(parts)
    )
    return lookup_join(
        with_home_part.drop(PART_COLUMN),
        candidate_parts,
        search_key,
        spread_by=query_key,
    )


def _pack_rings(assigned: DataFrame, scope: list[str], part_size: int) -> DataFrame:
    """Return the maximum ``_angle``, outlier flag and part of each cell and ring. Outliers go into separate parts.

    Cells are numbered in tree order, so consecutive cells have similar directions.
    """
    rings = assigned.groupBy(*scope, "_cell", "_ring").agg(
        F.count("*").alias("_size"), F.max("_angle").alias("_angle")
    )
    cell_window = Window.partitionBy(*scope, "_cell")
    with_outer_flag = rings.withColumn(
        "_outer",
        2 * F.sum("_size").over(cell_window.orderBy("_ring"))
        >= F.sum("_size").over(cell_window),
    )
    median_ring = F.min(F.when(F.col("_outer"), F.col("_ring"))).over(cell_window)
    with_outlier_flag = with_outer_flag.withColumn(
        "_stray", F.col("_ring") > median_ring + OUTLIER_ANGLE / RING_ANGLE
    )
    preceding_cells = (
        Window.partitionBy(*scope, "_stray")
        .orderBy("_cell")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    part = F.floor(
        F.coalesce(F.sum("_size").over(preceding_cells), F.lit(0)) / part_size
    )
    return with_outlier_flag.withColumn(
        PART_COLUMN, 2 * part + F.col("_stray").cast("long")
    ).drop("_outer")
