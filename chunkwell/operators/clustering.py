"""Distributed spherical k-means per scope, iterated until the cells converge and are balanced.

The centres are stored in a DataFrame, and each iteration is one scan of the records that shuffles only
per-cell sums. If a scope has more centres than fit in a task, each iteration runs an exact nearest-neighbour
search over the centres instead. Either way, every record is assigned to its exact nearest centre, and an
angular bound prunes the candidates.

The total number of centres across scopes grows with the input, so they are not broadcast. They are shuffled
to their scope's records, which are partitioned once and reused by every iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.functions.cones import nearest_centres
from chunkwell.functions.matrices import (
    paired_similarity,
    rounded_distance,
    run_starts,
    to_list_array,
    pack_vectors,
    normalize_rows,
    extract_valid_vectors,
)
from chunkwell.operators.blocks import Block, BlockJoin, Pairs
from chunkwell.operators.cells import cell_tie_break_order
from chunkwell.operators.centres import (
    assign_cell_ids,
    train_centres,
    default_cell_count,
)
from chunkwell.operators.nearest import nearest
from chunkwell.operators.skew import lookup_join
from chunkwell.operators.strips import StripJoin, persist_strips
from chunkwell.operators.vector_sums import merge_partial_sums, sum_unit_vectors
from chunkwell.runtime import Limit, truncate_lineage
from chunkwell.settings import EMBEDDING_DIM, RECORD_KEY

# The assignment has converged when at most this fraction of the records would reduce their
# distance by more than the tolerance by moving to another cell.
MAX_REASSIGNED_FRACTION = 0.015
TOLERANCE = 0.00009

# A cell is split if its distinct vector count exceeds this multiple of the scope's mean records per cell.
OVERFULL_FACTOR = 4

# Builds the join that pairs each record with all centres of its scope.
BlockJoinFactory = Callable[..., BlockJoin]


def cluster_records(
    records: DataFrame,
    scope: Sequence[str] = (),
    dimension: int = EMBEDDING_DIM,
    fewest: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Return the valid records with their ``cell`` and ``distance`` to its centre, and the centres.

    A centre is the sum of its members' unit vectors. A scope of n records gets between sqrt(n) / 4
    and sqrt(n) cells, and at least ``fewest``, provided it has enough distinct directions. Every
    iteration and every split lowers the total distance, which guarantees termination.
    """
    scope = list(scope)
    if not scope:
        return _settle(
            records,
            scope,
            dimension,
            fewest,
            partial(BlockJoin, dimension=dimension, may_split=False),
        )
    with persist_strips(records, scope) as strips:
        return _settle(
            records,
            scope,
            dimension,
            fewest,
            partial(StripJoin, strips=strips, dimension=dimension),
        )


def _settle(
    records: DataFrame,
    scope: list[str],
    dimension: int,
    fewest: int,
    join: BlockJoinFactory,
) -> tuple[DataFrame, DataFrame]:
    cell_key = [*scope, "cell"]
    centres = train_centres(
        records, scope, dimension, lambda size: max(default_cell_count(size), fewest)
    )
    while True:
        run_kmeans = (
            partial(_cluster_by_full_scan, join=join)
            if _centres_fit_one_task(centres, scope)
            else _cluster_by_pruned_search
        )
        assigned, cells = run_kmeans(records, centres, scope, dimension)
        to_split = truncate_lineage(_cells_to_split(assigned, scope, fewest))
        if to_split.isEmpty():
            return assigned, cells.select(*cell_key, "embedding")
        split_members = lookup_join(
            assigned, to_split, cell_key, "semi", spread_by=["id"]
        ).withColumnRenamed("cell", "former")
        split_centres = train_centres(
            split_members, [*scope, "former"], dimension, lambda size: 2
        )
        unsplit_centres = (
            cells.join(to_split, cell_key, "anti")
            .withColumn("former", F.col("cell"))
            .select(*split_centres.columns)
        )
        centres = assign_cell_ids(
            unsplit_centres.union(split_centres), scope, "former", "cell"
        )


def _centres_fit_one_task(centres: DataFrame, scope: list[str]) -> bool:
    return (
        centres.groupBy(*scope)
        .count()
        .filter(F.col("count") > Limit.TILE_VECTORS.of(centres.sparkSession))
        .isEmpty()
    )


def _cluster_by_full_scan(
    records: DataFrame,
    centres: DataFrame,
    scope: list[str],
    dimension: int,
    join: BlockJoinFactory,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means with all of a scope's centres in each task, so no assignments are stored between iterations."""
    cells = _refine_centres(
        records,
        centres.withColumn("router", F.col("embedding")),
        scope,
        dimension,
        join,
    )
    while _needs_another_pass(
        refined := _refine_centres(records, cells, scope, dimension, join)
    ):
        cells = refined
    return truncate_lineage(_assign_to_cells(records, cells, join)), cells


def _cluster_by_pruned_search(
    records: DataFrame, centres: DataFrame, scope: list[str], dimension: int
) -> tuple[DataFrame, DataFrame]:
    """Run k-means in bounded tiles, comparing each record only with the parts that may contain its nearest centre."""
    cell_key = [*scope, "cell"]
    vectors = records.select(*RECORD_KEY, "embedding")

    def find_nearest_cells(candidates: DataFrame) -> DataFrame:
        key_args = {"query_key": RECORD_KEY, "record_key": ["cell"], "scope": scope}
        hits = nearest(
            vectors,
            candidates.select(*cell_key, "embedding"),
            **key_args,
            k=1,
            dimension=dimension,
            may_broadcast=False,
        )
        return truncate_lineage(
            hits.select(*RECORD_KEY, "cell", F.col("distance").alias("_nearest"))
        )

    def compute_distances(centre: Block, members: Block) -> Iterator[Pairs]:
        indices = np.arange(len(members.vectors))
        distance = rounded_distance(paired_similarity(members.vectors, centre.vectors))
        yield Pairs(
            np.zeros_like(indices), indices, (distance, pack_vectors(members.vectors))
        )

    nearest_cells = find_nearest_cells(truncate_lineage(centres))
    while True:
        members = records.join(nearest_cells.drop("_nearest"), RECORD_KEY)
        sums = sum_unit_vectors(members, cell_key, dimension)
        centres = truncate_lineage(
            sums.select(
                *cell_key, F.col("total").cast("array<float>").alias("embedding")
            )
        )
        assigned = BlockJoin(centres, cell_key, dimension).apply(
            members, compute_distances, "distance double, embedding binary"
        )
        nearest_cells = find_nearest_cells(centres)
        distances = assigned.select(*RECORD_KEY, "distance").join(
            nearest_cells, RECORD_KEY
        )
        improved_count = F.count_if(F.col("distance") - F.col("_nearest") > TOLERANCE)
        if not _needs_another_pass(
            distances.agg(improved_count.alias("gained"), F.count("*").alias("size"))
        ):
            return (
                truncate_lineage(assigned.select(*records.columns, "cell", "distance")),
                centres,
            )


def _refine_centres(
    records: DataFrame,
    cells: DataFrame,
    scope: list[str],
    dimension: int,
    join: BlockJoinFactory,
) -> DataFrame:
    """Run one k-means iteration, reassigning each record from its nearest ``router`` to its nearest centre.

    A router is the cell's centre from the previous iteration. Returns the non-empty cells with their new
    centre and router, their ``size``, and in ``gained`` how many records improved by more than the tolerance.
    """

    def kernel(centre_block: Block, members: Block) -> Iterator[Pairs]:
        order = cell_tie_break_order(centre_block)
        assignments = order[
            nearest_centres(members.vectors, centre_block.vectors[order])
        ]
        previous_similarity = paired_similarity(
            members.vectors,
            centre_block.vectors[_nearest_router_indices(centre_block, members)],
        )
        improved = (
            paired_similarity(members.vectors, centre_block.vectors[assignments])
            - previous_similarity
            > TOLERANCE
        )
        contributions = np.column_stack(
            [normalize_rows(members.vectors), improved, np.ones(len(assignments))]
        )
        by_cell = np.argsort(assignments, kind="stable")
        totals = np.array(
            [
                contributions[indices].sum(axis=0)
                for indices in np.split(by_cell, run_starts(assignments[by_cell]))[1:]
            ]
        )
        yield Pairs(np.unique(assignments), None, (to_list_array(totals, np.float64),))

    cell_key, total = [*scope, "cell"], F.col("total")
    sums = merge_partial_sums(
        _build_cell_join(cells, join).summarize(records, kernel, "total array<double>"),
        cell_key,
    )
    with_routers = sums.join(
        cells.select(*cell_key, F.col("embedding").alias("router")).hint("merge"),
        cell_key,
    )
    centre = F.slice(total, 1, dimension).cast("array<float>")
    refined = with_routers.withColumns(
        {"embedding": centre, "gained": total[dimension], "size": total[dimension + 1]}
    )
    return truncate_lineage(refined.drop("total"))


def _needs_another_pass(cells: DataFrame) -> bool:
    return bool(
        cells.agg(F.sum("gained") > MAX_REASSIGNED_FRACTION * F.sum("size")).first()[0]
    )


def _assign_to_cells(
    records: DataFrame, cells: DataFrame, join: BlockJoinFactory
) -> DataFrame:
    def kernel(centre_block: Block, members: Block) -> Iterator[Pairs]:
        assignments = _nearest_router_indices(centre_block, members)
        distance = rounded_distance(
            paired_similarity(members.vectors, centre_block.vectors[assignments])
        )
        yield Pairs(
            assignments,
            np.arange(len(assignments)),
            (distance, pack_vectors(members.vectors)),
        )

    assigned = _build_cell_join(cells, join).apply(
        records, kernel, "distance double, embedding binary"
    )
    return assigned.select(*records.columns, "cell", "distance")


def _cells_to_split(assigned: DataFrame, scope: list[str], fewest: int) -> DataFrame:
    """Return the overfull cells, and the largest ones if a scope has too few. Single-direction cells are never split."""
    cell_stats = assigned.groupBy(*scope, "cell").agg(
        F.count("*").alias("size"),
        F.count_distinct(F.xxhash64("embedding")).alias("vectors"),
        F.bool_or(~F.col("distance").isin(0, 1)).alias("varied"),
    )
    scope_window = Window.partitionBy(*scope)
    record_count = F.sum("size").over(scope_window)
    cell_count = F.count("*").over(scope_window)
    min_splits, max_splits = (
        F.greatest(F.ceil(F.sqrt(record_count) / divisor), F.lit(fewest)) - cell_count
        for divisor in (4, 1)
    )
    rank = F.row_number().over(
        scope_window.orderBy(F.desc("varied"), F.desc("vectors"), "cell")
    )
    is_overfull = F.col("vectors") * cell_count > OVERFULL_FACTOR * record_count
    should_split = (
        F.col("varied") & (rank <= max_splits) & (is_overfull | (rank <= min_splits))
    )
    return (
        cell_stats.withColumn("wanted", should_split)
        .filter("wanted")
        .select(*scope, "cell")
    )


def _build_cell_join(cells: DataFrame, join: BlockJoinFactory) -> BlockJoin:
    return join(cells.drop("gained", "size"), for_kernel=["router"])


def _nearest_router_indices(centre_block: Block, members: Block) -> np.ndarray:
    order = cell_tie_break_order(centre_block)
    routers = extract_valid_vectors(
        centre_block.rows["router"], members.vectors.shape[1]
    )[1]
    return order[nearest_centres(members.vectors, routers[order])]
