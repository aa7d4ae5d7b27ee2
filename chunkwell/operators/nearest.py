"""Exact similarity joins by cosine distance.

Distances are rounded to 6 decimals before comparison, a zero vector is at distance 1 from every
vector, and vectors that do not have exactly ``dimension`` finite elements are ignored.

Searches prune records using an angular bound: within tasks via ``functions.cones``, and across
tasks via ``operators.directions``. Large nearest-neighbour searches also prune duplicate vectors
that would lose every tie-break, via ``operators.copies``. Pruning never changes the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.functions.cones import Hits, search_cones, search_radius
from chunkwell.functions.matrices import (
    distance_ticks,
    argsort_by_keys,
    rounded_distance,
    run_starts,
    factorize_jointly,
    slabs,
    normalize_rows,
    factorize,
)
from chunkwell.operators.blocks import (
    Block,
    BlockJoin,
    TileGrid,
    Kernel,
    Pairs,
    VectorReader,
)
from chunkwell.operators.copies import prune_duplicate_vectors
from chunkwell.operators.directions import (
    BY_DIRECTION_COLUMN,
    PART_COLUMN,
    WIDE_SCOPE_STRIPS,
    DirectionalParts,
    choose_layouts_by_size,
    choose_layouts_by_trial,
)
from chunkwell.operators.skew import lookup_join, salted_join
from chunkwell.runtime import Limit, truncate_lineage, fits_broadcast
from chunkwell.settings import EMBEDDING_DIM, TOP_K

DISTANCE_SCHEMA = "distance double, raw_distance double"

# Larger than the maximum rounding error of a distance.
RADIUS_TOLERANCE = 2e-6

# Searches the parts that queries are assigned to and returns the matching pairs.
PartSearch = Callable[[DataFrame], DataFrame]

# Routes queries to the parts that may contain their hits and returns all candidate pairs.
SearchStrategy = Callable[[DirectionalParts, DataFrame, PartSearch], DataFrame]


def nearest(
    queries: DataFrame,
    records: DataFrame,
    *,
    query_key: Sequence[str],
    record_key: Sequence[str],
    scope: Sequence[str] = (),
    k: int = TOP_K,
    one_per: str | None = None,
    unlike: tuple[str, str] | None = None,
    during: tuple[str, str, str] | None = None,
    reach: str | None = None,
    details: DataFrame | None = None,
    dimension: int = EMBEDDING_DIM,
    may_broadcast: bool = True,
    by_direction: bool = True,
    read_records: VectorReader | None = None,
) -> DataFrame:
    """Join each query to its ``k`` nearest records among those with the same ``scope`` values.

    Each partition or tile of records emits at most ``k`` rows per query, and only those are shuffled.

    Args:
        queries, records: an ``embedding`` column plus a few narrow columns that are passed through.
        query_key: columns that identify a query. A query that appears in several scopes searches all of them.
        record_key: columns that identify a record within a scope, in tie-break order.
        one_per: a record column to deduplicate hits on, keeping the nearest record for each value.
        unlike: a query column and a record column; pairs where they are equal are excluded.
        during: the query's as-of column, and the record's valid-from (inclusive) and valid-to (exclusive) columns.
        reach: a query column with an upper bound on the distance of its hits, or null if unknown.
        details: wide record columns plus the record key, joined to the final hits only.
        by_direction: whether a scope with many tiles on both sides may be partitioned by direction first.

    Returns:
        The passed-through columns, a 1-based ``rank``, ``distance``, and the unrounded ``raw_distance``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    tie_break = [one_per, *record_key] if one_per else list(record_key)
    join = BlockJoin(queries, scope, dimension, may_broadcast=may_broadcast)
    kernel = _nearest_kernel(k, tie_break, one_per, unlike, during, reach)

    def keep_top_k(pairs: pa.Table) -> pa.Table:
        pairs = pairs.combine_chunks().sort_by(
            [(name, "ascending") for name in ["distance", *tie_break]]
        )
        return _first_rows_per_key(
            _first_rows_per_key(pairs, [*query_key, one_per], 1) if one_per else pairs,
            query_key,
            k,
        )

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        if one_per:
            candidates = rank_hits(
                candidates, [*query_key, one_per], record_key, 1
            ).drop("rank")
        return rank_hits(candidates, query_key, tie_break, k)

    def search_home_first(
        parts: DirectionalParts, query_df: DataFrame, search_parts: PartSearch
    ) -> DataFrame:
        home_parts = parts.homes(query_df, query_key)
        home_hits = truncate_lineage(rank_candidates(search_parts(home_parts)))
        other_hits = search_parts(
            parts.within_reach(
                home_parts, home_hits.filter(F.col("rank") == k), query_key
            )
        )
        return home_hits.drop("rank").unionByName(other_hits)

    def search_tiles(record_df: DataFrame) -> DataFrame:
        grid = join.plan_grid(record_df)
        if grid.breadth >= WIDE_SCOPE_STRIPS:
            options = {
                "one_per": one_per,
                "excludable": unlike and unlike[1],
                "period": during[1:] if during else (),
            }
            if (
                pruned := prune_duplicate_vectors(
                    record_df, scope, tie_break, k, grid.side, **options
                )
            ) is not None:
                record_df, grid = pruned, join.plan_grid(pruned)
        if not by_direction:
            return join.apply(
                record_df, kernel, DISTANCE_SCHEMA, thin_out=keep_top_k, grid=grid
            )
        choose_layouts = partial(
            choose_layouts_by_trial, record_df, record_key, scope, dimension
        )
        return _tiled_candidates(
            join,
            record_df,
            grid,
            choose_layouts,
            kernel,
            search_home_first,
            query_key,
            record_key,
            dimension,
        )

    if join.broadcast_rows is None and read_records is None:
        hits = rank_candidates(search_tiles(records))
    else:
        hits = rank_candidates(
            join.apply(records, kernel, DISTANCE_SCHEMA, read_records, keep_top_k)
        )
    if details is None:
        return hits
    join_keys = [name for name in details.columns if name in (*scope, *record_key)]
    if (
        join.broadcast_rows is not None
        and join.broadcast_rows * k <= Limit.BROADCAST_HITS.of(hits.sparkSession)
    ):
        return details.join(F.broadcast(hits), join_keys)
    return _join_details_by_shuffle(
        truncate_lineage(hits), details, join_keys, query_key
    )


def rank_hits(
    candidates: DataFrame,
    query_key: Sequence[str],
    tie_break: Sequence[str],
    k: int = TOP_K,
) -> DataFrame:
    """Keep each query's ``k`` nearest candidates and rank them from 1. Ties get distinct ranks."""
    distance_window = Window.partitionBy(*query_key).orderBy("distance", *tie_break)
    # Filtering on the uncast row number lets Spark apply the limit before the shuffle too.
    ranked = candidates.withColumn("rank", F.row_number().over(distance_window)).filter(
        F.col("rank") <= k
    )
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def within_distance(
    queries: DataFrame,
    records: DataFrame,
    radius: float,
    *,
    query_key: Sequence[str] = (),
    record_key: Sequence[str] = (),
    scope: Sequence[str] = (),
    dimension: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return all query-record pairs with a ``distance`` of at most ``radius``. The result size is unbounded.

    If both keys are given (see ``nearest``), a scope with many tiles on both sides is partitioned by direction.
    """

    def kernel(query_block: Block, record_block: Block) -> Iterator[Pairs]:
        for query_idx, record_idx, similarity in search_radius(
            query_block.vectors, normalize_rows(record_block.vectors), radius
        ):
            yield Pairs(query_idx, record_idx, _distances(similarity))

    def search_in_one_pass(
        parts: DirectionalParts, query_df: DataFrame, search_parts: PartSearch
    ) -> DataFrame:
        return search_parts(parts.within_radius(query_df, radius, query_key))

    join = BlockJoin(queries, scope, dimension)
    if query_key and record_key and join.broadcast_rows is None:
        pairs = _tiled_candidates(
            join,
            records,
            join.plan_grid(records),
            choose_layouts_by_size,
            kernel,
            search_in_one_pass,
            query_key,
            record_key,
            dimension,
        )
    else:
        pairs = join.apply(records, kernel, DISTANCE_SCHEMA)
    return pairs.drop("raw_distance")


def _distances(similarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return rounded_distance(similarity), np.clip(1 - similarity, 0, 2)


def _tiled_candidates(
    join: BlockJoin,
    records: DataFrame,
    grid: TileGrid,
    choose_layouts: Callable[[TileGrid], DataFrame],
    kernel: Kernel,
    strategy: SearchStrategy,
    query_key: Sequence[str],
    record_key: Sequence[str],
    dimension: int,
) -> DataFrame:
    """Search the scopes selected by ``choose_layouts`` by direction using ``strategy``, and the rest in plain tiles."""
    scope, queries = join.scope, join.left
    if grid.breadth < WIDE_SCOPE_STRIPS:
        return join.apply(records, kernel, DISTANCE_SCHEMA, grid=grid)
    strips = choose_layouts(grid)
    is_directional = F.col(BY_DIRECTION_COLUMN)
    plain_pairs = None
    any_directional, all_directional = strips.agg(
        F.bool_or(is_directional), F.bool_and(is_directional)
    ).first()
    if not any_directional:
        return join.apply(records, kernel, DISTANCE_SCHEMA, grid=grid)
    if not all_directional:
        plain_grid = grid._replace(
            strips=strips.filter(~is_directional).drop(BY_DIRECTION_COLUMN)
        )
        plain_pairs = join.apply(records, kernel, DISTANCE_SCHEMA, grid=plain_grid)
        directional_scopes = strips.filter(is_directional).select(*scope)
        queries = lookup_join(
            queries, directional_scopes, scope, "semi", spread_by=query_key
        )
        records = lookup_join(
            records, directional_scopes, scope, "semi", spread_by=record_key
        )
    parts = DirectionalParts(records, record_key, scope, grid.side, dimension)

    def search_parts(routed_queries: DataFrame) -> DataFrame:
        part_join = BlockJoin(
            routed_queries, [*scope, PART_COLUMN], dimension, may_broadcast=False
        )
        return part_join.apply(
            parts.records,
            kernel,
            DISTANCE_SCHEMA,
            grid=part_join.plan_grid(parts.records, grid.side),
        )

    directional_pairs = strategy(parts, queries, search_parts).drop(PART_COLUMN)
    return (
        directional_pairs
        if plain_pairs is None
        else directional_pairs.unionByName(plain_pairs)
    )


def _join_details_by_shuffle(
    hits: DataFrame, details: DataFrame, join_keys: list[str], query_key: Sequence[str]
) -> DataFrame:
    """Join details to hits too large to broadcast. If the key hashes fit a broadcast, only matching records are shuffled."""
    key_hashes = hits.select(F.xxhash64(*join_keys).alias("_wanted")).distinct()
    if fits_broadcast(key_hashes):
        details = details.join(
            F.broadcast(key_hashes), F.xxhash64(*join_keys) == F.col("_wanted"), "semi"
        )
    return salted_join(hits, details, join_keys, spread_by=query_key)


def _first_rows_per_key(rows: pa.Table, keys: Sequence[str], limit: int) -> pa.Table:
    """Return the first ``limit`` rows for each key, preserving row order."""
    order, starts = argsort_by_keys(rows, keys)
    position = np.arange(len(order)) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )
    return rows.take(np.sort(order[position < limit]))


def _nearest_kernel(
    k: int,
    tie_break: list[str],
    one_per: str | None,
    unlike: tuple[str, str] | None,
    during: tuple[str, ...] | None,
    reach: str | None,
) -> Kernel:
    def kernel(queries: Block, records: Block) -> Iterator[Pairs]:
        order = pc.sort_indices(
            records.rows, [(name, "ascending") for name in tie_break]
        ).to_numpy()
        records = records.take(order)
        unit_vectors = normalize_rows(records.vectors)
        groups = factorize(records.rows[one_per]) if one_per else np.arange(len(order))
        if unlike:
            query_codes, record_codes = factorize_jointly(
                queries.rows[unlike[0]], records.rows[unlike[1]]
            )
        if during:
            as_of = queries.rows[during[0]].to_numpy()
            valid_from, valid_to = (
                records.rows[name].to_numpy() for name in during[1:]
            )

        def select_top_k(
            query_idx: np.ndarray, record_idx: np.ndarray, similarity: np.ndarray
        ) -> Hits:
            # Pack distance and tie-break position into one sort key; the position is recovered by modulo.
            keys = distance_ticks(similarity)
            keys *= len(record_idx)
            keys += np.arange(len(record_idx), dtype=np.float64)
            if unlike:
                keys[query_codes[query_idx, None] == record_codes[record_idx]] = np.inf
            if during:
                keys[
                    (as_of[query_idx, None] < valid_from[record_idx])
                    | (as_of[query_idx, None] >= valid_to[record_idx])
                ] = np.inf
            if one_per:
                keys = np.minimum.reduceat(keys, run_starts(groups[record_idx]), axis=1)
            if keys.shape[1] > k:
                keys.partition(k - 1, axis=1)
            query_pos, slot = np.nonzero(np.isfinite(keys[:, :k]))
            record_pos = keys[query_pos, slot].astype(np.int64) % len(record_idx)
            return Hits(
                query_idx[query_pos],
                record_idx[record_pos],
                similarity[query_pos, record_pos],
            )

        def score(
            query_idx: np.ndarray, query_vectors: np.ndarray, record_idx: np.ndarray
        ) -> Hits:
            record_matrix = (
                unit_vectors
                if len(record_idx) == len(unit_vectors)
                else unit_vectors[record_idx]
            ).T
            spans = slabs(len(query_idx), len(record_idx))
            return Hits.joined(
                select_top_k(
                    query_idx[span], record_idx, query_vectors[span] @ record_matrix
                )
                for span in spans
            )

        for hits in search_cones(queries.vectors, unit_vectors, k, score, groups):
            if reach:
                max_distances = (
                    queries.rows[reach].fill_null(np.inf).to_numpy()[hits.query]
                )
                hits = hits.take(
                    1 - hits.similarity <= max_distances + RADIUS_TOLERANCE
                )
            yield Pairs(hits.query, order[hits.record], _distances(hits.similarity))

    return kernel
