"""Join two tables of vectors as dense blocks, so that pairs are scored by matrix multiplication.

Only the pairs that a kernel selects are materialized as rows. A small left side is broadcast and
the right side is scored in place, without a shuffle. Otherwise each scope (the join key: a collection
or an index cell) is split into a grid of bounded tiles, which spreads a skewed scope over many tasks.
When a left row lists many small scopes, adjacent scopes are packed into one tile, so the row is shuffled there only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from chunkwell.functions.matrices import (
    as_array,
    argsort_by_keys,
    extract_valid_vectors,
    cast_large_strings,
)
from chunkwell.operators.skew import lookup_join
from chunkwell.runtime import Limit, collect_if_small, truncate_lineage
from chunkwell.settings import EMBEDDING_DIM

VECTOR_COLUMN = "embedding"

# A row is replicated to every tile in its strip (grid row or column), so larger tiles shuffle less. Once a
# join has this many tiles per core, tiles grow instead, up to TILE_GROWTH times their minimum size.
TILES_PER_CORE = 16
TILE_GROWTH = 8

# Array-valued scopes are grouped into about this many packs per core, each at most half the maximum tile size.
PACKS_PER_CORE = 2

# A side whose replication factor exceeds this is first repartitioned across the cluster.
LOW_REPLICATION_FACTOR = 16

# A longer IN list of scope values would prune little from the scan, and is slow to plan.
MAX_PRUNING_VALUES = 256

# A partition's buffered pairs are reduced whenever they have doubled and grown by at least this many rows.
THINNING_ROWS = 50_000


class Block(NamedTuple):
    """The rows of one scope and their valid vectors, as stored."""

    rows: pa.Table
    vectors: np.ndarray

    def take(self, indices: np.ndarray) -> Block:
        return Block(self.rows.take(indices), self.vectors[indices])

    def part(self, sorted_indices: np.ndarray) -> Block:
        """Like ``take`` for ascending indices, but return a zero-copy slice if they are contiguous."""
        start = int(sorted_indices[0])
        count = len(sorted_indices)
        if sorted_indices[-1] - start >= count:
            return self.take(sorted_indices)
        return Block(self.rows.slice(start, count), self.vectors[start : start + count])


class Pairs(NamedTuple):
    """Kernel output: row indices into the left and right blocks, and the values computed for each pair."""

    left: np.ndarray
    right: np.ndarray | None
    values: tuple[np.ndarray | pa.Array, ...] = ()


class TileGrid(NamedTuple):
    """The tiling plan of a block join, which splits each side of a scope into strips of about ``side`` rows.

    ``strips`` holds the left and right strip counts of each scope, as ``_lefts`` and ``_rights``.
    ``breadth`` is the maximum, over all scopes, of the smaller of the two counts.
    If ``pack_rows`` is set, adjacent scopes are tiled together in packs of about that many right rows.
    """

    strips: DataFrame
    side: int
    most_lefts: int
    most_rights: int
    breadth: int
    pack_rows: int | None = None


Kernel = Callable[[Block, Block], Iterator[Pairs]]
PairReducer = Callable[[pa.Table], pa.Table]
VectorReader = Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]


class BlockJoin:
    """The prepared left side of a block join, reusable with any number of right sides.

    Both sides have an ``embedding`` column, the ``scope`` columns (the join keys), and their own
    columns that uniquely identify each row. Rows with an invalid vector are skipped. On the left, the last
    scope column may be an array of integers, which assigns a row to several scopes without duplicating it.
    """

    def __init__(
        self,
        left: DataFrame,
        scope: Sequence[str] = (),
        dimension: int = EMBEDDING_DIM,
        *,
        may_broadcast: bool = True,
        may_split: bool = True,
        for_kernel: Sequence[str] = (),
    ) -> None:
        """Prepare the left side, broadcasting it if allowed and small enough.

        With ``may_split=False`` the kernel receives all left rows of a scope at once, so the caller must
        bound their number. Left columns in ``for_kernel`` are passed to the kernel but omitted from the output.
        """
        self.scope = list(scope)
        self._for_kernel = list(for_kernel)
        self._read = partial(extract_valid_vectors, dimension=dimension)
        self._may_split = may_split
        collected = collect_if_small(left, dimension) if may_broadcast else None
        self.broadcast_rows = None if collected is None else collected.num_rows
        has_array_scope = bool(scope) and isinstance(
            left.schema[scope[-1]].dataType, ArrayType
        )
        self.left = (
            left.withColumn(scope[-1], F.explode(scope[-1]))
            if has_array_scope
            else left
        )
        self._listing = left if has_array_scope else None
        if collected is not None:
            rows, vectors = _build_block(collected, VECTOR_COLUMN, self._read)
            groups = dict(
                (_group_by_exploded_scope if has_array_scope else _group_by_scope)(
                    rows.select(self.scope)
                )
            )
            self._scopes = list(groups)
            self._shared = left.sparkSession.sparkContext.broadcast(
                (rows.drop_columns(self.scope), vectors, groups)
            )

    def apply(
        self,
        right: DataFrame,
        kernel: Kernel,
        values_ddl: str,
        right_reader: VectorReader | None = None,
        thin_out: PairReducer | None = None,
        grid: TileGrid | None = None,
    ) -> DataFrame:
        """Pass every pair of rows with the same scope to ``kernel`` exactly once, and return the pairs it selects.

        The result has the non-vector columns of both sides, followed by the kernel's output columns,
        declared in ``values_ddl``. ``right_reader`` decodes vectors stored in another format.
        ``thin_out`` drops pairs superseded by later blocks of the same partition or tile.
        Pass a ``grid`` from ``plan_grid`` to avoid replanning the tiles; scopes missing from it are skipped.
        """
        right_cols = [
            name for name in _non_vector_columns(right) if name not in self.scope
        ]
        return self._run(
            right,
            right_cols,
            kernel,
            values_ddl,
            right_reader or self._read,
            thin_out,
            grid,
        )

    def summarize(self, right: DataFrame, kernel: Kernel, values_ddl: str) -> DataFrame:
        """Like ``apply``, for a kernel whose output rows refer to a left row but not to a specific right row."""
        return self._run(right, [], kernel, values_ddl, self._read, None, None)

    def plan_grid(self, right: DataFrame, tile_size: int | None = None) -> TileGrid:
        """Plan the tile grid from per-scope row counts, deriving ``tile_size`` from the pair count if not given."""
        spark = right.sparkSession
        keys_df = self.left.select(*self.scope, F.lit(True).alias("_is_left"))
        keys_df = keys_df.union(right.select(*self.scope, F.lit(False)))
        count_exprs = F.count_if("_is_left").alias("_lefts"), F.count_if(
            ~F.col("_is_left")
        ).alias("_rights")
        counts_df = truncate_lineage(keys_df.groupBy(*self.scope).agg(*count_exprs))
        n_left = F.col("_lefts")
        n_right = F.col("_rights")
        sum_exprs = F.sum(n_left.cast("double") * n_right), F.sum(n_right)
        max_exprs = F.max(n_left), F.max(n_right), F.max(F.least(n_left, n_right))
        total_pairs, total_right, *max_counts = (
            value or 0 for value in counts_df.agg(*sum_exprs, *max_exprs).first()
        )
        pack_rows = None
        if tile_size is None:
            min_size = Limit.TILE_VECTORS.of(spark)
            cores = spark.sparkContext.defaultParallelism
            balanced_size = math.ceil(math.sqrt(total_pairs / (cores * TILES_PER_CORE)))
            tile_size = min(max(balanced_size, min_size), min_size * TILE_GROWTH)
            if self._listing is not None and self._may_split:
                pack_rows = min(
                    max(total_right // (cores * PACKS_PER_CORE), min_size),
                    min_size * TILE_GROWTH // 2,
                )
        left_strips = (
            F.ceil(n_left / tile_size) if self._may_split else F.least(n_left, F.lit(1))
        )
        strips_df = counts_df.withColumns(
            {"_lefts": left_strips, "_rights": F.ceil(n_right / tile_size)}
        )
        max_left_strips, max_right_strips, breadth = (
            math.ceil(count / tile_size) for count in max_counts
        )
        return TileGrid(
            strips_df,
            tile_size,
            max_left_strips if self._may_split else 1,
            max_right_strips,
            breadth,
            pack_rows,
        )

    def _run(
        self,
        right: DataFrame,
        right_cols: list[str],
        kernel: Kernel,
        values_ddl: str,
        reader: VectorReader,
        thin_out: PairReducer | None,
        grid: TileGrid | None,
    ) -> DataFrame:
        scope = self.scope
        left_cols = [
            name
            for name in _non_vector_columns(self.left)
            if name not in scope + self._for_kernel
        ]
        if duplicate_cols := set(left_cols) & set(right.columns):
            raise ValueError(
                f"both sides of a block join have columns named {sorted(duplicate_cols)}"
            )
        fields = [right.schema[name] for name in scope] + [
            self.left.schema[name] for name in left_cols
        ]
        fields += [right.schema[name] for name in right_cols]
        fields += StructType.fromDDL(values_ddl).fields
        schema = StructType(
            [StructField(field.name, field.dataType) for field in fields]
        )
        output_cols = schema.names

        def join_blocks(
            left_block: Block, right_block: Block
        ) -> Iterator[pa.RecordBatch]:
            for pairs in kernel(left_block, right_block):
                columns = [
                    right_block.rows[name].take(np.zeros_like(pairs.left))
                    for name in scope
                ]
                columns += [
                    left_block.rows[name].take(pairs.left) for name in left_cols
                ]
                columns += [
                    right_block.rows[name].take(pairs.right) for name in right_cols
                ]
                yield from cast_large_strings(
                    pa.table([*columns, *pairs.values], names=output_cols)
                ).to_batches()

        if self.broadcast_rows is None:
            return self._in_tiles(right, join_blocks, schema, reader, thin_out, grid)
        return self._by_broadcast(right, join_blocks, schema, reader, thin_out)

    def _by_broadcast(
        self,
        right: DataFrame,
        join_blocks: Callable,
        schema: StructType,
        reader: VectorReader,
        thin_out: PairReducer | None,
    ) -> DataFrame:
        scope, broadcast_left = self.scope, self._shared

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows, vectors, left_groups = broadcast_left.value
            for batch in batches:
                block = _build_block(pa.table(batch), VECTOR_COLUMN, reader)
                for key, indices in _group_by_scope(block.rows.select(scope)):
                    if key in left_groups:
                        yield from join_blocks(
                            Block(rows, vectors).part(left_groups[key]),
                            block.part(indices),
                        )

        def score_and_reduce(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _reduce_batches(
                score_partition(batches), thin_out, THINNING_ROWS
            )

        return _prune_scopes(right, scope, self._scopes).mapInArrow(
            score_and_reduce if thin_out else score_partition, schema
        )

    def _in_tiles(
        self,
        right: DataFrame,
        join_blocks: Callable,
        schema: StructType,
        reader: VectorReader,
        thin_out: PairReducer | None,
        grid: TileGrid | None,
    ) -> DataFrame:
        scope = self.scope
        left_reader = self._read
        grid = grid or self.plan_grid(right)

        def split_sides(batches: Iterator[pa.RecordBatch]) -> tuple[Block, Block]:
            rows = pa.Table.from_batches(list(batches))
            left_block = _build_block(
                rows.drop_columns(VECTOR_COLUMN), "_left_vector", left_reader
            )
            return left_block, _build_block(
                rows.drop_columns("_left_vector"), VECTOR_COLUMN, reader
            )

        def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            left_block, right_block = split_sides(batches)
            if len(left_block.vectors) and len(right_block.vectors):
                yield from join_blocks(left_block, right_block)

        def score_scopes(
            left_with_scopes: Block, right_block: Block
        ) -> Iterator[pa.RecordBatch]:
            left_groups = dict(
                _group_by_exploded_scope(left_with_scopes.rows.select(["_listed"]))
            )
            left_block = Block(
                left_with_scopes.rows.drop_columns("_listed"), left_with_scopes.vectors
            )
            for key, indices in _group_by_scope(right_block.rows.select(scope[-1:])):
                if key in left_groups:
                    yield from join_blocks(
                        left_block.part(left_groups[key]), right_block.part(indices)
                    )

        def score_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs = score_scopes(*split_sides(batches))
            yield from (
                _reduce_batches(pairs, thin_out, THINNING_ROWS) if thin_out else pairs
            )

        if grid.pack_rows is None:
            tiles_df = _replicate_to_tiles(self.left, right, scope, grid)
            return tiles_df.groupBy(*scope, "_tile").applyInArrow(score_tile, schema)
        pack_keys = [*scope[:-1], "_pack"]
        max_tile_size = Limit.TILE_VECTORS.of(right.sparkSession) * TILE_GROWTH
        packed_left, packed_right = _assign_packs(self._listing, right, scope, grid)
        pack_grid = BlockJoin(packed_left, pack_keys, may_broadcast=False).plan_grid(
            packed_right, max_tile_size
        )
        return (
            _replicate_to_tiles(packed_left, packed_right, pack_keys, pack_grid)
            .groupBy(*pack_keys, "_tile")
            .applyInArrow(score_pack, schema)
        )


def _reduce_batches(
    batches: Iterator[pa.RecordBatch], thin_out: PairReducer, batch_size: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_retained, n_new = [], 0, 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_new += len(batch)
        if n_new > max(n_retained, batch_size):
            buffer = thin_out(pa.Table.from_batches(buffer)).to_batches()
            n_retained, n_new = sum(map(len, buffer)), 0
    yield from (
        thin_out(pa.Table.from_batches(buffer)).to_batches(batch_size) if buffer else []
    )


def _assign_packs(
    left: DataFrame, right: DataFrame, scope: list[str], grid: TileGrid
) -> tuple[DataFrame, DataFrame]:
    """Range-bucket both sides on the last scope column, adding the bucket as ``_pack``.

    Each left row is emitted once per pack it belongs to, with its scope values for that pack in ``_listed``.
    """
    *outer_keys, last_key = scope
    matched_scopes = grid.strips.filter(F.col("_lefts") * F.col("_rights") > 0).select(
        *scope
    )
    right = lookup_join(
        right, matched_scopes, scope, "semi", spread_by=_non_vector_columns(right)
    )
    width = F.ceil(
        (F.max(last_key) + 1)
        / F.ceil(F.greatest(F.count("*"), F.lit(1)) / grid.pack_rows)
    )
    widths_df = truncate_lineage(
        right.groupBy(*outer_keys).agg(F.greatest(width, F.lit(1)).alias("_width"))
    )
    left, right = (
        lookup_join(df, widths_df, outer_keys, spread_by=_non_vector_columns(df))
        for df in (left, right)
    )

    def pack_id(value: Column) -> Column:
        return F.floor(value / F.col("_width"))

    left = left.withColumn(
        "_pack", F.explode(F.array_distinct(F.transform(last_key, pack_id)))
    )
    left = left.withColumn(
        "_listed", F.filter(last_key, lambda value: pack_id(value) == F.col("_pack"))
    )
    return left.drop(last_key, "_width"), right.withColumn(
        "_pack", pack_id(F.col(last_key))
    ).drop("_width")


def _non_vector_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != VECTOR_COLUMN]


def _replicate_to_tiles(
    left: DataFrame, right: DataFrame, scope: list[str], grid: TileGrid
) -> DataFrame:
    """Hash-partition each side into strips, and replicate each row to every ``_tile`` in its strip."""

    def tag_side(df: DataFrame, is_left: bool) -> DataFrame:
        return df.withColumns(
            {"_is_left": F.lit(is_left), "_hash": F.xxhash64(*_non_vector_columns(df))}
        )

    left = tag_side(left, True).withColumnRenamed(VECTOR_COLUMN, "_left_vector")
    right = tag_side(right, False)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = (
        left.repartition(num_partitions, "_hash")
        if grid.most_rights > LOW_REPLICATION_FACTOR
        else left
    )
    right = (
        right.repartition(num_partitions, "_hash")
        if grid.most_lefts > LOW_REPLICATION_FACTOR
        else right
    )

    is_left, left_strips, right_strips, other_strip = map(
        F.col, ["_is_left", "_lefts", "_rights", "_other"]
    )
    strip = F.pmod("_hash", F.when(is_left, left_strips).otherwise(right_strips))
    return (
        lookup_join(
            left.unionByName(right, allowMissingColumns=True),
            grid.strips,
            scope,
            spread_by=["_hash"],
        )
        .filter(left_strips * right_strips > 0)
        .withColumn(
            "_other",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_left, right_strips).otherwise(left_strips) - 1
                )
            ),
        )
        .withColumn(
            "_tile",
            F.when(is_left, strip * right_strips + other_strip).otherwise(
                other_strip * right_strips + strip
            ),
        )
        .drop("_is_left", "_hash", "_lefts", "_rights", "_other")
    )


def _prune_scopes(
    right: DataFrame, scope: list[str], left_keys: list[tuple]
) -> DataFrame:
    """Add IN filters so the scan can skip scopes absent from the left side, for columns with few enough values."""
    for position, name in enumerate(scope):
        values = sorted({key[position] for key in left_keys})
        if len(values) <= MAX_PRUNING_VALUES:
            right = right.filter(F.col(name).isin(values))
    return right


def _build_block(table: pa.Table, vector_col: str, reader: VectorReader) -> Block:
    valid_indices, vectors = reader(table[vector_col])
    return Block(table.drop_columns(vector_col).take(valid_indices), vectors)


def _group_by_scope(scopes: pa.Table) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct scope key with its row indices. Keys containing a null are skipped, as in a SQL join."""
    order, starts = argsort_by_keys(scopes, scopes.column_names)
    for indices in np.split(order, starts)[1:]:
        key = tuple(column[indices[0]].as_py() for column in scopes.columns)
        if None not in key:
            yield key, indices


def _group_by_exploded_scope(scopes: pa.Table) -> Iterator[tuple[tuple, np.ndarray]]:
    """Like ``_group_by_scope``, but explode the array-valued last column first."""
    *scalar_columns, list_column = map(as_array, scopes.columns)
    parent_indices = list_column.value_parent_indices().to_numpy()
    exploded = pa.table(
        [
            *(column.take(parent_indices) for column in scalar_columns),
            list_column.flatten(),
        ],
        names=scopes.column_names,
    )
    for key, indices in _group_by_scope(exploded):
        yield key, np.unique(parent_indices[indices])
