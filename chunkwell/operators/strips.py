"""Block joins that reuse one right side with a changing left side, such as records against updated centroids.

The right side is hash-partitioned once into strips (buckets of bounded size) and persisted on executor disk.
Each join then shuffles only its left rows to the strips of their scope, so neither side is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from chunkwell.operators.blocks import VECTOR_COLUMN, Block, BlockJoin, VectorReader
from chunkwell.operators.skew import lookup_join
from chunkwell.runtime import Limit, truncate_lineage

# Approximate size of a strip in tiles. Each strip is processed one tile at a time.
STRIP_TILES = 4


class Strips(NamedTuple):
    """Persisted ``rows``, hashed by scope and ``_strip`` into ``tasks`` partitions, and strip ``counts`` per scope."""

    rows: DataFrame
    scope: list[str]
    counts: DataFrame
    tasks: int


@contextmanager
def persist_strips(right: DataFrame, scope: Sequence[str]) -> Iterator[Strips]:
    """Persist ``right`` as strips until the context exits. Truncate the lineage of any result used after that."""
    spark = right.sparkSession
    strip_keys = [*scope, "_strip"]
    row_keys = right.drop(VECTOR_COLUMN).columns
    scope_sizes = truncate_lineage(right.groupBy(*scope).count())
    total_rows = scope_sizes.agg(F.sum("count")).first()[0] or 0
    rows_per_strip = STRIP_TILES * Limit.TILE_VECTORS.of(spark)
    rows_per_task = max(Limit.TASK_ROWS.of(spark), rows_per_strip)
    num_partitions = max(
        math.ceil(total_rows / rows_per_task), spark.sparkContext.defaultParallelism
    )
    strip_counts = scope_sizes.select(
        *scope, F.ceil(F.col("count") / rows_per_strip).alias("_strips")
    )
    bucketed = lookup_join(right, strip_counts, scope, spread_by=row_keys).withColumn(
        "_strip", F.pmod(F.xxhash64(*row_keys), "_strips")
    )
    persisted = (
        bucketed.drop("_strips")
        .repartition(num_partitions, *strip_keys)
        .sortWithinPartitions(*strip_keys)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # Materialize the cache so that downstream query plans can see its partitioning.
        persisted.count()
        yield Strips(persisted, list(scope), strip_counts, num_partitions)
    finally:
        persisted.unpersist()


class StripJoin(BlockJoin):
    """A block join to the right side persisted in ``strips``. The kernel receives all left rows of a scope at once."""

    def __init__(
        self,
        left: DataFrame,
        strips: Strips,
        dimension: int,
        for_kernel: Sequence[str] = (),
    ) -> None:
        super().__init__(
            left,
            strips.scope,
            dimension,
            may_broadcast=False,
            may_split=False,
            for_kernel=for_kernel,
        )
        self._strips = strips

    def _in_tiles(
        self,
        right: DataFrame,
        join_blocks: Callable,
        schema: StructType,
        read_right: VectorReader,
        *planning_args: object,
    ) -> DataFrame:
        persisted, scope, strip_counts, num_partitions = self._strips
        strip_keys = [*scope, "_strip"]
        read_left = self._read
        tile_size = Limit.TILE_VECTORS.of(right.sparkSession)
        empty_result = to_arrow_schema(schema).empty_table()

        def to_block(table: pa.Table, reader: VectorReader) -> Block:
            valid_indices, vectors = reader(table[VECTOR_COLUMN])
            return Block(table.drop_columns(VECTOR_COLUMN).take(valid_indices), vectors)

        def join_strip(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
            left_block = to_block(left_table, read_left)
            batches = []
            for offset in range(0, len(right_table), tile_size):
                right_block = to_block(right_table.slice(offset, tile_size), read_right)
                if len(left_block.vectors) and len(right_block.vectors):
                    batches += join_blocks(left_block, right_block)
            return pa.Table.from_batches(batches) if batches else empty_result

        replicated = lookup_join(self.left, strip_counts, scope, spread_by=scope)
        replicated = replicated.withColumn(
            "_strip", F.explode(F.sequence(F.lit(0), F.col("_strips") - 1))
        ).drop("_strips")
        cogrouped = (
            replicated.toDF(*replicated.columns)
            .repartition(num_partitions, *strip_keys)
            .groupBy(*strip_keys)
            .cogroup(persisted.groupBy(*strip_keys))
        )
        return cogrouped.applyInArrow(join_strip, schema)
