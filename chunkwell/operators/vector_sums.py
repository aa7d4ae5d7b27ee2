"""Element-wise vector sums per key, for which Spark has no built-in aggregate."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from chunkwell.functions.matrices import (
    as_array,
    argsort_by_keys,
    to_list_array,
    normalize_rows,
    extract_valid_vectors,
)
from chunkwell.settings import EMBEDDING_DIM


def sum_unit_vectors(
    vectors: DataFrame, keys: Sequence[str], dimension: int = EMBEDDING_DIM
) -> DataFrame:
    """Sum the valid embeddings of each key into ``total``, normalizing each to unit length first.

    Each batch is pre-aggregated before the shuffle, so a hot key shuffles only one row per batch.
    """
    keys = list(keys)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_indices, matrix = extract_valid_vectors(batch["embedding"], dimension)
            yield from _sum_by_key(
                pa.table(batch.select(keys).take(valid_indices)), normalize_rows(matrix)
            ).to_batches()

    schema = StructType(
        [
            *(vectors.schema[key] for key in keys),
            StructField("total", ArrayType(DoubleType())),
        ]
    )
    return merge_partial_sums(
        vectors.select(*keys, "embedding").mapInArrow(sum_batches, schema), keys
    )


def merge_partial_sums(partial_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows of ``keys`` and a ``total`` array of doubles into one row per key.

    Rows are streamed in key order; only the last key's running sum is carried over between batches.
    """
    keys = list(keys)

    def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches(
                [*(pending.cast(batch.schema) for pending in carryover), batch]
            )
            totals = (
                as_array(table["total"])
                .flatten()
                .to_numpy()
                .reshape(table.num_rows, -1)
            )
            merged = _sum_by_key(table.select(keys), totals)
            yield from merged.slice(0, merged.num_rows - 1).to_batches()
            carryover = merged.slice(merged.num_rows - 1).to_batches()
        yield from carryover

    sorted_sums = (
        partial_sums.select(*keys, "total")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    return sorted_sums.mapInArrow(merge_sorted, sorted_sums.schema)


def _sum_by_key(keys: pa.Table, matrix: np.ndarray) -> pa.Table:
    """Sum the rows of ``matrix`` into a ``total`` per distinct row of ``keys``, in order of first appearance."""
    order, group_starts = argsort_by_keys(keys, keys.column_names)
    groups = sorted(np.split(order, group_starts)[1:], key=lambda indices: indices[0])
    totals = np.array([matrix[indices].sum(axis=0) for indices in groups]).reshape(
        -1, matrix.shape[1]
    )
    return keys.take(np.sort(order[group_starts])).append_column(
        "total", to_list_array(totals, np.float64)
    )
