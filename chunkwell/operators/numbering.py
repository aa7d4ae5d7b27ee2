"""Assign per-key row numbers within a file scan, so that wide columns are never shuffled.

The first pass reads only the key and position columns, and counts each key's rows per input split. A key
that continues from earlier splits gets an offset. Offsets are few, as most keys fall within one split. The
second pass sorts each split locally and numbers its rows starting from those offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkwell.functions.matrices import run_starts, factorize
from chunkwell.operators.skew import number_rows
from chunkwell.runtime import (
    broadcast_if_small,
    collect_if_small,
    truncate_lineage,
    is_local,
)

SPLIT_COLUMN = "_split"

# Unless one of these is set, Spark sizes splits by the cores currently available, so the two passes may differ.
SPLIT_SETTINGS = [
    "spark.default.parallelism",
    "spark.sql.files.minPartitionNum",
    "spark.sql.leafNodeDefaultParallelism",
]

# An offset uses about as much memory as a vector of this length.
OFFSET_WIDTH = 16


def with_split_id(scan: DataFrame) -> DataFrame:
    """Add the id of the input split that each row is read from. The id is no longer valid after a shuffle."""
    block_columns = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_block_length",
    ]
    return scan.withColumn(SPLIT_COLUMN, F.xxhash64(*block_columns))


def number_scanned_rows(
    scan: DataFrame, output_col: str, position: str, key: str, span: int | None = None
) -> DataFrame:
    """Number the rows of each ``key`` from 1, ordered by a unique integer ``position``, like ``number_rows``.

    ``scan`` must come from ``with_split_id``. Offsets cannot be used if a key's rows are interleaved across
    splits. In that case only key and position are numbered, then joined back, by broadcast if small enough.
    """
    offsets = (
        _split_offsets(scan, position, key)
        if _splits_are_fixed(scan.sparkSession)
        else None
    )
    if offsets is None:
        row_numbers = truncate_lineage(
            number_rows(
                scan.select(key, position), output_col, position, [key], span
            ).drop(key)
        )
        return scan.join(broadcast_if_small(row_numbers), position).drop(SPLIT_COLUMN)
    offsets_bc = scan.sparkSession.sparkContext.broadcast(offsets)

    @F.arrow_udf("long")
    def assign_row_numbers(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        last_run, last_number = None, 0
        for splits, keys in batches:
            starts = run_starts(
                factorize(splits).astype(np.int64) * len(keys) + factorize(keys)
            )
            runs = list(
                zip(splits.take(starts).to_pylist(), keys.take(starts).to_pylist())
            )
            if not all(split in offsets_bc.value for split, _ in runs):
                raise RuntimeError(
                    "the files, or the settings that split them, changed after their rows were counted"
                )
            run_offsets = np.array(
                [
                    (
                        last_number
                        if run == last_run
                        else offsets_bc.value[run[0]].get(run[1], 0)
                    )
                    for run in runs
                ]
            )
            row_numbers = np.repeat(
                run_offsets - starts, np.diff(starts, append=len(keys))
            ) + np.arange(1, len(keys) + 1)
            last_run, last_number = runs[-1], row_numbers[-1]
            yield pa.array(row_numbers)

    # Marking the UDF nondeterministic stops Spark from pushing filters below it or dropping the sort it relies on.
    row_numbers = assign_row_numbers.asNondeterministic()(SPLIT_COLUMN, key)
    return (
        scan.sortWithinPartitions(SPLIT_COLUMN, key, position)
        .withColumn(output_col, row_numbers)
        .drop(SPLIT_COLUMN)
    )


def _splits_are_fixed(spark: SparkSession) -> bool:
    return is_local(spark) or any(
        spark.conf.get(setting, None) for setting in SPLIT_SETTINGS
    )


def _split_offsets(scan: DataFrame, position: str, key: str) -> dict[int, dict] | None:
    """Map each split to its keys' row counts in earlier splits. Return None if ranges overlap or exceed a broadcast."""
    bounds = F.min(position).alias("_first"), F.max(position).alias("_last")
    key_ranges = scan.groupBy(SPLIT_COLUMN, key).agg(
        F.count("*").alias("_rows"), *bounds
    )
    preceding = (
        Window.partitionBy(key)
        .orderBy("_first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {
        "_offset": F.sum("_rows").over(preceding),
        "_overlaps": F.max("_last").over(preceding) >= F.col("_first"),
    }
    with_offsets = key_ranges.withColumns(offset_cols)
    # Keys that start in a split collapse into a single row that only records the split id.
    collapsed = with_offsets.select(
        SPLIT_COLUMN,
        F.when(F.col("_offset").isNotNull(), F.col(key)).alias(key),
        *offset_cols,
    ).distinct()
    if (rows := collect_if_small(collapsed, OFFSET_WIDTH)) is None or pc.any(
        rows["_overlaps"]
    ).as_py():
        return None
    offsets = {}
    for split, key_value, offset in zip(
        *(rows[column].to_pylist() for column in (SPLIT_COLUMN, key, "_offset"))
    ):
        offsets.setdefault(split, {}).update({key_value: offset} if offset else {})
    return offsets
