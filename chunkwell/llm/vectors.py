"""Shared helpers for the embedding operators: row validation, deduplication and aggregate statistics.

An embeddings table has an integer ``vec_id`` and a numeric ``embedding`` array.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwell.functions.matrices import as_array
from chunkwell.llm.frames import repartition_for_compute, deduplicate_by_key
from chunkwell.runtime import truncate_lineage

# Number of partial summaries merged per task in the tree aggregation.
FAN_IN = 8

SUMMARY_SCHEMA = "part long, height long, summary binary"


class Moments(NamedTuple):
    """Count, mean and population covariance (divisor ``count``) of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


def deduplicate_by_vec_id(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>"),
        *extra_cols,
    )
    return deduplicate_by_key(typed, "vec_id", "embedding")


def is_finite() -> Column:
    """Return whether ``embedding`` is non-empty and contains only finite values. The result is never null."""
    # Unlike a lambda, these functions support codegen. The NaN check returns null if an element is null.
    is_bounded = (F.array_min("embedding") > -math.inf) & (
        F.array_max("embedding") < math.inf
    )
    return F.coalesce(
        is_bounded & ~F.array_contains("embedding", math.nan), F.lit(False)
    )


def stack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more vectors of equal dimension into a float64 matrix."""
    return (
        as_array(vectors)
        .flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def most_common_dimension(vectors: DataFrame) -> int:
    """Return the most common vector dimension, preferring the larger in a tie, or 0 if there are no vectors."""
    dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    return (
        dimension_counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
        or 0
    )


def aggregate_vectors(
    vectors: DataFrame,
    summarize: Callable[[Iterator[np.ndarray]], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray | None:
    """Tree-aggregate vectors of equal dimension into a summary matrix, or return None if there are none.

    ``summarize`` reduces the batches of each non-empty partition to a partial summary. Tasks then ``merge``
    the summaries ``FAN_IN`` at a time in a deterministic order, and only the final one is collected to the driver.
    """

    def serialize(partition_id: int, summary: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "part": [partition_id],
                "height": [len(summary)],
                "summary": [summary.tobytes()],
            }
        )

    def deserialize(row: dict) -> np.ndarray:
        return np.frombuffer(row["summary"]).reshape(row["height"], -1)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        non_empty = filter(len, batches)
        if (first := next(non_empty, None)) is not None:
            summary = summarize(
                stack_vectors(batch["embedding"]) for batch in chain([first], non_empty)
            )
            yield from serialize(first["part"][0].as_py(), summary).to_batches()

    def merge_group(key: tuple, group: pa.Table) -> pa.Table:
        return serialize(
            key[0].as_py(),
            reduce(merge, map(deserialize, group.sort_by("part").to_pylist())),
        )

    with_partition_id = vectors.select(
        "embedding", F.spark_partition_id().alias("part")
    )
    summaries = truncate_lineage(
        with_partition_id.mapInArrow(summarize_partition, SUMMARY_SCHEMA)
    )
    n_summaries, max_part = summaries.agg(F.count("*"), F.max("part")).first()
    while n_summaries > 1 and max_part:
        groups = repartition_for_compute(
            summaries.withColumn("group", F.floor(F.col("part") / FAN_IN)), "group"
        )
        summaries = groups.groupBy("group").applyInArrow(merge_group, SUMMARY_SCHEMA)
        max_part = max_part // FAN_IN
    return deserialize(summaries.toArrow().to_pylist()[0]) if n_summaries else None


def compute_moments(
    vectors: DataFrame, project: Callable[[np.ndarray], np.ndarray]
) -> Moments | None:
    """Compute the moments of the vectors after applying ``project``.

    For numerical stability, the projected mean must be small relative to the standard deviation.
    """

    def compute_gram_matrix(batches: Iterator[np.ndarray]) -> np.ndarray:
        augmented = (
            np.column_stack([np.ones(len(rows)), project(rows)]) for rows in batches
        )
        return sum(rows.T @ rows for rows in augmented)

    if (gram := aggregate_vectors(vectors, compute_gram_matrix, np.add)) is None:
        return None
    mean = gram[0, 1:] / gram[0, 0]
    return Moments(
        int(gram[0, 0]), mean, gram[1:, 1:] / gram[0, 0] - np.outer(mean, mean)
    )
