"""Approximate quantiles of the distances from each query to all records, without materializing a row per pair."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.functions.matrices import iter_similarity_blocks
from chunkwell.operators.blocks import Block, BlockJoin, Pairs
from chunkwell.settings import EMBEDDING_DIM

RANK_ERROR = 0.0015
DECIMALS = 5


def estimate_distance_quantiles(
    queries: DataFrame,
    records: DataFrame,
    query_key: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float = RANK_ERROR,
    dimension: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return each query's exact ``record_count`` and one column for each of the named ``quantiles``.

    Each block's sorted distances are split into equal-count bins, each represented by its median. The
    relative rank error is at most ``rank_error`` per block, and therefore also across all records. Values
    are rounded to 5 decimals, which bounds the number of rows per query regardless of the store's size.
    """

    def kernel(query_block: Block, record_block: Block) -> Iterator[Pairs]:
        num_records = len(record_block.vectors)
        bin_starts = np.arange(0, num_records, 2 * int(rank_error * num_records) + 1)
        weights = np.diff(bin_starts, append=num_records)
        for span, similarity in iter_similarity_blocks(
            query_block.vectors, record_block.vectors
        ):
            medians = (
                np.sort(1 - similarity, axis=1)[:, bin_starts + weights // 2]
                .clip(0, 2)
                .round(DECIMALS)
            )
            query_idx = np.repeat(span.start + np.arange(len(medians)), len(bin_starts))
            yield Pairs(
                query_idx, None, (medians.ravel(), np.tile(weights, len(medians)))
            )

    summaries = BlockJoin(queries, dimension=dimension).summarize(
        records, kernel, "distance double, weight bigint"
    )
    running_window = Window.partitionBy(*query_key).orderBy("distance")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = (
        summaries.groupBy(*query_key, "distance")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "within": F.sum("weight").over(running_window),
                "total": F.sum("weight").over(full_window),
            }
        )
    )
    return cumulative.groupBy(*query_key).agg(
        F.sum("weight").alias("record_count"),
        *(
            F.min(
                F.when(F.col("within") >= quantile * F.col("total"), F.col("distance"))
            ).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
