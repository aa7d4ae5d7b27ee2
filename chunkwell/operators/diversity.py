"""Re-rank hits by maximal marginal relevance (Carbonell and Goldstein, 1998)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chunkwell.functions.matrices import (
    TICKS_PER_UNIT,
    distance_ticks,
    normalize_rows,
    extract_valid_vectors,
    cast_large_strings,
)
from chunkwell.settings import EMBEDDING_DIM, TOP_K

NUM_CANDIDATES = 50


def diversify(
    candidates: DataFrame, k: int = TOP_K, dimension: int = EMBEDDING_DIM
) -> DataFrame:
    """Select ``k`` of each search's ranked candidates that are close to the query but dissimilar to each other.

    The nearest candidate is selected first. Each later step selects the highest MMR score: the minimum
    distance to an already selected candidate, minus the distance to the query. The smaller id wins ties.
    Each group is one search's top candidates, so its size is bounded by the caller and not by the data.
    """

    def rerank(group: pa.Table) -> pa.Table:
        ids = group["id"].to_pylist()
        id_order = np.array(sorted(range(len(ids)), key=ids.__getitem__))
        vectors = normalize_rows(
            extract_valid_vectors(group["embedding"], dimension)[1][id_order]
        )
        pairwise_distances = distance_ticks(vectors @ vectors.T)
        query_distances = np.rint(
            group["distance"].to_numpy()[id_order] * TICKS_PER_UNIT
        )
        selected = [int(query_distances.argmin())]
        while len(selected) < min(k, len(ids)):
            mmr_scores = pairwise_distances[selected].min(axis=0) - query_distances
            mmr_scores[selected] = -np.inf
            selected.append(int(mmr_scores.argmax()))
        reranked = cast_large_strings(
            group.drop_columns("embedding").take(id_order[selected])
        )
        return reranked.append_column(
            "rank", pa.array(range(1, len(selected) + 1), pa.int64())
        )

    groups = candidates.select("search_id", "id", "distance", "embedding").groupBy(
        "search_id"
    )
    return groups.applyInArrow(
        rerank, "search_id bigint, id string, distance double, rank bigint"
    )
