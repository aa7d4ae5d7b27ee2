"""Approximate maximum inner product search, with one small-world graph per shard.

Rows are hash-partitioned into shards by id, so shards are balanced regardless of the vector distribution.
Each shard is serialized as one row of flat arrays, and an index is an ordinary table of such rows. Queries
run against every shard in bounded blocks, and the per-shard results are merged by exact score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.llm.frames import repartition_for_compute, deduplicate_by_key
from chunkwell.llm.kernels.arrays import sizes_to_offsets, segment_ids, concat_ranges
from chunkwell.llm.kernels.small_world import (
    BATCH_SIZE,
    NO_LINK,
    build_flat_graph,
    graph_from_flat,
)

SHARD_VECTORS = 16_384
MIN_SHARDS = 8
DEGREE = 16
BUILD_BEAM_WIDTH = 64
SEARCH_BEAM_WIDTH = 128
QUERIES_PER_BLOCK = 32_768

# Identical vectors share a node, whose ids are ``ids[id_offsets[node]:id_offsets[node + 1]]`` in ascending order.
GRAPH_SCHEMA = "shard long, dimension int, degree int, vectors binary, neighbours binary, ids binary, id_offsets binary"
HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def build_graph_index(
    vectors: DataFrame,
    num_shards: int | None = None,
    degree: int = DEGREE,
    beam_width: int = BUILD_BEAM_WIDTH,
) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding``. Persist the result, as a search reads it more than once.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are dropped. Rows
    with a null id are also dropped, and the rest are deduplicated by id. By default, ``num_shards`` is
    chosen to keep each shard at roughly ``SHARD_VECTORS`` rows or fewer.
    """
    valid_df = _filter_valid_vectors(vectors)
    num_shards = num_shards or max(
        math.ceil(vectors.count() / SHARD_VECTORS), MIN_SHARDS
    )

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        unique_vectors, inverse = np.unique(
            _stack_embeddings(rows), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        points = unique_vectors[permutation]
        node_ids = np.argsort(permutation)[inverse.ravel()]
        arrays = {
            "vectors": points,
            "neighbours": build_flat_graph(points, degree, beam_width),
            "ids": rows["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")],
            "id_offsets": sizes_to_offsets(np.bincount(node_ids)),
        }
        metadata = {
            "shard": [key[0]],
            "dimension": [key[1]],
            "degree": pa.array([degree], pa.int32()),
        }
        return pa.table(
            metadata | {name: [values.tobytes()] for name, values in arrays.items()}
        )

    sharded_df = repartition_for_compute(
        valid_df.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))),
        "shard",
        "dimension",
    )
    return sharded_df.groupBy("shard", "dimension").applyInArrow(
        build_shard, GRAPH_SCHEMA
    )


def search_graph_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = SEARCH_BEAM_WIDTH,
    skip_own_id: bool = False,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact inner product in double precision, with ties broken by the lowest id. A query is
    compared only with vectors of the same dimension, and returns all of them if there are fewer than ``k``.
    Queries that would be invalid for indexing return no rows. A larger ``beam_width`` improves recall but is slower.
    """
    num_blocks = max(math.ceil(queries.count() / QUERIES_PER_BLOCK), 1)
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return HITS_SCHEMA.empty_table()
        shard_row = shard.to_pylist()[0]
        points = np.frombuffer(shard_row["vectors"]).reshape(-1, shard_row["dimension"])
        graph = graph_from_flat(
            points, np.frombuffer(shard_row["neighbours"], "<i4"), shard_row["degree"]
        )
        ids, id_offsets = (
            np.frombuffer(shard_row[name], np.int64) for name in ("ids", "id_offsets")
        )
        hits = []
        for batch in query_block.combine_chunks().to_batches(BATCH_SIZE):
            query_vectors = _stack_embeddings(batch)
            query_ids = batch["vec_id"].to_numpy()
            nodes = graph.search(query_vectors, max(beam_width, k + 1))
            id_counts = np.where(
                nodes == NO_LINK, 0, np.minimum(np.diff(id_offsets)[nodes], k + 1)
            )
            query_idx = segment_ids(id_counts.sum(axis=1))
            candidate_ids = ids[
                concat_ranges(id_offsets[nodes].ravel(), id_counts.ravel())
            ]
            scores = np.repeat(
                _inner_products(query_vectors, points, nodes), id_counts.ravel()
            )
            is_self_match = (candidate_ids == query_ids[query_idx]) & skip_own_id
            top_k = np.lexsort((candidate_ids, -scores, is_self_match, query_idx))[
                concat_ranges(0, id_counts.sum(axis=1)) < k
            ]
            top_k = top_k[~is_self_match[top_k]]
            hits.append(
                pa.table(
                    [query_ids[query_idx[top_k]], candidate_ids[top_k], scores[top_k]],
                    schema=HITS_SCHEMA,
                )
            )
        return pa.concat_tables(hits)

    group_keys = ["shard", "dimension", "block"]
    replicated_graphs = repartition_for_compute(
        index.withColumn("block", _explode_range(num_blocks - 1)), *group_keys
    )
    blocked_queries = _filter_valid_vectors(queries).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    replicated_queries = repartition_for_compute(
        blocked_queries.withColumn("shard", _explode_range(max_shard_id)), *group_keys
    )
    cogrouped = replicated_graphs.groupBy(*group_keys).cogroup(
        replicated_queries.groupBy(*group_keys)
    )
    hits = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = deduplicate_by_key(typed_df, "vec_id", "embedding").filter(
        is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return valid_df.withColumn("dimension", F.size("embedding"))


def _explode_range(last: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(last).cast("long")))


def _stack_embeddings(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack(rows["embedding"].to_numpy(zero_copy_only=False))


def _inner_products(
    queries: np.ndarray, points: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute inner products in a fixed summation order, so identical vectors score exactly the same in every shard."""
    scores = np.zeros(nodes.shape)
    for component in range(queries.shape[1]):
        scores += queries[:, component, None] * points[nodes, component]
    return scores
