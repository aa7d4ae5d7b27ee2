import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chunkwell.llm.kernels.small_world import build_flat_graph, graph_from_flat
from chunkwell.llm.neighbours import (
    BUILD_BEAM_WIDTH,
    DEGREE,
    SEARCH_BEAM_WIDTH,
    build_graph_index,
    search_graph_index,
)
from chunkwell.llm.queries import nearest_embeddings
from tests.comparing import collect_rows, collect_sorted_tuples
from tests.llm.corpus import read_sample_rows


def make_vector_df(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))


def brute_force_knn(vectors, query_ids, k):
    hits = []
    for query_id in sorted(query_ids):
        query = vectors[query_id]
        candidate_ids = [
            vec_id
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        products = (
            np.array([vectors[vec_id] for vec_id in candidate_ids]).reshape(
                -1, len(query)
            )
            * query
        )
        ranked = sorted(zip(-products.cumsum(axis=1)[:, -1], candidate_ids))[:k]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked, 1)
        ]
    return hits


def test_sample_neighbours_match_brute_force(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_dir, "embeddings")
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert collect_sorted_tuples(nearest_embeddings(spark, sample_dir)) == expected


def test_recall_with_duplicate_vectors_and_shards_much_larger_than_beam_width(spark):
    points = np.random.default_rng(0).normal(size=(9_000, 32))
    points[1::3] = points[0]
    vectors_df = make_vector_df(spark, [*enumerate(points)])
    index_df = build_graph_index(vectors_df, 3).cache()
    hits_df = search_graph_index(
        index_df, vectors_df.filter("vec_id % 200 = 0"), 20, skip_own_id=True
    )
    exact_hits = brute_force_knn(dict(enumerate(points)), range(0, 9_000, 200), 20)
    expected = {(query_id, vec_id, score) for query_id, _, vec_id, score in exact_hits}
    actual = collect_sorted_tuples(hits_df, "query_id", "vec_id", "score")
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.97 * len(expected)


@pytest.mark.parametrize("spread", ["a few huge", "a few tiny", "all sizes"])
def test_recall_with_extreme_vector_norms(spread):
    rng = np.random.default_rng(0)
    is_outlier = np.arange(4_000) % 1_000 == 7
    exponents = {
        "a few huge": 30 * is_outlier,
        "a few tiny": -30 * is_outlier,
        "all sizes": rng.uniform(-30, 30, 4_000),
    }[spread]
    points = rng.normal(size=(4_000, 32)) * 10.0 ** exponents[:, None]
    actual = graph_from_flat(
        points, build_flat_graph(points, DEGREE, BUILD_BEAM_WIDTH), DEGREE
    ).search(points[:100], SEARCH_BEAM_WIDTH)
    expected = np.argsort(-points[:100] @ points.T, axis=1)[:, :20]
    assert np.mean([np.isin(*pair) for pair in zip(expected, actual)]) >= 0.95


def test_handles_invalid_vectors_ties_and_mixed_dimensions(cramped):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [0.0, 1.0],
        4: [0.0, -1.0],
        -5: [3e30, 1e-30],
    }
    valid_vectors |= {6: [1.0] * 3, 7: [2.0] * 3, 8: [9.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = make_vector_df(
        cramped,
        [
            *valid_vectors.items(),
            (1, valid_vectors[1]),
            (None, [5.0, 5.0]),
            *enumerate(invalid_vectors, 20),
        ],
    )
    vectors_df = vectors_df.withColumns(
        {"shard": F.lit("extra"), "score": F.lit("extra")}
    )
    hits_df = search_graph_index(
        build_graph_index(vectors_df, 2).cache(), vectors_df, 3, skip_own_id=True
    )
    assert collect_sorted_tuples(hits_df) == brute_force_knn(
        valid_vectors, valid_vectors, 3
    )


def test_empty_index_returns_no_hits(spark):
    index_df = build_graph_index(make_vector_df(spark, []))
    assert (
        collect_rows(search_graph_index(index_df, make_vector_df(spark, [(1, [1.0])])))
        == []
    )


@pytest.mark.parametrize("size", [1, 2, 5, 17, 300])
def test_every_node_is_reachable(size):
    rng = np.random.default_rng(size)
    points = rng.normal(size=(size, 8)) * rng.lognormal(0, 2, (size, 1))
    graph = graph_from_flat(points, build_flat_graph(points, 4, 16), 4)
    assert len(graph.layers) >= math.log(size, 4) - 1
    assert sorted(graph.search(points[:1], size)[0]) == list(range(size))
