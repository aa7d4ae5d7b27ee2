"""Tests that a persisted index matches brute force, including ties, while reading only a fraction of its entries."""

import numpy as np
import pytest

from chunkwell.jobs.index import ExactIndex, VectorIndex
from tests import samples
from tests.brute_force import normalize_vectors
from tests.comparing import (
    session_with_limits,
    collect_task_metrics,
    collect_sorted_tuples,
)
from tests.test_bounds import EMBEDDING_DIM, make_clustered_vectors


def records(spark, vectors_by_id):
    rows = [
        ("c", record_id, vector.tolist(), None, None)
        for record_id, vector in vectors_by_id.items()
    ]
    return samples.make_dataframe(spark, "stored_records", rows)


def key_by_record_id(vectors, first=0):
    return {f"r{i:05}": vector for i, vector in enumerate(vectors, first)}


def search(index, query_vectors, k=10):
    queries_df = samples.make_dataframe(
        index.spark, "query_vectors", list(enumerate(query_vectors.tolist()))
    )
    return collect_sorted_tuples(
        index.search(queries_df, ["vector_id"], k),
        "vector_id",
        "rank",
        "id",
        "distance",
    )


def brute_force_search(stored, query_vectors, k=10):
    record_ids = sorted(stored)
    distances = (
        1
        - normalize_vectors(query_vectors)
        @ normalize_vectors(np.array([stored[record_id] for record_id in record_ids])).T
    ).round(6)
    top_k = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return [
        (
            query_id,
            position + 1,
            record_ids[record_idx],
            distances[query_id, record_idx],
        )
        for (query_id, position), record_idx in np.ndenumerate(top_k)
    ]


def test_finds_hits_missed_by_ann_and_stays_exact_after_upsert_split_and_rebalance(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    stored = key_by_record_id(make_clustered_vectors(1_600, seed=2))
    query_vectors = np.vstack(
        [
            make_clustered_vectors(40, seed=3),
            rng.standard_normal((40, EMBEDDING_DIM), np.float32),
        ]
    )
    index = VectorIndex(spark, str(tmp_path), EMBEDDING_DIM).build(
        records(spark, stored)
    )
    assert (
        search(ExactIndex.of(index), query_vectors)
        == brute_force_search(stored, query_vectors)
        != search(index, query_vectors)
    )

    # These outliers are far from every centroid, so they fall in distance shells that were empty at build time.
    outliers = key_by_record_id(
        query_vectors[40:] + 0.5 * rng.standard_normal((40, EMBEDDING_DIM), np.float32),
        first=100,
    )
    dense_cluster = key_by_record_id(
        query_vectors[1] + 0.3 * rng.standard_normal((800, EMBEDDING_DIM), np.float32),
        first=2_000,
    )
    removed = {record_id: stored.pop(record_id) for record_id in list(stored)[:50]}
    index.upsert(
        records(spark, outliers | dense_cluster), removed=records(spark, removed)
    )
    cell_count_before_split = index.cells().count()
    index.split_crowded_cells()
    expected = brute_force_search(stored | outliers | dense_cluster, query_vectors)
    assert (
        index.cells().count() > cell_count_before_split
        and search(ExactIndex.of(index), query_vectors) == expected
    )
    index.rebalance()
    assert search(ExactIndex.of(index), query_vectors) == expected


def test_single_query_reads_under_a_quarter_of_entries(spark, tmp_path):
    rng = np.random.default_rng(4)
    points = np.tile(rng.standard_normal((20, EMBEDDING_DIM), np.float32), (320, 1))
    points += 0.4 * rng.standard_normal(points.shape, np.float32)
    index = ExactIndex(
        session_with_limits(spark, BUCKET_BYTES=20_000), str(tmp_path), EMBEDDING_DIM
    ).build(records(spark, key_by_record_id(points)))
    actual, metrics = collect_task_metrics(spark, lambda: search(index, points[:1]))
    assert (
        actual == brute_force_search(key_by_record_id(points), points[:1])
        and metrics["read"] < len(points) / 4
    )


@pytest.mark.parametrize("scale", [1, 0], ids=["opposite", "zero"])
def test_returns_all_records_when_fewer_than_k(spark, tmp_path, scale):
    stored = key_by_record_id(
        scale * np.vstack([np.eye(2, EMBEDDING_DIM), -np.eye(2, EMBEDDING_DIM)])
    )
    query_vectors = np.eye(3, EMBEDDING_DIM, k=-1)
    index = ExactIndex(spark, str(tmp_path), EMBEDDING_DIM).build(
        records(spark, stored)
    )
    assert search(index, query_vectors) == brute_force_search(stored, query_vectors)
