"""Tests for shuffle volume and driver collects in large searches and retraining. All vectors are synthetic."""

import re
from functools import partial
from unittest.mock import Mock

import numpy as np

from chunkwell.jobs.index import ExactIndex, VectorIndex
from chunkwell.operators.centres import train_centres
from chunkwell.operators.clustering import cluster_records
from chunkwell.runtime import collect_if_small
from chunkwell.sources.bucketed import BucketedTable
from tests.comparing import (
    session_with_limits,
    collect_task_metrics,
    collect_sorted_tuples,
)
from tests.test_bounds import EMBEDDING_DIM
from tests.test_exact_index import brute_force_search, key_by_record_id, records, search
from tests.test_keywords import sentence

VECTOR_BYTES = 4 * EMBEDDING_DIM


def make_unclustered_vectors(count, seed):
    """Generate random vectors with no cluster structure, so that a query probes nearly every cell."""
    return np.random.default_rng(seed).standard_normal(
        (count, EMBEDDING_DIM), np.float32
    )


def test_exact_search_does_not_replicate_queries_per_shell(spark, tmp_path):
    vectors_by_id = key_by_record_id(make_unclustered_vectors(2_000, 1))
    queries = make_unclustered_vectors(1_000, 2)
    ExactIndex(spark, str(tmp_path), EMBEDDING_DIM).build(records(spark, vectors_by_id))
    index = ExactIndex(
        session_with_limits(spark, BROADCAST_BYTES=200_000),
        str(tmp_path),
        EMBEDDING_DIM,
    )
    results, metrics = collect_task_metrics(spark, lambda: search(index, queries))
    assert results == brute_force_search(vectors_by_id, queries)
    assert metrics["shuffled"] < 4 * 3_000 * VECTOR_BYTES


def test_multi_collection_clustering_collects_no_centroids_and_repartitions_once(
    spark, monkeypatch
):
    collect_spy = Mock(wraps=collect_if_small)
    monkeypatch.setattr("chunkwell.operators.blocks.collect_if_small", collect_spy)
    records_df = records(spark, key_by_record_id(make_unclustered_vectors(3_000, 3)))
    records_df = records_df.selectExpr(
        "string(pmod(hash(id), 2)) collection_name", "id", "embedding"
    )
    count, metrics = collect_task_metrics(
        spark,
        lambda: cluster_records(records_df, ["collection_name"], EMBEDDING_DIM)[
            0
        ].count(),
    )
    assert count == 3_000 and not collect_spy.called
    assert metrics["shuffled"] < 4 * 3_000 * VECTOR_BYTES


def test_text_table_compresses_better_than_default_parquet(spark, tmp_path):
    df = spark.createDataFrame(
        [(n, sentence(n, 500)) for n in range(300)], "id long, text string"
    ).coalesce(1)
    df.write.parquet(str(tmp_path / "plain"))
    assert collect_sorted_tuples(
        BucketedTable(spark, str(tmp_path / "table"), ["id"]).replace(df)
    ) == collect_sorted_tuples(df)
    baseline_files, table_files = (
        (tmp_path / name).rglob("*.parquet") for name in ("plain", "table")
    )
    assert sum(file.stat().st_size for file in table_files) < 0.8 * sum(
        file.stat().st_size for file in baseline_files
    )


def test_knn_graph_does_not_replicate_records_per_cell(spark, tmp_path):
    records_df = records(spark, key_by_record_id(make_unclustered_vectors(3_000, 6)))
    records_df = records_df.selectExpr(
        "collection_name", "id", "struct(id doc_id) metadata", "embedding"
    )
    index = VectorIndex(spark, str(tmp_path), EMBEDDING_DIM).build(
        records_df, per_collection=True
    )
    edges, metrics = collect_task_metrics(
        spark, lambda: collect_sorted_tuples(index.neighbours(), "id", "neighbour_id")
    )
    assert len(set(edges)) == 3_000 * 10 and all(
        record_id != neighbour_id for record_id, neighbour_id in edges
    )
    assert metrics["shuffled"] < 4 * 3_000 * VECTOR_BYTES


def test_small_collections_are_not_reshuffled_in_every_merge_round_of_large_collection(
    spark, monkeypatch
):
    monkeypatch.setattr("chunkwell.operators.centres.SUMMARY_POINTS", 50)
    monkeypatch.setattr("chunkwell.operators.centres.MERGED_SUMMARIES", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rows = [
        (max(n // 50 - 15, 0), vector.tolist())
        for n, vector in enumerate(make_unclustered_vectors(4_000, 7))
    ]
    records_df = session.createDataFrame(
        rows, "collection long, embedding array<float>"
    )
    cells, metrics = collect_task_metrics(
        session,
        lambda: collect_sorted_tuples(
            train_centres(records_df, ["collection"], EMBEDDING_DIM),
            "collection",
            "cell",
        ),
    )
    assert sorted(cells) == [
        (collection, cell)
        for collection in range(65)
        for cell in range(4 if collection else 15)
    ]
    assert metrics["shuffled"] < 3.5 * 4_000 * VECTOR_BYTES


def test_single_task_collections_are_shuffled_once_alongside_large_collection(
    spark, monkeypatch
):
    monkeypatch.setattr("chunkwell.operators.centres.SUMMARY_POINTS", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rows = [
        (max(n // 60 - 9, 0), vector.tolist())
        for n, vector in enumerate(make_unclustered_vectors(3_000, 8))
    ]
    records_df = session.createDataFrame(
        rows, "collection long, embedding array<float>"
    )
    cells, metrics = collect_task_metrics(
        session,
        lambda: collect_sorted_tuples(
            train_centres(records_df, ["collection"], EMBEDDING_DIM),
            "collection",
            "cell",
        ),
    )
    assert cells == [
        (collection, cell)
        for collection in range(41)
        for cell in range(4 if collection else 13)
    ]
    assert metrics["shuffled"] < 1.6 * 3_000 * VECTOR_BYTES


def test_new_table_is_repartitioned_by_bucket_only_to_avoid_small_files(
    spark, tmp_path
):
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "id", "transform(sequence(1, 100), n -> xxhash64(id, n)) v"
    )
    for bucket_bytes, expect_shuffle in ((12 << 20, False), (2 << 20, True)):
        session = session_with_limits(spark, BUCKET_BYTES=bucket_bytes)
        session.conf.set("spark.sql.files.minPartitionNum", 2)
        table = BucketedTable(session, str(tmp_path / str(bucket_bytes)), ["id"])
        metrics = collect_task_metrics(session, partial(table.replace, df))[1]
        assert (
            table.bucket_count() > 1
            and (metrics["shuffled"] > 100_000) == expect_shuffle
        )
        assert collect_sorted_tuples(
            table.read().selectExpr("id", "hash(v)")
        ) == collect_sorted_tuples(df.selectExpr("id", "hash(v)"))
        bucket_df = table.read(near=df.filter("id = 7"))
        assert bucket_df.count() < 10_000 and bucket_df.filter("id = 7").count() == 1
