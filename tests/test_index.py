from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chunkwell.functions.descent import CentroidTree
from chunkwell.functions.matrices import to_list_array
from chunkwell.jobs.index import VectorIndex
from chunkwell.operators.cells import (
    ASSIGNMENT_BEAM_WIDTH,
    PROBE_MARGIN,
    assign_cells,
    route_queries,
    drop_excess_duplicates,
)
from chunkwell.operators.centres import train_centres, default_cell_count
from chunkwell.operators.clustering import cluster_records
from chunkwell.operators.nearest import nearest
from chunkwell.runtime import Limit
from chunkwell.settings import RECORD_KEY
from chunkwell.sources.files import HadoopPath
from tests import samples
from tests.brute_force import (
    assert_balanced,
    assert_pass_rate,
    validate_approximate_hits,
    group_rows,
    rank_by_distance,
    normalize_vectors,
)
from tests.comparing import (
    assert_same_rows,
    session_with_limits,
    collect_rows,
    collect_task_metrics,
    collect_sorted_tuples,
)

EMBEDDING_DIM = 48
CLUSTER_CENTERS = np.random.default_rng(0).standard_normal((20, EMBEDDING_DIM))


def make_vector_near_cluster(cluster_id, seed, noise=0.5):
    return (
        CLUSTER_CENTERS[cluster_id]
        + noise * np.random.default_rng(seed).standard_normal(EMBEDDING_DIM)
    ).tolist()


def simulate_crash(*arguments, **options):
    raise RuntimeError("crash made up for the test")


def record(collection, doc_id, chunk_id, embedding):
    return (
        collection,
        f"{doc_id}:{chunk_id}",
        embedding,
        None,
        dict(doc_id=doc_id, chunk_id=chunk_id, source_path=None),
    )


@pytest.fixture(scope="module")
def records(spark):
    """Return a tiny collection and a large, skewed one (a third from one document, a third duplicate vectors)."""
    rows = [
        record("large", f"paper{n % 200}", n, make_vector_near_cluster(n % 20, n + 1))
        for n in range(800)
    ]
    rows += [
        record("large", "volume", n, make_vector_near_cluster(0, 1000 + n, noise=0.1))
        for n in range(800)
    ]
    rows += [
        record("large", f"copy{n // 40}", n, make_vector_near_cluster(1, 5000))
        for n in range(800)
    ]
    rows += [
        record("tiny", f"paper{n // 2}", n, make_vector_near_cluster(n, 7000 + n))
        for n in range(6)
    ]
    return samples.make_dataframe(spark, "stored_records", rows)


@pytest.fixture(scope="module")
def queries(spark):
    query_vectors = [
        make_vector_near_cluster(n % 20, 9000 + n, noise=1.0) for n in range(60)
    ] + [[0.0] * EMBEDDING_DIM]
    return samples.make_dataframe(
        spark, "query_vectors", list(enumerate(query_vectors))
    )


def test_reopened_index_has_high_recall_without_full_scan(
    spark, records, queries, tmp_path
):
    VectorIndex(spark, str(tmp_path), EMBEDDING_DIM).build(records)
    index = VectorIndex(spark, str(tmp_path), EMBEDDING_DIM)
    default_probe, full_probe = (
        index.recall_curve(queries, ["vector_id"], [PROBE_MARGIN, 2])
        .orderBy("margin")
        .collect()
    )
    assert default_probe.recall >= 0.95 and default_probe.scored_share < 0.25
    assert full_probe.recall == full_probe.scored_share == 1
    vectors = records.select(*RECORD_KEY, "embedding")
    exact = nearest(
        queries,
        vectors,
        query_key=["vector_id"],
        record_key=RECORD_KEY,
        dimension=EMBEDDING_DIM,
    )
    exhaustive = index.search(queries, ["vector_id"], margin=2).select(*exact.columns)
    assert_same_rows(collect_rows(exhaustive), collect_rows(exact), tolerance=1e-12)


def test_routing_visits_under_a_tenth_of_4096_centroids(spark, tmp_path):
    rng = np.random.default_rng(0)
    cluster_centers = rng.standard_normal((1_000, EMBEDDING_DIM))
    record_vectors, query_vectors = (
        cluster_centers[rng.integers(0, 1_000, count)]
        + 0.5 * rng.standard_normal((count, EMBEDDING_DIM))
        for count in (100_000, 300)
    )
    vectors_df = spark.createDataFrame(
        pa.table(
            {
                "id": map(str, range(len(record_vectors))),
                "embedding": to_list_array(record_vectors),
            }
        )
    )
    records = vectors_df.selectExpr(
        "*", "'c' collection_name", "struct(id AS doc_id) metadata"
    )
    index = VectorIndex(spark, str(tmp_path), EMBEDDING_DIM).build(
        records, cells=lambda count: 4_096
    )
    assert 4_000 < index.cells().count() <= 4_096

    queries = samples.make_dataframe(
        spark, "query_vectors", list(enumerate(query_vectors.tolist()))
    )
    exact = np.argpartition(
        -normalize_vectors(query_vectors) @ normalize_vectors(record_vectors).T, 10
    )[:, :10]
    hits = collect_sorted_tuples(
        index.search(queries, ["vector_id"]), "vector_id", "id"
    )
    recall = np.mean([int(key) in exact[query] for query, key in hits])
    routing_cost = (
        route_queries(queries, index.tree(), dimension=EMBEDDING_DIM)
        .agg(F.avg("centres"), F.avg("candidates"))
        .first()
    )
    paths, centroids = zip(*collect_sorted_tuples(index.tree(), "path", "embedding"))
    assignment_cost = (
        CentroidTree(paths, np.array(centroids))
        .nearest_leaves(record_vectors[:2_000], ASSIGNMENT_BEAM_WIDTH)
        .met.mean()
    )
    assert (
        len(hits) == 3_000
        and recall >= 0.9
        and max(routing_cost[0], assignment_cost) < 409
        and routing_cost[1] < 1_000
    )


def test_unbounded_beam_is_exact_and_narrow_beam_is_greedy():
    paths = ["0", "1", "2", "0.0", "0.1", "2.0", "2.10", "2.10.0", "2.10.1"]
    centroids = CLUSTER_CENTERS[:9]
    vectors = np.array(
        [make_vector_near_cluster(n % 9, n, noise=2) for n in range(200)]
    )
    leaves = [1, 3, 4, 5, 7, 8]
    similarity = normalize_vectors(vectors) @ normalize_vectors(centroids).T
    tree = CentroidTree(paths, centroids)
    exhaustive = tree.descend(
        vectors, lambda nodes, distances: (False, np.full(len(nodes), 2)), np.inf
    )
    assert (
        exhaustive.leaves == np.array(leaves)[np.argsort(-similarity[:, leaves])]
    ).all()
    assert (exhaustive.met == len(paths)).all()

    def find_greedy_leaf(scores, parent=""):
        children = [
            i for i, path in enumerate(paths) if path.rpartition(".")[0] == parent
        ]
        best = max(children, key=scores.__getitem__)
        return best if best in leaves else find_greedy_leaf(scores, paths[best])

    assert tree.nearest_leaves(vectors, 0).leaves[:, 0].tolist() == list(
        map(find_greedy_leaf, similarity)
    )


def test_tree_over_broadcast_limit_uses_paged_traversal(
    spark, records, queries, tmp_path, monkeypatch
):
    monkeypatch.setattr("chunkwell.operators.centres.FAN_OUT", 5)
    monkeypatch.setattr("chunkwell.operators.cells.PAGE_LEVELS", 1)
    broadcast_index = VectorIndex(spark, str(tmp_path), EMBEDDING_DIM).build(records)
    paged_index = VectorIndex(
        session_with_limits(spark, BROADCAST_BYTES=1_000), str(tmp_path), EMBEDDING_DIM
    )
    assert {
        path.count(".")
        for (path,) in collect_sorted_tuples(broadcast_index.cells(), "path")
    } >= {1, 2}
    exact = collect_sorted_tuples(
        broadcast_index.search(queries, ["vector_id"], margin=2),
        "vector_id",
        "rank",
        "distance",
    )
    assert (
        collect_sorted_tuples(
            paged_index.search(queries, ["vector_id"], margin=2),
            "vector_id",
            "rank",
            "distance",
        )
        == exact
    )
    approximate = collect_sorted_tuples(
        paged_index.search(queries, ["vector_id"]), "vector_id", "rank", "distance"
    )
    assert len(approximate) == len(exact)
    assert_pass_rate([hit in exact for hit in approximate])
    assert (
        route_queries(queries, paged_index.tree(), dimension=EMBEDDING_DIM)
        .agg(F.avg("candidates"))
        .first()[0]
        < 0.3 * 2_406
    )
    assignments = collect_sorted_tuples(
        assign_cells(records, paged_index.tree(), dimension=EMBEDDING_DIM),
        *RECORD_KEY,
        "cell",
    )
    assert len(assignments) == 2_406
    assert_pass_rate(
        [
            actual == expected
            for actual, expected in zip(
                assignments,
                collect_sorted_tuples(broadcast_index.entries(), *RECORD_KEY, "cell"),
            )
        ]
    )


def test_build_settled_aggregates_cell_sizes_up_the_tree(
    spark, records, queries, tmp_path, monkeypatch
):
    monkeypatch.setattr("chunkwell.operators.centres.FAN_OUT", 20)
    index = VectorIndex(spark, str(tmp_path), EMBEDDING_DIM)
    sizes = Counter(
        cell for (cell,) in collect_sorted_tuples(index.build_settled(records), "cell")
    )
    nodes = collect_rows(index.tree())
    leaves = [node for node in nodes if node["cell"] is not None]
    assert {leaf["cell"]: leaf["cell_size"] for leaf in leaves} == sizes and len(
        nodes
    ) > len(leaves) + 1
    for node in nodes:
        leaf_sizes = [
            leaf["cell_size"]
            for leaf in leaves
            if f"{leaf['path']}.".startswith(f"{node['path']}.")
        ]
        assert node["cell_size"] == sum(leaf_sizes) > 0
    assert (
        index.recall_curve(queries, ["vector_id"], [PROBE_MARGIN]).first().recall
        >= 0.95
    )


def test_small_upsert_and_search_avoid_full_scan_of_global_index(
    spark, queries, tmp_path
):
    rows = [
        record("c", f"paper{n}", 1, make_vector_near_cluster(n % 20, n + 1))
        for n in range(6_400)
    ]
    index = VectorIndex(
        session_with_limits(spark, BUCKET_BYTES=20_000), str(tmp_path), EMBEDDING_DIM
    )
    index.build(samples.make_dataframe(spark, "stored_records", rows))
    updates = samples.make_dataframe(
        spark,
        "stored_records",
        [record("c", "paper3200", 1, make_vector_near_cluster(5, 0))],
    )
    assert collect_task_metrics(spark, lambda: index.upsert(updates))[1]["read"] < 3_200
    hits, metrics = collect_task_metrics(
        spark,
        lambda: collect_rows(
            index.search(queries.filter("vector_id = 5"), ["vector_id"])
        ),
    )
    assert len(hits) == 10 and metrics["read"] < 1_600
    assert index.entries().count() == 6_400


def test_cell_tie_breaking_is_independent_of_row_order(spark):
    zero_query = samples.make_dataframe(
        spark, "query_vectors", [(1, [0.0] * EMBEDDING_DIM)]
    )
    for cell_ids in ([0, 1, 2], [2, 1, 0]):
        columns = {
            "path": list(map(str, cell_ids)),
            "cell": cell_ids,
            "cell_size": [500] * 3,
        }
        centroids = pa.array(CLUSTER_CENTERS[cell_ids].tolist(), samples.VECTOR)
        cells = spark.createDataFrame(pa.table(columns | {"embedding": centroids}))
        assert (
            assign_cells(zero_query, cells, dimension=EMBEDDING_DIM).first().cell == 0
        )
        assert route_queries(
            zero_query, cells, dimension=EMBEDDING_DIM
        ).first().cell == [0]


def test_finds_cross_document_neighbours_despite_skew_and_duplicates(
    spark, records, tmp_path
):
    index = VectorIndex(spark, str(tmp_path), EMBEDDING_DIM).build(
        records, per_collection=True
    )
    assert dict(
        collect_sorted_tuples(index.cells().groupBy("collection_name").count())
    ) == {"large": 25, "tiny": 2}
    hits = group_rows(collect_rows(index.neighbours()), "collection_name", "id")
    for (collection,), rows in group_rows(
        collect_rows(records), "collection_name"
    ).items():
        outcomes_by_prefix = {}
        for row, ranking in zip(rows[::5], rank_by_distance(rows[::5], rows)):
            doc_id = row["metadata"]["doc_id"]
            expected = [
                (distance, key)
                for distance, key in ranking
                if key[1].split(":")[0] != doc_id
            ]
            actual = [
                hit | {"id": hit["neighbour_id"]} for hit in hits[collection, row["id"]]
            ]
            outcomes_by_prefix.setdefault(doc_id[:4], []).extend(
                validate_approximate_hits(actual, expected)
            )
        for outcomes in outcomes_by_prefix.values():
            assert_pass_rate(outcomes)


def test_dropping_excess_duplicates_preserves_neighbours(spark, records, tmp_path):
    index = VectorIndex(spark, str(tmp_path), EMBEDDING_DIM).build(
        records, per_collection=True
    )
    assert (
        drop_excess_duplicates(index.entries()).filter("id LIKE 'copy%'").count() == 20
    )
    small_tile_session = spark.newSession()
    small_tile_session.conf.set(Limit.TILE_VECTORS.setting, "500")
    assert collect_sorted_tuples(
        VectorIndex(small_tile_session, str(tmp_path), EMBEDDING_DIM).neighbours()
    ) == collect_sorted_tuples(index.neighbours())


def test_upsert_reassigns_entries_and_rewrites_only_affected_files(
    spark, records, tmp_path
):
    index = VectorIndex(
        session_with_limits(spark, BUCKET_BYTES=10_000), str(tmp_path), EMBEDDING_DIM
    ).build(records, per_collection=True)
    original_files = set(index.entries().inputFiles())
    old_vector = make_vector_near_cluster(7, 8)
    new_vector = make_vector_near_cluster(13, 1)
    changes = [
        record("large", "paper7", 7, new_vector),
        record("unseen", "first", 1, old_vector),
        record("tiny", "paper0", 0, []),
    ]
    index.upsert(samples.make_dataframe(spark, "stored_records", changes))
    # The three changed records affect four cells in total.
    assert (
        len(original_files) > 15
        and len(original_files - set(index.entries().inputFiles())) <= 4
    )

    query_columns = {
        "vector_id": range(4),
        "collection_name": ["large", "large", "unseen", "tiny"],
    }
    queries_df = spark.createDataFrame(
        pa.table(
            query_columns
            | {
                "embedding": pa.array(
                    [new_vector, old_vector, new_vector, new_vector], samples.VECTOR
                )
            }
        )
    )
    hits = group_rows(
        collect_rows(index.search(queries_df, ["vector_id"]).orderBy("rank")),
        "vector_id",
    )
    assert (hits[0,][0]["id"], hits[0,][0]["distance"]) == ("paper7:7", 0)
    assert "paper7:7" not in [hit["id"] for hit in hits[1,]]
    assert [hit["id"] for hit in hits[2,]] == ["first:1"]
    assert len(hits[3,]) == 5


@pytest.mark.parametrize("per_collection", [False, True])
def test_splits_only_oversized_cells(
    spark, queries, tmp_path, monkeypatch, per_collection
):
    balanced_rows = [
        record("c", "even", n, make_vector_near_cluster(n % 20, n + 1))
        for n in range(1_600)
    ]
    skewed_rows = [
        record("c", "crowd", n, make_vector_near_cluster(3, 2_000 + n))
        for n in range(800)
    ]
    index = VectorIndex(spark, str(tmp_path), EMBEDDING_DIM)
    index.build(
        samples.make_dataframe(spark, "stored_records", balanced_rows),
        per_collection=per_collection,
    )
    index.upsert(samples.make_dataframe(spark, "stored_records", skewed_rows))
    before = dict(collect_sorted_tuples(index.entries(), "id", "cell"))
    if per_collection:
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
            patch.setattr(HadoopPath, "publish", simulate_crash)
            index.split_crowded_cells()
        assert dict(collect_sorted_tuples(index.entries(), "id", "cell")) == before

    index.split_crowded_cells()
    after = dict(collect_sorted_tuples(index.entries(), "id", "cell"))
    assert after.keys() == before.keys()
    assert all(
        (after[key] == cell) != (cell == before["crowd:0"])
        for key, cell in before.items()
    )
    sizes = collect_sorted_tuples(
        index.cells().filter("cell_size > 0"), "cell", "cell_size"
    )
    assert (
        sizes == sorted(Counter(after.values()).items())
        and max(size for _, size in sizes) < 300
    )
    queries_df = (
        queries.withColumn("collection_name", F.lit("c")) if per_collection else queries
    )
    approximate, exact = (
        collect_sorted_tuples(
            index.search(queries_df, ["vector_id"], margin=margin), "vector_id", "id"
        )
        for margin in (None, 2)
    )
    assert_pass_rate([hit in approximate for hit in exact if hit[0] % 20 == 3])


def test_cell_of_duplicates_is_not_resplit_on_every_upsert(
    spark, tmp_path, monkeypatch
):
    def make_duplicates(chunk_ids):
        return samples.make_dataframe(
            spark,
            "stored_records",
            [record("c", "copy", n, make_vector_near_cluster(0, 1)) for n in chunk_ids],
        )

    index = VectorIndex(spark, str(tmp_path), EMBEDDING_DIM).build(
        make_duplicates(range(3))
    )
    for chunk_ids in (range(300), range(300, 400)):
        index.upsert(make_duplicates(chunk_ids))
        index.split_crowded_cells()
        monkeypatch.setattr("chunkwell.jobs.index.with_parts", simulate_crash)
    assert collect_sorted_tuples(index.cells(), "cell_size", "first_size") == [
        (400, 300)
    ]


def test_missing_or_mismatched_index_raises_and_failed_write_preserves_index(
    spark, records, queries, tmp_path, monkeypatch
):
    index = VectorIndex(spark, str(tmp_path), EMBEDDING_DIM)
    with pytest.raises(FileNotFoundError, match="no build"):
        index.search(queries, ["vector_id"])
    before = collect_sorted_tuples(
        index.build(records.filter("collection_name = 'tiny'")).search(
            queries, ["vector_id"]
        )
    )
    with pytest.raises(ValueError, match="48 numbers"):
        VectorIndex(spark, str(tmp_path)).search(queries, ["vector_id"])
    monkeypatch.setattr(HadoopPath, "publish", simulate_crash)
    for operation in (
        lambda: index.build(records),
        lambda: index.upsert(records),
        index.rebalance,
    ):
        with pytest.raises(RuntimeError, match="crash"):
            operation()
    assert collect_sorted_tuples(index.search(queries, ["vector_id"])) == before


def test_hierarchical_training_with_small_summaries_recovers_all_clusters(
    cramped, monkeypatch
):
    for name, value in dict(FAN_OUT=6, SUMMARY_POINTS=60, MERGED_SUMMARIES=5).items():
        monkeypatch.setattr(f"chunkwell.operators.centres.{name}", value)
    rows = [
        record("c", "paper", n, make_vector_near_cluster(n % 8, n + 1, noise=0.2))
        for n in range(1_024)
    ]
    centroids = collect_rows(
        train_centres(
            samples.make_dataframe(cramped, "stored_records", rows),
            dimension=EMBEDDING_DIM,
        )
    )
    assert sorted(centroid["cell"] for centroid in centroids) == list(
        range(default_cell_count(1_024))
    )
    assert (
        normalize_vectors([centroid["embedding"] for centroid in centroids])
        @ normalize_vectors(CLUSTER_CENTERS[:8]).T
    ).max(axis=0).min() > 0.95
    assert [default_cell_count(size) for size in (1, 512, 513, 10**12)] == [
        1,
        12,
        12,
        500_000,
    ]


def test_dense_cluster_is_split_until_cells_are_balanced(spark):
    rows = [
        record("c", "clump", n, make_vector_near_cluster(0, n + 1, noise=0.01))
        for n in range(300)
    ]
    rows += [
        record("c", "stray", n, make_vector_near_cluster(n % 19 + 1, n + 1))
        for n in range(100)
    ]
    skewed_df = samples.make_dataframe(spark, "stored_records", rows).select(
        *RECORD_KEY, "embedding"
    )
    assert_balanced(
        collect_rows(cluster_records(skewed_df, ["collection_name"], EMBEDDING_DIM)[0]),
        collect_rows(skewed_df),
    )


@pytest.mark.parametrize("directions", [1, 4])
def test_rare_directions_among_duplicates_get_separate_cells(spark, directions):
    rows = [
        record("c", "copy", n, (CLUSTER_CENTERS[0] * 2 ** (n % 3)).tolist())
        for n in range(5000)
    ]
    rows += [
        record("c", "rare", n, CLUSTER_CENTERS[n].tolist())
        for n in range(1, directions)
    ]
    assignments, centroids = cluster_records(
        samples.make_dataframe(spark, "stored_records", rows),
        [],
        EMBEDDING_DIM,
        fewest=16,
    )
    assert tuple(
        assignments.agg(F.count_distinct("cell"), F.max("distance")).first()
    ) == (directions, 0)
    centroids = [row["embedding"] for row in collect_rows(centroids)]
    assert np.allclose(
        (
            normalize_vectors(centroids)
            @ normalize_vectors(CLUSTER_CENTERS[:directions]).T
        ).max(axis=0),
        1,
    )
