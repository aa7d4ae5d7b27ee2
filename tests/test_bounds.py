"""Tests that exact search prunes candidates by angular bounds and still matches brute force, including ties."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from chunkwell.functions import matrices
from chunkwell.functions.cones import (
    build_cones,
    has_cluster_structure,
    distance_lower_bound,
    nearest_centres,
    search_radius,
)
from chunkwell.functions.matrices import rounded_distance, to_list_array
from chunkwell.jobs.index import ExactIndex
from chunkwell.operators.clustering import cluster_records
from chunkwell.operators.copies import prune_duplicate_vectors
from chunkwell.operators.directions import DirectionalParts
from chunkwell.operators.nearest import nearest, within_distance
from chunkwell.operators.papers import nearest_papers
from chunkwell.runtime import truncate_lineage
from tests.brute_force import normalize_vectors
from tests.comparing import (
    session_with_limits,
    collect_task_metrics,
    collect_sorted_tuples,
)

EMBEDDING_DIM = 96
SEARCH_CONSTRAINTS = [
    {},
    {"one_per": "paper"},
    {"unlike": ("own", "paper")},
    {"during": ("moment", "since", "until")},
]


def make_clustered_vectors(count, seed, subjects=30, dimension=EMBEDDING_DIM):
    """Generate vectors in `subjects` clusters, including outliers, zero vectors, duplicates and scalar multiples."""
    rng = np.random.default_rng(seed)
    points = np.random.default_rng(0).standard_normal((subjects, dimension))[
        rng.integers(0, subjects, count)
    ]
    points += 0.4 * rng.standard_normal(points.shape)
    points[::53] = rng.standard_normal(points[::53].shape)
    points[5::40], points[6::200], points[7::500] = points[1], 4 * points[2], 0
    return points.astype(np.float32)


def make_join_inputs(query_vectors, record_vectors, scope_fn=lambda row_id: "all"):
    query_ids = np.arange(len(query_vectors))
    record_ids = np.arange(len(record_vectors))
    queries = {
        "query": query_ids,
        "own": query_ids % 97,
        "moment": query_ids % 5,
        "scope": np.array(list(map(scope_fn, query_ids))),
    }
    records = {
        "id": record_ids,
        "paper": record_ids % 97,
        "since": record_ids % 3,
        "until": record_ids % 7,
        "scope": np.array([*map(scope_fn, record_ids)]),
    }
    return queries | {"embedding": query_vectors}, records | {
        "embedding": record_vectors
    }


def make_embedding_df(spark, columns):
    return truncate_lineage(
        spark.createDataFrame(
            pa.table(columns | {"embedding": to_list_array(columns["embedding"])})
        )
    )


def search(queries, records, **options):
    hits_df = nearest(
        queries,
        records,
        query_key=["query"],
        record_key=["id"],
        dimension=EMBEDDING_DIM,
        **options,
    )
    return collect_sorted_tuples(hits_df, "query", "rank", "id", "distance")


def brute_force_search(queries, records, one_per=None, unlike=None, during=None):
    hits, group_keys = [], records[one_per or "id"]
    for query_id, distances in enumerate(
        (
            1
            - normalize_vectors(queries["embedding"])
            @ normalize_vectors(records["embedding"]).T
        ).round(6)
    ):
        eligible = records["scope"] == queries["scope"][query_id]
        if unlike:
            eligible &= records["paper"] != queries["own"][query_id]
        if during:
            eligible &= (records["since"] <= queries["moment"][query_id]) & (
                queries["moment"][query_id] < records["until"]
            )
        order = np.lexsort((records["id"], group_keys, distances))
        order = order[eligible[order]]
        top_k = order[np.sort(np.unique(group_keys[order], return_index=True)[1])][:10]
        hits += [
            (query_id, rank, record_id, distances[record_id])
            for rank, record_id in enumerate(top_k, 1)
        ]
    return hits


@pytest.fixture
def scored(spark, monkeypatch):
    """Return an accumulator counting the query-record pairs scored by Spark tasks."""
    pair_count = spark.sparkContext.accumulator(0)
    original_slabs = matrices.slabs

    def counting_slabs(height, width):
        pair_count.add(height * width)
        return original_slabs(height, width)

    monkeypatch.setattr("chunkwell.operators.nearest.slabs", counting_slabs)
    return pair_count


@pytest.fixture
def products(monkeypatch):
    """Record the size of each matrix product computed by a task-local search."""
    sizes = []

    def recording_slabs(height, width):
        sizes.append(height * width)
        return matrices.slabs(height, width)

    monkeypatch.setattr("chunkwell.functions.cones.slabs", recording_slabs)
    return sizes


def find_pairs_within_radius(query_vectors, record_vectors, radius):
    distances = (
        1 - normalize_vectors(query_vectors) @ normalize_vectors(record_vectors).T
    ).round(6)
    return [
        (query_id, record_id, distances[query_id, record_id])
        for query_id, record_id in np.argwhere(distances <= radius).tolist()
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    arrays(
        float, (2, 12, 3), elements=st.sampled_from([0, 1, -1, 1e-9, 1 + 1e-7, 3, -2])
    ),
    st.integers(1, 5),
)
def test_cone_lower_bound_never_exceeds_actual_distance(points, num_cones):
    queries, records = map(normalize_vectors, points)
    cones = build_cones(records, num_cones)
    assert sorted(np.concatenate(cones.members)) == list(range(12))
    for bounds, members in zip(
        distance_lower_bound(queries @ cones.centres.T, cones.radii).T, cones.members
    ):
        assert (bounds[:, None] <= rounded_distance(queries @ records[members].T)).all()


@pytest.mark.parametrize(
    "rule", SEARCH_CONSTRAINTS, ids=lambda rule: "".join(rule) or "plain"
)
def test_prunes_most_pairs_for_clustered_vectors(spark, scored, rule):
    queries, records = make_join_inputs(
        make_clustered_vectors(300, seed=1), make_clustered_vectors(5_000, seed=2)
    )
    actual = search(
        make_embedding_df(spark, queries),
        make_embedding_df(spark, records).coalesce(1),
        scope=["scope"],
        **rule,
    )
    assert actual == brute_force_search(queries, records, **rule)
    assert 0 < scored.value < 0.25 * 300 * 5_000


def test_pruning_adds_little_overhead_for_unclustered_vectors(spark, scored):
    queries, records = make_join_inputs(
        *np.split(
            np.random.default_rng(3).standard_normal(
                (3_300, EMBEDDING_DIM), np.float32
            ),
            [300],
        )
    )
    actual = search(
        make_embedding_df(spark, queries),
        make_embedding_df(spark, records).coalesce(1),
        scope=["scope"],
    )
    assert (
        actual == brute_force_search(queries, records)
        and scored.value < 1.1 * 300 * 3_000
    )


def test_directional_partitioning_matches_hash_partitioning_with_less_shuffle(spark):
    session = session_with_limits(spark, TILE_VECTORS=40)
    inputs = make_join_inputs(
        make_clustered_vectors(6_000, seed=4), make_clustered_vectors(6_000, seed=5)
    )
    queries_df, records_df = (
        make_embedding_df(session, side).drop("scope") for side in inputs
    )
    (hash_rows, hash_metrics), (directional_rows, directional_metrics) = (
        collect_task_metrics(
            spark,
            lambda: search(
                queries_df, records_df, may_broadcast=False, by_direction=by_direction
            ),
        )
        for by_direction in (False, True)
    )
    assert directional_rows == hash_rows == brute_force_search(*inputs)
    assert 0 < directional_metrics["shuffled"] < 0.7 * hash_metrics["shuffled"]


@pytest.mark.parametrize("rule", SEARCH_CONSTRAINTS[1:], ids="".join)
def test_constraints_hold_across_mixed_scope_sizes(spark, rule):
    def assign_scope(row_id):
        return (
            "narrow"
            if row_id % 50 == 0
            else f"lone{row_id}" if row_id > 690 else f"wide{row_id % 2}"
        )

    session = session_with_limits(
        spark, TILE_VECTORS=5, BROADCAST_BYTES=0 if "one_per" in rule else 100_000
    )
    queries, records = make_join_inputs(
        make_clustered_vectors(700, seed=6, subjects=5),
        make_clustered_vectors(696, seed=7, subjects=5),
        assign_scope,
    )
    actual = search(
        make_embedding_df(session, queries),
        make_embedding_df(session, records),
        scope=["scope"],
        **rule,
    )
    assert actual == brute_force_search(queries, records, **rule)


@pytest.mark.parametrize(
    ("subjects", "expected"), [(3, True), (30, True), (1_000, True), (100_000, False)]
)
def test_distinguishes_clustered_from_uniform_vectors(subjects, expected):
    assert (
        has_cluster_structure(
            normalize_vectors(make_clustered_vectors(2_048, seed=19, subjects=subjects))
        )
        == expected
    )
    assert not any(
        has_cluster_structure(np.zeros((count, EMBEDDING_DIM))) for count in (0, 1, 50)
    )


@pytest.mark.parametrize("scopes", [["even"], ["even", "subjects"]], ids=len)
def test_large_unclustered_scope_skips_directional_partitioning(
    spark, monkeypatch, scopes
):
    partitioner_spy = Mock(wraps=DirectionalParts)
    monkeypatch.setattr("chunkwell.operators.nearest.DirectionalParts", partitioner_spy)
    monkeypatch.setattr("chunkwell.operators.directions.TRIAL_RECORDS", 200)
    vectors = make_clustered_vectors(1_600, seed=20, subjects=5)
    vectors[:: len(scopes)] = np.random.default_rng(21).standard_normal(
        (1_600 // len(scopes), EMBEDDING_DIM)
    )
    inputs = make_join_inputs(
        *np.split(vectors, 2), lambda row_id: scopes[row_id % len(scopes)]
    )
    session = session_with_limits(spark, TILE_VECTORS=5)
    actual = search(
        *(make_embedding_df(session, side) for side in inputs),
        scope=["scope"],
        may_broadcast=False,
    )
    assert actual == brute_force_search(*inputs)
    assert {
        name
        for call in partitioner_spy.call_args_list
        for (name,) in collect_sorted_tuples(call.args[0], "scope")
    } == {*scopes[1:]}


def make_skewed_join_inputs(count):
    """Build inputs where a third of the records share one vector and a third of the queries are close to it."""
    query_vectors = make_clustered_vectors(count, seed=17)
    record_vectors = make_clustered_vectors(count, seed=18)
    record_vectors[::3], query_vectors[::3] = (
        record_vectors[1],
        record_vectors[1] + 0.1 * query_vectors[::3],
    )
    queries, records = make_join_inputs(query_vectors, record_vectors)
    # The first paper alone has more than k duplicates, and a later paper has more than all earlier ones combined.
    overrides = {
        "paper": np.minimum(records["id"] // 45, 12),
        "since": records["id"] % 4,
        "topic": records["id"] // 50,
    }
    return queries | {"own": queries["query"] % 13}, records | overrides


@pytest.mark.parametrize(
    "rule",
    [*SEARCH_CONSTRAINTS, SEARCH_CONSTRAINTS[2] | {"one_per": "topic"}],
    ids=lambda rule: "".join(rule) or "plain",
)
def test_duplicates_that_cannot_reach_top_k_are_not_scored(spark, scored, rule):
    session = session_with_limits(spark, TILE_VECTORS=30)
    inputs = make_skewed_join_inputs(1_500)
    queries_df, records_df = (make_embedding_df(session, side) for side in inputs)
    actual = search(
        queries_df,
        records_df,
        scope=["scope"],
        may_broadcast=False,
        by_direction=False,
        **rule,
    )
    assert actual == brute_force_search(*inputs, **rule)
    max_duplicate_groups = 4 * 7 if "during" in rule else 3
    assert scored.value <= 1_500 * (1_000 + 10 * max_duplicate_groups)


def test_index_search_prunes_duplicates_in_skewed_cell(spark, scored, tmp_path):
    queries, records = make_skewed_join_inputs(1_500)
    records_df = make_embedding_df(spark, records).selectExpr(
        "scope collection_name", "id", "struct(id doc_id) metadata", "embedding"
    )
    ExactIndex(spark, str(tmp_path), EMBEDDING_DIM).build(records_df)
    session = session_with_limits(spark, TILE_VECTORS=10, BROADCAST_BYTES=200_000)
    queries_df = make_embedding_df(session, queries).select("query", "embedding")
    hits_df = ExactIndex(session, str(tmp_path), EMBEDDING_DIM).search(
        queries_df, ["query"]
    )
    assert collect_sorted_tuples(
        hits_df, "query", "rank", "id", "distance"
    ) == brute_force_search(queries, records)
    # Without pruning, the duplicates alone would account for this many pairs across the two search passes.
    assert scored.value < 2 * 500 * 500


def test_vector_with_extra_null_is_not_counted_as_duplicate(spark):
    vectors = [[1.0, 2.0, None], [None, 1.0, 2.0], None, *[[1.0, 2.0]] * 4]
    records_df = spark.createDataFrame(pa.table({"id": range(7), "embedding": vectors}))
    assert collect_sorted_tuples(
        prune_duplicate_vectors(records_df, [], ["id"], k=2, crowd=3), "id"
    ) == [(0,), (1,), (2,), (3,), (4,)]
    assert prune_duplicate_vectors(records_df, [], ["id"], k=2, crowd=4) is None


def test_nearest_papers_prunes_other_clusters_and_preserves_double_precision(
    spark, scored
):
    vectors = make_clustered_vectors(
        2_000, seed=8, subjects=12
    ) + 1e-9 * np.random.default_rng(9).standard_normal((2_000, EMBEDDING_DIM))
    doc_ids = [f"paper{i:04}" for i in range(2_000)]
    table = pa.table(
        {
            "collection_name": ["c"] * 2_000,
            "doc_id": doc_ids,
            "embedding": to_list_array(vectors, np.float64),
        }
    )
    related_df = nearest_papers(
        session_with_limits(spark, TILE_VECTORS=20).createDataFrame(table),
        dimension=EMBEDDING_DIM,
    )
    distances = (1 - normalize_vectors(vectors) @ normalize_vectors(vectors).T).round(
        6
    ) + np.diag([np.inf] * 2_000)
    top_k = np.argsort(distances, axis=1, kind="stable")[:, :10]
    expected = [
        (
            doc_ids[doc_idx],
            position + 1,
            doc_ids[related_idx],
            distances[doc_idx, related_idx],
        )
        for (doc_idx, position), related_idx in np.ndenumerate(top_k)
    ]
    assert (
        collect_sorted_tuples(
            related_df, "doc_id", "rank", "related_doc_id", "distance"
        )
        == expected
    )
    assert scored.value < 0.5 * 2_000**2


def test_nearest_centres_matches_argmin_and_scores_under_a_tenth_of_pairs(products):
    vectors = make_clustered_vectors(5_000, seed=10)
    centroids = make_clustered_vectors(4_096, seed=11)
    expected = (
        (1 - normalize_vectors(vectors) @ normalize_vectors(centroids).T)
        .round(6)
        .argmin(axis=1)
    )
    assert nearest_centres(vectors, centroids).tolist() == expected.tolist()
    assert 0 < sum(products) < 0.1 * 5_000 * 4_096


@pytest.mark.parametrize(
    ("radius", "share"), [(-1, 0), (0, 0.15), (0.15, 0.15), (1, 1), (2, 1)]
)
def test_radius_search_returns_all_pairs_including_boundary(products, radius, share):
    record_vectors = make_clustered_vectors(1_500, seed=12)
    query_vectors = np.vstack(
        [make_clustered_vectors(150, seed=13), record_vectors[:50]]
    )
    hits = search_radius(query_vectors, normalize_vectors(record_vectors), radius)
    actual = [
        pair
        for query_ids, record_ids, similarities in hits
        for pair in zip(query_ids, record_ids, rounded_distance(similarities))
    ]
    assert sorted(actual) == find_pairs_within_radius(
        query_vectors, record_vectors, radius
    )
    assert sum(products) <= share * 200 * 1_500


def test_directional_radius_join_matches_hash_partitioning_with_less_shuffle(spark):
    session = session_with_limits(spark, TILE_VECTORS=40, BROADCAST_BYTES=500_000)
    query_vectors = make_clustered_vectors(5_000, seed=14)
    record_vectors = make_clustered_vectors(5_000, seed=15)
    queries_df, records_df = (
        make_embedding_df(session, side).drop("scope")
        for side in make_join_inputs(query_vectors, record_vectors)
    )

    def run_radius_join(**keys):
        return collect_sorted_tuples(
            within_distance(
                queries_df, records_df, 0.11, dimension=EMBEDDING_DIM, **keys
            ),
            "query",
            "id",
            "distance",
        )

    hash_rows, hash_metrics = collect_task_metrics(spark, run_radius_join)
    directional_rows, directional_metrics = collect_task_metrics(
        spark, lambda: run_radius_join(query_key=["query"], record_key=["id"])
    )
    assert hash_rows and directional_rows == hash_rows == find_pairs_within_radius(
        query_vectors, record_vectors, 0.11
    )
    assert 0 < directional_metrics["shuffled"] < 0.5 * hash_metrics["shuffled"]


@pytest.mark.parametrize(
    ("scope", "fewest"),
    [([], 48), (["collection_name"], 1)],
    ids=["by_direction", "plain"],
)
def test_clustering_assigns_same_cells_when_centroids_exceed_task_limit(
    spark, monkeypatch, scope, fewest
):
    partitioner_spy = Mock(wraps=DirectionalParts)
    monkeypatch.setattr("chunkwell.operators.nearest.DirectionalParts", partitioner_spy)
    key_columns = {
        "collection_name": ["c" if n % 4 else "d" for n in range(240)],
        "id": [f"r{n}" for n in range(240)],
    }
    columns = key_columns | {
        "embedding": make_clustered_vectors(240, seed=16, subjects=max(fewest - 6, 12))
    }
    scan_assignments, search_assignments = (
        collect_sorted_tuples(
            cluster_records(
                make_embedding_df(session, columns), scope, EMBEDDING_DIM, fewest
            )[0],
            "id",
            "cell",
            "distance",
        )
        for session in (spark, session_with_limits(spark, TILE_VECTORS=1))
    )
    assert len(scan_assignments) == 240 and search_assignments == scan_assignments
    assert partitioner_spy.called == (not scope)
