import numpy as np
import pyarrow.parquet as pq
import pytest

from chunkwell.llm import similar_embeddings
from chunkwell.llm.kernels.cosine_tiles import (
    PrincipalAxes,
    UnionFind,
    VectorTile,
    find_candidate_pairs,
    find_links,
    unit_vectors,
)
from chunkwell.llm.queries import similar_embedding_groups
from chunkwell.llm.queries_sql import SIMILAR_EMBEDDING_GROUPS
from chunkwell.llm.similar_embeddings import (
    drop_similar_embeddings,
    group_similar_embeddings,
    compute_principal_axes,
)
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)
from tests.llm.corpus import INVALID_VECTORS, make_embeddings_df


def cosine_similarity_matrix(left, right):
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )


def brute_force_components(vectors, threshold=0.9):
    adjacency, component_ids = cosine_similarity_matrix(
        vectors, vectors
    ) >= threshold, np.arange(len(vectors))
    while (
        component_ids
        != (
            min_neighbor_ids := np.where(adjacency, component_ids, len(vectors)).min(
                axis=1
            )
        )
    ).any():
        component_ids = min_neighbor_ids[min_neighbor_ids]
    return [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(len(vectors))
    ]


def make_clustered_vectors(count, dimension, seed=0):
    """Generate clusters of about four vectors with cosine similarities around 0.9 and variance decaying along randomly rotated axes."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count // 4, dimension))[
        rng.integers(0, count // 4, count)
    ]
    vectors += 0.33 * rng.normal(size=vectors.shape)
    return (
        vectors
        * np.geomspace(1, 0.05, dimension)
        @ np.linalg.qr(rng.normal(size=(dimension,) * 2)).Q
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    synthetic_df = make_embeddings_df(
        spark, [*make_clustered_vectors(300, 64), [0.0] * 64, *INVALID_VECTORS]
    ).select("vec_id", "embedding")
    pq.write_table(synthetic_df.toArrow(), tmp_path / "embeddings.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        assert_same_rows(
            collect_rows(similar_embedding_groups(spark, data_dir)),
            run_sql(SIMILAR_EMBEDDING_GROUPS, data_dir),
        )


def test_leading_principal_components_prune_most_pairs_without_losing_links(spark):
    vectors = make_clustered_vectors(1_000, 96)
    axes = compute_principal_axes(make_embeddings_df(spark, vectors))
    assert np.allclose(
        axes.variances,
        np.linalg.eigvalsh(np.cov(unit_vectors(vectors).T, bias=True))[::-1],
    )
    candidate_ratios = []
    expected_links = cosine_similarity_matrix(vectors[:500], vectors[500:]) >= 0.9
    for basis in (axes, PrincipalAxes(axes.mean, np.eye(96), axes.variances)):
        left = VectorTile(vectors[:500], basis, 0.9)
        right = VectorTile(vectors[500:], basis, 0.9)
        candidate_ratios.append(
            find_candidate_pairs(left, right, 0.9, stops=1).linked.sum()
            / expected_links.size
        )
        rows, columns, actual_links = find_links(left, right, 0.9)
        assert (
            expected_links[np.ix_(rows, columns)] == actual_links
        ).all() and actual_links.sum() == expected_links.sum() > 100
    assert (
        axes.stops(96, 0.9)[0] <= 12
        and candidate_ratios[0] < 0.03
        and candidate_ratios[1] > 0.5
    )


@pytest.mark.parametrize(("dimension", "threshold"), [(3, 0.995), (40, 0.9)])
def test_small_blocks_find_all_links_with_many_exact_and_near_duplicates(
    spark, monkeypatch, dimension, threshold
):
    vectors = make_clustered_vectors(1_500, dimension)
    plan_stats = []
    original_plan_tiles = similar_embeddings.plan_tiles
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 0.01 * np.random.default_rng(1).normal(
        size=(500, dimension)
    )

    def spy_plan_tiles(panels_df, *args):
        tiles_df = original_plan_tiles(panels_df, *args)
        block_sizes = (
            panels_df.selectExpr("block", "length(ids) / 8 size")
            .groupBy("block")
            .sum("size")
            .collect()
        )
        plan_stats.extend([tiles_df.count(), max(size for _, size in block_sizes)])
        return tiles_df

    for name, value in {
        "BLOCK_NUMBERS": 126 * dimension,
        "PANEL_VECTORS": 50,
        "plan_tiles": spy_plan_tiles,
    }.items():
        monkeypatch.setattr(similar_embeddings, name, value)
    assert collect_sorted_tuples(
        group_similar_embeddings(make_embeddings_df(spark, vectors), threshold)
    ) == brute_force_components(vectors, threshold)
    num_tiles, max_block_size = plan_stats
    # Eight blocks give 36 tiles. In three dimensions, some are pruned because their blocks are too far apart to match.
    assert max_block_size <= 140 and (
        num_tiles < 36 if dimension == 3 else num_tiles <= 36
    )


def test_grouping_handles_transitive_links_exact_threshold_extreme_scales_and_invalid_rows(
    cramped,
):
    chain = [
        [np.cos(step * 0.4), np.sin(step * 0.4)] for step in (3, 1, 0, 2, 4, 5, 6, 7)
    ]
    at_threshold = [
        [3.0, 1.0, 0.0],
        [3 * 2.0**900, 0.0, 2.0**900],
        [3e-300, -1e-300, -1e-303],
    ]
    singletons = [[0.0, 0.0], [0.0, -0.0], [1.0], [-1.0], *INVALID_VECTORS]
    duplicates = [[0.0, 0.0, 0.0, 2.0], [-0.0, 0.0, 0.0, 2.0], [0.0, 0.0, 0.0, 2.0]]
    vectors = [*chain, *at_threshold, *singletons, *duplicates]
    df = make_embeddings_df(
        cramped,
        [*vectors, chain[0], None, chain[1]],
        ids=[*range(len(vectors)), 0, 1, None],
    )
    link_counts = [2, 2, 1, 2, 2, 2, 2, 1] + [1, 1, 0] + [0] * len(singletons) + [2] * 3
    component_ids = [0] * 8 + [8, 8, *range(10, 20)] + [20] * 3
    expected = [
        (vec_id, n, component_id, vec_id == component_id)
        for vec_id, (n, component_id) in enumerate(
            zip(link_counts, component_ids, strict=True)
        )
    ]
    assert collect_sorted_tuples(group_similar_embeddings(df)) == expected


def test_deduplication_keeps_first_row_per_group_and_preserves_columns(spark):
    df = make_embeddings_df(
        spark, [[1.0, 0.0], [5.0, 0.1], [0.0, 1.0], None], labels=[7, 8, None, 9]
    )
    deduplicated_df = drop_similar_embeddings(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_tuples(deduplicated_df, "vec_id", "label", "kept") == [
        (0, 7, "extra"),
        (2, None, "extra"),
        (3, 9, "extra"),
    ]


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    result_df = group_similar_embeddings(make_embeddings_df(spark, []))
    assert collect_sorted_tuples(result_df) == [] and result_df.columns == [
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    ]
    with pytest.raises(ValueError, match="threshold"):
        group_similar_embeddings(make_embeddings_df(spark, []), 1.5)


def test_union_find_merges_shuffled_path_into_one_component():
    path = np.random.default_rng(0).permutation(200)
    union_find = UnionFind(201)
    union_find.join(path, path, np.eye(200, k=1, dtype=bool))
    assert union_find.roots(np.arange(201)).tolist() == [0] * 200 + [200]
