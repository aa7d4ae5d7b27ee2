import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from chunkwell.llm.hard_negatives import (
    FULL_SCORE_RANGE,
    MiningConfig,
    mine_hard_negatives,
)
from chunkwell.llm.kernels.sign_codes import (
    InnerProductEstimator,
    AnchorSearch,
    encode,
    rotation_matrices,
    quantize_rows,
)
from chunkwell.llm.queries import training_triplets
from chunkwell.llm.tables import read
from tests.comparing import (
    session_with_limits,
    collect_task_metrics,
    collect_sorted_tuples,
)
from tests.llm.corpus import INVALID_VECTORS, make_embeddings_df, read_sample_rows


def brute_force_triplets(vectors, labels, anchors, config=MiningConfig()):
    quantized = {
        key: np.floor(np.array(vector) * config.scale).astype(np.int64)
        for key, vector in vectors.items()
    }
    triplets = []
    for anchor in anchors:
        anchor_vector = quantized[anchor]
        candidates = [
            key
            for key, vector in quantized.items()
            if key != anchor and len(vector) == len(anchor_vector)
        ]
        scores = {key: int(quantized[key] @ anchor_vector) for key in candidates}
        ranking = sorted(candidates, key=lambda key: (-scores[key], key))
        for positive in [key for key in ranking if labels[key] == labels[anchor]][
            : config.positives
        ]:
            lower, upper = (
                percent * scores[positive]
                for percent in (config.least_percent, config.most_percent)
            )
            hard_negatives = [
                key
                for key in ranking
                if labels[key] != labels[anchor] and lower <= 100 * scores[key] <= upper
            ]
            for rank, negative in enumerate(hard_negatives[: config.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def make_estimator(rows, depth):
    rotations = rotation_matrices(rows.shape[1], depth)
    return InnerProductEstimator(encode(rows, rotations), rotations)


@settings(deadline=None, database=None, derandomize=True)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 9), st.sampled_from([1, 2, 7, 64, 70])),
        elements=st.integers(-9, 9),
    ),
    st.sampled_from([1, 1_000, 10**7]),
    st.sampled_from([0, 10**6]),
    st.integers(1, 6),
)
def test_estimated_interval_contains_exact_score(base_rows, factor, offset, depth):
    rows = base_rows * factor + offset
    estimator = make_estimator(rows, depth)
    for anchor in (*rows, -rows[0], base_rows[0], 0 * rows[0]):
        lower, upper = estimator.interval(anchor)
        assert (lower <= rows @ anchor).all() and (rows @ anchor <= upper).all()


def test_code_stores_sign_bits_and_cosine_with_rotated_vector():
    rows = np.random.default_rng(0).integers(-99, 99, (50, 64))
    rotations = rotation_matrices(64, 1)
    codes = encode(rows, rotations)
    rotated = (rows - rows.mean(axis=0)) @ rotations[0]
    signs = np.unpackbits(codes.bits[0, 0].view(np.uint8)).reshape(50, 64) * 2.0 - 1
    assert (signs == np.sign(rotated)).all()
    assert np.allclose(
        codes.alignments[0],
        (signs * rotated).sum(axis=1) / 8 / np.linalg.norm(rotated, axis=1),
    )


def test_greater_code_depth_scores_fewer_rows_for_same_top_k():
    rows = quantize_rows(np.random.default_rng(0).normal(size=(20_000, 64)) / 8, 256)
    candidate_mask = np.arange(20_000) > 0
    scored_fractions = []
    for depth in (1, 3, MiningConfig().depth):
        search = AnchorSearch(
            rows[0], rows, make_estimator(rows, depth), candidate_mask
        )
        indices, scores = search.best_between(*FULL_SCORE_RANGE, 5)
        assert scores.tolist() == sorted(rows[1:] @ rows[0].astype(np.int64))[:-6:-1]
        scored_fractions.append(search.scored.mean())
    assert (
        scored_fractions == sorted(scored_fractions, reverse=True)
        and scored_fractions[-1] < 0.02
    )


def test_sample_triplets_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings")
    vectors, labels = (
        {row["vec_id"]: row[name] for row in rows} for name in ("embedding", "label")
    )
    expected = brute_force_triplets(
        vectors, labels, [key for key in vectors if key % 50 == 0]
    )
    assert (
        expected
        and collect_sorted_tuples(
            training_triplets(read(spark, sample_dir, "embeddings"))
        )
        == expected
    )


def test_sharded_mining_is_exact_with_duplicate_vectors_and_skewed_labels(
    spark, monkeypatch
):
    monkeypatch.setattr("chunkwell.llm.hard_negatives.SHARD_NUMBERS", 70 * 150)
    rng = np.random.default_rng(0)
    config = MiningConfig(positives=2, negatives=4, least_percent=10, most_percent=100)
    points = rng.normal(size=(600, 70)) * rng.lognormal(0, 0.5, (600, 1)) + 0.3
    points[::3] = points[0]
    labels = np.where(np.arange(600) % 2, 7, rng.integers(0, 40, 600)).tolist()
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, points, labels), F.col("vec_id") % 5 == 0, config
    )
    assert collect_sorted_tuples(triplets_df) == brute_force_triplets(
        dict(enumerate(points)), labels, range(0, 600, 5), config
    )


def test_broadcasting_anchors_avoids_shuffling_shards(spark):
    points = np.random.default_rng(1).normal(size=(3_000, 16))
    labels = [i % 7 for i in range(3_000)]

    def mine_triplets(session):
        return collect_sorted_tuples(
            mine_hard_negatives(
                make_embeddings_df(session, points, labels), F.col("vec_id") % 500 == 0
            )
        )

    broadcast_triplets, broadcast_metrics = collect_task_metrics(
        spark, lambda: mine_triplets(spark)
    )
    shuffle_triplets, shuffle_metrics = collect_task_metrics(
        spark, lambda: mine_triplets(session_with_limits(spark, BROADCAST_BYTES=0))
    )
    assert (
        broadcast_triplets
        == shuffle_triplets
        == brute_force_triplets(dict(enumerate(points)), labels, range(0, 3_000, 500))
    )
    assert broadcast_metrics["shuffled"] < 0.6 * shuffle_metrics["shuffled"]


def test_handles_score_boundaries_ties_invalid_rows_and_mixed_dimensions(cramped):
    # At scale 1 the first anchor's scores are the first components. Its positives score 100, 0 and -100.
    first_components = [1, 100, 0, -100, 96, 95, 50, 50, 49, 0, -60]
    vectors = dict(
        enumerate(
            [[float(component), 0.0] for component in first_components]
            + [[2.0] * 3, [4.0] * 3, [3.0] * 3, [5.0]]
        )
    )
    labels = dict(enumerate([0] * 4 + [1] * 7 + [0, 0, 1, 9]))
    rows = [(key, vectors[key], labels[key]) for key in [*vectors, 0, 5]]
    rows += [
        (None, [90.0, 0.0], 1),
        (20, [90.0, 0.0], None),
        *((30 + n, v, 1) for n, v in enumerate(INVALID_VECTORS)),
    ]
    ids, input_vectors, input_labels = map(list, zip(*rows))
    actual = collect_sorted_tuples(
        mine_hard_negatives(
            make_embeddings_df(cramped, input_vectors, input_labels, ids),
            F.lit(True),
            MiningConfig(scale=1),
        )
    )
    assert [row[1:4] for row in actual if row[0] == 0] == [
        (1, 1, 5),
        (1, 2, 6),
        (1, 3, 7),
        (2, 1, 9),
    ]
    assert actual == brute_force_triplets(
        vectors, labels, vectors, MiningConfig(scale=1)
    )


def test_empty_input_returns_no_triplets(spark):
    triplets_df = training_triplets(make_embeddings_df(spark, []))
    assert collect_sorted_tuples(triplets_df) == []
    assert triplets_df.columns == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    ]


def test_rejects_invalid_config_and_overflowing_vectors():
    for options in (
        {"negatives": 0},
        {"depth": 0},
        {"least_percent": 96},
        {"most_percent": 101},
    ):
        with pytest.raises(ValueError):
            MiningConfig(**options)
    with pytest.raises(OverflowError, match="64-bit"):
        quantize_rows(np.array([[1e300, 0.0]]), 256)
    assert quantize_rows(np.array([[0.5, -0.001, -0.5]]), 256).tolist() == [
        [128, -1, -128]
    ]
