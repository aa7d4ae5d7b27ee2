import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from chunkwell.encoders import ModelEncoder
from chunkwell.functions.vectors import cosine_distance, is_valid_vector
from chunkwell.jobs.search import search
from chunkwell.operators.blocks import TILE_GROWTH, BlockJoin, Pairs
from chunkwell.operators.nearest import nearest, within_distance
from chunkwell.operators.quantization import decode_vectors, encode_vectors
from chunkwell.plans.inputs import load_vocabulary_encoder, stored_records
from chunkwell.plans.vectors import search_documents_hashed, similarity_join
from chunkwell.plans.vectors_sql import SIMILARITY_JOIN_SQL
from chunkwell.runtime import Limit
from tests import samples
from tests.brute_force import normalize_vectors
from tests.comparing import (
    assert_same_rows,
    evaluate_expression,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)

VECTORS_BY_ID = dict(
    b=[2, 0],
    a=[1, 0],
    c=[3, 4],
    e=[0, 0],
    d=[0, 1],
    f=[-1, 0],
    long=[1, 0, 0],
    null=None,
)


def vectors(session, key_col, vectors_by_key):
    columns = {
        key_col: list(vectors_by_key),
        "embedding": pa.array(list(vectors_by_key.values()), samples.VECTOR),
    }
    return session.createDataFrame(pa.table(columns)).coalesce(2)


def test_valid_vector_requires_expected_dimension_and_finite_values(spark):
    values = pa.array(
        [samples.make_vector(1), [0.0] * 384, None, *samples.INVALID_VECTORS],
        samples.VECTOR,
    )
    assert evaluate_expression(spark, is_valid_vector, values) == [True, True] + [
        False
    ] * (len(values) - 2)


def test_cosine_distances_in_two_dimensions(spark):
    query = vectors(spark, "query", {"q": [1, 0]})
    records = vectors(spark, "id", VECTORS_BY_ID)
    ranking = [("a", 0), ("b", 0), ("c", 0.4), ("d", 1), ("e", 1), ("f", 2)]
    hits = nearest(query, records, query_key=["query"], record_key=["id"], dimension=2)
    assert collect_sorted_tuples(hits, "rank", "id", "distance") == [
        (rank, *hit) for rank, hit in enumerate(ranking, 1)
    ]
    assert (
        collect_sorted_tuples(
            within_distance(query, records, 0.4, dimension=2), "id", "distance"
        )
        == ranking[:3]
    )
    distances_df = records.select(
        "id",
        cosine_distance(F.lit([5.0, 0.0]), "embedding", dimension=2).alias("distance"),
    )
    assert collect_sorted_tuples(distances_df) == [
        *ranking,
        ("long", None),
        ("null", None),
    ]


@pytest.mark.parametrize("unlike", [None, ("own", "paper")])
def test_nearest_is_exact_for_near_ties_at_any_magnitude(spark, unlike):
    rng = np.random.default_rng(0)
    cluster_sizes = [1] * 800 + [4, 12, 25] * 30 + [900]
    centroids = rng.standard_normal((len(cluster_sizes), 384)).repeat(
        cluster_sizes, axis=0
    )
    jitter = rng.choice(
        [0, 1e-7, 1e-5, 1e-3], (len(centroids), 1)
    ) * rng.standard_normal(centroids.shape)
    record_vectors = rng.permutation(
        (centroids + jitter) * rng.choice([1e-30, 1, 1e30], (len(centroids), 1))
    ).astype("f4")
    query_vectors = np.vstack(
        [centroids[::15] + rng.standard_normal(centroids[::15].shape), np.zeros(384)]
    ).astype("f4")
    # Odd-numbered queries belong to the document that contains all but the first six records.
    records = (
        vectors(spark, "id", dict(enumerate(record_vectors)))
        .withColumn("paper", F.col("id") > 5)
        .coalesce(1)
    )
    queries = vectors(spark, "query", dict(enumerate(query_vectors))).withColumn(
        "own", F.col("query") % 2 == 1
    )

    expected = []
    for query, distances in enumerate(
        (1 - normalize_vectors(query_vectors) @ normalize_vectors(record_vectors).T)
        .round(6)
        .tolist()
    ):
        candidates = [
            (distance, key)
            for key, distance in enumerate(distances)
            if not unlike or (key > 5) != query % 2
        ]
        expected += [
            (query, rank, *hit) for rank, hit in enumerate(sorted(candidates)[:10], 1)
        ]
    hits = nearest(
        queries, records, query_key=["query"], record_key=["id"], unlike=unlike
    )
    assert collect_sorted_tuples(hits, "query", "rank", "distance", "id") == expected


def test_returns_known_hits_for_sample_tables(spark, sample_dir):
    text_hits = search_documents_hashed(spark, sample_dir).filter(
        "item_id = 0 AND rank <= 3"
    )
    expected = [
        (0.533978, "325-ad9c70da:3"),
        (0.546077, "335-67c21c03:2"),
        (0.556171, "778-53972539:1"),
    ]
    assert collect_sorted_tuples(text_hits, "distance", "id") == expected

    embeddings = spark.read.parquet(f"{sample_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    queries = embeddings.withColumnRenamed("vec_id", "query")
    vector_hits = nearest(
        queries, embeddings, query_key=["query"], record_key=["vec_id"], dimension=64
    ).filter("query = 0")
    assert collect_sorted_tuples(vector_hits, "rank", "vec_id") == list(
        enumerate([0, 365, 334, 387, 423, 73, 7, 320, 190, 464], 1)
    )


def test_block_join_bounds_tile_size_and_emits_each_pair_once(cramped):
    def emit_all_pairs(left, right):
        rows, columns = np.indices((len(left.vectors), len(right.vectors))).reshape(
            2, -1
        )
        yield Pairs(
            rows,
            columns,
            (np.full(len(rows), max(len(left.vectors), len(right.vectors))),),
        )

    def make_skewed_df(key_col, count):
        scope = F.when(F.col(key_col) % 20 == 1, "rare").when(
            F.col(key_col) != 0, "hot"
        )
        return vectors(cramped, key_col, {i: [1, 1] for i in range(count)}).withColumn(
            "scope", scope
        )

    left = make_skewed_df("left", 15)
    right = make_skewed_df("right", 3_000)
    joined = (
        BlockJoin(left, ["scope"], dimension=2)
        .apply(right, emit_all_pairs, "side bigint")
        .toArrow()
    )
    pairs = sorted(zip(joined["left"].to_pylist(), joined["right"].to_pylist()))
    assert pairs == collect_sorted_tuples(left.join(right, "scope"), "left", "right")
    assert (
        max(joined["side"].to_pylist())
        < 1.5 * Limit.TILE_VECTORS.of(cramped) * TILE_GROWTH
    )


def test_fetches_text_when_hits_exceed_broadcast_limit(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set(Limit.BROADCAST_HITS.setting, "5")
    assert_same_rows(
        collect_rows(similarity_join(session, awkward_dir)),
        run_sql(SIMILARITY_JOIN_SQL, awkward_dir),
    )


def test_single_query_searches_named_collection(spark, awkward_dir):
    records = stored_records(spark, awkward_dir)
    encoder = load_vocabulary_encoder(spark, awkward_dir)
    hits = search(records, "  Series ", encoder, collection_name=" ", k=1)
    assert collect_sorted_tuples(hits, "rank", "collection_name", "id") == [
        (1, " ", "kept:1")
    ]
    assert search(records, "series", encoder, collection_name="missing").count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        search(records, "series", encoder, k=0)


@settings(deadline=None, database=None)
@given(
    arrays(
        np.float32,
        (1, 384),
        elements=st.floats(allow_nan=False, allow_infinity=False, width=32),
    )
)
def test_quantization_preserves_direction_at_any_magnitude(vector):
    codes = encode_vectors(vector)
    assert codes.nbytes == 400
    assert (
        np.linalg.norm(
            normalize_vectors(decode_vectors(codes, 384)) - normalize_vectors(vector)
        )
        < 0.02
    )


def test_random_records_yield_k_candidates_per_query_and_partition(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    points = np.random.default_rng(0).standard_normal((400, 2)).tolist()
    queries = vectors(session, "query", dict(enumerate(points[:5])))
    records = vectors(session, "id", dict(enumerate(points)))
    monkeypatch.setattr("chunkwell.operators.blocks.THINNING_ROWS", 20)
    monkeypatch.setattr(
        "chunkwell.operators.nearest.rank_hits", lambda candidates, *args: candidates
    )
    candidates = nearest(
        queries, records, query_key=["query"], record_key=["id"], k=3, dimension=2
    )
    actual = collect_sorted_tuples(candidates, "query", "id")
    top_ids = np.argsort(
        -normalize_vectors(points[:5]) @ normalize_vectors(points).T, axis=1
    )[:, :2]
    assert len(actual) == 5 * 3 * 2 and {
        (query, key) for query in range(5) for key in top_ids[query]
    } <= set(actual)


def test_tiled_search_embeds_each_query_once(cramped, awkward_dir):
    embedded_count = cramped.sparkContext.accumulator(0)

    def encode(texts):
        embedded_count.add(len(texts))
        return [[1.0] * 384] * len(texts)

    queries = cramped.range(9).selectExpr("id AS query_id", "string(id) AS query_text")
    assert collect_rows(
        search(
            stored_records(cramped, awkward_dir),
            queries,
            ModelEncoder("counting", lambda: encode),
        )
    )
    assert embedded_count.value == 9
