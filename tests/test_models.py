import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from chunkwell.jobs.models import (
    load_projection,
    load_relevance_model,
    train_projection,
    train_relevance,
)
from chunkwell.operators.relevance import cross_fit
from chunkwell.plans.inputs import load_search_inputs, read_stored_vectors
from chunkwell.sources.tables import read_table
from tests.comparing import collect_sorted_tuples


def make_training_examples(spark, count=20_000):
    """Generate examples whose log odds of relevance are 3 - 8 * distance + 2 * the fraction of query terms matched."""
    rng = np.random.default_rng(0)
    distance = rng.random(count).round(6)
    matched_terms = rng.integers(0, 3, count)
    columns = {
        "query_id": np.arange(count) // 5,
        "query_text": ["Star orbit?"] * count,
        "text_chunk": np.array(["gene", "a star", "ORBIT, star"])[matched_terms],
        "distance": distance,
        "relevant": rng.random(count)
        < 1 / (1 + np.exp(8 * distance - 3 - matched_terms)),
    }
    return spark.createDataFrame(pa.table(columns))


def test_relevance_model_recovers_known_coefficients(spark):
    model = cross_fit(make_training_examples(spark))[1]
    assert np.allclose(
        [model.intercept, model.per_distance, model.per_share], [3, -8, 2], atol=0.25
    )


def test_cross_fit_scores_queries_without_label_leakage(spark):
    original = make_training_examples(spark, 500)
    flipped = original.withColumn(
        "relevant", F.col("relevant") != (F.col("query_id") == 7)
    )
    before, after = (
        collect_sorted_tuples(cross_fit(df)[0], "query_id", "probability")
        for df in (original, flipped)
    )
    changed_ids = {
        query_id
        for (query_id, old), (_, new) in zip(before, after)
        if abs(old - new) > 1e-7
    }
    assert 7 not in changed_ids and len(changed_ids) > 50


def test_single_class_labels_produce_valid_probabilities(spark):
    scored = cross_fit(
        make_training_examples(spark, 100).withColumn("relevant", F.lit(True))
    )[0]
    assert all(
        0.9 < probability <= 1
        for (probability,) in collect_sorted_tuples(scored, "probability")
    )


def test_saved_relevance_model_scores_new_hits(spark, sample_dir, tmp_path):
    records, queries, encoder = load_search_inputs(spark, sample_dir)
    train_relevance(
        read_table(spark, sample_dir, "relevance_labels"),
        queries,
        records,
        encoder,
        str(tmp_path),
    )
    hits = spark.createDataFrame(
        pa.table(
            {"distance": [0.3, 1.0], "query_text": ["a", "a"], "text_chunk": ["a", "b"]}
        )
    )
    (_, near_prob), (_, far_prob) = collect_sorted_tuples(
        load_relevance_model(spark, str(tmp_path)).score(hits),
        "distance",
        "probability",
    )
    assert near_prob > 0.5 > far_prob


def test_saved_projection_round_trips_and_is_orthonormal(spark, awkward_dir, tmp_path):
    trained = train_projection(read_stored_vectors(spark, awkward_dir), str(tmp_path))
    directions = load_projection(spark, str(tmp_path)).directions
    assert np.array_equal(directions, trained.directions)
    assert np.allclose(directions @ directions.T, np.eye(64))
