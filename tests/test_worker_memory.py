"""Tests that plans use few Python workers and worker memory does not grow with batch size. All data is synthetic."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chunkwell.encoders import vocabulary
from chunkwell.functions.kmeans import build_coreset
from chunkwell.functions.matrices import normalize_rows
from chunkwell.jobs.maintenance import reembed_collections
from chunkwell.operators import extraction
from chunkwell.plans.inputs import load_vocabulary_encoder, stored_records
from chunkwell.plans.vectors import cosine_distance
from chunkwell.runtime import ARROW_BATCH_BYTES_CONF
from chunkwell.sources.store import CollectionStore
from tests.test_physical_plans import parse_plan_nodes


def count_arrow_eval_nodes(df, capsys):
    df.explain("formatted")
    return parse_plan_nodes(capsys.readouterr().out).count("ArrowEvalPython")


def test_reembedding_and_drift_measurement_share_one_python_worker(
    spark, awkward_dir, capsys
):
    stub_store = SimpleNamespace(
        records=lambda: stored_records(spark, awkward_dir),
        switch_encoder=lambda df, name: df,
    )
    assert (
        count_arrow_eval_nodes(
            reembed_collections(
                stub_store, load_vocabulary_encoder(spark, awkward_dir)
            ),
            capsys,
        )
        == 1
    )


def test_extraction_does_not_buffer_text_for_entire_batch(spark):
    def profiling_reader(content):
        if content.startswith(b"000"):
            tracemalloc.start()
        if not content.startswith(b"299"):
            return [content.decode()]
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return [str(peak_bytes)]

    files_df = spark.range(300, numPartitions=1).selectExpr(
        "binary(rpad(lpad(id, 3, '0'), 100000, 'x')) content"
    )
    *_, (peak_bytes,) = (
        extraction.extract_text(files_df, [profiling_reader])
        .selectExpr("left(raw_text, 20)")
        .collect()
    )
    assert 0 < int(peak_bytes) < 300 * 100_000 / 4


def test_scoring_labelled_pairs_uses_one_python_worker(spark, awkward_dir, capsys):
    assert count_arrow_eval_nodes(cosine_distance(spark, awkward_dir), capsys) == 1


def test_large_batch_is_embedded_in_slices_without_changing_vectors():
    texts = [
        None,
        *("a " * n + "B, " * 2_000 for n in range(1_000)),
        "",
        "a " * 2_000_000 + "b",
        "b",
    ]
    batches = list(
        vocabulary.encode_texts(
            [pa.array(texts)], {"a": 0, "b": 1}, np.eye(2, dtype=np.float32), 100
        )
    )
    token_counts = np.array(
        [[0, 0], *([n, 2_000] for n in range(1_000)), [0, 0], [2_000_000, 1], [0, 1]]
    )
    encoded = pa.concat_arrays(batches)
    assert (
        max(map(len, batches)) < 400
        and encoded.field("known_tokens").to_pylist()
        == token_counts.sum(axis=1).tolist()
    )
    norms = np.maximum(np.linalg.norm(token_counts, axis=1, keepdims=True), 1)
    assert np.allclose(encoded.field("embedding").to_pylist(), token_counts / norms)


def test_slicing_preserves_order_of_large_empty_and_null_files():
    contents = [None, b"a" * 5_000_000, b"", None, b"b" * 3_000_000, b"c"]
    batches = list(
        extraction.read_files(
            [pa.array(contents)] * 2, [lambda content: [content.decode()]]
        )
    )
    assert list(map(len, batches)) == [2, 3, 1] * 2
    assert (
        pa.concat_arrays(batches).field("raw_text").to_pylist()
        == [(content or b"").decode() for content in contents] * 2
    )


def test_build_coreset_peak_memory_stays_close_to_input_size():
    points = normalize_rows(np.random.default_rng(1).standard_normal((10_000, 380)))
    tracemalloc.start()
    try:
        sums, weights = build_coreset(points, np.ones(len(points)), 1_024)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        len(sums) == 1_024
        and weights.sum() == 10_000
        and np.allclose(sums.sum(axis=0), points.sum(axis=0))
    )
    assert peak_bytes < 1.5 * points.nbytes


def test_many_short_questions_are_embedded_in_bounded_batches():
    questions = pa.array(["a", None, "B b?", ""] * 5_000)
    weights = np.eye(2, 384, dtype=np.float32)
    expected = np.array([weights[0], np.zeros(384), weights[1], np.zeros(384)])
    offset = 0
    for batch in vocabulary.encode_texts([questions], {"a": 0, "b": 1}, weights, 100):
        assert batch.nbytes < 3 << 20
        vectors = batch.field("embedding").flatten().to_numpy().reshape(-1, 384)
        assert np.array_equal(
            vectors, expected[np.arange(offset, offset + len(batch)) % 4]
        )
        offset += len(batch)
    assert offset == len(questions)


@pytest.mark.parametrize("own_size", [None, "1000000"])
def test_write_restores_session_arrow_batch_size_even_on_failure(
    spark, tmp_path, own_size
):
    session = spark.newSession()
    if own_size:
        session.conf.set(ARROW_BATCH_BYTES_CONF, own_size)
    store = CollectionStore(session, str(tmp_path))
    df = session.sql("SELECT 'papers' collection_name, 'a:1' id")
    store.upsert(df)
    assert session.conf.get(ARROW_BATCH_BYTES_CONF, None) == own_size
    with pytest.raises(PySparkException, match="no text"):
        store.upsert(
            df.withColumn("text_chunk", F.raise_error("no text").cast("string"))
        )
    assert session.conf.get(ARROW_BATCH_BYTES_CONF, None) == own_size
