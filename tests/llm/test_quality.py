import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chunkwell.llm.kernels.byte_network import (
    CHUNK_BYTES,
    CHUNK_OVERLAP,
    PADDING_BYTE,
    ByteNetwork,
    split_into_chunks,
    init_network,
)
from chunkwell.llm.quality import drop_low_quality, score_quality, train_quality_model
from chunkwell.llm.queries import quality_scores
from chunkwell.llm.tables import is_quality_holdout, quality_training_examples
from tests.comparing import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_words,
    read_sample_rows,
    make_dirty_docs_df,
)


def test_holdout_predictions_meet_minimum_recall(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    rows = collect_rows(quality_scores(spark, sample_dir))
    assert len(rows) == len(read_sample_rows(sample_dir, "documents"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    for label, min_recall in ((1, 0.97), (0, 0.8)):
        predicted = [
            row["predicted"]
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert predicted.count(label) >= min_recall * len(predicted) > 0


def test_scoring_handles_edge_cases_and_uses_full_text(cramped):
    # The low-quality texts are synthetic.
    high_quality, low_quality = (
        [separator.join(random_words(n, 40)) for n in range(20)]
        for separator in (" ", "#$ ")
    )
    examples = [
        *((1, text) for text in high_quality),
        *((0, text) for text in low_quality),
        (None, "a"),
        (1, None),
    ]
    model = train_quality_model(make_df(cramped, examples, "label"), steps=60)
    texts = dict(
        enumerate(
            [
                high_quality[0] * 9 + low_quality[1] * 900,
                low_quality[0] * 9 + high_quality[1] * 900,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    docs_df = make_dirty_docs_df(cramped, texts)
    rows = collect_rows(score_quality(docs_df, model))
    scores = {row["text"]: row["score"] for row in rows}
    assert len(rows) == docs_df.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[texts[0]] < 0.1 < 0.9 < scores[texts[1]] and scores[None] == scores[""]
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row["predicted"] for row in rows
    )


def test_empty_training_set_scores_every_text_one_half(spark):
    model = train_quality_model(make_df(spark, [], "label"))
    assert collect_sorted_tuples(
        score_quality(make_df(spark, [(1, "a"), (2, None)]), model), "score"
    ) == [(0.5,), (0.5,)]
    assert collect_rows(score_quality(make_df(spark, []), model)) == []


def test_training_examples_exclude_holdout(spark):
    docs_df = make_df(spark, [(n, "a") for n in range(100)])
    examples_df = quality_training_examples(
        docs_df, docs_df.withColumn("quality", F.lit(1))
    )
    assert collect_sorted_tuples(examples_df, "doc_id") == collect_sorted_tuples(
        docs_df.filter(~is_quality_holdout()), "doc_id"
    )


@pytest.mark.parametrize("size", [0, 2, 126, 128, 130, 248, 250, 1_000])
def test_chunks_overlap_and_cover_every_byte(size):
    data = "".join(map(chr, range(0x100, 0x100 + size // 2))).encode()
    chunks = [
        chunk.tobytes().rstrip(bytes([PADDING_BYTE]))
        for chunk in split_into_chunks(pa.array([data, b"next"]))[0][:-1]
    ]
    starts = [data.index(chunk) for chunk in chunks]
    assert starts[0] == 0 and starts[-1] + len(chunks[-1]) == size
    assert all(np.diff(starts) <= CHUNK_BYTES - CHUNK_OVERLAP)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(weights.astype(np.float64) for weights in init_network(rng))
    )
    texts = pa.array([" ".join(random_words(n, 60))[:200] for n in range(2)])
    labels = np.array([0, 1])
    gradients = network.gradients(split_into_chunks(texts)[0], labels)
    for name, weights in network._asdict().items():
        perturbation = rng.normal(0, 1e-7, weights.shape)
        probs_plus, probs_minus = (
            network._replace(**{name: weights + delta}).probabilities(texts)
            for delta in (perturbation, -perturbation)
        )
        loss_delta = (
            np.mean(
                np.log(abs(1 - labels - probs_minus))
                - np.log(abs(1 - labels - probs_plus))
            )
            / 2
        )
        assert loss_delta == pytest.approx(
            (getattr(gradients, name) * perturbation).sum(), rel=1e-3
        )


def test_long_training_example_is_not_truncated(spark, monkeypatch):
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 8_000)))
    monkeypatch.setattr(
        "chunkwell.llm.quality.fit", lambda negatives, positives, steps: positives
    )
    positive_chunks = train_quality_model(
        make_df(spark, [(1, text), (0, "junk")], "label"), steps=60
    )
    assert set(text) <= set(positive_chunks.tobytes().decode(errors="ignore"))


@pytest.mark.parametrize("size", [0, 5, 128, 129, 700])
def test_probabilities_match_naive_forward_pass(size):
    network = init_network(np.random.default_rng(1))
    data = " ".join(random_words(0, 200)).encode()[:size]
    num_chunks = 1 + math.ceil(
        max(size - CHUNK_BYTES, 0) / (CHUNK_BYTES - CHUNK_OVERLAP)
    )
    logits = []
    kernel_size = len(network.filters) // network.embedding.shape[1]
    for chunk_index in range(num_chunks):
        start = chunk_index * max(size - CHUNK_BYTES, 0) // max(num_chunks - 1, 1)
        chunk = list(
            data[start : start + CHUNK_BYTES].ljust(CHUNK_BYTES, bytes([PADDING_BYTE]))
        )
        windows = [
            network.embedding[chunk[offset : offset + kernel_size]].ravel()
            for offset in range(CHUNK_BYTES - kernel_size + 1)
        ]
        max_pooled = np.max([window @ network.filters for window in windows], axis=0)
        logits.append(
            np.maximum((max_pooled - 1) @ network.hidden + network.hidden_bias, 0)
            @ network.output
        )
    expected = 1 / (1 + math.exp(-np.mean(logits) - network.output_bias[0]))
    assert network.probabilities(pa.array([b"before", data]))[1] == pytest.approx(
        expected, abs=1e-5
    )
