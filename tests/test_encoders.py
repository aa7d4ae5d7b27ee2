import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from chunkwell.encoders import (
    HashingEncoder,
    ModelEncoder,
    VocabularyEncoder,
    onnx_encoder,
)
from chunkwell.operators.audits import vocabulary_coverage
from chunkwell.plans.inputs import load_vocabulary_encoder, read_prepared_questions
from chunkwell.sources.store import CollectionStore, EncoderMismatchError
from tests import brute_force, samples
from tests.brute_force import normalize_vectors
from tests.comparing import assert_same_rows, collect_rows


def embed(session, encoder, texts, **options):
    df = session.createDataFrame(
        pa.table({"place": range(len(texts)), "text_chunk": texts})
    ).coalesce(1)
    return np.array(
        encoder.embed(df, **options).toArrow().sort_by("place")["embedding"].to_pylist()
    )


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message. Integers and lengths must be below 2 ** 14."""

    def encode_varint(value):
        return bytes([value] if value < 128 else [value % 128 + 128, value // 128])

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number * 8) + encode_varint(value)
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(*field) for field in fields)


def write_lookup_model(model_dir, tokens):
    """Write a tokenizer and a toy ONNX model that maps each token to a one-hot hidden state."""
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(tokens)}, tokens[0]
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = processors.TemplateProcessing(
        f"{tokens[1]} $A", special_tokens=[(tokens[1], 1)]
    )
    tokenizer.enable_truncation(3)
    tokenizer.save(str(model_dir / "tokenizer.json"))
    vocab_size = len(tokens)
    node = encode_protobuf(
        (1, b"axes"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    initializer = encode_protobuf(
        (1, vocab_size),
        (1, vocab_size),
        (2, 1),
        (8, b"axes"),
        (9, np.eye(vocab_size, dtype="<f4").tobytes()),
    )
    io_fields = [
        (
            field_number,
            encode_protobuf(
                (1, name), (2, encode_protobuf((1, encode_protobuf((1, elem_type)))))
            ),
        )
        for field_number, name, elem_type in [
            (11, b"input_ids", 7),
            (11, b"attention_mask", 7),
            (12, b"states", 1),
        ]
    ]
    graph = encode_protobuf((1, node), (2, b"lookup"), (5, initializer), *io_fields)
    (model_dir / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )


def test_hashing_encoder_buckets_lowercased_words_by_md5(spark):
    expected = np.zeros(384)
    for word in ["état,", "état,", "b", "οδος"]:
        digest = hashlib.md5(word.encode()).hexdigest()
        expected[int(digest[:8], 16) % 384] += 1 if digest[8] < "8" else -1
    vectors = embed(spark, HashingEncoder(), ["ÉTAT,\u00a0état, B\x1cΟΔΟΣ", " ", None])
    assert np.allclose(
        vectors, normalize_vectors([expected, np.zeros(384), np.zeros(384)])
    )


def test_joined_and_broadcast_vocabularies_produce_same_vectors(spark, cramped):
    vocabulary = pa.table(
        {
            "token": ["οδος", "i", "é", "x"],
            "weights": pa.array(np.eye(4).tolist(), samples.VECTOR),
        }
    )
    texts = ["ΟΔΟΣ.", "İ x²x", "É e\u0301", "x_x-x", "unknown", "", None, "x_x-x"]
    expected_sums = [
        [1, 0, 0, 0],
        [0, 1, 0, 2],
        [0, 0, 1, 0],
        [0, 0, 0, 3],
        [0] * 4,
        [0] * 4,
        [0] * 4,
        [0, 0, 0, 3],
    ]
    for session in (spark, cramped):
        assert np.allclose(
            embed(
                session,
                VocabularyEncoder(session.createDataFrame(vocabulary), 4),
                texts,
            ),
            normalize_vectors(expected_sums),
        )


def test_unicode_letters_are_tokenized_consistently_across_code_paths(spark, cramped):
    vocabulary = pa.table(
        {"token": ["data"], "weights": pa.array([[1.0]], samples.VECTOR)}
    )
    texts = ["data\u9fff", "data\u0870", "data\U00031350", "data!"]
    for session in (spark, cramped):
        encoder = VocabularyEncoder(session.createDataFrame(vocabulary), 1)
        assert embed(session, encoder, texts).ravel().tolist() == [0, 0, 0, 1]
    records_df = spark.createDataFrame(
        pa.table({"collection_name": ["c"] * 4, "id": texts, "text_chunk": texts})
    )
    assert (
        vocabulary_coverage(records_df, spark.createDataFrame(vocabulary))
        .first()
        .blind_records
        == 3
    )


def test_store_identifies_vocabulary_regardless_of_row_order_and_size(
    spark, cramped, tmp_path
):
    def get_encoder_name(tokens, weights, session=spark):
        vocabulary = pa.table(
            {"token": list(tokens), "weights": pa.array(weights, samples.VECTOR)}
        )
        return VocabularyEncoder(session.createDataFrame(vocabulary), 1).name

    store = CollectionStore(spark, str(tmp_path))
    store.upsert(store.records(), get_encoder_name("ab", [[1], [2]]))
    for session in (spark, cramped):
        store.check_encoder(
            get_encoder_name("bca", [[2], [float("nan")], [1]], session)
        )
    with pytest.raises(EncoderMismatchError):
        store.check_encoder(get_encoder_name("ab", [[2], [1]]))


def test_embeddings_are_independent_of_batch_size(spark, awkward_dir):
    texts = [" ".join(samples.random_words(seed * 9, seed)) for seed in range(30)]
    for encoder in (HashingEncoder(), load_vocabulary_encoder(spark, awkward_dir)):
        assert np.array_equal(
            embed(spark, encoder, texts, batch_size=1),
            embed(spark, encoder, texts, batch_size=7),
        )


def test_chunks_and_questions_get_same_embeddings(spark, awkward_dir):
    encoder = load_vocabulary_encoder(spark, awkward_dir)
    questions = brute_force.load_embedded_questions(awkward_dir)
    chunk_embeddings = embed(
        spark, encoder, [question["query_text"] for question in questions]
    )
    embedded_questions_df = encoder.embed(
        read_prepared_questions(spark, awkward_dir), "query_text"
    ).dropDuplicates(["query_id"])
    expected = [
        brute_force.select_fields(question, "query_id", "embedding")
        for question in questions
    ]
    assert_same_rows(
        collect_rows(embedded_questions_df.select("query_id", "embedding")), expected
    )
    assert np.allclose(
        chunk_embeddings,
        [question["embedding"] for question in questions],
        rtol=0,
        atol=2e-7,
    )


def test_onnx_encoder_pools_over_all_windows_of_long_text(spark, tmp_path):
    write_lookup_model(tmp_path, ["[UNK]", "[CLS]", "early", "late"])
    encoder = onnx_encoder(spark, str(tmp_path), dimension=4, window=5)
    vectors = embed(spark, encoder, ["early " * 199 + "late late", "other", None])
    assert np.allclose(
        vectors, normalize_vectors([[0, 51, 199, 2], [1, 1, 0, 0], [0, 1, 0, 0]])
    )


def test_model_dimension_mismatch_fails_job(spark):
    encoder = ModelEncoder("short", lambda: lambda texts: np.ones((len(texts), 3)))
    with pytest.raises(PythonException, match="384 finite numbers"):
        encoder.embed(spark.sql("SELECT 'text' AS text_chunk")).collect()
