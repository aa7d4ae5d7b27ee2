"""Plans for text embedding and exact vector search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.encoders import HashingEncoder
from chunkwell.functions import vectors
from chunkwell.functions.ids import derive_doc_id, record_id
from chunkwell.functions.text import truncate_text
from chunkwell.operators.chunking import chunk_texts
from chunkwell.operators.evaluation import max_grade_per_pair, score_pairs
from chunkwell.operators.nearest import nearest, rank_hits, within_distance
from chunkwell.plans.inputs import (
    load_vocabulary_encoder,
    read_prepared_questions,
    read_query_vectors,
    stored_records,
    read_stored_vectors,
)
from chunkwell.settings import DISTANCE_THRESHOLD, RECORD_KEY
from chunkwell.sources.tables import read_table, repartition_if_small

# Synthetic source path for a plain text document, formatted with its source and doc_id.
DOCUMENT_PATH_TEMPLATE = "file:/corpus/%s/%d.pdf"
UNKNOWN_SOURCE = "unknown"


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each raw chunk as a unit vector with the encoder in ``data_dir`` and count its in-vocabulary tokens."""
    chunks = repartition_if_small(
        read_table(spark, data_dir, "raw_chunks").select("row_no", "text_chunk")
    )
    return (
        load_vocabulary_encoder(spark, data_dir)
        .embed_and_count(chunks)
        .drop("text_chunk")
    )


def embed_text_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the plain text corpus and embed it with feature hashing, which needs no model file."""
    return _build_hashed_chunks(spark, data_dir).select(
        "source_path", "chunk_id", "id", "embedding"
    )


def search_documents_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked snippets from the raw corpus for each benchmark passage, without a model or a store."""
    queries = (
        HashingEncoder()
        .embed(read_table(spark, data_dir, "benchmark"), "text")
        .drop("text")
    )
    # Select the snippet alongside the embedding so the corpus is chunked only once.
    snippet = truncate_text(F.col("text_chunk")).alias("snippet")
    chunks = _build_hashed_chunks(spark, data_dir).select(
        "id", "source_path", snippet, "embedding"
    )
    hits = nearest(
        queries, chunks, query_key=["item_id"], record_key=["id", "source_path"]
    )
    return hits.select("item_id", "rank", "id", "distance", "snippet")


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every stored vector to unit length, regardless of its dimension."""
    normalized = read_stored_vectors(spark, data_dir).withColumn(
        "scaled", vectors.l2_normalize("embedding")
    )
    dimension = F.size("embedding").cast("long").alias("dimension")
    return normalized.select(
        *RECORD_KEY,
        dimension,
        "scaled.norm",
        F.col("scaled.unit").alias("unit_embedding"),
    )


def cosine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosine distance of each labelled question-record pair, or null if either side is missing."""
    return _compute_labelled_distances(spark, data_dir, "left")


def hit_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest labelled records for each question, ranked from 1."""
    ranked = rank_hits(
        _compute_labelled_distances(spark, data_dir, "inner"),
        ["query_id"],
        ["record_id"],
    )
    return ranked.select("query_id", "rank", "record_id", "distance")


def vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 records across all collections that are nearest to the first valid query vector."""
    first_query = (
        read_query_vectors(spark, data_dir)
        .filter(vectors.is_valid_vector("embedding"))
        .orderBy("vector_id")
        .limit(1)
    )
    return _find_nearest_in_store(spark, data_dir, first_query).select(
        "rank", *RECORD_KEY, "distance", "text_chunk"
    )


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each query vector to its exact 10 nearest neighbours across all collections."""
    hits = _find_nearest_in_store(spark, data_dir, read_query_vectors(spark, data_dir))
    return hits.select(
        "vector_id", "rank", *RECORD_KEY, "distance", "text_chunk", "doc_id"
    )


def search_within_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records within ``DISTANCE_THRESHOLD`` of each query vector, with no top-k limit."""
    queries = read_query_vectors(spark, data_dir)
    records = read_stored_vectors(spark, data_dir)
    return within_distance(
        queries,
        records,
        DISTANCE_THRESHOLD,
        query_key=["vector_id"],
        record_key=RECORD_KEY,
    )


def _build_hashed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    source_path = F.format_string(
        DOCUMENT_PATH_TEMPLATE, F.coalesce("source", F.lit(UNKNOWN_SOURCE)), "doc_id"
    )
    documents = repartition_if_small(read_table(spark, data_dir, "documents")).select(
        source_path.alias("source_path"), "text"
    )
    chunks = chunk_texts(
        documents.withColumn("doc_id", derive_doc_id("source_path")), "text"
    )
    return HashingEncoder().embed(
        chunks.withColumn("id", record_id(F.col("doc_id"), F.col("chunk_id")))
    )


def _compute_labelled_distances(
    spark: SparkSession, data_dir: str, join_type: str
) -> DataFrame:
    pairs = max_grade_per_pair(read_table(spark, data_dir, "relevance_labels")).drop(
        "grade"
    )
    questions = read_prepared_questions(spark, data_dir)
    records = stored_records(spark, data_dir)
    scored = score_pairs(
        pairs, questions, records, load_vocabulary_encoder(spark, data_dir), join_type
    )
    return scored.select("query_id", F.col("id").alias("record_id"), "distance")


def _find_nearest_in_store(
    spark: SparkSession, data_dir: str, queries: DataFrame
) -> DataFrame:
    details = stored_records(spark, data_dir).select(
        *RECORD_KEY, "text_chunk", "metadata.doc_id"
    )
    records = read_stored_vectors(spark, data_dir)
    return nearest(
        queries,
        records,
        query_key=["vector_id"],
        record_key=RECORD_KEY,
        details=details,
    )
