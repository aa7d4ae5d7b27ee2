"""Collection maintenance plans: listing, auditing, rebuilding, merging and finding related papers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.functions.text import normalize_whitespace, null_to_empty, truncate_text
from chunkwell.jobs.maintenance import merge_collections, reembed_collections
from chunkwell.operators.audits import (
    audit_chunk_sequences,
    audit_records,
    vocabulary_coverage,
)
from chunkwell.operators.papers import group_into_themes, nearest_papers, paper_vectors
from chunkwell.operators.passages import rebuild_documents, rebuild_parts
from chunkwell.plans.inputs import (
    create_empty_store,
    load_vocabulary_encoder,
    read_prepared_questions,
    create_seeded_store,
    stored_records,
)
from chunkwell.settings import RECORD_KEY, SNIPPET_LENGTH
from chunkwell.sources.tables import repartition_if_small


def collection_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and list all stored or requested collections, creating an empty one for each that is missing."""
    store = create_seeded_store(spark, data_dir)
    requested_collections = read_prepared_questions(spark, data_dir).select(
        "collection_name"
    )
    store.open_collections(
        store.records().select("collection_name").union(requested_collections)
    )
    created = (F.col("record_count") == 0).alias("created")
    return store.collections().select(
        "collection_name", "metric", created, "record_count"
    )


def collection_reembed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed all collections with the encoder in ``data_dir`` and report each vector's drift."""
    records = reembed_collections(
        create_seeded_store(spark, data_dir), load_vocabulary_encoder(spark, data_dir)
    )
    return records.select(*RECORD_KEY, "status", "drift", "embedding")


def collection_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all collections into a new one without re-embedding."""
    merged = merge_collections(
        stored_records(spark, data_dir), create_empty_store(spark)
    ).merged
    return merged.select(
        "id",
        "from_collection",
        "copies",
        "conflict",
        "text_chunk",
        "metadata",
        "embedding",
    )


def snippet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snippet of each stored chunk and whether it was truncated."""
    text = F.col("text")
    texts = _read_stored_texts(spark, data_dir).withColumn(
        "text", normalize_whitespace(null_to_empty("text_chunk"))
    )
    truncated = (F.length(text) > SNIPPET_LENGTH).alias("truncated")
    return texts.select(*RECORD_KEY, truncate_text(text).alias("snippet"), truncated)


def record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid vectors, missing text and id/metadata mismatches per collection."""
    return audit_records(stored_records(spark, data_dir))


def chunk_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and duplicates in each paper's chunk ids, which indicate partial loads."""
    return audit_chunk_sequences(stored_records(spark, data_dir))


def encoder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each collection's text is out of vocabulary for the encoder in ``data_dir``."""
    return vocabulary_coverage(
        _read_stored_texts(spark, data_dir),
        load_vocabulary_encoder(spark, data_dir).entries(),
    )


def document_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each paper's full text from its chunks, since the full text is not stored."""
    return rebuild_documents(stored_records(spark, data_dir))


def document_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each paper's text in numbered parts of 256 chunks to bound the row size."""
    return rebuild_parts(stored_records(spark, data_dir))


def related_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar papers in the same collection for each paper."""
    return nearest_papers(paper_vectors(stored_records(spark, data_dir)))


def paper_theme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each collection's papers into themes, the connected components of the similarity graph."""
    papers = paper_vectors(stored_records(spark, data_dir))
    return group_into_themes(papers, nearest_papers(papers))


def _read_stored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        stored_records(spark, data_dir).select(*RECORD_KEY, "text_chunk")
    )
