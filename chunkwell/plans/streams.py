"""Streaming plans. Each one processes all available input and returns the job's output as a batch DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.jobs.indexed_store import IndexedStore
from chunkwell.operators.skew import lookup_join
from chunkwell.plans.inputs import (
    PDF_FOLDER,
    PDF_READERS,
    load_vocabulary_encoder,
    read_query_vectors,
    create_seeded_store,
)
from chunkwell.runtime import truncate_lineage, create_work_dir
from chunkwell.settings import RECORD_KEY
from chunkwell.sources.tables import stream_table
from chunkwell.streaming import ingest, load, search


def stream_ingest_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the PDF stream and return the chunks of the latest version of each path."""
    output_dir, checkpoint_dir = _create_stream_dirs(spark)
    pdf_stream = stream_table(spark, data_dir, "pdf_arrivals")
    ingest.start_ingest(
        pdf_stream, PDF_FOLDER, output_dir, checkpoint_dir, readers=PDF_READERS
    ).awaitTermination()
    return ingest.read_current_chunks(spark, output_dir)


def stream_index_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, embed and upsert each row of the chunk stream, then return the records of all collections."""
    store = create_seeded_store(spark, data_dir)
    chunk_stream = stream_table(spark, data_dir, "chunk_loads")
    load.start_loading(
        chunk_stream,
        store,
        load_vocabulary_encoder(spark, data_dir),
        create_work_dir(spark, "stream"),
    ).awaitTermination()
    return store.records().select(
        *RECORD_KEY, "row_no", "text_chunk", "metadata.source_path", "embedding"
    )


def stream_load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the chunk stream into daily counts of rows, loads and invalid rows per collection."""
    output_dir, checkpoint_dir = _create_stream_dirs(spark)
    load.start_progress_tracking(
        stream_table(spark, data_dir, "chunk_loads"), output_dir, checkpoint_dir
    ).awaitTermination()
    return load.read_progress(spark, output_dir)


def stream_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each streamed question exactly once from the stored collections."""
    output_dir, checkpoint_dir = _create_stream_dirs(spark)
    question_stream = stream_table(spark, data_dir, "questions")
    store = create_seeded_store(spark, data_dir)
    encoder = load_vocabulary_encoder(spark, data_dir)
    search.start_answering(
        question_stream, store, encoder, output_dir, checkpoint_dir
    ).awaitTermination()
    return search.read_streamed_answers(spark, output_dir)


def stream_load_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each collection's index from the chunk stream, then use the indexes to answer streamed questions."""
    output_dir, checkpoint_dir = _create_stream_dirs(spark)
    store = IndexedStore(spark, create_seeded_store(spark, data_dir).path)
    encoder = load_vocabulary_encoder(spark, data_dir)
    chunk_stream, question_stream = (
        stream_table(spark, data_dir, name) for name in ("chunk_loads", "questions")
    )
    load.start_loading(
        chunk_stream, store, encoder, create_work_dir(spark, "stream")
    ).awaitTermination()
    search.start_answering(
        question_stream, store, encoder, output_dir, checkpoint_dir
    ).awaitTermination()
    collection_sizes = truncate_lineage(store.collections())
    answers = lookup_join(
        search.read_streamed_hits(spark, output_dir),
        collection_sizes,
        ["collection_name"],
        spread_by=["query_id"],
    )
    hit_count = F.size("hits").cast("long").alias("hit_count")
    return answers.select(
        "query_id", "collection_name", "record_count", hit_count, "hits"
    )


def stream_standing_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches for each saved search among the chunks streamed so far."""
    output_dir, checkpoint_dir = _create_stream_dirs(spark)
    chunk_stream = stream_table(spark, data_dir, "raw_chunks")
    query_vectors = read_query_vectors(spark, data_dir)
    encoder = load_vocabulary_encoder(spark, data_dir)
    search.start_standing_searches(
        chunk_stream, query_vectors, encoder, output_dir, checkpoint_dir
    ).awaitTermination()
    return search.read_standing_matches(spark, output_dir)


def _create_stream_dirs(spark: SparkSession) -> tuple[str, str]:
    work_dir = create_work_dir(spark, "stream")
    return f"{work_dir}/output", f"{work_dir}/checkpoint"
