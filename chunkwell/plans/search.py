"""Plans that run searches for the question log and agent tool calls, and evaluate the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.functions.text import is_blank
from chunkwell.jobs import search as jobs
from chunkwell.jobs.history import search_history
from chunkwell.jobs.index import ExactIndex
from chunkwell.jobs.keyword_index import KeywordIndex
from chunkwell.jobs.load import load_supplied
from chunkwell.operators import evaluation
from chunkwell.operators.chunking import Chunking
from chunkwell.operators.questions import strip_or_default, strip_to_null
from chunkwell.operators.search import (
    deduplicate_searches,
    build_search_responses,
    find_hits,
)
from chunkwell.plans.inputs import (
    load_vocabulary_encoder,
    read_prepared_questions,
    read_query_vectors,
    load_search_inputs,
    create_seeded_store,
    stored_records,
)
from chunkwell.runtime import create_work_dir
from chunkwell.settings import RECORD_KEY
from chunkwell.sources.answers import read_answers
from chunkwell.sources.tables import read_table, repartition_if_small

CHUNKING_STRATEGIES = [Chunking(250, 25), Chunking(500, 50), Chunking(1000, 100)]


def query_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each question for the CLI (defaults blanks), the tool (rejects blanks) and the loader (skips empty text)."""
    questions = (
        read_table(spark, data_dir, "questions")
        .select("query_id", "query_text")
        .distinct()
    )
    return questions.select(
        "query_id",
        is_blank("query_text").alias("is_blank"),
        strip_or_default("query_text").alias("cli_text"),
        strip_to_null("query_text").alias("tool_text"),
        F.nullif("query_text", F.lit("")).alias("loader_text"),
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest chunks in each question's collection, with their text and metadata."""
    hits = jobs.search(*load_search_inputs(spark, data_dir))
    return hits.select(
        "query_id", "rank", *RECORD_KEY, "distance", "text_chunk", "metadata.*"
    )


def indexed_exact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same hits as ``semantic_search``, using a persisted index to prune candidates before scoring."""
    records, questions, encoder = load_search_inputs(spark, data_dir)
    index = ExactIndex(spark, create_work_dir(spark, "index")).build(
        records, per_collection=True
    )
    hits = jobs.search(records, questions, encoder, index=index)
    return hits.select(
        "query_id", "rank", *RECORD_KEY, "distance", "text_chunk", "metadata.*"
    )


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine keyword and vector search for each question, so out-of-vocabulary terms also match."""
    records, questions, encoder = load_search_inputs(spark, data_dir)
    keyword_index = KeywordIndex(spark, create_work_dir(spark, "keywords")).build(
        repartition_if_small(records.drop("embedding"))
    )
    return jobs.search_hybrid(records, questions, encoder, keyword_index)


def hit_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``semantic_search`` hits formatted for display."""
    return jobs.search_for_display(*load_search_inputs(spark, data_dir))


def result_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per question with its ranked hits nested, including questions with no hits."""
    searches = deduplicate_searches(read_prepared_questions(spark, data_dir))
    hits = find_hits(
        searches,
        stored_records(spark, data_dir),
        load_vocabulary_encoder(spark, data_dir),
        fetch=["text_chunk"],
    )
    return build_search_responses(searches, hits, ["id", "distance", "text_chunk"])


def result_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each question's answer as a JSON payload for a message queue or service."""
    questions = read_prepared_questions(spark, data_dir)
    return jobs.answers_as_json(
        stored_records(spark, data_dir),
        questions,
        load_vocabulary_encoder(spark, data_dir),
    )


def export_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all answers as JSON Lines and read them back as a downstream consumer would."""
    export_dir = f"{create_work_dir(spark, 'export')}/answers"
    jobs.export_answers(*load_search_inputs(spark, data_dir), export_dir)
    return read_answers(spark, export_dir).select(
        "query_id",
        "result_json",
        F.col("answer.query").alias("query_text"),
        F.size("answer.results").cast("long").alias("hit_count"),
        F.col("answer.results.id").alias("hit_ids"),
    )


def answer_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hits from the default collection, or an error, for each agent tool call."""
    tool_calls = read_table(spark, data_dir, "tool_calls")
    responses = jobs.serve_tool_calls(
        stored_records(spark, data_dir),
        tool_calls,
        load_vocabulary_encoder(spark, data_dir),
    )
    return responses.withColumn("hit_ids", F.col("hits.id")).drop("hits")


def search_top_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 distinct papers per question, each represented by its nearest chunk."""
    return jobs.search_papers(*load_search_inputs(spark, data_dir))


def search_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each hit into a passage that includes the previous and next chunks."""
    return jobs.search_passages(*load_search_inputs(spark, data_dir))


def search_diverse_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 hits per question, balancing relevance and diversity."""
    return jobs.search_diverse(*load_search_inputs(spark, data_dir))


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics over the top 10 hits for each question with relevance labels."""
    questions = read_prepared_questions(spark, data_dir)
    labels = read_table(spark, data_dir, "relevance_labels")
    return evaluation.ranking_quality(
        questions,
        labels,
        stored_records(spark, data_dir),
        load_vocabulary_encoder(spark, data_dir),
    )


def paper_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search hits per paper, including papers that are never retrieved."""
    questions = read_prepared_questions(spark, data_dir)
    return evaluation.paper_exposure(
        questions,
        stored_records(spark, data_dir),
        load_vocabulary_encoder(spark, data_dir),
    )


def search_shift_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all questions before and after the supplied loads and compare the results."""
    store = create_seeded_store(spark, data_dir)
    encoder = load_vocabulary_encoder(spark, data_dir)
    records_before = store.records()
    load_supplied(read_table(spark, data_dir, "chunk_loads"), store, encoder)
    return evaluation.compare_search_results(
        read_prepared_questions(spark, data_dir),
        records_before,
        store.records(),
        encoder,
    )


def chunking_strategy_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hits for the saved query vectors across chunk sizes."""
    papers = repartition_if_small(read_table(spark, data_dir, "paper_texts"))
    return evaluation.compare_chunkings(
        papers,
        read_query_vectors(spark, data_dir),
        load_vocabulary_encoder(spark, data_dir),
        CHUNKING_STRATEGIES,
    )


def search_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time search for each logged question, against its collection as of ``asked_at``."""
    records, questions, encoder = load_search_inputs(spark, data_dir)
    return search_history(
        records, read_table(spark, data_dir, "chunk_loads"), questions, encoder
    )
