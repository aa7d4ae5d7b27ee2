"""Search: retrieve the nearest chunks in a collection for questions or agent tool calls.

Jobs given an ``index`` score only the index cells nearest to each question. Without one, search is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwell.encoders import Encoder
from chunkwell.jobs.index import VectorIndex
from chunkwell.jobs.keyword_index import KeywordIndex
from chunkwell.operators.diversity import NUM_CANDIDATES, diversify
from chunkwell.operators.keywords import fuse_ranks
from chunkwell.operators.passages import expand_to_passages
from chunkwell.operators.questions import (
    create_question_df,
    parse_tool_calls,
    prepare_questions,
)
from chunkwell.operators.search import (
    format_hits_for_display,
    deduplicate_searches,
    embed_searches,
    build_search_responses,
    find_hits,
    expand_to_questions,
)
from chunkwell.operators.skew import salted_join
from chunkwell.runtime import broadcast_if_small, truncate_lineage
from chunkwell.settings import DEFAULT_COLLECTION, RECORD_KEY, TOP_K
from chunkwell.sources.answers import answer_document, write_answers

PAYLOAD_COLUMNS = ["text_chunk", "metadata"]


def search(
    records: DataFrame,
    questions: str | DataFrame,
    encoder: Encoder,
    *,
    collection_name: str = DEFAULT_COLLECTION,
    k: int = TOP_K,
    index: VectorIndex | None = None,
) -> DataFrame:
    """Return one row per hit: ``query_id``, ``rank``, ``distance``, and the record with its text and metadata.

    ``questions`` is a single string or a DataFrame of ``query_id`` and ``query_text``. Questions that don't
    specify a collection use ``collection_name``. Blank text is replaced with the default question,
    and an unknown collection returns no hits. With a per-collection ``index``, the search is approximate.
    """
    searches = _prepare_searches(records, questions, collection_name)
    hits = execute_searches(searches, records, encoder, k, index, PAYLOAD_COLUMNS)
    results = hits.select(
        "search_id", "rank", *RECORD_KEY, "distance", "raw_distance", *PAYLOAD_COLUMNS
    )
    # The hits now include their text, so broadcast the searches when possible to avoid shuffling it again.
    return expand_to_questions(
        results, broadcast_if_small(searches.select("search_id", "query_ids"))
    )


def search_for_display(
    records: DataFrame,
    questions: str | DataFrame,
    encoder: Encoder,
    *,
    collection_name: str = DEFAULT_COLLECTION,
    k: int = TOP_K,
    index: VectorIndex | None = None,
) -> DataFrame:
    """Return the hits of ``search`` formatted for display, with a snippet instead of the full text."""
    searches = _prepare_searches(records, questions, collection_name)
    return expand_to_questions(
        format_hits_for_display(
            execute_searches(searches, records, encoder, k, index, PAYLOAD_COLUMNS)
        ),
        searches,
    )


def search_papers(
    records: DataFrame,
    questions: str | DataFrame,
    encoder: Encoder,
    *,
    collection_name: str = DEFAULT_COLLECTION,
    k: int = TOP_K,
) -> DataFrame:
    """Return the ``k`` nearest distinct papers per question, each ranked by its closest chunk, ``best_id``."""
    searches = _prepare_searches(records, questions, collection_name)
    paper_records = records.filter(F.col("metadata.doc_id").isNotNull())
    hits = find_hits(
        searches, paper_records, encoder, k, carry=["metadata.doc_id"], one_per="doc_id"
    )
    top_papers = hits.select(
        "search_id", "rank", "doc_id", F.col("id").alias("best_id"), "distance"
    )
    return expand_to_questions(top_papers, searches)


def search_passages(
    records: DataFrame,
    questions: str | DataFrame,
    encoder: Encoder,
    *,
    collection_name: str = DEFAULT_COLLECTION,
    k: int = TOP_K,
) -> DataFrame:
    """Expand each hit into a ``passage`` that includes its adjacent chunks. Each passage is built only once."""
    searches = _prepare_searches(records, questions, collection_name)
    hits = truncate_lineage(
        find_hits(
            searches,
            records,
            encoder,
            k,
            carry=["metadata.doc_id", "metadata.chunk_id"],
        )
    )
    passages = expand_to_passages(
        hits.select(*RECORD_KEY, "doc_id", "chunk_id").distinct(), records
    )
    expanded_hits = salted_join(hits, passages, RECORD_KEY, spread_by=["search_id"])
    return expand_to_questions(
        expanded_hits.select(
            "search_id", "rank", "id", "previous_id", "next_id", "passage"
        ),
        searches,
    )


def search_diverse(
    records: DataFrame,
    questions: str | DataFrame,
    encoder: Encoder,
    *,
    collection_name: str = DEFAULT_COLLECTION,
    k: int = TOP_K,
    candidates: int = NUM_CANDIDATES,
) -> DataFrame:
    """Select ``k`` diverse hits from each question's nearest ``candidates``, so near-duplicates don't dominate."""
    searches = _prepare_searches(records, questions, collection_name)
    candidate_hits = find_hits(
        searches, records, encoder, candidates, fetch=["embedding"]
    )
    diverse_hits = diversify(candidate_hits, k, encoder.dimension)
    return expand_to_questions(
        diverse_hits.select("search_id", "rank", "id", "distance"), searches
    )


def search_hybrid(
    records: DataFrame,
    questions: str | DataFrame,
    encoder: Encoder,
    keyword_index: KeywordIndex,
    *,
    collection_name: str = DEFAULT_COLLECTION,
    k: int = TOP_K,
    index: VectorIndex | None = None,
) -> DataFrame:
    """Return the top ``k`` records per question by fusing the keyword and vector search rankings.

    Each hit has a fused ``score``, plus a ``keyword_rank`` or ``vector_rank`` if it is in that ranking's top ``k``.
    """
    searches = truncate_lineage(_prepare_searches(records, questions, collection_name))
    vector_hits = execute_searches(searches, records, encoder, k, index)
    return expand_to_questions(
        fuse_ranks(keyword_index.search(searches, k), vector_hits, k), searches
    )


def answers_as_json(
    records: DataFrame,
    prepared_questions: DataFrame,
    encoder: Encoder,
    k: int = TOP_K,
    index: VectorIndex | None = None,
) -> DataFrame:
    """Return the full answer to each prepared question as ``result_json``. Query texts are used as is."""
    answers = _build_result_envelopes(records, prepared_questions, encoder, k, index)
    return answers.select("query_id", F.to_json(answer_document()).alias("result_json"))


def export_answers(
    records: DataFrame,
    questions: DataFrame,
    encoder: Encoder,
    folder: str,
    *,
    collection_name: str = DEFAULT_COLLECTION,
    k: int = TOP_K,
    index: VectorIndex | None = None,
) -> None:
    """Write one JSON document per question to a new ``folder``, including questions with no hits."""
    write_answers(
        _build_result_envelopes(
            records, prepare_questions(questions, collection_name), encoder, k, index
        ),
        folder,
    )


def serve_tool_calls(
    records: DataFrame,
    calls: DataFrame,
    encoder: Encoder,
    *,
    collection_name: str = DEFAULT_COLLECTION,
    k: int = TOP_K,
    index: VectorIndex | None = None,
    fetch: Sequence[str] = (),
) -> DataFrame:
    """Return ranked ``hits``, with the record columns in ``fetch``, or an ``error`` for each distinct call.

    Invalid calls never fail the job.
    """
    parsed_calls = truncate_lineage(parse_tool_calls(calls))
    has_error = F.col("error").isNotNull()
    searches = deduplicate_searches(
        parsed_calls.filter(~has_error).withColumns(
            {"query_id": F.col("call_id"), "collection_name": F.lit(collection_name)}
        )
    )
    hits = execute_searches(searches, records, encoder, k, index, fetch)
    responses = build_search_responses(
        searches, hits, ["id", "distance", *fetch], k
    ).select(
        F.col("query_id").alias("call_id"),
        "query_text",
        "hit_count",
        F.col("results").alias("hits"),
    )
    return parsed_calls.filter(has_error).unionByName(
        responses, allowMissingColumns=True
    )


def execute_searches(
    searches: DataFrame,
    records: DataFrame,
    encoder: Encoder,
    k: int,
    index: VectorIndex | None,
    fetch: Sequence[str] = (),
) -> DataFrame:
    """Return hits for the output of ``deduplicate_searches``, using ``index`` if given and exact search otherwise."""
    if index is None:
        return find_hits(searches, records, encoder, k, fetch=fetch)
    if not index.per_collection():
        raise ValueError(
            "questions search their own collection, which takes an index built per collection"
        )
    details = records.select(*RECORD_KEY, *fetch) if fetch else None
    return index.search(
        embed_searches(searches, encoder), ["search_id"], k, details=details
    )


def _build_result_envelopes(
    records: DataFrame,
    prepared_questions: DataFrame,
    encoder: Encoder,
    k: int,
    index: VectorIndex | None,
) -> DataFrame:
    searches = deduplicate_searches(prepared_questions)
    return build_search_responses(
        searches,
        execute_searches(searches, records, encoder, k, index, PAYLOAD_COLUMNS),
        ["id", "distance", *PAYLOAD_COLUMNS],
        k,
    )


def _prepare_searches(
    records: DataFrame, questions: str | DataFrame, collection_name: str
) -> DataFrame:
    if isinstance(questions, str):
        questions = create_question_df(records.sparkSession, questions, collection_name)
    return deduplicate_searches(prepare_questions(questions, collection_name))
