"""Run vector search for a table of questions, each within its own collection, and format the results.

Questions with the same text and collection are deduplicated into one *search*, which is embedded and
scored once. Its hits are joined back to the original questions in the final step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwell.encoders import Encoder
from chunkwell.functions.text import snippet
from chunkwell.operators.nearest import nearest
from chunkwell.operators.skew import slice_index
from chunkwell.runtime import truncate_lineage
from chunkwell.settings import NOT_AVAILABLE, RECORD_KEY, DISPLAY_DECIMALS, TOP_K


def deduplicate_searches(questions: DataFrame) -> DataFrame:
    """Deduplicate prepared questions into rows of ``search_id``, ``collection_name``, ``query_text``, ``query_ids``.

    Questions are only merged within a slice (a fixed-width range) of ids. This bounds the size of
    ``query_ids`` and avoids skew by spreading a very frequent question across many tasks.
    """
    return (
        questions.groupBy(
            "collection_name", "query_text", slice_index("query_id").alias("_slice")
        )
        .agg(
            F.min("query_id").alias("search_id"),
            F.collect_set("query_id").alias("query_ids"),
        )
        .drop("_slice")
    )


def embed_searches(searches: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed the searches and materialize the result, so size estimation and scoring do not each run the encoder."""
    embedded = encoder.embed(
        searches.select("search_id", "collection_name", "query_text"), "query_text"
    )
    return truncate_lineage(embedded.drop("query_text"))


def find_hits(
    searches: DataFrame,
    records: DataFrame,
    encoder: Encoder,
    k: int = TOP_K,
    *,
    carry: Sequence[str] = (),
    fetch: Sequence[str] = (),
    one_per: str | None = None,
) -> DataFrame:
    """Return the ``k`` nearest records in each search's collection, breaking ties by ascending ``id``.

    Use ``carry`` to pass narrow record columns through scoring, and ``fetch`` to look up wide ones for the hits only.
    """
    return nearest(
        embed_searches(searches, encoder),
        records.select(*RECORD_KEY, *carry, "embedding"),
        query_key=["search_id"],
        record_key=["id"],
        scope=["collection_name"],
        k=k,
        one_per=one_per,
        details=records.select(*RECORD_KEY, *fetch) if fetch else None,
        dimension=encoder.dimension,
    )


def expand_to_questions(
    results: DataFrame, searches: DataFrame, how: str = "inner"
) -> DataFrame:
    """Repeat each search's results for every ``query_id`` it covers. A 'left' join keeps searches without results."""
    joined = searches.select("search_id", "query_ids").join(results, "search_id", how)
    return joined.select(
        F.explode("query_ids").alias("query_id"), *results.drop("search_id").columns
    )


def build_search_responses(
    searches: DataFrame, hits: DataFrame, fields: Sequence[str], k: int = TOP_K
) -> DataFrame:
    """Return one row per question, with a ``results`` array of each hit's ``rank`` and ``fields``, nearest first.

    ``top_k`` is the number of hits requested and ``hit_count`` the number found. ``results`` is never null.
    """
    grouped_hits = hits.groupBy("search_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", *fields))).alias("results")
    )
    results = F.coalesce("results", F.array())
    return searches.join(grouped_hits, "search_id", "left").select(
        F.explode("query_ids").alias("query_id"),
        "query_text",
        "collection_name",
        F.lit(k).cast("long").alias("top_k"),
        F.size(results).cast("long").alias("hit_count"),
        results.alias("results"),
    )


def format_hits_for_display(hits: DataFrame) -> DataFrame:
    """Select the display columns for each hit: rounded distance, ids (a placeholder if null), path and snippet."""
    return hits.select(
        "search_id",
        "rank",
        "id",
        F.round("raw_distance", DISPLAY_DECIMALS).alias("distance"),
        F.coalesce("metadata.doc_id", F.lit(NOT_AVAILABLE)).alias("doc_id"),
        F.coalesce(
            F.col("metadata.chunk_id").cast("string"), F.lit(NOT_AVAILABLE)
        ).alias("chunk_id"),
        F.nullif(F.col("metadata.source_path"), F.lit("")).alias("source_path"),
        F.nullif(snippet("text_chunk"), F.lit("")).alias("snippet"),
    )
