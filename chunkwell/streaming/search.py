"""Streaming search: match incoming questions against stored records, and saved searches against incoming chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chunkwell.encoders import Encoder
from chunkwell.jobs.indexed_store import current_index
from chunkwell.jobs.search import execute_searches
from chunkwell.operators.nearest import nearest, rank_hits
from chunkwell.operators.questions import prepare_questions
from chunkwell.operators.search import deduplicate_searches, build_search_responses
from chunkwell.operators.skew import slice_index
from chunkwell.operators.versions import newer_than_stored
from chunkwell.settings import TOP_K
from chunkwell.sources.bucketed import BucketedTable
from chunkwell.sources.store import CollectionStore
from chunkwell.streaming.batches import for_each_batch

ANSWER_SCHEMA = (
    "query_id bigint, asked_at timestamp, collection_name string, "
    "hits array<struct<rank: bigint, id: string, distance: double>>"
)
MATCH_SCHEMA = (
    "vector_id bigint, rank bigint, row_no bigint, source_path string, distance double"
)


def start_answering(
    questions: DataFrame,
    store: CollectionStore,
    encoder: Encoder,
    output_dir: str,
    checkpoint_dir: str,
    *,
    k: int = TOP_K,
    every: str | None = None,
) -> StreamingQuery:
    """Answer each ``query_id`` once, using a snapshot of the collections from when it first arrives.

    Questions are deduplicated against the output table, however late they arrive, so the query is
    stateless. Missing collections are created, and an ``IndexedStore`` is searched through its index.
    """
    store.check_encoder(encoder.name)
    table = _open_answers_table(store.spark, output_dir)

    def answer_batch(batch: DataFrame) -> None:
        unanswered = newer_than_stored(
            batch.distinct(), table.read(), table.keys, ["asked_at"]
        )
        searches = deduplicate_searches(unanswered)
        store.open_collections(batch)
        hits = execute_searches(
            searches, store.records(), encoder, k, current_index(store)
        )
        responses = build_search_responses(searches, hits, ["id", "distance"], k)
        answers = responses.select(
            "query_id", "collection_name", F.col("results").alias("hits")
        )
        table.upsert(
            unanswered.select("query_id", "asked_at").join(answers, "query_id")
        )

    return for_each_batch(
        prepare_questions(questions), answer_batch, checkpoint_dir, every
    )


def read_streamed_hits(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each answered question with its ``hits`` in rank order."""
    return _open_answers_table(spark, output_dir).read()


def read_streamed_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each answered question with its hits summarized as ``hit_ids`` and ``best_distance``."""
    summary_columns = {
        "hit_ids": F.col("hits.id"),
        "best_distance": F.array_min("hits.distance"),
    }
    return (
        read_streamed_hits(spark, output_dir).withColumns(summary_columns).drop("hits")
    )


def start_standing_searches(
    chunks: DataFrame,
    query_vectors: DataFrame,
    encoder: Encoder,
    output_dir: str,
    checkpoint_dir: str,
    *,
    k: int = TOP_K,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``k`` nearest chunks seen so far for each saved query vector, breaking ties by lowest ``row_no``.

    The output table is the only state: each batch's top-k matches are merged into it, so chunks
    from earlier batches are never re-embedded or rescored.
    """
    table = _open_matches_table(chunks.sparkSession, output_dir)

    def merge_batch(batch: DataFrame) -> None:
        embedded = encoder.embed(batch.dropDuplicates(["row_no"])).drop("text_chunk")
        top_k = nearest(
            query_vectors,
            embedded,
            query_key=["vector_id"],
            record_key=["row_no"],
            k=k,
            dimension=encoder.dimension,
        )
        stored_matches = table.read().drop("rank")
        candidates = stored_matches.union(
            top_k.select(*stored_matches.columns)
        ).repartition("vector_id")
        table.replace(
            rank_hits(
                candidates.dropDuplicates(["vector_id", "row_no"]),
                ["vector_id"],
                ["row_no"],
                k,
            )
        )

    return for_each_batch(
        chunks.select("row_no", "source_path", "text_chunk"),
        merge_batch,
        checkpoint_dir,
        every,
    )


def read_standing_matches(spark: SparkSession, output_dir: str) -> DataFrame:
    return _open_matches_table(spark, output_dir).read()


def _open_answers_table(spark: SparkSession, output_dir: str) -> BucketedTable:
    return BucketedTable(
        spark,
        output_dir,
        ["query_id"],
        ANSWER_SCHEMA,
        bucket_by=[slice_index("query_id")],
    )


def _open_matches_table(spark: SparkSession, output_dir: str) -> BucketedTable:
    return BucketedTable(spark, output_dir, schema=MATCH_SCHEMA)
