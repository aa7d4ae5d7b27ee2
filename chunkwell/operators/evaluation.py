"""Retrieval evaluation: ranking metrics, paper exposure, and comparisons across snapshots and chunking configs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.encoders import Encoder
from chunkwell.functions.vectors import cosine_distance, is_valid_vector
from chunkwell.operators.chunking import (
    DEFAULT_CHUNKING,
    Chunking,
    chunk_texts_per_config,
    explode_chunkings,
)
from chunkwell.operators.nearest import nearest
from chunkwell.operators.search import (
    deduplicate_searches,
    embed_searches,
    find_hits,
    expand_to_questions,
)
from chunkwell.operators.skew import salted_join
from chunkwell.settings import PAPER_KEY, RECORD_KEY, TOP_K


def max_grade_per_pair(labels: DataFrame) -> DataFrame:
    """Return one row per ``query_id`` and record ``id`` with the highest ``grade`` from any annotator."""
    return labels.groupBy("query_id", F.col("record_id").alias("id")).agg(
        F.max("grade").alias("grade")
    )


def score_pairs(
    pairs: DataFrame,
    questions: DataFrame,
    records: DataFrame,
    encoder: Encoder,
    how: str = "left",
) -> DataFrame:
    """Add the ``distance`` between each ``query_id`` and the record ``id`` in that question's collection.

    If either is missing or the record's vector is invalid, the distance is null, or with an
    'inner' join the pair is dropped. The query text and chunk text are added too.
    """
    distinct_questions = questions.select(
        "query_id", "collection_name", "query_text"
    ).distinct()
    valid_records = records.filter(is_valid_vector("embedding", encoder.dimension))
    stored_vectors = valid_records.select(
        *RECORD_KEY, "text_chunk", F.col("embedding").alias("stored")
    )
    with_questions = salted_join(
        pairs, distinct_questions, ["query_id"], how, spread_by=["id"]
    )
    # Embed the questions after the joins, as their texts are far smaller than their vectors.
    embedded_pairs = encoder.embed(
        salted_join(
            with_questions, stored_vectors, RECORD_KEY, how, spread_by=["query_id"]
        ),
        "query_text",
    )
    distance = cosine_distance("embedding", "stored", encoder.dimension)
    return embedded_pairs.select(
        *pairs.columns, "query_text", "text_chunk", distance.alias("distance")
    )


def ranking_quality(
    questions: DataFrame,
    labels: DataFrame,
    records: DataFrame,
    encoder: Encoder,
    k: int = TOP_K,
) -> DataFrame:
    """Compute recall, reciprocal rank and NDCG at ``k`` for each question that has a relevant record."""
    relevant = max_grade_per_pair(labels).filter(F.col("grade") > 0)
    searches = deduplicate_searches(
        questions.join(relevant.select("query_id").distinct(), "query_id", "semi")
    )
    hits = expand_to_questions(
        find_hits(searches, records, encoder, k).select("search_id", "id", "rank"),
        searches,
    )

    dcg = F.sum(F.col("grade") / F.log2(F.col("rank") + 1))
    query_metrics = (
        relevant.join(hits, ["query_id", "id"], "left")
        .groupBy("query_id")
        .agg(
            F.count("*").alias("relevant_count"),
            F.count("rank").alias("found_count"),
            F.coalesce(1 / F.min("rank"), F.lit(0.0)).alias("reciprocal_rank"),
            F.coalesce(dcg, F.lit(0.0)).alias("gain"),
        )
    )
    ideal_dcg = (
        relevant.withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("query_id").orderBy(F.desc("grade"))
            ),
        )
        .filter(F.col("rank") <= k)
        .groupBy("query_id")
        .agg(dcg.alias("ideal_gain"))
    )
    return (
        query_metrics.join(ideal_dcg, "query_id")
        .join(questions.select("query_id").distinct(), "query_id", "semi")
        .select(
            "query_id",
            "relevant_count",
            "found_count",
            (F.col("found_count") / F.col("relevant_count")).alias("recall"),
            "reciprocal_rank",
            F.least(F.col("gain") / F.col("ideal_gain"), F.lit(1.0)).alias("ndcg"),
        )
    )


def paper_exposure(
    questions: DataFrame, records: DataFrame, encoder: Encoder, k: int = TOP_K
) -> DataFrame:
    """Count how often each stored paper appears in the hits, including papers that are never retrieved.

    Records without a document id count as one paper per collection.
    """
    searches = deduplicate_searches(questions)
    question_count = F.size("query_ids").cast("long")
    retrieved = (
        find_hits(searches, records, encoder, k, carry=["metadata.doc_id"])
        .groupBy("search_id", *PAPER_KEY)
        .agg(
            F.count("*").alias("hits"),
            F.min("rank").alias("rank"),
            F.min("distance").alias("distance"),
        )
        .join(searches.select("search_id", question_count.alias("askers")), "search_id")
    )
    stored = records.select(
        "collection_name", "metadata.doc_id", F.lit(1).alias("stored")
    )

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return (
        retrieved.unionByName(stored, allowMissingColumns=True)
        .groupBy(*PAPER_KEY)
        .agg(
            F.count("stored").alias("record_count"),
            sum_or_zero(F.col("hits") * F.col("askers")).alias("hit_count"),
            sum_or_zero(F.col("askers")).alias("question_count"),
            sum_or_zero(F.when(F.col("rank") == 1, F.col("askers"))).alias(
                "first_places"
            ),
            F.min("distance").alias("best_distance"),
        )
    )


def compare_search_results(
    questions: DataFrame,
    before: DataFrame,
    after: DataFrame,
    encoder: Encoder,
    k: int = TOP_K,
) -> DataFrame:
    """Run every question against two snapshots of the records and compare the ranked ids."""
    searches = deduplicate_searches(questions)
    snapshots = before.select(
        *RECORD_KEY, "embedding", F.lit("before").alias("state")
    ).union(after.select(*RECORD_KEY, "embedding", F.lit("after")))
    hits = nearest(
        embed_searches(searches, encoder).withColumn(
            "state", F.explode(F.lit(["before", "after"]))
        ),
        snapshots,
        query_key=["search_id", "state"],
        record_key=["id"],
        scope=["collection_name", "state"],
        k=k,
        dimension=encoder.dimension,
    )

    def collect_ranked_ids(state: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("state") == state, F.struct("rank", "id")))
        )["id"].alias(state)

    before_ids = F.coalesce("before", F.array())
    after_ids = F.coalesce("after", F.array())
    return expand_to_questions(
        hits.groupBy("search_id").agg(
            collect_ranked_ids("before"), collect_ranked_ids("after")
        ),
        searches,
        "left",
    ).select(
        "query_id",
        F.size(before_ids).cast("long").alias("hits_before"),
        F.size(after_ids).cast("long").alias("hits_after"),
        F.size(F.array_intersect(before_ids, after_ids)).cast("long").alias("kept"),
        F.get(before_ids, 0).alias("top_before"),
        F.get(after_ids, 0).alias("top_after"),
    )


def compare_chunkings(
    papers: DataFrame,
    query_vectors: DataFrame,
    encoder: Encoder,
    chunkings: list[Chunking],
    baseline: Chunking = DEFAULT_CHUNKING,
    k: int = TOP_K,
) -> DataFrame:
    """Chunk, embed and search ``papers`` under each chunking config, and summarize each query vector's hits.

    ``shared_papers`` counts the papers that the vector also retrieves under the ``baseline`` config.
    """
    if baseline not in chunkings:
        raise ValueError("the baseline must be one of the settings compared")
    config_cols = ["chunk_size", "overlap"]
    chunks = encoder.embed(
        chunk_texts_per_config(papers.select("path", "raw_text"), "raw_text", chunkings)
    )
    hits = nearest(
        explode_chunkings(query_vectors, chunkings),
        chunks.select(*config_cols, "path", "chunk_id", "embedding"),
        query_key=[*config_cols, "vector_id"],
        record_key=["path", "chunk_id"],
        scope=config_cols,
        k=k,
        dimension=encoder.dimension,
    )
    is_baseline = (F.col("chunk_size") == baseline.size) & (
        F.col("overlap") == baseline.overlap
    )
    return (
        hits.repartition("vector_id")
        .withColumn(
            "shared", F.max(is_baseline).over(Window.partitionBy("vector_id", "path"))
        )
        .groupBy(*config_cols, "vector_id")
        .agg(
            F.min_by("path", "rank").alias("best_path"),
            F.min("distance").alias("best_distance"),
            F.avg("distance").alias("mean_distance"),
            F.size(F.collect_set("path")).cast("long").alias("paper_count"),
            F.size(F.collect_set(F.when(F.col("shared"), F.col("path"))))
            .cast("long")
            .alias("shared_papers"),
        )
    )
