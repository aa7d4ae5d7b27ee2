"""Queries that run each operator over its full input table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.llm.decontamination import flag_contamination
from chunkwell.llm.hard_negatives import mine_hard_negatives
from chunkwell.llm.html_text import extract_main_text
from chunkwell.llm.language import identify_languages, train_dictionaries
from chunkwell.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from chunkwell.llm.neighbours import build_graph_index, search_graph_index
from chunkwell.llm.packing import split_into_pieces, pack_pieces
from chunkwell.llm.quality import score_quality, train_quality_model
from chunkwell.llm.sharding import assign_shards, add_size_and_group
from chunkwell.llm.similar_embeddings import group_similar_embeddings
from chunkwell.llm.substrings import remove_repeats
from chunkwell.llm.tables import (
    is_language_holdout,
    is_quality_holdout,
    quality_training_examples,
    read,
)
from chunkwell.llm.token_store import read_token_store, write_token_store
from chunkwell.llm.whitening import fit_whitening, identity_error, whiten
from chunkwell.runtime import scratch_table, create_work_dir
from chunkwell.sources.tables import repartition_if_small

NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
QUERY_ID_DIVISOR = 20
ANCHOR_ID_DIVISOR = 50


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = split_into_pieces(read(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's location and checksum."""
    path = create_work_dir(spark, "tokens")
    write_token_store(read(spark, data_dir, "documents"), path)
    return (
        read_token_store(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents, and flag ambiguous predictions."""
    docs = read(spark, data_dir, "documents")
    predictions = identify_languages(
        repartition_if_small(docs),
        train_dictionaries(docs.filter(~is_language_holdout())),
    )
    return predictions.select(
        "doc_id",
        is_language_holdout().alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        "score",
        "margin",
        (F.col("language") != F.col("best_language")).alias("rejected"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    docs = read(spark, data_dir, "documents")
    scored_df = score_quality(
        repartition_if_small(docs),
        train_quality_model(
            quality_training_examples(docs, read(spark, data_dir, "labels"))
        ),
    )
    return scored_df.select(
        "doc_id", is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a copy of a benchmark item, along with the closest match."""
    return flag_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, and return word counts and a hash of each remaining text."""
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    deduplicated_df = remove_repeats(read(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, keeping identical texts in the same shard."""
    sized_df = add_size_and_group(read(spark, data_dir, "documents"))
    items = sized_df.select(
        "doc_id",
        "size",
        "group",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(items, NUM_SHARDS).select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking pairs whose two-word shingles have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2, threshold=0.8),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 inner product neighbours, excluding self-matches, for ids divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    index = scratch_table(build_graph_index(vectors), "graphs")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_DIVISOR == 0)
    return search_graph_index(index, queries, NUM_NEIGHBOURS, skip_own_id=True)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        repartition_if_small(read(spark, data_dir, "pages"))
    ).select("page_id", "url", "text", "n_chars")


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and group, linking pairs with a cosine similarity of at least 0.9."""
    return group_similar_embeddings(read(spark, data_dir, "embeddings"))


def training_triplets(labelled_df: DataFrame) -> DataFrame:
    """Mine three hard negatives for each of five positives per anchor. Anchors are the rows with ids divisible by 50."""
    return mine_hard_negatives(labelled_df, F.col("vec_id") % ANCHOR_ID_DIVISOR == 0)


def whitened_components(integer_vectors: DataFrame) -> DataFrame:
    """Whiten integer vectors and return one row per vector and leading component, with fit diagnostics.

    ``deviation`` is the exact squared norm of ``n * x - S``, where S is the sum of all ``n`` vectors,
    or null on 64-bit overflow.
    """
    whitening = fit_whitening(integer_vectors)
    whitened_df = whiten(integer_vectors.select("vec_id", "embedding"), whitening)
    n = F.lit(whitening.count).cast("long")
    dimension_totals = (
        whitened_df.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    sum_vector = F.lit([total for _, total in sorted(dimension_totals)]).cast(
        "array<long>"
    )
    diffs = F.zip_with(
        "embedding",
        sum_vector,
        lambda x, total: F.try_subtract(F.try_multiply(n, x), total),
    )
    deviation = F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    components = whitened_df.withColumn("deviation", deviation).select(
        "vec_id", "deviation", F.posexplode("whitened")
    )
    return components.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(whitening.explained().tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(identity_error(whitened_df)).alias("identity_error"),
    )
