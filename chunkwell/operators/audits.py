"""Data quality checks for stored collections. Each runs a single scan and aggregates before shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.functions.ids import record_id
from chunkwell.functions.text import is_blank, null_to_empty, tokenize_column
from chunkwell.functions.vectors import norm
from chunkwell.operators.skew import lookup_join
from chunkwell.runtime import truncate_lineage
from chunkwell.settings import EMBEDDING_DIM, PAPER_KEY, RECORD_KEY

UNIT_NORM_TOLERANCE = 0.01
TOP_OOV_TOKENS = 10


def audit_records(records: DataFrame, dimension: int = EMBEDDING_DIM) -> DataFrame:
    """Count invalid, zero and unnormalized vectors, missing text, and invalid metadata per collection."""
    expected_id = record_id(F.col("metadata.doc_id"), F.col("metadata.chunk_id"))
    checks = records.select(
        "collection_name",
        F.when(F.size("embedding") == dimension, norm("embedding")).alias("length"),
        is_blank("text_chunk").alias("no_text"),
        (F.col("id") != expected_id).alias("mismatch"),
        (null_to_empty("metadata.source_path") == "").alias("no_path"),
    )
    vector_norm = F.col("length")
    return checks.groupBy("collection_name").agg(
        F.count("*").alias("record_count"),
        F.count_if(vector_norm.isNull()).alias("bad_vectors"),
        F.count_if(vector_norm == 0).alias("zero_vectors"),
        F.count_if(
            (vector_norm > 0) & (F.abs(vector_norm - 1) > UNIT_NORM_TOLERANCE)
        ).alias("not_unit"),
        F.count_if("no_text").alias("no_text"),
        F.count_if(F.col("mismatch").isNull()).alias("no_ids"),
        F.count_if("mismatch").alias("id_mismatches"),
        F.count_if("no_path").alias("no_path"),
    )


def audit_chunk_sequences(records: DataFrame) -> DataFrame:
    """Check that each paper's chunk ids run from 1 without gaps or duplicates, as expected after a complete load."""
    chunk_id = F.col("chunk_id")
    row_count = F.col("count")
    paper_stats = (
        records.filter(F.col("metadata.doc_id").isNotNull())
        .groupBy("collection_name", "metadata.doc_id", "metadata.chunk_id")
        .count()
        .groupBy(*PAPER_KEY)
        .agg(
            F.sum(row_count).alias("record_count"),
            F.sum(F.when(chunk_id.isNull(), row_count).otherwise(0)).alias(
                "unnumbered"
            ),
            F.min(chunk_id).alias("first_chunk"),
            F.max(chunk_id).alias("last_chunk"),
            (F.greatest(F.max(chunk_id), F.lit(0)) - F.count_if(chunk_id >= 1)).alias(
                "missing"
            ),
            F.sum(F.when(chunk_id.isNotNull(), row_count - 1).otherwise(0)).alias(
                "repeated"
            ),
        )
    )
    has_no_errors = F.greatest("unnumbered", "missing", "repeated") == 0
    return paper_stats.withColumn(
        "contiguous", has_no_errors & F.col("first_chunk").eqNullSafe(1)
    )


def vocabulary_coverage(
    records: DataFrame, vocabulary: DataFrame, top_n: int = TOP_OOV_TOKENS
) -> DataFrame:
    """Count out-of-vocabulary (OOV) token occurrences per collection and list the ``top_n`` most frequent OOV tokens.

    ``blind_records`` counts records with no token in ``vocabulary``, which no query can retrieve.
    """
    occurrences = records.select(
        *RECORD_KEY,
        F.posexplode_outer(tokenize_column("text_chunk")).alias("place", "token"),
    )
    joined_tokens = lookup_join(
        occurrences,
        vocabulary.select("token", F.lit(True).alias("known")),
        ["token"],
        "left",
        spread_by=RECORD_KEY,
    )
    in_vocabulary = F.col("known").isNotNull()
    # One aggregation feeds all counts: in-vocabulary tokens are grouped by record, OOV tokens by token.
    counts = truncate_lineage(
        joined_tokens.groupBy(
            "collection_name",
            F.when(in_vocabulary, F.col("id")).alias("seen_record"),
            F.when(~in_vocabulary, F.col("token")).alias("unknown"),
        ).agg(
            F.count("token").alias("uses"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("records"),
        )
    )
    is_oov = F.col("unknown").isNotNull()
    totals = counts.groupBy("collection_name").agg(
        F.sum("uses").alias("token_count"),
        F.sum(F.when(is_oov, F.col("uses")).otherwise(0)).alias("unknown_count"),
        (F.sum("records") - F.count("seen_record")).alias("blind_records"),
    )
    frequency_window = Window.partitionBy("collection_name").orderBy(
        F.desc("uses"), "unknown"
    )
    top_oov_tokens = (
        counts.filter(is_oov)
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= top_n)
        .groupBy("collection_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "unknown")))["unknown"].alias(
                "top_unknown"
            )
        )
    )
    coverage = totals.join(top_oov_tokens, "collection_name", "left")
    return coverage.withColumn("top_unknown", F.coalesce("top_unknown", F.array()))
