"""Collection maintenance jobs: re-embedding with a new encoder, merging and quantization."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.encoders import Encoder
from chunkwell.functions.text import null_to_empty
from chunkwell.functions.vectors import cosine_distance, is_valid_vector, is_zero
from chunkwell.operators.quantization import quantize
from chunkwell.settings import BATCH_SIZE, DEFAULT_COLLECTION, EMBEDDING_DIM, RECORD_KEY
from chunkwell.sources.bucketed import BucketedTable
from chunkwell.sources.store import CollectionStore

# A record gets the status 'moved' if the cosine distance between its old and new embedding exceeds this.
DRIFT_THRESHOLD = 0.01


@dataclass(frozen=True)
class MergeReport:
    """The ``merged`` records as written, and the ``left_out`` records rejected for invalid vectors."""

    merged: DataFrame
    left_out: DataFrame


def reembed_collections(
    store: CollectionStore, encoder: Encoder, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Re-embed all stored text. The store switches to the new vectors only after all are written.

    Returns the records with their ``drift`` from the old vector and a ``status``: 'same', 'moved',
    'resized' (the old vector was invalid) or 'no_text' (the old vector is retained).
    """
    records = store.records()
    old_embedding = F.col("old_embedding")
    new_embedding = F.col("embedding")
    has_text = F.col("text_chunk").isNotNull()
    distance = F.col("distance")
    drift = F.col("drift")
    both_zero = distance.isNotNull() & is_zero(old_embedding) & is_zero(new_embedding)
    status = (
        F.when(~has_text, "no_text")
        .when(drift.isNull(), "resized")
        .when(drift > DRIFT_THRESHOLD, "moved")
        .otherwise("same")
    )
    reembedded = (
        encoder.embed(
            records.withColumnRenamed("embedding", "old_embedding"),
            batch_size=batch_size,
        )
        .withColumn(
            "distance", cosine_distance(old_embedding, new_embedding, encoder.dimension)
        )
        .withColumn(
            "drift", F.when(has_text, F.when(both_zero, 0.0).otherwise(distance))
        )
        .withColumns(
            {
                "status": status,
                "embedding": F.when(has_text, new_embedding).otherwise(old_embedding),
            }
        )
    )
    return store.switch_encoder(
        reembedded.select(*records.columns, "status", "drift"), encoder.name
    )


def merge_collections(
    records: DataFrame,
    target: CollectionStore,
    collection_name: str = DEFAULT_COLLECTION,
    dimension: int = EMBEDDING_DIM,
) -> MergeReport:
    """Deduplicate already embedded ``records`` from multiple collections by id and upsert them into one collection.

    For each id, the entire record is taken from the collection whose name sorts last (``from_collection``).
    ``copies`` counts the records with that id, and ``conflict`` flags whether their texts differed.
    """
    is_valid = is_valid_vector("embedding", dimension)
    text_hash = null_to_empty(F.sha2("text_chunk", 256))
    record_struct = F.struct(
        F.col("collection_name").alias("from_collection"),
        "text_chunk",
        "metadata",
        "embedding",
    )
    merged = (
        records.filter(is_valid)
        .withColumn("digest", text_hash)
        .groupBy("id")
        .agg(
            F.max_by(record_struct, "collection_name").alias("winner"),
            F.count("*").alias("copies"),
            (F.min("digest") != F.max("digest")).alias("conflict"),
        )
        .select(
            F.lit(collection_name).alias("collection_name"),
            "id",
            "copies",
            "conflict",
            "winner.*",
        )
    )
    rejected = records.filter(~is_valid).select(
        *RECORD_KEY, F.size("embedding").alias("dimension")
    )
    rejected_table = BucketedTable(target.spark, f"{target.path}/left_out")
    return MergeReport(
        target.upsert(merged), rejected_table.replace(rejected.hint("rebalance"))
    )


def write_quantized_vectors(
    records: DataFrame, path: str, dimension: int = EMBEDDING_DIM
) -> None:
    """Write a quantized, quarter-size copy of the vectors for ``operators.quantization.nearest_quantized``."""
    BucketedTable(records.sparkSession, path, RECORD_KEY).replace(
        quantize(records, dimension)
    )


def read_quantized_vectors(spark: SparkSession, path: str) -> DataFrame:
    return BucketedTable(spark, path, RECORD_KEY).read()
