"""Plans that stage chunks as records: id assignment, validation, and load reports that need no embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chunkwell.functions.ids import derive_doc_id
from chunkwell.operators import loads, staging
from chunkwell.operators.numbering import with_split_id
from chunkwell.plans.inputs import stored_records
from chunkwell.sources.tables import read_table

# Maximum number of rows loaded in a trial run.
TRIAL_ROW_LIMIT = 200


def doc_id_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a stable document id for each distinct source path."""
    paths = read_table(spark, data_dir, "raw_chunks").select("source_path").distinct()
    return paths.withColumn("doc_id", derive_doc_id("source_path"))


def doc_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct paths that map to the same document id, with the cause of each collision."""
    return staging.find_colliding_paths(read_table(spark, data_dir, "raw_chunks"))


def chunk_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to the raw chunks, numbering them per document in input order."""
    staged_chunks = staging.assign_ids(
        with_split_id(read_table(spark, data_dir, "raw_chunks")), "row_no"
    )
    return staged_chunks.select(
        "row_no", "id", "doc_id", "chunk_id", "source_path", "text_chunk"
    )


def record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw chunk to its record id without reading the text column."""
    return chunk_number(spark, data_dir).select("row_no", "id")


def record_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata stored with each raw chunk."""
    return staging.as_records(chunk_number(spark, data_dir)).select("id", "metadata")


def staging_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that a trial run would load."""
    trial_chunks = staging.limit_by_position(
        read_table(spark, data_dir, "raw_chunks"), "row_no", TRIAL_ROW_LIMIT
    )
    return staging.assign_ids(trial_chunks, "row_no").select(
        "row_no", "id", "text_chunk"
    )


def staging_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each load with supplied ids, reporting whether it is accepted and any errors."""
    return loads.load_verdicts(read_table(spark, data_dir, "chunk_loads"))


def staging_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rows of the accepted loads as records ready to embed."""
    records = _read_accepted_records(spark, data_dir)
    return records.select(
        "row_no", "collection_name", "id", "text_chunk", "metadata"
    ).distinct()


def collection_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged row count and resulting collection size for each accepted load."""
    return loads.growth_by_load(
        _read_accepted_records(spark, data_dir), stored_records(spark, data_dir)
    )


def stale_chunk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale chunks that are still searchable but missing from their paper's latest load."""
    return loads.stale_records(
        _read_accepted_records(spark, data_dir), stored_records(spark, data_dir)
    )


def _read_accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.accepted_records(read_table(spark, data_dir, "chunk_loads"))
