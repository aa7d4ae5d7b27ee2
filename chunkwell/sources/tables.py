"""Schemas and readers for the tables in a data directory, each stored as one Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from chunkwell.sources.files import HadoopPath, escape_glob

METADATA_TYPE = "struct<doc_id: string, chunk_id: bigint, source_path: string>"
RECORD_SCHEMA = f"collection_name string, id string, embedding array<float>, text_chunk string, metadata {METADATA_TYPE}"

BATCH_BYTES_PER_CORE = 256 << 20

SCHEMAS = {
    # Input folder files, their later versions, and pre-extracted paper text.
    "pdf_files": "path string, modified_at timestamp, content binary",
    "pdf_arrivals": "arrival_id bigint, path string, modified_at timestamp, arrived_at timestamp, content binary",
    "paper_texts": "path string, raw_text string",
    # Chunks to load, without and with ids, and the initial records of the collections.
    "raw_chunks": "row_no bigint, source_path string, text_chunk string",
    "chunk_loads": (
        "row_no bigint, load_id bigint, loaded_at timestamp, collection_name string, "
        "doc_id string, chunk_id string, text_chunk string, source_path string"
    ),
    "stored_records": RECORD_SCHEMA,
    # User questions, agent tool calls, relevance judgments, and saved query vectors.
    "questions": "query_id bigint, asked_at timestamp, collection_name string, query_text string",
    "tool_calls": "call_id bigint, called_at timestamp, tool_name string, arguments string",
    "relevance_labels": "query_id bigint, record_id string, grade int",
    "query_vectors": "vector_id bigint, embedding array<float>",
    # The vocabulary model, a plain text corpus, and benchmark passages to search for in that corpus.
    "encoder_vocab": "token string, weights array<float>",
    "documents": "doc_id bigint, text string, source string",
    "benchmark": "item_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that limits each micro-batch to ``files_per_batch``, or to a size scaled to the cluster."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        return reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE,
        )
    return reader.option("maxFilesPerTrigger", files_per_batch)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    reader = create_file_stream_reader(spark, SCHEMAS[name], files_per_batch)
    path = table_path(data_dir, name)
    if HadoopPath(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
    return reader.parquet(escape_glob(path))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores before expensive per-row work, if it has too little parallelism.

    Large inputs already have enough partitions and are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions == num_cores:
        # Spark splits a medium-sized input evenly, but a partition is empty unless a row group starts in it.
        needs_repartition = (
            df.select(F.spark_partition_id()).distinct().count() * 2 <= num_cores
        )
    else:
        needs_repartition = num_partitions < num_cores
    return df.repartition(num_cores) if needs_repartition else df
