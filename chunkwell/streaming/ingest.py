"""Incrementally update a chunk table from a stream of new and modified PDF files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chunkwell.operators.chunking import DEFAULT_CHUNKING, Chunking, chunk_texts
from chunkwell.operators.extraction import extract_text
from chunkwell.operators.skew import latest_per_key
from chunkwell.operators.versions import FILE_VERSION, newer_than_stored
from chunkwell.sources.bucketed import BucketedTable
from chunkwell.sources.pdf_folder import is_pdf_in
from chunkwell.sources.pdf_pages import PageReader
from chunkwell.streaming.batches import for_each_batch

CHUNK_TABLE_SCHEMA = "source_path string, chunk_id bigint, text_chunk string, modified_at timestamp, arrival_id bigint"


def start_ingest(
    arrivals: DataFrame,
    folder: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    readers: Sequence[PageReader] | None = None,
    chunking: Chunking = DEFAULT_CHUNKING,
    every: str | None = None,
) -> StreamingQuery:
    """Replace all chunks of a file whenever a newer version of it arrives in ``folder``.

    ``arrivals`` must have ``path``, ``content``, ``modified_at`` and ``arrival_id`` columns. ``folder``
    must match the prefix of those paths, including the scheme.

    A version without text writes a tombstone row, so that a late-arriving older version is ignored.
    Text is extracted only from each file's latest version, and only if it is newer than the stored one.
    """
    table = _open_chunk_table(arrivals.sparkSession, output_dir)

    def upsert_batch(batch: DataFrame) -> None:
        stored = table.read().filter(F.coalesce("chunk_id", F.lit(1)) == 1)
        updates = newer_than_stored(
            latest_per_key(batch, table.keys, FILE_VERSION),
            stored,
            table.keys,
            FILE_VERSION,
        )
        chunks = chunk_texts(
            extract_text(updates, readers), "raw_text", chunking, keep_wordless=True
        )
        table.upsert(chunks.select(*stored.columns))

    pdfs = arrivals.filter(is_pdf_in(folder, F.col("path")))
    versions = pdfs.select(F.col("path").alias("source_path"), "content", *FILE_VERSION)
    return for_each_batch(versions, upsert_batch, checkpoint_dir, every)


def read_current_chunks(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the chunks of each file's latest version, with that version's ``arrival_id``."""
    chunks = (
        _open_chunk_table(spark, output_dir)
        .read()
        .filter(F.col("chunk_id").isNotNull())
    )
    return chunks.drop("modified_at")


def _open_chunk_table(spark: SparkSession, output_dir: str) -> BucketedTable:
    return BucketedTable(spark, output_dir, ["source_path"], CHUNK_TABLE_SCHEMA)
