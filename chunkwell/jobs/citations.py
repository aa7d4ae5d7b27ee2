"""Citations: map each chunk to its page range in the source PDF so that search hits can link to the right page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.functions.ids import derive_doc_id, record_id
from chunkwell.operators.chunking import DEFAULT_CHUNKING, Chunking
from chunkwell.operators.extraction import page_spans
from chunkwell.operators.skew import lookup_join
from chunkwell.operators.staging import apply_path_offsets, compute_path_offsets
from chunkwell.runtime import scratch_table
from chunkwell.sources.bucketed import BucketedTable
from chunkwell.sources.pdf_folder import read_pdf_folder
from chunkwell.sources.pdf_pages import PageReader

PAGE_COLUMNS = ["first_page", "last_page"]


def write_page_spans(
    spark: SparkSession,
    pdfs: str | DataFrame,
    output_dir: str,
    *,
    readers: Sequence[PageReader] | None = None,
    chunking: Chunking = DEFAULT_CHUNKING,
) -> DataFrame:
    """Write and return the record ``id`` and the first and last page of every chunk that ``ingest`` would produce."""
    files = read_pdf_folder(spark, pdfs) if isinstance(pdfs, str) else pdfs
    spans = scratch_table(page_spans(files, readers, chunking), "pages")
    renumbered = apply_path_offsets(
        spans.withColumn("window", F.col("chunk_id")), compute_path_offsets(spans)
    )
    id_col = record_id(derive_doc_id("source_path"), F.col("chunk_id")).alias("id")
    spans_with_ids = renumbered.select(
        "source_path", F.col("window").alias("chunk_id"), id_col, *PAGE_COLUMNS
    )
    return BucketedTable(spark, output_dir).replace(spans_with_ids)


def add_pages(hits: DataFrame, spans_dir: str) -> DataFrame:
    """Left join ``first_page`` and ``last_page`` on the record ``id``. Both are null for unmatched ids."""
    hits, spans = hits.drop(*PAGE_COLUMNS), BucketedTable(
        hits.sparkSession, spans_dir
    ).read().select("id", *PAGE_COLUMNS)
    return lookup_join(hits, spans, ["id"], "left", spread_by=hits.columns).select(
        *hits.columns, *PAGE_COLUMNS
    )
