"""Ingestion plans: scan PDF files, extract their text and split it into chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.functions.text import clean_whitespace, normalize_whitespace, word_count
from chunkwell.jobs.citations import write_page_spans
from chunkwell.jobs.ingest import ingest, report_skipped_files
from chunkwell.operators.chunking import Chunking, chunk_texts, chunking_costs
from chunkwell.operators.extraction import chunk_pdfs, extract_text
from chunkwell.plans.inputs import (
    PDF_FOLDER,
    PDF_READERS,
    read_input_pdfs,
    create_chunk_dir,
    stored_records,
)
from chunkwell.runtime import create_work_dir
from chunkwell.settings import RECORD_KEY
from chunkwell.sources.chunk_folder import ChunkFolder
from chunkwell.sources.pdf_folder import select_pdfs
from chunkwell.sources.tables import read_table, repartition_if_small

SWEEP_CHUNKINGS = [
    Chunking(125, 0),
    Chunking(250, 25),
    Chunking(500, 50),
    Chunking(500, 100),
    Chunking(1000, 100),
]


def pdf_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input folder's files selected for ingestion, with size and checksum for integrity checks."""
    return select_pdfs(read_table(spark, data_dir, "pdf_files"), PDF_FOLDER).select(
        "path",
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.sha1("content").alias("content_sha1"),
    )


def pdf_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each file's raw and cleaned text with the built-in reader. Unreadable files yield empty text."""
    return extract_text(_read_pdf_files(spark, data_dir), PDF_READERS).select(
        "path",
        F.col("extract_error").isNull().alias("readable"),
        "page_count",
        "raw_text",
        clean_whitespace("raw_text").alias("clean_text"),
    )


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's text with ASCII and with Unicode whitespace collapsed, plus its word count."""
    texts = _read_paper_texts(spark, data_dir).select(
        "path",
        clean_whitespace("raw_text").alias("clean_text"),
        normalize_whitespace("raw_text").alias("normalized_text"),
    )
    return texts.withColumn("word_count", word_count("normalized_text"))


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each stored chunk to a single line for display, and flag those whose whitespace changed."""
    texts = repartition_if_small(
        stored_records(spark, data_dir).select(*RECORD_KEY, "text_chunk")
    )
    normalized = texts.withColumn("normalized_text", normalize_whitespace("text_chunk"))
    return normalized.withColumn(
        "ragged", ~F.col("normalized_text").eqNullSafe(F.col("text_chunk"))
    ).drop("text_chunk")


def chunk_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each paper into overlapping windows, with the word offset and word count of each."""
    return chunk_texts(
        _read_paper_texts(spark, data_dir).withColumnRenamed("path", "source_path"),
        "raw_text",
    )


def chunk_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ingestion by returning one row per chunk of the input PDFs without writing anything."""
    return chunk_pdfs(read_input_pdfs(spark, data_dir), PDF_READERS)


def chunk_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chunks of the already extracted papers as a table that the loader can read."""
    folder = ChunkFolder(spark, create_chunk_dir(spark))
    folder.write_windows(
        chunk_window(spark, data_dir).select("source_path", "chunk_id", "text_chunk")
    )
    return folder.read()


def chunk_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw chunks to a folder without a position column, then read them back, recovering their order."""
    folder = ChunkFolder(spark, create_chunk_dir(spark))
    folder.write_in_order(read_table(spark, data_dir, "raw_chunks"), "row_no")
    return folder.read_in_order()


def ingest_pdf_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest job on the input folder and return the chunk table it writes."""
    return ingest(
        spark,
        read_input_pdfs(spark, data_dir),
        create_chunk_dir(spark),
        readers=PDF_READERS,
    )


def chunk_page_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the first and last page of every chunk of the input PDFs, so that hits can be cited."""
    return write_page_spans(
        spark,
        read_input_pdfs(spark, data_dir),
        create_work_dir(spark, "pages"),
        readers=PDF_READERS,
    )


def ingest_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file, byte, page and chunk counts by ingest outcome, so that no paper is silently dropped."""
    return report_skipped_files(
        _read_pdf_files(spark, data_dir),
        PDF_FOLDER,
        create_work_dir(spark, "lost"),
        readers=PDF_READERS,
    )


def chunk_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chunks and words that would be embedded and stored under each of five chunking configurations."""
    return chunking_costs(
        _read_paper_texts(spark, data_dir), "raw_text", SWEEP_CHUNKINGS
    )


def _read_pdf_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "pdf_files").select("path", "content")
    )


def _read_paper_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "paper_texts"))
