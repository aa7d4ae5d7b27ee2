"""Ingest a folder of PDF files into a table of overlapping word chunks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.operators.chunking import DEFAULT_CHUNKING, Chunking
from chunkwell.operators.extraction import chunk_pdfs, file_outcomes, reader_name
from chunkwell.operators.skew import lookup_join
from chunkwell.operators.versions import compare_files
from chunkwell.runtime import truncate_lineage
from chunkwell.sources.bucketed import BucketedTable
from chunkwell.sources.chunk_folder import ChunkFolder
from chunkwell.sources.pdf_folder import PdfFolder, PdfSource, read_pdf_folder
from chunkwell.sources.pdf_pages import PageReader, read_plain_pdf


@dataclass(frozen=True)
class IngestReport:
    """The ``chunks`` table after a run, with counts of ``extracted``, ``unchanged`` and ``dropped`` files."""

    chunks: DataFrame
    extracted: int = 0
    unchanged: int = 0
    dropped: int = 0


def ingest(
    spark: SparkSession,
    pdfs: str | DataFrame,
    output_dir: str,
    *,
    readers: Sequence[PageReader] | None = None,
    chunking: Chunking = DEFAULT_CHUNKING,
) -> DataFrame:
    """Chunk the PDFs, overwrite the chunk table in ``output_dir``, and return that table.

    ``pdfs`` is the input folder or a DataFrame with ``path`` and ``content`` columns. Files that are
    unreadable or contain no words produce no rows. The job runs as a single stage from read to write.
    """
    files = read_pdf_folder(spark, pdfs) if isinstance(pdfs, str) else pdfs
    return ChunkFolder(spark, output_dir).write_windows(
        chunk_pdfs(files, readers, chunking)
    )


def ingest_changes(
    spark: SparkSession,
    pdfs: str | PdfSource,
    output_dir: str,
    *,
    readers: Sequence[PageReader] | None = None,
    chunking: Chunking = DEFAULT_CHUNKING,
    run: int | None = None,
) -> IngestReport:
    """Incrementally update the chunk table to match a full ``ingest``, reading only new or modified files.

    The table tracks each file's path, size, modification time and the ``run`` that extracted it, even if the
    file produced no chunks. ``run`` auto-increments by default. A file with the same path, size and
    modification time is skipped, even if its content differs. Changing the readers or chunking reprocesses
    all files. If nothing changed, nothing is written.
    """
    source = PdfFolder(spark, pdfs) if isinstance(pdfs, str) else pdfs
    folder = ChunkFolder(spark, output_dir)
    extraction_config = [
        chunking.size,
        chunking.overlap,
        *map(reader_name, readers or [read_plain_pdf]),
    ]
    previous_metadata = folder.notes()
    current_files = source.versions()
    run = previous_metadata.get("run", 0) + 1 if run is None else run
    config_unchanged = previous_metadata.get("recipe") == extraction_config
    previous_files = (
        folder.sources()
        if config_unchanged
        else current_files.limit(0).withColumn("extracted_in", F.lit(run))
    )
    files = truncate_lineage(compare_files(current_files, previous_files, run))
    change = F.col("change")
    counts = dict(files.groupBy(change).count().collect())
    if config_unchanged and counts.keys() <= {"unchanged"}:
        folder.finish_swap()
        return IngestReport(folder.read(), **counts)
    chunks = chunk_pdfs(
        source.read(files.filter(change == "extracted")), readers, chunking
    )
    if "unchanged" in counts:
        stale_paths = files.filter(change != "unchanged").select(
            F.col("path").alias("source_path")
        )
        chunks = chunks.unionByName(
            lookup_join(
                folder.read(),
                stale_paths,
                ["source_path"],
                "anti",
                spread_by=["chunk_id"],
            )
        )
    sources = files.filter(change != "dropped").drop("change")
    return IngestReport(
        folder.write_windows(chunks, sources, recipe=extraction_config, run=run),
        **counts,
    )


def report_skipped_files(
    listing: DataFrame,
    folder: str,
    skipped_dir: str,
    *,
    readers: Sequence[PageReader] | None = None,
    chunking: Chunking = DEFAULT_CHUNKING,
) -> DataFrame:
    """Aggregate the files in ``listing`` by outcome, and record those that produced no chunks in ``skipped_dir``."""
    outcomes = truncate_lineage(file_outcomes(listing, folder, readers, chunking))
    skipped_files = outcomes.filter(F.col("outcome") != "chunked").select(
        "path", "outcome", "extract_error"
    )
    BucketedTable(listing.sparkSession, skipped_dir).replace(
        skipped_files.hint("rebalance")
    )
    return outcomes.groupBy("outcome").agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.sum("page_count").alias("page_count"),
        F.sum("chunk_count").alias("chunk_count"),
    )
