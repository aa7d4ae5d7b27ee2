"""Discover the PDF files in an input folder, from a file system or from a file listing table."""

from __future__ import annotations

import os
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.runtime import broadcast_if_small
from chunkwell.sources.files import HadoopPath, file_name_encoding, escape_glob
from chunkwell.sources.listing import (
    FileSystemConnector,
    connect_by_scheme,
    list_files,
    qualify_path,
    read_files,
)
from chunkwell.sources.tables import create_file_stream_reader

# Requires a lowercase .pdf extension, no subfolder, and no leading underscore or dot.
PDF_NAME_PATTERN = r"\A[^_./][^/]*\.pdf\z"


def is_pdf_in(folder: str, path: Column) -> Column:
    """Return whether ``path`` is a non-hidden PDF file directly under ``folder``."""
    prefix = folder.rstrip("/") + "/"
    return path.startswith(prefix) & F.substr(path, F.lit(len(prefix) + 1)).rlike(
        PDF_NAME_PATTERN
    )


def is_ingestible(folder: str) -> Column:
    """Return whether a listed file should be ingested. Zero-byte files are skipped; null content is kept."""
    return is_pdf_in(folder, F.col("path")) & ~F.octet_length("content").eqNullSafe(0)


def select_pdfs(listing: DataFrame, folder: str) -> DataFrame:
    """Return the ``path`` and ``content`` of the ingestible files in a listing of ``folder``."""
    return listing.filter(is_ingestible(folder)).select("path", "content")


class PdfSource(Protocol):
    """A source of ingestible PDFs whose versions can be listed before their content is read."""

    def versions(self) -> DataFrame:
        """Return each file's ``path``, ``modified_at`` and ``length``."""

    def read(self, files: DataFrame) -> DataFrame:
        """Return the ``path`` and ``content`` of ``files``, a subset of the rows from ``versions``."""


class PdfFolder:
    """A PDF source backed by a file system folder, which is listed and read on the executors."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        connect: FileSystemConnector = connect_by_scheme,
    ) -> None:
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self._connect = connect

    def versions(self) -> DataFrame:
        return list_files(
            self._spark, self._folder, recursive=False, connect=self._connect
        ).filter(self._is_taken())

    def read(self, files: DataFrame) -> DataFrame:
        return read_files(files, self._connect).drop("length")

    def everything(self) -> DataFrame:
        """Recursively list every file's ``path`` and ``length``, reading ``content`` only for ingestible files."""
        files = list_files(self._spark, self._folder, connect=self._connect)
        skipped_files = files.filter(~self._is_taken()).select(
            "path", "length", F.lit(b"")
        )
        return read_files(files.filter(self._is_taken()), self._connect).union(
            skipped_files
        )

    def _is_taken(self) -> Column:
        return is_pdf_in(self._folder, F.col("path")) & (F.col("length") > 0)


class PdfTable:
    """A PDF source backed by a table with the ``path``, ``modified_at`` and ``content`` of the files in ``folder``."""

    def __init__(self, listing: DataFrame, folder: str) -> None:
        self._files = listing.filter(is_ingestible(folder))

    def versions(self) -> DataFrame:
        return self._files.select(
            "path",
            "modified_at",
            F.octet_length("content").cast("long").alias("length"),
        )

    def read(self, files: DataFrame) -> DataFrame:
        return self._files.join(
            broadcast_if_small(files.select("path")), "path", "semi"
        ).select("path", "content")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under ``folder``, including hidden and empty ones, as input for the loss report."""
    return PdfFolder(spark, folder).everything()


def read_pdf_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the PDF files in ``folder``, one row per file. Paths are fully qualified and unescaped."""
    _check_filename_encoding(spark, folder)
    folder_path = HadoopPath(spark, folder)
    # Recursive lookup disables partition discovery for subfolders such as year=2024.
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.pdf", recursiveFileLookup=True
    )
    # Filtering on file metadata prunes the listing, so files in subfolders are never opened.
    expected_path = F.concat(
        F.lit(folder_path.url_path().rstrip("/") + "/"), F.col("_metadata.file_name")
    )
    files = reader.load(escape_glob(folder)).filter(
        F.col("_metadata.file_path").endswith(expected_path)
    )
    return select_pdfs(files, folder_path.path)


def stream_pdf_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the PDF files added to ``folder``, with the schema that ``streaming.ingest`` expects.

    Spark's file source emits each path only once. To pick up new versions of a file, use a source such as a table.
    """
    _check_filename_encoding(spark, folder)
    reader = create_file_stream_reader(
        spark, "path string, modificationTime timestamp, length bigint, content binary"
    )
    pdf_reader = reader.format("binaryFile").options(
        pathGlobFilter="*.pdf", recursiveFileLookup=True
    )
    return pdf_reader.load(escape_glob(folder)).select(
        "path",
        "content",
        F.col("modificationTime").alias("modified_at"),
        F.lit(0).cast("long").alias("arrival_id"),
    )


def _check_filename_encoding(spark: SparkSession, folder: str) -> None:
    """Raise if a local folder has non-ASCII file names, which a JVM without a UTF-8 locale would silently skip."""
    path = HadoopPath(spark, folder).path
    if not path.startswith("file:") or file_name_encoding(spark) == "UTF-8":
        return
    local_path = path.removeprefix("file:")
    if os.path.isdir(local_path) and not all(
        name.isascii() for name in os.listdir(local_path)
    ):
        raise ValueError(
            f"{folder} has file names that Spark cannot see in this locale; start it with LC_ALL=C.UTF-8"
        )
