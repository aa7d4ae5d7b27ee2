"""Extract text from PDF bytes on the executors, and report the files that yield no text."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwell.functions.text import normalize_whitespace, iter_text_slices, word_count
from chunkwell.operators.chunking import (
    DEFAULT_CHUNKING,
    Chunking,
    chunk_count,
    chunk_texts,
)
from chunkwell.sources.pdf_folder import is_ingestible
from chunkwell.sources.pdf_pages import PageReader, read_plain_pdf


def reader_name(reader: PageReader) -> str:
    return getattr(reader, "__name__", type(reader).__name__)


def read_pages(
    content: bytes | None, readers: Sequence[PageReader]
) -> tuple[list[str], str | None, str | None]:
    """Return ``(pages, reader name, error)`` from the first reader to succeed, or no pages and the first error."""
    if content is None:
        return [], None, "no content"
    errors = []
    for reader in readers:
        try:
            pages = list(reader(content))
            if not all(isinstance(page, str) for page in pages):
                raise TypeError("the reader gave a page that is no text")
            return pages, reader_name(reader), None
        except (ImportError, MemoryError):
            raise
        except Exception as error:
            errors.append(str(error) or type(error).__name__)
    return [], None, errors[0]


def read_files(
    batches: Iterator[pa.Array], readers: Sequence[PageReader]
) -> Iterator[pa.StructArray]:
    """Yield the ``extract_text`` fields of each file, one slice at a time to avoid buffering a whole batch of text."""

    def read_file(content: bytes | None) -> tuple:
        pages, reader, error = read_pages(content, readers)
        return (
            "\n".join(pages).encode(errors="replace"),
            None if error else len(pages),
            reader,
            error,
        )

    fields = dict(
        raw_text=pa.string(),
        page_count=pa.int64(),
        reader=pa.string(),
        extract_error=pa.string(),
    )
    for contents in chain.from_iterable(map(iter_text_slices, batches)):
        yield pa.array(
            [read_file(content.as_py()) for content in contents], pa.struct(fields)
        )


def extract_text(
    files: DataFrame, readers: Sequence[PageReader] | None = None
) -> DataFrame:
    """Replace ``content`` with ``raw_text`` (the pages joined by newlines) and ``page_count``.

    The ``readers`` (by default the built-in one) are tried in order, and ``reader`` names the one
    that succeeded. If all fail, the text is empty, ``page_count`` is null, and ``extract_error``
    holds the first reader's error. A corrupt file never fails the job. ``ImportError`` and
    ``MemoryError`` do, since suppressing them could silently empty the corpus.
    """
    readers = list(readers or [read_plain_pdf])

    @F.arrow_udf(
        "raw_text string, page_count bigint, reader string, extract_error string"
    )
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return read_files(batches, readers)

    passthrough_cols = [name for name in files.columns if name != "content"]
    return files.withColumn("_extracted", extract("content")).select(
        *passthrough_cols, "_extracted.*"
    )


def chunk_pdfs(
    files: DataFrame,
    readers: Sequence[PageReader] | None = None,
    chunking: Chunking = DEFAULT_CHUNKING,
) -> DataFrame:
    """Return one row of ``source_path``, ``chunk_id`` and ``text_chunk`` per chunk of each readable file."""
    texts = extract_text(files, readers).select(
        F.col("path").alias("source_path"), "raw_text"
    )
    return chunk_texts(texts, "raw_text", chunking).select(
        "source_path", "chunk_id", "text_chunk"
    )


def page_spans(
    files: DataFrame,
    readers: Sequence[PageReader] | None = None,
    chunking: Chunking = DEFAULT_CHUNKING,
) -> DataFrame:
    """Return the rows of ``chunk_pdfs`` with each chunk's ``first_page`` and ``last_page`` instead of its text.

    Page numbers are 1-based and count pages without text. Only the numbers leave the Python worker.
    """
    readers, span_type = list(readers or [read_plain_pdf]), pa.struct(
        dict(first_page=pa.int64(), last_page=pa.int64())
    )

    def compute_spans(content: bytes | None) -> list[tuple[int, int]]:
        page_offsets = [
            0,
            *accumulate(len(page.split()) for page in read_pages(content, readers)[0]),
        ]
        total_words = page_offsets[-1]
        chunk_starts = range(
            0, max(total_words - chunking.overlap, min(total_words, 1)), chunking.step
        )
        return [
            (
                bisect(page_offsets, start),
                bisect(page_offsets, min(start + chunking.size, total_words) - 1),
            )
            for start in chunk_starts
        ]

    @F.arrow_udf("array<struct<first_page: bigint, last_page: bigint>>")
    def find_spans(contents: pa.Array) -> pa.Array:
        return pa.array(
            [compute_spans(content.as_py()) for content in contents],
            pa.list_(span_type),
        )

    spans = files.select(
        F.col("path").alias("source_path"),
        F.posexplode(find_spans.asNondeterministic()("content")),
    )
    return spans.select(
        "source_path", (F.col("pos") + 1).cast("long").alias("chunk_id"), "col.*"
    )


def file_outcomes(
    listing: DataFrame,
    folder: str,
    readers: Sequence[PageReader] | None = None,
    chunking: Chunking = DEFAULT_CHUNKING,
) -> DataFrame:
    """Return the ingestion outcome of each listed file: 'skipped', 'unreadable', 'no_text' or 'chunked'."""
    should_ingest = is_ingestible(folder)
    size_bytes = (
        F.col("length") if "length" in listing.columns else F.octet_length("content")
    )
    files = listing.select(
        "path",
        should_ingest.alias("taken"),
        F.coalesce(size_bytes, F.lit(0)).alias("size_bytes"),
        F.when(should_ingest, F.col("content")).alias("content"),
    )
    outcome = (
        F.when(~F.col("taken"), "skipped")
        .when(F.col("page_count").isNull(), "unreadable")
        .when(F.col("word_count") == 0, "no_text")
        .otherwise("chunked")
    )
    return (
        extract_text(files, readers)
        .withColumn("text", normalize_whitespace("raw_text"))
        .withColumn("word_count", word_count("text"))
        .select(
            "path",
            outcome.alias("outcome"),
            F.when(F.col("taken"), F.col("extract_error")).alias("extract_error"),
            "size_bytes",
            F.coalesce("page_count", F.lit(0)).alias("page_count"),
            chunk_count(F.col("word_count"), chunking.size, chunking.overlap).alias(
                "chunk_count"
            ),
        )
    )
