"""End-to-end pipelines that ingest a folder of PDFs, load it into a collection and search it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chunkwell.encoders import Encoder
from chunkwell.jobs.ingest import ingest
from chunkwell.jobs.load import LoadReport, load_chunk_table
from chunkwell.jobs.search import search
from chunkwell.settings import DEFAULT_COLLECTION, TOP_K
from chunkwell.sources.pdf_pages import PageReader
from chunkwell.sources.store import CollectionStore


def refresh_corpus(
    pdfs: str | DataFrame,
    chunk_dir: str,
    store: CollectionStore,
    encoder: Encoder,
    *,
    readers: Sequence[PageReader] | None = None,
    collection_name: str = DEFAULT_COLLECTION,
    load_id: int | None = None,
) -> LoadReport:
    """Ingest the PDFs and load the resulting chunk table into the collection.

    The chunk table is overwritten, but the collection is only upserted, so stale chunks of a file that
    shrank or became unreadable remain searchable. Use a new ``load_id`` for each run to identify them.
    """
    ingest(store.spark, pdfs, chunk_dir, readers=readers)
    return load_chunk_table(
        chunk_dir, store, encoder, collection_name=collection_name, load_id=load_id
    )


def answer_from_pdfs(
    pdfs: str | DataFrame,
    questions: str | DataFrame,
    chunk_dir: str,
    store: CollectionStore,
    encoder: Encoder,
    *,
    readers: Sequence[PageReader] | None = None,
    collection_name: str = DEFAULT_COLLECTION,
    k: int = TOP_K,
) -> DataFrame:
    """Ingest and load the PDFs, then search the updated collection."""
    refresh_corpus(
        pdfs,
        chunk_dir,
        store,
        encoder,
        readers=readers,
        collection_name=collection_name,
    )
    return search(
        store.records(collection_name),
        questions,
        encoder,
        collection_name=collection_name,
        k=k,
    )
