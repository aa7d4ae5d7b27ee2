"""Sync: incrementally update a chunk table, a collection and its index from a changing folder of PDFs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwell.encoders import Encoder
from chunkwell.jobs.indexed_store import current_index
from chunkwell.jobs.ingest import IngestReport, ingest_changes
from chunkwell.jobs.load import trial_answer
from chunkwell.operators import staging
from chunkwell.operators.chunking import DEFAULT_CHUNKING, Chunking
from chunkwell.operators.skew import lookup_join
from chunkwell.runtime import truncate_lineage
from chunkwell.settings import BATCH_SIZE, DEFAULT_COLLECTION, RECORD_KEY
from chunkwell.sources.chunk_folder import ChunkFolder
from chunkwell.sources.pdf_folder import PdfSource
from chunkwell.sources.pdf_pages import PageReader
from chunkwell.sources.store import CollectionStore


@dataclass(frozen=True)
class SyncReport:
    """Ingest results for the ``files``, counts of records ``embedded`` and ``removed``, and an optional ``answer``."""

    files: IngestReport
    embedded: int
    removed: int
    answer: DataFrame | None = None


def sync_corpus(
    pdfs: str | PdfSource,
    chunk_dir: str,
    store: CollectionStore,
    encoder: Encoder,
    *,
    readers: Sequence[PageReader] | None = None,
    chunking: Chunking = DEFAULT_CHUNKING,
    collection_name: str = DEFAULT_COLLECTION,
    batch_size: int = BATCH_SIZE,
    run: int | None = None,
    question: str | None = None,
) -> SyncReport:
    """Update the collection to contain exactly the chunks of the files currently in the folder.

    Only new and modified files are read, and only changed records are embedded. Unlike a load, this deletes
    all other records in the collection, such as those from deleted, shortened or unreadable files. A record's
    ``load_id`` is the ``run`` that last extracted its file. An ``IndexedStore`` also updates its index.

    Each step diffs the current state against the desired state and commits atomically, so a rerun
    completes an interrupted sync, and running on an unchanged folder writes nothing.
    """
    store.check_encoder(encoder.name)
    ingest_report = ingest_changes(
        store.spark, pdfs, chunk_dir, readers=readers, chunking=chunking, run=run
    )
    num_embedded, num_removed = sync_chunks_to_collection(
        ChunkFolder(store.spark, chunk_dir), store, encoder, collection_name, batch_size
    )
    current_index(store)
    return SyncReport(
        ingest_report,
        num_embedded,
        num_removed,
        trial_answer(store, encoder, collection_name, question),
    )


def sync_chunks_to_collection(
    folder: ChunkFolder,
    store: CollectionStore,
    encoder: Encoder,
    collection_name: str,
    batch_size: int = BATCH_SIZE,
) -> tuple[int, int]:
    """Sync a collection with the table written by ``ingest_changes``. Return the embedded and removed record counts.

    Changes are detected by comparing IDs and hashes, so the diff shuffles neither text nor vectors.
    """
    sync_marker = {"mirrors": [collection_name, folder.notes()["id"]]}
    if store.note() == sync_marker:
        return 0, 0
    load_ids = folder.sources().select(
        F.col("path").alias("source_path"), F.col("extracted_in").alias("load_id")
    )
    raw_chunks = folder.read()
    chunks = staging.assign_ids(
        staging.apply_path_offsets(raw_chunks, staging.compute_path_offsets(raw_chunks))
    )
    digests = chunks.select(
        "id", "source_path", F.xxhash64("source_path", "text_chunk").alias("digest")
    )
    desired_state = lookup_join(digests, load_ids, ["source_path"], spread_by=["id"])
    current_state = F.struct(
        "load_id", F.xxhash64("metadata.source_path", "text_chunk").alias("digest")
    ).alias("present")
    joined = desired_state.join(
        store.records(collection_name).select("id", current_state), "id", "full"
    )
    changed_rows = joined.filter(
        ~F.col("present").eqNullSafe(F.struct("load_id", "digest"))
    )
    changes = truncate_lineage(
        changed_rows.select(
            F.lit(collection_name).alias("collection_name"), "id", "load_id"
        )
    )

    is_upsert = F.col("load_id").isNotNull()
    num_embedded, num_removed = changes.agg(
        F.count_if(is_upsert), F.count_if(~is_upsert)
    ).first()
    store.open_collection(collection_name)
    if num_embedded or num_removed:
        chunks_to_embed = lookup_join(
            chunks, changes.filter(is_upsert), ["id"], spread_by=["id"]
        )
        records = encoder.embed(
            staging.as_records(chunks_to_embed, "collection_name", "load_id"),
            batch_size=batch_size,
        )
        store.upsert(
            records,
            encoder.name,
            removed=changes.filter(~is_upsert).select(*RECORD_KEY),
            note=sync_marker,
        )
    return num_embedded, num_removed
