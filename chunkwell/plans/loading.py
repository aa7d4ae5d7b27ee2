"""End-to-end load plans. Each runs a job against a new store and reads back the result."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.functions.text import truncate_text
from chunkwell.jobs.corpus import answer_from_pdfs, refresh_corpus
from chunkwell.jobs.indexed_store import IndexedStore
from chunkwell.jobs.ingest import ingest
from chunkwell.jobs.load import load_changed_only, load_chunk_table, load_supplied
from chunkwell.jobs.retention import find_obsolete_files
from chunkwell.jobs.search import serve_tool_calls
from chunkwell.jobs.sync import sync_corpus
from chunkwell.operators.versions import apply_arrivals
from chunkwell.plans.inputs import (
    PDF_FOLDER,
    PDF_READERS,
    create_empty_store,
    load_vocabulary_encoder,
    read_input_pdfs,
    create_chunk_dir,
    read_prepared_questions,
    create_seeded_store,
    stored_records,
)
from chunkwell.plans.staging import TRIAL_ROW_LIMIT
from chunkwell.runtime import create_work_dir
from chunkwell.settings import DEFAULT_COLLECTION, DEFAULT_QUESTION, RECORD_KEY
from chunkwell.sources.answers import ANSWER
from chunkwell.sources.pdf_folder import PdfTable, select_pdfs
from chunkwell.sources.store import CollectionStore
from chunkwell.sources.tables import read_table, repartition_if_small, table_path

FLAT_RECORD_COLUMNS = [
    "id",
    "metadata.doc_id",
    "metadata.chunk_id",
    "metadata.source_path",
    "text_chunk",
    "embedding",
]


def index_chunk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw chunks, which have no ids, into the default collection and return its records."""
    store = create_seeded_store(spark, data_dir)
    load_chunk_table(
        table_path(data_dir, "raw_chunks"),
        store,
        load_vocabulary_encoder(spark, data_dir),
        order_by="row_no",
    )
    return store.records(DEFAULT_COLLECTION).select(*FLAT_RECORD_COLUMNS)


def index_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the raw chunk load halfway, then resume it in a second run using only persisted state.

    ``at_stop`` is each record's status at the interruption: 'loaded', 'stored' or 'absent'.
    """
    chunks_path = table_path(data_dir, "raw_chunks")
    encoder = load_vocabulary_encoder(spark, data_dir)
    interrupted_store = create_seeded_store(spark, data_dir)
    half_row_count = read_table(spark, data_dir, "raw_chunks").count() // 2
    load_chunk_table(
        chunks_path, interrupted_store, encoder, order_by="row_no", limit=half_row_count
    )
    status = F.when(F.col("row_no").isNotNull(), "loaded").otherwise("stored")
    status_at_stop = interrupted_store.records(DEFAULT_COLLECTION).select(
        "id", status.alias("at_stop")
    )

    resumed_store = CollectionStore(spark, interrupted_store.path)
    load_chunk_table(chunks_path, resumed_store, encoder, order_by="row_no")
    final_records = resumed_store.records(DEFAULT_COLLECTION).select(
        "id", "text_chunk", "embedding"
    )
    return final_records.join(status_at_stop, "id", "left").fillna(
        {"at_stop": "absent"}
    )


def index_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a smoke test: load the first rows into an empty collection and search it with the default question."""
    report = load_chunk_table(
        table_path(data_dir, "raw_chunks"),
        create_empty_store(spark),
        load_vocabulary_encoder(spark, data_dir),
        order_by="row_no",
        limit=TRIAL_ROW_LIMIT,
        question=DEFAULT_QUESTION,
    )
    hits = report.answer.select(
        F.inline(F.from_json("result_json", ANSWER)["results"])
    ).drop("metadata")
    return hits.withColumn("records_stored", F.lit(report.records_stored).cast("long"))


def index_supplied_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accepted loads with supplied ids and return the records of all collections."""
    store = create_seeded_store(spark, data_dir)
    load_supplied(
        read_table(spark, data_dir, "chunk_loads"),
        store,
        load_vocabulary_encoder(spark, data_dir),
    )
    return store.records().select("collection_name", *FLAT_RECORD_COLUMNS)


def collection_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the supplied loads and return each record's outcome ('inserted', 'replaced' or 'kept') and load id."""
    store = create_seeded_store(spark, data_dir)
    existing_keys = store.records().select(*RECORD_KEY, F.lit(True).alias("existed"))
    load_supplied(
        read_table(spark, data_dir, "chunk_loads"),
        store,
        load_vocabulary_encoder(spark, data_dir),
    )
    effect = (
        F.when(F.col("load_id").isNull(), "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("inserted")
    )
    return (
        store.records()
        .join(existing_keys, RECORD_KEY, "left")
        .select(*RECORD_KEY, effect.alias("effect"), "load_id")
    )


def index_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load that embeds only new and changed text, and return each incoming record's action."""
    load_rows = read_table(spark, data_dir, "chunk_loads")
    report = load_changed_only(
        load_rows,
        create_seeded_store(spark, data_dir),
        load_vocabulary_encoder(spark, data_dir),
    )
    return report.records.select(*RECORD_KEY, "row_no", "action", "embedding")


def pdfs_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, load and search in one run, returning ranked snippets for the default collection's questions."""
    hits = answer_from_pdfs(
        read_input_pdfs(spark, data_dir),
        read_prepared_questions(spark, data_dir).filter(
            F.col("collection_name") == DEFAULT_COLLECTION
        ),
        create_chunk_dir(spark),
        create_empty_store(spark),
        load_vocabulary_encoder(spark, data_dir),
        readers=PDF_READERS,
    )
    snippet = truncate_text(F.col("text_chunk")).alias("snippet")
    return hits.select(
        "query_id", "rank", "id", "metadata.source_path", "distance", snippet
    )


def corpus_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and load the input folder into one collection, before and after applying ``pdf_arrivals``.

    A record's ``state`` is 'added', 'changed', 'same', or 'stale' if only the first run wrote it.
    """
    store = create_empty_store(spark)
    encoder = load_vocabulary_encoder(spark, data_dir)
    chunk_dir = create_chunk_dir(spark)
    digest = F.sha2("text_chunk", 256)
    refresh_corpus(
        read_input_pdfs(spark, data_dir),
        chunk_dir,
        store,
        encoder,
        readers=PDF_READERS,
        load_id=1,
    )
    first_run_digests = store.records().select("id", digest.alias("first_digest"))

    refresh_corpus(
        _read_pdfs_after_arrivals(spark, data_dir),
        chunk_dir,
        store,
        encoder,
        readers=PDF_READERS,
        load_id=2,
    )
    state = (
        F.when(F.col("load_id") == 1, "stale")
        .when(F.col("first_digest").isNull(), "added")
        .when(F.col("first_digest") != digest, "changed")
        .otherwise("same")
    )
    joined_records = store.records().join(first_run_digests, "id", "left")
    return joined_records.select(
        "id", "metadata.source_path", "text_chunk", "embedding", state.alias("state")
    )


def refresh_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the indexed default collection before and after ``pdf_arrivals``, then serve tool calls from its index."""
    encoder = load_vocabulary_encoder(spark, data_dir)
    chunk_dir = create_chunk_dir(spark)
    store = IndexedStore(spark, create_work_dir(spark, "store"))
    store.upsert(
        stored_records(spark, data_dir).filter(
            F.col("collection_name") == DEFAULT_COLLECTION
        )
    )
    for pdfs in (
        read_input_pdfs(spark, data_dir),
        _read_pdfs_after_arrivals(spark, data_dir),
    ):
        refresh_corpus(pdfs, chunk_dir, store, encoder, readers=PDF_READERS)
    tool_calls = read_table(spark, data_dir, "tool_calls")
    return serve_tool_calls(
        store.records(), tool_calls, encoder, index=store.index(), fetch=["text_chunk"]
    )


def corpus_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync an indexed collection with the input folder before ``pdf_arrivals``, after it, and after a restore.

    Returns a snapshot of the records after each ``run``. ``extracted_in`` is the run that last extracted their file.
    """
    store = IndexedStore(spark, create_work_dir(spark, "store"))
    encoder = load_vocabulary_encoder(spark, data_dir)
    chunk_dir, snapshots = create_chunk_dir(spark), []
    original_listing = repartition_if_small(read_table(spark, data_dir, "pdf_files"))
    for run, listing in enumerate(
        [
            original_listing,
            _read_files_after_arrivals(spark, data_dir),
            original_listing,
        ],
        1,
    ):
        sync_corpus(
            PdfTable(listing, PDF_FOLDER),
            chunk_dir,
            store,
            encoder,
            readers=PDF_READERS,
            run=run,
        )
        snapshots.append(store.records().withColumn("run", F.lit(run).cast("long")))
    output_columns = [
        "run",
        "id",
        "metadata.source_path",
        "text_chunk",
        "embedding",
        F.col("load_id").alias("extracted_in"),
    ]
    return reduce(DataFrame.union, snapshots).select(*output_columns)


def storage_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest twice and load into an indexed store, then list the obsolete files of the resulting tables."""
    root_dir = create_work_dir(spark, "tables")
    for pdfs in (
        read_input_pdfs(spark, data_dir),
        _read_pdfs_after_arrivals(spark, data_dir),
    ):
        ingest(spark, pdfs, f"{root_dir}/chunks", readers=PDF_READERS)
    store = IndexedStore.starting_from(
        spark, f"{root_dir}/store", table_path(data_dir, "stored_records")
    )
    load_supplied(
        read_table(spark, data_dir, "chunk_loads"),
        store,
        load_vocabulary_encoder(spark, data_dir),
    )
    relative_paths = {
        column: F.substr(column, F.lit(len(root_dir) + 2))
        for column in ("table", "path")
    }
    return (
        find_obsolete_files(spark, root_dir, timedelta(0))
        .withColumns(relative_paths)
        .select("table", "kind", "path", "size_bytes")
    )


def _read_files_after_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input folder's file listing with all of ``pdf_arrivals`` applied."""
    return apply_arrivals(
        repartition_if_small(read_table(spark, data_dir, "pdf_files")),
        read_table(spark, data_dir, "pdf_arrivals"),
    )


def _read_pdfs_after_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_pdfs(_read_files_after_arrivals(spark, data_dir), PDF_FOLDER)
