"""Command-line interface to the common jobs, for ``python -m chunkwell`` and spark-submit."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from chunkwell.encoders import Encoder, HashingEncoder, VocabularyEncoder, onnx_encoder
from chunkwell.jobs.index import ExactIndex, VectorIndex
from chunkwell.jobs.indexed_store import IndexedStore, current_index, open_store
from chunkwell.jobs.ingest import IngestReport, ingest, ingest_changes
from chunkwell.jobs.load import load_chunk_table
from chunkwell.jobs.retention import GRACE_PERIOD, find_obsolete_files
from chunkwell.jobs.search import answers_as_json, export_answers, search_for_display
from chunkwell.jobs.sync import sync_corpus
from chunkwell.operators.chunking import Chunking
from chunkwell.operators.questions import create_question_df, prepare_questions
from chunkwell.runtime import session_builder
from chunkwell.settings import (
    BATCH_SIZE,
    CHUNK_OVERLAP,
    CHUNK_SIZE,
    DEFAULT_COLLECTION,
    EMBEDDING_DIM,
    TOP_K,
)
from chunkwell.sources.store import CollectionStore


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.run(session_builder().getOrCreate(), options)
    except (ValueError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    directories = (options.pdf_dir, options.chunk_dir)
    chunking = Chunking(options.size, options.overlap)
    if options.changed_only:
        print(
            _format_ingest_summary(
                ingest_changes(spark, *directories, chunking=chunking)
            )
        )
    else:
        print(
            f"{ingest(spark, *directories, chunking=chunking).count()} chunks written"
        )


def _run_sync(spark: SparkSession, options: argparse.Namespace) -> None:
    encoder = _create_encoder(spark, options)
    report = sync_corpus(
        options.pdf_dir,
        options.chunk_dir,
        IndexedStore(spark, options.store, encoder.dimension),
        encoder,
        chunking=Chunking(options.size, options.overlap),
        collection_name=options.collection,
        question=options.question,
    )
    print(
        f"{_format_ingest_summary(report.files)}; {report.embedded} records embedded, {report.removed} removed"
    )
    if report.answer is not None:
        print(report.answer.first().result_json)


def _format_ingest_summary(report: IngestReport) -> str:
    return f"{report.extracted} files extracted, {report.unchanged} unchanged, {report.dropped} dropped"


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    report = load_chunk_table(
        options.chunks,
        *_open_store_and_encoder(spark, options),
        collection_name=options.collection,
        batch_size=options.batch_size,
        order_by=options.order_by,
        limit=options.limit,
        rows_per_commit=options.rows_per_commit,
        question=options.question,
    )
    print(f"{report.rows_staged} rows staged, {report.records_stored} records stored")
    if report.answer is not None:
        print(report.answer.first().result_json)


def _run_search(spark: SparkSession, options: argparse.Namespace) -> None:
    store, encoder = _open_store_and_encoder(spark, options)
    records_df = store.open_collection(options.collection)
    index = _resolve_index(store, options)
    question_df = prepare_questions(
        create_question_df(spark, options.question, options.collection)
    )
    if options.json:
        print(
            answers_as_json(records_df, question_df, encoder, options.k, index)
            .first()
            .result_json
        )
    else:
        hits_df = search_for_display(
            records_df, question_df, encoder, k=options.k, index=index
        )
        hits_df.drop("query_id").orderBy("rank").show(
            options.k, truncate=False, vertical=True
        )


def _run_answer(spark: SparkSession, options: argparse.Namespace) -> None:
    store, encoder = _open_store_and_encoder(spark, options)
    questions_df = prepare_questions(
        spark.read.parquet(options.questions), options.collection
    )
    store.open_collections(questions_df)
    export_answers(
        store.records(),
        questions_df,
        encoder,
        options.output,
        k=options.k,
        index=_resolve_index(store, options),
    )


def _resolve_index(
    store: CollectionStore, options: argparse.Namespace
) -> VectorIndex | None:
    index = current_index(store)
    return ExactIndex.of(index) if index and options.exact else index


def _run_index(spark: SparkSession, options: argparse.Namespace) -> None:
    store = IndexedStore(spark, options.store, options.dimension)
    if store.has_index():
        store.index().rebalance()
    print(f"{store.index().cells().count()} cells")


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    CollectionStore(spark, options.store).compact()


def _run_retention(spark: SparkSession, options: argparse.Namespace) -> None:
    obsolete_df = find_obsolete_files(
        spark, options.folder, timedelta(hours=options.grace_hours)
    )
    obsolete_df.write.parquet(options.output)
    file_count, total_bytes = obsolete_df.agg(F.count("*"), F.sum("size_bytes")).first()
    print(f"{file_count} files of {total_bytes or 0} bytes are no longer needed")


def _open_store_and_encoder(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[CollectionStore, Encoder]:
    encoder = _create_encoder(spark, options)
    store = open_store(spark, options.store, encoder.dimension)
    store.check_encoder(encoder.name)
    return store, encoder


def _create_encoder(spark: SparkSession, options: argparse.Namespace) -> Encoder:
    if options.vocabulary:
        return VocabularyEncoder(spark.read.parquet(options.vocabulary))
    if options.onnx:
        return onnx_encoder(spark, options.onnx)
    return HashingEncoder()


def _build_parser() -> argparse.ArgumentParser:
    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument("store", help="folder of the collections")
    encoder_parser = argparse.ArgumentParser(add_help=False, parents=[store_parser])
    encoder_parser.add_argument("--collection", default=DEFAULT_COLLECTION)
    encoder_group = encoder_parser.add_argument_group(
        "encoder (feature hashing if none is named)"
    ).add_mutually_exclusive_group()
    encoder_group.add_argument(
        "--vocabulary", metavar="PARQUET", help="table of token and weights"
    )
    encoder_group.add_argument(
        "--onnx", metavar="FOLDER", help="folder with model.onnx and tokenizer.json"
    )

    chunking_parser = argparse.ArgumentParser(add_help=False)
    chunking_parser.add_argument("pdf_dir")
    chunking_parser.add_argument("chunk_dir")
    chunking_parser.add_argument(
        "--size", type=int, default=CHUNK_SIZE, help="words in a chunk"
    )
    chunking_parser.add_argument(
        "--overlap",
        type=int,
        default=CHUNK_OVERLAP,
        help="words shared with the chunk before",
    )

    query_parser = argparse.ArgumentParser(add_help=False, parents=[encoder_parser])
    query_parser.add_argument("-k", type=int, default=TOP_K, help="hits wanted")
    query_parser.add_argument(
        "--exact",
        action="store_true",
        help="miss no hit, also where the store has an index",
    )

    parser = argparse.ArgumentParser(
        prog="chunkwell", description="Document ingestion and retrieval on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    command = commands.add_parser(
        "ingest",
        parents=[chunking_parser],
        help="turn a folder of PDFs into a chunk table",
    )
    command.add_argument(
        "--changed-only",
        action="store_true",
        help="read only the files that are new or changed",
    )
    command.set_defaults(run=_run_ingest)

    command = commands.add_parser(
        "sync",
        parents=[encoder_parser, chunking_parser],
        help="make an indexed collection mirror a folder",
    )
    command.add_argument("--question", help="ask this once the sync is done")
    command.set_defaults(run=_run_sync)

    command = commands.add_parser(
        "load", parents=[encoder_parser], help="embed a chunk table and upsert it"
    )
    command.add_argument(
        "chunks", help="output of ingest, or any Parquet file or folder of chunks"
    )
    command.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="texts encoded at a time"
    )
    command.add_argument(
        "--order-by",
        metavar="COLUMN",
        help="unique integer column with the input order",
    )
    command.add_argument("--limit", type=int, help="load only the first rows")
    command.add_argument(
        "--rows-per-commit",
        type=int,
        help="store in parts, so that a stopped load can resume",
    )
    command.add_argument("--question", help="ask this once the load is done")
    command.set_defaults(run=_load)

    command = commands.add_parser(
        "search", parents=[query_parser], help="show the chunks nearest to one question"
    )
    command.add_argument("--question", default="")
    command.add_argument(
        "--json", action="store_true", help="print the whole answer as JSON"
    )
    command.set_defaults(run=_run_search)

    command = commands.add_parser(
        "answer",
        parents=[query_parser],
        help="answer a table of questions into JSON lines",
    )
    command.add_argument(
        "questions",
        help="Parquet table of query_id, query_text and perhaps collection_name",
    )
    command.add_argument("output", help="folder that doesn't exist yet")
    command.set_defaults(run=_run_answer)

    command = commands.add_parser(
        "index",
        parents=[store_parser],
        help="build or retrain the index that searches then use",
    )
    command.add_argument(
        "--dimension", type=int, default=EMBEDDING_DIM, help="numbers in a vector"
    )
    command.set_defaults(run=_run_index)

    command = commands.add_parser(
        "compact",
        parents=[store_parser],
        help="merge the small files that upserts leave",
    )
    command.set_defaults(run=_run_compact)

    command = commands.add_parser(
        "retention", help="list the files that no table needs any more; deletes nothing"
    )
    command.add_argument("folder", help="holds the chunk tables and stores")
    command.add_argument("output", help="folder for the list, which doesn't exist yet")
    command.add_argument(
        "--grace-hours",
        type=float,
        default=GRACE_PERIOD / timedelta(hours=1),
        help="spare newer files",
    )
    command.set_defaults(run=_run_retention)
    return parser
