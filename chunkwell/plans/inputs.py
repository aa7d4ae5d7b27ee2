"""Shared helpers that load plan inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chunkwell.encoders import VocabularyEncoder
from chunkwell.operators.questions import prepare_questions
from chunkwell.runtime import create_work_dir
from chunkwell.settings import RECORD_KEY
from chunkwell.sources.pdf_folder import select_pdfs
from chunkwell.sources.pdf_pages import read_plain_pdf
from chunkwell.sources.store import CollectionStore
from chunkwell.sources.tables import read_table, repartition_if_small, table_path

# Source directory of the files listed in the pdf_files and pdf_arrivals tables.
PDF_FOLDER = "file:/corpus/pdfs/"

# The inputs are plain PDFs. Pin the reader so results don't depend on which PDF libraries are installed.
PDF_READERS = [read_plain_pdf]


def read_input_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        select_pdfs(read_table(spark, data_dir, "pdf_files"), PDF_FOLDER)
    )


def load_vocabulary_encoder(spark: SparkSession, data_dir: str) -> VocabularyEncoder:
    return VocabularyEncoder(read_table(spark, data_dir, "encoder_vocab"))


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_records")


def read_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_records(spark, data_dir).select(*RECORD_KEY, "embedding")


def read_query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_vectors")


def read_prepared_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_questions(read_table(spark, data_dir, "questions"))


def load_search_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, VocabularyEncoder]:
    """Return the stored records, question log and encoder, in the order the search jobs expect."""
    return (
        stored_records(spark, data_dir),
        read_table(spark, data_dir, "questions"),
        load_vocabulary_encoder(spark, data_dir),
    )


def create_chunk_dir(spark: SparkSession) -> str:
    """Return a chunk table path inside a new work directory, so its runs can be stored alongside it."""
    return f"{create_work_dir(spark, 'ingest')}/chunks"


def create_empty_store(spark: SparkSession) -> CollectionStore:
    return CollectionStore(spark, create_work_dir(spark, "store"))


def create_seeded_store(spark: SparkSession, data_dir: str) -> CollectionStore:
    """Create a store seeded with the ``stored_records`` table in ``data_dir``."""
    return CollectionStore.starting_from(
        spark, create_work_dir(spark, "store"), table_path(data_dir, "stored_records")
    )
