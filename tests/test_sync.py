"""Tests for incremental ingest, sync and retention on a local directory of synthetic valid and corrupt files."""

import json
import os

import pytest

from chunkwell.encoders import ModelEncoder
from chunkwell.jobs.ingest import ingest, ingest_changes
from chunkwell.jobs.sync import sync_corpus
from chunkwell.operators.chunking import Chunking
from chunkwell.sources import listing
from chunkwell.sources.pdf_folder import PdfTable
from chunkwell.sources.store import CollectionStore
from tests import samples
from tests.comparing import collect_sorted_tuples
from tests.samples import make_pdf

TWO_WORD_CHUNKING = Chunking(2, 0)


@pytest.fixture
def pdfs(tmp_path):
    pdf_dir = tmp_path / "pdfs"
    pdf_dir.mkdir()
    for name in "abc":
        (pdf_dir / f"{name}.pdf").write_bytes(
            make_pdf([[f"{name}1 {name}2 {name}3 {name}4 {name}5"]])
        )
    (pdf_dir / "broken.pdf").write_bytes(b"<html>")
    return pdf_dir


@pytest.fixture
def opened(spark, monkeypatch):
    """Return an accumulator that counts the files whose content is read."""
    read_count = spark.sparkContext.accumulator(0)
    read_content = listing._content
    monkeypatch.setattr(
        listing, "_content", lambda *args: read_count.add(1) or read_content(*args)
    )
    return read_count


@pytest.fixture
def embedded(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def encoder(embedded):
    def encode(texts):
        embedded.add(len(texts))
        return [[float(text.count(char)) for char in "abcx135"] for text in texts]

    return ModelEncoder("letters", lambda: encode, 7)


def test_incremental_ingest_reads_only_changed_files_and_matches_full_ingest(
    spark, pdfs, tmp_path, opened
):
    def ingest_and_verify(chunking=TWO_WORD_CHUNKING):
        opened.value = 0
        report = ingest_changes(
            spark, str(pdfs), str(tmp_path / "chunks"), chunking=chunking
        )
        expected = collect_sorted_tuples(
            ingest(spark, str(pdfs), str(tmp_path / "whole"), chunking=chunking)
        )
        assert (
            collect_sorted_tuples(spark.read.parquet(str(tmp_path / "chunks")))
            == expected
        )
        return opened.value, report.extracted, report.unchanged, report.dropped

    assert ingest_and_verify() == (4, 4, 0, 0)
    output_files = set((tmp_path / "chunks").iterdir())
    assert (
        ingest_and_verify() == (0, 0, 4, 0)
        and set((tmp_path / "chunks").iterdir()) == output_files
    )
    # Simulate a restore from backup: same file size, older modification time.
    (pdfs / "a.pdf").write_bytes(make_pdf([["x1 x2 x3 x4 x5"]]))
    os.utime(pdfs / "a.pdf", (1_000, 1_000))
    (pdfs / "b.pdf").unlink()
    assert ingest_and_verify() == (1, 1, 2, 1)
    assert ingest_and_verify(Chunking(3, 1)) == (3, 3, 0, 0)


def test_unchanged_file_is_renumbered_when_file_with_same_doc_id_shrinks(
    spark, tmp_path, encoder
):
    def run_sync(*texts):
        paths = sorted(
            samples.PDF_FOLDER + name for name in samples.COLLIDING_FILE_NAMES
        )
        files = [
            (path, samples.timestamp_at(0), make_pdf([[text]]))
            for path, text in zip(paths, texts)
        ]
        source = PdfTable(
            samples.make_dataframe(spark, "pdf_files", files), samples.PDF_FOLDER
        )
        return sync_corpus(
            source, str(tmp_path / "chunks"), store, encoder, chunking=Chunking(1, 0)
        )

    store = CollectionStore(spark, str(tmp_path / "store"))
    store.upsert(spark.range(1).selectExpr("'other' collection_name", "'kept' id"))
    run_sync("a1 a2", "b1 b2")
    report = run_sync("a1", "b1 b2")
    assert (report.files.extracted, report.removed, store.records("other").count()) == (
        1,
        1,
        1,
    )
    synced_df = store.records().filter("id != 'kept'")
    assert collect_sorted_tuples(
        synced_df, "metadata.chunk_id", "text_chunk", "load_id"
    ) == [(1, "a1", 2), (2, "b1", 1), (3, "b2", 1)]
