import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chunkwell import cli
from tests.comparing import collect_sorted_tuples
from tests.samples import make_pdf


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda: spark.builder)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_sync_is_incremental_and_retention_lists_replaced_chunks(spark, run, tmp_path):
    pdf_dir = tmp_path / "pdfs"
    chunks_dir = tmp_path / "work" / "chunks"
    store_dir = tmp_path / "work" / "store"
    pdf_dir.mkdir()
    (pdf_dir / "stars.pdf").write_bytes(make_pdf([["binary stars"]]))
    assert (
        run("ingest", pdf_dir, chunks_dir, "--changed-only")
        == "1 files extracted, 0 unchanged, 0 dropped\n"
    )
    (pdf_dir / "cells.pdf").write_bytes(make_pdf([["la célula"]]))
    assert run("sync", store_dir, pdf_dir, chunks_dir).startswith(
        "1 files extracted, 1 unchanged, 0 dropped; 2 records embedded"
    )
    assert "no longer needed" in run(
        "retention", tmp_path / "work", tmp_path / "list", "--grace-hours", 0
    )
    assert set(
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "list")), "kind")
    ) == {("replaced_chunks",)}


def test_invalid_input_prints_error_and_exits_with_status_1(run, tmp_path, capsys):
    pq.write_table(pa.table({"source_path": ["a.pdf"]}), tmp_path / "chunks")
    with pytest.raises(SystemExit, match="1"):
        run("load", tmp_path / "store", tmp_path / "chunks")
    assert "no text_chunk column" in capsys.readouterr().err
