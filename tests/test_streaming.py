"""Streaming tests: each query reads out-of-order micro-batches, stops, crashes after a write, and recovers."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from chunkwell.plans import streams_sql
from chunkwell.plans.inputs import (
    PDF_FOLDER,
    load_vocabulary_encoder,
    read_query_vectors,
    create_seeded_store,
)
from chunkwell.settings import RECORD_KEY
from chunkwell.sources.bucketed import BucketedTable
from chunkwell.sources.files import HadoopPath
from chunkwell.sources.pdf_folder import stream_pdf_folder
from chunkwell.sources.tables import stream_table, table_path
from chunkwell.streaming import ingest, load, search
from tests import brute_force, samples
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    original_publish = HadoopPath.publish

    def publish_then_crash(location, content):
        original_publish(location, content)
        raise RuntimeError("crash made up for the test")

    def run_stream(table_name, start_query):
        rows = samples.make_edge_case_tables()[table_name]
        rows = random.Random(3).sample(rows, len(rows))
        input_dir = Path(table_path(str(tmp_path), table_name))
        input_dir.mkdir()

        def write_input_file(part):
            pq.write_table(
                samples.make_arrow_table(table_name, rows[part::3] + rows[:2]),
                input_dir / f"{part}.parquet",
            )

        def process_available():
            start_query(
                stream_table(spark, str(tmp_path), table_name, 1),
                str(tmp_path / "checkpoint"),
            ).awaitTermination()

        write_input_file(0)
        process_available()
        write_input_file(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(HadoopPath, "publish", publish_then_crash)
            process_available()
        write_input_file(2)
        process_available()

    return run_stream


def test_chunk_table_contains_latest_versions(spark, deliver, output, awkward_dir):
    deliver(
        "pdf_arrivals",
        lambda df, checkpoint: ingest.start_ingest(df, PDF_FOLDER, output, checkpoint),
    )
    brute_force.check_streamed_chunks(
        collect_rows(ingest.read_current_chunks(spark, output)), awkward_dir
    )


def test_running_query_ingests_new_files_from_local_directory(spark, output, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    stream_df = stream_pdf_folder(spark, str(input_dir))
    query = ingest.start_ingest(
        stream_df,
        f"file:{input_dir}",
        output,
        str(tmp_path / "checkpoint"),
        every="1 second",
    )
    try:
        for name in ["one.pdf", "notes.txt", "two é.pdf"]:
            (tmp_path / name).write_bytes(samples.make_pdf([[name]]))
            (tmp_path / name).rename(input_dir / name)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        ingest.read_current_chunks(spark, output), "text_chunk"
    ) == [("one.pdf",), ("two é.pdf",)]


def test_load_upserts_latest_rows_and_quarantines_invalid_rows(
    spark, deliver, awkward_dir
):
    store = create_seeded_store(spark, awkward_dir)
    encoder = load_vocabulary_encoder(spark, awkward_dir)
    deliver(
        "chunk_loads",
        lambda df, checkpoint: load.start_loading(df, store, encoder, checkpoint),
    )
    records_df = store.records().select(
        *RECORD_KEY, "row_no", "text_chunk", "metadata.source_path", "embedding"
    )
    assert_same_rows(
        collect_rows(records_df),
        run_sql(streams_sql.RECORDS_AFTER_STREAM_SQL, awkward_dir),
    )
    assert (
        collect_sorted_tuples(load.read_quarantine(store), "reason")
        == [("bad_chunk_id",)] * 15 + [("null_doc_id",)] * 2
    )


def test_progress_counts_each_row_exactly_once_by_event_date(
    spark, deliver, output, awkward_dir, tmp_path
):
    deliver(
        "chunk_loads",
        lambda df, checkpoint: load.start_progress_tracking(df, output, checkpoint),
    )
    assert_same_rows(
        collect_rows(load.read_progress(spark, output)),
        run_sql(streams_sql.DAILY_PROGRESS_SQL, awkward_dir),
    )
    assert (
        load.ROCKSDB_PROVIDER in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert spark.conf.get(load.STATE_STORE_PROVIDER_CONF, None) is None


def test_each_question_is_answered_exactly_once(
    spark, deliver, output, awkward_dir, monkeypatch
):
    written_counts = []
    original_upsert = BucketedTable.upsert

    def counting_upsert(table, rows):
        stored_df = original_upsert(table, rows)
        written_counts.append(stored_df.count() if "hits" in rows.columns else 0)

    monkeypatch.setattr(BucketedTable, "upsert", counting_upsert)
    store = create_seeded_store(spark, awkward_dir)
    encoder = load_vocabulary_encoder(spark, awkward_dir)
    deliver(
        "questions",
        lambda df, checkpoint: search.start_answering(
            df, store, encoder, output, checkpoint
        ),
    )
    expected = run_sql(streams_sql.ANSWERED_QUESTIONS_SQL, awkward_dir)
    assert_same_rows(
        collect_rows(search.read_streamed_answers(spark, output)), expected
    )
    assert sum(written_counts) == len(expected)


def test_standing_searches_match_batch_search_over_all_chunks(
    spark, deliver, output, awkward_dir
):
    queries_df = read_query_vectors(spark, awkward_dir)
    encoder = load_vocabulary_encoder(spark, awkward_dir)
    deliver(
        "raw_chunks",
        lambda df, checkpoint: search.start_standing_searches(
            df, queries_df, encoder, output, checkpoint
        ),
    )
    matches = collect_rows(search.read_standing_matches(spark, output))
    assert_same_rows(matches, run_sql(streams_sql.STANDING_MATCHES_SQL, awkward_dir))
