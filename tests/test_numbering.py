"""Test chunk numbering: IDs are assigned within input splits, and incremental loads continue from the last commit."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from chunkwell.operators.numbering import with_split_id
from chunkwell.operators.staging import assign_ids
from tests.comparing import session_with_limits, collect_sorted_tuples

NUM_ROWS = 3_000


def make_chunk_table(num_rows=NUM_ROWS):
    """Build a skewed table: one document has a third of the rows; the rest interleave and recur later in the table."""
    doc_ids = [
        "volume" if row % 3 == 0 else f"paper{(row // 40 + row % 2) % 50}"
        for row in range(num_rows)
    ]
    return pa.table(
        {
            "row_no": np.arange(num_rows) * 7 - 500,
            "doc_id": doc_ids,
            "text_chunk": map(str, range(num_rows)),
        }
    )


def compute_expected_ids(table):
    chunk_counts = Counter()
    chunks = zip(table["doc_id"].to_pylist(), table["text_chunk"].to_pylist())
    return sorted(
        (chunk_counts.update([doc_id]) or f"{doc_id}:{chunk_counts[doc_id]}", text)
        for doc_id, text in chunks
    )


def write_files(folder, table, row_order):
    folder.mkdir()
    for file_index, row_indices in enumerate(np.split(row_order, 3)):
        pq.write_table(
            table.take(row_indices),
            folder / f"{file_index}.parquet",
            row_group_size=200,
        )
    return str(folder)


@pytest.fixture
def splitting(spark):
    """Return a session that splits files by row group, with a broadcast limit too small for per-row numbers."""
    session = session_with_limits(spark, BROADCAST_BYTES=50_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 31)
    return session


def get_exchange_inputs(df, capsys):
    df.explain("formatted")
    return " ".join(
        re.findall(
            r"\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
    )


def test_assigns_ids_from_split_offsets_without_shuffle(splitting, tmp_path, capsys):
    # Files and row groups are in reverse order, and rows are randomly ordered within each row group.
    row_order = (
        np.random.default_rng(0)
        .permuted(np.arange(NUM_ROWS)[::-1].reshape(-1, 200), axis=1)
        .ravel()
    )
    chunks_df = splitting.read.parquet(
        write_files(tmp_path / "chunks", make_chunk_table(), row_order)
    )
    staged = assign_ids(with_split_id(chunks_df), "row_no")
    assert (
        chunks_df.rdd.getNumPartitions() > 6
        and get_exchange_inputs(staged, capsys) == ""
    )
    assert collect_sorted_tuples(staged, "id", "text_chunk") == compute_expected_ids(
        make_chunk_table()
    )
    assert collect_sorted_tuples(
        staged.filter("text_chunk = '2997'").orderBy("id"), "id"
    ) == [("volume:1000",)]
    splitting.conf.set("spark.sql.files.maxPartitionBytes", 9_000)
    with pytest.raises(PythonException, match="changed after"):
        collect_sorted_tuples(staged, "id")


def test_documents_interleaved_across_splits_get_same_ids(
    spark, splitting, tmp_path, capsys
):
    folder = write_files(
        tmp_path / "chunks",
        make_chunk_table(),
        np.random.default_rng(0).permutation(NUM_ROWS),
    )
    for session, shuffles_text in ((spark, False), (splitting, True)):
        staged = assign_ids(with_split_id(session.read.parquet(folder)), "row_no")
        assert collect_sorted_tuples(
            staged, "id", "text_chunk"
        ) == compute_expected_ids(make_chunk_table())
        assert ("text_chunk" in get_exchange_inputs(staged, capsys)) == shuffles_text
