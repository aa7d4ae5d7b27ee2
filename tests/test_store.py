import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from chunkwell.encoders import HashingEncoder, ModelEncoder
from chunkwell.jobs.maintenance import merge_collections, reembed_collections
from chunkwell.plans.inputs import create_seeded_store, stored_records
from chunkwell.settings import DEFAULT_COLLECTION
from chunkwell.sources.bucketed import BucketedTable
from chunkwell.sources.files import HadoopPath
from chunkwell.sources.store import CollectionStore, EncoderMismatchError
from chunkwell.sources.tables import read_table
from tests.comparing import (
    assert_same_rows,
    session_with_limits,
    collect_rows,
    collect_sorted_tuples,
)

ENCODER = HashingEncoder()


def make_failing_encoder(*failing_texts):
    """Return an encoder with ENCODER's name that raises on the given texts, or on any text if none are given."""

    def encode(batch):
        if not failing_texts or set(failing_texts) & set(batch):
            raise RuntimeError("this text must not be embedded")
        return [[1.0] * 384] * len(batch)

    return ModelEncoder(ENCODER.name, lambda: encode)


def write_chunk_file(path, **columns):
    pq.write_table(pa.table(columns), path)
    return str(path)


@pytest.fixture
def store(spark, tmp_path):
    return CollectionStore(spark, str(tmp_path / "store"))


@pytest.mark.parametrize(
    "limits", [{}, {"BUCKET_BYTES": 500, "BROADCAST_BYTES": 0}], ids=["one", "growing"]
)
def test_upsert_updates_and_deletes_by_key_across_rebucketing_and_compaction(
    spark, tmp_path, limits
):
    spark = session_with_limits(spark, **limits)
    table, expected, bucket_counts = (
        BucketedTable(spark, str(tmp_path / "a [table]"), ["id"]),
        {},
        set(),
    )
    for batch_id, keys in enumerate(
        [range(6), range(4, 8), range(2, 5), range(7, 9), range(3, 4), range(4)]
    ):
        updates_df = spark.range(keys.start, keys.stop, numPartitions=1).withColumn(
            "write", F.lit(batch_id)
        )
        table.upsert(
            updates_df, removed=spark.range(8 - batch_id, 9 - batch_id, numPartitions=1)
        )
        expected = {
            key: value for key, value in expected.items() if key != 8 - batch_id
        } | dict.fromkeys(keys, batch_id)
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
        bucket_counts.add(table.bucket_count())
    table.compact()
    assert collect_sorted_tuples(table.read()) == sorted(expected.items()) and (
        len(bucket_counts) > 1
    ) == bool(limits)
    table.upsert(updates_df.limit(0), removed=table.read())
    assert collect_sorted_tuples(table.read()) == []


def test_single_document_upsert_rewrites_one_bucket_despite_skew(spark, tmp_path):
    store = CollectionStore(
        session_with_limits(spark, BUCKET_BYTES=100_000), str(tmp_path)
    )
    id_expr = "IF(id % 3 = 0, 'volume:' || id, 'paper' || id DIV 30 || ':' || id % 30)"
    records_df = store.spark.range(30_000).selectExpr(
        "'c' collection_name", f"{id_expr} id", "md5(string(id)) text_chunk"
    )
    store.upsert(records_df)

    def count_rows_per_bucket():
        bucket_dir = F.regexp_extract("_metadata.file_path", "(.*)/", 1)
        return dict(store.records().groupBy(bucket_dir).count().collect())

    before = count_rows_per_bucket()
    assert len(before) >= 10 and max(before.values()) < 5_000
    store.upsert(
        records_df.filter("id LIKE 'paper7:%'").withColumn("text_chunk", F.lit("new"))
    )
    after = count_rows_per_bucket()
    assert len(after.keys() - before.keys()) == 1 and sorted(after.values()) == sorted(
        before.values()
    )
    updated_df = store.get(records_df.filter("id LIKE 'paper7:%'"))
    assert collect_sorted_tuples(updated_df, "text_chunk") == [("new",)] * 20
    assert {
        file.rpartition("/")[0].rpartition("/")[2] for file in updated_df.inputFiles()
    } == {bucket_dir.rpartition("/")[2] for bucket_dir in after.keys() - before.keys()}


def test_read_after_upserts_is_single_scan_without_join_or_shuffle(
    spark, tmp_path, capsys
):
    session = session_with_limits(spark, BROADCAST_BYTES=1000, BUCKET_BYTES=4000)
    table = BucketedTable(session, str(tmp_path), ["id"])
    for keys in (range(100), range(95, 5000), range(4999, 5001)):
        table.upsert(session.range(keys.start, keys.stop))
    table.read().explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan
    assert table.read().count() == 5001


def test_crash_before_commit_preserves_previous_version(spark, tmp_path, monkeypatch):
    def crash(*args):
        raise RuntimeError("crash made up for the test")

    table = BucketedTable(
        session_with_limits(spark, BUCKET_BYTES=1000), str(tmp_path), ["id"]
    )
    table.replace(spark.range(20))
    monkeypatch.setattr(HadoopPath, "publish", crash)
    for write in (
        lambda: table.upsert(spark.range(15, 30), removed=spark.range(5)),
        table.compact,
    ):
        with pytest.raises(RuntimeError, match="crash"):
            write()
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(spark.range(20))


def test_reads_are_snapshot_isolated_and_writes_are_atomic(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    for write in (table.replace, table.upsert):
        with pytest.raises(SparkRuntimeException):
            write(spark.range(20).filter("assert_true(id < 19) IS NULL"))
    assert collect_sorted_tuples(snapshot_df) == [(0,), (1,), (2,)]
    assert collect_sorted_tuples(table.read()) == [(10,), (11,), (12,)]


def test_empty_collections_persist_with_arbitrary_names(spark, store):
    names = ["", " ", "A", "a", "../x=1"]
    store.open_collections(
        spark.createDataFrame(pa.table({"collection_name": names[1:]}))
    )
    reopened_store = CollectionStore(spark, store.path)
    assert (
        reopened_store.open_collection("").count()
        == reopened_store.open_collection("a").count()
        == 0
    )
    assert collect_sorted_tuples(reopened_store.collections()) == [
        (name, "cosine", 0) for name in sorted(names)
    ]


def test_every_written_file_is_sorted_by_collection(spark, store, tmp_path):
    unsorted_df = spark.range(300, numPartitions=2).selectExpr(
        "string(id % 7) collection_name", "string(id) id"
    )
    store.upsert(unsorted_df)
    names_per_file = [
        pq.read_table(file)["collection_name"].to_pylist()
        for file in tmp_path.glob("store/records/*/*.parquet")
    ]
    assert [len(names) for names in names_per_file] == [150, 150] and all(
        names == sorted(names) for names in names_per_file
    )


def test_reembedding_switches_encoder_only_on_success(spark, awkward_dir):
    store = create_seeded_store(spark, awkward_dir)
    new_encoder = HashingEncoder(16)
    before = collect_rows(store.records())
    with pytest.raises(PythonException):
        reembed_collections(store, make_failing_encoder("gene"))
    assert_same_rows(collect_rows(store.records()), before)
    reembed_collections(store, new_encoder)
    assert_same_rows(
        *(
            [row | {"embedding": None} for row in rows]
            for rows in (collect_rows(store.records()), before)
        )
    )
    store.check_encoder(new_encoder.name)
    with pytest.raises(EncoderMismatchError):
        store.upsert(store.records(), ENCODER.name)


def test_merge_is_idempotent_and_reports_skipped_records(spark, store, awkward_dir):
    merge_collections(stored_records(spark, awkward_dir), store)
    first_merge_rows = collect_rows(store.records(DEFAULT_COLLECTION))
    report = merge_collections(stored_records(spark, awkward_dir), store)
    assert_same_rows(collect_rows(store.records()), first_merge_rows)
    assert {key for (key,) in collect_sorted_tuples(report.left_out, "id")} == {
        f"broken:{number}" for number in range(1, 8)
    }
