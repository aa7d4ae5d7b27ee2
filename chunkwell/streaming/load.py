"""Streaming jobs that load chunks into the store and track load progress."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chunkwell.encoders import Encoder
from chunkwell.functions.text import null_to_empty
from chunkwell.operators.loads import VERSION, to_records, winning_records
from chunkwell.operators.skew import slice_index
from chunkwell.operators.staging import row_problem
from chunkwell.operators.versions import newer_than_stored
from chunkwell.settings import RECORD_KEY
from chunkwell.sources.bucketed import BucketedTable
from chunkwell.sources.store import CollectionStore
from chunkwell.sources.tables import SCHEMAS
from chunkwell.streaming.batches import for_each_batch

PROGRESS_SCHEMA = (
    "collection_name string, load_day date, row_count bigint, load_count bigint, "
    "bad_rows bigint, empty_texts bigint, last_loaded_at timestamp"
)
SECONDS_PER_DAY = 86_400

STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_loading(
    rows: DataFrame,
    store: CollectionStore,
    encoder: Encoder,
    checkpoint_dir: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Validate, embed and upsert incoming rows with supplied ids, creating missing collections.

    A stream cannot tell when a load is complete, so validation is per row: invalid rows are quarantined
    and the rest of the load continues. Rows older than the stored record are dropped before embedding.
    """
    store.check_encoder(encoder.name)

    def upsert_batch(batch: DataFrame) -> None:
        is_invalid = F.col("reason").isNotNull()
        if not batch.filter(is_invalid).isEmpty():
            _open_quarantine_table(store).upsert(
                batch.filter(is_invalid).dropDuplicates(["row_no"])
            )
        latest = winning_records(to_records(batch.filter(~is_invalid)))
        updates = newer_than_stored(
            latest,
            store.records(),
            RECORD_KEY,
            VERSION,
            drawn_from=batch.filter(~is_invalid),
        )
        store.upsert(encoder.embed(updates), encoder.name)

    return for_each_batch(
        rows.withColumn("reason", row_problem(rows.columns)),
        upsert_batch,
        checkpoint_dir,
        every,
    )


def read_quarantine(store: CollectionStore) -> DataFrame:
    """Return the deduplicated quarantined rows with their rejection ``reason``."""
    return _open_quarantine_table(store).read()


def start_progress_tracking(
    rows: DataFrame, output_dir: str, checkpoint_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of rows, loads and invalid rows per collection and UTC day of ``loaded_at``.

    There is no watermark, because each row must be counted once, on its own day, however late it arrives. The state
    holds a short key per row, so it is stored off-heap in RocksDB unless the session configures another provider.
    """
    daily_table = _open_progress_table(rows.sparkSession, output_dir)
    load_table = BucketedTable(
        rows.sparkSession, f"{output_dir}/loads", [*daily_table.keys, "load_id"]
    )
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("loaded_at") / SECONDS_PER_DAY).cast("int")
    )
    flagged_rows = rows.select(
        "row_no",
        "collection_name",
        "load_id",
        "loaded_at",
        utc_day.alias("load_day"),
        row_problem(rows.columns).isNotNull().alias("is_bad"),
        (null_to_empty("text_chunk") == "").alias("is_empty"),
    )
    # Streaming doesn't support distinct aggregations, so aggregate per load and roll up to days in each batch.
    load_totals = (
        flagged_rows.mapInArrow(_deduplicate_before_shuffle, flagged_rows.schema)
        .dropDuplicates(["row_no"])
        .groupBy(*load_table.keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_bad").alias("bad_rows"),
            F.count_if("is_empty").alias("empty_texts"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )

    def update_daily_totals(changed_loads: DataFrame) -> None:
        upserted = load_table.upsert(changed_loads)
        recent_loads = load_table.read().filter(
            F.col("load_day") >= upserted.agg(F.min("load_day")).first()[0]
        )
        daily_totals = recent_loads.groupBy(*daily_table.keys).agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("load_count"),
            F.sum("bad_rows").alias("bad_rows"),
            F.sum("empty_texts").alias("empty_texts"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        daily_table.upsert(
            daily_totals.join(
                upserted.select(*daily_table.keys).distinct(), daily_table.keys, "semi"
            )
        )

    with _prefer_rocksdb_state_store(rows.sparkSession):
        return for_each_batch(
            load_totals,
            update_daily_totals,
            checkpoint_dir,
            every,
            output_mode="update",
        )


def read_progress(spark: SparkSession, output_dir: str) -> DataFrame:
    return _open_progress_table(spark, output_dir).read()


@contextmanager
def _prefer_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to RocksDB. A query copies the session config at startup, so it can be restored on exit."""
    configured_provider = spark.conf.get(STATE_STORE_PROVIDER_CONF, None)
    spark.conf.set(STATE_STORE_PROVIDER_CONF, configured_provider or ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if configured_provider is None:
            spark.conf.unset(STATE_STORE_PROVIDER_CONF)


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``row_no`` to avoid skew, as streams only deduplicate after the shuffle."""
    for batch in batches:
        yield batch.take(np.unique(batch["row_no"].to_numpy(), return_index=True)[1])


def _open_quarantine_table(store: CollectionStore) -> BucketedTable:
    schema = f"{SCHEMAS['chunk_loads']}, reason string"
    return BucketedTable(
        store.spark,
        f"{store.path}/quarantine",
        ["row_no"],
        schema,
        bucket_by=[slice_index("row_no")],
    )


def _open_progress_table(spark: SparkSession, output_dir: str) -> BucketedTable:
    return BucketedTable(
        spark, f"{output_dir}/days", ["collection_name", "load_day"], PROGRESS_SCHEMA
    )
