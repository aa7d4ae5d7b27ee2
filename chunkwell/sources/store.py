"""Named collections of records with embeddings, stored as Parquet under one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.runtime import broadcast_if_small, limit_arrow_batch_size
from chunkwell.settings import METRIC, RECORD_KEY
from chunkwell.sources.bucketed import BucketedTable
from chunkwell.sources.tables import RECORD_SCHEMA

# Identifies the load and source row that wrote a record. Null if unknown.
LINEAGE_SCHEMA = "load_id bigint, loaded_at timestamp, row_no bigint"

# The trailing digits of a record id. The remaining prefix identifies a paper, or 1,000 chunks of a very large one.
CHUNK_SUFFIX_PATTERN = r"\d{1,3}\z"


class EncoderMismatchError(ValueError):
    """Raised when an encoder differs from the store's, as vectors from different encoders are not comparable."""


class CollectionStore:
    """A vector store that keeps all collections in one table, so a job over thousands of them needs only one scan.

    A collection is created when it is first opened or written to. Any string is a valid name, and names
    are matched exactly. Records are upserted by id and only deleted explicitly.
    They are bucketed by collection and paper, so upserting one paper rewrites one bucket.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._records = BucketedTable(
            spark,
            f"{path}/records",
            RECORD_KEY,
            f"{RECORD_SCHEMA}, {LINEAGE_SCHEMA}",
            bucket_by=[
                "collection_name",
                F.regexp_replace("id", CHUNK_SUFFIX_PATTERN, ""),
            ],
            sort_by=["collection_name"],
        )
        self._catalog = BucketedTable(
            spark,
            f"{path}/collections",
            ["collection_name"],
            "collection_name string, metric string",
        )

    @classmethod
    def starting_from(
        cls, spark: SparkSession, path: str, records_path: str
    ) -> CollectionStore:
        """Create a store seeded from an existing Parquet table. The source table is never modified."""
        store = cls(spark, path)
        store._records.adopt(records_path, metric=METRIC)
        return store

    def records(self, collection_name: str | None = None) -> DataFrame:
        """Return a snapshot of the records in one or all collections. Later writes don't affect the result."""
        records = self._records.read()
        return (
            records
            if collection_name is None
            else records.filter(F.col("collection_name") == collection_name)
        )

    def get(self, keys: DataFrame) -> DataFrame:
        """Return the records matching ``keys``. Only their buckets are read, and a small key set is broadcast."""
        return self._records.read(near=keys).join(
            broadcast_if_small(keys.select(*RECORD_KEY)), RECORD_KEY, "semi"
        )

    def open_collection(self, name: str) -> DataFrame:
        """Return the records of a collection, creating an empty one if it does not exist."""
        self.open_collections(
            self.spark.range(1, numPartitions=1).select(
                F.lit(name).alias("collection_name")
            )
        )
        return self.records(name)

    def open_collections(self, names: DataFrame) -> None:
        """Register each ``collection_name`` and its metric in the catalog. Existing entries are left unchanged."""
        new_collections = (
            names.select("collection_name")
            .distinct()
            .withColumn("metric", F.lit(METRIC))
        )
        if self._catalog.exists():
            new_collections = new_collections.join(
                self._catalog.read(), "collection_name", "anti"
            )
            if new_collections.isEmpty():
                return
        self._catalog.upsert(new_collections)

    def collections(self) -> DataFrame:
        """Return all collections, including empty ones, with their ``metric`` and ``record_count``."""
        record_flags = self.records().select(
            "collection_name", F.lit(True).alias("is_record")
        )
        return (
            self._catalog.read()
            .unionByName(record_flags, allowMissingColumns=True)
            .groupBy("collection_name")
            .agg(
                F.coalesce(F.max("metric"), F.lit(METRIC)).alias("metric"),
                F.count("is_record").alias("record_count"),
            )
        )

    def check_encoder(self, encoder_name: str) -> None:
        """Raise ``EncoderMismatchError`` if a different encoder is recorded for the stored vectors."""
        stored_encoder = self._records.properties().get("encoder")
        if stored_encoder not in (None, encoder_name):
            raise EncoderMismatchError(
                f"{self.path} holds vectors of encoder {stored_encoder}, not {encoder_name}"
            )

    def upsert(
        self,
        records: DataFrame,
        encoder_name: str | None = None,
        *,
        removed: DataFrame | None = None,
        note: dict | None = None,
        counters: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert records by collection and id, overwriting all columns on a match, and return the written rows.

        Ids in ``records`` must be unique within each collection. Missing collections are created by the write.
        The keys in ``removed`` are deleted in the same commit, which also stores the ``note`` metadata and
        ``counters``. Each file is sorted by collection, so a single-collection scan skips most Parquet pages.
        """
        properties = {"metric": METRIC, "note": note, "revision": self.revision() + 1}
        if encoder_name is not None:
            self.check_encoder(encoder_name)
            properties["encoder"] = encoder_name
        companion_fn = None if counters is None else lambda written: counters
        # Embedding is lazy, so this write is what sends the Arrow batches of text to the encoder.
        with limit_arrow_batch_size(records.sparkSession):
            return self._records.upsert(records, companion_fn, removed, **properties)

    def revision(self) -> int:
        """Return the number of writes that have modified the records."""
        return self._records.properties().get("revision", 0)

    def note(self) -> dict:
        """Return the state the last writer saved for its next run. Other writes clear it, as they may invalidate it."""
        return self._records.properties().get("note") or {}

    def unfinished_load(self) -> dict | None:
        return self.note().get("unfinished_load")

    def counters(self) -> DataFrame | None:
        """Return the counters table committed with the last write's ``note``, if any."""
        return self._records.companion()

    def switch_encoder(self, records: DataFrame, encoder_name: str) -> DataFrame:
        """Atomically replace all records with versions re-embedded by another encoder."""
        properties = {
            "encoder": encoder_name,
            "note": None,
            "revision": self.revision() + 1,
        }
        with limit_arrow_batch_size(records.sparkSession):
            return self._records.replace(records, metric=METRIC, **properties)

    def compact(self) -> None:
        """Compact the small files left by upserts and adjust the bucket count to the table size."""
        self._records.compact()
