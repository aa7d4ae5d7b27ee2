"""Copy-on-write replace and upsert on plain Parquet.

Rows are hash-partitioned into buckets. An upsert runs an anti join and a union over only the affected
buckets and writes the result to a new directory. A manifest file, committed after the write succeeds,
maps each bucket to its directory, so a failed job leaves the table unchanged and a read is a plain scan.
Assumes a single writer. Superseded directories are not deleted; ``jobs.retention`` lists them.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chunkwell.runtime import Limit, estimate_size_bytes
from chunkwell.sources.files import HadoopPath, escape_glob

BUCKET_COLUMN = "_bucket"

# Embedding values rarely repeat, so dictionary encoding them only adds overhead.
# Every upsert rewrites its buckets and retains the old files, so stronger compression is worth the cost.
PARQUET_OPTIONS = {
    "parquet.enable.dictionary#embedding.list.element": "false",
    "compression": "zstd",
}

# zstd compresses up to about twice as well as the default codec. Scale sizes so buckets don't hold more rows.
COMPRESSION_RATIO = 2

# Without a shuffle, each task writes one file per bucket. Skip the shuffle only if files average at least this size.
MIN_FILE_BYTES = 1 << 20

# Derives a small companion table from the new rows. It is committed with them and is valid until the next write.
CompanionBuilder = Callable[[DataFrame], DataFrame]


class BucketedTable:
    """A hash-bucketed Parquet table whose buckets can be rewritten independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: str | None = None,
        *,
        bucket_by: Sequence[Column | str] = (),
        sort_by: Sequence[str] = (),
        options: dict[str, str] | None = None,
    ) -> None:
        """Configure a table bucketed by ``bucket_by`` (default: ``keys``), with files sorted by ``sort_by``.

        If no DDL ``schema`` is given, it is inferred from the data the table is created from.
        """
        self.spark = spark
        self.keys = list(keys)
        self._declared = StructType.fromDDL(schema) if schema else None
        self._bucket_by = list(bucket_by) or self.keys
        self._sort_by = list(sort_by)
        self._options = PARQUET_OPTIONS | (options or {})
        self._folder = HadoopPath(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        return self.bucket_count() > 0

    def bucket_count(self) -> int:
        return len(self._pointer()["buckets"])

    def properties(self) -> dict:
        return self._pointer()["properties"]

    def paths_in_use(self) -> set[str]:
        """Return the paths of the current manifest and the Parquet directories it references."""
        manifest = self._pointer()
        names = [
            *manifest["buckets"],
            manifest["companion"].get("folder"),
            _version_file_name(manifest["number"]),
        ]
        return {self._resolve(name) for name in names if name}

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot that stays valid after later writes, optionally pruned to the buckets ``near`` hashes to."""
        manifest = self._pointer()
        if not (bucket_dirs := manifest["buckets"]):
            if self._declared is None:
                raise FileNotFoundError(f"no table has been written at {self.path}")
            return self._read([], self._declared)
        selected_dirs = (
            bucket_dirs
            if near is None
            else [
                bucket_dirs[bucket] for bucket in self._touched(len(bucket_dirs), near)
            ]
        )
        return self._read(selected_dirs, StructType.fromJson(manifest["schema"]))

    def companion(self) -> DataFrame | None:
        entry = self._pointer()["companion"]
        return (
            self._read([entry["folder"]], StructType.fromJson(entry["schema"]))
            if entry
            else None
        )

    def adopt(self, parquet_path: str, **properties: object) -> None:
        """Register existing Parquet files as a new table. They are never modified; the first upsert copies them."""
        if self.exists():
            raise FileExistsError(f"{self.path} already holds a table")
        source = HadoopPath(self.spark, parquet_path)
        schema = (
            self._declared or self.spark.read.parquet(escape_glob(parquet_path)).schema
        )
        self._publish(
            self._pointer(), [source.path], source.size(), schema, None, properties
        )

    def replace(
        self,
        df: DataFrame,
        companion: CompanionBuilder | None = None,
        **properties: object,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows.

        Columns outside the table's schema are included in the result but are not part of the table.
        """
        manifest = self._pointer()
        schema = self._declared or df.schema
        staging_dir = self._write(df)
        size_bytes = self._size([staging_dir])
        bucket_dirs = [staging_dir]
        if (num_buckets := self._buckets_for(size_bytes)) > 1:
            staged_df = self._read([staging_dir], schema)
            empty_df = self._read([], schema)
            skip_shuffle = (
                size_bytes
                >= MIN_FILE_BYTES * num_buckets * staged_df.rdd.getNumPartitions()
            )
            no_shuffle_df, shuffle_df = (
                (staged_df, empty_df) if skip_shuffle else (empty_df, staged_df)
            )
            bucket_dirs = self._write_buckets(no_shuffle_df, shuffle_df, num_buckets)
            self._folder.child(staging_dir).remove_at_exit()
        written_df = self._read([staging_dir], df.schema)
        self._publish(
            manifest,
            bucket_dirs,
            size_bytes,
            schema,
            companion and companion(written_df),
            properties,
        )
        return written_df

    def upsert(
        self,
        df: DataFrame,
        companion: CompanionBuilder | None = None,
        removed: DataFrame | None = None,
        **properties: object,
    ) -> DataFrame:
        """Upsert ``df`` by key, delete the stored rows matching ``removed``, and return the upserted rows.

        If the keys do not determine ``bucket_by``, ``removed`` must also contain the rows being replaced.
        The whole table is rebucketed once upserts push its tracked size past twice the buckets' target capacity.
        """
        manifest = self._pointer()
        if not (bucket_dirs := manifest["buckets"]):
            return self.replace(df, companion, **properties)
        schema = StructType.fromJson(manifest["schema"])
        staging_dir = self._write(df)
        self._folder.child(staging_dir).remove_at_exit()
        new_df = self._read([staging_dir], schema)
        written_df = self._read([staging_dir], df.schema)
        changes_df = (
            new_df
            if removed is None
            else new_df.unionByName(removed, allowMissingColumns=True)
        )
        keys_df = changes_df.select(*self.keys)
        size_bytes = manifest["size"]
        if key_bytes := estimate_size_bytes(keys_df):
            size_bytes += self._size([staging_dir])
            if self._buckets_for(size_bytes) > 2 * len(bucket_dirs):
                size_bytes = self._size([*bucket_dirs, staging_dir])
                affected_buckets, num_buckets = set(range(len(bucket_dirs))), max(
                    self._buckets_for(size_bytes), len(bucket_dirs)
                )
            else:
                affected_buckets, num_buckets = self._touched(
                    len(bucket_dirs), changes_df
                ), len(bucket_dirs)
            keys_df = keys_df.hint(
                "broadcast"
                if key_bytes <= Limit.BROADCAST_BYTES.of(self.spark)
                else "merge"
            )
            retained_df = self._read(
                [bucket_dirs[bucket] for bucket in affected_buckets], schema
            ).join(keys_df, self.keys, "anti")
            unchanged_dirs = {
                bucket: data_dir
                for bucket, data_dir in enumerate(bucket_dirs)
                if bucket not in affected_buckets
            }
            bucket_dirs = [
                unchanged_dirs.get(*rewritten)
                for rewritten in enumerate(
                    self._write_buckets(retained_df, new_df, num_buckets)
                )
            ]
        self._publish(
            manifest,
            bucket_dirs,
            size_bytes,
            schema,
            companion and companion(written_df),
            properties,
        )
        return written_df

    def compact(self) -> None:
        """Rebucket the table according to its current size, writing few files per bucket."""
        manifest, df = self._pointer(), self.read()
        size_bytes = self._size(manifest["buckets"])
        num_buckets = self._buckets_for(size_bytes)
        bucket_dirs = self._write_buckets(
            df.limit(0), df if num_buckets > 1 else df.hint("rebalance"), num_buckets
        )
        self._publish(
            manifest, bucket_dirs, size_bytes, df.schema, self.companion(), {}
        )

    def _write_buckets(
        self, no_shuffle_df: DataFrame, shuffle_df: DataFrame, num_buckets: int
    ) -> list[str | None]:
        """Write both inputs and return each bucket's directory (None if empty). Only ``shuffle_df`` is shuffled."""
        if num_buckets == 1:
            return [self._write(no_shuffle_df.unionByName(shuffle_df))]
        no_shuffle_df, shuffle_df = (
            df.withColumn(BUCKET_COLUMN, self._bucket(num_buckets))
            for df in (no_shuffle_df, shuffle_df)
        )
        data_dir = self._write(
            no_shuffle_df.unionByName(shuffle_df.hint("rebalance", BUCKET_COLUMN)),
            BUCKET_COLUMN,
        )
        non_empty_buckets = _collect_bucket_ids(
            self._read([data_dir], shuffle_df.schema), F.col(BUCKET_COLUMN)
        )
        return [
            (
                f"{data_dir}/{BUCKET_COLUMN}={bucket}"
                if bucket in non_empty_buckets
                else None
            )
            for bucket in range(num_buckets)
        ]

    def _write(self, df: DataFrame, *partition_cols: str) -> str:
        data_dir = _generate_data_dir_name()
        sort_cols = [*partition_cols, *self._sort_by]
        sorted_df = df.sortWithinPartitions(*sort_cols) if sort_cols else df
        sorted_df.write.options(**self._options).partitionBy(*partition_cols).parquet(
            self._resolve(data_dir)
        )
        return data_dir

    def _read(self, data_dirs: Iterable[str | None], schema: StructType) -> DataFrame:
        if paths := [
            escape_glob(self._resolve(data_dir)) for data_dir in data_dirs if data_dir
        ]:
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), F.lit(num_buckets))

    def _touched(self, num_buckets: int, df: DataFrame) -> set[int]:
        return (
            _collect_bucket_ids(df, self._bucket(num_buckets))
            if num_buckets > 1
            else {0}
        )

    def _buckets_for(self, size_bytes: int) -> int:
        return (
            max(
                math.ceil(
                    size_bytes * COMPRESSION_RATIO / Limit.BUCKET_BYTES.of(self.spark)
                ),
                1,
            )
            if self._bucket_by
            else 1
        )

    def _size(self, data_dirs: Iterable[str | None]) -> int:
        return sum(
            HadoopPath(self.spark, self._resolve(data_dir)).size()
            for data_dir in data_dirs
            if data_dir
        )

    def _resolve(self, name: str) -> str:
        """Resolve ``name`` against the table path. Files registered by ``adopt`` are already fully qualified URIs."""
        return name if ":" in name else f"{self.path}/{name}"

    def _pointer(self) -> dict:
        latest_file = self._folder.last_match("_versions/*.json")
        return (
            json.loads(latest_file.read())
            if latest_file
            else {"number": 0, "buckets": [], "companion": {}, "properties": {}}
        )

    def _publish(
        self,
        previous_manifest: dict,
        bucket_dirs: list,
        size_bytes: int,
        schema: StructType,
        companion: DataFrame | None,
        properties: dict,
    ) -> None:
        manifest = {
            "number": previous_manifest["number"] + 1,
            "buckets": bucket_dirs,
            "size": size_bytes,
            "schema": schema.jsonValue(),
        }
        manifest |= {
            "properties": previous_manifest["properties"] | properties,
            "companion": {},
        }
        if companion is not None:
            manifest["companion"] = {
                "folder": _generate_data_dir_name(),
                "schema": companion.schema.jsonValue(),
            }
            companion.write.options(**PARQUET_OPTIONS).parquet(
                self._resolve(manifest["companion"]["folder"])
            )
        self._folder.child(_version_file_name(manifest["number"])).publish(
            json.dumps(manifest).encode()
        )


def _collect_bucket_ids(df: DataFrame, bucket_col: Column) -> set[int]:
    return {row[0] for row in df.select(bucket_col).distinct().collect()}


def _generate_data_dir_name() -> str:
    return f"rows-{uuid.uuid4().hex}"


def _version_file_name(version: int) -> str:
    return f"_versions/{version:012d}.json"
