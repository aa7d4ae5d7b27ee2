"""Retention: find obsolete files left by reruns, upserts and failed writes. This module deletes nothing."""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.operators.skew import lookup_join
from chunkwell.runtime import truncate_lineage
from chunkwell.sources.bucketed import BucketedTable
from chunkwell.sources.chunk_folder import ChunkFolder
from chunkwell.sources.listing import list_files

# Paths written by this library. Group 1 is the unit of output from a single write; group 2 identifies its table.
TABLE_PATH_PATTERN = r"\A((.*)/(?:rows-[0-9a-f]{32}(?:/_bucket=\d+)?(?=/)|_versions/\d{12}\.json(?:\.[0-9a-f]{32}\.draft)?\z))"
CHUNK_RUN_PATTERN = r"\A((.*/_[^/]+\.runs)/\d{12}-[0-9a-f]{32}/(?:old|new))/"

GRACE_PERIOD = timedelta(days=1)


def find_obsolete_files(
    spark: SparkSession, folder: str, grace_period: timedelta = GRACE_PERIOD
) -> DataFrame:
    """List this library's files under ``folder`` that no current table, collection or index references.

    Files from other writers are never listed. Anything written within ``grace_period`` is also excluded, as
    it may belong to an in-progress write. Jobs that started reading a table before its latest write may
    still need the listed files, so delete them only after those jobs have finished.

    Returns:
        ``path``, ``size_bytes``, ``modified_at``, the ``table`` that the file belonged to, and its ``kind``:
        'replaced_chunks', 'unfinished_chunks', 'unused_rows' or 'unused_pointer'.
    """
    # Local file systems write a hidden .crc checksum next to each file. Classify it the same as its data file.
    data_path = F.regexp_replace("path", r"/\.([^/]+)\.crc\z", "/$1")
    is_run = data_path.rlike(CHUNK_RUN_PATTERN)
    part = F.col("part")
    run_path, runs_dir = (
        F.regexp_extract(data_path, CHUNK_RUN_PATTERN, group) for group in (1, 2)
    )
    part_path, table_dir = (
        F.regexp_extract(data_path, TABLE_PATH_PATTERN, group) for group in (1, 2)
    )
    all_files = list_files(spark, folder).withColumns(
        {
            "is_run": is_run,
            "part": F.when(is_run, run_path).otherwise(part_path),
            "table": F.when(
                is_run, F.regexp_replace(runs_dir, r"/_([^/]+)\.runs\z", "/$1")
            ).otherwise(table_dir),
        }
    )
    managed_files = truncate_lineage(all_files.filter(part != ""))

    # Read table state after listing the files, so that anything committed in between counts as in use.
    active_paths = set()
    for is_chunk_table, table in (
        managed_files.select("is_run", "table").distinct().collect()
    ):
        active_paths |= _paths_in_use(spark, table, is_chunk_table)
    recent_parts = (
        managed_files.filter(
            F.col("modified_at") > F.current_timestamp() - F.lit(grace_period)
        )
        .select("part")
        .distinct()
    )
    retained_parts = truncate_lineage(
        recent_parts.union(
            spark.createDataFrame(
                pa.table({"part": pa.array(active_paths, pa.string())})
            )
        )
    )
    kind = (
        F.when(
            F.col("is_run"),
            F.when(part.endswith("/old"), "replaced_chunks").otherwise(
                "unfinished_chunks"
            ),
        )
        .when(part.rlike(r"\.(json|draft)\z"), "unused_pointer")
        .otherwise("unused_rows")
    )
    obsolete_files = lookup_join(
        managed_files, retained_parts.distinct(), ["part"], "anti", spread_by=["path"]
    )
    return obsolete_files.select(
        "path",
        F.col("length").alias("size_bytes"),
        "modified_at",
        "table",
        kind.alias("kind"),
    )


def _paths_in_use(spark: SparkSession, table: str, is_chunk_table: bool) -> set[str]:
    return (
        {ChunkFolder(spark, table).location().path}
        if is_chunk_table
        else BucketedTable(spark, table).paths_in_use()
    )
