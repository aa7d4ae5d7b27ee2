"""List and read files on the executors, so that the file listing is never collected to the driver.

Spark's built-in readers list files on the driver and skip hidden and empty ones. Here, tasks access storage
through pyarrow, which supports local mounts, HDFS, S3, GCS and Azure. Credentials come from the executors'
environment, not from Spark's Hadoop configuration; pass ``connect`` to customize the connection.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chunkwell.runtime import truncate_lineage
from chunkwell.sources.files import HadoopPath

URI_ROOT_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?/"
LOCAL_ROOT = "file:/"

LISTING_SCHEMA = pa.schema(
    dict(path=pa.string(), length=pa.int64(), micros=pa.int64(), is_folder=pa.bool_())
)
ENTRIES_PER_BATCH = 10_000

BYTES_PER_BATCH = 16 << 20
BYTES_PER_TASK = 128 << 20

# Maps a root URI, such as ``s3a://bucket/``, to its file system and the root's path within that file system.
FileSystemConnector = Callable[[str], tuple[fs.FileSystem, str]]


def connect_by_scheme(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", root))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the format Spark uses."""
    return (
        path.rstrip("/")
        if re.match(r"\w+://[^/]", path)
        else HadoopPath(spark, path).path
    )


def list_files(
    spark: SparkSession,
    folder: str,
    *,
    recursive: bool = True,
    connect: FileSystemConnector = connect_by_scheme,
) -> DataFrame:
    """List the ``path``, ``length`` and ``modified_at`` of all files under ``folder``, including hidden and empty ones.

    The traversal is breadth-first, with each level's directories distributed across tasks. No file is opened,
    and directory symlinks are not followed. A missing ``folder`` fails the job instead of being treated as empty.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_connect = cache(connect)
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for entries in batched(
            (entry for path in paths for entry in _entries(path, cached_connect)),
            ENTRIES_PER_BATCH,
        ):
            yield pa.record_batch(list(zip(*entries)), schema=LISTING_SCHEMA)

    pending = spark.range(1, numPartitions=1).select(
        F.lit(qualify_path(spark, folder)).alias("path")
    )
    file_dfs = []
    while True:
        level_entries = truncate_lineage(
            pending.mapInArrow(list_folders, from_arrow_schema(LISTING_SCHEMA))
        )
        file_dfs.append(level_entries.where(~F.col("is_folder")))
        subfolders = level_entries.where("is_folder").select("path")
        if not recursive or not (num_subfolders := subfolders.count()):
            files = reduce(DataFrame.union, file_dfs)
            return files.select(
                "path", "length", F.timestamp_micros("micros").alias("modified_at")
            )
        pending = subfolders.repartition(
            min(num_subfolders, spark.sparkContext.defaultParallelism), "path"
        )


def read_files(
    listing: DataFrame, connect: FileSystemConnector = connect_by_scheme
) -> DataFrame:
    """Return the ``path``, ``length`` and ``content`` of the listed files. Content is null if a file is missing."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_connect = cache(connect)
        for batch in batches:
            start, contents, buffered_bytes = 0, [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                contents.append(_content(path, cached_connect))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                    yield batch[start:end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    start, contents, buffered_bytes = end, [], 0

    num_files, total_bytes = listing.agg(F.count("*"), F.sum("length")).first()
    num_cores = listing.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil((total_bytes or 0) / BYTES_PER_TASK), min(num_files, num_cores), 1
    )
    repartitioned = listing.select("path", "length").repartition(num_partitions, "path")
    return repartitioned.mapInArrow(
        read_batches, "path string, length long, content binary"
    )


def _entries(folder: str, connect: FileSystemConnector) -> Iterator[tuple]:
    prefix = folder.rstrip("/") + "/"
    if not prefix.startswith(LOCAL_ROOT):
        filesystem, fs_path = _resolve_path(prefix, connect)
        for entry in filesystem.get_file_info(fs.FileSelector(fs_path)):
            yield prefix + entry.base_name, entry.size, (
                entry.mtime_ns or 0
            ) // 1_000, not entry.is_file
        return
    # Unlike pyarrow, os.scandir yields entries lazily, so it scales to very large directories.
    with os.scandir(prefix.removeprefix("file:").encode()) as entries:
        for entry in entries:
            stat, name = entry.stat(follow_symlinks=entry.is_file()), entry.name.decode(
                errors="replace"
            )
            yield prefix + name, stat.st_size, stat.st_mtime_ns // 1_000, entry.is_dir(
                follow_symlinks=False
            )


def _content(path: str, connect: FileSystemConnector) -> bytes | None:
    filesystem, fs_path = _resolve_path(path, connect)
    try:
        with filesystem.open_input_file(fs_path) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def _resolve_path(path: str, connect: FileSystemConnector) -> tuple[fs.FileSystem, str]:
    root = re.match(URI_ROOT_PATTERN, path)[0]
    filesystem, root_path = connect(root)
    return filesystem, f"{root_path.rstrip('/')}/{path.removeprefix(root)}"
