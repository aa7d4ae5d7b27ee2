"""Spark runtime helpers: session configuration, shared scratch storage and size limits."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from enum import Enum

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from chunkwell.sources.files import HadoopPath, escape_glob

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 32


class Limit(Enum):
    """Size thresholds at which operators switch strategy. Each is a session config; none affects exact results."""

    BROADCAST_BYTES = ("spark.chunkwell.broadcastBytes", 64 << 20)
    BROADCAST_HITS = ("spark.chunkwell.broadcastHits", 500_000)
    TILE_VECTORS = ("spark.chunkwell.tileVectors", 4_096)
    TASK_ROWS = ("spark.chunkwell.taskRows", 100_000)
    BUCKET_BYTES = ("spark.chunkwell.bucketBytes", 256 << 20)

    def __init__(self, setting: str, default: int) -> None:
        self.setting = setting
        self.default = default

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


def session_builder(app_name: str = "chunkwell") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The caller or spark-submit sets the master."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


@contextmanager
def limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Cap the Arrow batch size for jobs run in this context, unless the session already configures one.

    A Python worker holds several copies of each batch in memory, even if it processes the batch in small slices.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_CONF)


def is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, configured by ``spark.checkpoint.dir``.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="chunkwell-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def create_work_dir(spark: SparkSession, label: str) -> str:
    """Create a unique subdirectory of the scratch directory that is deleted when the application exits."""
    return (
        HadoopPath(spark, get_scratch_dir(spark))
        .new_scratch_child(f"{label}-{uuid.uuid4().hex}")
        .path
    )


def truncate_lineage(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, so it is computed once and survives executor loss."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame, label: str) -> DataFrame:
    """Materialize ``frame`` like ``truncate_lineage``, but as Parquet for compact storage and column pruning."""
    path = f"{create_work_dir(frame.sparkSession, label)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))


def estimate_size_bytes(frame: DataFrame) -> int:
    """Estimate the in-memory size of ``frame`` as a hash table. Triggers one Spark job."""
    row_bytes = _estimate_struct_bytes(frame, frame.schema) + _ROW_OVERHEAD_BYTES
    return frame.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(frame: DataFrame) -> bool:
    return estimate_size_bytes(frame) <= Limit.BROADCAST_BYTES.of(frame.sparkSession)


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``frame`` is within the limit; otherwise its joins shuffle."""
    return F.broadcast(frame) if fits_broadcast(frame) else frame


def collect_if_small(vectors: DataFrame, dimension: int) -> pa.Table | None:
    """Collect ``vectors`` to Arrow, or return None if too large to broadcast. A row limit bounds the fetch."""
    max_bytes = Limit.BROADCAST_BYTES.of(vectors.sparkSession)
    max_rows = max_bytes // (4 * dimension + _ROW_OVERHEAD_BYTES)
    table = vectors.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows and table.nbytes <= max_bytes else None


def _estimate_struct_bytes(parent: DataFrame | Column, schema: StructType) -> Column:
    return sum(
        (_estimate_value_bytes(parent[field.name], field.dataType) for field in schema),
        F.lit(0).cast("long"),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return slot_bytes + _estimate_struct_bytes(value, data_type)
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType):
        total_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(total_bytes, slot_bytes)
    if isinstance(data_type, AtomicType):
        return slot_bytes
    raise TypeError(f"cannot measure a value of type {data_type.simpleString()}")
