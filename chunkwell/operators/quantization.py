"""Block-wise int8 vector quantization: one signed byte per element and one scale byte per 24 elements.

A vector of 384 floats becomes 400 bytes. Only direction is preserved, which is all cosine distance needs.
Scaling each block separately prevents one outlier from reducing the precision of the whole vector.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwell.functions.matrices import as_array, extract_valid_vectors
from chunkwell.functions.vectors import is_valid_vector
from chunkwell.operators.nearest import nearest
from chunkwell.settings import EMBEDDING_DIM, RECORD_KEY, TOP_K

RUN_LENGTH = 24


def encode_vectors(matrix: np.ndarray) -> np.ndarray:
    """Encode each vector as a row of bytes: the quantized elements followed by the per-block scales."""
    dimension = matrix.shape[1]
    max_abs = np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1.0) * 255
    scales = np.ceil(
        np.maximum.reduceat(np.abs(scaled), np.arange(0, dimension, RUN_LENGTH), axis=1)
    ).clip(1, 255)
    scaled *= (127 / scales).repeat(RUN_LENGTH, axis=1)[:, :dimension]
    return np.hstack(
        [np.rint(scaled).astype(np.int8).view(np.uint8), scales.astype(np.uint8)]
    )


def decode_vectors(codes: np.ndarray, dimension: int) -> np.ndarray:
    """Dequantize ``codes`` into vectors that closely match the originals in direction, but not in magnitude."""
    scales = codes[:, dimension:].repeat(RUN_LENGTH, axis=1)[:, :dimension]
    return codes[:, :dimension].view(np.int8).astype(np.float32) * scales


def quantize(records: DataFrame, dimension: int = EMBEDDING_DIM) -> DataFrame:
    """Return the key and quantized ``codes`` of every record with a valid embedding."""

    @F.arrow_udf("binary")
    def encode_udf(column: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, encode_vectors(extract_valid_vectors(column, dimension)[1])),
            pa.binary(),
        )

    return records.filter(is_valid_vector("embedding", dimension)).select(
        *RECORD_KEY, encode_udf("embedding").alias("codes")
    )


def nearest_quantized(
    queries: DataFrame,
    quantized: DataFrame,
    query_key: Sequence[str],
    k: int = TOP_K,
    dimension: int = EMBEDDING_DIM,
) -> DataFrame:
    """Return each query's ``k`` nearest records by ``estimated_distance``, using only their quantized codes."""
    hits = nearest(
        queries,
        quantized.withColumnRenamed("codes", "embedding"),
        query_key=query_key,
        record_key=RECORD_KEY,
        k=k,
        dimension=dimension,
        read_records=partial(_read_codes, dimension=dimension),
    )
    return hits.select(
        *query_key, "rank", *RECORD_KEY, F.col("distance").alias("estimated_distance")
    )


def _read_codes(
    column: pa.ChunkedArray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    values = as_array(column)
    code_size = dimension + len(range(0, dimension, RUN_LENGTH))
    codes = np.frombuffer(
        b"".join(values.drop_null().to_pylist()), dtype=np.uint8
    ).reshape(-1, code_size)
    return np.flatnonzero(values.is_valid()), decode_vectors(codes, dimension)
