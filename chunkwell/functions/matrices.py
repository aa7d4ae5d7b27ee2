"""NumPy views of Arrow batches for vectorized computation inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distances are compared as integer multiples of 1e-6 so that floating-point noise cannot reorder hits.
TICKS_PER_UNIT = 1_000_000

# Scores are computed in blocks of about this many pairs so that each block fits in the CPU cache.
BLOCK_PAIRS = 1 << 19
BLOCK_ROW_LIMITS = (128, 2_048)

PACKED_FLOAT = np.dtype("<f4")


def as_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def cast_large_strings(table: pa.Table) -> pa.Table:
    """Cast ``large_string`` columns to ``string``.

    Spark may pass large strings to ``applyInArrow``, but only accepts regular strings in its output.
    """
    fields = [
        field.with_type(pa.string()) if field.type == pa.large_string() else field
        for field in table.schema
    ]
    return table if fields == list(table.schema) else table.cast(pa.schema(fields))


def extract_valid_vectors(
    column: pa.Array | pa.ChunkedArray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and the matrix of the vectors with exactly ``dimension`` elements, all finite.

    The column may hold numeric lists or binary vectors produced by ``pack_vectors``.
    """
    sizes, values = _flatten_vectors(as_array(column))
    size_mask = sizes == dimension
    matrix = (
        values if size_mask.all() else values[np.repeat(size_mask, sizes)]
    ).reshape(-1, dimension)
    indices = np.flatnonzero(size_mask)
    finite_mask = np.isfinite(matrix).all(axis=1)
    return (
        (indices, matrix)
        if finite_mask.all()
        else (indices[finite_mask], matrix[finite_mask])
    )


def normalize_rows(matrix: np.ndarray | Sequence[np.ndarray]) -> np.ndarray:
    """Return a float64 copy with every row L2-normalized. Zero rows stay zero."""
    rows = np.array(matrix, dtype=np.float64)
    norms = np.sqrt(np.vecdot(rows, rows))
    rows /= np.where(norms > 0, norms, 1.0)[:, None]
    return rows


def to_list_array(matrix: np.ndarray, dtype: type = np.float32) -> pa.ListArray:
    num_rows, width = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, np.ascontiguousarray(matrix, dtype=dtype).ravel()
    )


def pack_vectors(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row as float32 bytes. Spark copies binary values in bulk, but arrays element by element."""
    num_rows, width = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * (width * PACKED_FLOAT.itemsize)
    data = np.ascontiguousarray(matrix, dtype=PACKED_FLOAT)
    return pa.Array.from_buffers(
        pa.binary(), num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def iter_similarity_blocks(
    rows: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice of each block of ``rows`` and its cosine similarities to all ``columns``."""
    right = normalize_rows(columns).T
    for row_slice in slabs(len(rows), len(columns)):
        yield row_slice, normalize_rows(rows[row_slice]) @ right


def slabs(height: int, width: int) -> Iterator[slice]:
    """Return the row slices that split a ``height`` by ``width`` score matrix into blocks."""
    step = int(np.clip(BLOCK_PAIRS // width, *BLOCK_ROW_LIMITS))
    return (slice(start, start + step) for start in range(0, height, step))


def paired_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise cosine similarity of ``left`` and ``right``, or 0 where either row is zero."""
    left = np.asarray(left, dtype=np.float64)
    right = np.asarray(right, dtype=np.float64)
    norm_product = np.sqrt(np.vecdot(left, left) * np.vecdot(right, right))
    return np.vecdot(left, right) / np.where(norm_product > 0, norm_product, 1.0)


def distance_ticks(similarity: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to cosine distance in units of 1e-6, rounded half up."""
    ticks = similarity * -float(TICKS_PER_UNIT)
    ticks += TICKS_PER_UNIT + 0.5
    return np.floor(ticks, out=ticks)


def rounded_distance(similarity: np.ndarray) -> np.ndarray:
    return distance_ticks(similarity) / TICKS_PER_UNIT


def factorize(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode a column as integer codes in order of first appearance. Null gets its own code."""
    return as_array(column).dictionary_encode(null_encoding="encode").indices.to_numpy()


def factorize_jointly(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode two columns with a shared dictionary so that they can be compared as integers."""
    codes = factorize(
        pa.concat_arrays([as_array(left), as_array(right).cast(left.type)])
    )
    return codes[: len(left)], codes[len(left) :]


def run_starts(codes: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal codes."""
    return np.flatnonzero(np.diff(codes, prepend=-1))


def argsort_by_keys(
    table: pa.Table, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices that group the table by ``keys``, and the start offset of each group."""
    codes = np.zeros(table.num_rows, dtype=np.int64)
    for key in keys:
        codes = np.unique(
            codes * table.num_rows + factorize(table[key]), return_inverse=True
        )[1]
    order = np.argsort(codes, kind="stable")
    return order, run_starts(codes[order])


def _flatten_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each vector and a flat array of all elements. Null elements become NaN."""
    if pa.types.is_list(vectors.type):
        return vectors.value_lengths().fill_null(
            0
        ).to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = pc.binary_length(vectors).fill_null(0).to_numpy() // PACKED_FLOAT.itemsize
    return sizes, np.frombuffer(
        b"".join(vectors.drop_null().to_pylist()), dtype=PACKED_FLOAT
    )
