"""Dimensionality reduction by truncated SVD, without mean centring."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.functions.matrices import (
    to_list_array,
    normalize_rows,
    extract_valid_vectors,
)
from chunkwell.functions.vectors import is_valid_vector
from chunkwell.operators.vector_sums import merge_partial_sums
from chunkwell.settings import EMBEDDING_DIM

REDUCED_DIMENSION = 64


@dataclass(frozen=True, eq=False)
class Projection:
    """A projection onto orthonormal ``directions``, one per row, in order of decreasing singular value."""

    directions: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        size: int = REDUCED_DIMENSION,
        dimension: int = EMBEDDING_DIM,
    ) -> Projection:
        """Fit the top ``size`` singular directions of the normalized vectors in a single scan.

        Tasks sum the vectors' outer products, so only the Gram matrix is collected to the driver.
        """
        if not 1 <= size <= dimension:
            raise ValueError(f"size must lie between 1 and {dimension}, got {size}")

        def sum_outer_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_gram = np.zeros((dimension, dimension))
            for batch in batches:
                unit_vectors = normalize_rows(
                    extract_valid_vectors(batch["embedding"], dimension)[1]
                )
                partial_gram += unit_vectors.T @ unit_vectors
            if partial_gram.any():
                yield pa.record_batch(
                    {
                        "row": np.arange(dimension),
                        "total": to_list_array(partial_gram, np.float64),
                    }
                )

        partial_sums = vectors.select("embedding").mapInArrow(
            sum_outer_products, "row bigint, total array<double>"
        )
        rows = merge_partial_sums(partial_sums, ["row"]).toArrow()
        gram = np.zeros((dimension, dimension))
        gram[rows["row"].to_numpy()] = extract_valid_vectors(rows["total"], dimension)[
            1
        ]
        directions = np.linalg.eigh(gram)[1].T[::-1][:size]
        # An eigenvector's sign is arbitrary; make its largest-magnitude element positive for reproducibility.
        signs = np.sign(directions[np.arange(size), np.abs(directions).argmax(axis=1)])
        return cls(directions * signs[:, None])

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Replace each valid ``embedding`` with its ``reduced`` coordinates and their squared norm (``retained``)."""
        directions = self.directions
        dimension = directions.shape[1]

        @F.arrow_udf("reduced array<float>, retained double")
        def project(embeddings: pa.Array) -> pa.Array:
            reduced = (
                normalize_rows(extract_valid_vectors(embeddings, dimension)[1])
                @ directions.T
            )
            retained = np.vecdot(reduced, reduced).clip(0, 1)
            return pa.StructArray.from_arrays(
                [to_list_array(reduced), retained], ["reduced", "retained"]
            )

        projected = vectors.filter(is_valid_vector("embedding", dimension)).withColumn(
            "_projected", project("embedding")
        )
        return projected.select(*vectors.drop("embedding").columns, "_projected.*")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        columns = {
            "place": np.arange(len(self.directions)),
            "direction": to_list_array(self.directions, np.float64),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    @classmethod
    def from_frame(cls, df: DataFrame) -> Projection:
        return cls(np.array(df.toArrow().sort_by("place")["direction"].to_pylist()))
