"""PCA whitening: project embeddings onto their leading principal components, each scaled to unit variance.

Each partition updates an eigendecomposition incrementally as it streams its rows, and tasks merge those
spectra with further rank-one updates. A second pass projects the rows onto the leading eigenvectors,
and a Rayleigh-Ritz step within that subspace removes the rounding error accumulated by the updates.
No vectors are shuffled, and each task holds only a few d x d matrices for vectors of dimension d.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwell.functions.matrices import to_list_array
from chunkwell.llm.frames import deduplicate_by_key
from chunkwell.llm.kernels.spectra import Spectrum
from chunkwell.llm.vectors import (
    most_common_dimension,
    aggregate_vectors,
    is_finite,
    stack_vectors,
    compute_moments,
    deduplicate_by_vec_id,
)

COMPONENTS = 32

# Extra dimensions in the Rayleigh-Ritz subspace, so that the trailing components can be refined too.
OVERSAMPLING_COMPONENTS = 8

# A variance below this fraction of the largest is rounding noise, which whitening would amplify.
MIN_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """A whitening transform fitted on ``count`` vectors.

    The columns of ``axes`` are unit eigenvectors, sorted by ``variances`` in descending order.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def explained(self) -> np.ndarray:
        """Return the explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ (self.axes / np.sqrt(self.variances))


def fit_whitening(vectors: DataFrame, n_components: int = COMPONENTS) -> Whitening:
    """Fit the top ``n_components`` of the population covariance over all rows of ``vec_id`` and ``embedding``.

    Vectors are excluded if they are null or empty, contain a null or non-finite value, or do not have the most
    common dimension. Rows with a null id are ignored, and duplicate ids count once; identical vectors with
    different ids all count. Zero-variance directions are dropped, so few or identical vectors yield fewer
    components and an empty input yields none. Repeated eigenvalues get an arbitrary orthonormal basis of their
    eigenspace, and each axis is signed so that its largest-magnitude entry is positive.
    """
    if n_components < 1:
        raise ValueError(f"at least one component is needed, got {n_components}")
    finite_vectors = deduplicate_by_vec_id(vectors).filter(is_finite())
    valid_vectors = finite_vectors.filter(
        F.size("embedding") == most_common_dimension(finite_vectors)
    )
    if (spectrum := incremental_spectrum(valid_vectors)) is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    top_eigenvectors = spectrum.vectors[:, ::-1][
        :, : n_components + OVERSAMPLING_COMPONENTS
    ]
    variances, axes = rayleigh_ritz(valid_vectors, spectrum.mean, top_eigenvectors)
    rank = min(n_components, np.count_nonzero(variances > MIN_VARIANCE * variances[0]))
    axes = axes[:, :rank] * np.sign(
        axes[np.abs(axes[:, :rank]).argmax(axis=0), np.arange(rank)]
    )
    return Whitening(
        spectrum.count,
        spectrum.mean,
        axes,
        variances[:rank],
        spectrum.values.sum() / spectrum.count,
    )


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """Return the deduplicated rows with a finite vector of the fitted dimension, adding a ``whitened`` column."""
    whitening_broadcast = vectors.sparkSession.sparkContext.broadcast(tuple(whitening))

    @F.arrow_udf("array<double>")
    def apply_whitening(embeddings: pa.Array) -> pa.Array:
        return to_list_array(
            Whitening(*whitening_broadcast.value).apply(stack_vectors(embeddings)),
            np.float64,
        )

    is_valid = is_finite() & (F.size("embedding") == len(whitening.mean))
    # Mark the UDF nondeterministic, or Spark may re-evaluate it for a filter on its result, ahead of the filter here.
    whiten_udf = apply_whitening.asNondeterministic()
    return (
        deduplicate_by_key(vectors, "vec_id", "embedding")
        .filter(is_valid)
        .withColumn("whitened", whiten_udf("embedding"))
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity, or 0 if empty."""
    moments = compute_moments(
        whitened.select(F.col("whitened").alias("embedding")), lambda rows: rows
    )
    return (
        0.0
        if moments is None
        else float(
            np.abs(moments.covariance - np.eye(len(moments.mean))).max(initial=0)
        )
    )


def incremental_spectrum(vectors: DataFrame) -> Spectrum | None:
    """Compute the full spectrum of finite vectors of equal dimension in a single pass."""

    def summarize(batches: Iterator[np.ndarray]) -> np.ndarray:
        first = next(batches)
        return (
            Spectrum.empty(first[0]).with_batches(chain([first], batches)).to_matrix()
        )

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            Spectrum.from_matrix(left).merged(Spectrum.from_matrix(right)).to_matrix()
        )

    summary = aggregate_vectors(vectors, summarize, merge)
    return None if summary is None else Spectrum.from_matrix(summary)


def rayleigh_ritz(
    vectors: DataFrame, mean: np.ndarray, subspace: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the variances and principal axes within the column span of ``subspace`` in one pass, largest first."""
    basis = np.linalg.qr(subspace).Q
    basis_broadcast = vectors.sparkSession.sparkContext.broadcast(basis)
    variances, rotation = np.linalg.eigh(
        compute_moments(
            vectors, lambda rows: (rows - mean) @ basis_broadcast.value
        ).covariance
    )
    return variances[::-1], basis @ rotation[:, ::-1]
