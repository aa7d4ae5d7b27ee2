"""Incremental eigendecomposition of a scatter matrix using rank-one updates (Bunch et al., 1978).

The matrix is never materialized. Each update finds the new eigenvalues as the roots of a secular
equation and derives the new eigenvectors from those roots (Gu and Eisenstat, 1994).
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Couplings and gaps below this tolerance, relative to the largest eigenvalue, are within rounding error.
TOLERANCE = 8 * np.finfo(np.float64).eps

# Interpolation converges in about six iterations. This limit suffices even if every step falls back to bisection.
MAX_ITERATIONS = 200


class Spectrum(NamedTuple):
    """Row count, mean, and the ascending eigenvalues and matching eigenvectors of the centred scatter matrix."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, origin: np.ndarray) -> Spectrum:
        """Create an empty spectrum. An ``origin`` close to the data keeps a large common offset out of the sums."""
        return cls(0, origin, np.zeros(len(origin)), np.eye(len(origin)))

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> Spectrum:
        return cls(int(matrix[0, 0]), matrix[1], matrix[2], matrix[3:])

    def to_matrix(self) -> np.ndarray:
        return np.vstack(
            [
                np.full(len(self.mean), float(self.count)),
                self.mean,
                self.values,
                self.vectors,
            ]
        )

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        return self.with_batches([rows])

    def with_batches(self, batches: Iterable[np.ndarray]) -> Spectrum:
        """Return the spectrum updated with the given batches of rows.

        Each row adds one rank-one term: its weighted deviation from the mean of all preceding rows. For
        dimension d, QR decomposition compresses more than d terms into d without changing their scatter.
        Applying a term costs O(d^3), so terms are buffered until they cover d^2 rows. The amortized cost
        is therefore about O(d^2) per row, for any dimension and batch size.
        """
        spectrum = self
        count = self.count
        mean = self.mean
        dimension = len(self.mean)
        pending_terms = np.zeros((0, dimension))
        for rows in batches:
            shifted = rows - mean
            prior_counts = count + np.arange(len(rows), dtype=np.float64)[:, None]
            running_sums = np.cumsum(shifted, axis=0)
            terms = (
                shifted - (running_sums - shifted) / np.maximum(prior_counts, 1)
            ) * np.sqrt(prior_counts / (prior_counts + 1))
            count = count + len(rows)
            pending_terms = np.vstack([pending_terms, terms])
            mean = mean + running_sums[-1] / count
            if len(pending_terms) > dimension:
                pending_terms = np.linalg.qr(pending_terms, mode="r")
            if count - spectrum.count >= dimension**2:
                spectrum = spectrum._updated(count, mean, pending_terms)
                pending_terms = pending_terms[:0]
        return spectrum._updated(count, mean, pending_terms)

    def merged(self, other: Spectrum) -> Spectrum:
        """Merge two spectra, with one update per eigenpair of ``other`` and one for the difference in means."""
        count = self.count + other.count
        mean_diff = other.mean - self.mean
        between_group_term = mean_diff * math.sqrt(self.count * other.count / count)
        terms = np.vstack(
            [(other.vectors * np.sqrt(other.values)).T, between_group_term]
        )
        return self._updated(
            count, self.mean + mean_diff * (other.count / count), terms
        )

    def _updated(self, count: int, mean: np.ndarray, terms: np.ndarray) -> Spectrum:
        values, vectors = self.values, self.vectors
        for term in terms:
            values, vectors = rank_one_update(values, vectors, term)
        return Spectrum(count, mean, values, vectors)


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, term: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and the eigenvector columns after adding the outer product of ``term``."""
    coupling = term @ vectors
    if not (squared_norm := coupling @ coupling):
        return values, vectors
    scale = max(values[-1], squared_norm)
    poles = values / scale
    coupling = coupling / math.sqrt(scale)
    values = values.copy()
    vectors = vectors.copy()
    active = deflate(poles, coupling, vectors)
    if len(active):
        gaps = solve_secular_equation(poles[active], coupling[active] ** 2)
        values[active] -= gaps.diagonal() * scale
        vectors[:, active] = vectors[:, active] @ _compute_eigenvectors(
            poles[active], gaps, coupling[active]
        )
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def deflate(poles: np.ndarray, coupling: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the indices of the eigenpairs that the update changes. The rest are left out of the secular equation.

    An eigenpair is deflated if its coupling is negligible. Where two eigenvalues are equal, a Givens rotation
    is applied in place to their ``vectors`` and ``coupling`` so that only the second remains coupled.
    """
    coupling[np.abs(coupling) <= TOLERANCE] = 0
    active = np.flatnonzero(coupling)
    if (np.diff(poles[active]) > TOLERANCE).all():
        return active
    for i, j in pairwise(active):
        if poles[j] - poles[i] <= TOLERANCE:
            pair = [i, j]
            norm = math.hypot(*coupling[pair])
            sine, cosine = coupling[pair] / norm
            vectors[:, pair] = vectors[:, pair] @ [[cosine, sine], [-sine, cosine]]
            coupling[pair] = 0, norm
    return np.flatnonzero(coupling)


def solve_secular_equation(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve ``1 + sum(weights / (poles - root)) = 0``. Result row i is ``poles - root`` for the root above pole i.

    Each root is computed as a distance from its nearer pole, so even tiny gaps keep full precision. Each step
    approximates the sums on either side of the root with one pole each (Li, 1993), or falls back to bisection.
    """
    indices = np.arange(len(poles))
    widths = np.append(np.diff(poles), 2 * weights.sum())
    midpoint_values = 1 + (1 / (poles - poles[:, None] - widths[:, None] / 2)) @ weights
    use_upper_pole = (midpoint_values < 0) & (indices < indices[-1])
    # Flip the sign where the upper pole is nearer, so every function increases from -inf as the distance grows.
    sign = np.where(use_upper_pole, -1.0, 1.0)
    offsets = (poles - poles[indices + use_upper_pole, None]) * sign[:, None]
    near_weights = weights * (offsets <= 0)
    far_weights = weights * (offsets > 0)
    low, high = np.zeros(len(poles)), widths / 2
    distance = high.copy()
    for _ in range(MAX_ITERATIONS):
        inverse = 1 / (offsets - distance[:, None])
        near_sum = np.vecdot(inverse, near_weights)
        far_sum = np.vecdot(inverse, far_weights)
        residual = sign + near_sum + far_sum
        low = np.where(residual < 0, distance, low)
        high = np.where(residual > 0, distance, high)
        converged = (np.abs(residual) <= TOLERANCE * (1 - near_sum + far_sum)) | (
            high - low <= TOLERANCE * high
        )
        if converged.all():
            return (offsets - distance[:, None]) * sign[:, None]
        inverse *= inverse
        estimate = _interpolate_root(
            distance,
            widths,
            residual,
            np.vecdot(inverse, near_weights),
            np.vecdot(inverse, far_weights),
        )
        distance = np.where(
            converged,
            distance,
            np.where((low < estimate) & (estimate < high), estimate, (low + high) / 2),
        )
    raise ArithmeticError(
        "the secular equation has no finite solution; the squares of the vectors overflow"
    )


def _interpolate_root(
    distance: np.ndarray,
    width: np.ndarray,
    residual: np.ndarray,
    near_slope: np.ndarray,
    far_slope: np.ndarray,
) -> np.ndarray:
    """Return the root of ``constant - near / x + far / (width - x)``.

    The coefficients are fitted to the residual and both slopes at ``distance``.
    """
    far_distance = width - distance
    near = near_slope * distance**2
    far = far_slope * far_distance**2
    constant = residual + near_slope * distance - far_slope * far_distance
    linear = constant * width + near + far
    sqrt_discriminant = np.sqrt(np.abs(linear**2 - 4 * constant * near * width))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            linear > 0,
            2 * near * width / (linear + sqrt_discriminant),
            (linear - sqrt_discriminant) / (2 * constant),
        )


def _compute_eigenvectors(
    poles: np.ndarray, gaps: np.ndarray, coupling: np.ndarray
) -> np.ndarray:
    """Compute eigenvectors from the coupling for which the computed roots are exact, which keeps them orthogonal."""
    exact_coupling = np.sqrt(
        np.abs(np.prod(gaps / (poles - poles[:, None] + np.eye(len(poles))), axis=0))
    )
    unnormalized = np.copysign(exact_coupling, coupling) / gaps
    return unnormalized.T / np.sqrt(np.vecdot(unnormalized, unnormalized))
