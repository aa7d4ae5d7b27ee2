"""One-bit quantization of randomly rotated vectors (Gao and Long, 2024), with guaranteed score bounds.

A code stores the sign of each rotated component and its alignment, the cosine between code and vector.
The score component along the code is estimated with popcounts. The alignment determines the residual's
norm, so by Cauchy-Schwarz the residual contributes at most that norm times the anchor's norm.

One code leaves a residual of about 0.6 of the norm, which only prunes very dissimilar rows. The residual
can be quantized again under another rotation, and each additional code narrows the bounds by that factor.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Anchors are quantized to this many bit planes, each compared with a code in a single popcount.
ANCHOR_PLANES = 6

# Bounds are widened by this fraction of the product of the norms, well above any floating-point error.
ROUNDING_TOLERANCE = 1e-6

# The most promising rows are scored first to raise the pruning threshold for the remaining rows.
PROBES_PER_HIT = 8

# Squared norms below this limit keep every inner product within 64 bits.
MAX_SQUARED_NORM = 2.0**62


class SignCodes(NamedTuple):
    """Sign codes of rows centred on their mean, ``centre``. The last axis of every other array indexes the row.

    ``bits`` is indexed by code and word, and ``alignments`` by code. ``offsets`` are the inner
    products of the centred rows with the centre.
    """

    centre: np.ndarray
    bits: np.ndarray
    alignments: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> SignCodes:
        return SignCodes(
            self.centre, *(array.take(indices, axis=-1) for array in self[1:])
        )


def quantize_rows(rows: np.ndarray, scale: int) -> np.ndarray:
    """Return ``floor(scale * x)`` for every component, in the smallest integer dtype that fits."""
    with np.errstate(over="ignore"):
        floored = np.floor(rows * scale)
        if (np.vecdot(floored, floored) >= MAX_SQUARED_NORM).any():
            raise OverflowError(
                f"at scale {scale}, a vector is too long for 64-bit scores"
            )
    return floored.astype(np.min_scalar_type(-int(np.abs(floored).max()) - 1))


def rotation_matrices(dimension: int, depth: int) -> np.ndarray:
    """Return one orthogonal matrix per code, seeded so that every task gets the same matrices."""
    return np.linalg.qr(
        np.random.RandomState(0).standard_normal((depth, dimension, dimension))
    ).Q


def encode(rows: np.ndarray, rotations: np.ndarray) -> SignCodes:
    centre = rows.mean(axis=0)
    residual = rows - centre
    norms = _row_norms(residual)
    offsets = residual @ centre
    bits = []
    alignments = []
    for rotation in rotations:
        rotated = residual @ rotation
        residual_norms = _row_norms(residual)
        code = np.where(rotated > 0, 1.0, -1.0) / math.sqrt(len(centre))
        projection = np.vecdot(rotated, code)
        bits.append(_pack_bits(rotated > 0).T)
        alignments.append(
            np.minimum(projection / np.where(residual_norms > 0, residual_norms, 1), 1)
        )
        residual = (rotated - projection[:, None] * code) @ rotation.T
    return SignCodes(centre, np.array(bits), np.array(alignments), norms, offsets)


class InnerProductEstimator:
    """Bounds an anchor's inner product with every encoded row, using only the codes."""

    def __init__(self, codes: SignCodes, rotations: np.ndarray) -> None:
        self._codes, self._turns = codes, rotations
        sines = np.sqrt(1 - codes.alignments**2)
        residual_norms = np.cumprod(np.vstack([codes.lengths, sines]), axis=0)
        self._coded = residual_norms[:-1] * codes.alignments
        self._exposed = np.vstack(
            [self._coded, residual_norms[-1], codes.lengths + _row_norms(codes.centre)]
        )

    def interval(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds on each row's score."""
        codes = self._codes
        dimension = len(anchor)
        max_level = 2**ANCHOR_PLANES - 1
        centred = anchor - codes.centre
        rotated = centred @ self._turns
        # A quantized component is a weighted sum of signs, one per bit plane, multiplied by the scale.
        scale = np.abs(rotated).max(axis=1, keepdims=True) / max_level
        levels = np.rint(
            (rotated / np.where(scale > 0, scale, 1) + max_level) / 2
        ).astype(np.int64)
        weights = 1 << np.arange(ANCHOR_PLANES)
        planes = _pack_bits(levels[:, None] & weights[:, None])
        popcounts = np.bitwise_count(planes[..., None] ^ codes.bits[:, None]).reshape(
            len(planes), planes[0].size, -1
        )
        weighted_hamming = weights.repeat(planes.shape[-1]).astype(
            np.float32
        ) @ popcounts.astype(np.float32)
        code_scores = (max_level * dimension - 2 * weighted_hamming) * self._coded
        estimate = (
            scale.ravel() / math.sqrt(dimension) @ code_scores
            + codes.offsets
            + anchor @ codes.centre
        )
        quantization_error = _row_norms(rotated - scale * (2 * levels - max_level))
        norm = _row_norms(centred)
        radius = (
            np.append(
                quantization_error,
                [norm, ROUNDING_TOLERANCE * (norm + _row_norms(codes.centre))],
            )
            @ self._exposed
        )
        return estimate - radius, estimate + radius


class AnchorSearch:
    """Top-k search for one anchor over integer ``rows`` in tie-break order, filtered by ``allowed_mask``."""

    def __init__(
        self,
        anchor: np.ndarray,
        rows: np.ndarray,
        estimator: InnerProductEstimator,
        allowed_mask: np.ndarray,
    ) -> None:
        self._anchor = anchor.astype(np.int64)
        self._rows = rows
        self._allowed = allowed_mask
        self._least, self._most = estimator.interval(anchor)
        self._scores = np.zeros(len(rows), np.int64)
        self.scored = np.zeros(len(rows), bool)

    def best_between(
        self, min_score: int, max_score: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the exact top ``k`` rows in the inclusive score range, highest first."""
        candidates = np.flatnonzero(
            self._allowed & (self._most >= min_score) & (self._least <= max_score)
        )
        if len(candidates) > (num_probes := k * PROBES_PER_HIT):
            estimates = (self._least[candidates] + self._most[candidates]) / 2
            distances = np.abs(estimates - min(max_score, estimates.max()))
            scores = self._best_of(
                candidates[np.argpartition(distances, num_probes)[:num_probes]],
                min_score,
                max_score,
                k,
            )[1]
            if len(scores) == k:
                min_score = scores[-1]
                candidates = candidates[self._most[candidates] >= min_score]
        return self._best_of(candidates, min_score, max_score, k)

    def _best_of(
        self, indices: np.ndarray, min_score: int, max_score: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        unscored = indices[~self.scored[indices]]
        self._scores[unscored], self.scored[unscored] = (
            self._rows[unscored] @ self._anchor,
            True,
        )
        indices = indices[
            (self._scores[indices] >= min_score) & (self._scores[indices] <= max_score)
        ]
        top_k = indices[np.lexsort((indices, -self._scores[indices]))[:k]]
        return top_k, self._scores[top_k]


def compute_score_bands(
    scores: Iterable[int], min_percent: int, max_percent: int
) -> Iterator[tuple[int, int]]:
    """Return the inclusive integer range between ``min_percent`` and ``max_percent`` of each score."""
    return (
        (-(-score * min_percent // 100), score * max_percent // 100) for score in scores
    )


def _row_norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.vecdot(rows, rows))


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(flags != 0, axis=-1)
    words = np.zeros(
        (*packed.shape[:-1], math.ceil(packed.shape[-1] / 8) * 8), np.uint8
    )
    words[..., : packed.shape[-1]] = packed
    return words.view(np.uint64)
