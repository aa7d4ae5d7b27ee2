"""Shingle sets, MinHash signatures, and odd sketches of the signatures (Mitzenmacher, Pagh and Pham, 2014)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chunkwell.llm.kernels.arrays import sizes_to_offsets, segment_ids, run_offsets
from chunkwell.llm.kernels.words import GOLDEN_GAMMA, ngram_hashes, mix64, split_words

NUM_PERMUTATIONS = 240
SKETCH_BITS = 512
SKETCH_WORDS = SKETCH_BITS // 64

# Maximum probability that a pair exactly at the threshold shares no LSH band. It is far lower for more similar pairs.
BAND_MISS_PROBABILITY = 1e-5

# A pair is verified on its full shingle sets unless its estimate is this many standard deviations below the threshold.
SCREEN_STD_DEVS = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match when their word shingle sets have Jaccard similarity >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def band_rows(self) -> int:
        """Rows per LSH band, maximized to reduce false positives while staying within ``BAND_MISS_PROBABILITY``."""
        miss_probs = {
            rows: (1 - self.threshold**rows) ** (NUM_PERMUTATIONS // rows)
            for rows in range(1, NUM_PERMUTATIONS + 1)
        }
        return max(
            (
                rows
                for rows, prob in miss_probs.items()
                if prob <= BAND_MISS_PROBABILITY
            ),
            default=1,
        )

    @property
    def most_odd_bits(self) -> float:
        """Hamming distance cutoff for near-duplicate sketches. Each mismatched MinHash value flips two random bits."""
        mismatches = NUM_PERMUTATIONS * (1 - self.threshold)
        parity_bias = math.exp(-4 * mismatches / SKETCH_BITS)
        sampling_variance = (2 * parity_bias) ** 2 * mismatches * self.threshold
        sketch_variance = (
            SKETCH_BITS / 4 * (1 - parity_bias**2) - 2 * mismatches * parity_bias**2
        )
        return SKETCH_BITS / 2 * (1 - parity_bias) + SCREEN_STD_DEVS * (
            math.sqrt(sampling_variance + sketch_variance) + 1
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in one flat array, along with the offsets.

        ASCII letters are lowercased. A text shorter than ``shingle_words`` yields one shingle, or none if it
        has no words.
        """
        words = split_words(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        padding = self.shingle_words - 1
        text_ids = segment_ids(word_counts)
        positions = np.arange(len(text_ids)) + padding * text_ids
        padded = np.zeros(len(text_ids) + padding * len(word_counts), np.uint64)
        padded[positions] = words.hashes
        is_start = (
            np.arange(len(text_ids))
            <= np.maximum(words.offsets[1:] - self.shingle_words, words.offsets[:-1])[
                text_ids
            ]
        )
        hashes = ngram_hashes(padded, self.shingle_words)[positions[is_start]]
        text_ids = text_ids[is_start]
        for start, end in pairwise(run_offsets(text_ids).tolist()):
            hashes[start:end].sort()
        distinct = run_offsets(text_ids, hashes)[:-1]
        return hashes[distinct], np.searchsorted(
            text_ids[distinct], np.arange(len(word_counts) + 1)
        )

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature band. Texts that share a key are candidate pairs."""
        rows = self.band_rows
        return (
            signatures[:, : NUM_PERMUTATIONS // rows * rows]
            .reshape(len(signatures), -1, rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def confirm(self, shingles: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Return a mask of candidate sets that meet the Jaccard threshold with ``shingles``, using integer math."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        is_shared = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        intersection = np.add.reduceat(is_shared, sizes_to_offsets(sizes)[:-1])
        threshold = Fraction(round(self.threshold * 10**6), 10**6)
        return (
            intersection * threshold.denominator
            >= (len(shingles) + sizes - intersection) * threshold.numerator
        )


def minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each set's minimum under ``NUM_PERMUTATIONS`` permutations, rehashed with a per-permutation salt."""
    salts = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes32 = (shingles >> 32).astype(np.uint32) | 1
    starts = offsets[non_empty]
    min_hashes = np.zeros((NUM_PERMUTATIONS, len(offsets) - 1), np.uint64)
    permuted = np.empty_like(hashes32)
    for row, multiplier in zip(min_hashes, salts.astype(np.uint32) | 1):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts
        )
    return mix64(np.ascontiguousarray(min_hashes.T) + salts)


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Compress each signature into a parity bitmap in which every MinHash value flips one bit."""
    bit_indices = (signatures % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    parity = (
        np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)) & 1
    )
    return np.packbits(parity).view(np.uint64).reshape(-1, SKETCH_WORDS)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the popcount of the XOR of two sketches, in which matching MinHash values cancel out."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.uint16)


def estimate_jaccard(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distances between odd sketches."""
    parity_bias = np.maximum(1 - 2 * distances / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0)
