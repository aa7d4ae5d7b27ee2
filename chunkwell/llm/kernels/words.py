"""Split a batch of texts into words and compute 64-bit hashes of words and n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chunkwell.llm.kernels.arrays import (
    from_binary,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)

# Constants from the SplitMix64 generator (Steele et al., 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# One character of a script written without spaces, plus its combining marks. All take at least three bytes in UTF-8.
UNSPACED_CHAR_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*"
)
THREE_BYTE_LEAD = 0xE0


class HashedWords(NamedTuple):
    """Concatenated word hashes for a batch of texts. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def gram_places(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of every ``n``-gram that lies within a single text."""
        counts = np.maximum(np.diff(self.offsets) - n + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), segment_ids(counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the ``n``-gram starting at each position, using O(log n) passes."""
    covered = 1
    while covered < n:
        step = min(covered, n - covered)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        covered += step
    return hashes


def skipgram_hashes(hashes: np.ndarray, word_offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at ``word_offsets`` (ascending from 0) from each position. Gaps don't affect the hash."""
    count = max(len(hashes) - word_offsets[-1], 0)
    combined = hashes[:count].copy()
    for offset in word_offsets[1:]:
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def word_bounds(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end positions of each run of bytes in ``word_mask``, split at text boundaries."""
    prev_in_word = np.append(False, word_mask)
    next_in_word = np.append(word_mask, False)
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def split_words(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace and hash the words without normalizing them."""
    data, offsets = from_binary(texts)
    return _hash_words(data, is_non_whitespace(data), offsets)


def split_normalized_words(texts: pa.Array) -> HashedWords:
    """Split texts into lowercase runs of letters, marks and digits and hash them, ignoring case and punctuation.

    In scripts written without spaces, each character is treated as a word.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = from_binary(normalized)
    if data.max(initial=0) >= THREE_BYTE_LEAD:
        data, offsets = from_binary(
            pc.replace_substring_regex(normalized, UNSPACED_CHAR_PATTERN, r" \0 ")
        )
    word_mask = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    return _hash_words(data, word_mask, offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return one hash per string. All strings must be non-empty."""
    data, offsets = from_binary(strings)
    return _hash_words(data, np.ones(len(data), dtype=bool), offsets).hashes


def _hash_words(
    data: np.ndarray, word_mask: np.ndarray, offsets: np.ndarray
) -> HashedWords:
    starts, ends = word_bounds(word_mask, offsets)
    sizes = ends - starts
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunk(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes of a word at each position, together with its ``remaining`` byte count."""
        remaining = remaining.view(np.uint64)
        return mix64(
            mix64(uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_chunk(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    hashes[long_words] += np.add.reduceat(
        hash_chunk(
            starts[word_indices] + chunk_offsets, sizes[word_indices] - chunk_offsets
        ),
        sizes_to_offsets(n_extra_chunks)[:-1],
    )
    return HashedWords(hashes, np.searchsorted(starts, offsets))
