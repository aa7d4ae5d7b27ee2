"""Re-Pair compression (Larsson and Moffat, 2000) of one shard's token ids, replacing many pairs per pass."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from chunkwell.llm.kernels.arrays import sizes_to_offsets, concat_ranges, run_offsets
from chunkwell.llm.kernels.words import GOLDEN_GAMMA, mix64

# A rule takes as much storage as four symbols, so it only saves space when used at least five times.
MIN_PAIR_FREQUENCY = 5


class Grammar(NamedTuple):
    """Symbol ``s`` is the token id ``alphabet[s]`` if it is a terminal, else the pair ``rules[s - len(alphabet)]``."""

    alphabet: np.ndarray
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids in the given ranges, expanding only the symbols that overlap them."""
        lengths = np.append(
            np.ones(len(self.alphabet), np.int64), self.expansion_lengths
        )
        offsets = sizes_to_offsets(lengths[self.sequence])
        first = np.searchsorted(offsets, starts, "right") - 1
        last = np.searchsorted(offsets, ends)
        symbols = self.sequence[concat_ranges(first, last - first)].astype(np.int64)
        unique_symbols = np.flatnonzero(np.bincount(symbols))
        expansion_offsets = np.zeros(len(lengths), np.int64)
        expansion_offsets[unique_symbols] = sizes_to_offsets(lengths[unique_symbols])[
            :-1
        ]
        ids = self._spell(unique_symbols, lengths)[
            concat_ranges(expansion_offsets[symbols], lengths[symbols])
        ]
        slice_starts = (
            sizes_to_offsets(offsets[last] - offsets[first])[:-1]
            + starts
            - offsets[first]
        )
        return np.concatenate(
            [
                ids[:0],
                *(
                    ids[start : start + size]
                    for start, size in zip(slice_starts, ends - starts)
                ),
            ]
        )

    def _spell(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expand symbols top-down into token ids. A right child is offset by the left child's expansion length."""
        offsets = sizes_to_offsets(lengths[symbols])
        ids = np.empty(offsets[-1], self.alphabet.dtype)
        positions = offsets[:-1]
        while len(symbols):
            is_terminal = symbols < len(self.alphabet)
            ids[positions[is_terminal]] = self.alphabet[symbols[is_terminal]]
            left, right = self.rules[
                symbols[~is_terminal] - len(self.alphabet)
            ].T.astype(np.int64)
            symbols = np.append(left, right)
            positions = np.append(
                positions[~is_terminal], positions[~is_terminal] + lengths[left]
            )
        return ids


def symbol_dtype(num_symbols: int) -> np.dtype:
    return np.dtype("<u2" if num_symbols <= 1 << 16 else "<u4")


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent adjacent pairs with new symbols until no pair occurs ``MIN_PAIR_FREQUENCY`` times.

    An infrequent pair stays infrequent, whichever rules its symbols become part of. Each pass therefore
    scans only the remaining candidates, at positions ``left`` and ``right``, which keeps the many late passes cheap.
    """
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present).astype("<u4")
    sequence = (np.cumsum(is_present) - 1).astype(np.uint32)[ids]
    rules = np.empty((0, 2), np.uint32)
    lengths = np.ones(len(alphabet), "<u4")
    keep_mask = np.ones(len(sequence), dtype=bool)
    left = np.arange(len(sequence) - 1)
    right = np.arange(1, len(sequence))
    while len(left):
        overlaps_next = np.append(right[:-1] == left[1:], False)
        pairs, positions, pair_ids, pending = _choose_pairs(
            sequence[left], sequence[right], overlaps_next[:-1], len(lengths)
        )
        sequence[left[positions]] = len(lengths) + pair_ids
        keep_mask[right[positions]] = False
        overlap_positions = positions[overlaps_next[positions]]
        left[overlap_positions + 1] = left[overlap_positions]
        left, right = left[pending], right[pending]
        rules = np.vstack([rules, pairs])
        lengths = np.append(lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]])
    dtype = symbol_dtype(len(lengths))
    return Grammar(
        alphabet,
        rules.astype(dtype),
        lengths[len(alphabet) :],
        sequence[np.flatnonzero(keep_mask)].astype(dtype),
    )


def _choose_pairs(
    left_symbols: np.ndarray,
    right_symbols: np.ndarray,
    overlaps_next: np.ndarray,
    num_symbols: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs to replace in one pass, their positions, the pair index at each, and the positions to retry.

    When two pairs overlap, the more frequent one takes priority, as if pairs were replaced one at a time.
    Overlapping occurrences within a run of one symbol are not counted, so the most frequent pair is always replaced.
    """
    dtype, symbol_bits = (np.uint32, 16) if num_symbols <= 1 << 16 else (np.uint64, 32)
    keys = (left_symbols.astype(dtype, copy=False) << symbol_bits) | right_symbols
    repeats = np.flatnonzero((keys[1:] == keys[:-1]) & overlaps_next) + 1
    run_lengths = np.diff(run_offsets(repeats - np.arange(len(repeats))))
    self_overlaps = repeats[concat_ranges(0, run_lengths) % 2 == 0]
    frequent_keys = _frequent_pairs(np.delete(keys, self_overlaps))
    rank, retry_mask = _rank_pairs(keys, frequent_keys)
    rank[self_overlaps] = 0
    is_selected = rank > 0
    is_selected[1:] &= (rank[1:] > rank[:-1]) | ~overlaps_next
    is_selected[:-1] &= (rank[:-1] > rank[1:]) | ~overlaps_next
    positions = np.flatnonzero(is_selected)
    pair_ids = rank[positions].astype(np.int64) - 1
    saves_space = (
        np.bincount(pair_ids, minlength=len(frequent_keys)) >= MIN_PAIR_FREQUENCY
    )
    accepted = np.flatnonzero(saves_space[pair_ids])
    positions = positions[accepted]
    pair_ids = (np.cumsum(saves_space) - 1)[pair_ids[accepted]]
    retry_mask[positions] = False
    pairs = np.column_stack(
        [
            frequent_keys[saves_space] >> symbol_bits,
            frequent_keys[saves_space] & ((1 << symbol_bits) - 1),
        ]
    ).astype(np.uint32)
    return pairs, positions, pair_ids, np.flatnonzero(retry_mask)


def _frequent_pairs(keys: np.ndarray) -> np.ndarray:
    """Return the frequent keys by ascending count. Ties are broken by hash, or ascending ids would need a pass each."""
    sorted_keys = np.sort(keys)
    offsets = run_offsets(sorted_keys)
    counts = np.diff(offsets)
    frequent_idx = np.flatnonzero(counts >= MIN_PAIR_FREQUENCY)
    frequent_keys = sorted_keys[offsets[frequent_idx]]
    return frequent_keys[
        np.lexsort((mix64(frequent_keys.astype(np.uint64)), counts[frequent_idx]))
    ]


def _rank_pairs(
    keys: np.ndarray, frequent_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's 1-based rank in ``frequent_keys`` (0 if not found), and a mask of keys that may be frequent.

    Ranks are looked up in a hash table without chaining. A pair evicted by a collision is retried in the next pass.
    """
    key_type = keys.dtype.type
    key_bits = 8 * keys.itemsize
    table_bits = len(frequent_keys).bit_length() + 3
    multiplier = key_type(GOLDEN_GAMMA >> (64 - key_bits))
    shift = key_bits - table_bits
    table = np.zeros(1 << table_bits, symbol_dtype(len(frequent_keys) + 1))
    np.maximum.at(
        table,
        (frequent_keys * multiplier) >> shift,
        np.arange(1, len(frequent_keys) + 1, dtype=table.dtype),
    )
    rank = table.take((keys * multiplier) >> shift)
    return rank * (np.append(key_type(0), frequent_keys).take(rank) == keys), rank > 0
