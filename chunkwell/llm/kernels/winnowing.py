"""Select anchors by winnowing (Schleimer, Wilkerson and Aiken, 2003) and extend matches from them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from chunkwell.llm.kernels.arrays import segment_ids, concat_ranges, run_offsets
from chunkwell.llm.kernels.words import GOLDEN_GAMMA, HashedWords, ngram_hashes, mix64

_LOW_32_BITS_MASK = np.uint64((1 << 32) - 1)


class AnchorSites(NamedTuple):
    """Runs of consecutive windows that selected the same anchor.

    Each run spans ``n_windows`` windows beginning at word ``start`` of its ``text``. ``lead`` is the anchor's
    word offset in the first window. ``context`` is a hash of the anchor and all words covered by the run.
    """

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray
    context: np.ndarray


def winnow(words: HashedWords, window_size: int, anchor_size: int) -> AnchorSites:
    """Select each window's minimum-hash n-gram of ``anchor_size`` words, so identical windows get the same anchor.

    Identical sites within a text are deduplicated, keeping the first.
    """
    ngrams = ngram_hashes(words.hashes, anchor_size)
    rolling_min = ngrams & ~_LOW_32_BITS_MASK | np.arange(len(ngrams), dtype=np.uint64)
    covered = 1
    while step := min(covered, window_size - anchor_size + 1 - covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    positions, text_ids = words.gram_places(window_size)
    anchor_pos = (rolling_min[positions] & _LOW_32_BITS_MASK).view(np.int64)
    runs = run_offsets(anchor_pos)
    start = positions[runs[:-1]]
    text_ids = text_ids[runs[:-1]]
    anchor_pos = anchor_pos[runs[:-1]]
    n_windows = np.diff(runs)
    context = ngrams[anchor_pos] + n_windows.view(np.uint64)
    last_ngram = start + n_windows - 1 + window_size - anchor_size
    for offset in range(0, 2 * window_size - anchor_size, anchor_size):
        context = mix64(
            context * GOLDEN_GAMMA + ngrams[np.minimum(start + offset, last_ngram)]
        )
    unique_indices = np.sort(
        np.unique(context + text_ids.view(np.uint64), return_index=True)[1]
    )
    positions = np.array(
        [text_ids, start - words.offsets[text_ids], n_windows, anchor_pos - start],
        np.int32,
    ).take(unique_indices, axis=1)
    return AnchorSites(
        *positions,
        ngrams[anchor_pos[unique_indices]].view(np.int64),
        context[unique_indices].view(np.int64),
    )


def extend(
    words: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching ``words`` from each pair of starts in direction ``step``, up to ``max_lengths``."""
    lengths = np.zeros(len(max_lengths), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    while len(active):
        active = active[
            words[left_starts[active] + step * lengths[active]]
            == words[right_starts[active] + step * lengths[active]]
        ]
        lengths[active] += 1
        active = active[lengths[active] < max_lengths[active]]
    return lengths


def pair_with_earlier_sites(
    group_offsets: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each site with the sites in its group that have a lower doc id. Each group must be sorted by doc id."""
    group_ids = segment_ids(np.diff(group_offsets))
    doc_offsets = run_offsets(group_ids, doc_ids)
    n_earlier = (
        np.repeat(doc_offsets[:-1], np.diff(doc_offsets)) - group_offsets[group_ids]
    )
    return segment_ids(n_earlier), concat_ranges(group_offsets[group_ids], n_earlier)
