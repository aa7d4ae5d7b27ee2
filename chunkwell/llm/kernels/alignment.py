"""Local alignment of two word sequences (Smith and Waterman, 1981), computed one matrix row at a time."""

from __future__ import annotations

import numpy as np

MATCH_SCORE = 2
MISMATCH_PENALTY = 1
GAP_PENALTY = 1


def best_alignment(query: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the score of the best local alignment and its exclusive end offset in the passage, in words.

    Each cell is stored with the cumulative gap penalty up to its column added, so gaps within a row can
    be computed as a running maximum.
    """
    gap_costs = GAP_PENALTY * np.arange(len(passage) + 1)
    row, column_max = gap_costs, gap_costs.copy()
    for word in query:
        diagonal = row[:-1] + np.where(
            passage == word, GAP_PENALTY + MATCH_SCORE, GAP_PENALTY - MISMATCH_PENALTY
        )
        row = np.maximum(row - GAP_PENALTY, gap_costs)
        np.maximum(row[1:], diagonal, out=row[1:])
        np.maximum(column_max, np.maximum.accumulate(row, out=row), out=column_max)
    end = int((column_max - gap_costs).argmax())
    return int(column_max[end] - gap_costs[end]), end


def alignment_start(query: np.ndarray, passage: np.ndarray, end: int) -> int:
    """Return the start offset of the best alignment ending at ``end``, found by aligning backwards from there."""
    return end - best_alignment(query[::-1], passage[:end][::-1])[1]


def mask_unmatched_words(query: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Replace query words that are not in the passage with 0, and trim leading and trailing zeros.

    No word is encoded as 0, so masking does not change the alignment.
    """
    in_passage = np.isin(query, passage)
    positions = np.flatnonzero(in_passage)
    return (
        (query * in_passage)[positions[0] : positions[-1] + 1]
        if len(positions)
        else query[:0]
    )
