"""Extract the main text of an HTML page using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and 2-means clustering picks a threshold.
Lines above the threshold are content and mark their container as a content region, so adjacent headings and
short paragraphs are retained. Markup features from ``page_marks`` determine the weight of each line's text.
"""

from __future__ import annotations

import numpy as np

from chunkwell.llm.kernels.html_lines import Line, parse_lines
from chunkwell.llm.kernels.page_marks import LineFeatures

SMOOTHING_LINES = 1.5

# Extra distance, in lines, added for each container that opens or closes between two lines.
BORDER_LINES = 0.5

# Cap on characters per tag. Higher ratios add no signal and would let one huge paragraph set the threshold.
MAX_TAG_RATIO = 400

# Maximum factor by which smoothing can raise a line's ratio, so dense lines don't bleed into the next container.
MAX_GAIN = 2


def extract_article_text(html: str | None) -> str:
    """Return the article's text blocks in document order, one per line."""
    lines, elements = parse_lines(html or "")
    if not lines:
        return ""
    features = LineFeatures(lines, elements)
    tags, borders = np.array([(line.tags, line.borders) for line in lines]).T
    ratios = (
        np.minimum(features.chars / np.maximum(tags, 1), MAX_TAG_RATIO)
        * features.weights
    )
    if not ratios.any():
        return ""
    smoothed = np.minimum(
        gaussian_smooth(ratios, np.cumsum(1 + BORDER_LINES * borders)),
        MAX_GAIN * ratios,
    )
    content_mask = _find_content_regions(
        (smoothed >= threshold(smoothed)) & (ratios > 0), features
    )
    return "\n".join(
        lines[i].text
        for i in np.flatnonzero(
            _drop_menu_lines(
                _include_headlines(content_mask, lines, features), features
            )
        )
    )


def gaussian_smooth(
    ratios: np.ndarray,
    positions: np.ndarray | None = None,
    sigma: float = SMOOTHING_LINES,
) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``ratios``, with distances taken from ``positions``."""
    positions = np.arange(len(ratios)) if positions is None else positions
    sums = ratios.astype(np.float64)
    weights = np.ones(len(ratios))
    for lag in range(1, int(3 * sigma) + 1):
        kernel = np.exp(-0.5 * ((positions[lag:] - positions[:-lag]) / sigma) ** 2)
        sums[lag:] += kernel * ratios[:-lag]
        sums[:-lag] += kernel * ratios[lag:]
        weights[lag:] += kernel
        weights[:-lag] += kernel
    return sums / weights


def threshold(values: np.ndarray) -> float:
    """Return the 2-means decision boundary for ``values``, with the lower centroid fixed at zero."""
    cutoff = values.max() / 2
    while (next_cutoff := values[values >= cutoff].mean() / 2) < cutoff:
        cutoff = next_cutoff
    return cutoff


def _find_content_regions(dense_mask: np.ndarray, features: LineFeatures) -> np.ndarray:
    """Return a line mask covering the containers of the dense lines and the lines between them.

    If menus split the dense lines into sections, only the section with the most text is used.
    """
    section_ids = np.cumsum(features.menus)
    selected = dense_mask & (
        section_ids
        == np.bincount(
            section_ids, dense_mask * features.chars * features.weights
        ).argmax()
    )
    containers = {features.boxes[i] for i in np.flatnonzero(selected)}
    in_container = np.array([container in containers for container in features.boxes])
    between = (
        np.logical_or.accumulate(in_container)
        & np.logical_or.accumulate(in_container[::-1])[::-1]
    )
    return (in_container | between & ~features.suspect) & ~features.furniture


def _include_headlines(
    content_mask: np.ndarray, lines: list[Line], features: LineFeatures
) -> np.ndarray:
    """If the content has no headline, add the closest preceding one, falling back to a heading directly above."""
    first_line = int(content_mask.argmax())
    if not (content_mask & features.headline).any():
        headline_indices = np.flatnonzero(
            (features.headline & ~features.furniture)[:first_line]
        )
        if len(headline_indices):
            content_mask[headline_indices[-1]] = True
        elif (
            first_line
            and not lines[first_line].heading
            and lines[first_line - 1].heading
        ):
            content_mask[first_line - 1] = not features.furniture[first_line - 1]
    return content_mask


def _drop_menu_lines(content_mask: np.ndarray, features: LineFeatures) -> np.ndarray:
    """Drop lines of links unless they are part of a sentence or lie between two non-link content lines."""
    is_prose = np.pad(content_mask & ~features.menus, 1)
    return is_prose[1:-1] | is_prose[:-2] & is_prose[2:] & content_mask
