"""Derive per-line features from HTML markup: content weights and container groups."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable

import numpy as np

from chunkwell.llm.kernels.html_lines import (
    BOILERPLATE_CAPTION,
    HEADING_TAGS,
    Element,
    Line,
)

# Weights for suspected boilerplate, and for text in a teaser or outside the page's declared article.
SUSPECT_WEIGHT = 1 / 4
OUTSIDE_WEIGHT = 1 / 16

# Inside an article, an element with a paragraph at least this long is not treated as suspected boilerplate.
PARAGRAPH_CHARS = 80


class LineFeatures:
    """Feature arrays with one entry per line.

    ``furniture`` flags explicit boilerplate such as menus, ads and comments. Like links, these lines have zero
    ``weights``. ``suspect`` flags lines under a name that only resembles boilerplate, such as related-work.
    They are down-weighted and grouped separately, but dense prose can still qualify as content.
    """

    def __init__(self, lines: list[Line], elements: list[Element]) -> None:
        counts = [
            (len(line.text), line.linked_chars, line.furniture_chars, line.sentence)
            for line in lines
        ]
        self.chars, link_chars, boilerplate_chars, sentence_flags = np.array(counts).T
        self._lines, self._sentence, self._own_chars = (
            lines,
            sentence_flags > 0,
            self.chars - link_chars,
        )
        self._rank = np.array(
            [int(line.heading[1:] or len(HEADING_TAGS) + 1) for line in lines]
        )
        self._heading, self.headline = self._rank <= len(HEADING_TAGS), self._rank == 1
        self._title = self.headline | self._heading & (
            np.arange(len(lines)) == self._rank.argmin()
        )
        self._all_chars = self._own_chars.sum()
        self._links = _is_majority(link_chars, self.chars) & ~self._heading
        self.menus = self._links & ~self._sentence
        elements = [
            element for element in elements if len(range(len(lines))[element.lines])
        ]
        self.furniture = self._declared(elements) | self._under_comment_headings()
        self.furniture |= (
            _is_majority(boilerplate_chars, self.chars)
            & ~self._sentence
            & ~self._heading
        )
        self.weights = 1.0 - (self.furniture | self._links)
        self.boxes = [_container_group_key(line.container) for line in lines]
        self.suspect = self._mark_suspects(elements, self._mark_articles(elements))

    def _declared(self, elements: list[Element]) -> np.ndarray:
        """Return a mask of lines in elements marked or captioned as boilerplate, or with only links and headings."""
        is_boilerplate = np.zeros(len(self._lines), dtype=bool)
        is_link_or_heading = self._links | self._heading
        is_title = self.headline & (self._own_chars > 0)
        main_ancestors = set()
        ancestor = next(
            (element for element in elements if element.tag == "main"), None
        )
        while ancestor:
            main_ancestors.add(ancestor)
            ancestor = ancestor.parent
        for element in elements:
            if (
                not (element.furniture or element.tag in ("div", "section"))
                or element in main_ancestors
            ):
                continue
            span = element.lines
            first = self._lines[element.first_line]
            if element.furniture and not self._is_wrapper(element):
                in_article = element.parent.container.tag in (
                    "article",
                    "main",
                    "section",
                )
                is_article_header = (
                    in_article and "header" in f"{element.tag} {element.kind}"
                )
                is_boilerplate[span] |= (
                    ~self._heading[span]
                    if is_article_header or element.tag in HEADING_TAGS
                    else True
                )
            elif (
                first.container is element
                and BOILERPLATE_CAPTION.fullmatch(first.text)
                and not is_title[span].any()
            ):
                is_boilerplate[span] = True
            elif is_link_or_heading[span].all() and self._links[span].sum() > 1:
                is_boilerplate[span] |= ~is_title[span]
        return is_boilerplate

    def _is_wrapper(self, element: Element) -> bool:
        """Return whether the element wraps the page content, regardless of its name.

        A wrapper contains the page title and most of the non-link text, or is a form containing all of that text.
        """
        non_link_chars = self._own_chars[element.lines]
        if element.tag == "form" and non_link_chars.sum() == self._all_chars:
            return True
        return (
            self._title[element.lines].any()
            and 2 * non_link_chars @ ~self._heading[element.lines] > self._all_chars
        )

    def _under_comment_headings(self) -> np.ndarray:
        """Return a mask of lines in comment sections.

        A section runs from a comment heading to the next heading of equal or higher rank, or the end of its container.
        """
        is_comment = np.zeros(len(self._lines), dtype=bool)
        for idx in np.flatnonzero(self._heading & ~self.headline):
            line = self._lines[idx]
            if (caption := BOILERPLATE_CAPTION.fullmatch(line.text)) and caption[
                "talk"
            ]:
                following = slice(idx + 1, line.container.last_line)
                is_comment[idx] = True
                is_comment[following] |= np.logical_and.accumulate(
                    self._rank[following] > self._rank[idx]
                )
        return is_comment

    def _mark_articles(self, elements: list[Element]) -> np.ndarray:
        """Group each article's lines together and return a mask of article lines.

        Sibling articles without a headline are treated as teasers and down-weighted.
        """
        body_weights = self.weights * ~self._heading
        articles = [
            element
            for element in elements
            if element.tag in ("article", "main") and body_weights[element.lines].any()
        ]
        sibling_counts = Counter(element.parent.container for element in articles)
        in_article, in_main_content, in_teaser = np.zeros(
            (3, len(self._lines)), dtype=bool
        )
        for element in articles:
            span = element.lines
            is_article = element.tag == "article"
            if (
                is_article
                and sibling_counts[element.parent.container] > 1
                and not self.headline[span].any()
            ):
                in_teaser[span] = True
                continue
            in_article[span] = True
            in_main_content[span] |= not is_article or self._title[span].any()
            if is_article:
                self.boxes[span] = [element] * len(self.boxes[span])
        self.weights[
            in_teaser | ~in_main_content & in_main_content.any()
        ] *= OUTSIDE_WEIGHT
        return in_article

    def _mark_suspects(
        self, elements: list[Element], in_article: np.ndarray
    ) -> np.ndarray:
        """Down-weight and regroup suspected boilerplate lines, and return their mask.

        A class or element that covers most of the weighted text is exempt, as it holds the page's own content.
        """
        candidates = [
            element
            for element in elements
            if element.suspect and element.tag not in HEADING_TAGS
        ]
        weighted_chars = self.chars * self.weights
        chars_by_class = Counter()
        is_suspect = np.zeros(len(self._lines), dtype=bool)
        is_content = in_article & (
            self._sentence & (self.chars >= PARAGRAPH_CHARS) | self.headline
        )
        for element in candidates:
            chars_by_class[element.kind or element] += weighted_chars[
                element.lines
            ].sum()
        total = weighted_chars.sum()
        for element in candidates:
            if (
                2 * chars_by_class[element.kind or element] <= total
                and not is_content[element.lines].any()
            ):
                is_suspect[element.lines] = True
                self.boxes[element.lines] = [element] * len(self.boxes[element.lines])
        self.weights[is_suspect] *= SUSPECT_WEIGHT
        return is_suspect


def _is_majority(part: np.ndarray, total: np.ndarray) -> np.ndarray:
    return part > 0.6 * total


def _container_group_key(container: Element) -> Hashable:
    """Return a key that groups sibling sections, or sibling containers with the same tag and class."""
    is_section = container.kind or container.tag == "section"
    return (
        (container.parent, container.tag, container.kind) if is_section else container
    )
