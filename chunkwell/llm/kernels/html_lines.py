"""Parse HTML into lines, one per text block, along with their tag counts."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag groups: layout containers, line-breaking blocks, void elements, and elements with no visible text.
CONTAINER_TAGS = frozenset(
    "html body main article section div td center form header footer nav aside".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend li menu "
        "ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "title script style noscript noframes template svg iframe object canvas audio video "
    "button select datalist textarea".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Tags, roles, and class or id tokens that identify boilerplate.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
COMMENT_WORDS = frozenset("comment comments commentlist disqus".split())
BOILERPLATE_WORDS = (
    ADVERT_WORDS
    | COMMENT_WORDS
    | frozenset(
        "nav navbar navigation topnav subnav sidenav menu submenu breadcrumb breadcrumbs pagination pager toolbar search "
        "header masthead topbar banner footer contentinfo copyright sidebar complementary widget related share social "
        "notice alert cookie cookies consent gdpr modal popup dialog newsletter subscribe signup login "
        "reply replies".split()
    )
)

# Names with these prefixes (e.g. has-sidebar) describe an element's features or topic rather than its role.
QUALIFIER_PREFIXES = frozenset("has with without no category tag topic".split())

# Captions that label a section as boilerplate.
BOILERPLATE_CAPTION = re.compile(
    r"(\d+ )?((?P<talk>(reader )?comments?|replies|leave a (comment|reply))|advertisement|sponsored( content)?"
    r"|related (articles|posts|stories))( \(\d+\))?:?",
    re.I,
)

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """A parsed HTML element.

    ``furniture`` flags explicit boilerplate. ``suspect`` flags a class, id or role that only partly
    matches the boilerplate keywords.
    """

    tag: str
    kind: str = ""
    parent: Element | None = None
    container: Element | None = None
    furniture: bool = False
    suspect: bool = False
    in_inline_furniture: bool = False
    in_link: bool = False
    unseen: bool = False
    first_line: int = 0
    last_line: int | None = None

    @property
    def lines(self) -> slice:
        return slice(self.first_line, self.last_line)


@dataclass
class Line:
    """A text block with its innermost container and the number of tags since the previous block.

    ``borders`` counts the subset of those tags that open or close a container.
    ``sentence`` is true if the line is inside a paragraph and has letters outside its links.
    """

    parts: list[str] = field(default_factory=list)
    text: str = ""
    tags: int = 0
    borders: int = 0
    linked_chars: int = 0
    furniture_chars: int = 0
    sentence: bool = False
    heading: str = ""
    container: Element | None = None


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and its elements, each with the range of lines it spans."""
    parser = LineParser()
    # HTMLParser raises on overlong numeric character references and on marked sections (comments to a browser).
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html).replace("<![", "<! ["))
    parser.close()
    return parser.lines, parser.elements


class LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("")]
        self._innermost = self.elements[0].container = self.elements[0]
        self._line = Line()
        self._open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._innermost.unseen:
            self._end_line()
            if tag != "br" and self._open["p"]:
                self._close("p")
        if (tag in IMPLICITLY_CLOSED_TAGS or tag == "p") and self._innermost.tag == tag:
            self._close(tag)
        self._count(tag)
        if tag not in VOID_TAGS:
            self._innermost = _create_element(
                tag, {name: value or "" for name, value in attrs}, self._innermost
            )
            self._innermost.first_line = len(self.lines)
            self.elements.append(self._innermost)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close(tag)
        elif tag in BLOCK_TAGS:
            self._end_line()
        self._count(tag)

    def handle_data(self, data: str) -> None:
        line, element = self._line, self._innermost
        if element.unseen:
            return
        line.parts.append(data)
        if element.in_link or element.in_inline_furniture:
            num_chars = len(" ".join(data.split()))
            line.linked_chars += num_chars * element.in_link
            line.furniture_chars += num_chars * element.in_inline_furniture
        elif self._open["p"] and any(map(str.isalpha, data)):
            line.sentence = True

    def close(self) -> None:
        super().close()
        self._end_line()

    def _count(self, tag: str) -> None:
        self._line.tags += 1
        self._line.borders += tag in CONTAINER_TAGS

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            element = self._innermost
            if element.tag in BLOCK_TAGS and not element.unseen:
                self._end_line()
            closed_tag, element.last_line = element.tag, len(self.lines)
            self._open[closed_tag] -= 1
            self._innermost = element.parent

    def _end_line(self) -> None:
        line = self._line
        line.text, line.parts = " ".join("".join(line.parts).split()), []
        if line.text:
            line.heading = min(filter(self._open.get, HEADING_TAGS), default="")
            line.container = self._innermost.container
            self.lines.append(line)
            self._line = Line()


def _create_element(tag: str, attrs: dict[str, str], parent: Element) -> Element:
    """Create and classify a child element of ``parent``.

    Ads are the only inline boilerplate dropped here, since other flagged inline text may be part of the sentence.
    """
    element = Element(tag, attrs.get("class", ""), parent, parent.container)
    names = _tokenize_names(
        f"{element.kind} {attrs.get('id', '')} {attrs.get('role', '')}"
    )
    tokens = {token for name in names for token in name}
    aria_match = attrs.get("aria-hidden") == "true" or bool(
        BOILERPLATE_CAPTION.fullmatch(attrs.get("aria-label", ""))
    )
    name_match = any(map(BOILERPLATE_WORDS.issuperset, names)) or bool(
        tokens & ADVERT_WORDS or tokens & COMMENT_WORDS
    )
    if tag not in ("html", "body", "main") and parent.tag not in ("pre", "code"):
        element.furniture = tag in BOILERPLATE_TAGS or aria_match or name_match
        element.suspect = not element.furniture and not BOILERPLATE_WORDS.isdisjoint(
            tokens
        )
    is_hidden = (
        tag in NON_CONTENT_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    element.unseen = parent.unseen or is_hidden
    element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
    if tag in CONTAINER_TAGS:
        element.container = element
    elif tag not in BLOCK_TAGS:
        element.in_inline_furniture = parent.in_inline_furniture or element.furniture
        element.unseen |= element.furniture and not ADVERT_WORDS.isdisjoint(tokens)
    return element


def _tokenize_names(names: str) -> list[list[str]]:
    tokenized = (
        [token.lower() for token in _NAME_WORDS.findall(name)] for name in names.split()
    )
    return [
        tokens for tokens in tokenized if tokens and tokens[0] not in QUALIFIER_PREFIXES
    ]
