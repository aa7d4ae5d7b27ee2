"""Page readers: functions that extract per-page text from PDF bytes and raise on failure.

The built-in reader has no dependencies and supports simple PDFs: a classic cross-reference table,
uncompressed or Flate-compressed pages, and cp1252 text. Publisher PDFs with embedded fonts
or object streams need a full-featured reader, which the caller passes to the jobs as ``readers``.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

PageReader = Callable[[bytes], list[str]]

_STARTXREF_RE = re.compile(rb"startxref\s+(\d+)\s+%%EOF[\s\0]*\Z")
_XREF_LINE_RE = re.compile(rb"(\d+) (\d+)(?: ([nf]))?")
_OBJECT_RE = re.compile(rb"\s*(\d+)\s+\d+\s+obj(.*?)(?:endobj|stream\r?\n)", re.S)
_INDIRECT_REF_RE = re.compile(rb"(\d+)\s+\d+\s+R")
_STREAM_END_RE = re.compile(rb"\s*endstream")
_SHOW_TEXT_RE = re.compile(rb"\(((?:[^\\()]++|\\.)*+)\)\s*Tj", re.S)
_UNSUPPORTED_TEXT_OP_RE = re.compile(rb"""\]\s*TJ|[>)]\s*(?:Tj|['"])|\sDo\b""")
_ESCAPE_RE = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.S)

# Backslash escapes in PDF strings and their decoded values. An escaped line break is a line continuation.
_ESCAPE_SEQUENCES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}


class UnreadablePdfError(ValueError):
    """Raised when the input is not a PDF or any of its pages cannot be parsed."""


def read_plain_pdf(content: bytes) -> list[str]:
    """Return each page's text in page tree order, one line per ``Tj`` string. Raise if any page is unreadable."""
    if not content.startswith(b"%PDF-"):
        raise UnreadablePdfError("not a PDF")
    startxref = _STARTXREF_RE.search(content, max(len(content) - 1024, 0))
    if not startxref:
        raise UnreadablePdfError("cut off")
    xref_table, _, trailer = content[int(startxref[1]) : startxref.start()].partition(
        b"trailer"
    )
    if b"/Encrypt" in trailer:
        raise UnreadablePdfError("encrypted")
    offsets = _parse_xref_offsets(xref_table)

    def get_object(obj_num: int) -> re.Match:
        obj_match = _OBJECT_RE.match(content, offsets.get(obj_num, len(content)))
        if not obj_match or int(obj_match[1]) != obj_num:
            raise UnreadablePdfError(f"object {obj_num} is missing")
        return obj_match

    stack = [
        tree
        for root in _links(trailer, b"Root")
        for tree in _links(get_object(root)[2], b"Pages")
    ]
    if not stack:
        raise UnreadablePdfError("no page tree")
    pages, visited = [], set()
    while stack:
        obj_num = stack.pop()
        node = get_object(obj_num)[2]
        if b"/Kids" in node and obj_num not in visited:
            visited.add(obj_num)
            stack += reversed(_links(node, b"Kids"))
        elif re.search(rb"/Type\s*/Page\b", node):
            pages.append(
                _extract_page_text(
                    b"\n".join(
                        _decode_stream(get_object(ref))
                        for ref in _links(node, b"Contents")
                    )
                )
            )
        else:
            raise UnreadablePdfError(f"object {obj_num} is not a page")
    return pages


def _parse_xref_offsets(xref_table: bytes) -> dict[int, int]:
    if not xref_table.lstrip().startswith(b"xref"):
        raise UnreadablePdfError("no classic cross-reference table")
    offsets, obj_num = {}, 0
    for first_field, _, entry_type in _XREF_LINE_RE.findall(xref_table):
        if entry_type == b"n":
            offsets[obj_num] = int(first_field)
        obj_num = obj_num + 1 if entry_type else int(first_field)
    return offsets


def _links(dictionary: bytes, key: bytes) -> list[int]:
    """Return the object numbers in a dictionary entry that holds one indirect reference or an array of them."""
    entry = re.search(rb"/" + key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", dictionary)
    return (
        [int(obj_num) for obj_num in _INDIRECT_REF_RE.findall(entry[1])]
        if entry
        else []
    )


def _decode_stream(obj_match: re.Match) -> bytes:
    length = re.search(rb"/Length\s+(\d+)", obj_match[2])
    if not length or not _STREAM_END_RE.match(
        obj_match.string, obj_match.end() + int(length[1])
    ):
        raise UnreadablePdfError("a page's length is wrong")
    data = obj_match.string[obj_match.end() : obj_match.end() + int(length[1])]
    if b"/Filter" not in obj_match[2]:
        return data
    if not re.search(
        rb"/Filter\s*(/FlateDecode\b|\[\s*/FlateDecode\s*\])", obj_match[2]
    ):
        raise UnreadablePdfError("a page has an unknown filter")
    return zlib.decompress(data)


def _extract_page_text(content_stream: bytes) -> str:
    def unescape(match: re.Match) -> bytes:
        return (
            bytes([int(match[1], 8) & 0xFF])
            if match[1]
            else _ESCAPE_SEQUENCES.get(match[2], match[2])
        )

    segments = _SHOW_TEXT_RE.split(content_stream)
    if _UNSUPPORTED_TEXT_OP_RE.search(b" ".join(segments[::2])):
        raise UnreadablePdfError("a page needs a full reader")
    return _ESCAPE_RE.sub(unescape, b"\n".join(segments[1::2])).decode("cp1252")
