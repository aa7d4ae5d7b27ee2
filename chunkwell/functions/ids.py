"""Deterministic IDs for documents, chunks and records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chunkwell.functions.text import null_to_empty, strip

DIGEST_LENGTH = 8

# URL patterns used to find the path segment that holds the document name.
URL_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
URL_PATH = URL_SCHEME + r"(?://[^/?#]*)?([^?#]*)"
SCHEME_WITH_PARAMETERS = r"^(?i:https?|ftp):"

# An input chunk number must be a decimal (sign, integer part, fraction, exponent) with magnitude below 10 ** 15.
DECIMAL_NUMBER = r"\A([+-]?)(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z"
MAX_DIGITS = 15


def derive_doc_id(source_path: Column | str) -> Column:
    """Build a document ID from the file stem and a short SHA-1 digest of the full path, e.g. ``alpha-b8379310``.

    The ID depends on the path, not the content. If the path has no stem, the ID is just the digest.
    """
    path = strip(source_path)
    url_path = F.regexp_extract(path, URL_PATH, 1)
    file_path = (
        F.when(
            path.rlike(SCHEME_WITH_PARAMETERS),
            F.regexp_replace(url_path, r";[^/]*\z", ""),
        )
        .when(path.rlike(URL_SCHEME), url_path)
        .otherwise(path)
    )
    segments = F.array_remove(F.array_remove(F.split(file_path, "/"), ""), ".")
    stem = F.regexp_replace(
        F.try_element_at(segments, F.lit(-1)), r"(?!\A)\.[^.]+\z", ""
    )
    digest = F.substring(F.sha1(path), 1, DIGEST_LENGTH)
    return F.concat(null_to_empty(F.concat(stem, F.lit("-"))), digest)


def parse_chunk_number(chunk_id: Column) -> Column:
    """Parse a chunk number of any type to a long, truncating toward zero. Invalid values become null.

    The integer part is extracted from the digit string, because a floating-point cast could round it up.
    """
    text = F.trim(chunk_id.cast("string"))
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, DECIMAL_NUMBER, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    integer_length = (
        F.length(digits)
        - F.length(fraction)
        + F.coalesce(exponent.try_cast("double"), F.lit(0))
    )
    return (
        F.when(text.rlike(rf"\A[0-9]{{1,{MAX_DIGITS}}}\z"), text)
        .when(~text.rlike(DECIMAL_NUMBER), None)
        .when((digits == "") | (integer_length <= 0), "0")
        .when(
            integer_length <= MAX_DIGITS,
            F.concat(sign, F.rpad(digits, integer_length.try_cast("int"), "0")),
        )
    ).try_cast("long")


def record_id(doc_id: Column, chunk_id: Column) -> Column:
    """Build a record's key within its collection: ``doc_id:chunk_id``."""
    return F.concat(doc_id, F.lit(":"), chunk_id.cast("string"))
