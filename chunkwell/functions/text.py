"""Text helpers for whitespace normalization, tokenization, snippets and chunk overlap."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chunkwell.settings import CHUNK_OVERLAP, SNIPPET_LENGTH

# Matches Python's str.split() definition of whitespace: Unicode White_Space plus U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_RUN = r"[\p{IsWhite_Space}\x1C-\x1F]+"

ELLIPSIS = "..."

# Processing text takes many times its size in memory, so tasks work in slices of about this many bytes.
SLICE_BYTES = 2 << 20


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def clean_whitespace(text: Column | str) -> Column:
    """Collapse ASCII whitespace and trim, as ingest does. Non-breaking spaces are preserved."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse all Unicode whitespace and trim, leaving words separated by single spaces."""
    return F.trim(F.regexp_replace(text, WHITE_SPACE_RUN, " "))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return strip(null_to_empty(text)) == ""


def tokenize_text(text: str) -> list[str]:
    """Split text into lowercase alphabetic tokens for vocabulary lookup."""
    lowered = text.lower()
    if lowered.isalpha():
        return [lowered]
    return [
        "".join(chars)
        for is_letter, chars in groupby(lowered, str.isalpha)
        if is_letter
    ]


def tokenize_column(text: Column | str) -> Column:
    """Apply ``tokenize_text`` to a column.

    Uses a UDF because the JVM recognizes fewer Unicode letters than Python, so a regex would give different tokens.
    """

    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return split_tokens(texts)

    return split(text)


def iter_text_slices(texts: pa.Array, result_bytes: int = 0) -> Iterator[pa.Array]:
    """Split texts or file contents into consecutive slices that exceed ``SLICE_BYTES`` by at most their last item.

    ``result_bytes`` is added to each item's size to account for fixed-size output, such as its embedding.
    """
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + result_bytes
    )
    starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)[1]
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def split_tokens(texts: pa.Array) -> pa.ListArray:
    pieces, indices, offsets = dictionary_encode_pieces(texts)
    return expand_pieces(
        pa.array(map(tokenize_text, pieces), pa.list_(pa.string())), indices, offsets
    )


def dictionary_encode_pieces(
    texts: pa.Array,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the pieces, so Python processes each only once.

    Returns the distinct pieces, the dictionary index of every occurrence, and the offsets that
    delimit each text's occurrences.
    """
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = pieces.flatten().dictionary_encode()
    return (
        encoded.dictionary.to_pylist(),
        encoded.indices.to_numpy(),
        pieces.offsets.to_numpy(),
    )


def expand_pieces(
    features: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Replace each dictionary index with that piece's features, returning one flat list per text."""
    gathered = features.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.flatten())


def word_count(normalized: Column | str) -> Column:
    """Count the words in normalized text. Counts spaces to avoid building an array."""
    space_count = F.octet_length(normalized) - F.octet_length(
        F.replace(normalized, F.lit(" "))
    )
    return F.coalesce(
        space_count + (F.octet_length(normalized) > 0).cast("int"), F.lit(0)
    ).cast("long")


def truncate_text(normalized: Column, limit: int = SNIPPET_LENGTH) -> Column:
    """Truncate normalized text to at most ``limit`` code points, ending with an ellipsis if truncated."""
    if limit < len(ELLIPSIS):
        raise ValueError(f"a snippet needs room for its ellipsis, got limit {limit}")
    truncated = F.concat(
        F.rtrim(F.substring(normalized, 1, limit - len(ELLIPSIS))), F.lit(ELLIPSIS)
    )
    return F.when(F.length(normalized) <= limit, normalized).otherwise(truncated)


def snippet(text: Column | str, limit: int = SNIPPET_LENGTH) -> Column:
    """Return a single-line preview of the text, or an empty string for null."""
    return truncate_text(normalize_whitespace(null_to_empty(text)), limit)


def has_word_overlap(
    previous: Column, current: Column, overlap: int = CHUNK_OVERLAP
) -> Column:
    """Check whether normalized ``current`` starts with the last ``overlap`` words of ``previous``."""
    prefix = F.substring_index(current, " ", overlap)
    return (word_count(prefix) == overlap) & prefix.eqNullSafe(
        F.substring_index(previous, " ", -overlap)
    )


def drop_leading_words(normalized: Column, count: int) -> Column:
    """Remove the first ``count`` words from normalized text."""
    return F.ltrim(
        F.substr(normalized, F.length(F.substring_index(normalized, " ", count)) + 1)
    )


def join_texts(texts: Column) -> Column:
    """Join an array of normalized texts with single spaces, skipping null and empty elements."""
    return F.array_join(F.array_remove(texts, ""), " ")
