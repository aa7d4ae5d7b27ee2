"""A lexical encoder that needs no model file: signed feature hashing (Weinberger et al., 2009)."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwell.encoders.base import check_batch_size
from chunkwell.functions.matrices import to_list_array, normalize_rows
from chunkwell.functions.text import dictionary_encode_pieces, expand_pieces
from chunkwell.settings import BATCH_SIZE, EMBEDDING_DIM


class HashingEncoder:
    """Embed text by adding +1 or -1 for each lowercased word at an index derived from its MD5 digest.

    Similarity reflects word overlap only, not semantics.
    """

    def __init__(self, dimension: int = EMBEDDING_DIM) -> None:
        self.dimension = dimension
        self.name = f"hashing-{dimension}"

    def embed(
        self, df: DataFrame, text: str = "text_chunk", batch_size: int = BATCH_SIZE
    ) -> DataFrame:
        check_batch_size(batch_size)
        dimension = self.dimension

        @F.arrow_udf("array<float>")
        def hash_words(texts: pa.Array) -> pa.Array:
            pieces, occurrences, offsets = dictionary_encode_pieces(texts)
            slots = expand_pieces(
                _hash_to_slots(pieces, dimension), occurrences, offsets
            )
            vectors = np.empty((len(texts), dimension), dtype=np.float32)
            for start in range(0, len(texts), batch_size):
                counts = _count_slots(slots.slice(start, batch_size), 2 * dimension)
                vectors[start : start + batch_size] = normalize_rows(
                    counts[:, :dimension] - counts[:, dimension:]
                )
            return to_list_array(vectors)

        return df.withColumn("embedding", hash_words(text))


def _hash_to_slots(pieces: list[str], dimension: int) -> pa.ListArray:
    """Hash each piece's words to slots. Slots below ``dimension`` have a positive sign, the rest negative.

    The first four bytes of the digest determine the vector index, and the next bit determines the sign.
    """
    digests, offsets = [], [0]
    for piece in pieces:
        for word in piece.lower().split():
            digests.append(hashlib.md5(word.encode(), usedforsecurity=False).digest())
        offsets.append(len(digests))
    digest_ints = np.frombuffer(b"".join(digests), dtype=">u4").reshape(-1, 4)
    slots = digest_ints[:, 0] % dimension + (digest_ints[:, 1] >> 31) * dimension
    return pa.ListArray.from_arrays(offsets, slots.astype(np.int32))


def _count_slots(slots: pa.ListArray, num_slots: int) -> np.ndarray:
    """Return a matrix of slot counts with one row per text and ``num_slots`` columns."""
    flat_indices = slots.flatten().to_numpy() + np.repeat(
        np.arange(len(slots)) * num_slots, slots.value_lengths().to_numpy()
    )
    return np.bincount(flat_indices, minlength=len(slots) * num_slots).reshape(
        len(slots), num_slots
    )
