"""An encoder backed by a lookup table of token vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwell.encoders.base import check_batch_size
from chunkwell.functions.matrices import (
    to_list_array,
    normalize_rows,
    extract_valid_vectors,
)
from chunkwell.functions.text import (
    dictionary_encode_pieces,
    expand_pieces,
    tokenize_text,
    null_to_empty,
    iter_text_slices,
    tokenize_column,
)
from chunkwell.functions.vectors import is_valid_vector, l2_normalize, zero_vector
from chunkwell.operators.skew import salted_join
from chunkwell.operators.vector_sums import merge_partial_sums
from chunkwell.runtime import collect_if_small, truncate_lineage
from chunkwell.settings import BATCH_SIZE, EMBEDDING_DIM

# Size of the per-task LRU cache of token lookups. Pieces longer than MAX_WORD_LENGTH are not cached.
PIECE_CACHE_SIZE = 1 << 16
MAX_WORD_LENGTH = 64


class VocabularyEncoder:
    """Embed text as the L2-normalized sum of its token weights.

    Tokens are runs of letters in the lowercased text. Out-of-vocabulary tokens are ignored, and a
    text with no known tokens gets the zero vector. A small vocabulary is broadcast to avoid a
    shuffle. A larger one is joined to the tokens.
    """

    def __init__(self, vocabulary: DataFrame, dimension: int = EMBEDDING_DIM) -> None:
        """``vocabulary`` has one row per ``token`` with its ``weights``. Rows with invalid weights are ignored."""
        self._vocabulary = vocabulary.select("token", "weights")
        self.dimension = dimension

    @cached_property
    def name(self) -> str:
        """Encoder name, with an order-independent digest of the tokens and weights so stores can distinguish models."""
        if self._fetched is None:
            digest = self.entries().agg(F.bit_xor(_entry_hash())).first()[0] or 0
        else:
            digest = int(np.bitwise_xor.reduce(self._fetched["hash"].to_numpy()))
        return f"vocabulary-{self.dimension}-{digest % (1 << 64):016x}"

    def entries(self) -> DataFrame:
        """Return the vocabulary rows that have valid weights."""
        return self._vocabulary.filter(is_valid_vector("weights", self.dimension))

    def embed(
        self, df: DataFrame, text: str = "text_chunk", batch_size: int = BATCH_SIZE
    ) -> DataFrame:
        return self.embed_and_count(df, text, batch_size).drop("known_tokens")

    def embed_and_count(
        self, df: DataFrame, text: str = "text_chunk", batch_size: int = BATCH_SIZE
    ) -> DataFrame:
        """Add ``embedding`` and ``known_tokens``, the number of in-vocabulary token occurrences."""
        check_batch_size(batch_size)
        df = df.drop("embedding")
        if self._shared_model is None:
            return self._embed_by_join(df, text)
        return df.withColumn("_encoded", self._encode(text, batch_size)).select(
            *df.columns, "_encoded.*"
        )

    @cached_property
    def _fetched(self) -> pa.Table | None:
        """Valid entries and their hashes, or None if the vocabulary is too large to collect.

        Cached so that ``name`` and the broadcast share a single scan.
        """
        entries = collect_if_small(
            self._vocabulary.withColumn("hash", _entry_hash()), self.dimension
        )
        return (
            None
            if entries is None
            else entries.take(
                extract_valid_vectors(entries["weights"], self.dimension)[0]
            )
        )

    @cached_property
    def _shared_model(self) -> Broadcast | None:
        if self._fetched is None:
            return None
        weights = extract_valid_vectors(self._fetched["weights"], self.dimension)[1]
        token_to_id = {
            token: token_id
            for token_id, token in enumerate(self._fetched["token"].to_pylist())
        }
        return self._vocabulary.sparkSession.sparkContext.broadcast(
            (token_to_id, weights)
        )

    def _encode(self, text: str, batch_size: int) -> Column:
        broadcast_model = self._shared_model

        @F.arrow_udf("known_tokens bigint, embedding array<float>")
        def sum_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return encode_texts(batches, *broadcast_model.value, batch_size)

        return sum_weights(text)

    def _embed_by_join(self, df: DataFrame, text: str) -> DataFrame:
        """Embed each distinct text once via a join. The known-token count is summed as an extra vector element."""
        keyed_df = truncate_lineage(
            df.withColumn("_text", F.sha2(null_to_empty(text), 256))
        )
        token_counts_df = truncate_lineage(
            keyed_df.select("_text", text)
            .dropDuplicates(["_text"])
            .select("_text", F.explode(tokenize_column(text)).alias("token"))
            .groupBy("_text", "token")
            .agg(F.count("*").cast("double").alias("uses"))
        )
        weighted_vector = F.transform(
            F.array_append("weights", F.lit(1).cast("float")),
            lambda weight: weight * F.col("uses"),
        )
        token_weights_df = salted_join(
            token_counts_df, self.entries(), ["token"], spread_by=["_text"]
        )
        embeddings_df = merge_partial_sums(
            token_weights_df.select("_text", weighted_vector.alias("total")), ["_text"]
        ).select(
            "_text",
            F.element_at("total", -1).cast("long").alias("known_tokens"),
            l2_normalize(F.slice("total", 1, self.dimension))["unit"].alias(
                "embedding"
            ),
        )
        return salted_join(
            keyed_df,
            embeddings_df.hint("merge"),
            ["_text"],
            "left",
            spread_by=df.columns,
        ).select(
            *df.columns,
            F.coalesce("known_tokens", F.lit(0)).alias("known_tokens"),
            F.coalesce("embedding", zero_vector(self.dimension)).alias("embedding"),
        )


def encode_texts(
    batches: Iterator[pa.Array],
    token_to_id: dict[str, int],
    weights: np.ndarray,
    batch_size: int,
) -> Iterator[pa.StructArray]:
    """Yield ``known_tokens`` and ``embedding`` for each text, in slices to bound memory on long or numerous texts."""

    def lookup_token_ids(piece: str) -> tuple[int, ...]:
        return tuple(
            token_to_id[token] for token in tokenize_text(piece) if token in token_to_id
        )

    cached_lookup = lru_cache(PIECE_CACHE_SIZE)(lookup_token_ids)
    vector_bytes = 4 * weights.shape[1]
    for texts in chain.from_iterable(
        iter_text_slices(arrow_batch, vector_bytes) for arrow_batch in batches
    ):
        pieces, occurrences, offsets = dictionary_encode_pieces(texts)
        ids_by_piece = [
            (
                cached_lookup(piece)
                if len(piece) <= MAX_WORD_LENGTH
                else lookup_token_ids(piece)
            )
            for piece in pieces
        ]
        token_ids = expand_pieces(
            pa.array(ids_by_piece, pa.list_(pa.int32())), occurrences, offsets
        )
        ids_by_text = np.split(
            token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[1:-1]
        )
        vectors = np.empty((len(texts), weights.shape[1]), dtype=np.float32)
        for start in range(0, len(texts), batch_size):
            batch = slice(start, start + batch_size)
            vectors[batch] = normalize_rows(
                [_sum_rows(weights, ids) for ids in ids_by_text[batch]]
            )
        columns = [token_ids.value_lengths().cast(pa.int64()), to_list_array(vectors)]
        yield pa.StructArray.from_arrays(columns, ["known_tokens", "embedding"])


def _entry_hash() -> Column:
    return F.xxhash64("token", "weights")


def _sum_rows(weights: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    """Sum the tokens' weights in vocabulary order, so rounding does not depend on word order or batching."""
    unique_ids, counts = np.unique(token_ids, return_counts=True)
    return counts.astype(np.float64) @ weights.take(unique_ids, axis=0).astype(
        np.float64
    )
