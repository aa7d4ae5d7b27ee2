"""A persistent inverted index of each collection, for names and terms outside the encoder's vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chunkwell.operators.keywords import (
    TERM_KEY,
    find_keyword_hits,
    top_weights_per_token,
    plan_query_tokens,
    build_postings,
)
from chunkwell.runtime import truncate_lineage
from chunkwell.settings import TOP_K
from chunkwell.sources.bucketed import BucketedTable

# Maximum postings per row. Storing them in lists costs a few bytes per posting instead of a full row.
POSTINGS_PER_ROW = 4_096


class KeywordIndex:
    """Posting lists bucketed and sorted by token, plus the top weights for each token.

    Weights depend on collection-wide statistics, so the index is a snapshot: rebuild it after loads.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._postings = BucketedTable(
            spark, path, bucket_by=TERM_KEY, sort_by=TERM_KEY
        )

    def build(self, records: DataFrame) -> KeywordIndex:
        """Index the ``text_chunk`` of every record, regardless of its embedding. Null text produces no tokens."""
        self._postings.replace(
            build_postings(records, POSTINGS_PER_ROW), top_weights_per_token
        )
        return self

    def search(self, searches: DataFrame, k: int = TOP_K) -> DataFrame:
        """Run ``find_keyword_hits`` for ``searches``, as returned by ``deduplicate_searches``.

        A search that shares no tokens with its collection returns no hits.
        """
        if (top_weights := self._postings.companion()) is None:
            raise FileNotFoundError(
                f"no keyword index has been built at {self._postings.path}"
            )
        return find_keyword_hits(
            truncate_lineage(plan_query_tokens(searches, top_weights, k)),
            self._postings.read,
            k,
        )
