"""Test that keyword search prunes common terms' postings yet matches brute-force BM25. All texts are synthetic."""

import math
import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from chunkwell.jobs.keyword_index import KeywordIndex
from chunkwell.operators.keywords import (
    NUM_TOP_WEIGHTS,
    top_weights_per_token,
    plan_query_tokens,
    build_postings,
)
from chunkwell.runtime import truncate_lineage
from tests.comparing import (
    session_with_limits,
    collect_task_metrics,
    collect_sorted_tuples,
)

WORDS = ["".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=2)]


def sentence(seed, num_words):
    return " ".join(
        random.Random(seed).choices(
            WORDS, [1 / (rank + 1) for rank in range(len(WORDS))], k=num_words
        )
    )


# A third of the records have identical text.
TEXTS = {
    f"r{n:03}": sentence(n if n % 3 else 0, 5 + n % 50 if n % 3 else 30)
    for n in range(600)
} | {"null": None}
QUESTIONS = [f"aa ab {sentence(1_000 + n, n % 9)}" for n in range(40)] + [
    "unknown",
    TEXTS["r000"].upper(),
]


def brute_force_search(question, k):
    counts_by_id = {key: Counter((text or "").split()) for key, text in TEXTS.items()}
    doc_freqs = Counter(
        term for term_counts in counts_by_id.values() for term in term_counts
    )
    avg_length = sum(
        term_counts.total() for term_counts in counts_by_id.values()
    ) / len(counts_by_id)
    scores = Counter()
    for (key, term_counts), term in product(
        counts_by_id.items(), set(question.lower().split())
    ):
        if tf := term_counts[term]:
            idf = math.log((len(counts_by_id) + 1) / (doc_freqs[term] + 0.5))
            scores[key] += (
                idf * 2.2 * tf / (tf + 0.3 + 0.9 * term_counts.total() / avg_length)
            )
    return [
        (key, -neg_score)
        for neg_score, key in sorted(
            (-round(score, 6), key) for key, score in scores.items()
        )[:k]
    ]


def make_search_inputs(spark):
    records = pa.table({"id": list(TEXTS), "text_chunk": list(TEXTS.values())})
    queries = pa.table({"search_id": range(len(QUESTIONS)), "query_text": QUESTIONS})
    return (
        spark.createDataFrame(table).selectExpr("*", "'c' collection_name")
        for table in (records, queries)
    )


def test_reopened_index_matches_brute_force_ranking(spark, tmp_path):
    session = session_with_limits(spark, BUCKET_BYTES=20_000)
    records, queries = make_search_inputs(session)
    with pytest.raises(FileNotFoundError, match="no keyword index"):
        KeywordIndex(session, str(tmp_path)).search(queries)
    KeywordIndex(session, str(tmp_path)).build(records)
    for k in (10, NUM_TOP_WEIGHTS + 1):
        actual = collect_sorted_tuples(
            KeywordIndex(session, str(tmp_path)).search(queries, k),
            "search_id",
            "rank",
            "id",
            "bm25",
        )
        rankings = enumerate(brute_force_search(question, k) for question in QUESTIONS)
        assert actual == [
            (search_id, rank, *hit)
            for search_id, hits in rankings
            for rank, hit in enumerate(hits, 1)
        ]


def test_candidate_generation_skips_most_postings(spark):
    records, queries = make_search_inputs(spark)
    postings = build_postings(records)
    query_tokens = plan_query_tokens(queries, top_weights_per_token(postings))
    (_, scanned), (_, skipped) = collect_sorted_tuples(
        query_tokens.join(postings, "token").groupBy("minor").count()
    )
    assert scanned < skipped


def test_ranking_is_unchanged_by_small_segments_tiles_and_posting_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("chunkwell.jobs.keyword_index.POSTINGS_PER_ROW", 7)
    session = session_with_limits(spark, TILE_VECTORS=20, TASK_ROWS=15)
    records, queries = make_search_inputs(session)
    hits = KeywordIndex(session, str(tmp_path)).build(records).search(queries)
    rankings = enumerate(brute_force_search(question, 10) for question in QUESTIONS)
    expected = [
        (search_id, rank, *hit)
        for search_id, top_hits in rankings
        for rank, hit in enumerate(top_hits, 1)
    ]
    assert collect_sorted_tuples(hits, "search_id", "rank", "id", "bm25") == expected


def test_query_record_pairs_are_not_shuffled(spark, tmp_path):
    df = spark.range(1_000).selectExpr(
        "'c' collection_name", "id search_id", "lpad(id, 4, '0') id", "'aa ab' text"
    )
    df = truncate_lineage(df)
    index = KeywordIndex(spark, str(tmp_path)).build(
        df.withColumnRenamed("text", "text_chunk")
    )
    queries = df.withColumnRenamed("text", "query_text")
    actual, metrics = collect_task_metrics(
        spark, lambda: collect_sorted_tuples(index.search(queries), "search_id", "id")
    )
    assert actual == [
        (search_id, f"{record_id:04}")
        for search_id in range(1_000)
        for record_id in range(10)
    ]
    assert metrics["shuffled"] < 1_000 * 1_000
