import re
from itertools import combinations

import pyarrow as pa
import pytest

from chunkwell.llm import near_duplicates
from chunkwell.llm.kernels.sketches import (
    SimilarityConfig,
    estimate_jaccard,
    minhash_signatures,
    hamming_distance,
    odd_sketches,
)
from chunkwell.llm.near_duplicates import group_near_duplicates
from chunkwell.llm.queries import near_duplicate_groups
from chunkwell.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    assign_doc_ids,
    random_words,
    read_sample_texts,
    make_dirty_docs_df,
)


def brute_force_duplicates(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    group_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (
            group_ids[a] != group_ids[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in texts
    )


def test_sample_groups_match_sql_and_brute_force_on_bigrams(spark, sample_dir):
    rows = collect_rows(near_duplicate_groups(spark, sample_dir))
    assert_same_rows(rows, run_sql(NEAR_DUPLICATE_GROUPS, sample_dir))
    assert sorted(tuple(row.values()) for row in rows) == brute_force_duplicates(
        read_sample_texts(sample_dir), 2
    )


def test_groups_clusters_chains_and_edge_cases_with_small_blocks_and_tiles(
    cramped, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4_000)
    monkeypatch.setattr(near_duplicates, "TILE_SKETCHES", 20)
    cluster_base = random_words(1, 200)
    loose_cluster_base = random_words(2, 200)
    chain = random_words(3, 400)
    borderline = random_words(4, 104)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *[random_words(5, 30)] * 150,
            *(apply_random_edits(cluster_base, n, n % 7) for n in range(140)),
            *(apply_random_edits(loose_cluster_base, 200 + n, 3) for n in range(80)),
            *(chain[start : start + 100] for start in range(0, 300, 10)),
            borderline,
            borderline[:84],
            borderline[21:],
            random_words(6, 20_000),
            [*random_words(6, 19_000), *random_words(7, 1_000)],
            [*random_words(6, 15_000), *random_words(8, 5_000)],
        ]
    )
    assert collect_sorted_tuples(
        group_near_duplicates(make_dirty_docs_df(cramped, texts))
    ) == brute_force_duplicates(texts, 5)


def test_prunes_templated_pages_from_buckets_without_losing_matches(spark, monkeypatch):
    original_prune = near_duplicates._without_loners
    pruned_ids = set()

    def prune_spy(members_df, *args):
        remaining_df = original_prune(members_df, *args)
        pruned_ids.update(
            doc_id
            for doc_id, _ in {*collect_sorted_tuples(members_df, *key_columns)}
            - {*collect_sorted_tuples(remaining_df, *key_columns)}
        )
        return remaining_df

    monkeypatch.setattr(near_duplicates, "_without_loners", prune_spy)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1_000)
    monkeypatch.setattr(near_duplicates, "TILE_SKETCHES", 1)
    template = random_words(1, 84)
    key_columns = ["doc_id", "bucket"]
    # Pairs of pages with ten unique words each are exactly at the similarity threshold; pages with more fall below it.
    texts = {
        n: " ".join([*template, *random_words(10 + n, n_unique)])
        for n, n_unique in enumerate([25] * 60 + [11] + [10] * 3)
    }
    expected = brute_force_duplicates(texts, 5)
    assert (
        collect_sorted_tuples(group_near_duplicates(make_df(spark, [*texts.items()])))
        == expected
    )
    assert pruned_ids >= set(range(60)) and [row[2] for row in expected[60:]] == [
        60,
        61,
        61,
        61,
    ]


def test_empty_corpus_has_no_groups(spark):
    assert collect_rows(group_near_duplicates(make_df(spark, []))) == []


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95])
def test_sketches_estimate_jaccard_and_keep_pairs_at_threshold(similarity):
    config = SimilarityConfig(1, similarity)
    n_shared = round(100 * similarity)
    pairs = [[f"{pair}-{word}" for word in range(100)] for pair in range(1_000)]
    text_arrays = (
        pa.array([" ".join(words[:size]) for words in pairs])
        for size in (100, n_shared)
    )
    full_signatures, prefix_signatures = (
        minhash_signatures(*config.shingles(texts)) for texts in text_arrays
    )
    distances = hamming_distance(
        odd_sketches(full_signatures), odd_sketches(prefix_signatures)
    )
    estimates = estimate_jaccard(distances)
    assert (
        abs(estimates.mean() - similarity) < 0.01
        and estimates.std() < 0.1 * (1 - similarity) ** 0.5
    )
    assert distances.max() <= config.most_odd_bits
    assert (
        (config.bands(full_signatures) == config.bands(prefix_signatures))
        .any(axis=1)
        .all()
    )
    assert (
        hamming_distance(
            odd_sketches(full_signatures[1:]), odd_sketches(prefix_signatures[:-1])
        ).min()
        > SimilarityConfig().most_odd_bits
    )
