from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from chunkwell.llm.kernels.grammar import MIN_PAIR_FREQUENCY, compress
from chunkwell.llm.queries import stored_tokens
from chunkwell.llm.token_store import read_token_store, write_token_store
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    token_checksum,
    make_df,
    assign_doc_ids,
    pack_token_ids,
    random_words,
    read_sample_texts,
    token_ids,
    make_dirty_docs_df,
)

TOKEN_RUNS = st.tuples(
    st.lists(st.integers(0, 3), min_size=1, max_size=4), st.integers(1, 40)
)


def expected_rows(texts, digest_fn):
    rows, start = [], 0
    for doc_id in sorted(texts):
        ids = token_ids(texts[doc_id])
        rows.append((doc_id, start, len(ids), digest_fn(ids)))
        start += len(ids)
    return rows


def max_pair_count(sequence):
    """Return the number of non-overlapping occurrences of the most frequent adjacent pair."""
    pair_counts = Counter(
        pair for pair in pairwise(sequence.tolist()) if pair[0] != pair[1]
    )
    for symbol, run in groupby(sequence.tolist()):
        pair_counts[symbol, symbol] += len(list(run)) // 2
    return max(pair_counts.values())


def test_sample_round_trips(spark, sample_dir):
    assert collect_sorted_tuples(stored_tokens(spark, sample_dir)) == expected_rows(
        read_sample_texts(sample_dir), token_checksum
    )


def test_edge_case_documents_support_full_scan_and_lookup_by_id(cramped, tmp_path):
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(random_words(n % 7, 40) for n in range(60)),
            random_words(1, 30) * 900,
        ]
    )
    path = str(tmp_path / "store [1]")
    expected = expected_rows(texts, pack_token_ids)
    write_token_store(make_dirty_docs_df(cramped, texts), path, shard_bytes=1_000)
    assert collect_sorted_tuples(read_token_store(cramped, path)) == expected
    assert (
        collect_sorted_tuples(
            read_token_store(cramped, path, [5, *(row[0] for row in expected[::9])])
        )
        == expected[::9]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(make_df(cramped, []), path)


def test_empty_corpus_writes_empty_store(spark, tmp_path):
    write_token_store(make_df(spark, []), str(tmp_path))
    assert collect_sorted_tuples(read_token_store(spark, str(tmp_path))) == []


@settings(deadline=None, max_examples=200)
@given(st.lists(TOKEN_RUNS, min_size=1), st.data())
def test_any_range_decodes_exactly(runs, data):
    ids = np.array(
        [token_id for pattern, repeats in runs for token_id in pattern * repeats],
        np.uint32,
    )
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))
    decoded = compress(ids).decode(np.array([start, 0]), np.array([end, len(ids)]))
    assert decoded.tolist() == [*ids[start:end], *ids]


def test_nested_rules_compress_repetitive_input():
    grammar = compress(
        np.tile(np.random.default_rng(0).permutation(100).astype(np.uint32), 500)
    )
    assert (
        sum(array.nbytes for array in grammar) < 5_000
        and grammar.expansion_lengths.max() >= 50
    )


def test_infrequent_repeated_passage_compresses_to_one_symbol():
    unique_ids = np.random.default_rng(0).permutation(50_000).reshape(5, -1) + 200
    ids = (
        np.hstack([unique_ids, np.tile(np.arange(200), (5, 1))])
        .ravel()
        .astype(np.uint32)
    )
    grammar = compress(ids)
    assert len(grammar.sequence) == 50_005 and grammar.expansion_lengths.max() == 200
    assert np.array_equal(grammar.decode(np.array([0]), np.array([len(ids)])), ids)


@pytest.mark.parametrize("symbols", [2, 30, 3_000])
def test_remaining_pairs_are_below_min_frequency(symbols):
    ids = (np.random.default_rng(0).zipf(1.3, 100_000) % symbols).astype(np.uint32)
    grammar = compress(ids)
    assert max_pair_count(grammar.sequence) < MIN_PAIR_FREQUENCY
    assert np.array_equal(grammar.decode(np.array([0]), np.array([len(ids)])), ids)


def test_large_vocabulary_uses_32_bit_symbols():
    ids = np.concatenate(
        [np.arange(70_000), np.tile([69_999, 3, 68_000], 3_000)]
    ).astype(np.uint32)
    grammar = compress(ids)
    assert grammar.sequence.itemsize == 4 and len(grammar.rules) > 1
    assert np.array_equal(grammar.decode(np.array([0]), np.array([len(ids)])), ids)
