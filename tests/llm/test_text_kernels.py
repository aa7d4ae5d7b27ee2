import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chunkwell.llm.kernels import tokens
from chunkwell.llm.kernels.arrays import merge_intervals, rebatch_by_group
from chunkwell.llm.kernels.tokens import TextEncoder, TokenizerFile
from chunkwell.llm.kernels.words import (
    ngram_hashes,
    split_normalized_words,
    split_words,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, token_ids

TEXT_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85  　.,'<aZé漢7\x00",
    "  ",
    "'s",
    "'ll",
    " the",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.text(max_size=12)
    | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(TokenizerFile.read())


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_to_lists(encoder, texts) == [token_ids(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 10)
    assert (
        encode_to_lists(encoder, EDGE_CASE_TEXTS)
        == encode_to_lists(encoder, EDGE_CASE_TEXTS)
        == [token_ids(text) for text in EDGE_CASE_TEXTS]
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_file = TokenizerFile.read(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    assert TokenizerFile.read().splits_at_words and not tokenizer_file.splits_at_words
    assert encode_to_lists(TextEncoder(tokenizer_file), EDGE_CASE_TEXTS) == [
        token_ids(text, "word_bpe_49k.json") for text in EDGE_CASE_TEXTS
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, ngram_size):
    texts = [*texts, *texts[:1]]
    expected_words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    ngrams = [
        tuple(words[start : start + ngram_size])
        for words in expected_words
        for start in range(len(words) - ngram_size + 1)
    ]
    words = split_words(pa.array(texts, pa.string()))
    hashes = ngram_hashes(words.hashes, ngram_size)[
        words.gram_places(ngram_size)[0]
    ].tolist()
    assert np.diff(words.offsets).tolist() == list(map(len, expected_words))
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_normalized_words_ignore_case_and_punctuation():
    raw_hashes, normalized_hashes = (
        split_normalized_words(pa.array([text])).hashes
        for text in ("“Élan”—No. 42!", "élan no 42")
    )
    assert (
        raw_hashes.tolist() == normalized_hashes.tolist()
        and len(normalized_hashes) == 3
    )


def test_adjacent_and_nested_intervals_merge():
    starts, ends = merge_intervals(
        np.array([7, 0, 1, 5, 12]), np.array([9, 5, 2, 6, 13])
    )
    assert [*zip(starts, ends)] == [(0, 6), (7, 9), (12, 13)]


def test_groups_are_never_split_between_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2, 3], [3, 4])
    ]
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_group(batches, "key")
        for start, end in zip(offsets, offsets[1:])
    ]
    assert groups == [[1, 1, 1], [2], [3, 3], [4]]
