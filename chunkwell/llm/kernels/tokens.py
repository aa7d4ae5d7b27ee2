"""Encode texts to token ids with the tokenizers library, caching results so each distinct word is encoded once."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chunkwell.llm.kernels.arrays import (
    from_binary,
    sizes_to_offsets,
    concat_ranges,
    to_binary,
)
from chunkwell.llm.kernels.words import hash_strings

TOKEN_DTYPE = np.dtype("<u4")
EOS_TOKEN_ID = 2
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text tokenized per batch, and the per-task memory budget for the word cache.
TOKENIZER_BLOCK_BYTES = 1 << 20
MEMO_BYTES = 48 << 20
WORDS_PER_CALL = 64

# A byte-level pre-tokenizer always starts a new word at the last whitespace before a visible character,
# and at a period or comma after a letter. The visible set excludes lead bytes that can begin a Unicode space.
WHITESPACE_BYTES = b" \n"
PUNCTUATION_BYTES = b".,"
VISIBLE_FIRST_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]


class TokenizerFile(NamedTuple):
    """A tokenizer's JSON definition, shipped to the executors so they don't need a local copy of the file."""

    definition: str
    splits_at_words: bool

    @classmethod
    def read(cls, path: str | None = None) -> TokenizerFile:
        """Load the tokenizer at ``path``, or the default tokenizer in ``TOKENIZER_DIR`` if no path is given."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        return cls(definition, _splits_at_words(json.loads(definition)))


class TokenCache:
    """A word-to-token-ids cache backed by flat arrays, which use a third of the memory of a dict."""

    def __init__(self) -> None:
        self.words = pa.array([b""])
        self.ids = np.empty(0, TOKEN_DTYPE)
        self.offsets = np.zeros(2, np.int32)
        self._hashes = np.zeros(1, np.uint64)
        self._entries = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(array.nbytes for array in vars(self).values())

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's entry index, or -1 on a miss. Bytes are compared to guard against hash collisions."""
        entries = self._entries.take(np.searchsorted(self._hashes, hashes), mode="clip")
        return np.where(pc.equal(self.words.take(entries), words), entries, -1)

    def add(
        self,
        words: pa.Array,
        hashes: np.ndarray,
        ids: np.ndarray,
        end_offsets: np.ndarray,
    ) -> np.ndarray:
        """Insert new words, whose ``ids`` are delimited by ``end_offsets``, and return their entry indices."""
        entries = np.arange(len(words)) + len(self.words)
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._entries = np.insert(self._entries, insert_positions, entries[order])
        self.offsets = np.append(
            self.offsets, (end_offsets + len(self.ids)).astype(np.int32)
        )
        self.ids = np.append(self.ids, ids)
        self.words = pa.concat_arrays([self.words, words], pa.system_memory_pool())
        return entries


class TextEncoder:
    """A caching encoder whose ids exactly match the library's for each whole text, without added special tokens."""

    def __init__(
        self, tokenizer_file: TokenizerFile, eos_token_id: int = EOS_TOKEN_ID
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_file.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_words = tokenizer_file.splits_at_words
        self._end_id = eos_token_id
        self._memo = TokenCache()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.isin(np.arange(256), VISIBLE_FIRST_BYTES)
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            self._opens_word[added_token.content.encode()[0]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with an EOS id after each text, and the per-text offsets into them."""
        ids, offsets = (
            self._by_words(texts)
            if self._splits_at_words
            else self._ask(texts.fill_null("").to_pylist())
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = from_binary(texts)
        boundaries = self._word_cuts(data, offsets)
        words = to_binary(data, boundaries).dictionary_encode()
        entries = self._recall(words.dictionary)
        word_indices = words.indices.to_numpy().astype(np.int64)
        starts = self._memo.offsets[entries]
        token_counts = (self._memo.offsets[entries + 1] - starts)[word_indices]
        ids = self._memo.ids[concat_ranges(starts[word_indices], token_counts)]
        return ids, sizes_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)]

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        whitespace_positions = np.flatnonzero(
            (data[:-1] == WHITESPACE_BYTES[0]) | (data[:-1] == WHITESPACE_BYTES[1])
        )
        is_boundary[whitespace_positions] = self._opens_word[
            data[whitespace_positions + 1]
        ]
        lower = data[:-1] | 0x20
        is_boundary[1:-1] |= (
            ((data[1:] == PUNCTUATION_BYTES[0]) | (data[1:] == PUNCTUATION_BYTES[1]))
            & (lower >= ord("a"))
            & (lower <= ord("z"))
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, words: pa.Array) -> np.ndarray:
        """Return the cache entry for each of the distinct ``words``, tokenizing and caching any misses.

        Words whose leading bytes force a word boundary are batched into shared tokenizer calls, and the
        resulting ids are split back into words by byte length.
        """
        if self._memo.nbytes > MEMO_BYTES:
            self._memo = TokenCache()
        hashes = hash_strings(words)
        entries = self._memo.find(words, hashes)
        misses = np.flatnonzero(entries < 0)
        data, offsets = from_binary(words)
        first_byte, second_byte = (
            data.take(offsets[misses] + i, mode="clip") for i in (0, 1)
        )
        is_batchable = (
            np.isin(first_byte, [*WHITESPACE_BYTES])
            & self._opens_word[second_byte]
            & (np.diff(offsets)[misses] > 1)
        )
        misses, n_batchable = misses[
            np.argsort(~is_batchable, kind="stable")
        ], np.count_nonzero(is_batchable)
        data, offsets = from_binary(new_words := words.take(misses))
        inputs = to_binary(
            data, np.append(offsets[:n_batchable:WORDS_PER_CALL], offsets[n_batchable:])
        )
        ids, _ = self._ask(inputs.cast(pa.string()).to_pylist())
        end_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets[1:]
        )
        entries[misses] = self._memo.add(new_words, hashes[misses], ids, end_offsets)
        return entries


def _splits_at_words(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where a word's ids don't depend on its context."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            any(map(added_token.get, ["lstrip", "rstrip", "single_word"]))
            or {*added_token["content"].encode()}
            & {*WHITESPACE_BYTES, *PUNCTUATION_BYTES}
            for added_token in definition.get("added_tokens", [])
        )
    )
