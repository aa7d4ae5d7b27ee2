"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import math
import os
import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two words",
    "two  WORDS\n",
    "naïve café   漢字 \U0001f600 \x00 it's 1,000.5",
    "a  <|endoftext|>\n\n<|endoftext|>b. <|endoftext",
    "z" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "label score start end rank shard slot group size repeats n_words margin count n_rows block "
    "language best_language predicted n_chars sequence_id _range _key _parts _salt _draw _winner _outcome"
)
CONFLICTING_VECTOR_COLUMNS = (
    "anchor_id block component_id copies count digest dimension is_anchor kept n_links node part place rank shard "
    "stored summary whitened _draw _winner"
)

INVALID_VECTORS = [None, [], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words with enough variety to avoid accidental n-gram overlap between texts."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 11)))
        for _ in range(num_words)
    ]


def to_unspaced_script(
    words: list[str], base_char: str = "一", separator: str = ""
) -> str:
    """Map the words to a script written without spaces, using code points starting at ``base_char``."""
    return separator.join(
        "".join(chr(ord(base_char) + ord(letter) - ord("a")) for letter in word)
        for word in words
    )


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    edited = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        random_words(10**6 + seed, num_edits),
    ):
        edited[index] = word
    return edited


def assign_doc_ids(texts: list) -> dict[int, str | None]:
    """Key the texts by sparse, unordered ids, some of them negative. Word lists are joined with spaces."""
    ids = random.Random(0).sample(range(-(10**12), 10**12), len(texts))
    return {
        doc_id: " ".join(text) if isinstance(text, list) else text
        for doc_id, text in zip(ids, texts)
    }


def make_df(
    spark: SparkSession,
    rows: list[tuple],
    key_column: str = "doc_id",
    value_column: str = "text",
) -> DataFrame:
    columns = [
        pa.array([row[0] for row in rows], pa.int64()),
        pa.array([row[1] for row in rows], pa.string()),
    ]
    return spark.createDataFrame(
        pa.table(columns, [key_column, value_column])
    ).coalesce(2)


def make_dirty_docs_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build a documents DataFrame with conflicting columns and rows to ignore: duplicates, null-text copies and null ids."""
    sample_rows = [row for row in texts.items() if row[1]][:3]
    dirty_rows = [
        *sample_rows,
        *((doc_id, None) for doc_id, _ in sample_rows),
        *((None, text) for _, text in sample_rows),
    ]
    return make_df(spark, [*texts.items(), *dirty_rows]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS.split(), F.lit("extra"))
    )


def make_embeddings_df(
    spark: SparkSession,
    vectors: list,
    labels: list | None = None,
    ids: list | None = None,
) -> DataFrame:
    """Build an embeddings DataFrame with conflicting columns. Ids are sequential from 0 unless ``ids`` is given."""
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
        "label": pa.array([0] * len(vectors) if labels is None else labels, pa.int32()),
    }
    extra_columns = dict.fromkeys(CONFLICTING_VECTOR_COLUMNS.split(), F.lit("extra"))
    return (
        spark.createDataFrame(pa.table(columns)).coalesce(3).withColumns(extra_columns)
    )


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_sample_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }


@cache
def load_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return [*load_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def token_checksum(ids: list[int]) -> int:
    return zlib.crc32(pack_token_ids(ids))
