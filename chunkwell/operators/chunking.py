"""Split texts into overlapping word windows, using codegen-compatible expressions and no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwell.functions.text import normalize_whitespace, word_count
from chunkwell.settings import CHUNK_OVERLAP, CHUNK_SIZE


@dataclass(frozen=True)
class Chunking:
    """Sliding-window config: windows of up to ``size`` words, each sharing ``overlap`` words with the previous one.

    Chunking stops at the first window that reaches the end of the text.
    """

    size: int = CHUNK_SIZE
    overlap: int = CHUNK_OVERLAP

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"overlap must be at least 0 and below the size {self.size}, got {self.overlap}"
            )

    @property
    def step(self) -> int:
        return self.size - self.overlap

    def columns(self) -> list[Column]:
        return [
            F.lit(self.size).cast("long").alias("chunk_size"),
            F.lit(self.overlap).cast("long").alias("overlap"),
        ]

    def windows(self, normalized_text: Column) -> Column:
        """Return the windows of a whitespace-normalized text as an array.

        A single regex scans the text, so time and memory are linear in its length. Slicing an array
        of words would not scale: Spark may copy the whole array into the row of every window.
        """
        has_new_words = rf"(?:\A|(?=(?:[^ ]+ ){{{self.overlap}}}+[^ ]))"
        capture_window = rf"(?=((?:[^ ]+ ){{0,{self.size - 1}}}+[^ ]+))"
        advance = rf"(?:[^ ]+ ?){{1,{self.step}}}+"
        return F.regexp_extract_all(
            normalized_text, F.lit(rf"\G{has_new_words}{capture_window}{advance}"), 1
        )


DEFAULT_CHUNKING = Chunking()


def chunk_texts(
    documents: DataFrame,
    text_col: str,
    chunking: Chunking = DEFAULT_CHUNKING,
    *,
    keep_wordless: bool = False,
) -> DataFrame:
    """Explode ``text_col`` into one row per chunk, with words separated by single spaces.

    Replaces it with ``chunk_id`` and ``first_word`` (both 1-based), ``word_count`` and ``text_chunk``. A document
    with no words is dropped, unless ``keep_wordless`` retains it as one row with a null ``chunk_id``.
    """
    windows_df = documents.withColumn(
        "_windows", chunking.windows(normalize_whitespace(text_col))
    ).drop(text_col)
    return _explode_windows(windows_df, F.lit(chunking.step), keep_wordless)


def chunk_texts_per_config(
    documents: DataFrame, text_col: str, chunkings: Sequence[Chunking]
) -> DataFrame:
    """Like ``chunk_texts`` for several configs, identified by the ``chunk_size`` and ``overlap`` columns.

    Each text is read and normalized only once.
    """
    config_structs = [
        F.struct(
            *chunking.columns(), chunking.windows(F.col(text_col)).alias("_windows")
        )
        for chunking in chunkings
    ]
    windows_df = (
        documents.withColumn(text_col, normalize_whitespace(text_col))
        .select("*", F.inline(F.array(*config_structs)))
        .drop(text_col)
    )
    return _explode_windows(
        windows_df, F.col("chunk_size") - F.col("overlap"), keep_wordless=False
    )


def explode_chunkings(df: DataFrame, chunkings: Sequence[Chunking]) -> DataFrame:
    return df.select(
        "*",
        F.inline(F.array(*(F.struct(*chunking.columns()) for chunking in chunkings))),
    )


def chunk_count(n_words: Column, size: Column | int, overlap: Column | int) -> Column:
    """Return the number of chunks for a text of ``n_words`` words."""
    extra_chunks = F.floor(
        F.greatest(n_words - overlap - 1, F.lit(0)) / (size - overlap)
    )
    return F.when(n_words > 0, extra_chunks + 1).otherwise(0)


def chunking_costs(
    documents: DataFrame, text_col: str, chunkings: Sequence[Chunking]
) -> DataFrame:
    """Return one row per config with the number of chunks and words it would store, computed from word counts alone."""
    # An empty placeholder document affects no totals, but ensures one row per config even if the input is empty.
    placeholder_df = documents.sparkSession.range(1, numPartitions=1).select(F.lit(""))
    word_counts_df = (
        documents.select(normalize_whitespace(text_col).alias(text_col))
        .union(placeholder_df)
        .select(word_count(text_col).alias("words"))
    )
    n_words, n_chunks, size, overlap = map(
        F.col, ["words", "chunks", "chunk_size", "overlap"]
    )
    n_overlaps = F.greatest(n_chunks - 1, F.lit(0))
    last_chunk_size = n_words - n_overlaps * (size - overlap)
    return (
        explode_chunkings(word_counts_df, chunkings)
        .withColumn("chunks", chunk_count(n_words, size, overlap))
        .groupBy("chunk_size", "overlap")
        .agg(
            F.count_if(n_words > 0).alias("paper_count"),
            F.sum(n_chunks).alias("chunk_count"),
            F.sum(n_words + n_overlaps * overlap).alias("stored_words"),
            F.count_if((n_words > 0) & (last_chunk_size * 2 < size)).alias(
                "short_chunks"
            ),
            F.max(n_chunks).alias("most_chunks"),
        )
    )


def _explode_windows(
    windows_df: DataFrame, step: Column, keep_wordless: bool
) -> DataFrame:
    # With a non-outer explode, Spark would evaluate the windows a second time to filter out empty arrays early.
    passthrough_cols = [name for name in windows_df.columns if name != "_windows"]
    exploded_df = windows_df.select(
        *passthrough_cols, F.posexplode_outer("_windows").alias("_place", "text_chunk")
    )
    position = F.col("_place").cast("long")
    return (
        exploded_df if keep_wordless else exploded_df.filter(position.isNotNull())
    ).select(
        *passthrough_cols,
        (position + 1).alias("chunk_id"),
        (position * step + 1).alias("first_word"),
        word_count("text_chunk").alias("word_count"),
        "text_chunk",
    )
