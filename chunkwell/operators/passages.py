"""Reassemble stored chunks into passages around hits and into whole papers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.functions.text import (
    drop_leading_words,
    join_texts,
    normalize_whitespace,
    null_to_empty,
    has_word_overlap,
    word_count,
)
from chunkwell.operators.skew import slice_index
from chunkwell.runtime import broadcast_if_small
from chunkwell.settings import CHUNK_OVERLAP, PAPER_KEY, RECORD_KEY

# Each part of a paper covers 2 ** 8 consecutive chunk ids.
PART_BITS = 8


def expand_to_passages(
    targets: DataFrame, records: DataFrame, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Return each target record's ``previous_id``, ``next_id`` and the ``passage`` formed by the three chunks.

    ``targets`` holds distinct records with ``collection_name``, ``id``, ``doc_id`` and ``chunk_id``.
    Neighbours belong to the same paper and have an adjacent ``chunk_id``; if several match, the smallest
    id is used. Words that overlap between consecutive chunks appear once.
    """
    chunk_key = [*PAPER_KEY, "chunk_id"]
    target_keys = broadcast_if_small(targets)
    chunks = records.select(
        *RECORD_KEY, "metadata.doc_id", "metadata.chunk_id", "text_chunk"
    )

    def neighbour_at(offset: int) -> Column:
        return F.min(F.when(F.col("_step") == offset, F.struct("id", "text_chunk")))

    neighbours = (
        chunks.withColumn("_step", F.explode(F.lit([-1, 1])))
        .withColumn("chunk_id", F.try_subtract("chunk_id", "_step"))
        .join(target_keys, chunk_key, "semi")
        .groupBy(*chunk_key)
        .agg(neighbour_at(-1).alias("previous"), neighbour_at(1).alias("next"))
    )
    # Records with a null doc_id or chunk_id have no neighbours. Salt their join key with the id to avoid skew.
    has_chunk_key = F.col("doc_id").isNotNull() & F.col("chunk_id").isNotNull()
    salted_keys = {
        "doc_id": F.when(has_chunk_key, F.col("doc_id")).otherwise(F.col("id")),
        "chunk_id": F.when(has_chunk_key, F.col("chunk_id")),
    }
    texts = (
        chunks.join(target_keys, RECORD_KEY, "semi")
        .withColumns(salted_keys)
        .join(neighbours.hint("merge"), chunk_key, "left")
        .select(
            *RECORD_KEY,
            F.col("previous.id").alias("previous_id"),
            F.col("next.id").alias("next_id"),
            normalize_whitespace(null_to_empty("previous.text_chunk")).alias("before"),
            normalize_whitespace(null_to_empty("text_chunk")).alias("own"),
            normalize_whitespace(null_to_empty("next.text_chunk")).alias("after"),
        )
    )

    def trim_overlap(previous: Column, current: Column) -> Column:
        return F.when(
            has_word_overlap(previous, current, overlap),
            drop_leading_words(current, overlap),
        ).otherwise(current)

    prev_text = F.col("before")
    target_text = F.col("own")
    next_text = F.col("after")
    passage = join_texts(
        F.array(
            prev_text,
            trim_overlap(prev_text, target_text),
            trim_overlap(target_text, next_text),
        )
    )
    return texts.select(*RECORD_KEY, "previous_id", "next_id", passage.alias("passage"))


def rebuild_parts(
    records: DataFrame, overlap: int = CHUNK_OVERLAP, part_bits: int = PART_BITS
) -> DataFrame:
    """Rebuild each paper's text without overlaps, as consecutive ``part`` rows of bounded size.

    A chunk continues the previous one if its ``chunk_id`` is one higher and it starts with that chunk's
    last words. Any other boundary counts as a broken seam and keeps all its words. The last chunk of each
    part is replicated to the next part, so that a very large paper can be rebuilt by many tasks in parallel.
    """
    chunk_id = F.col("chunk_id")
    chunk_part = slice_index(chunk_id, part_bits)
    next_chunk_part = slice_index(
        F.coalesce(F.try_add(chunk_id, F.lit(1)), chunk_id), part_bits
    )
    part_window = Window.partitionBy(*PAPER_KEY, "part").orderBy("chunk_id", "id")
    is_adjacent = F.try_subtract(
        chunk_id, F.lag(chunk_id).over(part_window)
    ).eqNullSafe(1)
    text = F.col("text")
    trimmed_text = (
        F.when(F.col("continues"), drop_leading_words(text, overlap))
        .otherwise(text)
        .alias("text")
    )
    return (
        records.select(
            *RECORD_KEY, "metadata.doc_id", "metadata.chunk_id", "text_chunk"
        )
        .filter(F.col("doc_id").isNotNull() & chunk_id.isNotNull())
        .withColumn("part", F.explode(F.sequence(chunk_part, next_chunk_part)))
        .repartition(*PAPER_KEY, "part")
        .withColumn("text", normalize_whitespace(null_to_empty("text_chunk")))
        .withColumn(
            "continues",
            is_adjacent
            & has_word_overlap(F.lag(text).over(part_window), text, overlap),
        )
        .filter(F.col("part") == chunk_part)
        .groupBy(*PAPER_KEY, "part")
        .agg(
            F.count("*").alias("chunk_count"),
            F.count_if("continues").alias("sound_seams"),
            join_texts(
                F.sort_array(F.collect_list(F.struct("chunk_id", "id", trimmed_text)))[
                    "text"
                ]
            ).alias("text"),
        )
    )


def rebuild_documents(
    records: DataFrame, overlap: int = CHUNK_OVERLAP, part_bits: int = PART_BITS
) -> DataFrame:
    """Return one row per paper with its ``full_text``. Use ``rebuild_parts`` for papers too large for one value."""
    papers = (
        rebuild_parts(records, overlap, part_bits)
        .groupBy(*PAPER_KEY)
        .agg(
            F.sum("chunk_count").alias("chunk_count"),
            (F.sum("chunk_count") - F.sum("sound_seams") - 1).alias("broken_seams"),
            join_texts(
                F.sort_array(F.collect_list(F.struct("part", "text")))["text"]
            ).alias("full_text"),
        )
    )
    return papers.select(
        *PAPER_KEY,
        "chunk_count",
        "broken_seams",
        word_count("full_text").alias("word_count"),
        "full_text",
    )
