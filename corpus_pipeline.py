"""Corpus preparation pipeline: quality filtering, deduplication, decontamination and sequence packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return the columns of ``docs``. ``sf_dir`` is the data directory containing the labels and the benchmark.

Every stage processes texts without truncation and treats null text as empty. Rows with a null id are ignored,
and duplicate ids resolve to the lexicographically greatest text. Extra columns, regardless of name, pass through
unchanged until packing drops them. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.llm.decontamination import drop_contaminated
from chunkwell.llm.frames import deduplicate_by_key
from chunkwell.llm.near_duplicates import drop_near_duplicates
from chunkwell.llm.packing import pack_documents
from chunkwell.llm.quality import drop_low_quality, train_quality_model
from chunkwell.llm.substrings import drop_repeats
from chunkwell.llm.tables import quality_training_examples, read
from chunkwell.runtime import scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a neural quality classifier trained on the labelled documents.

    Identical texts get the same prediction, and scores equal to the threshold pass. Without labels, all are kept.
    """
    docs = deduplicate_by_key(docs)
    return drop_low_quality(
        docs,
        train_quality_model(
            quality_training_examples(docs, read(spark, sf_dir, "labels"))
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates, matched at 80% five-word shingle similarity.

    The threshold is inclusive, and identical texts under five words also match. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur in a document with a lower id, and drop documents left empty.

    Among identical texts, the lowest id keeps its content. Repeats within a document and texts with no words are kept.
    """
    deduped_df = drop_repeats(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item.

    Identical texts get the same result, and an alignment score equal to the threshold counts as a match.
    If the benchmark is empty, all documents are kept.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum and its position in a 1,024-token sequence.

    An empty text yields one piece containing only the EOS token. Duplicate texts are each packed, and long
    texts span multiple sequences.
    """
    packed_df = pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs
