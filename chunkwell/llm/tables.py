"""Input table schemas for the corpus operators, and the training/holdout splits for their models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.runtime import broadcast_if_small
from chunkwell.sources.files import escape_glob
from chunkwell.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "pages": "page_id bigint, url string, html string",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def is_language_holdout() -> Column:
    return _fold_index(4) == 2


def is_quality_holdout() -> Column:
    return _fold_index(5) == 0


def quality_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``text`` and quality ``label`` of labelled documents outside the holdout set."""
    training_labels = labels.filter(~is_quality_holdout()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return docs.select("doc_id", "text").join(
        broadcast_if_small(training_labels), "doc_id"
    )


def _fold_index(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
