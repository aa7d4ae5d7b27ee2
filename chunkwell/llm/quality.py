"""Score document quality with a byte-level convolutional network trained on labelled examples."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwell.llm.frames import sample_per_label
from chunkwell.llm.kernels.arrays import from_binary, rebatch_by_text_bytes, text_spans
from chunkwell.llm.kernels.byte_network import (
    TEXTS_PER_CLASS,
    ByteNetwork,
    sample_views,
    fit,
    build_constant_network,
)
from chunkwell.runtime import truncate_lineage

MIN_QUALITY_SCORE = 0.3
MAX_SAMPLES_PER_CLASS = 3_000
TRAINING_STEPS = 600


def train_quality_model(
    examples: DataFrame,
    max_samples_per_class: int = MAX_SAMPLES_PER_CLASS,
    steps: int = TRAINING_STEPS,
) -> ByteNetwork:
    """Train the network on ``text`` and ``label``, where 1 is high quality and 0 is low quality.

    Uses at most ``max_samples_per_class`` distinct texts per class. Each pass over a text uses new chunks
    sampled from anywhere in it. Executors sample the chunks up front, so the amount of data collected to the
    driver depends only on ``steps``: 15 MB by default. Both classes are weighted equally, regardless of class
    imbalance. Null and other labels are ignored. If either class has no examples, the model returns a constant
    score, which is 0.5 if both are empty.
    """
    labelled_df = examples.select("text", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    sample_df = truncate_lineage(sample_per_label(labelled_df, max_samples_per_class))
    class_counts = dict(sample_df.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return build_constant_network(
            (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
        )

    def sample_training_views(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            views = [
                sample_views(
                    row["text"],
                    math.ceil(steps * TEXTS_PER_CLASS / class_counts[row["label"]]),
                    row["draw"],
                ).tobytes()
                for row in batch.to_pylist()
            ]
            yield batch.select(["label", "draw"]).append_column(
                "views", pa.array(views, pa.binary())
            )

    views_table = (
        sample_df.mapInArrow(
            sample_training_views, "label int, draw long, views binary"
        )
        .toArrow()
        .sort_by("draw")
    )
    views_by_class = (
        from_binary(
            views_table.filter(pc.field("label") == label)["views"].combine_chunks()
        )[0]
        for label in (0, 1)
    )
    return fit(*views_by_class, steps)


def quality_score(text: Column | str, model: ByteNetwork) -> Column:
    """Return the probability that the full text is high quality, rounded to 5 decimals. Null is treated as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [model.probabilities(texts[span]) for span in text_spans(texts)]
            yield pa.array(np.concatenate([[], *scores]).round(5))

    # Marked nondeterministic only to stop Catalyst from inlining the UDF into filters, which would run inference twice.
    return score.asNondeterministic()(text)


def score_quality(
    docs: DataFrame, model: ByteNetwork, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Add a ``score`` column and a ``predicted`` column: 1 if the score is at least ``min_score``, else 0."""
    scored_df = docs.withColumn("score", quality_score("text", model))
    return scored_df.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: ByteNetwork, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.filter(quality_score("text", model) >= min_score)
