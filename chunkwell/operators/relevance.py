"""Train a logistic regression model on user relevance labels to predict whether a hit is relevant.

The features are the hit's distance and its token overlap, the fraction of question tokens found in its text.
A single aggregation bins the examples on a fine grid of both features, and the bin counts are enough for
fitting. Training the models for all folds therefore takes one pass, regardless of the number of examples.
"""

from __future__ import annotations

from dataclasses import asdict, astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.functions.text import tokenize_column
from chunkwell.runtime import truncate_lineage

NUM_FOLDS = 10

# The grid has at most 401 distance bins and 21 overlap bins.
DISTANCE_STEP = 0.005
OVERLAP_STEP = 0.05

# L2 penalties for the intercept, distance and overlap. They keep the weights finite on single-class or
# separable data, and shrink the overlap weight unless the data supports it.
L2_PENALTIES = (0.001, 0.001, 1.0)
NEWTON_STEPS = 50


@dataclass(frozen=True)
class RelevanceModel:
    intercept: float
    per_distance: float
    per_share: float

    def score(self, hits: DataFrame) -> DataFrame:
        """Add ``probability`` to rows with ``distance``, ``query_text`` and ``text_chunk``."""
        return hits.withColumn(
            "probability",
            _predict_probability(F.lit(list(astuple(self))), token_overlap_ratio()),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.range(1, numPartitions=1).select(
            *(F.lit(v).alias(name) for name, v in asdict(self).items())
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> RelevanceModel:
        return cls(**model_df.first().asDict())


def token_overlap_ratio() -> Column:
    query_tokens = F.array_distinct(tokenize_column("query_text"))
    return F.size(
        F.array_intersect(tokenize_column("text_chunk"), query_tokens)
    ) / F.greatest(F.size(query_tokens), F.lit(1))


def cross_fit(examples: DataFrame) -> tuple[DataFrame, RelevanceModel]:
    """Return out-of-fold predictions, with folds grouped by question, and a final model fitted on all examples.

    ``examples`` has ``query_id``, ``query_text``, ``text_chunk``, ``distance`` and ``relevant``.
    The scored rows have ``probability`` in place of the two text columns.
    """
    derived_cols = {
        "_fold": F.pmod(F.xxhash64("query_id"), F.lit(NUM_FOLDS)).cast("int"),
        "_share": token_overlap_ratio(),
    }
    features_df = truncate_lineage(
        examples.withColumns(derived_cols).drop("query_text", "text_chunk")
    )

    def round_to_step(name: str, step: float) -> Column:
        return F.rint(F.col(name) / step) * step

    bins = (
        features_df.groupBy(
            "_fold",
            round_to_step("distance", DISTANCE_STEP),
            round_to_step("_share", OVERLAP_STEP),
        )
        .agg(F.count("*"), F.count_if("relevant"))
        .toArrow()
    )
    fold, distance, overlap, counts, positives = (
        column.to_numpy() for column in bins.columns
    )
    design_matrix = np.column_stack([np.ones(len(fold)), distance, overlap])

    def fit(train_mask: np.ndarray) -> list[float]:
        return _fit_logistic(
            design_matrix[train_mask], counts[train_mask], positives[train_mask]
        ).tolist()

    fold_weights = F.get(
        F.lit([fit(fold != test_fold) for test_fold in range(NUM_FOLDS)]), "_fold"
    )
    scored = features_df.withColumn(
        "probability", _predict_probability(fold_weights, F.col("_share"))
    ).drop(*derived_cols)
    return scored, RelevanceModel(*fit(fold >= 0))


def _predict_probability(weights: Column, overlap: Column) -> Column:
    return 1 / (
        1 + F.exp(-(weights[0] + weights[1] * F.col("distance") + weights[2] * overlap))
    )


def _fit_logistic(
    design_matrix: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to binned counts using Newton's method, halving any step that increases the loss."""
    penalties = np.array(L2_PENALTIES)

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            counts @ np.logaddexp(0, logits)
            - positives @ logits
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(len(penalties))
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (counts * probs - positives) + penalties * weights
        hessian = (
            design_matrix.T * (counts * probs * (1 - probs))
        ) @ design_matrix + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-8 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() <= 1e-8:
            break
    return weights
