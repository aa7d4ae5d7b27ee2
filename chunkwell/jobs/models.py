"""Train, save and load a store's projection and relevance models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.encoders import Encoder
from chunkwell.operators.evaluation import max_grade_per_pair, score_pairs
from chunkwell.operators.projection import REDUCED_DIMENSION, Projection
from chunkwell.operators.questions import prepare_questions
from chunkwell.operators.relevance import RelevanceModel, cross_fit
from chunkwell.settings import EMBEDDING_DIM
from chunkwell.sources.bucketed import BucketedTable


def train_projection(
    records: DataFrame,
    path: str,
    output_dimension: int = REDUCED_DIMENSION,
    dimension: int = EMBEDDING_DIM,
) -> Projection:
    """Fit and save a projection so that questions and future records get the same dimensionality reduction."""
    projection = Projection.fit(records, output_dimension, dimension)
    BucketedTable(records.sparkSession, path).replace(
        projection.to_frame(records.sparkSession)
    )
    return projection


def load_projection(spark: SparkSession, path: str) -> Projection:
    return Projection.from_frame(BucketedTable(spark, path).read())


def train_relevance(
    labels: DataFrame,
    questions: DataFrame,
    records: DataFrame,
    encoder: Encoder,
    path: str,
) -> DataFrame:
    """Train and save a relevance model. Returns the training examples with their held-out ``probability``.

    An example is a graded pair whose question and record both exist. It is ``relevant`` if its grade is above 0.
    """
    graded = max_grade_per_pair(labels.filter(F.col("grade").isNotNull()))
    pairs = graded.select("query_id", "id", (F.col("grade") > 0).alias("relevant"))
    scored, model = cross_fit(
        score_pairs(pairs, prepare_questions(questions), records, encoder, "inner")
    )
    BucketedTable(labels.sparkSession, path).replace(
        model.to_frame(labels.sparkSession)
    )
    return scored


def load_relevance_model(spark: SparkSession, path: str) -> RelevanceModel:
    return RelevanceModel.from_frame(BucketedTable(spark, path).read())
