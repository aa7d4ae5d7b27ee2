"""Normalize user questions and parse agent tool calls into search queries."""

from __future__ import annotations

import json
from typing import NoReturn

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwell.functions.text import strip
from chunkwell.settings import DEFAULT_COLLECTION, DEFAULT_QUESTION, SEARCH_TOOL

# The search tool takes a JSON object with this single string field.
QUERY_ARGUMENT = "query"


def strip_to_null(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def strip_or_default(text: Column | str, default: str = DEFAULT_QUESTION) -> Column:
    return F.coalesce(strip_to_null(text), F.lit(default))


def create_question_df(
    spark: SparkSession, text: str | None, collection_name: str = DEFAULT_COLLECTION
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.col("id").alias("query_id"),
        F.lit(collection_name).alias("collection_name"),
        F.lit(text).cast("string").alias("query_text"),
    )


def prepare_questions(
    questions: DataFrame, collection_name: str = DEFAULT_COLLECTION
) -> DataFrame:
    """Strip ``query_text``, replace blanks with the default question, and fill in missing collection names."""
    collection_col = (
        F.col("collection_name")
        if "collection_name" in questions.columns
        else F.lit(None)
    )
    return questions.withColumns(
        {
            "query_text": strip_or_default("query_text"),
            "collection_name": F.coalesce(collection_col, F.lit(collection_name)),
        }
    )


def parse_tool_calls(calls: DataFrame) -> DataFrame:
    """Validate each distinct call against the search tool's schema, returning a ``query_text`` or an ``error``.

    The error codes are 'unknown_tool', 'bad_arguments' and 'missing_query'. The default question is not applied.
    """

    # Spark's JSON functions ignore trailing garbage and coerce numbers to strings, so they
    # cannot distinguish valid calls from malformed ones.
    @F.arrow_udf("string")
    def parse_query_udf(arguments: pa.Array) -> pa.Array:
        return pa.array(
            [
                _parse_query_argument(text)
                for text in arguments.fill_null("{}").to_pylist()
            ],
            pa.string(),
        )

    error = (
        F.when(~F.col("tool_name").eqNullSafe(SEARCH_TOOL), "unknown_tool")
        .when(F.col("query").isNull(), "bad_arguments")
        .when(F.col("query") == "", "missing_query")
    )
    return (
        calls.select("call_id", "tool_name", "arguments")
        .distinct()
        .withColumn("query", strip(parse_query_udf("arguments")))
        .select(
            "call_id",
            error.alias("error"),
            F.when(error.isNull(), F.col("query")).alias("query_text"),
        )
    )


def _parse_query_argument(arguments: str) -> bytes | None:
    """Return the query as UTF-8 bytes, empty bytes if it is missing, or None if the arguments are invalid."""

    def reject_constant(constant: str) -> NoReturn:
        raise ValueError(f"{constant} is not JSON")

    try:
        parsed = json.loads(arguments, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(parsed, dict) or set(parsed) - {QUERY_ARGUMENT}:
        return None
    query = parsed.get(QUERY_ARGUMENT, "")
    return query.encode(errors="replace") if isinstance(query, str) else None
