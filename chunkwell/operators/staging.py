"""Validate incoming chunk tables and assign each row a document id, chunk number and record id.

A table needs ``text_chunk`` and either ``doc_id`` or ``source_path``. Id columns present in the
schema are cast to the expected type; missing ones are derived.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.functions.ids import derive_doc_id, parse_chunk_number, record_id
from chunkwell.functions.text import null_to_empty, strip
from chunkwell.operators.numbering import SPLIT_COLUMN, number_scanned_rows
from chunkwell.operators.skew import lookup_join, nth_smallest, number_rows, slice_index
from chunkwell.runtime import truncate_lineage

PROBLEM_MESSAGES = {
    "missing_text": "the table has no text_chunk column",
    "missing_identity": "the table has neither a doc_id nor a source_path column",
    "null_path": "a row has no source_path to derive its doc_id from",
    "null_doc_id": "a row's doc_id is null",
    "bad_chunk_id": "a row's chunk_id is not a number",
    "null_position": "a row has no value in the column that gives the input order",
}


class StagingError(ValueError):
    """Raised when a chunk table fails validation. ``problem`` is a key of ``PROBLEM_MESSAGES``."""

    def __init__(self, problem: str) -> None:
        super().__init__(f"{problem}: {PROBLEM_MESSAGES[problem]}")
        self.problem = problem


class TableExtent(NamedTuple):
    """A table's row count (``rows``) and an upper bound on its max position minus its min (``span``)."""

    rows: int
    span: int


def find_schema_problem(columns: Sequence[str]) -> str | None:
    """Return the problem code if a required column is missing, otherwise None."""
    if "text_chunk" not in columns:
        return "missing_text"
    return None if {"doc_id", "source_path"} & set(columns) else "missing_identity"


def row_checks(columns: Sequence[str]) -> dict[str, Column]:
    """Map each row-level problem code that applies to these columns to its failure condition, most severe first."""
    if "doc_id" in columns:
        checks = {"null_doc_id": F.col("doc_id").isNull()}
    else:
        checks = {"null_path": F.col("source_path").isNull()}
    if "chunk_id" in columns:
        checks["bad_chunk_id"] = parse_chunk_number(F.col("chunk_id")).isNull()
    return checks


def row_problem(columns: Sequence[str]) -> Column:
    """Return a row's most severe problem code, or null if the row is valid."""
    return F.coalesce(
        *(F.when(failed, problem) for problem, failed in row_checks(columns).items())
    )


def most_severe_problem(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the most severe problem code in a group, or null if all rows are valid."""
    return F.coalesce(
        *(
            F.when(F.bool_or(failed), problem)
            for problem, failed in row_checks(columns).items()
        )
    )


def validate(chunks: DataFrame, position_col: str | None = None) -> TableExtent:
    """Return the table's row count and span, raising ``StagingError`` unless every row can be assigned an id.

    This takes one pass over only the id columns and ``position_col``, if given.
    Without ``position_col``, the rows are assumed to be numbered consecutively.
    """
    if problem := find_schema_problem(chunks.columns):
        raise StagingError(problem)
    position = F.col(position_col) if position_col else F.lit(0)
    stats = chunks.agg(
        F.count("*"),
        F.count(position),
        F.min(position),
        F.max(position),
        most_severe_problem(chunks.columns),
    )
    row_count, position_count, low, high, problem = stats.first()
    if problem or position_count < row_count:
        raise StagingError(problem or "null_position")
    return TableExtent(
        row_count, high - low if position_col and row_count else row_count
    )


def assign_ids(
    chunks: DataFrame,
    position_col: str | None = None,
    partition_cols: Sequence[str] = (),
    span: int | None = None,
    prior_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the staging view: the input rows with ``id``, ``doc_id``, ``chunk_id`` and non-null ``text_chunk``.

    If ``chunk_id`` is missing, each document's rows are numbered by ``position_col``, a unique integer column.
    Numbering starts at 1 for each value of ``partition_cols``, or continues from ``prior_counts`` if given.
    A scan tagged by ``with_split_id`` is numbered within its input splits. Pass the ``span`` from ``validate``
    to save a pass.
    """
    staged = chunks.withColumns(
        _identity_columns(chunks)
        | {"text_chunk": null_to_empty(F.col("text_chunk").cast("string"))}
    )
    if "chunk_id" in chunks.columns:
        staged = staged.withColumn("chunk_id", parse_chunk_number(F.col("chunk_id")))
    elif position_col is None:
        raise ValueError(
            "rows without a chunk_id need a position column to be numbered by"
        )
    elif SPLIT_COLUMN in chunks.columns and not partition_cols:
        staged = number_scanned_rows(staged, "chunk_id", position_col, "doc_id", span)
    else:
        staged = number_rows(
            staged, "chunk_id", position_col, [*partition_cols, "doc_id"], span
        )
    if prior_counts is not None:
        doc_offsets = truncate_lineage(
            prior_counts.join(count_chunks(chunks).select("doc_id"), "doc_id", "semi")
        )
        staged = lookup_join(
            staged, doc_offsets, ["doc_id"], "left", spread_by=[position_col]
        )
        staged = staged.withColumn(
            "chunk_id", F.col("chunk_id") + F.coalesce("_counted", F.lit(0))
        ).drop("_counted")
    return staged.withColumn("id", record_id(F.col("doc_id"), F.col("chunk_id")))


def count_chunks(chunks: DataFrame, prior_counts: DataFrame | None = None) -> DataFrame:
    """Return the cumulative chunk count per document, including ``prior_counts`` if given."""
    new_counts = chunks.select(
        _identity_columns(chunks)["doc_id"].alias("doc_id"), F.lit(1).alias("_counted")
    )
    all_counts = (
        new_counts if prior_counts is None else new_counts.unionByName(prior_counts)
    )
    return all_counts.groupBy("doc_id").agg(F.sum("_counted").alias("_counted"))


def find_part_boundaries(
    chunks: DataFrame,
    position_col: str,
    num_rows: int,
    part_size: int | None,
    span: int | None = None,
) -> list[int]:
    """Split the first ``num_rows`` rows into parts of ``part_size`` and return all their end positions at once."""
    if part_size is None or part_size >= num_rows:
        return [nth_smallest(chunks, position_col, num_rows)]
    numbered = number_rows(
        chunks.select(position_col), "_number", position_col, [], span
    )
    row_number = F.col("_number")
    boundaries = numbered.filter(
        (row_number < num_rows) & (row_number % part_size == 0)
        | (row_number == num_rows)
    )
    return sorted(end for (end,) in boundaries.select(position_col).collect())


def compute_path_offsets(windows: DataFrame) -> DataFrame:
    """For paths that share a document id, offset each after the first by the window count of those sorted before it."""
    preceding_paths = (
        Window.partitionBy("doc_id")
        .orderBy("source_path")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return truncate_lineage(
        windows.groupBy("source_path")
        .count()
        .withColumn("doc_id", derive_doc_id("source_path"))
        .select("source_path", F.sum("count").over(preceding_paths).alias("_offset"))
        .filter(F.col("_offset").isNotNull())
    )


def apply_path_offsets(windows: DataFrame, offsets: DataFrame) -> DataFrame:
    """Convert per-path window numbers into per-document chunk numbers.

    Only paths returned by ``compute_path_offsets`` are renumbered, as their record ids would otherwise collide.
    """
    joined = lookup_join(
        windows, offsets, ["source_path"], "left", spread_by=["chunk_id"]
    )
    return joined.withColumn(
        "chunk_id", F.col("chunk_id") + F.coalesce("_offset", F.lit(0))
    ).drop("_offset")


def limit_by_position(chunks: DataFrame, position_col: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``position_col`` values.

    The cutoff is computed from that column alone and pushed down as a scan filter, so even a limit of
    half the table does not shuffle the text into a single partition.
    """
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    return chunks.filter(
        F.col(position_col) <= F.lit(nth_smallest(chunks, position_col, limit))
    )


def as_records(staged: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Project staged rows to ``extra_cols``, ``id``, ``text_chunk`` and a ``metadata`` struct."""
    return staged.select(
        *extra_cols,
        "id",
        "text_chunk",
        F.struct("doc_id", "chunk_id", "source_path").alias("metadata"),
    )


def dry_run(chunks: DataFrame, table_key: str, position_col: str) -> DataFrame:
    """Stage many tables with the same schema at once, returning an ``error`` or ordered ``ids`` per ``table_key``.

    Ids are assigned and sorted per slice; only a table's final list is collected into one row.
    Use ``dry_run_parts`` for tables whose ids do not fit in a single array.
    """
    if problem := find_schema_problem(chunks.columns):
        return _rejected_tables(chunks.select(table_key), problem)
    return (
        _stage_slices(chunks, table_key, position_col)
        .groupBy(table_key)
        .agg(
            *_dry_run_result_columns(
                chunks.columns,
                F.min("_gravity"),
                F.flatten(_collect_sorted("_slice", "ids")),
            )
        )
    )


def dry_run_parts(chunks: DataFrame, table_key: str, position_col: str) -> DataFrame:
    """Like ``dry_run``, but return consecutive ``part`` rows of bounded size, each with its own ``error`` or ``ids``.

    An actual load would reject the whole table if any of its parts has an error.
    """
    if problem := find_schema_problem(chunks.columns):
        return _rejected_tables(
            chunks.select(table_key, slice_index(position_col).alias("part")), problem
        )
    result_cols = _dry_run_result_columns(
        chunks.columns, F.col("_gravity"), F.col("ids")
    )
    return _stage_slices(chunks, table_key, position_col).select(
        table_key, F.col("_slice").alias("part"), *result_cols
    )


def find_colliding_paths(chunks: DataFrame) -> DataFrame:
    """Find document ids derived from more than one path, whose chunks a load would merge into one document.

    The ``cause`` is 'padding' if the paths differ only in surrounding whitespace, otherwise 'digest'.
    """
    stripped_path = strip("source_path")
    return (
        chunks.groupBy("source_path")
        .count()
        .groupBy(derive_doc_id("source_path").alias("doc_id"))
        .agg(
            F.when(F.min(stripped_path) == F.max(stripped_path), "padding")
            .otherwise("digest")
            .alias("cause"),
            F.count("*").alias("path_count"),
            F.sum("count").alias("chunk_count"),
            F.sort_array(F.collect_list("source_path")).alias("paths"),
        )
        .filter(F.col("path_count") > 1)
    )


def _identity_columns(chunks: DataFrame) -> dict[str, Column]:
    path = (
        F.col("source_path") if "source_path" in chunks.columns else F.lit(None)
    ).cast("string")
    doc_id = (
        F.col("doc_id").cast("string")
        if "doc_id" in chunks.columns
        else derive_doc_id(path)
    )
    return {"doc_id": doc_id, "source_path": path}


def _stage_slices(chunks: DataFrame, table_key: str, position_col: str) -> DataFrame:
    checks = row_checks(chunks.columns)
    severity_rank = F.coalesce(
        *(F.when(failed, rank) for rank, failed in enumerate(checks.values()))
    )
    return (
        assign_ids(
            chunks.withColumn("_gravity", severity_rank), position_col, [table_key]
        )
        .groupBy(table_key, slice_index(position_col).alias("_slice"))
        .agg(
            F.min("_gravity").alias("_gravity"),
            _collect_sorted(position_col, "id").alias("ids"),
        )
    )


def _dry_run_result_columns(
    columns: Sequence[str], severity_rank: Column, ids: Column
) -> tuple[Column, Column]:
    return F.get(F.lit(list(row_checks(columns))), severity_rank).alias(
        "error"
    ), F.when(severity_rank.isNull(), ids).alias("ids")


def _rejected_tables(keys_df: DataFrame, problem: str) -> DataFrame:
    return keys_df.distinct().withColumns(
        {"error": F.lit(problem), "ids": F.lit(None).cast("array<string>")}
    )


def _collect_sorted(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]
