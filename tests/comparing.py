"""Helpers for comparing results with each other and with reference SQL, ignoring row order."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from chunkwell.runtime import Limit

# Smaller than the rounding step for distances, but larger than the float32 rounding error of a unit vector.
TOLERANCE = 2e-7


def session_with_limits(spark: SparkSession, **limits: int) -> SparkSession:
    """Create a new session with the given library limits overridden."""
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(Limit[name].setting, value)
    return session


def collect_task_metrics[Result](
    spark: SparkSession, action: Callable[[], Result]
) -> tuple[Result, Counter]:
    """Run ``action`` and return its result with its jobs' shuffle write bytes (``shuffled``) and input rows (``read``)."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setJobGroup(job_group, "")
    result = action()
    sc.setJobGroup(uuid.uuid4().hex, "")
    tracker = sc.statusTracker()
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        # Stage info may be missing because Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            stage = scala_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteBytes(), read=stage.inputRecords()
            )
    return result, metrics


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def evaluate_expression(
    spark: SparkSession, expression: Callable[[Column], Column], values: list | pa.Array
) -> list:
    """Apply a column expression to each value and return the results."""
    df = spark.createDataFrame(pa.table({"value": values})).coalesce(1)
    return df.select(expression(df["value"])).toArrow().column(0).to_pylist()


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = TOLERANCE
) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} where {list(expected_row)} were expected"
        for name in expected_row:
            assert _values_match(
                actual_row[name], expected_row[name], tolerance
            ), f"{name} is {actual_row[name]!r:.300} and not {expected_row[name]!r:.300} in row {_non_float_sort_key(expected_row):.300}"


def _non_float_sort_key(value: object) -> str:
    """Build a sort key that ignores floating-point values."""
    if isinstance(value, dict):
        return "|".join(map(_non_float_sort_key, value.values()))
    if isinstance(value, list):
        return (
            ""
            if value and isinstance(value[0], float)
            else ",".join(map(_non_float_sort_key, value))
        )
    if isinstance(value, datetime):
        return str(value.timestamp())
    return "" if isinstance(value, float) else repr(value)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if type(actual) is not type(expected):
        return False
    if actual == expected:
        return True
    if isinstance(expected, dict):
        return list(actual) == list(expected) and _values_match(
            list(actual.values()), list(expected.values()), tolerance
        )
    if isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return isinstance(expected, float) and (
        abs(actual - expected) <= tolerance * max(1, abs(expected))
        or bool(np.isnan(actual) and np.isnan(expected))
    )
