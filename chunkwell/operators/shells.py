"""Compute lower bounds on the distance to index entries, so they can be pruned without being read.

Each cell is partitioned into shells by angle to its centroid. By the triangle inequality, the angle from a
query to any entry is at least its angle to the centroid minus the shell's outer angle. Each entry stores
its shell, and each cell stores a bitmask of its populated shells. A few outliers therefore only require
scanning their own shells rather than their whole cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.operators.blocks import MAX_PRUNING_VALUES

# The width of a shell in radians, and the number of shells needed to cover all angles.
SHELL_ANGLE = 0.125
NUM_SHELLS = math.ceil(math.pi / SHELL_ANGLE)

# Tolerance that exceeds the error in a similarity caused by rounding or by storing vectors as float32.
SIMILARITY_SLACK = 1e-6


def shell_index(similarity: Column) -> Column:
    """Return the shell index of an entry, given its cosine ``similarity`` to its cell's centroid."""
    return F.floor(
        F.acos(F.greatest(similarity - SIMILARITY_SLACK, F.lit(-1.0))) / SHELL_ANGLE
    ).cast("int")


def cell_shell_id() -> Column:
    """Encode ``cell`` and ``shell`` as a single integer id."""
    return F.col("cell") * NUM_SHELLS + F.col("shell")


def shell_cones(cells: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return a bounding cone per populated shell: its id as ``_target``, outer ``_radius`` and cell centroid."""
    all_shells = cells.withColumn(
        "shell", F.explode(F.sequence(F.lit(0), F.lit(NUM_SHELLS - 1)))
    )
    cone_cols = (
        cell_shell_id().alias("_target"),
        ((F.col("shell") + 1) * SHELL_ANGLE).alias("_radius"),
        "embedding",
    )
    return all_shells.filter(F.bit_get("shells", "shell") == 1).select(
        *scope, *cone_cols
    )


def find_probed_shells(
    routed_queries: DataFrame, shell_ids_col: str, scope: Sequence[str]
) -> DataFrame:
    """Return the distinct ``cell`` and ``shell`` pairs listed in any query's ``shell_ids_col`` array."""
    shell_ids = routed_queries.select(
        *scope, F.explode(shell_ids_col).alias("_number")
    ).distinct()
    return shell_ids.selectExpr(
        *scope,
        f"_number DIV {NUM_SHELLS} AS cell",
        f"int(_number % {NUM_SHELLS}) AS shell",
    )


def shell_pushdown_filter(probed_shells: DataFrame) -> Column:
    """Build a pushdown predicate for ``probed_shells``, also filtering by cell where a shell is probed in few cells."""
    cell_rank = F.dense_rank().over(Window.partitionBy("shell").orderBy("cell"))
    capped_cells = probed_shells.withColumn("_place", cell_rank).filter(
        F.col("_place") <= MAX_PRUNING_VALUES + 1
    )
    predicate = F.lit(False)
    for shell, cells in (
        capped_cells.groupBy("shell").agg(F.collect_set("cell")).collect()
    ):
        predicate |= (F.col("shell") == shell) & (
            len(cells) > MAX_PRUNING_VALUES or F.col("cell").isin(cells)
        )
    return predicate
