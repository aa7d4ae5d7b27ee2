"""Prune large groups of duplicate vectors, which would otherwise make a search quadratic.

Neither distance bounds nor cells can separate duplicates, so every nearby query would score them all.
Because they tie and the smaller key wins, only the first few can be hits. The rest are dropped before scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.operators.skew import lookup_join
from chunkwell.runtime import truncate_lineage


def prune_duplicate_vectors(
    records: DataFrame,
    scope: Sequence[str],
    tie_break: Sequence[str],
    k: int,
    crowd: int,
    *,
    one_per: str | None = None,
    excludable: str | None = None,
    period: Sequence[str] = (),
) -> DataFrame | None:
    """Return ``records`` without the duplicates that cannot be in the top ``k``, or None if there is no hot vector.

    A vector is hot if more than ``crowd`` records in a scope share it. Hot vectors are detected from their
    digests alone, and their records are pruned within each partition before the shuffle.

    Args:
        one_per: a column whose values each count as one hit at most. It must come first in ``tie_break``.
        excludable: a column from which a query may exclude one value.
        period: the columns that define a record's validity period. Duplicates are pruned per period.
    """
    vector_key = [*scope, "_digest"]
    hashed = records.withColumn("_digest", _vector_digest(records))
    hot_vectors = truncate_lineage(
        hashed.groupBy(*vector_key)
        .agg(F.count("*").alias("_copies"))
        .filter(F.col("_copies") > crowd)
    )
    if hot_vectors.isEmpty():
        return None
    hot_records, other_records = (
        lookup_join(
            hashed,
            hot_vectors.select(*vector_key),
            vector_key,
            how,
            spread_by=tie_break,
        )
        for how in ("semi", "anti")
    )

    def limit_per_group(df: DataFrame, limit: int, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*vector_key, *period, *group_cols).orderBy(*tie_break)
        )
        return (
            df.withColumn("_place", row_number)
            .filter(F.col("_place") <= limit)
            .drop("_place")
        )

    exclusion_cols = [excludable] if excludable else []
    hot_records = limit_per_group(
        (
            limit_per_group(hot_records, 1, *exclusion_cols, one_per)
            if one_per
            else hot_records
        ),
        k,
        *exclusion_cols,
    )
    if excludable and not one_per:
        # An excluded value now accounts for at most k duplicates, so keeping 2k still leaves k.
        hot_records = limit_per_group(hot_records, 2 * k)
    return other_records.unionByName(truncate_lineage(hot_records)).select(
        *records.columns
    )


def _vector_digest(records: DataFrame) -> Column:
    """Return a 128-bit hash of the embedding. The length is included because xxhash64 skips null elements."""
    length = (
        F.length("embedding")
        if dict(records.dtypes)["embedding"] == "binary"
        else F.size("embedding")
    )
    return F.struct(
        F.xxhash64(length, "embedding").alias("high"),
        F.xxhash64("embedding", length).alias("low"),
    )
