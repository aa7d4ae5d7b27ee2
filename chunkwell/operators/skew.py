"""Skew-resistant per-key operations that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.runtime import Limit, fits_broadcast

# A slice covers 2 ** 14 consecutive positions, which bounds its row count.
SLICE_BITS = 14

# A single task sums the totals of at most 2 ** 20 slices.
LEVEL_BITS = 20

# A histogram has about 2 ** 10 buckets.
HISTOGRAM_BITS = 10

# Maximum number of keys to salt. Any remaining key holds less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``version_cols`` for each key, using partial aggregation before the shuffle."""
    value_cols = [quoted_column(name) for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias(
        "_winner"
    )
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*")


def slice_index(position: Column | str, bits: int = SLICE_BITS) -> Column:
    """Return the index of the slice (fixed-width range) that contains an integer position."""
    return F.shiftright(position, bits)


def running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Column,
    levels: int = 1,
) -> DataFrame:
    """Add the running sum of ``value`` per key in ``order``, without sorting a whole key in one task.

    ``slices`` partitions the ordering into consecutive ranges. Each range is summed independently and
    offset by the total of the preceding ranges, which needs only one pre-aggregated row per range.
    With ``levels`` above 1, the range totals are summed recursively in the same way.
    """
    slice_col = f"_slice{levels}"
    sliced = df.withColumn(slice_col, slices)
    slice_keys = [*keys, slice_col]
    totals = sliced.groupBy(*slice_keys).agg(F.sum(value).alias("_total"))
    total = F.col("_total")
    if levels > 1:
        parent_slice = slice_index(slice_col, LEVEL_BITS)
        totals = running_total(
            totals,
            "_through",
            total,
            keys=keys,
            order=[slice_col],
            slices=parent_slice,
            levels=levels - 1,
        )
    else:
        totals = totals.withColumn(
            "_through", F.sum(total).over(Window.partitionBy(*keys).orderBy(slice_col))
        )
    offsets = totals.select(
        *slice_keys, (F.col("_through") - total).alias("_offset")
    ).filter(F.col("_offset") != 0)
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(offsets.hint("merge"), slice_keys, "left")
        .withColumn(
            output_col,
            F.sum(value).over(running_window) + F.coalesce("_offset", F.lit(0)),
        )
        .drop(slice_col, "_offset")
    )


def number_rows(
    df: DataFrame,
    output_col: str,
    position_col: str,
    keys: Sequence[str],
    span: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by the unique integer column ``position_col``.

    Each task processes a bounded number of a key's rows, however sparse the positions are.
    Pass ``span``, an upper bound on the max position minus the min, to skip the pass that computes it.
    """
    if span is None:
        low, high = df.agg(F.min(position_col), F.max(position_col)).first()
        span = 0 if low is None else high - low
    return running_total(
        df,
        output_col,
        F.lit(1),
        keys=keys,
        order=[position_col],
        slices=slice_index(position_col),
        levels=max(math.ceil((span.bit_length() - SLICE_BITS) / LEVEL_BITS), 1),
    )


def nth_smallest(df: DataFrame, position_col: str, n: int) -> int | None:
    """Return the ``n``-th smallest value of a unique integer column, or the maximum if there are fewer rows.

    While ``n`` is too large for a top-n sort, a histogram locates the range that contains the result.
    Each iteration narrows the range by a factor of about 1,000, regardless of the value distribution.
    """
    values = df.select(position_col)
    while n > Limit.TASK_ROWS.of(df.sparkSession):
        count, low, high = values.agg(
            F.count("*"), F.min(position_col), F.max(position_col)
        ).first()
        if n >= count:
            return high
        bits = max((high - low).bit_length() - HISTOGRAM_BITS, 0)
        for bucket, bucket_size in sorted(
            values.groupBy(slice_index(position_col, bits)).count().collect()
        ):
            if n <= bucket_size:
                break
            n -= bucket_size
        values = values.filter(
            F.col(position_col).between(bucket << bits, ((bucket + 1) << bits) - 1)
        )
    return values.orderBy(position_col).limit(n).agg(F.max(position_col)).first()[0]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Shuffle join ``df`` to a ``lookup_df`` with one row per key, salting the keys that are skewed in ``df``.

    A hot key's rows are salted with a hash of ``spread_by``, and its ``lookup_df`` row is replicated
    for each salt value. ``df`` is read twice, so truncate its lineage if it is expensive to compute.
    """
    rows_per_task = Limit.TASK_ROWS.of(df.sparkSession)
    key_col, num_salts_col, salt_col = (
        unique_column_name(name, df, lookup_df) for name in ("_key", "_parts", "_salt")
    )
    key_hash = F.xxhash64(*on)
    hot_keys = F.broadcast(
        df.groupBy(key_hash.alias(key_col))
        .agg(F.ceil(F.count("*") / rows_per_task).alias(num_salts_col))
        .filter(F.col(num_salts_col) > 1)
        .orderBy(F.desc(num_salts_col), key_col)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.withColumn(key_col, key_hash)
            .join(hot_keys, key_col, "left")
            .withColumn(salt_col, salt)
            .drop(key_col, num_salts_col)
        )

    key_casts = {name: F.col(name).cast(df.schema[name].dataType) for name in on}
    salted_df = add_salt(df, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_df = add_salt(
        lookup_df.withColumns(key_casts), F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join to a ``lookup_df`` with one row per key, using a broadcast join if it fits and a salted join otherwise.

    Without join keys, ``lookup_df`` must be a single row of totals, which is added to every row as literal columns.
    """
    if not on:
        return df.withColumns(
            {name: F.lit(value) for name, value in lookup_df.first().asDict().items()}
        )
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how, spread_by=spread_by)
