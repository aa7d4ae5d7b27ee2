"""DataFrame helpers shared by several operators. None uses Python UDFs or sends all rows of a hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chunkwell.operators.skew import (
    MAX_HOT_KEYS,
    latest_per_key,
    lookup_join,
    unique_column_name,
)
from chunkwell.runtime import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_BYTES_CONF,
    truncate_lineage,
)

# A key with more rows than this is treated as a hot key.
HOT_KEY_ROWS = 128


def limit_batch_bytes(df: DataFrame) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Each task holds several copies of a batch (64 MB by default in Spark), off-heap and in the Python worker.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content_col`` for each key.

    Ties are broken by a hash of the whole row, so task retries are deterministic. Only the keys and
    the rows with duplicate keys are shuffled.
    """
    keyed_rows = df.filter(F.col(key).isNotNull())
    duplicate_keys = truncate_lineage(
        keyed_rows.groupBy(key)
        .count()
        .filter("count > 1")
        .select(key)
        .repartition(get_default_parallelism(df))
    )
    if not duplicate_keys.count():
        return keyed_rows
    tiebreaker_col = unique_column_name("_draw", df)
    duplicate_rows = lookup_join(
        keyed_rows, duplicate_keys, [key], "semi", spread_by=[content_col]
    )
    hashed_rows = duplicate_rows.withColumn(
        tiebreaker_col, F.xxhash64(F.to_json(F.struct("*")))
    )
    deduplicated_rows = latest_per_key(
        hashed_rows, [key], [content_col, tiebreaker_col]
    ).drop(tiebreaker_col)
    unique_rows = lookup_join(
        keyed_rows, duplicate_keys, [key], "anti", spread_by=[content_col]
    )
    return unique_rows.unionByName(deduplicated_rows).to(df.schema.toNullable())


def prepare_corpus(docs: DataFrame) -> DataFrame:
    """Return one non-null ``doc_id`` and ``text`` per document, and limit the Arrow batch size for Python workers."""
    limit_batch_bytes(docs)
    return deduplicate_by_key(
        docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
    )


def get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before compute-heavy work, with an explicit partition count so AQE won't coalesce."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def skew_join_totals(
    df: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``totals``, which has one row per key with that key's row count in ``n_rows``.

    A bounded number of the hottest keys use a broadcast join, so only the remaining, evenly distributed
    rows are shuffled. Both inputs are read twice and should be materialized.
    """
    hot_totals = (
        totals.filter(F.col("n_rows") > HOT_KEY_ROWS)
        .orderBy(F.desc("n_rows"), key)
        .limit(MAX_HOT_KEYS)
    )
    non_skewed_rows = df.join(F.broadcast(hot_totals.select(key)), key, "anti")
    return df.join(F.broadcast(hot_totals), key).unionByName(
        non_skewed_rows.join(totals, key, how)
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column for each of ``values`` with its sum over all preceding rows in ``order_by`` order.

    Rows are range-partitioned, and each partition is summed independently and offset by the totals of the
    preceding partitions. No task processes more than one partition, or one row per partition.
    """
    partitioned = truncate_lineage(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_totals = partitioned.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offset_columns = {
        f"_{name}_base": exclusive_prefix_sum(F.col(name), Window.orderBy("_range"))
        for name in values
    }
    partition_offsets = truncate_lineage(
        partition_totals.withColumns(offset_columns).drop(*values)
    )
    max_partition_id = partition_offsets.agg(F.max("_range")).first()[0] or 0
    with_offsets = lookup_join(
        partitioned, partition_offsets, ["_range"], spread_by=order_by
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    prefix_sums = {
        name: F.col(f"_{name}_base") + exclusive_prefix_sum(value, partition_window)
        for name, value in values.items()
    }
    return (
        with_offsets.repartitionById(max_partition_id + 1, "_range")
        .withColumns(prefix_sums)
        .drop(*offset_columns)
    )


def exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def sample_per_label(examples: DataFrame, max_per_label: int) -> DataFrame:
    """Deterministically sample up to ``max_per_label`` distinct texts per non-null ``label``, by smallest hash.

    Only hashes are shuffled to select the sample. The result has ``label``, ``text`` and the hash as ``draw``.
    """
    limit_batch_bytes(examples)
    hashed_examples = examples.filter(F.col("label").isNotNull()).select(
        "label", "text", F.xxhash64("text").alias("draw")
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    hashes = truncate_lineage(hashed_examples.select("label", "draw").distinct())
    with_counts = lookup_join(
        hashes,
        truncate_lineage(hashes.groupBy("label").count()),
        ["label"],
        spread_by=["draw"],
    )
    # Hashes are uniform, so each hash approximates its rank. Prefilter so that only likely candidates reach the window.
    candidates = with_counts.filter(
        (F.col("draw") / 2.0**64 + 0.5) * F.col("count") <= 2 * max_per_label + 50
    )
    sampled_hashes = (
        candidates.drop("count")
        .withColumn("place", rank)
        .filter(F.col("place") <= max_per_label)
    )
    sample = lookup_join(
        hashed_examples,
        truncate_lineage(sampled_hashes.drop("place")),
        ["label", "draw"],
        "semi",
        spread_by=["draw"],
    )
    return sample.distinct()
