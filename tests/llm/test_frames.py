from pyspark.sql import functions as F

from chunkwell.llm.frames import (
    skew_join_totals,
    deduplicate_by_key,
    sample_per_label,
    with_prefix_sums,
)
from chunkwell.runtime import truncate_lineage
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import make_df


def test_deduplicate_keeps_one_row_per_key(cramped):
    df = make_df(
        cramped,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c"), (3, "d")],
    )
    assert collect_sorted_tuples(
        deduplicate_by_key(df.select("text", "doc_id")), "doc_id", "text"
    ) == [(1, "b"), (2, None), (3, "d")]


def test_deduplicate_breaks_ties_on_extra_columns_regardless_of_row_order(cramped):
    extra_columns = [
        F.create_map(F.lit("n"), "id").alias("meta.tags"),
        F.col("id").alias("a`b"),
    ]
    df = cramped.range(9, numPartitions=1).select(
        F.lit(1).alias("doc_id"), F.lit("same").alias("text"), *extra_columns
    )
    ascending_df, descending_df = (
        df.sortWithinPartitions("`a``b`", ascending=ascending)
        for ascending in (True, False)
    )
    deduplicated_df = deduplicate_by_key(truncate_lineage(ascending_df))
    assert deduplicated_df.columns == df.columns and deduplicated_df.count() == 1
    assert (
        deduplicated_df.collect()
        == deduplicate_by_key(truncate_lineage(descending_df)).collect()
    )


def test_prefix_sums_are_correct_with_skewed_leading_key(cramped):
    df = cramped.range(500).withColumn(
        "key", F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id"))
    )
    prefix_sums_df = with_prefix_sums(
        df, ["key", "id"], rank=F.lit(1), before=F.col("id")
    )
    actual = collect_sorted_tuples(prefix_sums_df, "key", "id", "rank", "before")
    assert [row[2:] for row in actual] == [
        (n, sum(row[1] for row in actual[:n])) for n in range(500)
    ]


def test_skew_join_attaches_totals_to_hot_and_regular_keys(spark):
    df = spark.range(900).withColumn(
        "key", F.when(F.col("id") < 300, -1).otherwise(F.expr("id DIV 2"))
    )
    totals_df = df.filter("id < 800").groupBy("key").agg(F.count("*").alias("n_rows"))
    actual = collect_sorted_tuples(
        skew_join_totals(df, totals_df, "key", "left"), "id", "n_rows"
    )
    assert actual == [
        (n, 300 if n < 300 else 2 if n < 800 else None) for n in range(900)
    ]


def test_samples_are_bounded_distinct_and_deterministic(spark):
    df = make_df(
        spark,
        [(n % 2 or None, str(n % 50)) for n in range(400)] + [(2, "only")],
        "label",
    )
    sample = collect_sorted_tuples(sample_per_label(df, 5), "label", "text")
    assert [label for label, _ in sample] == [1] * 5 + [2] and len(set(sample)) == 6
    assert sample == collect_sorted_tuples(
        sample_per_label(df.repartition(3), 5), "label", "text"
    )
