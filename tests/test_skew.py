import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chunkwell.operators.components import connected_components
from chunkwell.operators.skew import (
    latest_per_key,
    lookup_join,
    nth_smallest,
    number_rows,
    salted_join,
)
from chunkwell.runtime import Limit
from tests.comparing import collect_sorted_tuples
from tests.samples import LARGEST, SMALLEST

NUM_ROWS = 300_000


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with AQE and auto-broadcast disabled, so each shuffle partition runs as its own task."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(Limit.TASK_ROWS.setting, "2000")
    return session


def make_skewed_df(session):
    """Build a DataFrame where a third of the rows have hot key 0 and every other key has two rows."""
    return session.range(NUM_ROWS).withColumn(
        "key", F.expr("IF(id % 3 = 0, 0, id DIV 3 + 1)")
    )


def measure_max_task_share(df, required_col):
    task_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max(required_col))
        .collect()
    )
    return max(task.rows for task in task_stats) / NUM_ROWS


def test_number_rows_distributes_hot_key_across_tasks(shuffling):
    numbered_df = number_rows(make_skewed_df(shuffling), "number", "id", ["key"])
    assert (
        numbered_df.filter("number = IF(key = 0, id DIV 3 + 1, id % 3)").count()
        == NUM_ROWS
    )
    assert measure_max_task_share(numbered_df, "number") < 0.15


def test_number_rows_adds_aggregation_levels_for_sparse_positions(shuffling, capsys):
    sparse_df = make_skewed_df(shuffling).withColumn(
        "position", (F.col("id") - NUM_ROWS // 2) * 2**44
    )
    numbered_df = number_rows(sparse_df, "number", "position", ["key"])
    assert (
        numbered_df.filter("number = IF(key = 0, id DIV 3 + 1, id % 3)").count()
        == NUM_ROWS
    )
    numbered_df.explain()
    assert "_slice3" in capsys.readouterr().out


def test_salted_join_distributes_hot_key_across_tasks(shuffling):
    lookup_df = shuffling.range(NUM_ROWS).select(
        F.col("id").cast("int").alias("key"), (F.col("id") * 2).alias("twice")
    )
    joined_df = salted_join(
        make_skewed_df(shuffling), lookup_df, ["key"], spread_by=["id"]
    )
    assert joined_df.filter("twice = key * 2").count() == NUM_ROWS
    assert measure_max_task_share(joined_df, "twice") < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join_with_either_strategy(spark, cramped, how):
    for session in (spark, cramped):
        df = session.createDataFrame(
            pa.table(
                {"n": range(40), "key": ["hot"] * 20 + [None] * 10 + list("ab") * 5}
            )
        )
        lookup_df = session.createDataFrame(
            pa.table({"key": ["hot", "a", "unused", None], "value": [1, 2, 3, 4]})
        )
        actual_df = lookup_join(df, lookup_df, ["key"], how, spread_by=["n"])
        expected_df = df.join(lookup_df, "key", how)
        assert sorted(actual_df.collect(), key=str) == sorted(
            expected_df.collect(), key=str
        )


def test_nth_smallest_is_exact_for_any_value_distribution(cramped):
    values = [
        SMALLEST,
        *range(-9, 9),
        *(10**power for power in range(2, 18)),
        *range(LARGEST - 8, LARGEST + 1),
    ]
    df = cramped.createDataFrame(pa.table({"value": values[::-1]})).coalesce(1)
    for n in (1, 15, len(values) - 1, len(values) + 5):
        assert nth_smallest(df, "value", n) == values[:n][-1]


def test_latest_per_key_keeps_entire_latest_row(spark):
    rows = pa.table(
        {
            "key": list("aaab"),
            "day": [2, 2, 1, 0],
            "row": [1, 2, 3, 4],
            "text": ["x", None, "y", "z"],
        }
    )
    latest_df = latest_per_key(spark.createDataFrame(rows), ["key"], ["day", "row"])
    assert collect_sorted_tuples(latest_df) == [("a", 2, 2, None), ("b", 0, 4, "z")]


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_handle_long_chains_and_isolate_graphs(
    spark, edges_per_task
):
    session = spark.newSession()
    session.conf.set(Limit.TASK_ROWS.setting, str(edges_per_task))
    nodes = [f"n{number}" for number in random.Random(0).sample(range(900), 900)]
    chain, star = nodes[:600], nodes[600:]
    edges = [("g", *edge) for edge in zip(chain, chain[1:])] + [
        ("g", star[0], leaf) for leaf in star[1:]
    ]
    edges += [("other", chain[0], star[0]), ("other", "x", "y")]
    labels_df = connected_components(
        session.createDataFrame(pa.table(list(zip(*edges)), ["graph", "a", "b"])),
        ["graph"],
    )
    components_df = labels_df.groupBy("graph", "component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    expected = [
        ("g", chain),
        ("g", star),
        ("other", [chain[0], star[0]]),
        ("other", ["x", "y"]),
    ]
    assert collect_sorted_tuples(components_df, "graph", "nodes") == sorted(
        (graph, sorted(members)) for graph, members in expected
    )


def test_columns_with_internal_or_special_names_are_preserved(cramped):
    column_names = ["_key", "_Parts", "_salt", "_winner", "meta.url", "a`b"]
    df = cramped.range(30).select(
        "id",
        F.expr("id DIV 30 AS key"),
        *(F.col("id").alias(name) for name in column_names),
    )
    lookup_df = cramped.range(1).select(
        F.col("id").alias("key"), F.lit("found").alias("__key")
    )
    joined_df = salted_join(df, lookup_df, ["key"], spread_by=["id"])
    assert (
        sorted(joined_df.columns) == sorted([*df.columns, "__key"])
        and joined_df.count() == 30
    )
    latest_row = latest_per_key(joined_df, ["key"], ["id"]).first().asDict()
    assert latest_row == {"key": 0, "__key": "found"} | dict.fromkeys(
        ["id", *column_names], 29
    )
