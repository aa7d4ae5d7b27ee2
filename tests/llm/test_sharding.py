import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from chunkwell.llm import sharding
from chunkwell.llm.queries import balanced_shards
from chunkwell.llm.sharding import assign_shards, add_size_and_group, write_shards
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    assign_doc_ids,
    read_sample_texts,
    make_dirty_docs_df,
)


def check_shards(rows, group_key, num_shards):
    """Assert that no group is split, shards and slots are contiguous and the max shard size is minimal. Return the sorted shard sizes."""
    groups = defaultdict(list)
    slots = defaultdict(list)
    shard_sizes = Counter()
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        groups[group_key(row)].append(row)
    for members in groups.values():
        assert len({row["shard"] for row in members}) == 1
        for row in members:
            slots[row["shard"]].append(row["slot"])
            shard_sizes[row["shard"]] += row["size"]
    shard_ids = [members[0]["shard"] for members in groups.values()]
    assert (
        shard_ids == sorted(shard_ids)
        and list(slots) == list(range(len(slots)))
        and len(slots) == min(num_shards, len(groups))
    )
    assert all(slot_ids == list(range(len(slot_ids))) for slot_ids in slots.values())
    optimal_max_sizes = prefix_sums = np.cumsum(
        [0, *(sum(row["size"] for row in members) for members in groups.values())]
    )
    for _ in range(num_shards - 1):
        optimal_max_sizes = np.maximum(
            optimal_max_sizes[:, None], abs(prefix_sums - prefix_sums[:, None])
        ).min(axis=0)
    assert max(shard_sizes.values()) == optimal_max_sizes[-1]
    return sorted(shard_sizes.values())


def test_sample_is_sharded_optimally_without_python_udfs(
    spark, sample_dir, monkeypatch
):
    with monkeypatch.context() as patch:
        for disabled_api in ("rdd", "toArrow", "toPandas", "mapInArrow", "mapInPandas"):
            patch.setattr(type(spark.range(0)), disabled_api, None)
        texts = read_sample_texts(sample_dir)
        shards_df = balanced_shards(spark, sample_dir)
    rows = collect_rows(shards_df)
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"], row["law"], row["grown_shard"])
        for row in rows
    } == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    }
    shard_sizes = check_shards(rows, lambda row: texts[row["doc_id"]], 24)
    assert len(shard_sizes) == 24 and shard_sizes[0] >= 0.85 * shard_sizes[-1]
    assert "Python" not in shards_df._jdf.queryExecution().executedPlan().toString()


def test_coarse_buckets_are_refined_until_boundaries_are_optimal(spark, monkeypatch):
    monkeypatch.setattr(sharding, "REFINEMENT_BITS", 2)
    sizes = np.random.default_rng(0).lognormal(4, 1.2, 1_500).astype(np.int64) + 1
    items_df = spark.createDataFrame(
        pa.table({"doc_id": np.arange(1_500), "size": sizes, "group": np.arange(1_500)})
    )
    check_shards(collect_rows(assign_shards(items_df, 5)), lambda row: row["group"], 5)


def test_skewed_group_leaves_other_shards_balanced(cramped):
    groups = [-1 if random.Random(n).random() < 1 / 3 else n for n in range(900)]
    items_df = cramped.createDataFrame(
        pa.table({"doc_id": range(900), "size": [10] * 900, "group": groups})
    )
    shard_sizes = check_shards(
        collect_rows(assign_shards(items_df, 12)), lambda row: row["group"], 12
    )
    assert (
        len(shard_sizes) == 12
        and shard_sizes[-1] == 10 * groups.count(-1)
        and shard_sizes[-2] <= 700
    )


def test_equal_sizes_fill_every_shard_evenly(spark):
    items_df = spark.range(100).selectExpr("id doc_id", "10 size", "id group")
    assert (
        check_shards(
            collect_rows(assign_shards(items_df, 24)), lambda row: row["group"], 24
        )
        == [40] * 20 + [50] * 4
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30), min_size=5, max_size=11), st.integers(1, 5))
def test_boundaries_maximize_smallest_shard_at_minimum_capacity(sizes, num_shards):
    bounds = [0, *accumulate(sizes)]
    candidate_splits = [
        np.diff([0, *split_points, bounds[-1]])
        for split_points in combinations(bounds[1:-1], num_shards - 1)
    ]
    best_split = min(candidate_splits, key=lambda split: (split.max(), -split.min()))
    shard_ends = sharding._balanced_shard_ends(
        [sharding.BoundaryBucket(bound, bound, 1, 0) for bound in bounds],
        best_split.max(),
        num_shards,
    )
    shard_sizes = np.diff([0, *shard_ends])
    assert set(shard_ends) <= set(bounds) and (
        len(shard_sizes),
        shard_sizes.max(),
        shard_sizes.min(),
    ) == (num_shards, best_split.max(), best_split.min())


def test_edge_case_documents_are_written_in_slot_order(spark, tmp_path):
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    write_shards(make_dirty_docs_df(spark, texts), str(tmp_path / "out"), 24)
    rows = pq.read_table(tmp_path / "out").to_pylist()
    assert {row["doc_id"]: row["text"] for row in rows} == texts and {
        row["size"] for row in rows
    } == {"extra"}
    assert rows == sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    rows_with_size = [
        row | {"size": len((row["text"] or "").encode()) + 8} for row in rows
    ]
    check_shards(rows_with_size, lambda row: row["text"] or "", 24)


def test_empty_input_produces_no_shards(spark):
    assert collect_rows(assign_shards(add_size_and_group(make_df(spark, [])), 3)) == []
