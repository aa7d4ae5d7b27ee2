"""Partition a corpus into contiguous shards that minimize the maximum shard size, using only DataFrame operations.

Groups of rows are never split and are ordered by their minimum ``doc_id``. A prefix sum of sizes gives
each group a byte offset, and cuts may fall only on these group boundaries. A binary search finds the
minimum capacity at which greedy cuts cover the whole corpus. Greedy cuts would leave all slack in the
last shard, so a second search finds the cuts within that capacity that maximize the minimum shard size.

The search needs only the group boundaries near its cuts. It starts from a coarse histogram of the
boundaries and uses Spark to refine the buckets containing its cuts, until every cut is an actual boundary.
Driver memory therefore grows with the number of shards, not with the size of the corpus.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwell.llm.frames import skew_join_totals, deduplicate_by_key, with_prefix_sums
from chunkwell.runtime import scratch_table

# Refining a bucket splits it into 2 ** 8 sub-buckets. NEARBY_BUCKETS buckets on each side are refined with it.
REFINEMENT_BITS = 8
NEARBY_BUCKETS = 2


class BoundaryBucket(NamedTuple):
    """Summary of the group boundaries in an aligned range of ``2 ** bits`` bytes: the first, the last and the count."""

    first: int
    last: int
    boundaries: int
    bits: int

    def hides(self, position: int) -> bool:
        return self.boundaries > 2 and self.first < position < self.last


class CutRange(NamedTuple):
    """An inclusive range of candidate cut positions. Add ``shift`` to ``first`` or ``last`` to get the actual byte offset."""

    first: int
    last: int
    shift: int


def add_size_and_group(docs: DataFrame, overhead: int = 8) -> DataFrame:
    """Add ``size``, the text's UTF-8 byte length plus ``overhead``, and ``group``, a hash shared by identical texts.

    Null text is treated as empty. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + overhead
    return deduplicate_by_key(docs).withColumns(
        {"size": size, "group": F.unhex(F.md5(text))}
    )


def assign_shards(items: DataFrame, num_shards: int) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` within it. Rows need a unique ``doc_id``, a positive ``size`` and a ``group``.

    The result minimizes the maximum shard size over all contiguous partitionings. A group that exceeds the other
    shards' capacity gets its own shard to avoid skewing them, and the minimum shard size is maximized within that
    capacity. Shards are empty only if there are fewer groups than shards, in which case the empty ones come last.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    items_df = scratch_table(items.drop("shard", "slot"), "items")
    groups = items_df.groupBy("group").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n_rows")
    )
    multi_row_groups = scratch_table(groups.filter("n_rows > 1"), "groups")
    joined_df = skew_join_totals(
        items_df.select("doc_id", "size", "group"), multi_row_groups, "group", "left"
    )
    keyed_df = joined_df.select(
        "doc_id", "size", F.coalesce("leader", "doc_id").alias("leader")
    )
    offsets_df = scratch_table(
        with_prefix_sums(
            keyed_df, ["leader", "doc_id"], position=F.col("size"), rank=F.lit(1)
        ),
        "line",
    )
    total = offsets_df.agg(F.sum("size")).first()[0] or 0
    group_starts = offsets_df.filter(F.col("doc_id") == F.col("leader"))
    cuts = _find_minimax_cuts(group_starts.select("position"), total, num_shards)
    start_ranks = [
        0,
        *sorted(
            row.rank
            for row in group_starts.filter(F.col("position").isin(cuts)).collect()
        ),
    ]
    shard = _interval_index(F.col("rank"), start_ranks, 0, len(start_ranks))
    slot = F.col("rank") - F.lit(start_ranks).cast("array<long>")[F.col("shard")]
    return items_df.join(
        offsets_df.withColumn("shard", shard).select(
            "doc_id", "shard", slot.alias("slot")
        ),
        "doc_id",
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write the documents to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    assignments = assign_shards(
        add_size_and_group(docs).select("doc_id", "size", "group"), num_shards
    )
    sharded_df = (
        deduplicate_by_key(docs)
        .drop("shard", "slot")
        .join(assignments.select("doc_id", "shard", "slot"), "doc_id")
    )
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _find_minimax_cuts(boundaries: DataFrame, total: int, num_shards: int) -> list[int]:
    """Return the start offset of every shard after the first.

    The histogram relaxes the problem by allowing a cut anywhere inside a bucket with unresolved boundaries,
    so its optimum is a bound on the true optimum. The bound is tight once no cut relies on that relaxation.
    """
    if not total:
        return []

    def find_min_capacity(buckets: list[BoundaryBucket]) -> int:
        return bisect_left(
            range(total),
            total,
            lo=1,
            key=lambda candidate: _greedy_shard_ends(buckets, candidate, num_shards)[
                -1
            ],
        )

    histogram = sorted(
        [
            *_collect_boundary_buckets(
                boundaries, {(total // num_shards).bit_length(): None}
            ),
            BoundaryBucket(total, total, 1, 0),
        ]
    )
    histogram, _ = _resolve(
        boundaries,
        histogram,
        lambda buckets: _greedy_shard_ends(
            buckets, find_min_capacity(buckets), num_shards
        ),
    )
    capacity = find_min_capacity(histogram)
    num_nonempty_shards = min(
        num_shards, sum(bucket.boundaries for bucket in histogram) - 1
    )
    return _resolve(
        boundaries,
        histogram,
        lambda buckets: _balanced_shard_ends(buckets, capacity, num_nonempty_shards),
    )[1][:-1]


def _resolve(
    boundaries: DataFrame,
    histogram: list[BoundaryBucket],
    find_ends: Callable[[list[BoundaryBucket]], list[int]],
) -> tuple[list[BoundaryBucket], list[int]]:
    """Refine the histogram around the shard ends returned by ``find_ends`` until all of them are actual boundaries."""
    while True:
        ends = find_ends(histogram)
        unresolved_indices = [
            idx
            for end in ends
            if histogram[idx := _find_bucket_index(histogram, end)].hides(end)
        ]
        if not unresolved_indices:
            return histogram, ends
        windows = (
            histogram[max(idx - NEARBY_BUCKETS, 0) : idx + NEARBY_BUCKETS + 1]
            for idx in unresolved_indices
        )
        buckets_to_refine = {
            bucket for window in windows for bucket in window if bucket.boundaries > 2
        }
        bucket_ids_by_bits: dict[int, list[int]] = {}
        for bucket in buckets_to_refine:
            bucket_ids_by_bits.setdefault(bucket.bits, []).append(
                bucket.first >> bucket.bits
            )
        histogram = sorted(
            {*histogram} - buckets_to_refine
            | {*_collect_boundary_buckets(boundaries, bucket_ids_by_bits)}
        )


def _balanced_shard_ends(
    histogram: list[BoundaryBucket], capacity: int, num_shards: int
) -> list[int]:
    """Return exactly ``num_shards`` end offsets that maximize the minimum size within ``capacity`` and balance the rest."""
    cut_ranges = _candidate_cut_ranges(histogram, capacity)
    candidate_sizes = range(1, cut_ranges[-1].last // num_shards + 1)
    min_size = bisect_left(
        candidate_sizes,
        True,
        key=lambda size: not _feasible_shard_ends(
            cut_ranges, size, capacity, num_shards
        )[-1],
    )
    feasible_ends = _feasible_shard_ends(cut_ranges, min_size, capacity, num_shards)
    end = cut_ranges[-1].last
    ends = [histogram[-1].last]
    for num_preceding in range(num_shards - 1, 0, -1):
        target_end = end * num_preceding // (num_preceding + 1)
        allowed_ranges = _clip_ranges(
            feasible_ends[num_preceding], end - capacity, end - min_size
        )
        candidates = (
            (min(max(target_end, cut_range.first), cut_range.last), cut_range.shift)
            for cut_range in allowed_ranges
        )
        end, shift = min(
            candidates, key=lambda candidate: abs(candidate[0] - target_end)
        )
        ends.append(end + shift)
    return ends[::-1]


def _candidate_cut_ranges(
    histogram: list[BoundaryBucket], capacity: int
) -> list[CutRange]:
    """Return the candidate cut ranges, with offsets shifted as if each oversized group were capped at ``capacity``."""
    cut_ranges, prev_last, shift = [], 0, 0
    for bucket in histogram:
        point_ranges = [
            (position, position) for position in sorted({bucket.first, bucket.last})
        ]
        for first, last in [bucket[:2]] if bucket.boundaries > 2 else point_ranges:
            shift = shift + max(first - prev_last - capacity, 0)
            prev_last = last
            cut_ranges.append(CutRange(first - shift, last - shift, shift))
    return cut_ranges


def _feasible_shard_ends(
    cut_ranges: list[CutRange], min_size: int, capacity: int, num_shards: int
) -> list[list[CutRange]]:
    """For each n from 0 to ``num_shards``, return where the first n shards can end so the remainder fits the size limits."""
    total = cut_ranges[-1].last
    feasible_ends = [[CutRange(0, 0, 0)]]
    for num_remaining in reversed(range(num_shards)):
        ends = []
        covered_until = total - num_remaining * capacity - 1
        for cut_range in feasible_ends[-1]:
            max_end = min(cut_range.last + capacity, total - num_remaining * min_size)
            ends += _clip_ranges(
                cut_ranges, max(cut_range.first + min_size, covered_until + 1), max_end
            )
            covered_until = max(covered_until, max_end)
        feasible_ends.append(ends)
    return feasible_ends


def _clip_ranges(cut_ranges: list[CutRange], low: int, high: int) -> list[CutRange]:
    overlapping = cut_ranges[
        bisect_left(cut_ranges, low, key=lambda r: r.last) : bisect_right(
            cut_ranges, (high, math.inf)
        )
    ]
    return [
        CutRange(max(r.first, low), min(r.last, high), r.shift)
        for r in overlapping
        if low <= high
    ]


def _greedy_shard_ends(
    histogram: list[BoundaryBucket], capacity: int, num_shards: int
) -> list[int]:
    """Return the shard end offsets from greedily filling each shard up to ``capacity``, with at least one group each."""
    ends, position = [], 0
    while len(ends) < num_shards and position < histogram[-1].last:
        max_end = position + max(capacity, 1)
        idx = _find_bucket_index(histogram, max_end)
        bucket = histogram[idx]
        end = (
            max_end
            if bucket.hides(max_end)
            else bucket.last if bucket.last <= max_end else bucket.first
        )
        next_boundary = (
            bucket.last if bucket.last > position else histogram[idx + 1].first
        )
        position = end if end > position else next_boundary
        ends.append(position)
    return ends


def _find_bucket_index(histogram: list[BoundaryBucket], position: int) -> int:
    return bisect_right(histogram, (position, math.inf)) - 1


def _collect_boundary_buckets(
    boundaries: DataFrame, bucket_ids_by_bits: dict[int, list[int] | None]
) -> list[BoundaryBucket]:
    """Collect the sub-buckets of the given ``2 ** bits``-byte buckets. ``None`` selects all buckets of that width."""
    refined_bits_exprs = [
        F.when(
            (
                F.lit(True)
                if bucket_ids is None
                else F.shiftright("position", bits).isin(bucket_ids)
            ),
            max(bits - REFINEMENT_BITS, 0),
        )
        for bits, bucket_ids in bucket_ids_by_bits.items()
    ]
    buckets_df = (
        boundaries.withColumn("bits", F.coalesce(*refined_bits_exprs))
        .filter(F.col("bits").isNotNull())
        .groupBy("bits", F.expr("shiftright(position, bits)"))
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.count("*").alias("boundaries"),
        )
    )
    return [
        BoundaryBucket(*row)
        for row in buckets_df.select(*BoundaryBucket._fields).collect()
    ]


def _interval_index(value: Column, starts: list[int], low: int, high: int) -> Column:
    """Return the index of the last start that is at most ``value``, as a balanced tree of comparisons."""
    if high - low == 1:
        return F.lit(low)
    mid = (low + high) // 2
    left = _interval_index(value, starts, low, mid)
    right = _interval_index(value, starts, mid, high)
    return F.when(value < starts[mid], left).otherwise(right)
