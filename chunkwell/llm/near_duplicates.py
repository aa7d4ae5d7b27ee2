"""Group near-duplicate documents: MinHash LSH finds candidates, odd sketches filter them, shingle sets verify them.

No step materializes all pairs in a bucket, and bucket sizes are never capped:

1. Documents with identical shingle sets are collapsed into one.
2. Documents that share a bucket are packed into evenly sized blocks, with bucket members adjacent.
   Each block links its own documents (hosts) and a replica (guest) of the lowest-id document in each
   of their buckets. This connects even a very large cluster of duplicates in linear time.
3. Oversized buckets are pruned of documents that provably have too many exclusive shingles to match
   any other member. This eliminates large sets of pages built on one template in linear time.
4. Buckets that still contain several groups are screened exhaustively, in tiles of sketches. A document
   with a candidate match in another block is replicated to that block as a guest.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwell.llm.frames import (
    prepare_corpus,
    repartition_for_compute,
    skew_join_totals,
    deduplicate_by_key,
    with_prefix_sums,
)
from chunkwell.llm.kernels.arrays import (
    from_binary,
    segment_ids,
    rebatch_by_text_bytes,
    to_binary,
    rebatch_by_group,
)
from chunkwell.llm.kernels.sketches import (
    SKETCH_WORDS,
    SimilarityConfig,
    minhash_signatures,
    hamming_distance,
    odd_sketches,
)
from chunkwell.operators.components import connected_components
from chunkwell.operators.skew import lookup_join
from chunkwell.runtime import broadcast_if_small, truncate_lineage, scratch_table

# Target block size in shingles. Each document adds a fixed overhead to its own shingle count.
BLOCK_SHINGLES = 1 << 17
DOCUMENT_WEIGHT = 1 << 10
TILE_SKETCHES = 256


class BlockMember(NamedTuple):
    """A document in a block. ``label`` is the id of a document already known to be in the same group."""

    block: int
    guest: bool
    label: int
    sketch: np.ndarray
    shingles: np.ndarray


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Groups are connected components of the similarity graph. Each is identified by its minimum id, and
    that document is kept. Texts that are null or have no words have no shingles and remain singletons.
    Rows with a null id are ignored, and rows with the same id are deduplicated.
    """
    texts = prepare_corpus(docs)
    signatures = scratch_table(_compute_signatures(texts, likeness), "signatures")
    signature_aggs = [
        F.any_value(name).alias(name) for name in ("n_shingles", "sketch", "buckets")
    ]
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), _row_count(), *signature_aggs)
    )
    distinct_sets = scratch_table(distinct_sets, "sets")
    collisions = _find_bucket_collisions(distinct_sets)
    block_docs = scratch_table(
        texts.join(
            broadcast_if_small(_assign_blocks(collisions, distinct_sets)), "doc_id"
        ),
        "seats",
    )

    leaders = block_docs.select("block", F.explode("leaders").alias("doc_id"))
    links = _find_verified_links(
        block_docs.withColumn("label", F.col("doc_id")), leaders, likeness
    )
    grouped = block_docs.join(
        broadcast_if_small(_label_connected_components(links)), "doc_id", "left"
    )
    grouped = grouped.withColumn("label", F.coalesce("label", "doc_id"))
    links = links.union(
        _find_verified_links(
            grouped, _screen_buckets(collisions, grouped, likeness), likeness
        )
    )

    labelled = distinct_sets.join(
        _label_connected_components(links), "doc_id", "left"
    ).filter("n_rows > 1 OR label IS NOT NULL")
    digest_labels = truncate_lineage(
        labelled.select(
            "digest", "n_rows", F.coalesce("label", "doc_id").alias("label")
        )
    )
    component_id = F.coalesce("label", "doc_id")
    return skew_join_totals(
        signatures.select("doc_id", "n_shingles", "digest"),
        digest_labels,
        "digest",
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the lowest-id row of each near-duplicate group, with all columns unchanged."""
    duplicate_ids = truncate_lineage(
        group_near_duplicates(docs, likeness).filter(~F.col("kept")).select("doc_id")
    )
    return deduplicate_by_key(docs).join(
        broadcast_if_small(duplicate_ids), "doc_id", "anti"
    )


def _compute_signatures(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            shingles, offsets = likeness.shingles(batch["text"])
            minhashes = minhash_signatures(shingles, offsets)
            row_offsets = np.arange(len(batch) + 1)
            buckets = likeness.bands(minhashes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        hashlib.sha256(shingles[start:end]).digest()[:16]
                        for start, end in pairwise(offsets)
                    ],
                    "sketch": to_binary(
                        odd_sketches(minhashes), row_offsets * SKETCH_WORDS
                    ),
                    "buckets": pa.ListArray.from_arrays(
                        row_offsets * buckets.shape[1], buckets.ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id long, n_shingles long, digest binary, sketch binary, buckets array<long>",
    )


def _find_bucket_collisions(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of every ``bucket`` with multiple documents, with the bucket's minimum id as ``leader``."""
    members = distinct_sets.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), _row_count())
        .filter("n_rows > 1")
    )
    return truncate_lineage(
        skew_join_totals(members, truncate_lineage(buckets), "bucket").select(
            "bucket", "doc_id", "leader"
        )
    )


def _assign_blocks(collisions: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Collect each document's ``leaders`` (at most one per band) and assign a ``block``, ordering by minimum leader."""
    doc_leaders = collisions.groupBy("doc_id").agg(
        F.min("leader").alias("family"), F.collect_set("leader").alias("leaders")
    )
    with_sizes = doc_leaders.join(
        distinct_sets.select("doc_id", "n_shingles", "sketch"), "doc_id"
    )
    with_positions = with_prefix_sums(
        with_sizes, ["family", "doc_id"], position=F.col("n_shingles") + DOCUMENT_WEIGHT
    )
    block = F.expr(f"position DIV {BLOCK_SHINGLES}")
    return truncate_lineage(
        with_positions.select(
            "doc_id", "leaders", "n_shingles", "sketch", block.alias("block")
        )
    )


def _find_verified_links(
    seats: DataFrame, probes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return verified links from ``doc_id`` to a smaller ``label``.

    ``seats`` holds the documents with their assigned blocks. Each row of ``probes`` names a ``block`` to
    search and a ``doc_id`` to compare against it.
    """

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[BlockMember]:
        for batch in rebatch_by_text_bytes(batches):
            shingles, offsets = likeness.shingles(batch["text"])
            keys = (batch[name].to_pylist() for name in ("block", "guest", "label"))
            yield from map(
                BlockMember,
                *keys,
                _unpack_sketches(batch),
                np.split(shingles, offsets[1:-1]),
            )

    def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_members in groupby(
            iter_members(batches), lambda member: member.block
        ):
            links = np.array([*_link_block(block_members, likeness)], np.int64).reshape(
                -1, 2
            )
            yield pa.record_batch({"doc_id": links[:, 0], "label": links[:, 1]})

    probes = truncate_lineage(
        probes.select("doc_id", F.col("block").alias("visited")).distinct()
    )
    probed_blocks = probes.select(F.col("visited").alias("block"))
    hosts = seats.join(broadcast_if_small(probed_blocks), "block", "semi").withColumn(
        "guest", F.lit(False)
    )
    guests = seats.join(broadcast_if_small(probes), "doc_id").filter("visited != block")
    guests = guests.withColumns({"block": F.col("visited"), "guest": F.lit(True)}).drop(
        "visited"
    )
    members = hosts.unionByName(guests).select(
        "block", "guest", "label", "sketch", "text"
    )
    ordered = repartition_for_compute(members, "block").sortWithinPartitions(
        "block", "guest", "label"
    )
    return truncate_lineage(ordered.mapInArrow(link_blocks, "doc_id long, label long"))


def _link_block(
    seats: Iterator[BlockMember], likeness: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Compare each document with the preceding hosts, nearest sketch first, skipping groups it has already joined.

    Only hosts are held in memory; guests are streamed.
    """
    hosts: list[BlockMember] = []
    labels, sketches = np.empty(0, np.int64), np.empty((0, SKETCH_WORDS), np.uint64)
    for member in seats:
        label, distances, batch_size = (
            member.label,
            hamming_distance(sketches, member.sketch),
            1,
        )
        candidates = np.argsort(distances)[
            : np.count_nonzero(distances <= likeness.most_odd_bits)
        ]
        while len(candidates := candidates[labels[candidates] != label]):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                4 * batch_size,
            )
            merged_labels = {
                label,
                *labels[
                    batch[
                        likeness.confirm(
                            member.shingles, [hosts[i].shingles for i in batch]
                        )
                    ]
                ],
            }
            label = min(merged_labels)
            for old_label in merged_labels - {label}:
                labels[labels == old_label] = label
        if not member.guest:
            hosts.append(member)
            labels, sketches = np.append(labels, label), np.vstack(
                [sketches, member.sketch]
            )
        elif len(group := np.flatnonzero(labels == label)):
            yield max(member.label, hosts[group[0]].label), min(
                member.label, hosts[group[0]].label
            )
    yield from {
        (host.label, label)
        for host, label in zip(hosts, labels.tolist())
        if host.label != label
    }


def _screen_buckets(
    collisions: DataFrame, seats: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``block`` pairs where the block holds a similar sketch from the same bucket but another group.

    Members of a bucket's largest group act only as hosts, so they are never compared with each other. Sets
    whose sizes differ too much to match are skipped. Each guest is emitted with its blocks in a single row.
    """

    def screen_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_offsets in rebatch_by_group(batches, "bucket", "row", "column"):
            ids, labels, blocks, sizes, main_labels = (
                batch[name].to_numpy() for name in [*member_cols, "main"]
            )
            is_guest = batch["guest"].to_numpy(zero_copy_only=False)
            sketches = _unpack_sketches(batch)
            blocks_by_doc = defaultdict(set)
            min_overlap = np.floor(sizes * likeness.threshold)
            for start, end in pairwise(tile_offsets.tolist()):
                guest_start = end - np.count_nonzero(is_guest[start:end])
                hosts = slice(start, guest_start)
                guests = (slice(guest_start, end), None)
                is_candidate = (
                    hamming_distance(sketches[guests], sketches[hosts])
                    <= likeness.most_odd_bits
                )
                is_candidate &= (sizes[hosts] >= min_overlap[guests]) & (
                    sizes[guests] >= min_overlap[hosts]
                )
                is_candidate &= (labels[hosts] == main_labels[start]) | (
                    labels[hosts] < labels[guests]
                )
                is_candidate &= blocks[hosts] != blocks[guests]
                for guest_index in np.flatnonzero(is_candidate.any(axis=1)):
                    blocks_by_doc[ids[guest_start + guest_index]].update(
                        blocks[hosts][is_candidate[guest_index]].tolist()
                    )
            if blocks_by_doc:
                yield pa.record_batch(
                    {
                        "doc_id": list(blocks_by_doc),
                        "blocks": list(map(sorted, blocks_by_doc.values())),
                    }
                )

    member_cols = ["doc_id", "label", "block", "n_shingles"]
    members = truncate_lineage(
        collisions.drop("leader").join(seats.select(*member_cols, "sketch"), "doc_id")
    )
    mixed_buckets = _find_mixed_buckets(members)
    oversized_buckets = mixed_buckets.filter(
        F.expr("n_rows - n_main") > TILE_SKETCHES**2 / F.col("n_rows")
    ).select("bucket", "n_rows")
    if not oversized_buckets.isEmpty():
        members = _without_loners(members, oversized_buckets, seats, likeness)
        mixed_buckets = _find_mixed_buckets(members)
    n_tile_rows, n_tile_columns = (
        F.ceil(size / TILE_SKETCHES)
        for size in (F.expr("n_rows - n_main"), F.col("n_rows"))
    )
    host_tiles = F.transform(
        _index_sequence(n_tile_rows),
        lambda row: _tile(row, F.pmod(F.xxhash64("doc_id"), n_tile_columns), False),
    )
    guest_tiles = F.transform(
        _index_sequence(n_tile_columns),
        lambda column: _tile(F.pmod(F.xxhash64("doc_id"), n_tile_rows), column, True),
    )
    tiles = F.when(F.col("label") == F.col("main"), host_tiles).otherwise(
        F.concat(host_tiles, guest_tiles)
    )
    tiled = skew_join_totals(members, mixed_buckets, "bucket").select(
        *members.columns, "main", F.inline(tiles)
    )
    ordered = repartition_for_compute(
        tiled, "bucket", "row", "column"
    ).sortWithinPartitions("bucket", "row", "column", "guest")
    partial_probes = ordered.mapInArrow(screen_tiles, "doc_id long, blocks array<long>")
    probes = partial_probes.groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("blocks")
    )
    return probes.select("doc_id", F.explode("blocks").alias("block"))


def _find_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return each multi-group ``bucket`` with its ``n_rows``, largest group ``main`` and that group's size ``n_main``."""
    largest_group = F.max(F.struct("count", "label"))
    return truncate_lineage(
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n_rows"),
            largest_group["label"].alias("main"),
            largest_group["count"].alias("n_main"),
        )
        .filter("n_rows > n_main")
    )


def _without_loners(
    members: DataFrame, crowded: DataFrame, seats: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Prune members of the ``crowded`` buckets that cannot reach the similarity threshold with any other member.

    A shingle exclusive to one document in these buckets adds to its unions but never to an intersection,
    which gives an upper bound on its Jaccard similarity.
    """
    flagged = truncate_lineage(skew_join_totals(members, crowded, "bucket", "left"))
    crowded_members = flagged.filter("n_rows IS NOT NULL").drop("n_rows")
    texts = seats.join(
        broadcast_if_small(
            truncate_lineage(crowded_members.select("doc_id").distinct())
        ),
        "doc_id",
    )
    with_counts = truncate_lineage(
        crowded_members.join(
            _count_exclusive_shingles(texts, likeness), "doc_id", "left"
        ).fillna(0, ["n_own"])
    )
    bucket_aggs = [
        F.min("n_own").alias("least_own"),
        F.min("n_shingles").alias("least_shingles"),
        _row_count(),
    ]
    with_bounds = skew_join_totals(
        with_counts,
        truncate_lineage(with_counts.groupBy("bucket").agg(*bucket_aggs)),
        "bucket",
    )
    min_union = F.expr("greatest(n_shingles + least_own, least_shingles + n_own)")
    candidates = with_bounds.filter(
        F.expr("n_shingles - n_own") >= F.floor(min_union * likeness.threshold)
    )
    return truncate_lineage(
        flagged.filter("n_rows IS NULL")
        .select(*members.columns)
        .union(candidates.select(*members.columns))
    )


def _count_exclusive_shingles(
    texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Count each document's shingles that occur in no other text as ``n_own``, omitting documents with none."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            shingles, offsets = likeness.shingles(batch["text"])
            unique_shingles, first_indices, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            doc_ids = batch["doc_id"].take(segment_ids(np.diff(offsets))[first_indices])
            yield pa.record_batch(
                {
                    "shingle": unique_shingles.view(np.int64),
                    "doc_id": doc_ids,
                    "count": counts,
                }
            )

    partial_counts = texts.select("doc_id", "text").mapInArrow(
        count_shingles, "shingle long, doc_id long, count long"
    )
    totals = partial_counts.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.sum("count").alias("count")
    )
    return totals.filter("count = 1").groupBy("doc_id").agg(F.count("*").alias("n_own"))


def _label_connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``doc_id`` with the minimum id in its connected component as ``label``.

    Most links already form star graphs, so connected components only runs on the few edges between stars.
    """
    star_edges = links.select(
        F.explode(F.array("doc_id", "label")).alias("doc_id"), F.col("label").alias("a")
    )
    star_edges = truncate_lineage(star_edges.distinct())
    min_labels = truncate_lineage(
        star_edges.groupBy("doc_id").agg(F.min("a").alias("b"), _row_count())
    )
    cross_edges = (
        skew_join_totals(star_edges, min_labels.filter("n_rows > 1"), "doc_id")
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )
    components = truncate_lineage(
        connected_components(
            truncate_lineage(cross_edges.withColumn("graph", F.lit(0))), ["graph"]
        )
    )
    component_labels = truncate_lineage(
        components.groupBy("component").agg(F.min("node").alias("label"))
    )
    centre_labels = lookup_join(
        components, component_labels, ["component"], spread_by=["node"]
    ).select(F.col("node").alias("b"), "label")
    labelled = lookup_join(
        min_labels, centre_labels, ["b"], "left", spread_by=["doc_id"]
    )
    return labelled.select("doc_id", F.coalesce("label", "b").alias("label"))


def _unpack_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return from_binary(batch["sketch"], np.uint64)[0].reshape(-1, SKETCH_WORDS)


def _row_count() -> Column:
    return F.count("*").alias("n_rows")


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _tile(row: Column, column: Column, guest: bool) -> Column:
    return F.struct(
        row.alias("row"), column.alias("column"), F.lit(guest).alias("guest")
    )
