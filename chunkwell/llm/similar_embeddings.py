"""Group near-duplicate embeddings by exact cosine similarity, with no false negatives or false positives.

Identical vectors are deduplicated first, using 128-bit digests. The rest are sorted in grid order along their
principal axes (Böhm et al., 2001) and partitioned into blocks of bounded size. Each pair of blocks forms a tile,
unless their bounding boxes are too far apart to contain a link. Within a tile, most vector pairs are pruned
after their leading dimensions. A tile emits one row per linked vector, so a cluster of near duplicates is
never materialized as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwell.llm.frames import get_default_parallelism, deduplicate_by_key
from chunkwell.llm.kernels.cosine_tiles import (
    BOUNDING_BOX_AXES,
    PrincipalAxes,
    UnionFind,
    VectorTile,
    bounding_box,
    find_links,
    link_radius,
    unit_vectors,
)
from chunkwell.llm.vectors import (
    most_common_dimension,
    is_finite,
    stack_vectors,
    compute_moments,
    deduplicate_by_vec_id,
)
from chunkwell.operators.components import connected_components
from chunkwell.operators.skew import lookup_join
from chunkwell.runtime import truncate_lineage, scratch_table

COSINE_THRESHOLD = 0.9

# Values per block (65,536 vectors of dimension 64), and vectors per panel, sized so their pairs fit in the CPU cache.
BLOCK_NUMBERS = 1 << 22
PANEL_VECTORS = 512

# Above this many tiles, a task processes multiple tiles.
MAX_TASKS = 100_000

# A vector's sort key is its grid cell on each leading axis, followed by a hash that splits a dense
# cell evenly. Coordinates lie between -2 and 2, and the whole key is exactly representable as a double.
CELL_BITS = 4
HASH_BITS = 20

PANEL_SCHEMA = (
    "dimension int, block long, ids binary, copies binary, vectors binary, "
    "reach long, low array<double>, high array<double>"
)


def group_similar_embeddings(
    vectors: DataFrame, threshold: float = COSINE_THRESHOLD
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` by linking pairs with cosine similarity of at least ``threshold``.

    Similarity is computed in double precision. Vectors that are null, empty or zero, or contain a null or
    non-finite value, are never linked, and neither are vectors of different dimensions. Identical vectors
    are always linked, as is a pair exactly at the threshold. Rows with a null id are ignored, duplicate ids
    count once, and an empty input returns no rows.

    Returns:
        One row per ``vec_id`` with ``n_links`` (its number of links to other rows), ``component_id`` (the
        smallest id in its connected component) and ``kept`` (whether it has that smallest id).
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, got {threshold}"
        )
    rows = deduplicate_by_vec_id(vectors)
    is_valid = is_finite() & F.exists("embedding", lambda x: x != 0)
    distinct_vectors = scratch_table(
        _deduplicate_vectors(rows.filter(is_valid)), "vectors"
    )
    axes = vectors.sparkSession.sparkContext.broadcast(
        tuple(compute_principal_axes(distinct_vectors))
    )
    panels = truncate_lineage(_pack_blocks(distinct_vectors, axes, threshold))
    components = _assign_components(
        truncate_lineage(
            _compare_tiles(
                panels, truncate_lineage(plan_tiles(panels, threshold)), axes, threshold
            )
        )
    )

    assignments = distinct_vectors.join(components, "node", "left").select(
        "digest",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    digests = rows.select("vec_id", F.when(is_valid, _digest()).alias("digest"))
    joined = lookup_join(
        digests,
        truncate_lineage(assignments.filter("n_links > 0")),
        ["digest"],
        "left",
        spread_by=["vec_id"],
    )
    component_id = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def drop_similar_embeddings(
    vectors: DataFrame, threshold: float = COSINE_THRESHOLD
) -> DataFrame:
    """Return the rows that ``group_similar_embeddings`` marks as kept, with all their columns."""
    duplicate_ids = truncate_lineage(
        group_similar_embeddings(vectors, threshold)
        .filter(~F.col("kept"))
        .select("vec_id")
    )
    rows = deduplicate_by_key(vectors, "vec_id", "embedding")
    return lookup_join(
        rows, duplicate_ids, ["vec_id"], "anti", spread_by=["vec_id"]
    ).to(rows.schema)


def compute_principal_axes(vectors: DataFrame) -> PrincipalAxes:
    """Compute principal axes from all vectors of the most common dimension, which must be finite and nonzero."""
    moments = compute_moments(
        vectors.filter(F.size("embedding") == most_common_dimension(vectors)),
        unit_vectors,
    )
    if moments is None:
        return PrincipalAxes(np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    variances, eigenvectors = np.linalg.eigh(moments.covariance)
    return PrincipalAxes(
        moments.mean, eigenvectors[:, ::-1].copy(), np.maximum(variances[::-1], 0)
    )


def plan_tiles(panels: DataFrame, threshold: float) -> DataFrame:
    """Return the block pairs (``left <= right``) whose bounding boxes are close enough to contain a link."""
    boxes = truncate_lineage(
        panels.filter(F.col("reach").isNotNull()).select(
            "dimension", "block", "reach", "low", "high"
        )
    )
    left_boxes = boxes.withColumn(
        "right", F.explode(F.sequence("block", "reach"))
    ).withColumnRenamed("block", "left")
    right_boxes = boxes.drop("reach").toDF(
        "dimension", "right", "other_low", "other_high"
    )

    def squared_gap(low_col: str, high_col: str) -> Column:
        gaps = F.zip_with(
            low_col, high_col, lambda low, high: F.greatest(low - high, F.lit(0.0))
        )
        return F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)

    within_radius = (
        squared_gap("low", "other_high") + squared_gap("other_low", "high")
        <= link_radius(threshold) ** 2
    )
    return (
        left_boxes.join(right_boxes, ["dimension", "right"])
        .filter(within_radius)
        .select("dimension", "left", "right")
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return each distinct vector with its smallest id as ``node`` and its number of ``copies``.

    Vectors are compared by digest only.
    """
    hashed = df.withColumn("digest", _digest())
    groups = hashed.groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        hashed,
        truncate_lineage(groups.filter("copies > 1")),
        ["digest"],
        "left",
        spread_by=["vec_id"],
    )
    return joined.filter(F.coalesce("node", "vec_id") == F.col("vec_id")).select(
        F.col("vec_id").alias("node"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.size("embedding").alias("dimension"),
        "digest",
        "embedding",
    )


def _pack_blocks(
    distinct_vectors: DataFrame, axes: Broadcast, threshold: float
) -> DataFrame:
    """Partition the vectors into blocks and serialize them as one row per panel.

    A block's first panel also holds the block's bounding box and ``reach``, the last block it could link to.
    """
    panel_vectors = PANEL_VECTORS

    @F.arrow_udf("long")
    def grid_cell(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        cells = np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            cells[indices] = _grid_cells(
                PrincipalAxes(*axes.value).coordinates(
                    stack_vectors(embeddings.take(indices))
                )
            )
        return pa.array(cells)

    keyed = distinct_vectors.withColumn(
        "place",
        grid_cell("embedding") + F.pmod(F.xxhash64("node"), F.lit(1 << HASH_BITS)),
    )
    n_values = distinct_vectors.agg(F.sum("dimension")).first()[0] or 0
    n_blocks = max(
        math.ceil(n_values / BLOCK_NUMBERS),
        math.ceil(math.sqrt(2 * get_default_parallelism(distinct_vectors))),
    )
    boundaries = np.array(
        keyed.approxQuantile(
            "place", [i / n_blocks for i in range(1, n_blocks)], 0.05 / n_blocks
        )
    )

    @F.arrow_udf("long")
    def assign_block(sort_keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, sort_keys.to_numpy()))

    def pack_block(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("place", "ascending"), ("node", "ascending")])
        vectors = stack_vectors(group["embedding"])
        low, high = bounding_box(PrincipalAxes(*axes.value).coordinates(vectors))
        max_cell = _grid_cells(
            np.array(
                [
                    [
                        high[0] + link_radius(threshold),
                        *[np.inf] * (BOUNDING_BOX_AXES - 1),
                    ]
                ]
            )
        )[0]
        last_block = int(np.searchsorted(boundaries, max_cell + (1 << HASH_BITS)))
        arrays = {"ids": group["node"].to_numpy(), "copies": group["copies"].to_numpy()}
        arrays["vectors"] = _downcast_if_lossless(vectors)
        starts = range(0, len(vectors), panel_vectors)
        keys = {
            "dimension": pa.repeat(key[0], len(starts)),
            "block": pa.repeat(key[1], len(starts)),
        }
        panels = {
            name: [rows[i : i + panel_vectors].tobytes() for i in starts]
            for name, rows in arrays.items()
        }
        nulls = [None] * (len(starts) - 1)
        return pa.table(
            keys
            | panels
            | {
                "reach": [last_block, *nulls],
                "low": [low, *nulls],
                "high": [high, *nulls],
            }
        )

    partitioned = (
        keyed.drop("digest")
        .withColumn("block", assign_block("place"))
        .repartition(2 * n_blocks, "dimension", "block")
    )
    return partitioned.groupBy("dimension", "block").applyInArrow(
        pack_block, PANEL_SCHEMA
    )


def _compare_tiles(
    panels: DataFrame, tiles: DataFrame, axes: Broadcast, threshold: float
) -> DataFrame:
    """Compare the vectors in each tile and return one row per tile and linked ``node``.

    ``n_links`` counts the node's links within the tile, and ``leader`` is the smallest node connected to it there.
    """

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        dimension, left, right = (value.as_py() for value in key)
        ids, copies = (
            [np.frombuffer(row.as_buffer(), np.int64) for row in tile[name]]
            for name in ("ids", "copies")
        )
        vector_tiles = [
            VectorTile(rows, PrincipalAxes(*axes.value), threshold)
            for rows in _unpack_vectors(tile["vectors"], ids, dimension)
        ]
        nodes = np.sort(np.concatenate(ids))
        node_indices = [np.searchsorted(nodes, panel_ids) for panel_ids in ids]
        degrees = np.zeros(len(nodes), np.int64)
        union_find = UnionFind(len(nodes))
        left_panels, right_panels = (
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (left, right)
        )
        for a, b in (
            combinations_with_replacement(left_panels, 2)
            if left == right
            else product(left_panels, right_panels)
        ):
            if links := find_links(vector_tiles[a], vector_tiles[b], threshold):
                rows, columns, adjacency = links
                degrees[node_indices[a][rows]] += adjacency @ copies[b][columns]
                degrees[node_indices[b][columns]] += copies[a][rows] @ adjacency
                union_find.join(
                    node_indices[a][rows], node_indices[b][columns], adjacency
                )
        linked = np.flatnonzero(degrees)
        result = {
            "node": nodes[linked],
            "n_links": degrees[linked],
            "leader": nodes[union_find.roots(linked)],
        }
        return pa.table({"dimension": pa.repeat(key[0], len(linked))} | result)

    block_key = ["dimension", "block"]
    tile_key = ["dimension", "left", "right"]
    tile_blocks = tiles.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    tiles_by_block = truncate_lineage(
        tile_blocks.groupBy(*block_key).agg(
            F.collect_list(F.struct("left", "right")).alias("tiles")
        )
    )
    joined = lookup_join(panels, tiles_by_block, block_key, spread_by=["ids"])
    replicated = joined.select(
        *block_key, "ids", "copies", "vectors", F.inline("tiles")
    )
    partitioned = replicated.repartition(
        min(max(tiles.count(), 1), MAX_TASKS), *tile_key
    )
    return partitioned.groupBy(*tile_key).applyInArrow(
        compare_tile, "dimension int, node long, n_links long, leader long"
    )


def _assign_components(tile_results: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component_id`` and its ``n_links`` summed over all tiles."""
    edges = tile_results.filter("node != leader").select(
        "dimension", F.col("leader").alias("a"), F.col("node").alias("b")
    )
    members = truncate_lineage(
        connected_components(truncate_lineage(edges.distinct()), ["dimension"])
    )
    component_ids = truncate_lineage(
        members.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    labelled = lookup_join(
        members, component_ids, ["component"], spread_by=["node"]
    ).select("node", "component_id")
    return (
        tile_results.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(labelled, "node")
    )


def _digest() -> Column:
    """Return a 128-bit hash of ``embedding`` that is the same for identical vectors."""
    return F.concat_ws(":", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))


def _grid_cells(points: np.ndarray) -> np.ndarray:
    cells = np.clip(
        (points[:, :BOUNDING_BOX_AXES] + 2) * 2 ** (CELL_BITS - 2), 0, 2**CELL_BITS - 1
    ).astype(np.int64)
    return cells @ (
        1
        << (HASH_BITS + CELL_BITS * (BOUNDING_BOX_AXES - 1 - np.arange(cells.shape[1])))
    )


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Cast to float32 if no precision is lost, which halves the data shuffled to the tiles."""
    with np.errstate(over="ignore"):
        downcast = vectors.astype(np.float32)
    return downcast if (downcast == vectors).all() else vectors


def _unpack_vectors(
    packed: pa.ChunkedArray, ids: list[np.ndarray], dimension: int
) -> Iterator[np.ndarray]:
    for panel, panel_ids in zip(packed, ids):
        data = panel.as_buffer()
        yield np.frombuffer(
            data, f"<f{data.size // (len(panel_ids) * dimension)}"
        ).reshape(-1, dimension)
