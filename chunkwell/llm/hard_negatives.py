"""Mine hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Rows are hash-partitioned by id into balanced shards, regardless of label, and each shard is stored with
its one-bit sign codes. The shards are searched twice, for positives and then for negatives. Anchors are
broadcast if their measured size allows, which avoids shuffling the shards, and are otherwise cogrouped
in bounded blocks. Rows are pruned by their score bounds before scoring, but the result is exact.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.llm.frames import get_default_parallelism
from chunkwell.llm.kernels.sign_codes import (
    InnerProductEstimator,
    AnchorSearch,
    SignCodes,
    compute_score_bands,
    encode,
    rotation_matrices,
    quantize_rows,
)
from chunkwell.llm.vectors import is_finite, stack_vectors, deduplicate_by_vec_id
from chunkwell.runtime import truncate_lineage, fits_broadcast

# Target number of vector components per shard or anchor block: 65,536 vectors of dimension 64.
SHARD_NUMBERS = 1 << 22

# Upper limit on the task count. Beyond it, multiple (shard, block) pairs share a task.
MAX_TASKS = 100_000

FULL_SCORE_RANGE = (-(2**63), 2**63 - 1)


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score: lower is
    too easy, and higher is likely a mislabeled positive. A component x is quantized to ``floor(scale * x)``.
    ``depth`` is the number of codes per row; it affects how many rows are scored, but never the result.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    depth: int = 5

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale, self.depth) < 1:
            raise ValueError("positives, negatives, scale and depth must be at least 1")
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("the percentages must rise from 0 to at most 100")


class Shard:
    """Quantized vectors sorted by id, with their labels and sign codes."""

    def __init__(
        self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, codes: SignCodes
    ) -> None:
        self.ids = ids
        self.labels = labels
        self.rows = rows
        self.codes = codes

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        ids, labels, rows, *codes = np.load(io.BytesIO(data)).values()
        return cls(ids, labels, rows, SignCodes(*codes))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, self.ids, self.labels, self.rows, *self.codes)
        return buffer.getvalue()

    def of_label(self, label: int) -> Shard:
        indices = np.flatnonzero(self.labels == label)
        return Shard(
            self.ids[indices],
            self.labels[indices],
            self.rows[indices],
            self.codes.take(indices),
        )


# Takes a shard, the rotation matrices, an anchor block and its quantized vectors. Yields tuples of integer columns.
ShardVisitor = Callable[[Shard, np.ndarray, pa.Table, np.ndarray], Iterator[tuple]]


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Build training triplets from rows with a ``vec_id``, an integer ``label`` and an ``embedding``.

    A score is the inner product of two quantized vectors. Rows are ranked by descending score, with ties
    broken by the smaller id. An anchor's positives are the top-ranked other rows with the same label. A
    positive's negatives are the top-ranked rows with a different label within the configured percentage
    range of its score. If fewer rows qualify than requested, all of them are returned.

    Rows with a null id or label are dropped, as are vectors that are null, empty or contain a null or
    non-finite value. Rows are deduplicated by id, so equal vectors with different ids are all kept. Only
    vectors of the same dimension are compared. Other columns are used only to evaluate ``is_anchor``.
    Empty input returns no rows. A vector whose squared norm exceeds 2 ** 62 fails the job, because its
    scores could overflow.

    Returns:
        ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    deduped_df = deduplicate_by_vec_id(
        df, F.col("label").cast("long"), is_anchor.alias("is_anchor")
    )
    valid_df = deduped_df.filter(F.col("label").isNotNull() & is_finite()).withColumn(
        "dimension", F.size("embedding")
    )
    anchors_df = truncate_lineage(valid_df.filter("is_anchor").drop("is_anchor"))
    index = CodeIndex(valid_df.drop("is_anchor"), anchors_df, config)
    return find_negatives(
        index, anchors_df, find_positives(index, anchors_df, config), config
    )


def find_positives(
    index: CodeIndex, anchors_df: DataFrame, config: MiningConfig
) -> DataFrame:
    def search_shard(
        shard: Shard, rotations: np.ndarray, anchors: pa.Table, vectors: np.ndarray
    ) -> Iterator[tuple]:
        ids = anchors["vec_id"].to_numpy()
        labels = anchors["label"].to_numpy()
        for label in np.intersect1d(labels, shard.labels):
            label_shard = shard.of_label(label)
            estimator = InnerProductEstimator(label_shard.codes, rotations)
            for anchor_idx in np.flatnonzero(labels == label):
                search = AnchorSearch(
                    vectors[anchor_idx],
                    label_shard.rows,
                    estimator,
                    label_shard.ids != ids[anchor_idx],
                )
                indices, scores = search.best_between(
                    *FULL_SCORE_RANGE, config.positives
                )
                yield ids[anchor_idx], label_shard.ids[indices], scores

    candidates_df = index.visit(
        anchors_df, search_shard, ["anchor_id", "positive_id", "positive_score"]
    )
    return _first(candidates_df, ["anchor_id"], "positive", config.positives).drop(
        "rank"
    )


def find_negatives(
    index: CodeIndex,
    anchors_df: DataFrame,
    positives_df: DataFrame,
    config: MiningConfig,
) -> DataFrame:
    def search_shard(
        shard: Shard, rotations: np.ndarray, anchors: pa.Table, vectors: np.ndarray
    ) -> Iterator[tuple]:
        estimator = InnerProductEstimator(shard.codes, rotations)
        for anchor, vector in zip(
            anchors.drop_columns("embedding").to_pylist(), vectors
        ):
            search = AnchorSearch(
                vector, shard.rows, estimator, shard.labels != anchor["label"]
            )
            bands = compute_score_bands(
                anchor["positive_score"], config.least_percent, config.most_percent
            )
            for positive_id, positive_score, band in zip(
                anchor["positive_id"], anchor["positive_score"], bands
            ):
                indices, scores = search.best_between(*band, config.negatives)
                yield anchor["vec_id"], positive_id, shard.ids[
                    indices
                ], positive_score, scores

    positives_agg = F.collect_list(F.struct("positive_id", "positive_score")).alias(
        "own"
    )
    grouped_df = positives_df.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        positives_agg
    )
    joined_df = anchors_df.join(
        grouped_df.select("vec_id", "own.positive_id", "own.positive_score"), "vec_id"
    )
    key_cols = ["anchor_id", "positive_id"]
    value_cols = ["negative_id", "positive_score", "negative_score"]
    candidates_df = index.visit(joined_df, search_shard, key_cols + value_cols)
    return _first(candidates_df, key_cols, "negative", config.negatives).select(
        *key_cols, "rank", *value_cols
    )


class CodeIndex:
    """Sign-code index of all rows, encoded once and stored in shards of bounded size."""

    def __init__(
        self, df: DataFrame, anchors_df: DataFrame, config: MiningConfig
    ) -> None:
        def encode_shard(key: tuple, group: pa.Table) -> pa.Table:
            group = group.sort_by("vec_id")
            quantized = quantize_rows(stack_vectors(group["embedding"]), config.scale)
            codes = encode(
                quantized, rotation_matrices(quantized.shape[1], config.depth)
            )
            shard = Shard(
                group["vec_id"].to_numpy(), group["label"].to_numpy(), quantized, codes
            )
            return pa.table(
                {"shard": [key[0]], "dimension": [key[1]], "stored": [shard.to_bytes()]}
            )

        self._mining = config
        # Larger shards prune better, so only split them further to give every core a shard.
        self._shards = max(_estimate_num_partitions(df), get_default_parallelism(df))
        self._blocks = _estimate_num_partitions(anchors_df)
        sharded_df = df.withColumn(
            "shard", _hash_partition_id(self._shards)
        ).repartitionById(self._shards, "shard")
        encoded_df = sharded_df.groupBy("shard", "dimension").applyInArrow(
            encode_shard, "shard int, dimension int, stored binary"
        )
        self._stored = truncate_lineage(encoded_df)

    def visit(
        self, anchors_df: DataFrame, search_fn: ShardVisitor, output_cols: list[str]
    ) -> DataFrame:
        """Apply ``search_fn`` to every combination of shard and anchor block."""
        config = self._mining
        num_shards = self._shards
        num_blocks = self._blocks

        def search_tile(shard_table: pa.Table, anchors: pa.Table) -> pa.Table:
            results = [np.zeros((len(output_cols), 0), np.int64)]
            if len(shard_table) and len(anchors):
                shard = Shard.from_bytes(shard_table["stored"][0].as_py())
                vectors = quantize_rows(
                    stack_vectors(anchors["embedding"]), config.scale
                )
                rotations = rotation_matrices(vectors.shape[1], config.depth)
                results += (
                    np.array(np.broadcast_arrays(*hits))
                    for hits in search_fn(shard, rotations, anchors, vectors)
                )
            return pa.table(list(np.hstack(results)), names=output_cols)

        anchors_df = truncate_lineage(anchors_df)
        schema = ", ".join(f"{name} long" for name in output_cols)
        if num_blocks == 1 and fits_broadcast(anchors_df):
            broadcast_anchors = anchors_df.sparkSession.sparkContext.broadcast(
                anchors_df.toArrow()
            )

            def search_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for row_idx, dimension in enumerate(batch["dimension"]):
                        anchors = broadcast_anchors.value.filter(
                            pc.field("dimension") == dimension
                        )
                        yield from search_tile(
                            pa.table(batch.slice(row_idx, 1)), anchors
                        ).to_batches()

            return self._stored.mapInArrow(search_partition, schema)

        tile_keys = ["shard", "block", "dimension"]
        num_tasks = min(2 * num_shards * num_blocks, MAX_TASKS)
        shards_df = self._stored.withColumn(
            "block", _explode_partition_ids(num_blocks)
        ).repartition(num_tasks, *tile_keys)
        blocks_df = anchors_df.withColumn(
            "block", _hash_partition_id(num_blocks)
        ).withColumn("shard", _explode_partition_ids(num_shards))
        tiles = shards_df.groupBy(*tile_keys).cogroup(
            blocks_df.repartition(num_tasks, *tile_keys).groupBy(*tile_keys)
        )
        return tiles.applyInArrow(search_tile, schema)


def _first(
    candidates_df: DataFrame, partition_cols: list[str], prefix: str, top_k: int
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(
            F.desc(f"{prefix}_score"), f"{prefix}_id"
        )
    )
    return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= top_k)


def _estimate_num_partitions(df: DataFrame) -> int:
    return math.ceil((df.agg(F.sum("dimension")).first()[0] or 1) / SHARD_NUMBERS)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
