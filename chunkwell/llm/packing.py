"""Pack tokenized documents into fixed-length training sequences with a grouping genetic algorithm.

Only documents longer than a sequence are split. Pieces shorter than a sequence are partitioned into
pools with the same length distribution. Each pool is optimized with an island model: islands evolve in
separate tasks, and each one's best packing migrates to the next island between epochs. The search
shuffles only piece lengths, never token ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwell.llm.frames import (
    prepare_corpus,
    repartition_for_compute,
    with_prefix_sums,
)
from chunkwell.llm.kernels.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    rebatch_by_text_bytes,
    to_binary,
)
from chunkwell.llm.kernels.genetic import Island
from chunkwell.llm.kernels.tokens import (
    EOS_TOKEN_ID,
    TOKENIZER_BLOCK_BYTES,
    TextEncoder,
    TokenizerFile,
)
from chunkwell.runtime import broadcast_if_small, truncate_lineage, scratch_table

SEQUENCE_LENGTH = 1024


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm. ``births`` is the number of offspring per island per epoch."""

    pool_pieces: int = 8_192
    islands: int = 4
    epochs: int = 3
    births: int = 30


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer: str | None = None,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Split documents with ``split_into_pieces`` and assign the pieces to sequences with ``pack_pieces``."""
    return pack_pieces(
        split_into_pieces(docs, capacity, tokenizer), capacity, evolution
    )


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it so that only the first piece can be partial.

    Returns ``doc_id``, the 0-based ``piece`` index, the piece's ``start`` offset in its document, its ``length``,
    and its ``ids`` as little-endian 32-bit integers. A null or empty text yields one piece with only the EOS token.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(TokenizerFile.read(tokenizer))
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_text_bytes(batches, TOKENIZER_BLOCK_BYTES):
            encoder = encoder or TextEncoder(
                TokenizerFile(*tokenizer_broadcast.value), eos_token_id
            )
            token_ids, offsets = encoder.encode(batch["text"])
            piece_counts = -(np.diff(offsets) // -capacity)
            doc_idx = segment_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            bounds = np.append(
                0,
                offsets[doc_idx + 1]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": bounds[:-1] - offsets[doc_idx],
                    "length": np.diff(bounds),
                    "ids": to_binary(token_ids, bounds),
                }
            )

    return prepare_corpus(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, heuristically minimizing the number of sequences.

    Pieces must be unique by ``doc_id`` and ``piece``, with a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Ties are broken by id, so the result does not depend on input partitioning.
    """
    pieces_df = scratch_table(pieces.drop("sequence_id", "offset"), "pieces")
    is_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    is_full = F.col("length") == capacity
    num_invalid, num_partial = pieces_df.agg(
        F.count_if(~is_valid_length), F.count_if(~is_full)
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have no length from 1 to {capacity}")
    sort_keys = ["length", "doc_id", "piece"]
    ranked_df = scratch_table(
        with_prefix_sums(pieces_df.select(*sort_keys), sort_keys, rank=F.lit(1)),
        "ranked",
    )
    pools = (
        ranked_df.filter(~is_full)
        .groupBy(
            (
                F.col("rank") % max(math.ceil(num_partial / evolution.pool_pieces), 1)
            ).alias("pool")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", *sort_keys))).alias("members")
        )
    )
    full_pieces = ranked_df.filter(is_full).select("doc_id", "piece", "rank", F.lit(0))
    assignments = _assign_piece_positions(
        _evolve_packings(pools, capacity, evolution).join(pools.hint("merge"), "pool")
    ).union(full_pieces)
    return pieces_df.join(
        broadcast_if_small(truncate_lineage(assignments)), ["doc_id", "piece"]
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence: ``length``, ``doc_ids``, ``offsets`` and ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def _evolve_packings(
    pools: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Run the genetic algorithm and return each pool's lowest-cost ``packing`` across all islands."""

    def run_epoch(islands: DataFrame, epoch: int) -> DataFrame:
        def evolve_islands(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                seed = [row["pool"][0].as_py(), row["island"][0].as_py(), epoch]
                island = Island(row["lengths"].flatten().to_numpy(), capacity, seed)
                initial_population = [
                    np.frombuffer(packing, np.int32)
                    for packing in sorted(row["population"][0].as_py())
                ]
                population = island.evolve(
                    initial_population or island.found(), evolution.births
                )
                serialized_population = pa.array(
                    [[packing.tobytes() for packing in population]]
                )
                yield row.set_column(
                    3, "population", serialized_population
                ).append_column("cost", [island.cost(population[0])])

        return islands.mapInArrow(
            evolve_islands, f"{islands.schema.toNullable().toDDL()}, cost array<long>"
        )

    initial_islands = pools.select(
        "pool",
        F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias("island"),
        F.col("members.length").alias("lengths"),
        F.array().cast("array<binary>").alias("population"),
    )
    islands = run_epoch(repartition_for_compute(initial_islands, "pool", "island"), 0)
    for epoch in range(1, evolution.epochs):
        islands = run_epoch(_migrate(islands, evolution.islands), epoch)
    return islands.groupBy("pool").agg(
        F.min_by(F.col("population")[0], F.struct("cost", "island")).alias("packing")
    )


def _migrate(islands: DataFrame, num_islands: int) -> DataFrame:
    """Copy the best packing of each island to the next one in the ring."""
    local_population = F.struct("island", "lengths", "population")
    migrant = F.struct(
        ((F.col("island") + 1) % num_islands).alias("island"),
        F.lit(None).alias("lengths"),
        F.slice("population", 1, 1).alias("population"),
    )
    return (
        repartition_for_compute(
            islands.select("pool", F.inline(F.array(local_population, migrant))),
            "pool",
            "island",
        )
        .groupBy("pool", "island")
        .agg(
            F.any_value("lengths", True).alias("lengths"),
            F.flatten(F.collect_list("population")).alias("population"),
        )
    )


def _assign_piece_positions(packed_pools: DataFrame) -> DataFrame:
    """Return each piece's ``sequence_id`` and ``offset``. The id is the unique rank of the sequence's first piece."""

    def compute_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, packing in zip(batch["members"], batch["packing"]):
                bins = np.frombuffer(packing.as_py(), np.int32)
                order = np.argsort(bins, kind="stable")
                rank, length, doc_id, piece = members.values.take(order).flatten()
                bin_offsets = run_offsets(bins[order])
                token_offsets = sizes_to_offsets(length.to_numpy())[:-1]
                first_piece_idx = np.repeat(bin_offsets[:-1], np.diff(bin_offsets))
                columns = [
                    doc_id,
                    piece,
                    rank.take(first_piece_idx),
                    token_offsets - token_offsets[first_piece_idx],
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "sequence_id", "offset"]
                )

    return packed_pools.mapInArrow(
        compute_positions, "doc_id long, piece int, sequence_id long, offset long"
    )
