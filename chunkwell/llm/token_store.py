"""Store a corpus as token ids, with per-shard Re-Pair grammar compression and random access by document.

A store is a directory of two Parquet tables, so it works on any file system that Spark can write to:

``shards``  One row per shard of consecutive documents: their ``doc_ids`` and ``n_tokens``, the shard's
            token ``offset`` within its ``part``, and its grammar as little-endian unsigned integers.
            ``alphabet`` (32 bits) lists the distinct token ids, and symbol ``s`` maps to ``alphabet[s]``.
            Higher symbols map to the pairs in ``rules`` and expand to ``expansion_lengths`` (32 bits) tokens.
            ``sequence`` is the compressed shard. Symbols take 16 bits, or 32 if there are over 65,536.
``parts``   One row per shard file, with ``part_start``: the number of tokens in all earlier parts.
            This table is written last, so a partially written store cannot be read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkwell.llm.frames import (
    get_default_parallelism,
    prepare_corpus,
    exclusive_prefix_sum,
)
from chunkwell.llm.kernels.arrays import (
    sizes_to_offsets,
    rebatch_by_text_bytes,
    to_binary,
)
from chunkwell.llm.kernels.grammar import Grammar, compress, symbol_dtype
from chunkwell.llm.kernels.tokens import (
    EOS_TOKEN_ID,
    TOKEN_DTYPE,
    TextEncoder,
    TokenizerFile,
)
from chunkwell.runtime import broadcast_if_small
from chunkwell.sources.files import escape_glob

SHARD_TEXT_BYTES = 2 << 20
DOCUMENTS_PER_PART = 25_000

# Shard rows are large, so flush row groups early to limit reader memory usage.
SHARD_FILE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}
SHARD_SCHEMA = (
    "first_doc_id long, last_doc_id long, offset long, doc_ids array<long>, n_tokens array<long>, "
    "alphabet binary, rules binary, expansion_lengths binary, sequence binary"
)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
    shard_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Write each document's token ids followed by ``eos_token_id``, in ascending ``doc_id`` order.

    Each shard covers about ``shard_bytes`` of text, and a document is never split across shards.
    A null or empty text is stored as just the EOS token. Rows with a null id are ignored, and
    duplicate ids count once. Fails if the store already exists.
    """
    spark = docs.sparkSession
    texts = prepare_corpus(docs)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        tuple(TokenizerFile.read(tokenizer))
    )

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token_offset = None, 0
        for batch in rebatch_by_text_bytes(batches, shard_bytes):
            encoder = encoder or TextEncoder(
                TokenizerFile(*tokenizer_broadcast.value), eos_token_id
            )
            token_ids, offsets = encoder.encode(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            shard = {
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "offset": token_offset,
            }
            shard |= {"doc_ids": doc_ids, "n_tokens": np.diff(offsets)}
            shard |= {
                name: values.tobytes()
                for name, values in compress(token_ids)._asdict().items()
            }
            yield pa.RecordBatch.from_pylist([shard])
            token_offset += len(token_ids)

    n_waves = max(
        math.ceil(texts.count() / DOCUMENTS_PER_PART / get_default_parallelism(docs)), 1
    )
    sorted_texts = texts.repartitionByRange(
        n_waves * get_default_parallelism(docs), "doc_id"
    ).sortWithinPartitions("doc_id")
    shards = sorted_texts.mapInArrow(encode_shards, SHARD_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    shards.write.options(**SHARD_FILE_OPTIONS).parquet(f"{path}/shards")
    token_counts = _read_shards(spark, path).select(
        "part", F.explode("n_tokens").alias("n")
    )
    part_totals = token_counts.groupBy("part").agg(F.sum("n").alias("n"))
    part_start = exclusive_prefix_sum(F.col("n"), Window.orderBy("part"))
    part_totals.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens``, and ``ids`` as 32-bit integers.

    If ``doc_ids`` is given, only the shards containing those documents are read, and only their symbols
    are expanded. Unknown ids are skipped.
    """
    requested_ids = None if doc_ids is None else sorted(set(doc_ids))

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            shard_doc_ids = np.array(shard["doc_ids"])
            offsets = sizes_to_offsets(shard["n_tokens"])
            selection = (
                slice(None)
                if requested_ids is None
                else np.isin(shard_doc_ids, requested_ids)
            )
            starts = offsets[:-1][selection]
            ends = offsets[1:][selection]
            yield pa.record_batch(
                {
                    "doc_id": shard_doc_ids[selection],
                    "start": shard["part_start"] + shard["offset"] + starts,
                    "n_tokens": ends - starts,
                    "ids": to_binary(
                        _decode_grammar(shard).decode(starts, ends),
                        sizes_to_offsets(ends - starts),
                    ),
                }
            )

    shards = _read_shards(spark, path)
    if requested_ids is not None:
        first_id = F.col("first_doc_id")
        last_id = F.col("last_doc_id")
        shards = shards.filter(
            (last_id >= min(requested_ids, default=0))
            & (first_id <= max(requested_ids, default=0))
        )
        shards = shards.filter(
            F.exists(
                F.lit(requested_ids).cast("array<long>"),
                lambda doc_id: doc_id.between(first_id, last_id),
            )
        )
    parts = spark.read.schema("part int, part_start long").parquet(
        escape_glob(f"{path}/parts")
    )
    joined = shards.join(broadcast_if_small(parts), "part")
    return joined.mapInArrow(
        decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SHARD_SCHEMA}, part int").parquet(
        escape_glob(f"{path}/shards")
    )


def _decode_grammar(shard: dict) -> Grammar:
    alphabet, lengths = (
        np.frombuffer(shard[name], TOKEN_DTYPE)
        for name in ("alphabet", "expansion_lengths")
    )
    dtype = symbol_dtype(len(alphabet) + len(lengths))
    rules, sequence = (
        np.frombuffer(shard[name], dtype) for name in ("rules", "sequence")
    )
    return Grammar(alphabet, rules.reshape(-1, 2), lengths, sequence)
