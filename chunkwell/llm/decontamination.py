"""Detect verbatim or edited test items in a corpus by seeding on rare n-grams and verifying with local alignment.

An n-gram is rare if it is unlikely to occur by chance, based on the corpus-wide frequencies of its words.
The n-gram's own frequency is not used, since that would hide the items that leaked most often.
The scan emits only the passages around seed matches. These are joined to the items on the seeds, so the
corpus is never shuffled and the items don't need to fit in memory. A seed matches every item that
contains it, with no cap, and each item is evaluated independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.llm.frames import (
    prepare_corpus,
    repartition_for_compute,
    deduplicate_by_key,
)
from chunkwell.llm.kernels.alignment import (
    MATCH_SCORE,
    alignment_start,
    best_alignment,
    mask_unmatched_words,
)
from chunkwell.llm.kernels.arrays import (
    merge_intervals,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_text_bytes,
    to_binary,
)
from chunkwell.llm.kernels.words import skipgram_hashes, split_normalized_words
from chunkwell.operators.skew import lookup_join
from chunkwell.runtime import broadcast_if_small, truncate_lineage, scratch_table

# Number of n-grams per item that are used as seeds even if they miss the rarity threshold.
MIN_SEEDS = 4

# Skip-gram offsets of a seed's three words. Any pattern in an item can match any pattern in a document, so a seed
# tolerates a substitution, insertion or deletion between its words.
SEED_PATTERNS = ((0, 1, 2), (0, 1, 3), (0, 2, 4))

# A passage with more candidate items than this is split across multiple rows.
CANDIDATES_PER_ROW = 1_024

# Smooth word frequencies as if the corpus had this many extra words, since chance matches are rare in a small corpus.
UNSEEN_VOCABULARY_SIZE = 1 << 16

# Cap the bitmap filter that tasks use to prefilter hashes at 2 ** 26 bits (8 MB).
MAX_FILTER_BITS = 26


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for classifying a passage as a copy of a test item.

    A seed is either three words with a combined surprisal of at least ``rare_bits`` or, as a fallback,
    ``fewest_words`` consecutive words. An alignment must reach ``least_similarity`` times the score of a
    verbatim copy, clamped between the scores of ``fewest_words`` and ``enough_words`` matching words. Items
    shorter than ``fewest_words`` must match in full. A verbatim copy that is long enough to qualify is
    therefore always detected. Instructions shared by all items are matched like any other item text; strip
    them from the items if they are allowed in training data.
    """

    rare_bits: float = 28.0
    least_similarity: float = 0.4
    fewest_words: int = 8
    enough_words: int = 13

    def least_score(self, item_length: int) -> float:
        required_words = np.clip(
            self.least_similarity * item_length, self.fewest_words, self.enough_words
        )
        return MATCH_SCORE * min(required_words, item_length)

    def shapes(self) -> list[Sequence[int]]:
        return [*SEED_PATTERNS, range(self.fewest_words)]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document passage that copies one of the ``items``, which have ``item_id`` and ``text``.

    The result has ``doc_id``, ``item_id``, the alignment ``score``, ``similarity`` as a fraction of a verbatim
    copy's score, and ``start`` and ``end`` word offsets. Words are case-insensitive runs of letters and digits,
    or single characters in scripts without spaces. Items with identical words are deduplicated, keeping the
    smallest ID. Null texts and texts shorter than three words never match. Documents with a null ID are
    ignored, and the rest are deduplicated by ID.
    """
    return _detect_leaks(prepare_corpus(docs), items, config)


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document with a ``contaminated`` flag, ``n_items`` and its best ``find_leaks`` match."""
    corpus = prepare_corpus(docs)
    leak = F.struct("item_id", "similarity", "start", "end")
    best_match = F.min_by(
        leak, F.struct(-F.col("similarity"), "item_id", "start")
    ).alias("leak")
    n_items = F.size(F.collect_set(F.struct("item_id"))).alias("n_items")
    leaks_by_doc = (
        _detect_leaks(corpus, items, config).groupBy("doc_id").agg(n_items, best_match)
    )
    joined = corpus.select("doc_id").join(leaks_by_doc, "doc_id", "left")
    report = joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "leak.*",
    )
    return report.fillna(0, ["n_items", "similarity"])


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the documents that contain no leaks, with all columns unchanged."""
    contaminated_ids = truncate_lineage(
        find_leaks(docs, items, config).select("doc_id").distinct()
    )
    return deduplicate_by_key(docs).join(
        broadcast_if_small(contaminated_ids), "doc_id", "anti"
    )


def _detect_leaks(
    corpus: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    unique_items = truncate_lineage(_deduplicate_items(items, config.shapes()))
    seeds = truncate_lineage(
        _assign_seed_families(_select_rare_seeds(unique_items, corpus, config))
    )
    passages = scratch_table(
        _find_candidate_passages(corpus, seeds, config.shapes()), "passages"
    )
    passage_key = ["doc_id", "start"]
    shifts = _compute_item_shifts(passages, seeds, passage_key)
    candidate_pairs = lookup_join(
        shifts,
        unique_items.select("item", "item_id", "words"),
        ["item"],
        spread_by=passage_key,
    )
    block_id = F.ceil(
        F.row_number().over(Window.partitionBy(*passage_key).orderBy("item"))
        / CANDIDATES_PER_ROW
    )
    candidates = F.collect_list(F.struct("item_id", "words", "shifts")).alias(
        "suspects"
    )
    candidate_blocks = (
        repartition_for_compute(candidate_pairs, *passage_key)
        .withColumn("block", block_id)
        .groupBy(*passage_key, "block")
        .agg(candidates)
    )
    return _align_passages(
        candidate_blocks.join(passages.drop("hits").hint("merge"), passage_key), config
    )


def _deduplicate_items(items: DataFrame, patterns: list[Sequence[int]]) -> DataFrame:
    """Return each distinct ``item`` with its word hashes (binary ``words``, array ``word``) and ``grams`` per pattern."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            words = split_normalized_words(batch["text"])
            hashes_per_item = np.split(words.hashes, words.offsets[1:-1])
            grams = [
                [
                    skipgram_hashes(hashes, pattern).view(np.int64)
                    for pattern in patterns
                ]
                for hashes in hashes_per_item
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "words": to_binary(*words),
                    "word": pa.ListArray.from_arrays(
                        words.offsets, words.hashes.view(np.int64)
                    ),
                    "grams": pa.array(grams, pa.list_(pa.list_(pa.int64()))),
                }
            )

    return (
        items.select(F.col("item_id").cast("long"), "text")
        .mapInArrow(
            tokenize,
            "item_id long, words binary, word array<long>, grams array<array<long>>",
        )
        .groupBy(F.xxhash64("words").alias("item"))
        .agg(
            F.min("item_id").alias("item_id"),
            *(F.any_value(name).alias(name) for name in ("words", "word", "grams")),
        )
    )


def _select_rare_seeds(
    items: DataFrame, corpus: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the ``gram``, ``item`` and ``position`` of each seed, along with the item's ``n_words``."""
    gram_columns = [f"gram{i}" for i in range(len(config.shapes()))]
    grams = F.arrays_zip(
        "word", *(F.col("grams")[i].alias(name) for i, name in enumerate(gram_columns))
    )
    exploded = items.select(
        "item", F.size("word").alias("n_words"), F.posexplode(grams)
    )
    words = exploded.select("item", "n_words", F.col("pos").alias("position"), "col.*")
    word_counts = truncate_lineage(
        _count_words(corpus, _build_bitmap_filter(words, F.col("word")))
    )
    total_words = word_counts.agg(F.sum("count")).first()[0] or 0
    surprisal = F.log2(
        (total_words + UNSEEN_VOCABULARY_SIZE) / (F.coalesce("count", F.lit(0)) + 1)
    )
    item_window = Window.partitionBy("item").orderBy("position")
    pattern_bits = [
        sum(F.lead(surprisal, offset).over(item_window) for offset in pattern)
        for pattern in SEED_PATTERNS
    ]
    scored_words = lookup_join(
        words, word_counts, ["word"], "left", spread_by=["item"]
    ).withColumn("bits", F.array(*pattern_bits))

    is_rare = [F.col("bits")[i] >= config.rare_bits for i in range(len(SEED_PATTERNS))]
    is_among_rarest = (
        F.row_number().over(item_window.orderBy(F.col("bits")[0].desc(), "position"))
        <= MIN_SEEDS
    )
    needs_fallback = ~F.max(is_rare[0]).over(
        item_window.rowsBetween(0, max(config.fewest_words - len(SEED_PATTERNS[0]), 0))
    )
    selected_grams = (
        F.when(condition, F.col(name))
        for condition, name in zip(
            [is_rare[0] | is_among_rarest, *is_rare[1:], needs_fallback], gram_columns
        )
    )
    seeds = scored_words.withColumn("gram", F.array(*selected_grams)).withColumn(
        "gram", F.explode(F.array_distinct("gram"))
    )
    return seeds.filter(F.col("gram").isNotNull()).select(
        "gram", "item", "position", "n_words"
    )


def _assign_seed_families(seeds: DataFrame) -> DataFrame:
    """Split each ``position`` into an ``anchor`` (the gram's position in its lowest-keyed item) and a relative ``lag``.

    Grams that occur in the same items with the same lags, such as those from a shared passage, form one ``family``.
    """
    gram_window = Window.partitionBy("gram")
    return (
        seeds.withColumn(
            "anchor", F.min(F.struct("item", "position")).over(gram_window)["position"]
        )
        .withColumn("lag", F.col("position") - F.col("anchor"))
        .withColumn("family", F.bit_xor(F.xxhash64("item", "lag")).over(gram_window))
    )


def _compute_item_shifts(
    passages: DataFrame, seeds: DataFrame, passage_key: list[str]
) -> DataFrame:
    """Return the candidate start offsets (``shifts``) of each ``item`` in a passage, as implied by its seed hits.

    Hits are deduplicated by family first, so shared text is joined to each item once rather than once per seed.
    """
    anchors = truncate_lineage(seeds.select("gram", "family", "anchor").distinct())
    family_items = truncate_lineage(seeds.select("family", "item", "lag").distinct())
    hits = lookup_join(
        passages.select(*passage_key, F.inline("hits")),
        anchors,
        ["gram"],
        spread_by=passage_key,
    )
    family_hits = hits.select(
        *passage_key, "family", (F.col("place") - F.col("anchor")).alias("shift")
    ).distinct()
    return (
        lookup_join(
            repartition_for_compute(family_hits, *passage_key),
            family_items,
            ["family"],
            spread_by=passage_key,
        )
        .groupBy(*passage_key, "item")
        .agg(F.collect_set(F.col("shift") - F.col("lag")).alias("shifts"))
    )


def _count_words(
    corpus: DataFrame, word_filter: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return the corpus-wide ``count`` of each ``word`` that passes ``word_filter``. All others count as word 0."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sub_batch_counts = []
            for sub_batch in rebatch_by_text_bytes([batch]):
                hashes = split_normalized_words(sub_batch["text"]).hashes
                sub_batch_counts.append(
                    pa.array(
                        (hashes * word_filter(hashes)).view(np.int64)
                    ).value_counts()
                )
            totals = (
                pa.table(pa.chunked_array(sub_batch_counts))
                .group_by("values", False)
                .aggregate([("counts", "sum")])
            )
            yield from pa.table(
                {"word": totals["values"], "count": totals["counts_sum"]}
            ).to_batches()

    partial_counts = corpus.select("text").mapInArrow(
        count_partition, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_bitmap_filter(
    df: DataFrame, hash_col: Column
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a size-capped Bloom filter of ``hash_col`` and return its membership test (false positives possible)."""
    df = df.select(hash_col.alias("hash"))
    mask = (1 << min(df.count().bit_length() + 12, MAX_FILTER_BITS)) - 1
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (52, 58)
        )
    )
    block_index = F.col("hash").bitwiseAND(mask >> 6).alias("cell")
    blocks = df.groupBy(block_index).agg(F.bit_or(bits).alias("bits")).toArrow()
    bitmap = np.zeros((mask >> 6) + 1, np.int64)
    bitmap[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        block_bits = broadcast_bitmap.value.take((hashes & (mask >> 6)).view(np.int64))
        return (
            block_bits >> (hashes >> 52 & 63) & block_bits >> (hashes >> 58) & 1
        ).astype(bool)

    return might_contain


def _find_candidate_passages(
    corpus: DataFrame, seeds: DataFrame, patterns: list[Sequence[int]]
) -> DataFrame:
    """Extract the ``words`` around seed matches that the seeds' items could span, with their ``start`` and ``hits``.

    The filter also stores each seed XORed with its item's length bucket, which determines the context radius.
    """
    length_bucket = F.ceil(F.log2("n_words"))
    max_lengths = seeds.groupBy(length_bucket).agg(F.max("n_words")).collect()
    is_seed = _build_bitmap_filter(
        seeds, F.explode(F.array("gram", F.col("gram").bitwiseXOR(length_bucket)))
    )
    buckets = np.array([bucket for bucket, _ in max_lengths], np.uint64)
    bucket_radii = np.array([3 * n_words // 2 for _, n_words in max_lengths], np.int64)

    def find_seed_hits(
        pattern: Sequence[int], hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        grams = skipgram_hashes(hashes, pattern)
        positions = np.flatnonzero(is_seed(grams))
        doc_idx = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + pattern[-1] < offsets[doc_idx + 1]
        return grams[positions[in_bounds]], positions[in_bounds], doc_idx[in_bounds]

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            hashes, offsets = split_normalized_words(batch["text"])
            grams, positions, doc_idx = map(
                np.concatenate,
                zip(
                    *(find_seed_hits(pattern, hashes, offsets) for pattern in patterns)
                ),
            )
            order = np.argsort(positions)
            grams = grams[order]
            positions = positions[order]
            doc_idx = doc_idx[order]
            radius = (is_seed(grams[:, None] ^ buckets) * bucket_radii).max(
                axis=1, initial=1
            )
            starts = np.minimum.accumulate(
                np.maximum(positions - radius, offsets[doc_idx])[::-1]
            )[::-1]
            ends = np.maximum.accumulate(
                np.minimum(positions + radius, offsets[doc_idx + 1])
            )
            hit_offsets = np.flatnonzero(
                np.append(starts, len(hashes)) >= np.append(0, ends)
            )
            doc_idx = doc_idx[hit_offsets[:-1]]
            starts = starts[hit_offsets[:-1]]
            ends = ends[hit_offsets[1:] - 1]
            hits = [
                grams.view(np.int64),
                positions - np.repeat(starts, np.diff(hit_offsets)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts - offsets[doc_idx],
                    "words": to_binary(
                        hashes[concat_ranges(starts, ends - starts)],
                        sizes_to_offsets(ends - starts),
                    ),
                    "hits": pa.ListArray.from_arrays(
                        hit_offsets, pa.StructArray.from_arrays(hits, ["gram", "place"])
                    ),
                }
            )

    schema = "doc_id long, start long, words binary, hits array<struct<gram: long, place: long>>"
    return corpus.mapInArrow(extract_passages, schema)


def _align_passages(passages: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Align each passage with its candidate items (``suspects``) around the ``shifts`` implied by their seeds.

    Candidates that differ only in words absent from the passage share one cached alignment.
    """

    def find_passage_leaks(passage: dict) -> Iterator[dict]:
        words = np.frombuffer(passage["words"], np.uint64)

        @cache
        def align_span(
            masked_item: bytes, span_start: int, span_end: int, min_score: float
        ) -> tuple[int, int, int] | None:
            item = np.frombuffer(masked_item, np.uint64)
            span = words[span_start:span_end]
            score, end = best_alignment(item, span)
            return (
                (score, span_start + alignment_start(item, span, end), span_start + end)
                if score >= min_score
                else None
            )

        for candidate in passage["suspects"]:
            item, shifts = np.frombuffer(candidate["words"], np.uint64), np.array(
                candidate["shifts"]
            )
            padding = len(item) // 2
            for span_start, span_end in zip(
                *merge_intervals(
                    np.maximum(shifts - padding, 0), shifts + len(item) + padding
                )
            ):
                masked_item = mask_unmatched_words(
                    item, words[span_start:span_end]
                ).tobytes()
                if alignment := align_span(
                    masked_item,
                    span_start,
                    min(span_end, len(words)),
                    config.least_score(len(item)),
                ):
                    score, start, end = alignment
                    yield {
                        "doc_id": passage["doc_id"],
                        "item_id": pa.scalar(candidate["item_id"], pa.int64()),
                        "score": score,
                        "similarity": score / (MATCH_SCORE * len(item)),
                        "start": passage["start"] + start,
                        "end": passage["start"] + end,
                    }

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if leaks := [
                leak
                for passage in batch.to_pylist()
                for leak in find_passage_leaks(passage)
            ]:
                yield pa.RecordBatch.from_pylist(leaks)

    return passages.mapInArrow(
        align_partition,
        "doc_id long, item_id long, score long, similarity double, start long, end long",
    )
