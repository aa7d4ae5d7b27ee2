"""Remove long passages that already occur in an earlier document, using seed-and-extend matching.

Every window of words contains an anchor selected by winnowing, so two documents that share a window
share an anchor. Documents are joined on their anchors, matches are extended word by word in both
directions, and those that reach a full window are merged into maximal repeats. Only the anchors (about
one in twenty words) are shuffled, plus the words around anchors that recur in different contexts.

A site is one occurrence of an anchor. A site with the same context as its anchor's first site matches
at full length, which is detected by comparing hashes. A hot anchor, with too many sites for pairwise
extension, is expanded to the full window. All of its sites can then be matched by hash, so results are
exact even for the most frequent passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwell.llm.frames import prepare_corpus, skew_join_totals, deduplicate_by_key
from chunkwell.llm.kernels.arrays import (
    from_binary,
    merge_intervals,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    rebatch_by_text_bytes,
    text_spans,
    to_binary,
    rebatch_by_group,
)
from chunkwell.llm.kernels.winnowing import pair_with_earlier_sites, extend, winnow
from chunkwell.llm.kernels.words import (
    ngram_hashes,
    is_non_whitespace,
    split_words,
    word_bounds,
)
from chunkwell.operators.skew import unique_column_name
from chunkwell.runtime import broadcast_if_small, truncate_lineage, scratch_table

WINDOW_WORDS = 50

# An anchor with more sites than this is expanded to the full window instead of being extended pairwise.
HOT_ANCHOR_SITES = 48

_SITE_SCHEMA = (
    "doc_id long, start int, n_windows int, lead int, anchor long, context long"
)
_REPEATS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": _REPEATS_TYPE,
    }
)


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    hot_anchor_sites: int = HOT_ANCHOR_SITES,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that also occurs under a lower ``doc_id``.

    Words are delimited by ASCII whitespace. Repeats are detected on the original input, and passages repeated
    only within one document are retained. The remaining text keeps its spacing, and null texts and texts
    without repeats are unchanged. Adds ``n_words``, ``n_removed``, and the maximal ``repeats`` as word ranges.
    Rows with a null id are ignored, and duplicate ids count once.
    """
    cleaned = _with_removal_result(
        docs.drop("repeats"), "repeats", window, hot_anchor_sites
    )
    return cleaned.withColumns(
        {name: F.col("repeats")[name] for name in ("n_words", "n_removed", "repeats")}
    )


def drop_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeats as ``remove_repeats`` does and drop documents that lose every word. Adds no columns."""
    result_col = unique_column_name("_outcome", docs)
    result = F.col(result_col)
    all_removed = (result["n_words"] > 0) & (result["n_removed"] == result["n_words"])
    return (
        _with_removal_result(docs, result_col, window, HOT_ANCHOR_SITES)
        .filter(~all_removed)
        .drop(result_col)
    )


def _with_removal_result(
    docs: DataFrame, result_col: str, window: int, hot_anchor_sites: int
) -> DataFrame:
    """Remove repeats from ``text`` and add the removal details as the struct column ``result_col``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    repeats = _find_repeated_windows(
        prepare_corpus(docs), window, hot_anchor_sites
    ).toDF("doc_id", result_col)
    with_result = (
        deduplicate_by_key(docs)
        .join(broadcast_if_small(repeats), "doc_id", "left")
        .withColumn(result_col, _removal_result_column(result_col, window))
    )
    return with_result.withColumn("text", F.coalesce(F.col(result_col)["text"], "text"))


def _find_repeated_windows(
    texts: DataFrame, window: int, hot_anchor_sites: int
) -> DataFrame:
    """Return one row per document that has repeated windows.

    ``edges`` holds the boundaries of their maximal runs, alternating between start and exclusive end.
    """
    anchor_words = max(window // 3, 1)
    seeds = truncate_lineage(
        _join_first_sites(
            scratch_table(_find_anchor_sites(texts, window, anchor_words), "sites")
        )
    )
    unresolved = seeds.filter(F.col("varied") & ~F.col("copied"))
    site_struct = F.struct(
        "start",
        "n_windows",
        "lead",
        "anchor",
        (F.col("n_rows") > hot_anchor_sites).alias("crowded"),
    )
    sites_by_doc = truncate_lineage(
        unresolved.groupBy("doc_id").agg(F.collect_list(site_struct).alias("sites"))
    )
    contexts = scratch_table(
        _hash_site_contexts(
            texts.join(broadcast_if_small(sites_by_doc), "doc_id"), window
        ),
        "surroundings",
    )
    hot_seeds = _join_first_sites(contexts.filter("crowded").drop("crowded", "words"))
    hash_matches = (
        seeds.unionByName(hot_seeds)
        .filter("copied")
        .select("doc_id", "start", "n_windows")
    )
    matches = hash_matches.union(
        _extend_matches(
            contexts.filter(~F.col("crowded")).drop("crowded", "context"),
            window,
            anchor_words,
        )
    )
    # Matches never overlap, so a position that is both an end and a start lies inside a run.
    starts = F.collect_list("start")
    ends = F.collect_list(F.col("start") + F.col("n_windows"))
    edges = F.sort_array(
        F.concat(F.array_except(starts, ends), F.array_except(ends, starts))
    )
    return truncate_lineage(matches.groupBy("doc_id").agg(edges.alias("edges")))


def _find_anchor_sites(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            sites = winnow(split_words(batch["text"]), window, anchor_words)._asdict()
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(sites.pop("text")), **sites}
            )

    return texts.mapInArrow(winnow_batches, _SITE_SCHEMA)


def _join_first_sites(sites: DataFrame) -> DataFrame:
    """Return the sites whose anchor occurs in multiple documents, with the anchor's site count as ``n_rows``.

    ``copied`` marks a site in a later document whose context matches that of the anchor's first site.
    ``varied`` is true if the anchor has more than one distinct context.
    """
    anchor_stats = sites.groupBy("anchor").agg(
        F.count("*").alias("n_rows"),
        F.min("doc_id").alias("first_doc_id"),
        F.min_by("context", "doc_id").alias("first_context"),
        (F.min("context") < F.max("context")).alias("varied"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    seeds = skew_join_totals(
        sites, truncate_lineage(anchor_stats.filter("shared").drop("shared")), "anchor"
    )
    is_copy = (F.col("doc_id") > F.col("first_doc_id")) & (
        F.col("context") == F.col("first_context")
    )
    return seeds.withColumn("copied", is_copy).drop(
        "context", "first_doc_id", "first_context"
    )


def _hash_site_contexts(docs_with_sites: DataFrame, window: int) -> DataFrame:
    """Hash the ``words`` that each site covers. A hot anchor's site is expanded to one site per window instead."""

    def hash_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            words = split_words(batch["text"])
            doc_index = segment_ids(batch["sites"].value_lengths().to_numpy())
            fields = (
                field.to_numpy(zero_copy_only=False)
                for field in batch["sites"].flatten().flatten()
            )
            start, n_windows, lead, anchor, is_hot = fields
            rows_per_site = np.where(is_hot, n_windows, 1)
            site_index = segment_ids(rows_per_site)
            start = concat_ranges(start, rows_per_site)
            is_hot = is_hot[site_index]
            anchor = anchor[site_index]
            word_index = words.offsets[doc_index[site_index]] + start
            sizes = np.where(is_hot, 0, n_windows[site_index] + window - 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index[site_index]),
                    "start": start.astype(np.int32),
                    "n_windows": np.where(is_hot, 1, n_windows[site_index]),
                    "lead": lead[site_index],
                    "anchor": np.where(
                        is_hot,
                        ngram_hashes(words.hashes, window)[word_index].view(np.int64),
                        anchor,
                    ),
                    "context": anchor,
                    "crowded": is_hot,
                    "words": to_binary(
                        words.hashes[concat_ranges(word_index, sizes)],
                        sizes_to_offsets(sizes),
                    ),
                }
            )

    return docs_with_sites.mapInArrow(
        hash_contexts, f"{_SITE_SCHEMA}, crowded boolean, words binary"
    )


def _extend_matches(sites: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Extend each site against earlier sites of the same anchor and return the fully matched windows."""

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups in rebatch_by_group(batches, "anchor"):
            doc_ids, start, lead = (
                batch[name].to_numpy() for name in ("doc_id", "start", "lead")
            )
            words, offsets = from_binary(batch["words"], np.uint64)
            before = offsets[:-1] + lead - 1
            after = offsets[:-1] + lead + anchor_words
            trail = offsets[1:] - after
            later, earlier = pair_with_earlier_sites(groups, doc_ids)
            left = extend(
                words,
                before[later],
                before[earlier],
                np.minimum(lead[later], lead[earlier]),
                -1,
            )
            right = extend(
                words,
                after[later],
                after[earlier],
                np.minimum(trail[later], trail[earlier]),
                1,
            )
            is_full_window = left + anchor_words + right >= window
            # Offset each site into its own disjoint range so that all matches can be merged in one call.
            stride = 2 * window
            run_starts = (stride * later + lead[later] - left)[is_full_window]
            run_starts, run_ends = merge_intervals(
                run_starts,
                run_starts + (left + anchor_words + right - window + 1)[is_full_window],
            )
            site_index, site_offset = np.divmod(run_starts, stride)
            runs = {
                "start": (start[site_index] + site_offset).astype(np.int32),
                "n_windows": (run_ends - run_starts).astype(np.int32),
            }
            yield pa.record_batch({"doc_id": doc_ids[site_index], **runs})

    sorted_sites = sites.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    return sorted_sites.mapInArrow(
        extend_batches, "doc_id long, start int, n_windows int"
    )


def _removal_result_column(edges_col: str, window: int) -> Column:
    """Build the result struct from ``text`` and its repeat boundaries. Its text is null if nothing is removed."""

    @F.arrow_udf(
        "text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"
    )
    def remove_repeated_text(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        results = []
        for span in text_spans(texts):
            data, offsets = from_binary(texts[span])
            word_counts = np.diff(
                np.searchsorted(
                    word_bounds(is_non_whitespace(data), offsets)[0], offsets
                )
            ).tolist()
            for row, (n_words, edges) in enumerate(
                zip(word_counts, repeats[span].to_pylist()), span.start
            ):
                results.append(
                    _remove_windows(texts[row : row + 1], edges, window)
                    if edges
                    else (None, n_words, 0, [])
                )
        return pa.array(results, _RESULT_TYPE)

    return remove_repeated_text.asNondeterministic()("text", edges_col)


def _remove_windows(
    text: pa.Array, edges: list[int], window: int
) -> tuple[str, int, int, list[tuple[int, int]]]:
    """Remove the given windows, along with the identical windows elsewhere in the text that they represent."""
    data, offsets = from_binary(text)
    word_starts, word_ends = word_bounds(is_non_whitespace(data), offsets)
    window_hashes, (run_starts, run_ends) = (
        ngram_hashes(split_words(text).hashes, window),
        np.reshape(edges, (-1, 2)).T,
    )
    repeated = np.flatnonzero(
        np.isin(
            window_hashes,
            window_hashes[concat_ranges(run_starts, run_ends - run_starts)],
        )
    )
    run_starts, run_ends = merge_intervals(repeated, repeated + window)
    # Also remove a repeat's trailing whitespace, or its leading whitespace if it ends the text.
    byte_starts = np.where(
        run_ends < len(word_starts),
        word_starts[run_starts],
        np.append(0, word_ends)[run_starts],
    )
    byte_ends = np.append(word_starts, len(data))[run_ends]
    remaining = b"".join(
        data[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, len(data)])
    )
    return (
        remaining.decode(),
        len(word_starts),
        int((run_ends - run_starts).sum()),
        [*zip(run_starts.tolist(), run_ends.tolist())],
    )
