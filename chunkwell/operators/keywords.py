"""Keyword search with BM25 ranking (Robertson and Zaragoza, 2009).

Each collection is partitioned into bounded segments with their own posting lists. A search is sent to every
segment and each returns its local top-k, so (search, posting) pairs are never materialized as rows.

The ranking is exact, but the postings of common tokens are not fully scanned. As in MaxScore (Turtle and
Flood, 1995), tokens whose maximum weights sum to less than the k-th score generate no candidates; they are
only looked up for candidates from the other tokens that can still reach the top-k.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.functions.matrices import as_array, run_starts
from chunkwell.functions.text import split_tokens, iter_text_slices, tokenize_column
from chunkwell.operators.skew import lookup_join
from chunkwell.runtime import Limit, truncate_lineage, fits_broadcast
from chunkwell.settings import RECORD_KEY, TOP_K

TERM_KEY = ["collection_name", "token"]
SEGMENT_KEY = ["collection_name", "segment"]

# Target segment size, in vector tiles' worth of records. Segments hold fewer if their text would exceed the byte limit.
SEGMENT_TILES = 4
SEGMENT_BYTES = 64 << 20

# Sentinel token that never occurs in text. Its row stores the ``ids`` and ``lengths`` of all records in a segment.
ID_LIST_TOKEN = ""

POSTING_SCHEMA = (
    "collection_name string, segment bigint, token string, "
    "places array<int>, uses array<int>, lengths array<int>, ids array<string>"
)

# BM25 parameters: k1 controls term frequency saturation and b controls length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

# Weights are fixed-point integers, so sums do not depend on the order of addition. Scores are compared in millionths.
WEIGHT_SCALE = 10**13
UNITS_PER_MILLIONTH = WEIGHT_SCALE // 10**6

# Number of top weights stored per token. Searches with a larger k are still exact, but get no pruning.
NUM_TOP_WEIGHTS = 32

# Constant added to every rank in reciprocal rank fusion (Cormack et al., 2009).
RRF_RANK_OFFSET = 60


def build_postings(records: DataFrame, postings_per_row: int = 1) -> DataFrame:
    """Build one posting per record and distinct ``token``, packing up to ``postings_per_row`` per ``segment`` row.

    ``places`` holds each record's position in the segment's sorted id list. Weights are derived from the
    term frequencies (``uses``) and record ``lengths``, which take far less space to store.
    """

    def index_segment(rows: pa.Table) -> pa.Table:
        rows = rows.append_column("named", pc.is_valid(rows["id"]))
        rows = rows.sort_by([("named", "ascending"), ("id", "ascending")])
        ids = (
            as_array(rows["id"])
            .cast(pa.string())
            .dictionary_encode(null_encoding="encode")
        )
        tokens, row_idx, term_freqs, lengths = _count_tokens(
            as_array(rows["text_chunk"])
        )
        starts = np.flatnonzero(
            _position_in_run(tokens.indices.to_numpy()) % postings_per_row == 0
        )
        offsets = np.append(starts, len(row_idx))
        values = {
            "places": ids.indices.take(row_idx),
            "uses": term_freqs,
            "lengths": lengths[row_idx],
        }
        lists = {
            name: pa.ListArray.from_arrays(offsets, column)
            for name, column in values.items()
        }
        id_values = {"lengths": lengths, "ids": ids.dictionary}
        id_list = {
            name: pa.ListArray.from_arrays([0, len(column)], column)
            for name, column in id_values.items()
        }
        parts = [
            {"token": tokens.take(starts).dictionary_decode()} | lists,
            {"token": [ID_LIST_TOKEN]} | id_list,
        ]
        postings = pa.concat_tables(map(pa.table, parts), promote_options="default")
        for position, name in enumerate(SEGMENT_KEY):
            postings = postings.add_column(
                position, name, pa.repeat(rows[name][0].as_py(), len(postings))
            )
        return postings

    max_records = SEGMENT_TILES * Limit.TILE_VECTORS.of(records.sparkSession)
    num_segments = F.greatest(
        F.count("*") / max_records, F.sum(F.octet_length("text_chunk")) / SEGMENT_BYTES
    )
    counts = truncate_lineage(
        records.groupBy("collection_name").agg(F.ceil(num_segments).alias("segments"))
    )
    texts = lookup_join(
        records.select(*RECORD_KEY, "text_chunk"),
        counts,
        ["collection_name"],
        spread_by=["id"],
    )
    segmented = texts.withColumn("segment", F.pmod(F.xxhash64("id"), "segments")).drop(
        "segments"
    )
    return segmented.groupBy(*SEGMENT_KEY).applyInArrow(index_segment, POSTING_SCHEMA)


def top_weights_per_token(postings: DataFrame) -> DataFrame:
    """Compute each token's IDF (``rarity``) and its top weights (``leading``) in descending order.

    Each row also has the collection's average record length (``usual``) and number of ``segments``.
    """

    @F.arrow_udf("array<double>")
    def top_tf_weights(
        term_freqs: pa.Array, lengths: pa.Array, avg_length: pa.Array
    ) -> pa.Array:
        row_idx = term_freqs.value_parent_indices().to_numpy()
        tf_weights = _bm25_tf_weights(
            term_freqs, lengths, avg_length.to_numpy()[row_idx]
        )
        top = np.lexsort((-tf_weights, row_idx))[
            _position_in_run(row_idx) < NUM_TOP_WEIGHTS
        ]
        return pa.ListArray.from_arrays(
            np.searchsorted(row_idx[top], np.arange(len(term_freqs) + 1)),
            tf_weights[top],
        )

    is_id_list = F.col("token") == ID_LIST_TOKEN
    num_records = F.sum(F.size("lengths"))
    avg_length = (
        F.sum(
            F.aggregate(
                "lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
            )
        )
        / num_records
    )
    aggregates = (
        num_records.alias("size"),
        avg_length.alias("usual"),
        (F.max("segment") + 1).alias("segments"),
    )
    collection_stats = truncate_lineage(
        postings.filter(is_id_list).groupBy("collection_name").agg(*aggregates)
    )
    merged_tf_weights = F.slice(
        F.sort_array(F.flatten(F.collect_list("gains")), asc=False), 1, NUM_TOP_WEIGHTS
    )
    top_weights = F.transform(
        "gains", lambda tf_weight: F.rint(F.col("rarity") * tf_weight).cast("long")
    )
    return (
        lookup_join(
            postings.filter(~is_id_list),
            collection_stats,
            ["collection_name"],
            spread_by=["token"],
        )
        .withColumn("gains", top_tf_weights("uses", "lengths", "usual"))
        .groupBy(*collection_stats.columns, "token")
        .agg(num_records.alias("holders"), merged_tf_weights.alias("gains"))
        .withColumn("rarity", F.log((F.col("size") + 1) / (F.col("holders") + 0.5)))
        .select(*TERM_KEY, "segments", "usual", "rarity", top_weights.alias("leading"))
    )


def plan_query_tokens(
    searches: DataFrame, top_weights: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each search's indexed tokens with their MaxScore pruning bounds.

    ``minor`` flags non-essential tokens, ``rest`` is the most they add together, and ``bar`` is a lower bound
    on the ``k``-th score.
    """
    tokens = searches.select(
        "search_id",
        "collection_name",
        F.explode_outer(F.array_distinct(tokenize_column("query_text"))),
    )
    bounds = top_weights.withColumns(
        {"best": F.get("leading", 0), "kth": F.get("leading", k - 1)}
    ).drop("leading")
    matched = lookup_join(
        tokens.withColumnRenamed("col", "token"),
        bounds,
        TERM_KEY,
        spread_by=["search_id"],
    )
    search_window = Window.partitionBy("search_id")
    threshold = F.coalesce(F.max("kth").over(search_window), F.lit(0))
    is_minor = (
        F.sum("best").over(search_window.orderBy("best", "token")) + UNITS_PER_MILLIONTH
        < threshold
    )
    minor_bound = F.sum(F.when(F.col("minor"), F.col("best")).otherwise(0)).over(
        search_window
    )
    return (
        matched.withColumns({"bar": threshold, "minor": is_minor})
        .withColumn("rest", minor_bound)
        .drop("best", "kth")
    )


def find_keyword_hits(
    query_plan: DataFrame,
    read_postings: Callable[[DataFrame], DataFrame],
    k: int = TOP_K,
) -> DataFrame:
    """Return each search's top ``k`` records, with a 1-based ``rank`` and ``bm25`` to 6 decimals. Ties break by id.

    ``read_postings`` must return at least the postings of the tokens passed to it. Each task processes one
    segment and one bounded batch (``strip``) of the collection's searches.
    """
    terms = F.collect_list(F.struct("token", "rarity", "minor")).alias("terms")
    searches = query_plan.groupBy(
        "search_id", "collection_name", "segments", "usual", "bar", "rest"
    ).agg(terms)
    num_strips = F.ceil(
        F.count("*") / Limit.TASK_ROWS.of(query_plan.sparkSession)
    ).alias("strips")
    strip_counts = truncate_lineage(searches.groupBy("collection_name").agg(num_strips))
    segment_searches = (
        lookup_join(
            searches, strip_counts, ["collection_name"], spread_by=["search_id"]
        )
        .withColumn("strip", F.pmod(F.xxhash64("search_id"), "strips"))
        .withColumn("segment", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)))
        .drop("strips", "segments")
    )
    term_keys = query_plan.select(*TERM_KEY).union(
        strip_counts.select("collection_name", F.lit(ID_LIST_TOKEN))
    )
    postings = read_postings(term_keys)
    hashes = term_keys.select(F.xxhash64(*TERM_KEY).alias("_wanted")).distinct()
    if fits_broadcast(hashes):
        postings = postings.join(
            F.broadcast(hashes), F.xxhash64(*TERM_KEY) == F.col("_wanted"), "semi"
        )
    postings = lookup_join(
        postings, strip_counts, ["collection_name"], spread_by=["token", "segment"]
    )
    postings = postings.withColumn(
        "strip", F.explode(F.sequence(F.lit(0), F.col("strips") - 1))
    ).drop("strips")
    cogrouped = segment_searches.groupBy(*SEGMENT_KEY, "strip").cogroup(
        postings.groupBy(*SEGMENT_KEY, "strip")
    )

    def search_segment(search_rows: pa.Table, posting_rows: pa.Table) -> pa.Table:
        return _search_segment(search_rows, posting_rows, k)

    schema = (
        query_plan.select("search_id")
        .schema.toNullable()
        .add("id", "string")
        .add("bm25", "double")
    )
    return _rank_top_k(cogrouped.applyInArrow(search_segment, schema), F.col("bm25"), k)


def fuse_ranks(
    keyword_hits: DataFrame, vector_hits: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each search's top ``k`` records by reciprocal rank fusion ``score``, along with both input ranks."""
    rankings = {"keyword_rank": keyword_hits, "vector_rank": vector_hits}
    join_keys = ["search_id", "id"]
    left, right = (
        hits.select(*join_keys, F.col("rank").alias(name))
        for name, hits in rankings.items()
    )
    score = sum(
        F.coalesce(1 / (RRF_RANK_OFFSET + F.col(name)), F.lit(0.0)) for name in rankings
    )
    fused = _rank_top_k(
        left.join(right, join_keys, "full").withColumn("score", score),
        F.col("score"),
        k,
    )
    return fused.select("search_id", "rank", "id", "score", *rankings)


def _rank_top_k(hits: DataFrame, score: Column, k: int) -> DataFrame:
    ranked = hits.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("search_id").orderBy(score.desc(), "id")
        ),
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("long")
    )


def _count_tokens(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each posting's token, text index and term frequency, ordered by the first two, and each text's length."""
    partial_counts, lengths = [], []
    for token_lists in map(split_tokens, iter_text_slices(texts)):
        row_idx = token_lists.value_parent_indices().to_numpy() + sum(map(len, lengths))
        occurrences = pa.table(
            {"row": row_idx.astype(np.int32), "token": token_lists.flatten()}
        )
        partial_counts.append(
            occurrences.group_by(["row", "token"], use_threads=False).aggregate(
                [([], "count_all")]
            )
        )
        lengths.append(token_lists.value_lengths().to_numpy())
    counts = pa.concat_tables(partial_counts)
    tokens = as_array(counts["token"]).dictionary_encode()
    row_idx = counts["row"].to_numpy()
    order = np.lexsort((row_idx, tokens.indices.to_numpy()))
    term_freqs = counts["count_all"].to_numpy().astype(np.int32)
    return (
        tokens.take(order),
        row_idx[order],
        term_freqs[order],
        np.concatenate(lengths),
    )


def _bm25_tf_weights(
    term_freqs: pa.ListArray, lengths: pa.ListArray, avg_length: np.ndarray | float
) -> np.ndarray:
    """Return each posting's scaled BM25 term frequency weight, before multiplying by IDF."""
    tf = term_freqs.flatten().to_numpy()
    relative_length = lengths.flatten().to_numpy() / avg_length
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    return (BM25_K1 + 1) * tf / (tf + length_norm) * WEIGHT_SCALE


def _position_in_run(codes: np.ndarray) -> np.ndarray:
    starts = run_starts(codes)
    return np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))


def _search_segment(searches: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each search's top ``k`` records in one segment, skipping those that cannot reach its score threshold."""
    search_idx = []
    hit_idx = []
    scores = []
    ids = pa.array([], pa.string())
    if len(searches) and len(rows) > 1:
        ids = as_array(rows["ids"]).flatten().cast(pa.string())
        rows = rows.filter(pc.field("token") != ID_LIST_TOKEN)
        rows = rows.append_column("first", pc.list_element(rows["places"], 0))
        rows = rows.sort_by([("token", "ascending"), ("first", "ascending")])
        tokens = as_array(rows["token"]).dictionary_encode()
        position_lists = as_array(rows["places"])
        boundaries = position_lists.offsets.to_numpy()[
            run_starts(tokens.indices.to_numpy())[1:]
        ]
        positions = np.split(position_lists.flatten().to_numpy(), boundaries)
        tf_weights = _bm25_tf_weights(
            as_array(rows["uses"]),
            as_array(rows["lengths"]),
            searches["usual"][0].as_py(),
        )
        postings = dict(
            zip(
                tokens.dictionary.to_pylist(),
                zip(positions, np.split(tf_weights, boundaries)),
            )
        )
        for i, search in enumerate(
            zip(searches["terms"], searches["bar"], searches["rest"])
        ):
            top_positions, top_scores = _top_k_positions(
                postings, len(ids), *(value.as_py() for value in search), k
            )
            search_idx += [i] * len(top_positions)
            hit_idx += top_positions.tolist()
            scores += top_scores.tolist()
    hits = {
        "search_id": searches["search_id"].take(np.array(search_idx, int)),
        "id": ids.take(np.array(hit_idx, int)),
    }
    return pa.table(hits | {"bm25": np.array(scores) / 10**6})


def _top_k_positions(
    postings: dict[str, tuple[np.ndarray, np.ndarray]],
    num_ids: int,
    terms: list[dict],
    threshold: int,
    minor_bound: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id list positions of one search's top ``k`` records, and their scores in millionths."""
    scores = np.zeros(num_ids, np.int64)
    minor_postings = []
    for term in terms:
        if term["token"] in postings:
            positions, tf_weights = postings[term["token"]]
            if term["minor"]:
                minor_postings.append((positions, tf_weights, term["rarity"]))
            else:
                np.add.at(
                    scores,
                    positions,
                    np.rint(term["rarity"] * tf_weights).astype(np.int64),
                )
    matched = np.flatnonzero(scores)
    threshold = (
        max(threshold, np.partition(scores[matched], -k)[-k])
        if len(matched) >= k > 0
        else threshold
    )
    candidates = matched[
        scores[matched] + minor_bound + UNITS_PER_MILLIONTH >= threshold
    ].astype(np.int32)
    for positions, tf_weights, idf in minor_postings:
        # Records with duplicate ids share a position, and their postings are adjacent.
        cursor = positions.searchsorted(candidates)
        end = positions.searchsorted(candidates, "right")
        while len(posting_idx := cursor[cursor < end]):
            scores[positions[posting_idx]] += np.rint(
                idf * tf_weights[posting_idx]
            ).astype(np.int64)
            cursor += 1
    rounded_scores = (
        scores[candidates] + UNITS_PER_MILLIONTH // 2
    ) // UNITS_PER_MILLIONTH
    top = np.argsort(-rounded_scores, kind="stable")[:k]
    return candidates[top], rounded_scores[top]
