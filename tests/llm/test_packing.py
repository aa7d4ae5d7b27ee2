import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chunkwell.llm.kernels.genetic import Island
from chunkwell.llm.packing import (
    EvolutionConfig,
    _migrate,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from chunkwell.llm.queries import packed_pieces
from tests.comparing import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    token_checksum,
    make_df,
    assign_doc_ids,
    pack_token_ids,
    random_words,
    read_sample_texts,
    token_ids,
    make_dirty_docs_df,
)


def check_packing(rows, texts, capacity):
    """Assert that every token is packed exactly once, without gaps, and return the token IDs of each sequence."""
    expected, sequences = {}, defaultdict(list)
    for doc_id, text in texts.items():
        ids = token_ids(text)
        bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        expected |= {
            (doc_id, n): (start, ids[start:end])
            for n, (start, end) in enumerate(zip(bounds, bounds[1:]))
        }
    for row in sorted(rows, key=lambda row: row["offset"]):
        start, ids = expected.pop((row["doc_id"], row["piece"]))
        assert (row["start"], row["length"], row["ids_crc32"]) == (
            start,
            len(ids),
            token_checksum(ids),
        )
        assert (
            row["offset"] == len(sequences[row["sequence_id"]]) <= capacity - len(ids)
        )
        sequences[row["sequence_id"]] += ids
    assert not expected
    return sequences


def test_sample_packs_with_minimal_padding(spark, sample_dir):
    sequences = check_packing(
        collect_rows(packed_pieces(spark, sample_dir)),
        read_sample_texts(sample_dir),
        1024,
    )
    assert len(sequences) <= 1.005 * math.ceil(sum(map(len, sequences.values())) / 1024)


def test_packs_and_assembles_edge_case_documents_across_many_pools(cramped):
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            " the" * 31,
            " the" * 32,
            *(random_words(n, n % 17) for n in range(90)),
            random_words(0, 9_000),
        ]
    )
    pieces_df = pack_documents(
        make_dirty_docs_df(cramped, texts),
        32,
        evolution=EvolutionConfig(pool_pieces=30, births=5),
    ).cache()
    sequences = check_packing(
        collect_rows(pieces_df.withColumn("ids_crc32", F.crc32("ids"))), texts, 32
    )
    assembled = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(pieces_df))
    }
    assert assembled == {
        sequence_id: pack_token_ids(ids) for sequence_id, ids in sequences.items()
    }


def test_empty_input_returns_no_pieces(spark):
    assert collect_rows(pack_documents(make_df(spark, []))) == []


def test_rejects_pieces_with_invalid_length(spark):
    pieces_df = spark.sql(
        "VALUES (1, 0, 11), (2, 0, NULL), (3, 0, 0), (4, 0, 10)"
    ).toDF("doc_id", "piece", "length")
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces_df, 10)


def test_migration_copies_elite_to_next_island(spark):
    population = F.array(
        F.format_string("best%d", "id"), F.format_string("rest%d", "id")
    )
    islands_df = spark.range(3).select(F.lit(0), "id", F.array(F.lit(5)), population)
    migrated_df = _migrate(
        islands_df.toDF("pool", "island", "lengths", "population"), 3
    )
    actual = [
        (lengths, set(packings))
        for _, lengths, packings in collect_sorted_tuples(migrated_df.drop("pool"))
    ]
    assert actual == [
        ([5], {f"best{n}", f"rest{n}", f"best{(n - 1) % 3}"}) for n in range(3)
    ]


def test_genetic_algorithm_beats_best_fit_on_triplet_instance():
    rng = np.random.default_rng(0)
    first_lengths = rng.integers(380, 490, 60)
    second_lengths = rng.integers(250, 260, 60)
    island = Island(
        np.concatenate(
            [first_lengths, second_lengths, 1_000 - first_lengths - second_lengths]
        ),
        1_000,
        [0],
    )
    best_fit, other_parent = island.found()
    child = best_fit
    for _ in range(60):
        child = min(child, island.cross(child, other_parent), key=island.cost)
    assert island.cost(child)[0] < island.cost(best_fit)[0]
    assert (
        island.cost(island.evolve([best_fit, other_parent], 100)[0])[0]
        <= 62
        < island.cost(best_fit)[0]
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 19), min_size=1, max_size=40), st.integers(0, 9))
def test_every_offspring_is_a_valid_packing(lengths, seed):
    island = Island(np.array(lengths), 20, [seed])
    parents = island.found()
    for packing in [
        *parents,
        island.cross(*parents),
        island.mutate(parents[0]),
        *island.evolve(parents, 5),
    ]:
        bin_loads = np.bincount(packing, lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 20


def optimal_bin_count(lengths, capacity):
    """Return the optimal bin count by dynamic programming over subsets, minimizing (closed bins, open bin load)."""
    best = [(0, 0)]
    for subset in range(1, 1 << len(lengths)):
        transitions = (
            (*best[subset ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if subset >> item & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return best[-1][0] + 1


def test_small_instances_are_packed_near_optimally():
    excess_bins = []
    for seed in range(60):
        lengths = np.random.default_rng(seed).integers(18, 52, 11)
        island, optimum = Island(lengths, 100, [seed]), optimal_bin_count(
            lengths.tolist(), 100
        )
        initial_population = island.found()
        excess_bins.append(
            [
                island.cost(packings[0])[0] - optimum
                for packings in (
                    initial_population,
                    island.evolve(initial_population, 200),
                )
            ]
        )
    best_fit_excess, evolved_excess = np.array(excess_bins).T
    assert (
        set(evolved_excess) <= {0, 1}
        and evolved_excess.mean() <= 0.05
        and evolved_excess.sum() < best_fit_excess.sum()
    )
