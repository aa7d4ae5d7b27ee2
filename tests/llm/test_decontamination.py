import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chunkwell.llm import decontamination
from chunkwell.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from chunkwell.llm.kernels.alignment import (
    GAP_PENALTY,
    MATCH_SCORE,
    MISMATCH_PENALTY,
    alignment_start,
    best_alignment,
)
from chunkwell.llm.queries import benchmark_contamination
from tests.comparing import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    random_words,
    read_sample_rows,
    read_sample_texts,
    to_unspaced_script,
    make_dirty_docs_df,
)

WORD_ID_ARRAYS = st.lists(st.integers(0, 3), max_size=14).map(np.array)


def make_texts_df(spark, texts, key="doc_id"):
    return make_df(spark, [*enumerate(map(" ".join, texts))], key)


def test_sample_contamination_matches_ngram_overlap(spark, sample_dir):
    def get_ngrams(text):
        words = text.split()
        return {" ".join(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(get_ngrams(row["text"]) for row in read_sample_rows(sample_dir, "benchmark"))
    )
    expected = sorted(
        (doc_id, bool(benchmark_ngrams & get_ngrams(text)))
        for doc_id, text in read_sample_texts(sample_dir).items()
    )
    assert any(contaminated for _, contaminated in expected)
    assert (
        collect_sorted_tuples(
            benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_flags_edited_and_heavily_repeated_copies(cramped):
    item = random_words(1, 40)
    frequent_item = random_words(2, 20)
    template = random_words(3, 15)
    items = [
        item,
        item,
        frequent_item,
        ["x"],
        *([*template, *random_words(n, 25)] for n in range(10, 22)),
    ]
    items_df = make_df(
        cramped, [*enumerate(map(" ".join, items)), (None, None), (99, "")], "item_id"
    )
    contaminated = [
        [*random_words(4, 30_000), *item],
        [f"{word.upper()}," for word in item],
        [*random_words(5, 9), *apply_random_edits(item, 0, 12)],
        [*item[:10], "and", "so", *item[10:20], *item[23:]],
        [*item[20:], *item[:20]],
        [*item, *random_words(6, 300), *item, *frequent_item],
        items[-1],
        [*template, *random_words(7, 25)],
        *([*random_words(100 + n, 20), *frequent_item] for n in range(60)),
    ]
    clean = [item[:5], item[::-1], item[::3], [*template[:12], *random_words(7, 25)]]
    texts = dict(enumerate([*map(" ".join, contaminated + clean), *EDGE_CASE_TEXTS]))
    rows = sorted(
        collect_rows(flag_contamination(make_dirty_docs_df(cramped, texts), items_df)),
        key=lambda row: row["doc_id"],
    )
    assert [row["contaminated"] for row in rows] == [
        doc_id < len(contaminated) for doc_id in texts
    ]
    assert [*rows[0].values()] == [0, True, 1, 0, 1.0, 30_000, 30_040]
    assert (
        rows[1]["similarity"] == 1
        and 0.5 < rows[2]["similarity"] < 0.7
        and rows[5]["n_items"] == 2
    )
    assert [*rows[-1].values()][1:] == [False, 0, None, 0.0, None, None]


@pytest.mark.parametrize("n_items", [9, 1_100])
def test_shared_passage_matches_every_item_containing_it(spark, n_items):
    passage = random_words(1, 100)
    items = [[*passage, *random_words(100 + n, 8)] for n in range(n_items)]
    items_df = make_texts_df(spark, items, "item_id")
    docs_df = make_texts_df(
        spark,
        [[*random_words(2, 30), *passage], items[5], passage[40:53], passage[40:52]],
    )
    assert collect_sorted_tuples(flag_contamination(docs_df, items_df)) == [
        (0, True, n_items, 0, pytest.approx(100 / 108), 30, 130),
        (1, True, n_items, 5, 1.0, 0, 108),
        (2, True, n_items, 0, pytest.approx(13 / 108), 0, 13),
        (3, False, 0, None, 0.0, None, None),
    ]


def test_shared_passage_without_rare_words_still_has_seeds(spark):
    passage = random_words(1, 100)
    items_df = make_texts_df(
        spark, [[*passage, *random_words(100 + n, 8)] for n in range(9)], "item_id"
    )
    clean_df = drop_contaminated(
        make_texts_df(spark, [passage, random_words(2, 100)]),
        items_df,
        ContaminationConfig(rare_bits=1_000),
    )
    assert collect_sorted_tuples(clean_df, "doc_id") == [(1,)]


def test_shared_text_leaks_match_all_pairs_alignment(cramped):
    # The items and their edited copies are synthetic.
    original = random_words(1, 60)
    passage = random_words(2, 55)
    template = random_words(3, 15)
    items = [
        *(apply_random_edits(original, n, 1) for n in range(20)),
        *([*random_words(100 + n, 100 + n), *passage] for n in range(10)),
        *([*template, *random_words(200 + n, 25)] for n in range(10)),
    ]
    reworded = [
        *template,
        *(word if i % 2 else "x" for i, word in enumerate(items[-1][15:])),
    ]
    contaminated = [
        original,
        apply_random_edits(original, 50, 12),
        passage,
        [*random_words(4, 20), *passage[10:30]],
        reworded,
        template,
    ]
    expected = []
    for doc_id, item_id in np.ndindex(len(contaminated), len(items)):
        item = np.array(items[item_id])
        words = np.array(contaminated[doc_id])
        score, end = best_alignment(item, words)
        start = alignment_start(item, words, end)
        if score >= ContaminationConfig().least_score(len(item)):
            expected.append((doc_id, item_id, score, start, end))
    assert {row[0] for row in expected} == set(range(len(contaminated)))
    leaks_df = find_leaks(
        make_texts_df(cramped, contaminated), make_texts_df(cramped, items, "item_id")
    )
    assert (
        collect_sorted_tuples(leaks_df, "doc_id", "item_id", "score", "start", "end")
        == expected
    )


def test_detection_is_independent_of_how_many_items_share_a_passage(spark):
    counts = [1, 8, 9, 1_100]
    items = [
        [*random_words(count, 45), *random_words(10_000 * count + n, 80)]
        for count in counts
        for n in range(count)
    ]
    docs_df = make_texts_df(
        spark,
        [random_words(count, 45)[:length] for length in (45, 12) for count in counts],
    )
    actual = collect_sorted_tuples(
        flag_contamination(docs_df, make_texts_df(spark, items, "item_id")),
        "doc_id",
        "n_items",
        "similarity",
    )
    assert [row[1:] for row in actual] == [(count, 45 / 125) for count in counts] + [
        (0, 0)
    ] * 4


def test_drops_verbatim_copies_without_rare_words_or_spaces(spark):
    long_item = random_words(1, 100)
    unspaced_text = to_unspaced_script(random_words(2, 12))
    items = [
        *(random_words(10 + length, length) for length in range(3, 9)),
        long_item,
        [unspaced_text],
    ]
    copies = [
        *items,
        *(long_item[start : start + 13] for start in range(88)),
        [f"{unspaced_text[:30]}，{unspaced_text[32:]}。"],
    ]
    docs_df = make_texts_df(spark, [*copies, [to_unspaced_script(random_words(3, 12))]])
    items_df = make_texts_df(spark, items, "item_id")
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, items_df, ContaminationConfig(rare_bits=1_000)),
        "doc_id",
    ) == [(len(copies),)]


def test_recall_on_edited_copies_is_close_to_all_pairs_alignment(spark):
    rng = np.random.default_rng(0)
    items = [random_words(n, 20 + 2 * n) for n in range(24)]

    def perturb_words(words, edit_rate):
        operations = rng.choice(
            4,
            len(words),
            p=[1 - edit_rate, edit_rate / 2, edit_rate / 4, edit_rate / 4],
        )
        return [
            token
            for word, operation in zip(words, operations)
            for token in ([word], ["new"], [], [word, "new"])[operation]
        ]

    periodic_edits = [
        ["new" if i % step == 0 else word for i, word in enumerate(items[20])]
        for step in (2, 3)
    ]
    texts = [
        *periodic_edits,
        *(
            perturb_words(item, edit_rate)
            for item in items
            for edit_rate in (0.2, 0.3, 0.4, 0.5, 0.6)
        ),
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, item_id in np.ndindex(len(texts), len(items))
        if best_alignment(np.array(items[item_id]), np.array(texts[doc_id]))[0]
        >= ContaminationConfig().least_score(len(items[item_id]))
    }
    actual = set(
        collect_sorted_tuples(
            find_leaks(
                make_texts_df(spark, texts), make_texts_df(spark, items, "item_id")
            ),
            "doc_id",
            "item_id",
        )
    )
    assert {(0, 20), (1, 20)} <= actual <= expected and len(actual) >= 0.97 * len(
        expected
    ) > 80


def test_long_item_does_not_widen_candidate_passages_of_other_items(spark, monkeypatch):
    item = random_words(1, 20)
    scratch_dfs = []
    original_scratch_table = decontamination.scratch_table
    monkeypatch.setattr(
        decontamination,
        "scratch_table",
        lambda *args: scratch_dfs.append(original_scratch_table(*args))
        or scratch_dfs[-1],
    )
    docs_df = make_texts_df(
        spark, [[*random_words(2, 300), *item, *random_words(3, 300)]]
    )
    assert collect_sorted_tuples(
        find_leaks(
            docs_df, make_texts_df(spark, [item, random_words(4, 5_000)], "item_id")
        ),
        "start",
    ) == [(300,)]
    assert sum(
        len(words) // 8 for (words,) in collect_sorted_tuples(scratch_dfs[0], "words")
    ) <= 4 * len(item)


def test_empty_inputs_have_no_contamination(spark):
    docs_df = make_dirty_docs_df(spark, {1: "a b c d", 2: None})
    clean_df = drop_contaminated(docs_df, make_df(spark, [], "item_id"))
    assert clean_df.columns == docs_df.columns and collect_sorted_tuples(
        clean_df, "doc_id", "text"
    ) == [(1, "a b c d"), (2, None)]
    assert (
        collect_rows(
            flag_contamination(
                make_df(spark, []), make_df(spark, [(1, "a b c d")], "item_id")
            )
        )
        == []
    )


@given(WORD_ID_ARRAYS, WORD_ID_ARRAYS)
def test_alignment_scores_match_full_smith_waterman_matrix(item, passage):
    matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(item), len(passage)):
        diagonal_score = matrix[row, column] + (
            MATCH_SCORE if item[row] == passage[column] else -MISMATCH_PENALTY
        )
        matrix[row + 1, column + 1] = max(
            0,
            diagonal_score,
            matrix[row, column + 1] - GAP_PENALTY,
            matrix[row + 1, column] - GAP_PENALTY,
        )
    score, end = best_alignment(item, passage)
    assert score == matrix.max() == matrix[:, end].max()
    assert (
        best_alignment(item, passage[alignment_start(item, passage, end) : end])[0]
        == score
    )
