import random
import re

import pytest
import zstandard
from pyspark.sql import functions as F

from chunkwell.llm.language import (
    COMPRESSION_LEVEL,
    SEGMENT_BYTES,
    identify_languages,
    train_dictionaries,
)
from chunkwell.llm.queries import document_languages
from tests.comparing import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_words,
    read_sample_rows,
    to_unspaced_script,
    make_dirty_docs_df,
)

LATIN_TEXT = " ".join(random_words(0, 300))
GREEK_TEXT = LATIN_TEXT.translate(str.maketrans("aeioubdklmnrst", "αειουβδκλμνρστ"))


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = collect_rows(document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert len(rows) == len(true_labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert 0.2 < len(is_correct) / len(rows) < 0.3 and sum(is_correct) >= 0.98 * len(
        is_correct
    )
    assert sum(row["rejected"] for row in rows) < 0.05 * len(rows)


def test_handles_edge_case_texts_low_margins_and_misleading_prefix(cramped):
    examples = [
        ("la", LATIN_TEXT),
        ("twin", LATIN_TEXT),
        ("el", GREEK_TEXT),
        ("el", None),
        (None, "lost"),
        ("digits", "1 2"),
    ]
    dictionaries = train_dictionaries(
        cramped.createDataFrame(examples, "lang string, text string")
    )
    assert sorted(dictionaries) == ["el", "la", "twin"]
    texts = dict(
        enumerate(
            [
                GREEK_TEXT.upper(),
                LATIN_TEXT,
                LATIN_TEXT * 5 + GREEK_TEXT * 200,
                "12 + 3 …",
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    docs_df = make_dirty_docs_df(cramped, texts)
    rows = collect_rows(identify_languages(docs_df, dictionaries))
    predictions = {
        row["text"]: (row["best_language"], row["language"], row["score"])
        for row in rows
    }
    assert len(rows) == docs_df.count() and {row["label"] for row in rows} == {"extra"}
    assert predictions[texts[0]] == predictions[texts[2]] == ("el", "el", 1.0)
    assert predictions[LATIN_TEXT] == ("la", "und", 0.5)
    assert {predictions[text] for text in (None, "", " \t\r\n", texts[3])} == {
        ("und", "und", 0.0)
    }


def test_handles_empty_input_and_no_dictionaries(spark):
    assert train_dictionaries(make_df(spark, []).withColumn("lang", F.lit("en"))) == {}
    assert collect_sorted_tuples(
        identify_languages(make_df(spark, [(1, "word")]), {}), "language"
    ) == [("und",)]
    assert collect_rows(identify_languages(make_df(spark, []), {"la": b"a"})) == []


@pytest.mark.parametrize("joint", ["", "。"])
def test_trains_on_long_texts_without_spaces(spark, joint):
    def make_text(language, seed, n_words):
        words = random.Random(seed).choices(random_words(0, 500), k=n_words)
        return (
            " ".join(words)
            if language == "en"
            else to_unspaced_script(words, {"zh": "一", "ja": "あ"}[language], joint)
        )

    examples = [
        (language, make_text(language, seed, 800))
        for language in ("zh", "ja", "en")
        for seed in range(20)
    ]
    assert min(len(example) for _, example in examples) > 5_000
    dictionaries = train_dictionaries(
        spark.createDataFrame(examples, "lang string, text string")
    )
    held_out = [
        (language, make_text(language, 99, n_words))
        for language in ("zh", "ja", "en")
        for n_words in (20, 800)
    ]
    predictions_df = identify_languages(
        spark.createDataFrame(held_out, "lang string, text string"), dictionaries
    )
    assert collect_sorted_tuples(predictions_df, "lang", "best_language") == sorted(
        (language, language) for language, _ in held_out
    )


def test_predictions_match_brute_force_compression(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").filter(
        "n_chars < 1000"
    )
    dictionaries = train_dictionaries(docs_df, dictionary_bytes=4_000)

    def compressed_size(text, dictionary):
        params = zstandard.ZstdCompressionParameters.from_level(
            COMPRESSION_LEVEL,
            source_size=SEGMENT_BYTES,
            dict_size=len(dictionary),
            min_match=4,
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=params)
        normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), "\0" * 16])
        return len(
            zstandard.ZstdCompressor(
                dict_data=zstd_dict, compression_params=params
            ).compress(normalized.encode())
        )

    rows = [
        row
        for row in collect_rows(identify_languages(docs_df, dictionaries))
        if any(map(str.isalpha, row["text"]))
    ]
    for row in rows:
        (best_size, best_language), (second_size, _), *_ = sorted(
            (compressed_size(row["text"], dictionaries[language]), language)
            for language in dictionaries
        )
        assert (row["best_language"], row["margin"]) == (
            best_language,
            1 - best_size / second_size,
        )
        assert row["language"] == (best_language if row["margin"] >= 0.02 else "und")
    assert len(rows) > 100
