"""Compression-based language identification: a text compresses best with its own language's zstandard dictionary."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkwell.llm.frames import sample_per_label, exclusive_prefix_sum
from chunkwell.llm.kernels.arrays import rebatch_by_text_bytes, text_spans
from chunkwell.runtime import Limit

UNDETERMINED = "und"
SAMPLE_TEXTS = 1_000
DICTIONARY_BYTES = 1 << 17
COMPRESSION_LEVEL = 5

# Maximum length of a dictionary entry. Longer runs of letters, as in scripts without spaces, are split into pieces.
PIECE_CHARACTERS = 32

# A prediction is rejected unless it saves at least this fraction of the runner-up's compressed size.
MIN_MARGIN = 0.02

# Compress in segments, since a long text would otherwise match its own history more than the dictionary.
SEGMENT_BYTES = 8_192

# Map digits, punctuation and whitespace to spaces, since they carry little signal about the language.
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte) in string.ascii_letters else 0x20
    for byte in range(256)
)


def train_dictionaries(
    examples: DataFrame,
    max_samples: int = SAMPLE_TEXTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Train a raw-content dictionary for each ``lang`` from at most ``max_samples`` of its distinct texts.

    Each lists the words with the highest document frequency, most frequent last, where references are cheapest.
    Running text would perform worse, since one copied sentence could outweigh the rest of a document.
    Texts without spaces, however long, are split into clauses and then into pieces of bounded length.
    Rows with a null language or text are ignored. Raises ``ValueError`` if there are too many languages to broadcast.
    """

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            words = pa.array(
                [
                    [*{*_split_into_pieces(tokens)}]
                    for tokens in _tokenize_texts(batch["text"])
                ],
                pa.list_(pa.binary()),
            )
            yield pa.record_batch(
                {
                    "label": batch["label"].take(words.value_parent_indices()),
                    "word": words.flatten(),
                }
            )

    labelled = examples.select(F.col("lang").alias("label"), "text").filter(
        F.col("text").isNotNull()
    )
    words = sample_per_label(labelled, max_samples).mapInArrow(
        extract_words, "label string, word binary"
    )
    preceding_bytes = exclusive_prefix_sum(
        F.length("word") + 1,
        Window.partitionBy("label").orderBy(F.desc("count"), "word"),
    )
    sorted_words = F.sort_array(
        F.collect_list(F.struct("count", F.col("word").cast("string").alias("word")))
    )["word"]
    dictionaries_df = (
        words.groupBy("label", "word")
        .count()
        .withColumn("fits", preceding_bytes < dictionary_bytes)
        .filter("fits")
        .groupBy("label")
        .agg(F.array_join(sorted_words, " ").alias("content"))
    )
    max_languages = (
        max(
            Limit.BROADCAST_BYTES.default,
            Limit.BROADCAST_BYTES.of(examples.sparkSession),
        )
        // dictionary_bytes
    )
    rows = dictionaries_df.orderBy("label").limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(
            f"dictionaries of over {max_languages} languages exceed {Limit.BROADCAST_BYTES.setting}"
        )
    return {row.label: row.content.encode() for row in rows}


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each row's language from its full ``text`` and add the following columns.

    ``best_language``  The language whose dictionary gives the smallest output, with ties broken by name.
                       ``und`` if the text is null or has no letters, or if there are no dictionaries.
    ``margin``         The fraction of the runner-up's compressed size saved by the best language.
    ``score``          The best language's normalized weight (0 to 1), where each byte saved doubles a weight.
    ``language``       The best language, or ``und`` if the margin is below ``min_margin``.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(dictionaries)
    prediction_type = pa.struct(
        [
            ("best_language", pa.string()),
            ("margin", pa.float64()),
            ("score", pa.float64()),
        ]
    )

    @F.arrow_udf("best_language string, margin double, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            language: _create_compressor(content)
            for language, content in broadcast_dictionaries.value.items()
        }
        for texts in batches:
            predictions = [
                _predict_language(words, compressors)
                for span in text_spans(texts)
                for words in _tokenize_texts(texts[span])
            ]
            yield pa.array(predictions, prediction_type)

    predictions_df = docs.withColumn("language", predict.asNondeterministic()("text"))
    fields = {field.name: F.col("language")[field.name] for field in prediction_type}
    accepted_language = F.when(
        fields["margin"] >= min_margin, fields["best_language"]
    ).otherwise(UNDETERMINED)
    return predictions_df.withColumns({**fields, "language": accepted_language})


def _tokenize_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield the lowercase words of each text, or an empty list if it contains no letters."""
    lowercased = pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), pc.utf8_lower(texts), None
    )
    normalized = pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM]", " ")
    for text in normalized.cast(pa.large_binary()).to_pylist():
        yield text.translate(_LETTERS_ONLY).split() if text else []


def _split_into_pieces(words: list[bytes]) -> Iterator[bytes]:
    for word in map(bytes.decode, words):
        yield from (
            word[start : start + PIECE_CHARACTERS].encode()
            for start in range(0, len(word), PIECE_CHARACTERS)
        )


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=SEGMENT_BYTES,
        dict_size=len(content),
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    words: list[bytes], compressors: dict[str, zstandard.ZstdCompressor]
) -> tuple[str, float, float]:
    if not words or not compressors:
        return UNDETERMINED, 0.0, 0.0
    # zstandard doesn't search for matches in the last bytes of an input, so short texts need trailing padding.
    text = b" ".join([b"", *words, bytes(16)])
    segments = [
        text[start : start + SEGMENT_BYTES]
        for start in range(0, len(text), SEGMENT_BYTES)
    ]
    sizes = sorted(
        (sum(len(compressor.compress(segment)) for segment in segments), language)
        for language, compressor in compressors.items()
    )
    min_size, best_language = sizes[0]
    margin = 1 - min_size / sizes[1][0] if len(sizes) > 1 else 1.0
    return (
        best_language,
        margin,
        1 / math.fsum(0.5 ** (size - min_size) for size, _ in sizes),
    )
