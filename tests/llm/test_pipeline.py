import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from chunkwell.llm.tables import SCHEMAS
from chunkwell.runtime import scratch_table
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_words,
    make_dirty_docs_df,
)
from tests.llm.test_packing import check_packing


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean_docs = [random_words(n, 60_000 if n == 29 else 150) for n in range(30)]
    benchmark_words = random_words(99, 30)
    texts = dict(enumerate([*map(" ".join, clean_docs), *EDGE_CASE_TEXTS[:5] * 3]))
    # The low-quality texts are synthetic.
    low_quality_texts = {
        100 + n: "#$ ".join(random_words(100 + n, 150)) for n in range(15)
    }
    injected_docs = {
        200: clean_docs[0],
        201: apply_random_edits(clean_docs[1], 0, 1),
        202: [*random_words(202, 90), *clean_docs[2][:60]],
        203: clean_docs[3][:70],
        204: [*random_words(204, 90), *apply_random_edits(benchmark_words, 0, 4)],
    }
    labels = {
        "doc_id": [*texts, *low_quality_texts],
        "quality": [1] * len(texts) + [0] * len(low_quality_texts),
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [" ".join(benchmark_words)]}),
        tmp_path / "benchmark.parquet",
    )
    texts |= low_quality_texts | {
        doc_id: " ".join(words) for doc_id, words in injected_docs.items()
    }
    docs_df = input_df = make_dirty_docs_df(spark, texts).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [low_quality_texts, [38, 39, 43, 44, 200, 201], [203], [204]],
    ):
        docs_df = scratch_table(stage(spark, docs_df, str(tmp_path)), name)
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert docs_df.dtypes == input_df.dtypes and sorted(
            row["doc_id"] for row in collect_rows(docs_df)
        ) == sorted(texts)
    texts[202] = " ".join(random_words(202, 90))
    assert sorted(
        (row["doc_id"], row["text"], row["n_chars"], row["repeats"])
        for row in collect_rows(docs_df)
    ) == [
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text in texts.items()
    ]
    check_packing(
        collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))),
        texts,
        1024,
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.createDataFrame([], SCHEMAS[name]).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_rows(packed_df) == [] and packed_df.columns[:2] == [
        "doc_id",
        "piece",
    ]
