"""Test the physical plan properties that the jobs rely on to scale."""

import re
from types import SimpleNamespace

import pytest

from chunkwell.jobs.index import VectorIndex
from chunkwell.plans import ingest, search, staging, vectors
from chunkwell.plans.inputs import (
    read_query_vectors,
    create_seeded_store,
    stored_records,
)
from chunkwell.runtime import CHECKPOINT_DIR_CONF, get_scratch_dir, create_work_dir


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def parse_plan_nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_chunking_uses_no_python_udf_and_tokenizes_once(spark, awkward_dir, explain):
    plan = explain(ingest.chunk_window(spark, awkward_dir))
    assert "Python" not in plan and "hashpartitioning" not in plan
    assert plan.count("regexp_extract_all(") == plan.count("regexp_replace(") == 1


@pytest.mark.parametrize(
    "plan", [ingest.pdf_extract, ingest.chunk_explode, vectors.embed_text]
)
def test_plan_has_single_python_eval_node(spark, awkward_dir, explain, plan):
    assert (
        parse_plan_nodes(explain(plan(spark, awkward_dir))).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    "plan", [vectors.search_documents_hashed, search.chunking_strategy_compare]
)
def test_full_document_text_is_pruned_before_encoding(
    spark, awkward_dir, explain, plan
):
    (columns,) = re.findall(
        r"\) ArrowEvalPython\nInput \[\d+\]: \[(.*)\]",
        explain(plan(spark, awkward_dir)),
    )
    names = set(re.findall(r"(\w+)#", columns))
    assert "text_chunk" in names and not names & {"text", "raw_text", "_windows"}


def test_l2_normalize_uses_no_python_udf_and_computes_norm_once(
    spark, awkward_dir, explain
):
    plan = explain(vectors.l2_normalize(spark, awkward_dir))
    assert "Python" not in plan and plan.count("aggregate(") == 1


def test_small_query_set_avoids_record_shuffle_and_scans_each_column_once(
    spark, awkward_dir, explain
):
    plan = explain(vectors.similarity_join(spark, awkward_dir))
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["vector_id"]
    assert parse_plan_nodes(plan).count("WindowGroupLimit") == 2
    scans = re.findall(r"ReadSchema: (.*)", plan)
    assert sorted(("embedding" in scan, "text_chunk" in scan) for scan in scans) == [
        (False, True),
        (True, False),
    ]


def test_large_query_set_is_tiled_instead_of_broadcast(cramped, awkward_dir, explain):
    nodes = parse_plan_nodes(
        explain(vectors.search_within_distance(cramped, awkward_dir))
    )
    assert "FlatMapGroupsInArrow" in nodes and not {
        "MapInArrow",
        "BroadcastExchange",
    } & set(nodes)


def test_chunk_numbering_does_not_shuffle_text(spark, awkward_dir, explain):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]",
        explain(staging.chunk_number(spark, awkward_dir)),
    )
    assert not any("text_chunk" in columns for columns in exchange_inputs)


def test_collection_read_pushes_down_filter_and_avoids_record_shuffle(
    spark, awkward_dir, explain
):
    store = create_seeded_store(spark, awkward_dir)
    store.upsert(store.records(" "))
    plan = explain(store.records("wanted"))
    assert plan.count("EqualTo(collection_name,wanted)") == parse_plan_nodes(
        plan
    ).count("Scan")
    assert not any(
        "embedding" in columns
        for columns in re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    )


def test_index_search_pushes_down_cell_filter(spark, sample_dir, explain, tmp_path):
    index = VectorIndex(spark, str(tmp_path)).build(stored_records(spark, sample_dir))
    plan = explain(
        index.search(read_query_vectors(spark, sample_dir).limit(3), ["vector_id"])
    )
    assert re.search(r"PushedFilters: .*In\(cell", plan)


def test_work_dir_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_CONF, str(tmp_path))
    assert create_work_dir(session, "job").startswith(f"file:{tmp_path}/job-")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_scratch_dir(cluster_session)
