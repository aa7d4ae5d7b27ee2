from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chunkwell.runtime import Limit, session_builder
from tests import samples

# Preallocate the JVM heap, since heap resizing stalls the tests on virtual machines.
JVM_HEAP_OPTIONS = "-Xms3g -XX:+AlwaysPreTouch -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with implicit cross joins disabled and a time zone far from UTC."""
    session = (
        session_builder("chunkwell-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", JVM_HEAP_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Create a session with limits low enough that small inputs exercise the large-table code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.execution.arrow.useLargeVarTypes", "true")
    limits = {Limit.TILE_VECTORS: 6, Limit.TASK_ROWS: 5, Limit.BUCKET_BYTES: 20_000}
    for limit in Limit:
        session.conf.set(limit.setting, str(limits.get(limit, 0)))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})
