from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import catalogue
from titlemill.runtime.session import SPARK_CONF


def pytest_addoption(parser):
    parser.addoption(
        "--exports",
        help="compare the jobs' results on this folder instead of on built-in catalogues",
    )


def pytest_generate_tests(metafunc):
    if "source" in metafunc.fixturenames:
        exports_dir = metafunc.config.getoption("--exports", None)
        metafunc.parametrize(
            "source",
            [exports_dir] if exports_dir else ["awkward", "empty"],
            indirect=True,
            scope="module",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    test_conf = {
        "spark.driver.memory": "4g",
        # Test tables are too small to benefit from the optimizing JIT compiler or large memory pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONF | test_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that mimics large-table plans by disabling auto broadcast joins and AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return catalogue.write_parquet(
        catalogue.make_edge_case_feeds(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return catalogue.write_parquet({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def source(request) -> str:
    return (
        request.getfixturevalue(request.param)
        if request.param in ("awkward", "empty")
        else request.param
    )


@pytest.fixture(scope="session")
def populated(request) -> str:
    """Return an exports directory with enough titles to fit every model."""
    return request.config.getoption("--exports", None) or request.getfixturevalue(
        "awkward"
    )
