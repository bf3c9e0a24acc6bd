"""Shared fixtures for the Spark session and test data directories."""

import pytest

from loomstat.session import build_session
from tests.odd_tables import write_truncated_tables, write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, get_sample_dir, session_settings


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -Djdk.lang.Process.launchMechanism=vfork",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def either_size(spark, request):
    with session_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "as_if_huge" else {}
    ):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    return write_truncated_tables(small_dir, tmp_path_factory.mktemp("empty"), 0)


@pytest.fixture(scope="session")
def single_row_dir(small_dir, tmp_path_factory):
    return write_truncated_tables(small_dir, tmp_path_factory.mktemp("single"), 1)
