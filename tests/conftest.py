"""Shared Spark session and dataset fixtures."""

import os

import pytest

from offerrank.session import build_session
from tests.made_up import (
    generate_edge_case_tables,
    generate_tables_with_signal,
    write_tables,
)
from tests.support import AT_SCALE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow one retry per task, since tasks can also be retried on a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Allow tests to override the shared checkpoint directory.
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Fail any test in which a join degenerates into a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    with settings(spark, AT_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_test_data_path("sf0.1")


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def planted():
    return generate_tables_with_signal()


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory, planted):
    return write_tables(tmp_path_factory.mktemp("planted"), **planted)
