"""Shared fixtures for Spark sessions and test datasets."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardsieve.session import SPARK_CONF
from tests import samples


@pytest.fixture(scope="session")
def spark():
    settings = {
        **SPARK_CONF,
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": 8,
        "spark.python.unix.domain.socket.enabled": "true",
        # The synthetic requests span the start of daylight saving time in this zone, which must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def rigid(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_test_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small() -> str:
    return get_test_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_test_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, small) -> str:
    """Write a small dataset that consists mostly of edge cases."""
    return samples.write_folder(
        tmp_path_factory.mktemp("awkward"), small, **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable(tmp_path_factory, small) -> str:
    """Write a dataset with the edge cases and enough regular rows to train a model."""
    return samples.write_folder(
        tmp_path_factory.mktemp("learnable"), small, **samples.make_trainable_tables()
    )


@pytest.fixture(scope="session", params=["medium", "learnable"])
def trainable(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty(tmp_path_factory, small) -> str:
    """Write a dataset with the saved models and empty input tables."""
    return samples.write_folder(tmp_path_factory.mktemp("empty"), small)


@pytest.fixture
def tables(tmp_path, small):
    """Return a factory that writes a data folder from lists of rows keyed by table name."""
    return partial(samples.write_folder, tmp_path / "data", small)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
