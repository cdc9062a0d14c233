"""Shared fixtures. The `--data` option selects the datasets that the job tests run on."""

import os
from pathlib import Path

import pytest

from matchlake.session import build_session
from matchlake.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.datasets import Dataset


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="awkward-1,sf0.01",
        help="comma-separated folders under TEST_DATA_DIR, or awkward-<seed> for generated tables",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data",
            metafunc.config.getoption("data").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Australia/Adelaide")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(request, spark, data_root, tmp_path_factory):
    dataset_type, _, seed = request.param.partition("-")
    if dataset_type == "awkward":
        return Dataset.write(
            spark,
            tmp_path_factory.mktemp("awkward"),
            **generate_edge_case_tables(int(seed))
        )
    return Dataset(spark, data_root / request.param)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return Dataset.write(
        spark, tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def medium(spark, data_root):
    return Dataset(spark, data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(spark, data_root):
    """Return a dataset with enough matches for meaningful accuracy assertions."""
    return Dataset(spark, data_root / "sf0.1")


@pytest.fixture
def make_data(spark, tmp_path_factory):
    """Return a factory that builds a dataset from lists of rows. Omitted tables are empty."""
    return lambda **tables: Dataset.write(
        spark, tmp_path_factory.mktemp("data"), **tables
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
