import os

import pytest

from ledgersieve.session import build_session
from ledgersieve.sinks.workspace import Workspace
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "slow: repeats a test on other tables or settings; run with -m slow"
    )
    config.option.markexpr = config.option.markexpr or "not slow"


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    session = build_session(
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_path(name):
    return os.path.join(
        os.environ.get("TEST_DATA_DIR")
        or pytest.skip("TEST_DATA_DIR names no sample tables"),
        name,
    )


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory, odd_rows):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "work space"), "first")
