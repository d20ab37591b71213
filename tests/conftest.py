import os
from pathlib import Path

import pytest

from pricewright.session import build_session
from tests import odd_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="which folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Skip the optimising JIT compiler: queries on small tables finish too quickly to benefit.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root, pytestconfig) -> str:
    return str(data_root / pytestconfig.getoption("scale"))


@pytest.fixture(scope="session")
def larger_data(data_root) -> str:
    """Return the path to a dataset with over 10,000 training rows, where models must meet stricter bounds."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> str:
    """Return the path to a copy of the small dataset with hand-written edge-case rows added."""
    return odd_tables.write_tables_with_edge_cases(
        small_data, tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_data(small_data, tmp_path_factory) -> str:
    """Return the path to a dataset in which every table is empty."""
    return odd_tables.write_empty_tables(small_data, tmp_path_factory.mktemp("empty"))
