from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shoptrail.session import start_spark
from tests.awkward_shop import generate_edge_case_rows
from tests.golden_shop import build_golden_rows
from tests.support import planned_as_large, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.crossJoin.enabled": "false",
        # A time zone with daylight saving exposes any expression that treats wall-clock times as instants.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = start_spark(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with planned_as_large(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_shop() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def golden_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop(tmp_path_factory.mktemp("golden"), **build_golden_rows())
