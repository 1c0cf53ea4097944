from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from recordflow.session import get_session
from tests import odd_tables
from tests.support import LARGE_SCALE_CONFIG, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.recordflow.statePartitions": "4",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_session("local[*]", config)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Root directory of the sample tables, with one subdirectory per scale factor."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the sample tables"
    )


@pytest.fixture(scope="session")
def sample_data(data_root: str) -> str:
    """Directory of the sample tables at the smallest scale factor."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def large_data(data_root: str) -> str:
    """Directory of sample tables large enough for testing estimates and models."""
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small tables containing edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables())


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Force the large-table code paths (group splitting and salted joins) on small inputs."""
    for key, value in LARGE_SCALE_CONFIG.items():
        configure(key, value)
