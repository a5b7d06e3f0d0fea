from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spendrisk.runtime import session_builder
from tests.support import TIGHT_LIMITS, override_spark_conf


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving, which must not shift any wall-clock timestamp."""
    session = (
        session_builder("spendrisk-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["default limits", "tight limits"])
def any_limits(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the query plans for small data, and again with those for hot keys and large lookups."""
    with override_spark_conf(
        spark, TIGHT_LIMITS if request.param == "tight limits" else {}
    ):
        yield


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with override_spark_conf(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_dir("sf0.1")


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
