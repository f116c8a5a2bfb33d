"""Spark session and dataset fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tellerwatch.operators.skew import GROUP_LIMIT_CONFIG_KEY
from tellerwatch.session import build_session, session_settings
from tellerwatch.sources.scratch import scratch_scope


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session that retries failed tasks once and uses a DST time zone, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(autouse=True)
def own_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture(params=[None, 6], ids=["whole groups", "sliced groups"])
def any_group_limit(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test twice: with the default group limit, and with groups of more than six rows treated as skewed."""
    with session_settings(
        spark, {GROUP_LIMIT_CONFIG_KEY: request.param} if request.param else {}
    ):
        yield
