"""Query planning and data fixtures shared by the corpus tests."""

import pyarrow.parquet as pq
import pytest

from tellerwatch.operators.skew import GROUP_LIMIT_CONFIG_KEY
from tellerwatch.session import session_settings
from tellerwatch.sources.scratch import BROADCAST_LIMIT_SETTING


@pytest.fixture
def as_if_large(spark):
    """Simulate a large-scale run by disabling broadcast joins and treating groups of more than 25 rows as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        BROADCAST_LIMIT_SETTING: 0,
        GROUP_LIMIT_CONFIG_KEY: 25,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def data(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def given_rows(data):
    return pq.read_table(data / "documents.parquet").to_pylist()
