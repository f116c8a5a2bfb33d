"""Compare each query with its reference SQL, where available, on tables that include edge-case rows."""

import pytest

from tellerwatch.jobs.transactions import publish_transactions
from tellerwatch.operators.skew import GROUP_LIMIT_CONFIG_KEY
from tellerwatch.plans import catalog
from tellerwatch.sources.inputs import read_table
from tellerwatch.sources.scratch import BROADCAST_LIMIT_SETTING
from tellerwatch.sources.topics import TopicStore
from tests.odd_tables import write_edge_case_tables
from tests.support import add_file, assert_same_rows, result_sql, run_sql

# Simulate a large-scale run by disabling broadcast joins and forcing the larger groups to be split.
LARGE_DATASET_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_LIMIT_SETTING: 0,
    GROUP_LIMIT_CONFIG_KEY: 80,
}


@pytest.fixture(scope="module")
def data(data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_root / "sf0.01", data_dir)
    return data_dir


@pytest.fixture
def check(spark, data):
    def assert_matches_reference_sql(query_name):
        expected = run_sql(result_sql(query_name), data)
        assert expected.num_rows > 0
        assert_same_rows(catalog()[query_name](spark, str(data)), expected)

    return assert_matches_reference_sql


@pytest.mark.parametrize("name", list(filter(result_sql, catalog())))
def test_query_matches_reference_sql(check, name):
    check(name)


def test_publish_to_notifications_matches_reference_sql(spark, data, tmp_path):
    """Run the reference SQL on the published topic, since SQL cannot reproduce key-to-partition assignment."""
    topics = TopicStore(spark, f"{tmp_path}/topics")
    publish_transactions(read_table(spark, str(data), "bank_txns"), topics)
    add_file(tmp_path, "topic_records", topics.read_all().toArrow())
    add_file(
        tmp_path,
        "bank_accounts",
        read_table(spark, str(data), "bank_accounts").toArrow(),
    )
    expected = run_sql(result_sql("transactions_to_notifications"), tmp_path)
    assert_same_rows(catalog()["publish_to_notifications"](spark, str(data)), expected)
