"""End-to-end CLI tests, from publishing to notifications and replay."""

import pytest

from tellerwatch.cli import main
from tellerwatch.jobs.notification import AlertStore
from tellerwatch.names import DEAD_LETTER_SUFFIX, TRANSACTION_TOPIC
from tellerwatch.plans import catalog
from tellerwatch.streaming.operations import LogCollector
from tests.builders import (
    account,
    headers,
    log_line,
    record,
    samples,
    transaction,
    transaction_record,
)
from tests.support import add_file, values_of


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: main(
        [*args, "--data", str(tmp_path), "--store", f"{tmp_path}/store"]
    )


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        catalog()
    )


def test_query_writes_parquet_output(spark, data_root, tmp_path):
    assert (
        main(
            [
                "query",
                "topic_totals",
                "--data",
                str(data_root / "sf0.001"),
                "--out",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert TRANSACTION_TOPIC in values_of(
        spark.read.parquet(f"{tmp_path}/out"), "topic"
    )


def test_published_and_replayed_transactions_trigger_notifications(
    spark, tmp_path, run
):
    def to_dead_letter(row, source_topic):
        dlq_headers = headers([("dlq.original.topic", source_topic)])
        return {
            **row,
            "topic": TRANSACTION_TOPIC + DEAD_LETTER_SUFFIX,
            "headers": dlq_headers,
        }

    dlq_records = [
        to_dead_letter(transaction_record(7, amount=900), TRANSACTION_TOPIC.encode()),
        to_dead_letter(record(8, b""), b"gone"),
    ]
    add_file(tmp_path, "topic_records", dlq_records)
    add_file(tmp_path, "bank_accounts", [account(1)])
    add_file(tmp_path, "bank_txns", [transaction(0, amount="150"), transaction(1)])

    assert run("notify") == run("publish") == run("detect", "--threshold", "100") == 0
    assert (run("replay", "--dry-run"), run("replay")) == (0, 1)
    assert run("detect", "--threshold", "100") == run("notify") == 0
    assert values_of(
        AlertStore(spark, f"{tmp_path}/store/alerts").notifications(), "channel"
    ) == ["PUSH", "SMS"]


def test_maintenance_and_monitoring_commands_report_results(
    spark, tmp_path, run, capsys
):
    add_file(tmp_path, "bank_txns", [transaction(0, amount="25000")])
    add_file(tmp_path, "topic_records", [record(0, b"old")])
    add_file(tmp_path, "metric_samples", samples("cert_expiry_seconds", [-1]))
    add_file(tmp_path, "container_logs", [log_line({"level": "WARN"})])
    commands = {
        "3 accounts inserted": ["seed", "--pool-size", "3"],
        "AMOUNT_THRESHOLD": ["backfill"],
        "freed_bytes": [
            "expire",
            "--topic",
            TRANSACTION_TOPIC,
            "--now",
            "2025-04-01T00:00:00",
        ],
        "CertExpired": ["monitor"],
    }
    for expected, args in commands.items():
        assert run(*args) == 0
        assert expected in capsys.readouterr().out
    logs = LogCollector(spark, f"{tmp_path}/store/logs")
    assert (
        run("collect-logs", "--forget-hours", "192"),
        values_of(logs.read(), "level"),
    ) == (0, ["WARN"])
    assert (run("expire", "--logs", "--now", "2025-04-01"), logs.read().count()) == (
        0,
        0,
    )


def test_restored_detector_reads_produced_records_from_migrated_topic(
    spark, tmp_path, run, capsys
):
    add_file(tmp_path, "bank_txns", [transaction(0), transaction(1)])
    add_file(tmp_path, "offset_commits", [])
    commands = {
        "2 sent, 0 failed": ["produce"],
        "committed_offset": [
            "migrate",
            "--target",
            "bank.transactions.v2",
            "--partitions",
            "12",
        ],
        "DEFAULTED": ["merge", "bank_txns"],
    }
    for expected, args in commands.items():
        assert run(*args) == 0
        assert expected in capsys.readouterr().out
    assert (
        run("restore")
        == run("detect", "--topic", "bank.transactions.v2")
        == run("compact")
        == 0
    )
    assert run("inspect", "state", "--out", f"{tmp_path}/state") == 0
    assert len(spark.read.parquet(f"{tmp_path}/state").first().latest_ms) == 4
