"""Queries that prepare load tests and evaluate their results."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.functions.times import timestamp_literal
from tellerwatch.jobs.store import Store
from tellerwatch.jobs.transactions import build_load_table, publish_transactions
from tellerwatch.names import TRANSACTION_TOPIC
from tellerwatch.operators import load_reports
from tellerwatch.plans.context import AS_OF, create_work_dir
from tellerwatch.sources import payloads, schemas
from tellerwatch.sources.inputs import read_table, stream_table
from tellerwatch.sources.rewrites import save_snapshot
from tellerwatch.sources.scratch import materialize
from tellerwatch.sources.tables import Table
from tellerwatch.streaming.flow import detect_and_notify
from tellerwatch.streaming.operations import LatencyMonitor
from tellerwatch.streaming.producer import Producer

TRANSACTIONS_PER_ACCOUNT = 20
PRODUCER_STOP = datetime(2025, 2, 15, tzinfo=timezone.utc)


def load_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return 20 test transactions per account using the standard traffic mix."""
    accounts = read_table(spark, data_dir, "bank_accounts")
    txn_count = TRANSACTIONS_PER_ACCOUNT * accounts.count()
    return build_load_table(
        accounts, txn_count, f"{create_work_dir(spark)}/transactions", now=AS_OF
    ).select(
        F.col("metadata.sequence").cast("long").alias("sequence_no"),
        "txn_id",
        "account_id",
        "amount",
        "currency",
        "txn_type",
        "channel",
        "merchant_id",
        "metadata.source",
    )


def publish_to_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test the pipeline: publish all transactions, run the detector and notifier, and count notifications."""
    store = Store(spark, create_work_dir(spark))
    publish_transactions(read_table(spark, data_dir, "bank_txns"), store.topics)
    records = store.topics.read_stream(TRANSACTION_TOPIC)
    accounts = read_table(spark, data_dir, "bank_accounts")
    return detect_and_notify(records, accounts, store.path, now=AS_OF)


def producer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming producer with a restart at `PRODUCER_STOP` and return its counters alongside topic totals."""
    store = Store(spark, create_work_dir(spark))
    transactions = read_table(spark, data_dir, "bank_txns")
    source_table = Table(spark, f"{store.path}/arrived", schemas.TRANSACTION_RECORD)
    is_before_stop = F.col("record_ts") < timestamp_literal(PRODUCER_STOP)
    run_reports = []
    for run_no, run_filter in enumerate((is_before_stop, ~is_before_stop), 1):
        source_table.append(transactions.where(run_filter))
        _, sent, failed = Producer(store.topics, f"{store.path}/producer").run(
            source_table.read_stream()
        )
        topic_totals = payloads.decode_trusted(
            store.topics.read(TRANSACTION_TOPIC), payloads.TRANSACTION
        ).agg(
            F.count("*").alias("stored_records"),
            F.count_distinct("record_key").alias("stored_keys"),
            F.zeroifnull(F.sum(F.col("amount").cast("decimal(38,2)"))).alias(
                "stored_amount"
            ),
        )
        counter_columns = (
            F.lit(count).cast("long").alias(name)
            for name, count in (("sent", sent), ("failed", failed))
        )
        run_reports.append(
            materialize(
                topic_totals.select(
                    F.lit(run_no).alias("run_no"), *counter_columns, "*"
                )
            )
        )
    return DataFrame.union(*run_reports)


def staged_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a report of each stage's throughput and exact p99 latency against the 200 ms target."""
    return save_snapshot(
        load_reports.stage_report(_read_probes(spark, data_dir)),
        f"{create_work_dir(spark)}/results",
    )


def send_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of successful and failed sends for each run."""
    return load_reports.send_totals(_read_probes(spark, data_dir))


def load_delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile deliveries per stage to check that no messages were lost or duplicated."""
    return load_reports.reconcile_deliveries(_read_probes(spark, data_dir))


def load_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95, p99 and p99.9 latency per target rate across all runs."""
    return load_reports.latency_quantiles(
        _read_probes(spark, data_dir), [500, 950, 990, 999]
    )


def load_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match send and receive events in a stream and return the slow or lost messages."""
    work_dir = create_work_dir(spark)
    monitor = LatencyMonitor(spark, f"{work_dir}/findings")
    monitor.start(
        stream_table(spark, data_dir, "load_probes"), f"{work_dir}/checkpoint"
    ).awaitTermination()
    return monitor.read()


def _read_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_probes")
