"""Queries on the account table and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.jobs import accounts as account_jobs
from tellerwatch.operators import change_feed
from tellerwatch.plans.context import AS_OF, create_work_dir
from tellerwatch.sources import schemas
from tellerwatch.sources.inputs import read_table, stream_table
from tellerwatch.sources.rewrites import save_snapshot
from tellerwatch.sources.tables import Table
from tellerwatch.streaming.accounts import AccountReplica


def account_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a copy of the account table from a pool of the same size, flagging new accounts as `inserted`."""
    table = Table(spark, f"{create_work_dir(spark)}/accounts", schemas.ACCOUNT)
    existing = table.read_batches(
        table.append(read_table(spark, data_dir, "bank_accounts"))
    )
    inserted = account_jobs.seed_accounts(table, existing.count(), AS_OF)
    flagged = existing.withColumn("inserted", F.lit(False)).unionByName(
        inserted.withColumn("inserted", F.lit(True))
    )
    return flagged.drop("updated_at")


def account_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed from snapshot reads of the account table, followed by its diff against a later extract."""
    accounts = read_table(spark, data_dir, "bank_accounts")
    extract = read_table(spark, data_dir, "account_extract")
    feed, _ = account_jobs.capture_changes(
        accounts, extract, create_work_dir(spark), AS_OF
    )
    flattened_columns = [
        F.col(f"{image}_row.{name}").alias(f"{image}_{name}")
        for image in ("before", "after")
        for name in change_feed.ACCOUNT_VALUE_COLUMNS
    ]
    return feed.select("account_id", "op", *flattened_columns)


def account_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the streaming change feed into a replica of the account table and return the replica."""
    work_dir = create_work_dir(spark)
    replica = AccountReplica(spark, f"{work_dir}/accounts")
    accounts = read_table(spark, data_dir, "bank_accounts")
    changes = stream_table(spark, data_dir, "account_changes")
    replica.start(accounts, changes, f"{work_dir}/checkpoint").awaitTermination()
    return replica.read()


def account_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of an account extract and count the quarantined rows' violations per account."""
    extract = read_table(spark, data_dir, "account_extract")
    _, quarantine = account_jobs.load_checked_accounts(extract, create_work_dir(spark))
    violations = quarantine.select("account_id", F.inline("violations"))
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("bad_rows"))


def account_feed_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the latest change per account, reconstructing the current table from the change feed alone."""
    compacted = change_feed.compact(read_table(spark, data_dir, "account_changes"))
    return save_snapshot(compacted, f"{create_work_dir(spark)}/compacted_accounts")


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every version of each account with its validity interval (SCD Type 2)."""
    history = change_feed.build_account_history(
        read_table(spark, data_dir, "account_changes")
    )
    return save_snapshot(history, f"{create_work_dir(spark)}/account_history")


def account_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes that are inconsistent with the preceding state, which indicates missing change events."""
    changes = read_table(spark, data_dir, "account_changes")
    accounts = read_table(spark, data_dir, "bank_accounts")
    return change_feed.audit(changes, accounts)
