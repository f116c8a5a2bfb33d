"""Seeding, validation and change data capture for the account table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.times import timestamp_literal
from tellerwatch.operators import change_feed, constraints, traffic
from tellerwatch.sources import schemas
from tellerwatch.sources.rewrites import save_snapshot
from tellerwatch.sources.scratch import materialize, scratch_scope
from tellerwatch.sources.tables import Table


def seed_accounts(
    accounts: Table, pool_size: int, now: datetime | None = None
) -> DataFrame:
    """Insert and return the pool accounts missing from the table. Existing rows are never modified."""
    pool_df = traffic.build_account_pool(accounts.spark, pool_size, now)
    return accounts.read_batches(
        accounts.append(pool_df.join(accounts.read(), "account_id", "left_anti"))
    )


@scratch_scope()
def load_checked_accounts(extract: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Validate an extract against the account constraints and split it into `path`/accounts and `path`/quarantine.

    Returns both tables. Quarantined rows list their `violations`.
    """
    checked_df = constraints.with_violations(extract, constraints.account_constraints())
    is_valid = F.size("violations") == 0
    quarantine_df = save_snapshot(checked_df.where(~is_valid), f"{path}/quarantine")
    return (
        save_snapshot(
            checked_df.where(is_valid).drop("violations"), f"{path}/accounts"
        ),
        quarantine_df,
    )


@scratch_scope()
def capture_changes(
    accounts: DataFrame, extract: DataFrame, path: str, now: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Diff a full `extract` against the current state and append the changes to the change feed at `path`/feed.

    A new feed is initialized with snapshot events from `accounts`. Later extracts are compared with the feed's
    own state, so reprocessing the same extract adds nothing. Rows with a null or conflicting id are written to
    `path`/quarantine. Returns the feed and the quarantined rows.
    """
    feed = Table(extract.sparkSession, f"{path}/feed", schemas.ACCOUNT_CHANGE)

    def append_changes(changes: DataFrame, seq: int) -> None:
        events_df = changes.withColumns(
            {"seq": F.lit(seq), "changed_at": timestamp_literal(now)}
        )
        feed.append(events_df.sortWithinPartitions("account_id"))

    last_seq = 0
    if feed.labels():
        accounts = change_feed.compact(feed.read())
        last_seq = feed.read().agg(F.max("seq")).first()[0] or 0
    else:
        append_changes(change_feed.build_snapshot_events(accounts), last_seq)

    deduplicated_df = materialize(change_feed.deduplicate_extract(extract))
    conflicting_df = extract.join(
        deduplicated_df.where(~F.col("is_usable")), "account_id", "left_semi"
    )
    null_id_df = extract.where(F.col("account_id").isNull())
    quarantine_df = save_snapshot(
        conflicting_df.unionByName(null_id_df), f"{path}/quarantine"
    )
    append_changes(change_feed.diff_snapshots(accounts, deduplicated_df), last_seq + 1)
    return feed.read(), quarantine_df
