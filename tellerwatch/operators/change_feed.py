"""Change data capture (CDC) for accounts: build a change feed from snapshots and derive state and history from it.

Each change has an `op` (r snapshot read, c create, u update, d delete) and a `seq` that orders it within its
account. Changes may arrive late or more than once; those with the same (account_id, seq) are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.operators.ordered import ordered_groups
from tellerwatch.operators.picks import last_per_key
from tellerwatch.sources.scratch import materialize

ACCOUNT_VALUE_COLUMNS = ("customer_id", "balance", "status", "updated_at")


def state_after() -> Column:
    """Return the account state after a change, or null if the account no longer exists."""
    return F.when(F.col("op") != "d", F.col("after_row"))


def build_snapshot_events(accounts: DataFrame) -> DataFrame:
    """Build the feed's initial snapshot, with one read event per existing account."""
    return accounts.select(
        "account_id",
        F.lit("r").alias("op"),
        F.lit(None).alias("before_row"),
        _values().alias("after_row"),
    )


def deduplicate_extract(extract: DataFrame) -> DataFrame:
    """Deduplicate a raw extract by account ID. `is_usable` is false if the ID is null or its rows conflict."""
    bounds = extract.groupBy("account_id").agg(
        F.min(_values()).alias("after_row"), F.max(_values()).alias("_greatest")
    )
    is_usable = F.col("account_id").isNotNull() & (
        F.col("after_row") == F.col("_greatest")
    )
    return bounds.select("account_id", "after_row", is_usable.alias("is_usable"))


def diff_snapshots(accounts: DataFrame, deduped_extract: DataFrame) -> DataFrame:
    """Compute the creates, updates and deletes that turn `accounts` into a `deduplicate_extract` result.

    Accounts with unusable extract rows are treated as unchanged. No tombstone is emitted after a delete.
    """
    before = F.col("before_row")
    after = F.col("after_row")
    op = (
        F.when(before.isNull(), "c")
        .when(after.isNull(), "d")
        .when(before != after, "u")
    )
    return (
        accounts.select("account_id", _values().alias("before_row"))
        .join(deduped_extract, "account_id", "full")
        .where(F.coalesce("is_usable", F.lit(True)) & op.isNotNull())
        .select("account_id", op.alias("op"), before, after)
    )


def compact(changes: DataFrame) -> DataFrame:
    """Compact the feed to the latest change per non-deleted account, with a count of `superseded` changes."""
    deduped = changes.select("account_id", "seq", "op", "after_row").distinct()
    latest = last_per_key(deduped, ["account_id"], ["seq"], superseded=F.count("*") - 1)
    return latest.where(state_after().isNotNull()).select(
        "account_id", "seq", "op", "after_row.*", "superseded"
    )


def accounts_to_states(accounts: DataFrame) -> DataFrame:
    """Convert accounts to (account_id, seq, state) rows, with a null `seq` that sorts before every change."""
    return accounts.select(
        "account_id", F.lit(None).cast("long").alias("seq"), _values().alias("state")
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert changes to (account_id, seq, state) rows, with a null state for deletes."""
    return changes.select("account_id", "seq", state_after().alias("state"))


def upsert_states(states: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the result of `accounts_to_states` or an earlier upsert. Idempotent and order-independent.

    Deleted accounts are retained with a null state so that a late-arriving older change cannot recreate them.
    """
    return last_per_key(
        states.unionByName(changes_to_states(changes)), ["account_id"], ["seq"]
    )


def states_to_accounts(states: DataFrame) -> DataFrame:
    """Convert `states` to an account table with a `last_seq` column, excluding deleted accounts."""
    return states.where(F.col("state").isNotNull()).select(
        "account_id", "state.*", F.col("seq").alias("last_seq")
    )


def apply_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the account table with all `changes` applied."""
    return states_to_accounts(upsert_states(accounts_to_states(accounts), changes))


def build_account_history(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 account history. Each version is valid from its change until the account's next change."""
    deduped = changes.select(
        "account_id", "seq", "changed_at", state_after().alias("state")
    ).distinct()
    with_next = ordered_groups(materialize(deduped), ["account_id"], ["seq"]).following(
        "next", "changed_at"
    )
    return with_next.where(F.col("state").isNotNull()).select(
        "account_id",
        "seq",
        "state.customer_id",
        "state.balance",
        "state.status",
        F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def audit(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find changes that are inconsistent with the prior state, which indicates missing events in the feed."""
    deduped = changes.select(
        "account_id", "seq", "op", "before_row", state_after().alias("state")
    ).distinct()
    states = deduped.unionByName(accounts_to_states(accounts), allowMissingColumns=True)
    with_prior = ordered_groups(materialize(states), ["account_id"], ["seq"]).previous(
        "prior", "seq", "state"
    )
    prior_state = F.col("prior.state")
    needs_prior = F.col("op").isin("u", "d")
    finding = (
        F.when((F.col("op") == "c") & prior_state.isNotNull(), "CREATE_OF_EXISTING")
        .when(needs_prior & prior_state.isNull(), "CHANGE_OF_MISSING")
        .when(needs_prior & (F.col("before_row") != prior_state), "BEFORE_MISMATCH")
    )
    return with_prior.where(finding.isNotNull()).select(
        "account_id",
        "seq",
        "op",
        finding.alias("finding"),
        F.col("prior.seq").alias("previous_seq"),
    )


def join_holders_as_of(
    alerts: DataFrame, changes: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Join each alert to its account's holder and status as of `detected_at`, and to the current holder.

    Alerts and changes are unioned into one timeline per account, and the version with the highest `seq` so far
    is forward-filled. This avoids joining each alert to all of its account's changes.
    """
    version = F.struct(
        "seq",
        F.col("state").isNotNull().alias("existed"),
        "state.customer_id",
        "state.status",
    )
    history = (
        changes.select(
            "account_id",
            "seq",
            state_after().alias("state"),
            F.col("changed_at").alias("at"),
        )
        .unionByName(accounts_to_states(accounts), allowMissingColumns=True)
        .select("account_id", "at", version.alias("version"))
    )
    versions_by_time = history.groupBy("account_id", "at").agg(
        F.max("version").alias("then")
    )
    current_versions = versions_by_time.groupBy("account_id").agg(
        F.max("then").alias("now")
    )
    timeline = (
        alerts.select("account_id", F.col("detected_at").alias("at"), "alert_id")
        .unionByName(versions_by_time, allowMissingColumns=True)
        .unionByName(current_versions, allowMissingColumns=True)
    )
    # Nulls sort first, so rows without a timestamp come first and changes precede alerts with the same timestamp.
    account_groups = ordered_groups(
        materialize(timeline), ["account_id"], ["at", "alert_id"]
    )
    forward_filled = account_groups.running_max(then=F.col("then"), now=F.col("now"))
    return forward_filled.where(F.col("alert_id").isNotNull()).select(
        "alert_id",
        "account_id",
        F.col("at").alias("detected_at"),
        F.coalesce("then.existed", F.lit(False)).alias("existed"),
        F.col("then.customer_id").alias("customer_then"),
        F.col("then.status").alias("status_then"),
        F.col("now.customer_id").alias("customer_now"),
        F.coalesce(
            F.col("then.customer_id") != F.col("now.customer_id"), F.lit(False)
        ).alias("holder_changed"),
    )


def _values() -> Column:
    return F.struct(*ACCOUNT_VALUE_COLUMNS)
