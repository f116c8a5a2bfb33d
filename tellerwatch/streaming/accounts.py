"""Keep the account table up to date from its change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tellerwatch.operators import change_feed
from tellerwatch.operators.picks import last_per_key
from tellerwatch.sources import schemas
from tellerwatch.streaming.runner import start_foreach_batch
from tellerwatch.streaming.updates import UpdateLog

_STATE_SCHEMA = f"account_id string, seq bigint, state {schemas.ACCOUNT_ROW}"


class AccountReplica:
    """A replica of the account table. Each account reflects its highest-`seq` change, regardless of arrival order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.updates = UpdateLog(spark, path, _STATE_SCHEMA, ["account_id"])

    def read(self) -> DataFrame:
        """Return the accounts as of the last completed micro-batch."""
        return change_feed.states_to_accounts(self.updates.read())

    def start(
        self,
        accounts: DataFrame,
        changes: DataFrame,
        checkpoint: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Merge a stream of `changes` into the replica, initializing it from `accounts` if it is new.

        Spark keeps each account's latest change in state, including deletes, so micro-batches never read the replica.
        """
        self.updates.begin_with(change_feed.accounts_to_states(accounts))
        latest_changes = last_per_key(
            change_feed.changes_to_states(changes), ["account_id"], ["seq"]
        )
        return start_foreach_batch(
            latest_changes, self.updates.add, checkpoint, every, "update"
        )
