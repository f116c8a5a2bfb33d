"""Table constraints expressed as queries, for validating a bulk load before it is written to a database."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.ids import is_uuid
from tellerwatch.names import (
    ACCOUNT_STATUSES,
    NOTIFICATION_CHANNELS,
    POSITION_COLUMNS,
    SEVERITIES,
)
from tellerwatch.sources.scratch import prepare_lookup


@dataclass(frozen=True)
class Check:
    """A row-level check constraint. As in SQL, a row passes if the condition is true or null."""

    column: str
    violation: str
    holds: Column

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add `flag_column`, which is true for rows that violate the constraint."""
        return df.withColumn(flag_column, ~self.holds)


@dataclass(frozen=True)
class Unique:
    """Non-null values of `column` must be unique among rows with the same `scope` values.

    If `keep_first` is set, the first row ordered by those columns is valid; otherwise every row with a
    duplicated value violates the constraint.
    """

    column: str
    violation: str = "PRIMARY_KEY"
    scope: Sequence[str] = ()
    keep_first: Sequence[str] = ()

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add `flag_column`, which is true for rows that violate the constraint."""
        keys = [*self.scope, self.column]
        sort_key = F.struct(*self.keep_first) if self.keep_first else F.lit(True)
        key_counts = df.groupBy(*keys).agg(
            F.count("*").alias("_rows"), F.min(sort_key).alias("_first")
        )
        joined = df.join(
            prepare_lookup(key_counts.where(F.col("_rows") > 1).drop("_rows")),
            keys,
            "left",
        )
        return joined.withColumn(
            flag_column,
            F.col("_first") != sort_key if self.keep_first else F.col("_first"),
        ).drop("_first")


@dataclass(frozen=True)
class ForeignKey:
    """Non-null values of `column` must exist in `parent`, whose primary key has the same name."""

    column: str
    parent: DataFrame
    violation: str = "FOREIGN_KEY"

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add `flag_column`, which is true for rows that violate the constraint."""
        orphan_keys = (
            df.select(self.column)
            .distinct()
            .join(self.parent, self.column, "left_anti")
        )
        return df.join(
            prepare_lookup(orphan_keys.withColumn(flag_column, F.lit(True))),
            self.column,
            "left",
        )


Constraint = Check | Unique | ForeignKey


def not_null(*columns: str) -> list[Check]:
    """Require each of `columns` to be non-null."""
    return [Check(column, "NOT_NULL", F.col(column).isNotNull()) for column in columns]


def uuids(*columns: str) -> list[Check]:
    """Require each of `columns` to be a lowercase UUID."""
    return [Check(column, "UUID", is_uuid(F.col(column))) for column in columns]


def max_length(column: str, max_code_points: int) -> Check:
    """Require the length of `column` to be at most `max_code_points`."""
    return Check(column, "LENGTH", F.length(column) <= max_code_points)


def one_of(column: str, allowed_values: Sequence[str]) -> Check:
    """Require `column` to exactly match one of `allowed_values`."""
    return Check(column, "ENUM", F.col(column).isin(*allowed_values))


def with_violations(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Add a `violations` array with a (column_name, violation) struct for each constraint the row violates."""
    flagged, violations = df, []
    for index, constraint in enumerate(constraints):
        flagged = constraint.mark(flagged, f"_breaks_{index}")
        entry = F.struct(
            F.lit(constraint.column).alias("column_name"),
            F.lit(constraint.violation).alias("violation"),
        )
        violations.append(F.when(F.col(f"_breaks_{index}"), entry))
    return flagged.select(
        *df.columns, F.array_compact(F.array(*violations)).alias("violations")
    )


def account_constraints() -> list[Constraint]:
    """Return the constraints of the account table."""
    return [
        Unique("account_id"),
        *not_null("account_id", "customer_id", "balance", "status", "updated_at"),
        *uuids("account_id", "customer_id"),
        Check("balance", "NEGATIVE", F.col("balance") >= 0),
        one_of("status", ACCOUNT_STATUSES),
        max_length("status", 16),
    ]


def alert_constraints(accounts: DataFrame) -> list[Constraint]:
    """Return the constraints of the alert table that a decoded delivery can still violate."""
    return [
        Unique("alert_id", keep_first=POSITION_COLUMNS),
        ForeignKey("account_id", accounts),
        max_length("rule_name", 64),
        one_of("severity", SEVERITIES),
    ]


def ledger_constraints() -> list[Constraint]:
    """Return the constraints of the ledger table."""
    return [
        Unique("event_id", scope=["consumer_group"]),
        *not_null(
            "consumer_group", "event_id", "topic", *POSITION_COLUMNS, "processed_at"
        ),
        *uuids("event_id"),
        max_length("consumer_group", 100),
        max_length("topic", 249),
    ]


def notification_constraints(alerts: DataFrame) -> list[Constraint]:
    """Return the constraints of the notification table."""
    return [
        Unique("notification_id"),
        Unique("alert_id", "UNIQUE"),
        ForeignKey("alert_id", alerts),
        *not_null(
            "notification_id",
            "alert_id",
            "customer_id",
            "channel",
            "status",
            "created_at",
        ),
        *uuids("notification_id", "alert_id", "customer_id"),
        one_of("channel", NOTIFICATION_CHANNELS),
        max_length("status", 12),
    ]
