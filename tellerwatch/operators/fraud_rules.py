"""Fraud detection rules for transaction amount and per-key transaction velocity."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.ids import name_based_uuid
from tellerwatch.names import POSITION_COLUMNS
from tellerwatch.operators.velocity import count_by_arrival_order

AMOUNT_RULE = "AMOUNT_THRESHOLD"
VELOCITY_RULE = "VELOCITY_WINDOW"

# Transaction columns required by the rules. Alerts keep these columns.
RULE_INPUT_COLUMNS = (
    *POSITION_COLUMNS,
    "record_key",
    "record_ts",
    "txn_id",
    "account_id",
    "amount",
    "channel",
)

# A custom stateless rule: takes transaction records and returns the result of `build_alerts`.
Rule = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DetectorSettings:
    """Settings to alert on amounts above `threshold` and on a key's `limit`-th transaction within `window_seconds`."""

    threshold: Decimal = Decimal("10000")
    limit: int = 5
    window_seconds: int = 60

    def __post_init__(self) -> None:
        if self.limit < 1 or self.window_seconds < 0:
            raise ValueError(
                "the limit must be at least 1 and the window must not be negative"
            )

    def amount_fires(self) -> Column:
        """Return whether `amount` is strictly above the threshold, regardless of currency or transaction type."""
        return F.col("amount") > self.threshold

    def velocity_fires(self, count_column: str = "window_count") -> Column:
        """Return whether the count equals the limit. A burst that grows past the limit does not fire again."""
        return F.col(count_column) == self.limit


DEFAULT_SETTINGS = DetectorSettings()


def build_alerts(
    records: DataFrame, rule_name: str, severity: Column, details: Mapping[str, object]
) -> DataFrame:
    """Build one alert per transaction record. Values in `details` are columns or literals, stored as strings.

    The alert id is derived from the rule name and transaction id, so reprocessing a transaction does not
    cause duplicate notifications.
    """
    entries = [
        F.lit(part).cast("string") for entry in details.items() for part in entry
    ]
    return records.select(
        *RULE_INPUT_COLUMNS,
        name_based_uuid(F.lit(f"{rule_name}:"), F.col("txn_id")).alias("alert_id"),
        F.lit(rule_name).alias("rule_name"),
        severity.alias("severity"),
        F.create_map(*entries).alias("details"),
    )


def amount_alerts(
    records: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build alerts for amounts above the threshold. Severity is HIGH above twice the threshold, otherwise MEDIUM."""
    severity = F.when(F.col("amount") > 2 * settings.threshold, "HIGH").otherwise(
        "MEDIUM"
    )
    threshold = format(Decimal(settings.threshold), "f")
    details = {
        "amount": F.col("amount"),
        "channel": F.col("channel"),
        "threshold": threshold,
    }
    return build_alerts(
        records.where(settings.amount_fires()), AMOUNT_RULE, severity, details
    )


def velocity_alerts(
    with_counts: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build alerts for records whose `window_count` equals the limit."""
    details = {
        "amount": F.col("amount"),
        "burst_size": F.col("window_count"),
        "channel": F.col("channel"),
        "limit": settings.limit,
        "window_seconds": settings.window_seconds,
    }
    return build_alerts(
        with_counts.where(settings.velocity_fires()),
        VELOCITY_RULE,
        F.lit("MEDIUM"),
        details,
    )


def detect(
    records: DataFrame,
    settings: DetectorSettings = DEFAULT_SETTINGS,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Apply all rules to a batch of transaction records. A record can trigger multiple alerts."""
    with_counts = count_by_arrival_order(
        records.select(*RULE_INPUT_COLUMNS), settings.window_seconds
    )
    return stateless_alerts(records, settings, extra_rules).unionByName(
        velocity_alerts(with_counts, settings)
    )


def stateless_alerts(
    records: DataFrame, settings: DetectorSettings, extra_rules: Sequence[Rule]
) -> DataFrame:
    """Return alerts from the stateless rules: the amount rule and any `extra_rules`."""
    return reduce(
        DataFrame.unionByName,
        (rule(records) for rule in extra_rules),
        amount_alerts(records, settings),
    )
