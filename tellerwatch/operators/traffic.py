"""Synthetic accounts and transactions for load tests. Values are derived deterministically from the row number."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.functions.ids import name_based_uuid
from tellerwatch.functions.times import floor_div, timestamp_literal
from tellerwatch.names import PAYMENT_CHANNELS
from tellerwatch.operators.numbering import with_row_index

# The standard traffic mix: shares in percent and inclusive amount ranges in cents.
LARGE_PERCENT = 10
LARGE_CENTS_RANGE = (1_000_000, 5_000_000)
ORDINARY_CENTS_RANGE = (500, 200_000)
TYPE_PERCENTS = {"DEBIT": 70, "CREDIT": 15, "TRANSFER": 15}
MERCHANT_PERCENT = 50
NUM_MERCHANTS = 1_000
CURRENCY = "USD"
SOURCE = "synthetic"
TRANSACTIONS_PER_SECOND = 100


def pool_account_id(index: Column, pool_size: int, prefix: str = "") -> Column:
    """Return the ID of the pool account at `index`. Out-of-range indices wrap around."""
    return name_based_uuid(F.lit(f"{prefix}account-"), F.pmod(index, F.lit(pool_size)))


def build_account_pool(
    spark: SparkSession, pool_size: int, now: datetime | None = None, prefix: str = ""
) -> DataFrame:
    """Build a deterministic pool of `pool_size` active accounts. Each `prefix` yields a different set of IDs."""
    index = F.col("id")
    return spark.range(pool_size).select(
        pool_account_id(index, pool_size, prefix).alias("account_id"),
        name_based_uuid(F.lit(f"{prefix}customer-"), index).alias("customer_id"),
        _cents_to_amount(1000 + 137 * index).alias("balance"),
        F.lit("ACTIVE").alias("status"),
        timestamp_literal(now).alias("updated_at"),
    )


def generate_transactions(
    accounts: DataFrame,
    count: int,
    seed: int = 0,
    now: datetime | None = None,
    per_second: int = TRANSACTIONS_PER_SECOND,
) -> DataFrame:
    """Generate `count` transactions with the standard mix, distributed uniformly over `accounts` and starting at `now`.

    Pseudorandom values are hashes of the seed and the sequence number, so the output is unaffected by
    partitioning or task retries.
    """
    account_count = accounts.count()
    if count and not account_count:
        raise ValueError("transactions need at least one account")
    sequence = F.col("id")

    def random_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{seed}:{salt}"), sequence), F.lit(upper_bound))

    def random_choice(salt: str, options: list[str]) -> Column:
        return F.split(F.lit(" ".join(options)), " ")[
            random_int(salt, len(options)).cast("int")
        ]

    def random_cents(low: int, high: int) -> Column:
        return low + random_int("amount", high - low + 1)

    cents = F.when(
        random_int("band", 100) < LARGE_PERCENT, random_cents(*LARGE_CENTS_RANGE)
    ).otherwise(random_cents(*ORDINARY_CENTS_RANGE))
    merchant_id = F.concat(F.lit("MERCH-"), random_int("merchant", NUM_MERCHANTS))
    weighted_types = [
        txn_type for txn_type, percent in TYPE_PERCENTS.items() for _ in range(percent)
    ]
    sent_at = F.timestamp_millis(
        F.unix_millis(timestamp_literal(now))
        + floor_div((sequence - 1) * 1000, per_second)
    )
    indexed_accounts = with_row_index(
        accounts.select("account_id"), ["account_id"], "account_no"
    )
    transactions = accounts.sparkSession.range(1, count + 1).withColumn(
        "account_no", random_int("account", account_count)
    )
    return transactions.join(indexed_accounts, "account_no").select(
        name_based_uuid(F.lit(f"transaction-{seed}-"), sequence).alias("txn_id"),
        "account_id",
        _cents_to_amount(cents).alias("amount"),
        F.lit(CURRENCY).alias("currency"),
        random_choice("type", weighted_types).alias("txn_type"),
        random_choice("channel", list(PAYMENT_CHANNELS)).alias("channel"),
        F.when(random_int("has merchant", 100) < MERCHANT_PERCENT, merchant_id).alias(
            "merchant_id"
        ),
        sent_at.alias("event_time"),
        F.create_map(
            F.lit("source"), F.lit(SOURCE), F.lit("sequence"), sequence.cast("string")
        ).alias("metadata"),
        F.col("account_id").alias("record_key"),
        sent_at.alias("record_ts"),
        F.lit(0).alias("partition_no"),
        (sequence - 1).alias("offset_no"),
    )


def _cents_to_amount(cents: Column) -> Column:
    return (cents.cast("decimal(16,0)") / 100).cast("decimal(14,2)")
