"""Merge archives written with different schema versions."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tellerwatch.names import POSITION_COLUMNS
from tellerwatch.operators.schema_versions import (
    Defaults,
    check_compatibility,
    conform_versions,
)
from tellerwatch.sources.rewrites import save_snapshot

log = logging.getLogger(__name__)

# Latest schema for archived transactions, and defaults for fields that older versions may lack.
LATEST_TRANSACTION_SCHEMA = """
    partition_no int NOT NULL, offset_no bigint NOT NULL, record_key string, record_ts timestamp NOT NULL,
    txn_id string NOT NULL, account_id string NOT NULL, amount decimal(14,2) NOT NULL, currency string NOT NULL,
    txn_type string NOT NULL, channel string NOT NULL, merchant_id string, event_time timestamp NOT NULL,
    metadata map<string,string>, confirmed_fraud boolean, geo_region string
"""
TRANSACTION_DEFAULTS = {
    "merchant_id": None,
    "metadata": None,
    "confirmed_fraud": None,
    "geo_region": "unknown",
}


def merge_archives(
    spark: SparkSession,
    table_paths: Mapping[str, str],
    path: str,
    target_ddl: str = LATEST_TRANSACTION_SCHEMA,
    defaults: Defaults = TRANSACTION_DEFAULTS,
    id_cols: Sequence[str] = POSITION_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Merge Parquet tables into one table with the `target_ddl` schema, and quarantine incompatible rows.

    `table_paths` maps table names to paths. Each table has a single schema, checked for compatibility by field name
    and type; see `operators.schema_versions`. Returns the tables at `path`/merged and `path`/quarantine, which
    together contain every input row. A rerun overwrites both.
    """
    target_schema = StructType.fromDDL(target_ddl)
    source_dfs = {
        name: spark.read.parquet(table_path) for name, table_path in table_paths.items()
    }
    for name, df in source_dfs.items():
        status, incompatible_field = check_compatibility(
            df.schema, target_schema, defaults
        )
        if incompatible_field:
            log.warning(
                "all rows of %s are quarantined: %s %s",
                name,
                status,
                incompatible_field,
            )
    accepted_df, rejected_df = conform_versions(
        source_dfs, target_schema, defaults, id_cols
    )
    quarantine_df = save_snapshot(rejected_df, f"{path}/quarantine")
    return save_snapshot(accepted_df, f"{path}/merged"), quarantine_df
