"""Generate test copies of the input tables with injected nulls, duplicates and edge-case values."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tellerwatch.sources.schemas import INPUT_TABLES
from tests.support import add_file

NULLABLE_COLUMNS = {
    "bank_txns": ["merchant_id", "metadata", "record_key", "confirmed_fraud"],
    "topic_records": ["record_key", "payload", "headers"],
    "alert_deliveries": ["details"],
    "consumer_failures": ["record_key", "payload", "headers"],
    "account_extract": ["account_id", "customer_id", "balance", "status", "updated_at"],
    "account_changes": ["before_row", "after_row"],
    "load_probes": ["error_text"],
    "metric_samples": ["sample_value"],
    "container_logs": ["service"],
}
UNIQUE_KEYS = {
    "bank_txns": ["partition_no", "offset_no"],
    "topic_records": ["topic", "partition_no", "offset_no"],
    "processed_events": ["consumer_group", "event_id"],
    "bank_accounts": ["account_id"],
}
DUPLICATE_KEYS = {
    "alert_deliveries": ["partition_no", "offset_no"],
    "account_changes": ["account_id", "seq"],
}
ENUM_COLUMNS = ["txn_type", "channel"]

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "ALL",
    'a,b"c\\',
    "x\ny",
    "é😀",
    "￮",
    "/",
    "//x",
    ".dlq",
    "x=y",
    " pad ",
]
EDGE_CASE_AMOUNTS = [
    "0.00",
    "10000.00",
    "20000.00",
    "-999999999999.99",
    "999999999999.99",
]
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Write a perturbed, shuffled copy of each table in `source_dir` to `target_dir`, split across two files."""
    rng = random.Random(11)
    for table_name in INPUT_TABLES:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = table.to_pylist()
        rate = 0.002 if table_name == "metric_samples" else 0.03
        with_duplicates = rows + rng.sample(rows, len(rows) // 8)
        perturbed = _enforce_key_constraints(
            table_name,
            [_perturb_row(table_name, row, rows, rate, rng) for row in with_duplicates],
        )
        rng.shuffle(perturbed)
        for file_rows in (perturbed[::2], perturbed[1::2]):
            add_file(
                target_dir, table_name, pa.Table.from_pylist(file_rows, table.schema)
            )


def _perturb_row(
    table_name: str, row: dict, rows: list[dict], rate: float, rng: random.Random
) -> dict:
    row = dict(row)
    for column, value in row.items():
        scaled_sample = rng.random() / rate
        if scaled_sample < 1 and column in NULLABLE_COLUMNS.get(table_name, []):
            row[column] = None
        elif scaled_sample < 2:
            row[column] = rng.choice(rows)[column]
        elif scaled_sample < 3 and column not in ENUM_COLUMNS:
            row[column] = _edge_case_value(value, rng)
    return row


def _edge_case_value(value: Any, rng: random.Random) -> Any:
    match value:
        case str():
            return rng.choice([*EDGE_CASE_TEXTS, value.upper(), value.lower()])
        case bool():
            return not value
        case int():
            return rng.choice([0, -1, 7, value + 1])
        case float():
            return rng.choice([0.0, -1.0, float("inf"), float("-inf"), float("nan")])
        case Decimal():
            return Decimal(rng.choice(EDGE_CASE_AMOUNTS))
        case datetime():
            return rng.choice(
                [
                    EPOCH,
                    value.replace(second=0, microsecond=0),
                    value + timedelta(days=400),
                ]
            )
        case bytes():
            return rng.choice(
                [
                    b"",
                    value + b" ",
                    value + b"x",
                    value * 2,
                    value[:-1],
                    b"\xff" + value,
                    b"007",
                ]
            )
        case tuple((key, map_value)):
            return key, rng.choice([None, _edge_case_value(map_value, rng)])
        case dict():
            key = rng.choice(list(value))
            return {**value, key: rng.choice([None, _edge_case_value(value[key], rng)])}
        case list() if value:
            index = rng.randrange(len(value))
            return rng.choice(
                [
                    [],
                    [
                        *value[:index],
                        _edge_case_value(value[index], rng),
                        *value[index + 1 :],
                    ],
                ]
            )
    return value


def _enforce_key_constraints(table_name: str, rows: list[dict]) -> list[dict]:
    key_columns = UNIQUE_KEYS.get(table_name) or DUPLICATE_KEYS.get(table_name)
    if key_columns is None:
        return rows
    first_row_by_key: dict[tuple, dict] = {}
    with_duplicates = [
        first_row_by_key.setdefault(tuple(row[column] for column in key_columns), row)
        for row in rows
    ]
    return (
        list(first_row_by_key.values())
        if table_name in UNIQUE_KEYS
        else with_duplicates
    )
