"""Row builders for tests. All ids, amounts and payloads are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from typing import Any

from tellerwatch.names import ALERT_TOPIC, TRANSACTION_TOPIC

START = datetime(2025, 3, 9, 2, 0, tzinfo=timezone.utc)

Row = dict[str, Any]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def uid(number: int) -> str:
    return f"00000000-0000-0000-0000-{number:012x}"


def compact_json(document: Mapping[str, Any]) -> bytes:
    return json.dumps(document, separators=(",", ":"), ensure_ascii=False).encode()


def account(number: int, **overrides: Any) -> Row:
    defaults = {
        "customer_id": uid(1000 + number),
        "balance": Decimal("10.00"),
        "status": "ACTIVE",
        "updated_at": START,
    }
    return {"account_id": uid(number), **defaults, **overrides}


def transaction(
    offset: int,
    second: float = 0,
    amount: str = "50.00",
    holder: int = 1,
    **overrides: Any,
) -> Row:
    return {
        "txn_id": uid(5000 + offset),
        "account_id": uid(holder),
        "amount": Decimal(amount),
        "currency": "USD",
        "txn_type": "DEBIT",
        "channel": "ATM",
        "event_time": at(second),
        "record_key": uid(holder),
        "record_ts": at(second),
        "partition_no": 0,
        "offset_no": offset,
        **overrides,
    }


def transaction_document(**overrides: Any) -> Row:
    return {
        "txn_id": uid(5000),
        "account_id": uid(1),
        "amount": 50.25,
        "currency": "USD",
        "type": "DEBIT",
        "channel": "ATM",
        "merchant_id": None,
        "event_time": 1_700_000_000_000,
        **overrides,
    }


def record(
    offset: int, payload: bytes | None, topic: str = TRANSACTION_TOPIC, **overrides: Any
) -> Row:
    position = {"topic": topic, "partition_no": 0, "offset_no": offset}
    return {
        **position,
        "record_key": uid(1),
        "payload": payload,
        "record_ts": START,
        **overrides,
    }


def transaction_record(offset: int, second: float = 0, **overrides: Any) -> Row:
    document = transaction_document(**{"txn_id": uid(5000 + offset), **overrides})
    return record(offset, compact_json(document), record_ts=at(second))


def delivery(
    offset: int,
    alert_number: int,
    holder: int = 1,
    severity: str = "MEDIUM",
    **overrides: Any,
) -> Row:
    return {
        "alert_id": uid(alert_number),
        "txn_id": uid(5000 + alert_number),
        "account_id": uid(holder),
        "rule_name": "AMOUNT_THRESHOLD",
        "severity": severity,
        "detected_at": START,
        "partition_no": 0,
        "offset_no": offset,
        **overrides,
    }


def alert_record(offset: int, alert_number: int, holder: int = 1) -> Row:
    return record(
        offset,
        compact_json({**delivery(offset, alert_number, holder), "detected_at": 0}),
        ALERT_TOPIC,
    )


def marker(alert_number: int, group: str = "notifier", second: float = 0) -> Row:
    position = {"topic": ALERT_TOPIC, "partition_no": 0, "offset_no": 0}
    return {
        "event_id": uid(alert_number),
        "consumer_group": group,
        **position,
        "processed_at": at(second),
    }


def commit(
    offset: int,
    group: str = "audit",
    topic: str = TRANSACTION_TOPIC,
    second: float = 0,
    **overrides: Any,
) -> Row:
    position = {"topic": topic, "partition_no": 0, "next_offset": offset}
    return {
        "consumer_group": group,
        **position,
        "committed_at": at(second),
        **overrides,
    }


def probe(message_id: int, outcome: str, second: float, rate: int = 100) -> Row:
    return {
        "message_id": message_id,
        "run_id": 1,
        "target_rate": rate,
        "outcome": outcome,
        "ts": at(second),
    }


def headers(pairs: Iterable[tuple[str, bytes | None]]) -> list[Row]:
    return [{"key": key, "value": value} for key, value in pairs]


def samples(
    metric: str, values: Iterable[float | None], first_step: int = 0, **labels: str
) -> list[Row]:
    """Build one sample per 15-second step, timestamped one second into the step. A None value skips its step."""
    series = {"metric": metric, "site": "east", "labels": list(labels.items())}
    steps = enumerate(values, first_step)
    return [
        {**series, "ts": at(15 * step + 1), "sample_value": float(v)}
        for step, v in steps
        if v is not None
    ]


def log_line(line: str | Mapping[str, Any], second: float = 0, **overrides: Any) -> Row:
    source = {
        "container": "/notifier-1",
        "site": "east",
        "service": "notifier",
        "log_stream": "stdout",
    }
    return {
        **source,
        "ts": at(second),
        "log_line": line if isinstance(line, str) else json.dumps(line),
        **overrides,
    }
