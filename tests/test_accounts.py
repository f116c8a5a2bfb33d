"""Tests for account seeding, validation and change data capture."""

import hashlib
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tellerwatch.jobs.accounts import (
    capture_changes,
    load_checked_accounts,
    seed_accounts,
)
from tellerwatch.operators import change_feed, traffic
from tellerwatch.sources import schemas
from tellerwatch.sources.tables import Table
from tests.builders import START, account, at, delivery, uid
from tests.support import assert_same_rows, make_dataframe, rows_of, values_of


@pytest.fixture
def accounts(spark):
    return lambda *rows: make_dataframe(spark, schemas.ACCOUNT, rows)


def test_pool_ids_are_version_3_uuids_and_indexes_wrap(spark):
    expected = [
        str(uuid.UUID(bytes=hashlib.md5(b"account-%d" % n).digest(), version=3))
        for n in range(200)
    ]
    pool = rows_of(traffic.build_account_pool(spark, 200), "balance", "account_id")
    assert pool == [
        (Decimal(1000 + 137 * n) / 100, account_id)
        for n, account_id in enumerate(expected)
    ]
    wrapped = spark.range(1).select(
        *(traffic.pool_account_id(F.lit(index), 200) for index in (7, 207, -193))
    )
    assert set(wrapped.first()) == {expected[7]}


def test_seeding_preserves_existing_accounts_and_is_idempotent(
    spark, accounts, tmp_path
):
    frozen = account(
        0,
        account_id=traffic.build_account_pool(spark, 1).first().account_id,
        status="FROZEN",
    )
    table = Table(spark, str(tmp_path), schemas.ACCOUNT, base=accounts(frozen))
    assert [seed_accounts(table, 3).count() for _ in range(2)] == [2, 0]
    assert values_of(table.read(), "status") == ["ACTIVE", "ACTIVE", "FROZEN"]


def test_change_capture_tracks_each_extract_and_is_idempotent(accounts, tmp_path):
    snapshot = accounts(account(1), account(2), account(3), account(4))
    valid = [account(1), account(2, status=None), account(5)]
    invalid = [
        account(4, status="FROZEN"),
        account(4, status="CLOSED"),
        account(6, account_id=None),
    ]
    snapshot_reads = [(0, "r", uid(n)) for n in (1, 2, 3, 4)]
    changes = [(1, "c", uid(5)), (1, "d", uid(3)), (1, "u", uid(2))]
    for _ in range(2):
        feed, quarantine = capture_changes(
            snapshot, accounts(*valid, *valid, *invalid), str(tmp_path)
        )
        assert rows_of(feed, "seq", "op", "account_id") == snapshot_reads + changes
        assert_same_rows(quarantine, accounts(*invalid))
    latest = accounts(account(3), account(4, status="CLOSED"))
    feed, _ = capture_changes(snapshot, latest, str(tmp_path))
    assert_same_rows(change_feed.compact(feed).select(latest.columns), latest)
    assert change_feed.audit(feed, snapshot).isEmpty()


def test_loads_valid_rows_and_quarantines_invalid_rows_with_reasons(accounts, tmp_path):
    extract = accounts(
        account(1),
        account(2),
        account(2),
        account(3, balance=Decimal(-1), status="é" * 17),
    )
    loaded, quarantine = load_checked_accounts(extract, str(tmp_path))
    assert_same_rows(loaded, accounts(account(1)))
    reasons = values_of(quarantine.select("violations.violation"), "violation")
    assert reasons == [["NEGATIVE", "ENUM", "LENGTH"], ["PRIMARY_KEY"], ["PRIMARY_KEY"]]


def test_as_of_join_uses_highest_seq_at_or_before_detection_time(
    spark, accounts, any_group_limit
):
    def make_change(seq, second, op, customer_id):
        row = {
            "customer_id": customer_id,
            "balance": Decimal(0),
            "status": "ACTIVE",
            "updated_at": START,
        }
        return {
            "account_id": uid(1),
            "seq": seq,
            "op": op,
            "after_row": row,
            "changed_at": at(second),
        }

    feed = [
        make_change(2, 10, "u", "b"),
        make_change(1, 20, "u", "stale"),
        make_change(3, 30, "d", "gone"),
        make_change(4, 40, "c", "c"),
    ]
    alerts = [
        delivery(n, n, detected_at=at(second))
        for n, second in enumerate([9, 10, 25, 30, 40])
    ]
    result = change_feed.join_holders_as_of(
        make_dataframe(
            spark, schemas.ALERT_DELIVERY, [*alerts, delivery(9, 9, holder=7)]
        ),
        make_dataframe(spark, schemas.ACCOUNT_CHANGE, feed * 2),
        accounts(account(1, customer_id="a")),
    )
    assert [
        row[1:]
        for row in rows_of(
            result, "alert_id", "existed", "customer_then", "holder_changed"
        )
    ] == [
        (True, "a", True),
        (True, "b", True),
        (True, "b", True),
        (False, None, False),
        (True, "c", False),
        (False, None, False),
    ]
