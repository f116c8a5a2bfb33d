"""Tests for conforming typed tables with different schema versions to the latest schema."""

import json
from decimal import Decimal

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerwatch.jobs.archives import merge_archives
from tellerwatch.operators.schema_versions import (
    check_compatibility,
    conform_to_schema,
    conform_versions,
)
from tellerwatch.sources import schemas
from tests.builders import transaction
from tests.support import make_dataframe, rows_of

LATEST_SCHEMA = "id int NOT NULL, amount decimal(14,2), region string, legs array<struct<a: int, b: int>>"
DEFAULTS = {"region": "unknown", "legs": None, "legs.b": 7}


@pytest.fixture
def newest(spark):
    return StructType.fromDDL(LATEST_SCHEMA)


@pytest.mark.parametrize(
    ("stored", "verdict"),
    [
        (
            "legs array<struct<b: int, a: int>>, region string, amount decimal(14,2), id int",
            ("CURRENT", None),
        ),
        ("id int, amount decimal(14,2), dropped_later string", ("DEFAULTED", None)),
        (
            "id int, amount decimal(14,2), region string, legs array<struct<a: int>>",
            ("DEFAULTED", None),
        ),
        ("id int, total decimal(14,2)", ("MISSING_FIELD", "amount")),
        ("id string, Amount decimal(14,2)", ("MISSING_FIELD", "amount")),
        (
            "id int, amount decimal(14,2), legs array<struct<b: int>>",
            ("MISSING_FIELD", "legs.a"),
        ),
        ("id bigint, amount decimal(12,2)", ("WRONG_TYPE", "amount")),
        ("id int, amount decimal(14,2), region int", ("WRONG_TYPE", "region")),
        (
            "id int, amount decimal(14,2), legs array<struct<a: string>>",
            ("WRONG_TYPE", "legs.a"),
        ),
        ("id int, amount decimal(14,2), legs struct<a: int>", ("WRONG_TYPE", "legs")),
    ],
)
def test_check_compatibility_compares_field_names_and_types(newest, stored, verdict):
    assert check_compatibility(StructType.fromDDL(stored), newest, DEFAULTS) == verdict


def test_conform_to_schema_defaults_missing_fields_at_any_depth_and_preserves_nulls(
    spark, newest
):
    rows = [
        {"id": 1, "legs": [{"x": 0, "a": 2}, None]},
        {"id": 2, "region": "north"},
        {"region": "south"},
    ]
    df = make_dataframe(
        spark,
        "legs array<struct<x: int, a: int>>, region string, amount decimal(14,2), id int",
        rows,
    )
    assert rows_of(
        conform_to_schema(df, newest, DEFAULTS),
        "id",
        "region",
        "legs",
        "status",
        "bad_field",
    ) == [
        (None, None, None, "MISSING_FIELD", "id"),
        (1, None, [{"a": 2, "b": 7}, None], "DEFAULTED", None),
        (2, "north", None, "DEFAULTED", None),
    ]


def test_accepted_rows_plan_does_not_scan_incompatible_versions(
    spark, newest, tmp_path, capsys
):
    for name, dtype in {"good": "decimal(14,2)", "bad": "string"}.items():
        spark.range(3).selectExpr(
            "int(id)", f"CAST(id AS {dtype}) AS amount"
        ).write.parquet(f"{tmp_path}/{name}")
    versions = {
        name: spark.read.parquet(f"{tmp_path}/{name}") for name in ("good", "bad")
    }
    conform_versions(versions, newest, DEFAULTS)[0].explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)


def test_merge_archives_writes_each_row_once_to_merged_table_or_quarantine(
    spark, tmp_path
):
    def make_transaction_df(offset):
        return make_dataframe(
            spark,
            schemas.TRANSACTION_RECORD,
            [transaction(offset, 0.123, "12.50", currency=" usd")],
        )

    versions = {
        "old": make_transaction_df(0).drop("metadata"),
        "new": make_transaction_df(1).withColumn("geo_region", F.lit("north")),
        "retyped": make_transaction_df(2).withColumn("amount", F.lit("12,50")),
        "empty": make_transaction_df(3).limit(0),
    }
    for name, df in versions.items():
        df.write.parquet(f"{tmp_path}/{name}")
    for _ in range(2):
        _, quarantine_df = merge_archives(
            spark, {name: f"{tmp_path}/{name}" for name in versions}, f"{tmp_path}/out"
        )
    assert rows_of(
        ds.dataset(tmp_path / "out/merged").to_table(),
        "source",
        "amount",
        "currency",
        "geo_region",
    ) == [
        ("new", Decimal("12.50"), " usd", "north"),
        ("old", Decimal("12.50"), " usd", "unknown"),
    ]
    ((*reason, stored_json),) = rows_of(
        quarantine_df, "offset_no", "source", "status", "bad_field", "stored_values"
    )
    assert reason == [2, "retyped", "WRONG_TYPE", "amount"]
    assert (
        json.loads(stored_json).items()
        >= {"amount": "12,50", "event_time": "2025-03-09T02:00:00.123000Z"}.items()
    )
