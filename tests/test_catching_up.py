"""Tests for incremental backlog draining and poison message recovery. Malformed payloads are synthetic."""

import re
from dataclasses import replace
from unittest.mock import patch

import pytest

from tellerwatch.cli import main
from tellerwatch.names import (
    ALERT_TOPIC,
    DEAD_LETTER_SUFFIX,
    POSITION_COLUMNS,
    TRANSACTION_TOPIC,
)
from tellerwatch.plans import fraud, fraud_sql
from tellerwatch.sources.scratch import materialize
from tellerwatch.streaming.consumer import drain_backlog
from tests.support import assert_same_rows, run_sql


def list_files(directory):
    return sorted(directory.rglob("*"))


def test_drained_backlog_counts_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    report = fraud.backlog_drain_stream(spark, str(data_dir))
    assert_same_rows(
        report.drop("committed_offset"),
        run_sql(fraud_sql.DRAINED_BACKLOG_COUNTS, data_dir),
    )
