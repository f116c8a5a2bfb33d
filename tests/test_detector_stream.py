"""Tests for the streaming detector across micro-batches, restarts and failed writes."""

from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tellerwatch.names import (
    ALERT_TOPIC,
    DEAD_LETTER_SUFFIX,
    NOTIFICATION_TOPIC,
    POSITION_COLUMNS,
    TRANSACTION_TOPIC,
)
from tellerwatch.operators import dead_letters
from tellerwatch.plans import fraud, fraud_sql
from tests.builders import START
from tests.support import assert_same_rows, run_sql, values_of

START_MS = int(START.timestamp() * 1000)


def test_idle_expiry_bounds_state_without_changing_alerts(spark, data_root):
    data_dir = data_root / "sf0.01"
    alerts = fraud.velocity_idle_expiry_stream(spark, str(data_dir))
    assert_same_rows(
        alerts.drop("in_history"), run_sql(fraud_sql.VELOCITY_ALERTS_STREAM, data_dir)
    )
    assert set(values_of(alerts, "in_history")) == {False, True}
