"""Predefined queries: functions that take a SparkSession and a data directory and return a DataFrame.

A query that wraps a job runs it and returns its stored output. The job uses a temporary directory under
`spark.checkpoint.dir` that is removed when the application ends. To keep the output, call the job directly.

Each module has a matching `*_sql` module with equivalent DuckDB SQL. The tests compare their results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.plans import (
    accounts,
    alerts,
    fraud,
    load_tests,
    logs,
    monitoring,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (fraud, alerts, accounts, topics, monitoring, logs, load_tests)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
