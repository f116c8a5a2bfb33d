"""Helpers for building and comparing rows."""

from __future__ import annotations

import importlib
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerwatch.plans import catalog
from tellerwatch.sources.files import HadoopPath
from tellerwatch.sources.schemas import INPUT_TABLES


def arrow_table(schema: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema. Missing keys become nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def add_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping[str, Any]] | pa.Table
) -> None:
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else arrow_table(INPUT_TABLES[table_name], rows)
    )
    pq.write_table(table, table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def result_sql(name: str) -> str | None:
    """Return the reference DuckDB SQL for a catalog query's full result, or None if it has none."""
    return getattr(
        importlib.import_module(f"{catalog()[name].__module__}_sql"), name.upper(), None
    )


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run DuckDB SQL over the input tables that exist in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = data_dir / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, nulls first, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [
        [_plain(value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    ]
    return sorted(zip(*values, strict=True), key=_sort_key)


def values_of(result: DataFrame | pa.Table, column: str) -> list:
    return [value for (value,) in rows_of(result, column)]


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.columns == expected.schema.names
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def shuffle_and_split(table: pa.Table, num_splits: int) -> list[pa.Table]:
    """Shuffle the rows with a fixed seed and split them into `num_splits` tables."""
    permutation = np.random.default_rng(7).permutation(table.num_rows)
    return [table.take(indices) for indices in np.array_split(permutation, num_splits)]


@contextmanager
def failing_writes(path_fragment: str, times: float = math.inf) -> Iterator[list[str]]:
    """Fail up to `times` batch commits to paths containing `path_fragment`, after the files are written."""
    failed_paths: list[str] = []
    original_move_to = HadoopPath.move_to

    def fail_or_move(source: HadoopPath, target: HadoopPath) -> None:
        if path_fragment in target.path and len(failed_paths) < times:
            failed_paths.append(target.path)
            raise OSError("storage is unavailable")
        original_move_to(source, target)

    with mock.patch.object(HadoopPath, "move_to", fail_or_move):
        yield failed_paths


def uncommit_last_batch(checkpoint: Path) -> None:
    """Delete the latest commit log entry to simulate a crash between a micro-batch's last write and its commit."""
    last_batch_id = max(
        int(file.name)
        for file in (checkpoint / "commits").iterdir()
        if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def _plain(value: Any) -> Any:
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _is_close(actual: Any, wanted: Any) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted and type(actual) is type(wanted)
