"""Arrow-based helpers for processing documents inside Spark tasks with a small memory footprint."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, starmap
from operator import length_hint
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_IMPORT_ROOT = str(Path(__file__).absolute().parents[2])


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over `df`, passing each row's values as positional arguments."""
    return map_partitions(
        df, lambda partition: chain.from_iterable(starmap(func, partition)), schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    row_size: Callable[[tuple], int] | None = None,
) -> DataFrame:
    """Apply `func` to each partition's iterator of tuples and return the tuples it yields as a DataFrame.

    Rows are transferred as Arrow batches and deserialised about 1 MB at a time. Pass `row_size` to estimate the size
    in bytes of output rows whose data is mostly nested in lists.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(func(_batches_to_rows(batches)), arrow_schema, row_size)

    return map_batches(df, process_partition, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call `mapInArrow` with a function that depends on this package.

    On a cluster, the package must be installed or shipped with the job. In local mode, its import root is added to
    the workers' `PYTHONPATH`.
    """
    sc = df.sparkSession.sparkContext
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and _IMPORT_ROOT not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, _IMPORT_ROOT])
    return df.mapInArrow(func, schema)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` into non-empty slices of about 1 MB."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1))
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, batch.num_rows, rows_per_slice)
        )


def rows_to_batches(
    rows: Iterable[tuple],
    schema: pa.Schema,
    row_size: Callable[[tuple], int] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Buffer `rows` into Arrow record batches of about 1 MB."""
    buffer = []
    buffer_bytes = 0
    row_size = row_size or _estimate_row_size
    for row in rows:
        buffer.append(row)
        buffer_bytes += _ROW_OVERHEAD_BYTES + row_size(row)
        if buffer_bytes >= _SLICE_BYTES:
            yield _to_record_batch(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer, schema)


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _estimate_row_size(row: tuple) -> int:
    return sum(map(length_hint, row))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), schema.types, strict=True)
    return pa.record_batch(
        [pa.array(values, data_type) for values, data_type in columns], schema=schema
    )
