"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.functions.sizes import row_bytes
from tellerwatch.sources.files import NO_SUCCESS_MARKER_OPTIONS, TemporaryFolder

BROADCAST_LIMIT_SETTING = "spark.tellerwatch.maxBroadcastRows"

_DEFAULT_BROADCAST_ROWS = 200_000
_MAX_BROADCAST_BYTES = 16 * 1024 * 1024
_ONE_MACHINE = re.compile(r"local(\[.*\])?")

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _ONE_MACHINE.fullmatch(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Return a new shared directory, deleted when the enclosing `scratch_scope` (or else the application) exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), f"tellerwatch-{purpose}")
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block or decorated function."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to shared storage."""
    folder = scratch_folder(df.sparkSession, "stage")
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).mode("append").parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize `df` for a join whose other side may have a skewed join key.

    A small result is broadcast to avoid shuffling the large side. A larger one is joined as a
    plain scan, which lets adaptive query execution (AQE) split skewed partitions. AQE cannot
    do that when an aggregation feeds the join directly.
    """
    return broadcast_if_small(materialize(df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` is small, or a sort-merge join otherwise. `df` should be cheap to compute twice.

    The merge hint is needed because Spark picks a strategy from file sizes, which underestimate repetitive data.
    """
    return F.broadcast(df) if is_broadcastable(df) else df.hint("merge")


def prefilter_by_batch(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Prefilter a large `stored_df` before a join, using a broadcast semi-join on the columns of `batch_df`.

    A small batch then costs a table scan instead of a full shuffle. If the keys are too large to broadcast,
    `stored_df` is returned unfiltered.
    """
    keys = batch_df.distinct()
    return (
        stored_df.join(F.broadcast(keys), batch_df.columns, "left_semi")
        if is_broadcastable(keys)
        else stored_df
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the row count and in-memory size of `df` allow a broadcast. Triggers one Spark job."""
    return fits_broadcast(df.sparkSession, *measure_size(df))


def measure_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count of `df` and its decoded size in bytes."""
    row_count, size_bytes = df.agg(F.count("*"), F.sum(row_bytes(df))).first()
    return row_count, size_bytes or 0


def fits_broadcast(spark: SparkSession, row_count: int, size_bytes: int) -> bool:
    """Return whether a row count and total decoded size are within the broadcast limits."""
    max_rows = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )
    return row_count <= max_rows and size_bytes <= _MAX_BROADCAST_BYTES
