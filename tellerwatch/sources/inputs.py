"""Readers for input tables, each stored as a `NAME.parquet` file or directory under the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerwatch.sources.files import HadoopPath
from tellerwatch.sources.schemas import INPUT_TABLES


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in `data_dir`."""
    return HadoopPath(spark, f"{data_dir}/{name}.parquet").exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files.

    `max_files` splits a backlog into several micro-batches. File order is not guaranteed, so leave it unset
    for the jobs that depend on arrival order: the detector and the notifier.
    """
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
