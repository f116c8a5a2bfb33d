"""Plain Parquet tables with atomic, idempotent batch writes.

Spark writes each batch to a hidden staging directory, and a single rename commits it as `batch=LABEL`. Readers never
see a partial batch, and any Parquet reader can open the table directory. Like streaming checkpoints, this requires a
file system with atomic renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerwatch.functions.times import utc_day
from tellerwatch.sources.files import (
    NO_SUCCESS_MARKER_OPTIONS,
    HadoopPath,
    TemporaryFolder,
)

# The label of the batch that replaces a table's external base, and the directory that exists during a table rewrite.
BASE_LABEL = "base"
SWAP_FOLDER = "_swapping"

_LABEL = re.compile(r"[\w.-]+", re.ASCII)
_BATCH_PREFIX = "batch="


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.read.schema(schema).parquet().limit(0)


def new_label() -> str:
    """Generate a unique batch label for a write that is never retried."""
    return str(uuid.uuid4())


class Table:
    """A Parquet table that is appended to in atomic batches.

    Each batch has a label, such as a micro-batch ID; appending with an existing label is a no-op. `base` holds the
    table's initial rows, which are stored externally. If `day_of` names a column, each batch is partitioned by that
    column's UTC `day`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        base: DataFrame | None = None,
        *,
        day_of: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.folder = HadoopPath(spark, path)
        self._base = base
        self.day_of = day_of

    def batch(self, label: str) -> HadoopPath:
        """Validate `label` and return its batch directory."""
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, dots, dashes and underscores: {label!r}"
            )
        return self.folder.child(_BATCH_PREFIX + label)

    def has(self, label: str) -> bool:
        """Return whether the batch with this label has been committed."""
        return self.batch(label).exists()

    def labels(self) -> list[str]:
        """List all batch labels. Appends do not require this directory listing."""
        return [
            name.removeprefix(_BATCH_PREFIX)
            for name in self.folder.names()
            if name.startswith(_BATCH_PREFIX)
        ]

    def labels_in_use(self) -> set[str]:
        """Return the batch labels that must be preserved when the table is rewritten."""
        return {BASE_LABEL}

    def base(self) -> DataFrame | None:
        """Return the base rows that are still stored externally, if any."""
        return (
            None
            if self._base is None or self.has(BASE_LABEL)
            else self._base.select(*self.schema.names)
        )

    def read(self, day_filter: Column | None = None) -> DataFrame:
        """Read a snapshot of the table. An optional predicate on `day` prunes partitions.

        Spark treats two scans of the same directory as identical, so a query plan must not mix different snapshots.
        """
        df, base_df = self.read_files(), self.base()
        if day_filter is not None:
            df = df.where(day_filter)
            base_df = (
                None if base_df is None else self._with_day(base_df).where(day_filter)
            )
        df = df.select(*self.schema.names)
        return df if base_df is None else base_df.select(*self.schema.names).union(df)

    def read_files(self) -> DataFrame:
        """Read the committed rows, including the partition columns `batch` and, if configured, `day`."""
        read_schema = StructType(list(self.schema)).add("batch", "string")
        read_schema = read_schema.add("day", "date") if self.day_of else read_schema
        if not self._is_readable():
            return empty_dataframe(self.spark, read_schema)
        return self.spark.read.schema(read_schema).parquet(self.folder.path)

    def read_batches(self, *labels: str) -> DataFrame:
        """Read the batches with the given labels."""
        if not labels:
            return empty_dataframe(self.spark, self.schema)
        paths = (self.batch(label).path for label in labels)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read_stream(self) -> DataFrame:
        """Stream existing and newly committed rows. A batch is never split across micro-batches."""
        pattern = f"{self.folder.path}/{_BATCH_PREFIX}*"
        return self.spark.readStream.schema(self.schema).parquet(
            pattern, recursiveFileLookup=True
        )

    def append(self, df: DataFrame, label: str | None = None) -> str:
        """Commit `df` as one batch unless the label already exists, and return the label."""
        label = label or new_label()
        if not self.has(label):
            with self.draft() as staging_dir:
                self.write(df, staging_dir.path)
                staging_dir.move_to(self.batch(label))
        return label

    @contextmanager
    def draft(self) -> Iterator[TemporaryFolder]:
        """Yield a staging directory hidden from readers. It is deleted on exit unless it was committed."""
        staging_dir = TemporaryFolder(
            self.spark, f"{self.folder.path}/_staging", "draft"
        )
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` to a staging directory using the table's schema and partitioning."""
        writer = self._with_day(self._conformed(df)).write.options(
            **NO_SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(path, mode="append", partitionBy=["day"] if self.day_of else [])

    def _is_readable(self) -> bool:
        if self.folder.child(SWAP_FOLDER).exists():
            raise RuntimeError(
                f"{self.folder.path} is being rewritten; if that job has stopped, run it again"
            )
        return self.folder.exists()

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
                for field in self.schema
            )
        )

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn("day", utc_day(F.col(self.day_of))) if self.day_of else df


class Outbox(Table):
    """A table whose batches must each be forwarded exactly once, for example to a topic.

    The downstream write should reuse the batch label, so retrying after a crash before `mark_forwarded` is idempotent.
    The marker is stored in the outbox because the target loses a label when that batch expires.
    """

    def append(self, df: DataFrame, label: str | None = None) -> str:
        """Append a batch as in `Table.append`. It becomes pending as soon as it is committed."""
        label = label or new_label()
        if not self.has(label) and not self._mark(label).exists():
            self._mark(label).write_text("")
        return super().append(df, label)

    def pending(self) -> list[str]:
        """Return the labels of batches that have not been forwarded, oldest first."""
        committed_labels = filter(self.has, self.folder.child("_pending").names())
        return sorted(
            committed_labels, key=lambda label: self._mark(label).modified_ms()
        )

    def mark_forwarded(self, label: str) -> None:
        """Mark a `pending` batch as forwarded."""
        self._mark(label).move_to(self.batch(label).child("_forwarded"))

    def labels_in_use(self) -> set[str]:
        """Return the labels to preserve, including pending batches so they can still be forwarded."""
        return {*super().labels_in_use(), *self.pending()}

    def _mark(self, label: str) -> HadoopPath:
        return self.folder.child(f"_pending/{label}")
