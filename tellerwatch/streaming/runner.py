"""Shared streaming utilities: triggers, state store settings, labelled micro-batches and retries."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tellerwatch.session import get_fixed_partition_count, session_settings
from tellerwatch.sources.files import HadoopPath
from tellerwatch.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Use RocksDB because Spark's default state store keeps streaming state on the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, Spark's default checkpoint file manager spawns several processes per rename.
# A plain file system rename is equally atomic.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def start_writer(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that processes all available data and stops, or triggers every `interval` if given."""
    writer = writer.option("checkpointLocation", checkpoint)
    settings = {
        **_ROCKSDB_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": get_fixed_partition_count(spark),
    }
    is_local = HadoopPath(spark, checkpoint).absolute().startswith("file:")
    with session_settings(
        spark, settings | _LOCAL_CHECKPOINT_SETTINGS if is_local else settings
    ):
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Call `handler(batch_df, batch_label)` for each micro-batch. Offsets and state advance only after it returns.

    The batch label is an idempotency key: it is stable when a batch is replayed after a crash and otherwise unique,
    even across checkpoints, so writes that use it happen exactly once. For a stateful stream, `handler` must evaluate
    its batch exactly once, because that evaluation saves the state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            HadoopPath(batch_df.sparkSession, checkpoint).child("metadata").read_text()
        )["id"]
        with scratch_scope():
            handler(batch_df, f"{query_id}-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start_writer(
        stream_df.sparkSession,
        writer.queryName(name) if name else writer,
        checkpoint,
        interval,
    )


def parse_batch_number(batch_label: str) -> int:
    """Return the zero-based micro-batch number from a label created by `start_foreach_batch`."""
    return int(batch_label.rpartition("-")[2])


def start_periodic_action(
    spark: SparkSession, action: Callable[[], object], checkpoint: str, interval: str
) -> StreamingQuery:
    """Call `action` every `interval` from a streaming query that can be monitored and stopped like any other."""
    rate_df = spark.readStream.format("rate").option("numPartitions", 1).load()
    return start_foreach_batch(
        rate_df, lambda batch_df, batch_label: action(), checkpoint, interval
    )


def with_retries(
    action: Callable[[], Result], max_retries: int, delay_seconds: float
) -> Result:
    """Run an idempotent `action`, retrying up to `max_retries` times before propagating the exception."""
    for _ in range(max_retries):
        try:
            return action()
        except Exception:
            log.warning(
                "a write failed; trying again in %s s", delay_seconds, exc_info=True
            )
            time.sleep(delay_seconds)
    return action()
