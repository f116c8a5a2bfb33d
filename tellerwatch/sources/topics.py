"""Topics stored as Parquet tables of keyed records with partitions and offsets."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cached_property, reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerwatch.functions.expressions import first_match
from tellerwatch.functions.times import timestamp_literal, utc_day
from tellerwatch.names import DEAD_LETTER_SUFFIX, TOPIC_PARTITIONS
from tellerwatch.operators.numbering import with_bucket_row_index
from tellerwatch.sources import schemas
from tellerwatch.sources.files import HadoopPath
from tellerwatch.sources.scratch import scratch_scope
from tellerwatch.sources.tables import Table, new_label, empty_dataframe

DEFAULT_PARTITIONS = 3
TARGET_TOPIC_COLUMN = "target_topic"

_FOLDER_PREFIX = "topic-"
_END_OFFSETS = "_end_offsets.json"
_SMALL_BATCH_RECORDS = 1_000_000


class TopicTable(Table):
    """The records of one `topic`, partitioned by day.

    Each batch stores its end offsets, so they survive retention and can be read without a scan. An empty pointer file
    in `_newest` is named after the batch being committed and the previous batch. Renaming that file also detects
    concurrent writers.
    """

    def __init__(
        self, spark: SparkSession, path: str, topic: str, base: DataFrame | None
    ) -> None:
        super().__init__(spark, path, schemas.RECORD, base, day_of="record_ts")
        self.topic = topic
        self._pointers = self.folder.child("_newest")

    def labels_in_use(self) -> set[str]:
        """Return the labels to preserve, including the latest batch because it holds the end offsets."""
        return {*super().labels_in_use(), *self._newest(self._pointers.names())}

    def end_offsets(self) -> list[int]:
        """Return the next offset for each partition, or an empty list before the first batch."""
        latest_labels = self._newest(self._pointers.names())
        return (
            json.loads(self.batch(*latest_labels).child(_END_OFFSETS).read_text())
            if latest_labels
            else []
        )

    def append_records(
        self,
        records: DataFrame,
        label: str,
        old_offsets: list[int],
        new_offsets: list[int],
    ) -> None:
        """Commit `records` and the new end offsets. Fails if the current end offsets differ from `old_offsets`."""
        with self.draft() as staging_dir:
            self.write(records, staging_dir.path)
            staging_dir.child(_END_OFFSETS).write_text(json.dumps(new_offsets))
            pointers = self._pointers.names()
            if self.end_offsets() != old_offsets:
                raise RuntimeError(
                    f"another job wrote to {self.topic} meanwhile; run this one again"
                )
            pointer_name = "+".join(["to", label, *self._newest(pointers)])
            if not pointers:
                self._pointers.child(pointer_name).write_text("")
            elif pointers != [pointer_name]:
                self._pointers.child(*pointers).move_to(
                    self._pointers.child(pointer_name)
                )
            staging_dir.move_to(self.batch(label))

    def _newest(self, pointers: list[str]) -> list[str]:
        return [
            label
            for name in pointers
            for label in name.split("+")[1:]
            if self.has(label)
        ][:1]


class TopicStore:
    """A directory with one table per topic. Each topic supports one writer at a time.

    `archive` holds historical records that are stored externally: batch reads include them, and new
    offsets continue after theirs. `partitions` overrides the declared partition counts. A topic that is neither
    declared nor overridden keeps the partition count it was written with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        archive: DataFrame | None = None,
        partitions: Mapping[str, int] | None = None,
    ) -> None:
        self.spark = spark
        self.partitions = {**TOPIC_PARTITIONS, **(partitions or {})}
        self._path = path
        self._archive = archive

    def with_partitions(self, topic: str, num_partitions: int) -> TopicStore:
        """Return a store on the same directory with the partition count of `topic` overridden."""
        return TopicStore(
            self.spark,
            self._path,
            self._archive,
            {**self.partitions, topic: num_partitions},
        )

    def table(self, topic: str) -> TopicTable:
        """Return the table backing `topic`."""
        base = (
            None
            if self._archive is None
            else self._archive.where(F.col("topic") == topic)
        )
        return TopicTable(
            self.spark,
            f"{self._path}/{_FOLDER_PREFIX}{quote(topic, safe='')}",
            topic,
            base,
        )

    def names(self) -> set[str]:
        """Return the names of all topics that have ever held records."""
        return {*self._written_topics(), *(topic for topic, _ in self._archive_ends)}

    def read(self, topic: str, day_filter: Column | None = None) -> DataFrame:
        """Read the records of `topic`, optionally filtered by a predicate on `day`."""
        return self.table(topic).read(day_filter)

    def read_all(self) -> DataFrame:
        """Read the records of all topics. The archive is scanned once, regardless of how many topics extend it."""
        tables = {topic: self.table(topic) for topic in self._written_topics()}
        topics_with_base = [
            topic for topic, table in tables.items() if table.base() is not None
        ]
        archive = (
            empty_dataframe(self.spark, StructType.fromDDL(schemas.RECORD))
            if self._archive is None
            else self._archive
        )
        archived_df = archive.where(
            ~F.col("topic").isin(list(tables)) | F.col("topic").isin(topics_with_base)
        )
        topic_dfs = (
            table.read_files().select(*table.schema.names) for table in tables.values()
        )
        return reduce(DataFrame.unionByName, topic_dfs, archived_df)

    def read_stream(self, topic: str) -> DataFrame:
        """Stream a topic's existing and new records. Offsets in each partition increase across micro-batches."""
        return self.table(topic).read_stream()

    def append(
        self,
        topic: str,
        messages: DataFrame,
        order_by: Sequence[str],
        label: str | None = None,
        now: datetime | None = None,
    ) -> int:
        """Publish all `messages` to one topic using `send`, and return the number written."""
        if label and self.table(topic).has(label):
            return 0
        return self.send(
            messages.withColumn(TARGET_TOPIC_COLUMN, F.lit(topic)), order_by, label, now
        )[topic]

    def send(
        self,
        messages: DataFrame,
        order_by: Sequence[str],
        label: str | None = None,
        now: datetime | None = None,
    ) -> Counter[str | None]:
        """Publish each message to its `target_topic`, writing one batch per topic and dead-letter topics first.

        Messages have a `record_key` and a `payload`, and optionally `headers` and a `record_ts` (default `now`).
        They are hash-partitioned by key, or by the `order_by` columns if the key is null. Within a partition,
        contiguous offsets are assigned in ascending `order_by` order, using multiple tasks for large partitions.
        `messages` is evaluated more than once and must be deterministic.

        Returns the number of messages written to each topic, which is 0 where `label` already exists. Messages
        without a target topic are counted under None.
        """
        label = label or new_label()
        key_hash = F.when(
            F.col("record_key").isNull(), F.xxhash64(*order_by)
        ).otherwise(F.xxhash64("record_key"))
        sort_columns = {f"_order_{index}": name for index, name in enumerate(order_by)}
        partition_counts = self._partition_counts()
        num_partitions = first_match(
            (
                (F.col(TARGET_TOPIC_COLUMN) == topic, count)
                for topic, count in partition_counts.items()
            ),
            DEFAULT_PARTITIONS,
        )
        routed_df = messages.select(
            TARGET_TOPIC_COLUMN,
            F.pmod(key_hash, num_partitions).cast("int").alias("partition_no"),
            *(
                name
                for name in ("record_key", "payload", "record_ts", "headers")
                if name in messages.columns
            ),
            *(F.col(name).alias(alias) for alias, name in sort_columns.items()),
        )
        row_counts: dict[str | None, dict[int, int]] = defaultdict(dict)
        for topic, partition, row_count in (
            routed_df.groupBy(TARGET_TOPIC_COLUMN, "partition_no").count().collect()
        ):
            row_counts[topic][partition] = row_count

        sent_counts = Counter({None: sum(row_counts.pop(None, {}).values())})
        for topic in sorted(
            row_counts,
            key=lambda topic: (not topic.endswith(DEAD_LETTER_SUFFIX), topic),
        ):
            table = self.table(topic)
            if not table.has(label):
                partition_sizes = {
                    partition: row_counts[topic].get(partition, 0)
                    for partition in range(
                        partition_counts.get(topic, DEFAULT_PARTITIONS)
                    )
                }
                self._publish(
                    table,
                    routed_df.where(F.col(TARGET_TOPIC_COLUMN) == topic),
                    partition_sizes,
                    list(sort_columns),
                    label,
                    now,
                )
                sent_counts[topic] = sum(partition_sizes.values())
        return sent_counts

    @scratch_scope()
    def _publish(
        self,
        table: TopicTable,
        routed_df: DataFrame,
        partition_sizes: Mapping[int, int],
        order_by: Sequence[str],
        label: str,
        now: datetime | None,
    ) -> None:
        old_offsets = table.end_offsets()
        if len(old_offsets) > len(partition_sizes):
            raise ValueError(
                f"{table.topic} has {len(old_offsets)} partitions and cannot shrink to {len(partition_sizes)}"
            )
        new_partitions = range(len(old_offsets), len(partition_sizes))
        start_offsets = [
            *old_offsets,
            *(
                self._archive_ends.get((table.topic, partition), 0)
                for partition in new_partitions
            ),
        ]

        defaults = {
            "record_ts": F.timestamp_millis(F.unix_millis(timestamp_literal(now))),
            "headers": F.lit(None),
        }
        records = with_bucket_row_index(
            routed_df, "partition_no", partition_sizes, order_by, "_place"
        ).withColumns(
            {
                "topic": F.col(TARGET_TOPIC_COLUMN),
                "offset_no": F.lit(start_offsets).cast("array<long>")[
                    F.col("partition_no")
                ]
                + F.col("_place"),
                **{
                    name: value
                    for name, value in defaults.items()
                    if name not in routed_df.columns
                },
            }
        )
        # Rebalance small batches so tasks don't each write every day. In large batches, tasks cover short time ranges.
        if (
            sum(partition_sizes.values()) <= _SMALL_BATCH_RECORDS
            and "record_ts" in routed_df.columns
        ):
            records = records.withColumn("day", utc_day(F.col("record_ts"))).hint(
                "rebalance", "day"
            )
        table.append_records(
            records,
            label,
            old_offsets,
            [
                start + partition_sizes[partition]
                for partition, start in enumerate(start_offsets)
            ],
        )

    def _partition_counts(self) -> dict[str, int]:
        """Return the partition count of each topic that does not use the default."""
        undeclared = (
            topic for topic in self._written_topics() if topic not in self.partitions
        )
        counts = {
            **{topic: len(self.table(topic).end_offsets()) for topic in undeclared},
            **self.partitions,
        }
        return {
            topic: count
            for topic, count in counts.items()
            if count not in (0, DEFAULT_PARTITIONS)
        }

    @cached_property
    def _archive_ends(self) -> dict[tuple[str, int], int]:
        """The end offset of each archived topic partition, cached to avoid rescanning the archive."""
        if self._archive is None:
            return {}
        end_offsets_df = self._archive.groupBy("topic", "partition_no").agg(
            F.max("offset_no") + 1
        )
        return {
            (topic, partition): end_offset
            for topic, partition, end_offset in end_offsets_df.collect()
        }

    def _written_topics(self) -> list[str]:
        folders = HadoopPath(self.spark, self._path).names()
        return [
            unquote(name.removeprefix(_FOLDER_PREFIX))
            for name in folders
            if name.startswith(_FOLDER_PREFIX)
        ]
