"""Hash-bucketed tables for lookups by key."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.session import get_fixed_partition_count
from tellerwatch.sources.files import NO_SUCCESS_MARKER_OPTIONS, HadoopPath
from tellerwatch.sources.tables import Table, empty_dataframe

MAX_LITERAL_KEYS = 256

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}
_MAX_HASHED_KEYS_PER_BUCKET = 2_000_000


class BucketedTable(Table):
    """A table bucketed and sorted by `key`, so that key lookups never shuffle it.

    The first write fixes the bucket count using `get_fixed_partition_count`. Spark reads bucketing metadata from the
    catalog, so the directory is registered as an external table, whose files the catalog does not manage.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        super().__init__(spark, path, schema)
        self._key = key
        self._noted_buckets = self.folder.child("_buckets")

    def read_matching(
        self, lookup_df: DataFrame, key_count: int | None = None
    ) -> DataFrame:
        """Return the rows whose key appears in `lookup_df`. Pass its row count as `key_count` if known.

        Small key sets become an IN filter, which prunes buckets and, since the files are sorted, Parquet pages.
        Larger sets are repartitioned to match the buckets and semi-joined, with each task scanning one bucket.
        """
        if not self._is_readable() or not self._noted_buckets.exists():
            return empty_dataframe(self.spark, self.schema)
        keys = lookup_df.select(self._key)
        key_count = keys.count() if key_count is None else key_count
        if key_count <= MAX_LITERAL_KEYS:
            return self._registered().where(build_key_filter(keys))
        join_strategy = (
            "shuffle_hash"
            if key_count <= self._buckets * _MAX_HASHED_KEYS_PER_BUCKET
            else "merge"
        )
        partitioned_keys = (
            keys.distinct().repartition(self._buckets, self._key).hint(join_strategy)
        )
        return (
            self._registered()
            .join(partitioned_keys, self._key, "left_semi")
            .select(*self.schema.names)
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` to a staging directory, with one file per non-empty bucket."""
        writer = (
            self._conformed(df)
            .repartition(self._buckets, self._key)
            .write.options(**NO_SUCCESS_MARKER_OPTIONS)
        )
        try:
            bucketed_writer = (
                writer.options(**_SMALL_PAGE_OPTIONS)
                .bucketBy(self._buckets, self._key)
                .sortBy(self._key)
            )
            bucketed_writer.saveAsTable(
                _catalog_name(path),
                "parquet",
                path=HadoopPath(self.spark, path).absolute(),
            )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {_catalog_name(path)}")

    @cached_property
    def _buckets(self) -> int:
        if not self._noted_buckets.exists():
            self._noted_buckets.publish_text(str(get_fixed_partition_count(self.spark)))
        return int(self._noted_buckets.read_text())

    def _registered(self) -> DataFrame:
        location = self.folder.absolute()
        name = f"{_catalog_name(location)}_{self._buckets}"
        escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true)
            CLUSTERED BY ({self._key}) SORTED BY ({self._key}) INTO {self._buckets} BUCKETS LOCATION '{escaped_path}'
        """)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)


def build_key_filter(keys: DataFrame) -> Column:
    """Build a pushdown IN filter from `keys`, which must have one column and at most `MAX_LITERAL_KEYS` rows."""
    return F.col(*keys.columns).isin([key for (key,) in keys.collect()])


def _catalog_name(path: str) -> str:
    return f"tellerwatch_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
