"""CSV, text and JDBC exports for users and downstream systems."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tellerwatch.functions.json_text import to_sorted_json

CSV_NULL = "NA"

_CSV_FORMAT = {
    "header": "true",
    "nullValue": CSV_NULL,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "timeZone": "UTC",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory with a header, second-precision ISO 8601 UTC timestamps and NA for null."""
    df.write.options(**_CSV_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read `write_csv` output, failing if a header or value does not match `schema`."""
    strict_options = {"mode": "FAILFAST", "enforceSchema": "false", "multiLine": "true"}
    return spark.read.schema(schema).options(**_CSV_FORMAT, **strict_options).csv(path)


def write_text(
    df: DataFrame,
    path: str,
    text_column: str,
    folders: Sequence[str],
    order: Sequence[str],
) -> None:
    """Write `text_column` as text to a new directory, partitioned by the `folders` columns and sorted by `order`.

    Partition values are URL-encoded so that directory names are plain ASCII on every file system.
    """
    encoded_df = df.withColumns({name: F.url_encode(name) for name in folders})
    # File count dominates the write cost, so set the partition count to stop AQE from coalescing small partitions.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    sorted_df = encoded_df.repartition(num_partitions, *folders).sortWithinPartitions(
        *folders, *order
    )
    sorted_df.select(*folders, text_column).write.partitionBy(*folders).text(path)


def to_database_rows(df: DataFrame) -> DataFrame:
    """Serialize map columns to JSON strings for storage in a relational table."""
    map_columns = [
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    ]
    return df.withColumns({name: to_sorted_json(F.col(name)) for name in map_columns})


def append_to_database(
    df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None
) -> None:
    """Append `df` to a table over JDBC. Validate it with `operators.constraints` first."""
    to_database_rows(df).write.format("jdbc").options(
        url=url, dbtable=table, **(options or {})
    ).mode("append").save()
