"""In-memory size estimates for values, independent of on-disk compression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_SLOT_BYTES = 8


def row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in bytes by summing `decoded_bytes` over all columns."""
    return sum(
        (decoded_bytes(df[i], field.dataType) for i, field in enumerate(df.schema)),
        F.lit(0),
    )


def decoded_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of `value` in a Spark row: a fixed-width slot plus any variable-length data."""
    slot_bytes = F.lit(_SLOT_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (decoded_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        total_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, element: acc + decoded_bytes(element, data_type.elementType),
        )
        return F.coalesce(total_bytes, slot_bytes)
    if isinstance(data_type, MapType):
        key_bytes = decoded_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + decoded_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    return slot_bytes
