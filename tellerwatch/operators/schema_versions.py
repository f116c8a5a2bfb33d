"""Schema evolution: conform typed rows from older schema versions to the latest (target) schema.

A version may add fields with defaults and reorder fields. A source schema is incompatible if it lacks a field that has
no default (a renamed field counts as missing) or has a type mismatch: types are never coerced and renames are never
inferred. Field names are case-sensitive regardless of `spark.sql.caseSensitive`. Fields that are not in the target
schema are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tellerwatch.functions.expressions import first_match
from tellerwatch.sources.payloads import (
    CURRENT,
    DEFAULTED,
    MISSING_FIELD,
    WRONG_TYPE,
    is_well_formed,
)

Defaults = Mapping[str, object]

_EXACT_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def diff_schemas(
    source: DataType, target: DataType, defaults: Defaults, path: str = ""
) -> list[tuple[str, str]]:
    """Return (status, field path) for each `target` field that is missing or differs in `source`.

    Nullability is ignored. Nested struct fields, including those in array elements and map values, use dotted paths
    such as `outer.inner`, both in the result and in `defaults`.
    """
    if isinstance(source, StructType) and isinstance(target, StructType):
        diffs = []
        for field in target:
            field_path = _join_field_path(path, field.name)
            if field.name in source.names:
                diffs += diff_schemas(
                    source[field.name].dataType, field.dataType, defaults, field_path
                )
            else:
                diffs.append(
                    (DEFAULTED if field_path in defaults else MISSING_FIELD, field_path)
                )
        return diffs
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return diff_schemas(source.elementType, target.elementType, defaults, path)
    if (
        isinstance(source, MapType)
        and isinstance(target, MapType)
        and source.keyType == target.keyType
    ):
        return diff_schemas(source.valueType, target.valueType, defaults, path)
    return [] if source == target else [(WRONG_TYPE, path)]


def check_compatibility(
    source: StructType, target: StructType, defaults: Defaults
) -> tuple[str, str | None]:
    """Return the most severe `diff_schemas` status and, if incompatible, its alphabetically first field."""
    diffs = diff_schemas(source, target, defaults)
    for error_status in (MISSING_FIELD, WRONG_TYPE):
        if fields := [name for status, name in diffs if status == error_status]:
            return error_status, min(fields)
    return DEFAULTED if diffs else CURRENT, None


def conform_to_schema(
    df: DataFrame, target: StructType, defaults: Defaults, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Conform each row to the `target` schema and append `status`, `bad_field` and `stored_values`.

    All rows of an incompatible version are rejected, as is any row with a null in a top-level field that the target
    schema declares NOT NULL. Rejected rows keep their original values as JSON in `stored_values`; their data columns
    are set to null, except for `id_cols` with a compatible type. Supports batch and streaming DataFrames and requires
    no shuffle.
    """
    status, bad_field = check_compatibility(df.schema, target, defaults)
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    source_fields = {
        field.name: (positional_df[i], field.dataType)
        for i, field in enumerate(df.schema)
    }
    diffs = diff_schemas(df.schema, target, defaults)
    incompatible_cols = {
        name.partition(".")[0]
        for diff_status, name in diffs
        if diff_status != DEFAULTED
    }
    values = _fields(
        source_fields,
        StructType([field for field in target if field.name not in incompatible_cols]),
        defaults,
        "",
    )

    if bad_field:
        row_status, row_bad_field = F.lit(status), F.lit(bad_field)
    else:
        required_cols = sorted(field.name for field in target if not field.nullable)
        row_bad_field = first_match(
            (values[name].isNull(), name) for name in required_cols
        ).cast("string")
        row_status = F.when(row_bad_field.isNull(), status).otherwise(MISSING_FIELD)

    def build_output_column(name: str) -> Column:
        value = values.get(name, F.lit(None))
        return value if name in id_cols else F.when(row_bad_field.isNull(), value)

    source_json = F.to_json(
        F.struct(*(value.alias(name) for name, (value, _) in source_fields.items())),
        _EXACT_JSON,
    )
    return positional_df.select(
        *(
            build_output_column(field.name).cast(field.dataType).alias(field.name)
            for field in target.toNullable()
        ),
        row_status.alias("status"),
        row_bad_field.alias("bad_field"),
        F.when(row_bad_field.isNotNull(), source_json).alias("stored_values"),
    )


def conform_versions(
    versions: Mapping[str, DataFrame],
    target: StructType,
    defaults: Defaults,
    id_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Apply `conform_to_schema` to each named table and return (accepted, rejected) rows tagged with their `source`."""
    if conflicts := {"source", "status", "bad_field", "stored_values"} & {
        name.lower() for name in target.names
    }:
        raise ValueError(
            f"rename the fields {sorted(conflicts)}; the result needs these names"
        )
    conformed_dfs = {
        name: conform_to_schema(df, target, defaults, id_cols)
        for name, df in versions.items()
    }
    union_df = reduce(
        DataFrame.unionByName,
        (df.withColumn("source", F.lit(name)) for name, df in conformed_dfs.items()),
    )
    rejected_df = union_df.where(~is_well_formed()).select(
        *id_cols, "source", "status", "bad_field", "stored_values"
    )
    return (
        union_df.where(is_well_formed()).drop("bad_field", "stored_values"),
        rejected_df,
    )


def _fields(
    source_fields: Mapping[str, tuple[Column, DataType]],
    target: StructType,
    defaults: Defaults,
    path: str,
) -> dict[str, Column]:
    def resolve_field(name: str, target_type: DataType) -> Column:
        if name not in source_fields:
            return F.lit(defaults[_join_field_path(path, name)]).cast(target_type)
        return _conform_value(
            *source_fields[name], target_type, defaults, _join_field_path(path, name)
        )

    return {
        field.name: resolve_field(field.name, field.dataType)
        for field in target.toNullable()
    }


def _conform_value(
    value: Column, source: DataType, target: DataType, defaults: Defaults, path: str
) -> Column:
    """Recursively reorder a compatible value's struct fields to match `target`, filling missing ones with defaults."""
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(target, ArrayType):
        return F.transform(
            value,
            lambda item: _conform_value(
                item, source.elementType, target.elementType, defaults, path
            ),
        )
    if isinstance(target, MapType):
        value_types = source.valueType, target.valueType
        return F.transform_values(
            value, lambda _, item: _conform_value(item, *value_types, defaults, path)
        )
    fields = _fields(
        {field.name: (value[field.name], field.dataType) for field in source},
        target,
        defaults,
        path,
    )
    return F.when(
        value.isNotNull(),
        F.struct(*(column.alias(name) for name, column in fields.items())),
    )


def _join_field_path(path: str, name: str) -> str:
    return f"{path}.{name}" if path else name
