"""Schemas, encoding and validation for the JSON payloads of the three event types.

One failing expression would fail the whole task, so validation errors are returned as column values, not raised.

Most payloads are *plain*: compact JSON with the declared fields in schema order, as `encode` writes them.
These take a fast path and are validated by a single regex. The rest are validated field by field, which is
several times more expensive.

Most plain payloads are also *literal*: ASCII without escapes, with small maps and no key repeated anywhere. Readers
that need only a few fields extract them directly from the text; see `decode_selected_columns`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch import names
from tellerwatch.functions.expressions import any_of, evaluate_once, first_match, let
from tellerwatch.functions.ids import UUID_PATTERN
from tellerwatch.functions.json_text import (
    NUMBER_TAG,
    STRING_TAG,
    parse_json_fields,
    long_key_aliases,
    add_type_tags,
    strip_type_tag,
    fit_parser_limits,
)
from tellerwatch.functions.text import full_match, utf8_text

# Validation statuses set by `decode` and `apply_guards`, from most to least severe.
UNREADABLE = "UNREADABLE"
MISSING_FIELD = "MISSING_FIELD"
WRONG_TYPE = "WRONG_TYPE"
REFUSED = "REFUSED"
DEFAULTED = "DEFAULTED"
CURRENT = "CURRENT"

_END_OF_9999_MILLIS = 253_402_300_799_999
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_ENTRY = rf'"[^"\\\x00-\x1f]{{0,1000}}+":{_STRING}'
_END_OF_MEMBER = r"(?:,(?!\})|(?=\}))"
_LITERAL = (
    "(?>["
    + "".join(
        re.escape(chr(code)) for code in range(0x20, 0x7F) if chr(code) not in '"\\'
    )
    + "]*)"
)
_MAX_LITERAL_ENTRIES = 8
_PLAIN_MONEY = r"-?(?:0|[1-9][0-9]{0,11})(?:\.[0-9]{1,2})?"
_NUMBER_PARTS = rf"^{NUMBER_TAG}(-?)([0-9]*+)\.?([0-9]*+)[eE]?(.*)"


def _identity(value: Column) -> Column:
    return value


@dataclass(frozen=True)
class FieldType:
    """The wire format and validation rules for a field's value.

    `check` converts a type-tagged value to `wire_type`, or to null if it is invalid. `plain` is a regex
    matching the common JSON representations of a valid value.
    """

    wire_type: str
    check: Callable[[Column], Column]
    plain: str
    from_wire: Callable[[Column], Column] = _identity
    to_wire: Callable[[Column], Column] = _identity


@dataclass(frozen=True)
class Field:
    """A payload field. Fields added in later schema versions are optional and have a `default`."""

    name: str
    type: FieldType
    required: bool = True
    default: str | None = None
    stored_as: str | None = None

    @property
    def column(self) -> str:
        """The field's column name in tables."""
        return self.stored_as or self.name


def _text(value: Column) -> Column:
    return strip_type_tag(value, STRING_TAG)


def _parse_exact_money(value: Column) -> Column:
    """Parse an amount from its raw digits, since a double or wide decimal would round some values into range."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(value, _NUMBER_PARTS, group) for group in range(1, 5)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    significand = F.rtrim(digits, F.lit("0"))
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    cents_length = F.length(digits) - F.length(fraction) + power + 2
    is_valid = cents_length.between(F.length(significand), 14)
    cents = F.when(digits == "", "0").when(
        is_valid, F.concat(sign, F.rpad(significand, cents_length.cast("int"), "0"))
    )
    number = strip_type_tag(value, NUMBER_TAG)
    fast_path = F.when(full_match(number, _PLAIN_MONEY), number.cast("decimal(14,2)"))
    return fast_path.when(
        number.isNotNull(), (cents.cast("decimal(14,0)") / 100).cast("decimal(14,2)")
    )


def _parse_epoch_millis(value: Column) -> Column:
    millis = strip_type_tag(value, NUMBER_TAG).try_cast("long")
    return F.when(millis.between(0, _END_OF_9999_MILLIS), millis)


def _parse_tagged_map(value: Column) -> Column:
    return F.from_json(F.when(value.startswith("{"), value), "map<string,string>")


def _parse_text_map(value: Column) -> Column:
    def strip_tags(entries: Column) -> Column:
        all_strings = F.forall(
            F.map_values(entries),
            lambda entry: entry.isNull() | entry.startswith(STRING_TAG),
        )
        text_map = F.transform_values(entries, lambda _, entry: _text(entry))
        aliases = long_key_aliases(F.col("_tagged"))
        return F.when(
            all_strings,
            F.transform_keys(
                text_map, lambda key, _: let(_resolve_member_name(key, aliases), _text)
            ),
        )

    return let(_parse_tagged_map(value), strip_tags)


def _resolve_member_name(name: Column, aliases: Column) -> Column:
    return F.when(name.startswith(STRING_TAG), name).otherwise(aliases[name])


def _has_duplicates(keys: Column) -> Column:
    return ~F.array_distinct(keys).eqNullSafe(keys)


def text_matching(pattern: str) -> FieldType:
    """Return a string type constrained by the regex `pattern`, which must not match characters that JSON escapes."""

    def validate(value: Column) -> Column:
        text = _text(value)
        return F.when(full_match(text, pattern), text)

    return FieldType("string", validate, f'"(?:{pattern})"')


def one_of(allowed_values: Sequence[str]) -> FieldType:
    """Return an enum type restricted to `allowed_values`."""
    return text_matching("|".join(allowed_values))


TEXT = FieldType("string", _text, _STRING)
UUID = text_matching(UUID_PATTERN)
MONEY = FieldType("decimal(14,2)", _parse_exact_money, _PLAIN_MONEY)
MILLIS = FieldType(
    "bigint",
    _parse_epoch_millis,
    "[1-9][0-9]{0,13}",
    from_wire=F.timestamp_millis,
    to_wire=F.unix_millis,
)
TEXT_MAP = FieldType(
    "map<string,string>", _parse_text_map, rf"\{{(?:{_ENTRY}(?:,{_ENTRY})*+)?\}}"
)

TRANSACTION_V1 = (
    Field("txn_id", UUID),
    Field("account_id", UUID),
    Field("amount", MONEY),
    Field("currency", TEXT),
    Field("type", one_of(names.TRANSACTION_TYPES), stored_as="txn_type"),
    Field("channel", one_of(names.PAYMENT_CHANNELS)),
    Field("merchant_id", TEXT, required=False),
    Field("event_time", MILLIS),
    Field("metadata", TEXT_MAP, required=False),
)
TRANSACTION = (
    *TRANSACTION_V1,
    Field("geo_region", TEXT, required=False, default="unknown"),
)
ALERT = (
    Field("alert_id", UUID),
    Field("txn_id", UUID),
    Field("account_id", UUID),
    Field("rule_name", TEXT),
    Field("severity", one_of(names.SEVERITIES)),
    Field("detected_at", MILLIS),
    Field("details", TEXT_MAP, required=False),
)
NOTIFICATION = (
    Field("notification_id", UUID),
    Field("customer_id", UUID),
    Field("alert_id", UUID),
    Field("channel", one_of(names.NOTIFICATION_CHANNELS)),
    Field("created_at", MILLIS),
)


def encode(fields: Sequence[Field]) -> Column:
    """Serialize a row with one column per field to JSON payload bytes."""
    document = F.struct(
        *(field.type.to_wire(F.col(field.column)).alias(field.name) for field in fields)
    )
    return F.to_json(document, {"ignoreNullFields": "false"}).cast("binary")


def decode(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse and validate each `payload`, adding a column per field, a `status` and the `bad_field` that caused it.

    Types are not coerced, so a quoted number is not a valid number. Unknown fields are ignored, and missing fields
    use their default if they have one. If several fields are invalid, the first alphabetically is reported.
    Supports both batch and streaming DataFrames.
    """
    parsed_df = _parse_records(records, fields, F.col("payload"))
    values = F.col("_values")
    validated_df = evaluate_once(
        parsed_df, _values=values, _verdict=_verdict(tuple(fields))
    )
    return validated_df.select(
        *records.columns, *_to_storage_columns(fields, values), "_verdict.*"
    )


def decode_selected_columns(
    records: DataFrame, fields: Sequence[Field], columns: Collection[str]
) -> DataFrame:
    """Validate all `fields` as `decode` does, but add only those listed in `columns`.

    Literal payloads use regex extraction instead of JSON parsing. This is faster for a few columns, but extracting
    all of them would cost more than parsing.
    """
    selected_fields = [field for field in fields if field.column in columns]
    if any(field.type is TEXT_MAP for field in selected_fields):
        return decode(records, fields).drop(
            *(field.column for field in fields if field not in selected_fields)
        )
    is_literal = F.col("_is_literal")
    parsed = F.col("_values")
    flagged_df = records.withColumn(
        "_is_literal", full_match(_raw_payload_text(), _literal_pattern(fields))
    )
    parsed_df = _parse_records(
        flagged_df, fields, F.when(~is_literal, F.col("payload"))
    )
    validation_result = F.when(is_literal, _validate_literal_payload(fields)).otherwise(
        _verdict(tuple(fields))
    )
    validated_df = evaluate_once(
        parsed_df, _is_literal=is_literal, _values=parsed, _verdict=validation_result
    )
    values = {
        field.name: F.when(is_literal, _extract_literal_field(field)).otherwise(
            parsed[field.name]
        )
        for field in selected_fields
    }
    return validated_df.select(
        *records.columns, *_to_storage_columns(selected_fields, values), "_verdict.*"
    )


def apply_guards(decoded_df: DataFrame, guards: Mapping[str, Column]) -> DataFrame:
    """Mark well-formed rows as REFUSED if a guard is false or null, naming the first failed guard in `bad_field`."""
    failed_guard = first_match(
        (is_well_formed() & ~guard.eqNullSafe(True), name)
        for name, guard in guards.items()
    )
    status = F.when(failed_guard.isNotNull(), REFUSED).otherwise(F.col("status"))
    return decoded_df.withColumns(
        {"status": status, "bad_field": F.coalesce(failed_guard, "bad_field")}
    )


def decode_trusted(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a column per field without validating, for payloads written by `encode`."""
    parsed_df = evaluate_once(
        records,
        _values=F.from_json(F.col("payload").cast("string"), _wire_schema(fields)),
    )
    return parsed_df.select(
        *records.columns, *_to_storage_columns(fields, F.col("_values"))
    )


def clear_accepted_payloads(decoded_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Set `payload` and `extra_cols` to null on well-formed rows before a `decode` result is stored."""
    return decoded_df.withColumns(
        {
            name: F.when(~is_well_formed(), F.col(name))
            for name in ("payload", *extra_cols)
        }
    )


def is_well_formed() -> Column:
    """Return a predicate matching rows that passed `decode` validation."""
    return F.col("status").isin(DEFAULTED, CURRENT)


def well_formed(decoded_df: DataFrame) -> DataFrame:
    """Return the rows accepted by `decode`, without the raw payload and validation columns."""
    return decoded_df.where(is_well_formed()).drop("payload", "status", "bad_field")


def get_malformed_records(decoded_df: DataFrame) -> DataFrame:
    """Return the original records rejected by `decode`, with the rejection reason."""
    return decoded_df.where(~is_well_formed()).select(
        "topic",
        *names.POSITION_COLUMNS,
        "record_key",
        "payload",
        "record_ts",
        "headers",
        "status",
        "bad_field",
    )


def _parse_records(
    records: DataFrame, fields: Sequence[Field], payload: Column
) -> DataFrame:
    df = records.withColumn("_text", utf8_text(payload))
    for name, expression in _build_parse_steps(tuple(fields)).items():
        df = df.withColumn(name, expression)
    return df


@cache
def _build_parse_steps(fields: tuple[Field, ...]) -> dict[str, Column]:
    """Build the columns to add, in order: type-tagged `_members` for non-plain payloads, and `_values` for all.

    Invalid fields are null in `_values`. The struct itself is null unless the payload is a single JSON object with no
    duplicate keys at the top level or in a declared map field. These expressions are slow to build, so they are
    cached across micro-batches.
    """
    text = F.col("_text")
    plain = F.col("_plain")
    members = F.col("_members")
    map_names = [field.name for field in fields if field.type is TEXT_MAP]
    is_plain = plain.isNotNull() & ~any_of(
        _has_duplicates(F.map_keys(plain[name])) for name in map_names
    )

    def parse_members(json: Column) -> Column:
        declared_members = parse_json_fields(
            json, [STRING_TAG + field.name for field in fields]
        )
        return F.when(~let(F.json_object_keys(json), _has_duplicates), declared_members)

    def validate_members(parsed: Column) -> Column:
        has_duplicate_keys = any_of(
            let(
                F.map_keys(_parse_tagged_map(parsed[STRING_TAG + name])),
                _has_duplicates,
            )
            for name in map_names
        )
        values = (
            field.type.check(parsed[STRING_TAG + field.name]).alias(field.name)
            for field in fields
        )
        return F.when(~has_duplicate_keys, F.struct(*values))

    return {
        "_plain": F.from_json(
            F.when(full_match(text, _plain_pattern(fields)), text), _wire_schema(fields)
        ),
        "_tagged": F.when(~is_plain, add_type_tags(text)),
        "_members": F.when(
            F.col("_tagged").isNotNull(),
            let(fit_parser_limits(F.col("_tagged")), parse_members),
        ),
        "_values": F.when(is_plain, plain).when(
            members.isNotNull(), let(members, validate_members)
        ),
    }


@cache
def _verdict(fields: tuple[Field, ...]) -> Column:
    """Return the first matching status and the field that caused it, using the columns from `_build_parse_steps`."""

    def when_clause(condition: str, status: str, bad_field: str = "") -> str:
        return f"WHEN {condition} THEN struct('{status}' AS status, nullif('{bad_field}', '') AS bad_field)"

    is_present = f"(_members.`{STRING_TAG}{{0}}` IS NOT NULL)".format
    is_null = "_values.`{0}` IS NULL".format
    sorted_fields = sorted(fields, key=lambda field: field.name)
    clauses = [
        when_clause("_values IS NULL", UNREADABLE),
        *(
            when_clause(
                f"{is_null(f.name)} AND NOT {is_present(f.name)}", MISSING_FIELD, f.name
            )
            for f in sorted_fields
            if f.required
        ),
        *(
            when_clause(
                f"{is_null(f.name)} AND {is_present(f.name)}", WRONG_TYPE, f.name
            )
            for f in sorted_fields
        ),
        *(
            when_clause(is_null(f.name), DEFAULTED)
            for f in sorted_fields
            if f.default is not None
        ),
        when_clause("true", CURRENT),
    ]
    return F.expr(f"CASE {' '.join(clauses)} END")


def _validate_literal_payload(fields: Sequence[Field]) -> Column:
    is_defaulted = any_of(
        ~_is_field_set(field) for field in fields if field.default is not None
    )
    status = F.when(is_defaulted, DEFAULTED).otherwise(CURRENT)
    return F.struct(
        status.alias("status"), F.lit(None).cast("string").alias("bad_field")
    )


def _is_field_set(field: Field) -> Column:
    return _raw_payload_text().rlike(f'"{field.name}":(?!null)')


def _extract_literal_field(field: Field) -> Column:
    """Extract a field from a literal payload by regex. No quotes are escaped, so the field name is unambiguous."""
    pattern = '"([^"]*)' if field.type.wire_type == "string" else "([^,}]*)"
    value = F.regexp_extract(
        _raw_payload_text(), f'"{field.name}":{pattern}', 1
    ).try_cast(field.type.wire_type)
    return value if field.required else F.when(_is_field_set(field), value)


def _raw_payload_text() -> Column:
    return F.col("payload").cast("string")


def _plain_pattern(fields: Sequence[Field]) -> str:
    return _object_pattern(fields, [field.type.plain for field in fields])


def _literal_pattern(fields: Sequence[Field]) -> str:
    """Build the regex for literal payloads.

    Each map key is compared with the field names and all later keys, so only small maps match.
    """
    field_names = "|".join(field.name for field in fields)
    quantifier = f"{{0,{_MAX_LITERAL_ENTRIES}}}"

    def build_value_pattern(field_type: FieldType, group_name: str) -> str:
        if field_type is not TEXT_MAP:
            return f'"{_LITERAL}"' if field_type is TEXT else field_type.plain
        entry = f'"(?!(?:{field_names})")(?<{group_name}>{_LITERAL})":"{_LITERAL}"'
        duplicate_key = (
            rf'(?:,"{_LITERAL}":"{_LITERAL}"){quantifier}?,"\k<{group_name}>"'
        )
        return rf"\{{(?:{entry}(?!{duplicate_key}){_END_OF_MEMBER}){quantifier}+\}}"

    return _object_pattern(
        fields,
        [build_value_pattern(field.type, f"key{i}") for i, field in enumerate(fields)],
    )


def _object_pattern(fields: Sequence[Field], value_patterns: Sequence[str]) -> str:
    """Build the regex for a JSON object with no trailing comma. Optional fields may be null or omitted."""
    members = [
        (
            f'"{field.name}":(?:{pattern}){_END_OF_MEMBER}'
            if field.required
            else f'(?:"{field.name}":(?:{pattern}|null){_END_OF_MEMBER})?'
        )
        for field, pattern in zip(fields, value_patterns, strict=True)
    ]
    return r"\{" + "".join(members) + r"\}"


def _wire_schema(fields: Sequence[Field]) -> str:
    return ", ".join(f"`{field.name}` {field.type.wire_type}" for field in fields)


def _to_storage_columns(
    fields: Sequence[Field], values: Column | Mapping[str, Column]
) -> list[Column]:
    def apply_default(field: Field) -> Column:
        value = values[field.name]
        return (
            value
            if field.default is None
            else F.coalesce(value, F.lit(field.default).cast(field.type.wire_type))
        )

    return [
        field.type.from_wire(apply_default(field)).alias(field.column)
        for field in fields
    ]
