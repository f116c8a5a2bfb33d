"""Strict JSON parsing and canonical JSON serialization.

Spark's parsers stop after the first value and ignore trailing content. The input is therefore parsed as the
first element of an array whose second element is a *sentinel* with a random key: the parser only reaches the
sentinel if the input is exactly one value.

The parsers also fail on keys longer than 50,000 characters and on nesting deeper than 1,000 levels, and then report
fields as missing. External input therefore goes through `fit_parser_limits` first.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerwatch.functions.expressions import let
from tellerwatch.functions.text import full_match

STRING_TAG, NUMBER_TAG = "s", "#"

_SENTINEL_KEY = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_KEY_TOKEN_PATTERN = rf'(?s)"{_STRING_TAIL_PATTERN}(?:[ \t\r\n]*+:)?|[^"]++|".*+'
_UP_TO_BRACKET_PATTERN = rf'\G(?:"{_STRING_TAIL_PATTERN}|[^"\[\]{{}}]++)*+[\[\]{{}}]'

_SAFE_JSON_LENGTH = 1_000
_MAX_KEY_LENGTH = 10_000
_MAX_RETAINED_DEPTH = 2

# Matches how `from_json` renders a non-string value when the schema declares a string.
_NON_STRING_VALUE_PATTERN = r'[-+.0-9eE]+|true|false|"-?Infinity"|\{.*\}|\[.*\]'


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse top-level `field_names` into a struct of strings. Return null unless `text` is exactly one JSON object.

    Non-string values are rendered as strings; see `if_json_string` and `add_type_tags`.
    """
    return _unwrap_sentinel(
        F.from_json(
            _wrap_with_sentinel(text),
            _wrapped_schema(field_names),
            _STRICT_JSON_OPTIONS,
        )
    )


def fit_parser_limits(text: Column) -> Column:
    """Return `text` unchanged if it fits Spark's parser limits; otherwise a simplified copy, or null if malformed.

    The copy keeps the top two levels, empties deeper arrays and objects, and replaces very long keys with aliases;
    see `long_key_aliases`.
    """

    def alias_long_key(piece: Column) -> Column:
        return F.coalesce(
            F.concat(F.lit('"'), _key_alias(_parse_long_key(piece)), F.lit('":')), piece
        )

    def truncate_if_valid(json: Column) -> Column:
        return F.when(parse_json_fields(json, []).isNotNull(), _truncate_nesting(json))

    aliased_json = F.array_join(
        F.transform(_tokenize(text, _KEY_TOKEN_PATTERN), alias_long_key), ""
    )
    is_unparseable = (
        (F.octet_length(text) > _SAFE_JSON_LENGTH)
        & _is_object(text)
        & F.json_object_keys(text).isNull()
    )
    return F.when(is_unparseable, let(aliased_json, truncate_if_valid)).otherwise(text)


def long_key_aliases(text: Column) -> Column:
    """Return a map from the aliases that `fit_parser_limits` generates for `text` to the original keys."""
    long_keys = F.array_distinct(
        F.array_compact(
            F.transform(_tokenize(text, _KEY_TOKEN_PATTERN), _parse_long_key)
        )
    )
    return F.map_from_entries(
        F.transform(long_keys, lambda key: F.struct(_key_alias(key), key))
    )


def add_type_tags(text: Column) -> Column:
    """Prefix each JSON string and key with `STRING_TAG`, and quote each number with a `NUMBER_TAG` prefix.

    This preserves types and full numeric precision when values are parsed as strings. Malformed JSON stays malformed.
    """
    with_string_tags = F.regexp_replace(
        text, rf'\G([^"]*+)"({_STRING_TAIL_PATTERN})', f'$1"{STRING_TAG}$2'
    )
    up_to_number_pattern = rf'\G((?:"{_STRING_TAIL_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
    return F.regexp_replace(
        with_string_tags, up_to_number_pattern, f'$1"{NUMBER_TAG}$2"'
    )


def strip_type_tag(value: Column, tag: str) -> Column:
    """Remove the `tag` prefix added by `add_type_tags`, or return null if `value` does not have that tag."""
    return F.when(value.startswith(tag), F.substr(value, F.lit(len(tag) + 1)))


def if_json_string(field_value: Column, text: Column, field_name: str) -> Column:
    """Return a `field_value` from `parse_json_fields` if it is a JSON string in `text`, otherwise null.

    The JSON is only reparsed when the value looks like another type.
    """
    is_string = (
        F.schema_of_variant(
            F.from_json(text, f"`{field_name}` variant", _STRICT_JSON_OPTIONS)[
                field_name
            ]
        )
        == "STRING"
    )
    return F.when(
        full_match(field_value, _NON_STRING_VALUE_PATTERN),
        F.when(is_string, field_value),
    ).otherwise(field_value)


def to_sorted_json(mapping: Column) -> Column:
    """Serialize a map as compact JSON with keys sorted by code point. Nulls are preserved."""
    return F.to_json(F.map_from_entries(F.sort_array(F.map_entries(mapping))))


def _tokenize(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _parse_long_key(piece: Column) -> Column:
    """Return the unescaped key if `piece` is a valid key over `_MAX_KEY_LENGTH` followed by a colon, otherwise null."""
    is_candidate = (
        (F.octet_length(piece) > _MAX_KEY_LENGTH)
        & piece.startswith('"')
        & piece.endswith(":")
    )
    json_array = F.when(
        is_candidate, F.concat(F.lit("["), F.rtrim(piece, F.lit(":")), F.lit("]"))
    )
    keys = F.from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS)
    return F.get(F.filter(keys, lambda key: F.length(key) > _MAX_KEY_LENGTH), 0)


def _key_alias(key: Column) -> Column:
    return F.concat(F.lit("@"), F.sha2(key, 256))


def _truncate_nesting(json: Column) -> Column:
    """Empty the arrays and objects nested deeper than `_MAX_RETAINED_DEPTH`. `json` must be valid."""

    def append_token(acc: Column, piece: Column) -> Column:
        depth = acc["depth"]
        output = acc["kept"]
        bracket = piece.substr(-1, 1)
        next_depth = depth + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        suffix = F.when(depth <= _MAX_RETAINED_DEPTH, piece).when(
            next_depth <= _MAX_RETAINED_DEPTH, bracket
        )
        return F.struct(
            next_depth.alias("depth"),
            F.coalesce(F.concat(output, suffix), output).alias("kept"),
        )

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("kept"))
    return F.aggregate(
        _tokenize(json, _UP_TO_BRACKET_PATTERN), initial_state, append_token
    )["kept"]


def _is_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def _wrap_with_sentinel(text: Column) -> Column:
    return F.when(
        _is_object(text),
        F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL_KEY}":"end"}}]')),
    )


def _wrapped_schema(field_names: Sequence[str]) -> str:
    return (
        "array<struct<"
        + ", ".join(f"`{name}`: string" for name in (*field_names, _SENTINEL_KEY))
        + ">>"
    )


def _unwrap_sentinel(parsed: Column) -> Column:
    """Return the first element if the sentinel follows it, otherwise null."""
    return let(
        parsed,
        lambda pair: F.when(F.get(pair, 1)[_SENTINEL_KEY].isNotNull(), F.get(pair, 0)),
    )
