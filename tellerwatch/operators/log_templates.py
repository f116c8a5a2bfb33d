"""Log template mining: group large volumes of log lines into a small set of message templates.

Messages are first normalized by masking IDs and numbers, then counted per normalized message (`shape`).
Remaining variables, such as names, are inferred from the distinct shapes alone: a token is a variable if many
distinct tokens occur between the same neighbours. Messages that share only a prefix or suffix have no such
context in common and are not merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.expressions import all_of, any_of
from tellerwatch.operators.logs import parse_log_lines
from tellerwatch.sources.scratch import prepare_lookup, materialize

WILDCARD = "<*>"
NO_MESSAGE = "<JSON without a readable message>"

_PLAIN_PREFIX = r"\A(?:\[?\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d\S*\s*)?(?:(TRACE|DEBUG|INFO|WARN|ERROR|FATAL)\s)?"
_JSON_LEVEL = r'"level"\s*:\s*"([A-Za-z]+)'
_JSON_MESSAGE = r'"message"\s*:\s*"((?:[^"\\]++|\\.)*+)'
_OTHER_JSON_VALUE = (
    r'"(?<!"timestamp"|"level")\s*+:\s*+("(?:[^"\\]++|\\.)*+"|[-+.\w]++(?=\s*+[,}]))'
)
_MAX_ADJACENT_VARIABLES = 2
_PASSES = 2
_VARIABLE = "|".join(
    [
        r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b",
        r"\b\d{4}-\d\d-\d\dT[\d:.]++(?:Z|[+-]\d\d:\d\d)?",
        r"\b0x\p{XDigit}++\b",
        r"\b(?=[a-fA-F]*+\d)\p{XDigit}{8,}+\b",
        r"\d(?:[\d.:]*\d)?",
    ]
)


def normalize_message(message: Column) -> Column:
    """Mask IDs, timestamps and numbers throughout a message and normalize its whitespace."""
    masked = F.regexp_replace(message, _VARIABLE, WILDCARD)
    return F.trim(F.regexp_replace(masked, r"\s+", " "))


def mine_templates(logs_df: DataFrame, min_variants: int = 4) -> DataFrame:
    """Return the line count, error count, time range and an example line per service and template.

    Every line maps to exactly one template. A token is inferred to be a variable only if at least
    `min_variants` distinct tokens occur between the same neighbours.
    """
    shape_stats_df = materialize(
        _extract_messages(logs_df)
        .groupBy(normalize_message(F.col("message")).alias("shape"), "service")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.upper("level").isin("ERROR", "FATAL")).alias("error_lines"),
            F.min("log_ts").alias("first_ts"),
            F.max("log_ts").alias("last_ts"),
            F.min("log_line").alias("example"),
        )
    )
    templates_df = _learn_templates(
        shape_stats_df.select("shape").distinct(), min_variants
    )
    return (
        shape_stats_df.join(templates_df, "shape", "left")
        .withColumn("template", F.coalesce("template", "shape"))
        .groupBy("service", F.md5("template").alias("template_id"), "template")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("error_lines").alias("error_lines"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.min("example").alias("example"),
        )
    )


def _extract_messages(logs_df: DataFrame) -> DataFrame:
    """Extract level and message, even from plain text and malformed JSON, so equal messages share a template."""
    line = F.col("log_line")
    is_json = line.startswith('{"')
    message = F.when(is_json, _recover_partial_message(line)).otherwise(
        F.regexp_replace(line, _PLAIN_PREFIX, "")
    )
    level = F.when(is_json, F.regexp_extract(line, _JSON_LEVEL, 1)).otherwise(
        F.regexp_extract(line, _PLAIN_PREFIX, 1)
    )
    filled_cols = {
        "message": F.coalesce("message", message),
        "level": F.coalesce("level", level),
    }
    return parse_log_lines(logs_df).withColumns(filled_cols)


def _recover_partial_message(json_line: Column) -> Column:
    """Extract a possibly truncated message, falling back to all complete values except timestamp and level."""
    values = F.regexp_extract_all(json_line, F.lit(_OTHER_JSON_VALUE), 1)
    fallback = F.concat_ws(" ", F.lit(NO_MESSAGE), values)
    return F.coalesce(
        F.nullif(F.regexp_extract(json_line, _JSON_MESSAGE, 1), F.lit("")), fallback
    )


def _learn_templates(shapes_df: DataFrame, min_variants: int) -> DataFrame:
    """Map shapes to templates by masking their variable tokens.

    The second pass finds variables whose context contains another variable. A shape is omitted from the result if
    three or more adjacent tokens would be masked, since that indicates a different message rather than a value.
    """
    tokens = F.split("shape", " ")
    drafts_df = shapes_df.select(
        F.md5("shape").alias("shape_id"), "shape", tokens.alias("draft")
    )
    for _ in range(_PASSES):
        drafts_df = materialize(_mask_variables(drafts_df, min_variants))
    draft_ids_df = drafts_df.select(
        "shape", F.md5(F.array_join("draft", " ")).alias("draft_id")
    )

    # Restore tokens that are constant across a template's shapes: they were masked only because of another template.
    template_token = (
        F.when(F.min("word") == F.max("word"), F.min("word"))
        .otherwise(WILDCARD)
        .alias("word")
    )
    templates_df = (
        draft_ids_df.select("draft_id", F.posexplode(tokens).alias("place", "word"))
        .groupBy("draft_id", "place")
        .agg(template_token)
        .groupBy("draft_id")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " "
            ).alias("template")
        )
    )
    return (
        draft_ids_df.join(prepare_lookup(templates_df), "draft_id")
        .where(~_exceeds_max_adjacent_variables())
        .select("shape", "template")
    )


def _exceeds_max_adjacent_variables() -> Column:
    def classify_token(token: Column, template_token: Column) -> Column:
        return (
            F.when(token.contains(WILDCARD), "")
            .when(token == template_token, "-")
            .otherwise("x")
        )

    token_flags = F.zip_with(
        F.split("shape", " "), F.split("template", " "), classify_token
    )
    return F.array_join(token_flags, "").contains("x" * (_MAX_ADJACENT_VARIABLES + 1))


def _mask_variables(drafts_df: DataFrame, min_variants: int) -> DataFrame:
    """Mask tokens whose context occurs with at least `min_variants` distinct tokens.

    A context is two neighbouring tokens on one side and one on the other, at least one of which is a literal.
    """
    boundary = F.lit("")
    null_pad = F.lit(None).cast("string")
    padded = F.concat(F.array(null_pad, boundary), "draft", F.array(boundary, null_pad))
    names = ["second_before", "before", "word", "after", "second_after"]
    ngrams = F.arrays_zip(
        *(
            F.slice(padded, start, F.size("draft")).alias(name)
            for start, name in enumerate(names, 1)
        )
    )

    def hash_context(*neighbours: str) -> Column:
        is_complete = all_of(F.col(name).isNotNull() for name in neighbours)
        has_literal = any_of(~F.col(name).isin("", WILDCARD) for name in neighbours)
        return F.when(
            is_complete & has_literal,
            F.xxhash64(F.lit(neighbours[0]), F.concat_ws(" ", *neighbours)),
        )

    contexts = F.array(
        hash_context("second_before", "before", "after"),
        hash_context("before", "after", "second_after"),
    )
    tokens_df = (
        drafts_df.select("shape_id", F.posexplode(ngrams).alias("place", "run"))
        .select("shape_id", "place", "run.*")
        .select("shape_id", "place", "word", F.explode(contexts).alias("context"))
        .dropna(subset="context")
    )
    cardinality_df = tokens_df.groupBy("context").agg(
        F.count_distinct("word").alias("variants")
    )
    variables_df = tokens_df.join(
        prepare_lookup(cardinality_df.where(F.col("variants") >= min_variants)),
        "context",
        "left_semi",
    )
    positions_df = variables_df.groupBy("shape_id").agg(
        F.collect_set("place").alias("places")
    )
    masked = F.transform(
        "draft",
        lambda token, i: F.when(F.array_contains("places", i), WILDCARD).otherwise(
            token
        ),
    )
    return drafts_df.join(positions_df, "shape_id", "left").select(
        "shape_id", "shape", masked.alias("draft")
    )
