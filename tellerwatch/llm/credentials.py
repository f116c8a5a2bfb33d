"""Detect secrets and link the components of a credential: identifier, secret and endpoint.

Strong matches are reported on their own. Weak matches (short passwords, random-looking tokens, usernames and hosts) are
reported only if a complementary component is nearby in the same *scope*: a paragraph or a configuration file section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.functions.expressions import all_of, first_match
from tellerwatch.llm.corpus import KEY, keyed_texts
from tellerwatch.llm.joins import join_lookup, stage
from tellerwatch.llm.spans import (
    DOTTED_QUAD,
    Pattern,
    find_spans,
    is_ip_address,
    collect_sorted_spans,
    drop_contained_spans,
)

MAX_LINK_DISTANCE = 300

_ASSIGNMENT_OPERATOR_REGEX = r"""["']? *+[:=] *+["']?"""
_VALUE_REGEX = r"([A-Za-z0-9+/_.=-]+)"
_ASSIGNED_SECRET_REGEX = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_REGEX}{_VALUE_REGEX}"
_ASSIGNING, _URL = (":", "="), ("://",)
_USER, _PASSWORD = r"[^\s:/@]++", r"[^\s/@]++"
# Lookbehinds must have bounded length, so these kinds match from "://" and their start is then moved past the separator.
_URL_SEPARATORS = {"url_password": ":", "url_host": "@"}


def _has_long_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, _ASSIGNED_SECRET_REGEX, 1)) >= 8


def _has_mixed_case_and_digit(word: Column) -> Column:
    return all_of(word.rlike(char_class) for char_class in ("[a-z]", "[A-Z]", "[0-9]"))


STRONG_PATTERNS = (
    Pattern("assign", _ASSIGNED_SECRET_REGEX, _ASSIGNING, _has_long_value),
    Pattern("access", r"AKIA[A-Z0-9]{12,}", ("AKIA",)),
    Pattern("hex", r"[0-9a-f]{32,}"),
)
_WEAK_SECRETS = (
    Pattern(
        "password",
        rf"(?i:pass(?:word|wd|phrase)|pwd|secret|token|_key|apikey){_ASSIGNMENT_OPERATOR_REGEX}{_VALUE_REGEX}",
        _ASSIGNING,
    ),
    Pattern("url_password", rf"(?<=://){_USER}:{_PASSWORD}(?=@)", _URL),
    Pattern(
        "opaque",
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{20,}+=*",
        accepts=_has_mixed_case_and_digit,
    ),
)
_WEAK_IDENTIFIERS = (
    Pattern(
        "user",
        rf"(?i:user(?:_?name)?|login|(?:account|client|key|user)_?id){_ASSIGNMENT_OPERATOR_REGEX}[A-Za-z0-9@_.-]+",
        _ASSIGNING,
    ),
    Pattern("url_user", rf"(?<=://){_USER}(?=:{_PASSWORD}@)", _URL),
)
_ENDPOINTS = (
    Pattern(
        "host",
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR_REGEX}[A-Za-z0-9.-]++(?::[0-9]+)?(?!://)",
        _ASSIGNING,
    ),
    Pattern(
        "url_host",
        rf"(?<=://)(?:{_PASSWORD}@)?+[A-Za-z0-9.-]++(?::[0-9]++)?+(?![^\s/@]*+@)",
        _URL,
    ),
    Pattern("address", DOTTED_QUAD, accepts=is_ip_address),
)
_SCOPE_BREAK = Pattern("break", r"\n[ \t\r]*+(?=\n|---|\[[^\[\]\n]++\][ \t\r]*+\n)")

_STRONG_KINDS = [pattern.kind for pattern in STRONG_PATTERNS]
_KINDS = [
    pattern.kind
    for pattern in (*STRONG_PATTERNS, *_WEAK_SECRETS, *_WEAK_IDENTIFIERS, *_ENDPOINTS)
]
_ROLES = {
    "secret": ["assign", "hex", *(pattern.kind for pattern in _WEAK_SECRETS)],
    "identifier": ["access", *(pattern.kind for pattern in _WEAK_IDENTIFIERS)],
    "endpoint": [pattern.kind for pattern in _ENDPOINTS],
}


def find_credentials(docs_df: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Find `STRONG_PATTERNS` matches, plus weak matches confirmed by a link to another component.

    A secret is linked to the identifiers and endpoints in its scope that are at most `reach` code points away. Returns
    one row per document with `doc_id`, `spans` (kind, start, end; in code points, end exclusive) and `credentials`:
    each linked `secret` with its nearest `identifier` and `endpoint` (null if none; ties go to the earlier span). Null
    or empty text yields two empty arrays. Duplicate rows get the same result and are never linked to each other.
    """
    if reach < 1:
        raise ValueError("parts must be allowed to lie at least one character apart")
    texts_df = keyed_texts(docs_df)
    candidates_df = stage(_find_candidate_spans(texts_df))
    links_df = stage(_link_secrets(candidates_df, reach))

    confirmed_df = links_df.select(KEY, F.inline(F.array("secret", "partner")))
    spans_df = (
        candidates_df.where(F.col("span.kind").isin(_STRONG_KINDS))
        .select(KEY, "span.*")
        .union(confirmed_df)
        .distinct()
    )
    nearest_df = links_df.groupBy(KEY, "secret").agg(
        *(_nearest_partner(role).alias(role) for role in ("identifier", "endpoint"))
    )
    credential = F.struct(
        "secret.start", F.struct("secret", "identifier", "endpoint").alias("parts")
    )
    credentials_df = nearest_df.groupBy(KEY).agg(
        F.sort_array(F.collect_list(credential))["parts"].alias("credentials")
    )
    findings_df = (
        spans_df.groupBy(KEY)
        .agg(collect_sorted_spans(_KINDS).alias("spans"))
        .join(credentials_df, KEY, "left")
    )
    array_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "credentials")
    )
    return join_lookup(texts_df.select(KEY), findings_df, [KEY], "left").select(
        f"{KEY}.doc_id", *array_columns
    )


def _find_candidate_spans(texts_df: DataFrame) -> DataFrame:
    """Return each candidate's `scope`, `role` and `span`. Only texts with a possible secret are scanned for other patterns."""
    kind = F.col("kind")
    secrets_df = stage(find_spans(texts_df, [*STRONG_PATTERNS, *_WEAK_SECRETS]))
    candidate_texts_df = join_lookup(texts_df, secrets_df.select(KEY).distinct(), [KEY])
    matches_df = secrets_df.union(
        find_spans(candidate_texts_df, [*_WEAK_IDENTIFIERS, *_ENDPOINTS, _SCOPE_BREAK])
    )
    start_offset = first_match(
        (
            (kind == name, F.instr("value", separator))
            for name, separator in _URL_SEPARATORS.items()
        ),
        otherwise=0,
    )
    scoped_df = drop_contained_spans(
        matches_df.withColumn("start", F.col("start") + start_offset),
        kind.isin(_STRONG_KINDS),
    ).select(
        KEY,
        F.count_if(kind == _SCOPE_BREAK.kind)
        .over(Window.partitionBy(KEY).orderBy("start"))
        .alias("scope"),
        first_match((kind.isin(kinds), role) for role, kinds in _ROLES.items()).alias(
            "role"
        ),
        F.struct("kind", "start", "end").alias("span"),
    )
    return scoped_df.where(F.col("role").isNotNull())


def _link_secrets(candidates_df: DataFrame, reach: int) -> DataFrame:
    """Range-join each `secret` to every `partner` within `reach`, including their `gap` and the partner's `role`.

    Offsets are binned into cells of `reach` characters, so the later span must start in the cell where the earlier one
    ends or in the next. Each cell holds a bounded number of spans, keeping the join linear regardless of scope length.
    """
    end_cell = F.floor(F.col("span.end") / reach)
    earlier_df = candidates_df.withColumn(
        "cell", F.explode(F.array(end_cell, end_cell + 1))
    )
    later_df = candidates_df.withColumn("cell", F.floor(F.col("span.start") / reach))
    gap = F.col("next_span.start") - F.col("span.end")
    is_secret_first = F.col("role") == "secret"
    is_complementary = is_secret_first != (F.col("next_role") == "secret")
    pairs_df = earlier_df.join(
        later_df.withColumnsRenamed({"role": "next_role", "span": "next_span"}),
        [KEY, "scope", "cell"],
    )
    return pairs_df.where(is_complementary & gap.between(0, reach)).select(
        KEY,
        gap.alias("gap"),
        F.when(is_secret_first, F.col("span"))
        .otherwise(F.col("next_span"))
        .alias("secret"),
        F.when(is_secret_first, F.col("next_span"))
        .otherwise(F.col("span"))
        .alias("partner"),
        F.when(is_secret_first, F.col("next_role"))
        .otherwise(F.col("role"))
        .alias("role"),
    )


def _nearest_partner(role: str) -> Column:
    return F.min(
        F.when(F.col("role") == role, F.struct("gap", "partner.start", "partner"))
    )["partner"]
