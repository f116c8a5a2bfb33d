"""Extract regex matches and their offsets using only built-in Spark functions.

Spark returns a pattern's matches and the gaps between them, but not their positions. A running sum of their lengths
gives the offsets in linear time, regardless of how many matches a text has. Only the matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.functions.expressions import any_of, first_match
from tellerwatch.llm.corpus import KEY

# Four dot-separated numbers. The lookbehind only avoids retrying the match at every digit of a long number.
DOTTED_QUAD = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"

_ABOVE_255 = r"[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]"


@dataclass(frozen=True)
class Pattern:
    """A rule for one `kind` of span: the leftmost, non-overlapping matches of a Java `regex` that satisfy `accepts`.

    `hints` is an optional substring prefilter. Every match must contain a hint, as texts without any are skipped.
    """

    kind: str
    regex: str
    hints: Sequence[str] = ()
    accepts: Callable[[Column], Column] | None = None


def is_ip_address(dotted_quad: Column) -> Column:
    """Check that no octet exceeds 255."""
    return ~dotted_quad.rlike(_ABOVE_255)


def find_spans(texts: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Return one row per match in the keyed `texts`, with its `kind`, `value`, and code point and byte offsets.

    Matches from rows with the same key are deduplicated, with the row count in `copies`.
    """
    text = F.col("text")
    kind = F.col("kind")
    value = F.col("value")
    match_structs = (
        F.struct(
            F.lit(pattern.kind).alias("kind"), _extract_matches(pattern).alias("values")
        )
        for pattern in patterns
    )
    matched_texts = texts.select(KEY, text, F.inline(F.array(*match_structs))).where(
        F.array_size("values") > 0
    )
    gaps = first_match(
        (kind == pattern.kind, F.split(text, pattern.regex)) for pattern in patterns
    )
    segments = matched_texts.select(KEY, kind, "values", gaps.alias("gaps")).select(
        KEY, kind, F.posexplode(F.arrays_zip("gaps", "values")).alias("number", "piece")
    )
    matches = (
        segments.where(F.col("piece.values").isNotNull())
        .groupBy(
            KEY,
            kind,
            "number",
            F.col("piece.values").alias("value"),
            F.length("piece.gaps").alias("gap"),
            F.octet_length("piece.gaps").alias("gap_bytes"),
        )
        .agg(F.count("*").alias("copies"))
    )
    cumulative_window = (
        Window.partitionBy(KEY, kind)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.col("gap") + F.length(value)).over(cumulative_window).cast("int")
    byte_end = (
        F.sum(F.col("gap_bytes") + F.octet_length(value))
        .over(cumulative_window)
        .cast("int")
    )
    spans = matches.select(
        KEY, "copies", kind, value, end.alias("end"), byte_end.alias("byte_end")
    ).withColumns(
        {
            "start": F.col("end") - F.length(value),
            "byte_start": F.col("byte_end") - F.octet_length(value),
        }
    )
    checks = (
        (kind == pattern.kind, pattern.accepts(value))
        for pattern in patterns
        if pattern.accepts
    )
    return spans.where(first_match(checks, otherwise=True))


def drop_contained_spans(spans: DataFrame, has_priority: Column) -> DataFrame:
    """Drop spans fully contained in a span that satisfies `has_priority`. Priority spans are always kept."""
    max_priority_end = F.max(F.when(has_priority, F.col("end"))).over(
        Window.partitionBy(KEY).orderBy("start")
    )
    flagged_spans = spans.withColumn(
        "_stands", has_priority | (F.col("end") > F.zeroifnull(max_priority_end))
    )
    return flagged_spans.where("_stands").drop("_stands")


def kind_rank(kinds: Sequence[str]) -> Column:
    """Return the position of a span's kind in `kinds`, used as a tiebreaker for spans with the same start."""
    return F.array_position(F.lit(list(kinds)), F.col("kind"))


def collect_sorted_spans(kinds: Sequence[str]) -> Column:
    """Aggregate spans into an array of (`kind`, `start`, `end`) structs, sorted by start and then by `kinds` order."""
    span = F.struct("kind", "start", "end").alias("span")
    return F.sort_array(F.collect_list(F.struct("start", kind_rank(kinds), span)))[
        "span"
    ]


def _extract_matches(pattern: Pattern) -> Column:
    matches = F.regexp_extract_all("text", F.lit(pattern.regex), 0)
    return (
        F.when(any_of(map(F.col("text").contains, pattern.hints)), matches)
        if pattern.hints
        else matches
    )
