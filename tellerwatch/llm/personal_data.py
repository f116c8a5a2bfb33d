"""Sanitising personal data, and the terms that would give it away, in built-in functions only.

Masking an address does not protect it if the text keeps a rare name that the corpus always mentions with it. So a
term's *disclosure* of a protected entity is measured: their pointwise mutual information over documents, as a share
of the entity's information content (Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization", 2016). It is 0 for an unrelated term, and 1 for a term that never occurs without the entity.

The two count as together in a document only if the term stands near the entity there. That spares a document's other
rare words, and keeps the work in proportion to the mentions, however many of them one directory holds.

Every entity is judged, also one that a single text mentions. A term may be in few of an entity's texts by chance, so
the estimate is smoothed with one imagined text, which bears the pair out only as often as the entity's real texts
do. A term that is in all of them loses nothing by this: a word found only in an address's one text reveals it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.functions.expressions import evaluate_once, let
from tellerwatch.llm.corpus import KEY, keyed_texts
from tellerwatch.llm.joins import join_lookup, mark_candidates, stage
from tellerwatch.llm.spans import (
    DOTTED_QUAD,
    Pattern,
    find_spans,
    is_ip_address,
    kind_rank,
    collect_sorted_spans,
    drop_contained_spans,
)

GENERALISED, REMOVED = "generalised", "removed"

_TERM = Pattern("term", r"[\p{L}\p{M}\p{N}]+")
# A term that touches neither edge of an excerpt, where a word or a character may have been cut.
_INNER_TERM = (
    r"(?<![\p{L}\p{M}\p{N}])(?<!\A\uFFFD{0,3})[\p{L}\p{M}\p{N}]++(?!\uFFFD?\z)"
)
_STEM_CHARACTERS = 3
_ROUNDING = 1e-9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    return (F.length(_digits(value)) <= 19) & (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )


# Possessive repeats, and starting an address only where a run of its characters starts or the last match ended,
# change no match. They keep the search linear and off the stack.
PERSONAL_DATA = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hints=("@",),
    ),
    Pattern("ip", DOTTED_QUAD, accepts=is_ip_address),
    Pattern("card", r"[0-9](?:[ -]?[0-9]){13,}+", accepts=_is_card_number),
    Pattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hints=("+",),
        accepts=lambda value: F.length(_digits(value)).between(10, 15),
    ),
)


def stem(term: Column) -> Column:
    """The default generalisation, as for postal codes: the first three characters and a star. Short terms have none."""
    return F.when(
        F.length(term) > _STEM_CHARACTERS,
        F.concat(F.substring(term, 1, _STEM_CHARACTERS), F.lit("*")),
    )


@dataclass(frozen=True)
class SanitiseSettings:
    """The matches of `protected` are the entities. A term reveals one if its disclosure reaches `max_disclosure`.

    A term is near an entity if it lies within `reach` bytes of it. `generalise` gives a lower-case term's broader
    form, or null.
    """

    protected: Sequence[Pattern] = PERSONAL_DATA
    max_disclosure: float = 0.9
    reach: int = 100
    generalise: Callable[[Column], Column] = stem


def sanitise(
    docs: DataFrame, settings: SanitiseSettings = SanitiseSettings()
) -> DataFrame:
    """Mask each document's protected entities, and the terms that reveal one of them.

    Throughout the document, such a term is replaced by its broader form, or removed if it has none or that is revealing
    too. Returns per document `doc_id`, its `spans` (kind, start, end: code points, end exclusive) and the sanitised
    `text`, in which overlapping spans are replaced as one. A document without entities is left alone, and a null text
    becomes empty. Copies and repeated rows count as documents in the estimates, but as one text in their smoothing.
    """
    texts = keyed_texts(docs)
    entities = stage(find_spans(texts, settings.protected))
    masks = entities.withColumn("replacement", F.format_string("[%s]", F.upper("kind")))
    spans = masks.unionByName(_find_revealing_terms(texts, entities, settings))
    protected = [pattern.kind for pattern in settings.protected]
    edits = _build_edits(
        drop_contained_spans(spans, F.col("kind").isin(protected)),
        [*protected, GENERALISED, REMOVED],
    )
    return join_lookup(texts, edits, [KEY], "left").select(
        f"{KEY}.doc_id",
        F.coalesce("spans", F.array()).alias("spans"),
        F.when(F.col("edits").isNull(), F.col("text"))
        .otherwise(_apply_edits())
        .alias("text"),
    )


def _find_revealing_terms(
    texts: DataFrame, entities: DataFrame, settings: SanitiseSettings
) -> DataFrame:
    """The spans of the terms that reveal an entity of their document, each with its `replacement`."""
    exposed = stage(
        join_lookup(texts, _group_mentions(entities), [KEY]).dropDuplicates([KEY])
    )
    revealing = _find_revealing_forms(texts, exposed, settings)
    words = find_spans(exposed.join(revealing, KEY, "left_semi"), [_TERM])
    terms = words.withColumn("form", F.lower("value")).join(revealing, [KEY, "form"])
    broader = terms.withColumn("form", settings.generalise(F.col("form")))
    judged = broader.join(
        revealing.withColumn("reveals", F.lit(True)), [KEY, "form"], "left"
    )
    is_safe = F.col("form").isNotNull() & F.col("reveals").isNull()
    return judged.withColumns(
        {
            "kind": F.when(is_safe, GENERALISED).otherwise(REMOVED),
            "replacement": F.when(is_safe, F.col("form")).otherwise(
                f"[{REMOVED.upper()}]"
            ),
        }
    ).drop("form", "reveals")


def _group_mentions(entities: DataFrame) -> DataFrame:
    """Each document's `mentions`: a hash of the entity, however it is written, and the bytes that it takes."""
    is_number = F.col("kind").isin("card", "phone")
    name = F.when(is_number, _digits(F.col("value"))).otherwise(F.lower("value"))
    mention = F.struct(
        F.xxhash64("kind", name).alias("entity"), "byte_start", "byte_end"
    )
    return entities.groupBy(KEY, "copies").agg(
        F.collect_list(mention).alias("mentions")
    )


def _find_revealing_forms(
    texts: DataFrame, exposed: DataFrame, settings: SanitiseSettings
) -> DataFrame:
    """The terms and broader forms that stand near an entity of an `exposed` document and reveal it."""
    meetings = stage(
        _explode_term_forms(
            _extract_mention_contexts(exposed, settings.reach), _INNER_TERM, settings
        ).distinct()
    )
    wanted = stage(meetings.select("form").distinct())
    marked = mark_candidates(
        _explode_term_forms(texts.select("text"), _TERM.regex, settings),
        wanted,
        wanted.count(),
    )
    form_counts = (
        marked.where("candidate").groupBy("form").agg(F.count("*").alias("with_form"))
    )

    def counted(
        rows: DataFrame, keys: list[str], documents: str, different_texts: str
    ) -> DataFrame:
        totals = F.sum("copies").alias(documents), F.count_distinct(
            f"{KEY}.digest"
        ).alias(different_texts)
        return rows.groupBy(*keys).agg(*totals)

    named = exposed.select(
        KEY, "copies", F.explode(F.array_distinct("mentions.entity")).alias("entity")
    )
    pairs = stage(counted(meetings, ["entity", "form"], "together", "texts"))
    pairs = stage(
        join_lookup(
            pairs, counted(named, ["entity"], "with_entity", "entity_texts"), ["entity"]
        )
    )

    information = F.log(float(texts.count()) / F.col("with_entity"))
    borne_out = (F.col("texts") + F.col("texts") / F.col("entity_texts")) / (
        F.col("texts") + 1
    )
    shared = information + F.log(F.col("together") * borne_out / F.col("with_form"))
    discloses = (information > 0) & (
        shared >= settings.max_disclosure * information - _ROUNDING
    )
    risky = (
        join_lookup(pairs, form_counts, ["form"])
        .where(discloses)
        .select("entity", "form")
    )
    return stage(
        join_lookup(meetings, risky, ["entity", "form"]).select(KEY, "form").distinct()
    )


def _extract_mention_contexts(exposed: DataFrame, reach: int) -> DataFrame:
    """For each mention its `entity`, and as `text` itself with `reach` bytes and one more on either side."""

    def cut(padded: Column) -> Column:
        def excerpt(mention: Column) -> Column:
            start = F.greatest(mention["byte_start"] - reach, F.lit(0))
            piece = F.substring(
                padded, start + 1, mention["byte_end"] + reach + 2 - start
            )
            return F.struct(
                mention["entity"].alias("entity"),
                F.make_valid_utf8(piece.cast("string")).alias("text"),
            )

        return F.transform("mentions", excerpt)

    padded_bytes = F.concat(F.lit(" "), "text", F.lit(" ")).cast("binary")
    return exposed.select(KEY, "copies", F.inline(let(padded_bytes, cut)))


def _explode_term_forms(
    rows: DataFrame, term_regex: str, settings: SanitiseSettings
) -> DataFrame:
    """In place of each row's `text`, a row for each different `form` in it: a lower-case term, or its broader form."""
    terms = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(term_regex), 0)
    )
    forms = F.array_union(
        "terms", F.transform("terms", lambda term: settings.generalise(term))
    )
    listed = evaluate_once(rows, terms=terms).select(
        *rows.drop("text").columns, F.explode(forms).alias("form")
    )
    return listed.where(F.col("form").isNotNull())


def _build_edits(spans: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Per document its `spans`, and as `edits` each stretch of bytes that stays and the replacement after it."""
    earlier = (
        Window.partitionBy(KEY)
        .orderBy("start", kind_rank(kinds))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = spans.withColumn("resume", F.zeroifnull(F.max("byte_end").over(earlier)))
    edit = F.when(
        F.col("byte_start") >= F.col("resume"),
        F.struct("byte_start", "resume", "replacement"),
    )
    return placed.groupBy(KEY).agg(
        collect_sorted_spans(kinds).alias("spans"),
        F.sort_array(F.collect_list(edit)).alias("edits"),
        F.max("byte_end").alias("rest"),
    )


def _apply_edits() -> Column:
    """Cutting bytes takes no search for the nth character, and binding them to a name copies them only once."""

    def edited(data: Column) -> Column:
        def piece(edit: Column) -> Column:
            unchanged = F.substring(
                data, edit["resume"] + 1, edit["byte_start"] - edit["resume"]
            )
            return F.concat(unchanged.cast("string"), edit["replacement"])

        return F.concat(
            F.array_join(F.transform("edits", piece), ""),
            F.substr(data, F.col("rest") + 1).cast("string"),
        )

    return F.transform(F.array(F.col("text").cast("binary")), edited)[0]
