"""Exact duplicates by progressive refinement, in built-in functions only.

Documents are grouped by length, the groups of two or more by a hash of their first characters, and only what
survives both is folded and hashed in full. The survivors are announced to the scans by a filter of bounded size,
so no text is shuffled. A document that passes the filter by chance just costs one hash.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.llm.corpus import KEY, filter_documents, keyed_texts
from tellerwatch.llm.joins import join_lookup, mark_candidates, stage

PREFIX_CHARACTERS = 128


def fold_case(text: Column) -> Column:
    """Lower-case A to Z and nothing else. On ASCII texts `lower` does the same, and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame, prefix_characters: int = PREFIX_CHARACTERS, **carried: Column
) -> DataFrame:
    """Group the documents whose texts are equal after `fold_case`. In each group the largest `doc_id` stays.

    Returns per document `doc_id`, `keep_id`, `group_size`, `kept` and the `carried` expressions over its columns.
    Null and empty texts form one group. A null id loses to any other. Exactly one row per group is `kept`, also
    when the winning row is repeated.
    """
    verdicts = _flag_duplicates(docs, prefix_characters, carried)
    extras = (F.col("carried")[name].alias(name) for name in carried)
    return verdicts.select(f"{KEY}.doc_id", "keep_id", "group_size", "kept", *extras)


def drop_exact_duplicates(
    docs: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """The documents that `find_exact_duplicates` keeps."""
    return filter_documents(docs, _flag_duplicates(docs, prefix_characters, {}))


def _flag_duplicates(
    docs: DataFrame, prefix_characters: int, carried: dict[str, Column]
) -> DataFrame:
    extras = (
        [
            F.struct(*(value.alias(name) for name, value in carried.items())).alias(
                "carried"
            )
        ]
        if carried
        else []
    )
    texts = keyed_texts(docs, *extras).withColumn("candidate", F.lit(True))
    length = F.octet_length("text")
    for signature in (
        length,
        F.xxhash64(length, fold_case(F.substring("text", 1, prefix_characters))),
    ):
        texts = _refine_candidates(texts, signature)

    full_hash = F.when(
        F.col("candidate"), F.unhex(F.sha2(fold_case(F.col("text")), 256))
    )
    identified = texts.withColumns(
        {"full_hash": full_hash, "row": F.monotonically_increasing_id()}
    )
    hashed = stage(identified.drop("text", "candidate"))
    groups = (
        hashed.where(F.col("full_hash").isNotNull())
        .groupBy("full_hash")
        .agg(
            F.max(F.struct(KEY, "row")).alias("winner"),
            F.count("*").alias("group_size"),
        )
    )
    judged = join_lookup(
        hashed, groups.where(F.col("group_size") > 1), ["full_hash"], "left"
    )
    winner = F.coalesce("winner", F.struct(KEY, "row"))
    return judged.withColumns(
        {
            "keep_id": winner[KEY]["doc_id"],
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": winner["row"] == F.col("row"),
        }
    )


def _refine_candidates(texts: DataFrame, signature: Column) -> DataFrame:
    """Compute the `signature` of the remaining candidates, and let those go whose signature no other has."""
    signed = texts.withColumn("signature", F.when(F.col("candidate"), signature)).drop(
        "candidate"
    )
    sizes = signed.groupBy("signature").agg(F.count("signature").alias("size"))
    shared = stage(sizes.where(F.col("size") > 1).drop("size"))
    marked = mark_candidates(signed, shared, shared.count())
    return marked.withColumn(
        "candidate", F.col("signature").isNotNull() & F.col("candidate")
    ).drop("signature")
