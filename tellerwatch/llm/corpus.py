"""Build document join keys and filter documents by keep/drop decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.llm.joins import join_lookup

KEY = "key"
KEY_FIELD = f"{KEY} struct<doc_id: bigint, digest: bigint>"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a document's join key from its id and a hash of its text.

    The key is never null. Rows share a key only if they have the same id and text, and thus the same derived values.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    ).alias(KEY)


def keyed_texts(docs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select each document's key, `text` and any `extra_columns`."""
    return docs_df.select(document_key(), text_or_empty().alias("text"), *extra_columns)


def keyed_bytes(docs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Like `keyed_texts`, but with `text` cast to UTF-8 bytes."""
    return keyed_texts(docs_df, *extra_columns).withColumn(
        "text", F.col("text").cast("binary")
    )


def filter_documents(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents marked `kept` in `decisions_df` (key, kept; one row per document), with all their columns.

    If rows sharing a key have conflicting decisions, as happens during deduplication, exactly one row is retained.
    """
    keep_flags_df = decisions_df.groupBy(KEY).agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    keyed_df = docs_df.select(document_key(), F.struct("*").alias("document"))
    flagged_df = join_lookup(
        keyed_df,
        keep_flags_df.where(~F.col("all_stay")).drop("all_stay"),
        [KEY],
        "left",
    )
    representative = F.min_by("document", F.xxhash64(F.to_json("document"))).alias(
        "document"
    )
    deduplicated_df = flagged_df.where("one_stays").groupBy(KEY).agg(representative)
    return (
        flagged_df.where(F.col("one_stays").isNull())
        .select("document.*")
        .union(deduplicated_df.select("document.*"))
    )
