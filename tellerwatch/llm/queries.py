"""Predefined reports that each apply one operator to the full `documents` or `embeddings` table in a data directory.

Reports return digests instead of texts and token ids, so two runs can be compared cheaply.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.llm import (
    bpe,
    credentials,
    exact,
    language,
    lm_scoring,
    mixing,
    passages,
    personal_data,
    quality,
    repeats,
    simhash,
    vector_codes,
)
from tellerwatch.llm.corpus import KEY, text_or_empty
from tellerwatch.llm.joins import join_lookup, stage
from tellerwatch.llm.spans import Pattern
from tellerwatch.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: doc_id, text, lang, source and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing duplicate substrings of at least 400 bytes.

    Also reports on the underlying maximal repeats and on passages of over 50 words shared with other documents,
    which are often shorter than 400 bytes.
    """
    docs = read_documents(spark, data_dir)
    shared_word_counts = passages.find_shared_passages(docs).select(KEY, "shared_words")
    report = repeats.remove_repeats(docs).select(
        KEY,
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
        "repeat_starts",
        "largest_group",
    )
    return (
        join_lookup(stage(report), shared_word_counts, [KEY], "left")
        .drop(KEY)
        .fillna({"shared_words": 0})
    )


def personal_data_sanitisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data and the terms that could re-identify it."""
    sanitised = personal_data.sanitise(read_documents(spark, data_dir))
    return sanitised.select(
        *_span_report_columns(personal_data.PERSONAL_DATA),
        F.sha2("text", 256).alias("sanitised_sha256"),
    )


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets and any lower-confidence credential matches near them."""
    findings = credentials.find_credentials(read_documents(spark, data_dir))
    n_credentials = F.size("credentials").cast("long").alias("n_credentials")
    return findings.select(
        *_span_report_columns(credentials.STRONG_PATTERNS), n_credentials
    )


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training order, balancing sources as far as upsampling each by up to 25% allows."""
    samples = mixing.mix_sources(read_documents(spark, data_dir))
    return samples.select(
        "document.doc_id", "document.source", *samples.drop("document").columns
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether its perplexity is within its language's bounds."""
    return quality.judge_quality(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact duplicate group, ignoring ASCII case, and which member is retained."""
    digest = F.sha2(exact.fold_case(text_or_empty()), 256)
    return exact.find_exact_duplicates(
        read_documents(spark, data_dir), text_sha256=digest
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes a 25% holdout and rows with a null id."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labelled = language.identify_languages(
        docs, language.train_language_model(docs.where(~is_held_out))
    )
    return labelled.select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        *labelled.columns[1:],
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to BPE token ids and decode it again."""
    return encode_and_decode(
        read_documents(spark, data_dir), standard_vocabulary()
    ).drop("token_ids")


def maxent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a maxent language model and a count-based baseline.

    Training excludes a 20% holdout for both.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = lm_scoring.train_maxent(docs.where(~is_held_out))
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each row of `embeddings` to an eight-byte code and report the squared error per row and per `label`.

    Null labels form one group. A label's total error is null if it overflows a long.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codebooks = vector_codes.train_codebooks(vectors)
    codes = stage(
        vector_codes.encode_vectors(vectors, codebooks, group=F.struct("label"))
    )
    label_errors = codes.groupBy("group").agg(F.try_sum("error").alias("label_error"))
    digest = sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return join_lookup(codes, label_errors, ["group"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's `token_ids`, with digests of the ids and the decoded text."""
    return bpe.encode_documents(docs, vocabulary, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_reused",
        "token_ids",
    )


def _span_report_columns(base_patterns: Sequence[Pattern]) -> list[Column]:
    """Return `doc_id`, a count per kind in `base_patterns`, a digest of those spans and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    kinds = [pattern.kind for pattern in base_patterns]
    return [
        F.col("doc_id"),
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
