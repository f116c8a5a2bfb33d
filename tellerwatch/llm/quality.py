"""Quality filtering: length and repetition heuristics, followed by per-language perplexity bounds.

High perplexity indicates noise, markup or the wrong language; low perplexity indicates templates and lists. Perplexity
is normalised per alphanumeric word. Per-byte perplexity would let through noise that is common enough to be learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.llm import ngram_model
from tellerwatch.llm.corpus import KEY, KEY_FIELD, filter_documents, keyed_bytes
from tellerwatch.llm.joins import join_lookup, mark_candidates, stage
from tellerwatch.llm.tasks import map_rows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_WORD_OR_GAP = bytes(
    ord("w" if byte >= 0x80 or chr(byte).isalnum() else " ") for byte in range(256)
)
_HISTOGRAM_DECIMALS = 3


@dataclass(frozen=True)
class QualitySettings:
    """Settings for quality filtering.

    Attributes:
        min_words: Minimum number of words in a text.
        max_repeat_percent: Maximum percentage of words covered by repeated word trigrams.
        order: N-gram order. Each byte is predicted from the preceding `order` - 1 bytes.
        resident_ngrams: Maximum number of n-grams broadcast to tasks.
        fence: Outlier fence. A language's bounds extend beyond its log perplexity quartiles by a factor of
            (Q3 / Q1) ** `fence`.
        least_ratio: Minimum value used for Q3 / Q1, so that few or very similar documents cannot collapse the range.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 5
    resident_ngrams: int = 2_000_000
    fence: float = 3.0
    least_ratio: float = 1.08


def judge_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Compute quality metrics for each document and evaluate it against others with the same `lang`.

    Returns each document's `doc_id`, `MEASURES`, `base_failed` (failed the heuristics), `kept`, `log_perplexity` and
    its inclusive bounds, `floor` and `ceiling`. Null and empty texts fail the heuristics. A null `lang` is treated as
    a separate language. A language has no bounds if all its texts fail the heuristics. Duplicate texts and rows get
    the same result and are counted once, so duplication does not inflate a text's likelihood.
    """
    flagged = _flag_quality(docs, settings)
    return flagged.select(
        f"{KEY}.doc_id",
        *MEASURES,
        "base_failed",
        "kept",
        "log_perplexity",
        "floor",
        "ceiling",
    )


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the documents that `judge_quality` marks as `kept`."""
    return filter_documents(docs, _flag_quality(docs, settings))


def measure_text(text: bytes) -> tuple[int, int, int, int, int]:
    """Compute the `MEASURES`: counts of words, their code points, symbols, duplicate lines and repeated words.

    Words are split on ASCII whitespace.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_windows(words),
    )


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    prefixes = word_ids[:-2] * len(words) + word_ids[1:-1]
    suffixes = word_ids[2:]
    sort_indices = np.lexsort((suffixes, prefixes))
    prefixes = prefixes[sort_indices]
    suffixes = suffixes[sort_indices]
    is_duplicate = (prefixes[1:] == prefixes[:-1]) & (suffixes[1:] == suffixes[:-1])
    starts = np.concatenate(
        [sort_indices[1:][is_duplicate], sort_indices[:-1][is_duplicate]]
    )
    covered = np.zeros(len(words), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return int(np.count_nonzero(covered))


def _flag_quality(docs: DataFrame, settings: QualitySettings) -> DataFrame:
    texts = keyed_bytes(docs, F.xxhash64("lang").alias("model"))
    models = ngram_model.train(
        _deduplicate_texts(texts), settings.order, settings.resident_ngrams
    )
    index_bc = models.resident

    def score_text(key: dict, text: bytes, model: int) -> Iterator[tuple]:
        n_predictions = (text + b" ").translate(_WORD_OR_GAP).count(
            b"w "
        ) + 1  # Words plus the end sentinel
        yield key, model, n_predictions, *measure_text(text), *index_bc.value.score(
            model, text
        )

    long_fields = ", ".join(
        f"{name} long" for name in ("model", "predictions", *MEASURES)
    )
    partial_scores = stage(
        map_rows(
            texts, score_text, f"{KEY_FIELD}, {long_fields}, {ngram_model.SCORE_FIELDS}"
        )
    )
    is_repetitive = 100 * F.col("n_repeat_words") > settings.max_repeat_percent * F.col(
        "n_words"
    )
    scores = models.complete(partial_scores).withColumns(
        {
            "base_failed": (F.col("n_words") < settings.min_words) | is_repetitive,
            "log_perplexity": F.col("cost")
            / ngram_model.COST_UNITS
            / F.col("predictions"),
        }
    )
    with_bounds = join_lookup(
        scores, _compute_score_bounds(scores, settings), ["model"], "left"
    )
    is_within_bounds = F.col("log_perplexity").between(F.col("floor"), F.col("ceiling"))
    return with_bounds.withColumn("kept", ~F.col("base_failed") & is_within_bounds)


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate texts within each language, shuffling only the candidate duplicates."""
    with_digests = texts.select("model", f"{KEY}.digest", "text")
    duplicate_keys = stage(
        with_digests.groupBy("model", "digest")
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )
    marked = mark_candidates(with_digests, duplicate_keys, duplicate_keys.count())
    return marked.where(~F.col("candidate")).union(marked.where("candidate").distinct())


def _compute_score_bounds(scores: DataFrame, settings: QualitySettings) -> DataFrame:
    """Compute per-language bounds from the quartiles of distinct texts, using log-scale bins of width 0.001."""
    score_bin = F.round(
        F.log(F.col("log_perplexity") + 1 / ngram_model.COST_UNITS), _HISTOGRAM_DECIMALS
    ).alias("level")
    distinct_texts = (
        scores.where(~F.col("base_failed"))
        .select("model", score_bin, f"{KEY}.digest")
        .distinct()
    )
    quartiles = distinct_texts.groupBy("model").agg(
        F.percentile("level", [0.25, 0.75]).alias("quartiles")
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    margin = settings.fence * F.greatest(q3 - q1, F.log(F.lit(settings.least_ratio)))
    return quartiles.select(
        "model", F.exp(q1 - margin).alias("floor"), F.exp(q3 + margin).alias("ceiling")
    )
