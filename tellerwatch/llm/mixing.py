"""Temperature mixing: resample sources in proportion to a power of their original token shares.

An exponent of 1 keeps the original distribution, and 0 weights all sources equally. Each source's documents are
hash-partitioned into blocks. Each epoch (one pass over the source) reads the blocks in a new seeded order until the
source's token quota is reached. Only block metadata is sorted, and a large source simply has more blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.functions.expressions import evaluate_once
from tellerwatch.llm.corpus import text_or_empty
from tellerwatch.llm.joins import join_lookup, stage
from tellerwatch.operators.ordered import ordered_groups

_BISECTIONS = 50


@dataclass(frozen=True)
class MixSettings:
    """Settings for temperature mixing.

    The exponent is the largest at which the source weights reach `target_entropy`, a fraction of the entropy of
    uniform weights. It is increased if any source would be read more than `max_epochs` times. The mixture contains
    `budget` times the corpus token count, in blocks of about `block_tokens` tokens.
    """

    target_entropy: float = 0.999
    max_epochs: float = 1.25
    budget: float = 1.0
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1 or self.block_tokens < 1:
            raise ValueError(
                "the target entropy lies between 0 and 1, and blocks hold at least one token"
            )
        if not 0 < self.budget <= self.max_epochs < math.inf:
            raise ValueError(
                "the budget must be positive and fit into a finite number of epochs"
            )


@dataclass(frozen=True)
class SourceSizes:
    """A histogram of source sizes: the distinct sizes in `tokens`, and the number of `sources` of each size."""

    tokens: np.ndarray
    sources: np.ndarray

    @property
    def total(self) -> int:
        """The total number of tokens in the corpus."""
        return int(self.tokens @ self.sources)

    def scale(self, exponent: float) -> float:
        """Return the normalizing constant for source weights: the sum of `tokens**exponent` over all sources."""
        return float(self.tokens**exponent @ self.sources)

    def choose_exponent(self, settings: MixSettings) -> float:
        """Choose the sampling exponent from the entropy target and the epoch limit.

        Entropy and repetition both decrease as the exponent grows, so each bound is found by bisection.
        """
        if len(self.tokens) < 2:
            return 1.0
        min_entropy = settings.target_entropy * math.log(self.sources.sum())

        def is_below_min_entropy(exponent: float) -> bool:
            weights = self.tokens**exponent / self.scale(exponent)
            return -(weights * np.log(weights)) @ self.sources < min_entropy

        def is_within_epoch_limit(exponent: float) -> bool:
            peak_epochs = (
                settings.budget
                * self.total
                * self.tokens.min() ** (exponent - 1)
                / self.scale(exponent)
            )
            return peak_epochs <= settings.max_epochs

        return max(
            _find_min_exponent(is_below_min_entropy),
            _find_min_exponent(is_within_epoch_limit),
        )


def word_count() -> Column:
    """Count a document's words, delimited by ASCII whitespace. This is the default token count."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> DataFrame:
    """Return one row per document occurrence in the mixture. `tokens` is the token count, by default `word_count`.

    Each row has the full `document` as a struct, its `n_tokens`, its source's `weight`, the `exponent`, and the
    occurrence's `epoch`, `block` and `position`. Positions range from 0 to 1 within each source, so sorting by them
    interleaves the sources evenly. Documents in a block share its position and are unordered. A source never exceeds
    its quota and falls short by less than one document.

    A null `source` is treated as a separate source. Documents with no tokens, such as null and empty texts, are
    dropped. Duplicate rows (same source, ID and text) all count toward the quota but are sampled as one document.
    """
    n_tokens = (
        F.zeroifnull(word_count() if tokens is None else tokens)
        .cast("long")
        .alias("n_tokens")
    )
    source_key = F.struct(F.col("source").alias("source")).alias("origin")
    doc_hash = F.xxhash64(F.lit(settings.seed), "doc_id", text_or_empty()).alias("draw")
    has_tokens = F.col("n_tokens") > 0

    doc_sizes = stage(docs.select(source_key, doc_hash, n_tokens)).where(has_tokens)
    quotas = _compute_quotas(doc_sizes, settings)
    doc_blocks = _assign_blocks(doc_sizes, quotas)
    schedule = stage(_schedule_blocks(doc_blocks, settings.seed))
    sources = quotas.join(_find_quota_cutoffs(doc_blocks, schedule), "origin", "left")
    fits = (F.col("room") >= F.col("block_size")).alias("whole")
    plan = schedule.groupBy("origin", "block").agg(
        F.collect_list(F.struct("epoch", "position", fits)).alias("turns")
    )

    wrapped = docs.select(
        source_key, doc_hash, n_tokens, F.struct("*").alias("document")
    )
    nonempty = evaluate_once(wrapped, n_tokens=F.col("n_tokens")).where(has_tokens)
    exploded = join_lookup(
        _assign_blocks(nonempty, sources), plan, ["origin", "block"]
    ).select("*", F.inline("turns"))
    sampled = exploded.where(F.col("whole") | (F.col("draw") <= F.col("last_draw")))
    return sampled.select(
        "document", "n_tokens", "weight", "exponent", "epoch", "block", "position"
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] that satisfies a monotonic `predicate`; return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _compute_quotas(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's sampling weight, token quota and block count.

    Only distinct source sizes are collected to the driver. A corpus of T tokens has fewer than sqrt(2T) of them.
    """
    totals = stage(doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("supply")))
    histogram = np.array(
        sorted(map(tuple, totals.groupBy("supply").count().collect())), np.int64
    ).reshape(-1, 2)
    source_sizes = SourceSizes(*histogram.T)
    exponent = source_sizes.choose_exponent(settings)
    weight = F.try_divide(
        F.pow("supply", F.lit(exponent)), F.lit(source_sizes.scale(exponent))
    )
    quota = F.round(weight * (settings.budget * source_sizes.total)).cast("long")
    return totals.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "quota": F.least(quota, F.floor(F.col("supply") * settings.max_epochs)),
            "blocks": F.ceil(F.col("supply") / settings.block_tokens),
        }
    ).where(F.col("quota") > 0)


def _assign_blocks(docs: DataFrame, sources: DataFrame) -> DataFrame:
    return join_lookup(docs, sources, ["origin"]).withColumn(
        "block", F.pmod("draw", "blocks")
    )


def _schedule_blocks(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Return one row per scheduled block and epoch, with the quota remaining before that block as `room`."""
    blocks = doc_blocks.groupBy("origin", "block", "supply", "quota").agg(
        F.sum("n_tokens").alias("block_size")
    )
    last_epoch = F.expr("int((quota - 1) div supply)")
    block_epochs = blocks.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    permuted = stage(
        block_epochs.withColumn(
            "turn", F.xxhash64(F.lit(seed), "origin", "epoch", "block")
        )
    )
    running = ordered_groups(
        permuted, ["origin"], ["epoch", "turn", "block"]
    ).running_sum(through=F.col("block_size"))
    token_offset = F.col("through") - F.col("block_size")
    schedule = running.withColumns(
        {
            "room": F.col("quota") - token_offset,
            "position": token_offset / F.col("quota"),
        }
    )
    return schedule.where(F.col("room") > 0).select(
        "origin", "block", "block_size", "epoch", "room", "position"
    )


def _find_quota_cutoffs(doc_blocks: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return `last_draw`, the largest document hash that still fits the quota in each source's partial block.

    A source has at most one partial block.
    """
    partial_blocks = schedule.where(F.col("room") < F.col("block_size")).select(
        "origin", "block", "room"
    )
    candidates = join_lookup(doc_blocks, partial_blocks, ["origin", "block"])
    hash_totals = candidates.groupBy("origin", "room", "draw").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    running = hash_totals.withColumn(
        "through", F.sum("n_tokens").over(Window.partitionBy("origin").orderBy("draw"))
    )
    return (
        running.where(F.col("through") <= F.col("room"))
        .groupBy("origin")
        .agg(F.max("draw").alias("last_draw"))
    )
