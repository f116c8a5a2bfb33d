"""Byte n-gram models with modified Kneser-Ney smoothing (Chen and Goodman, 1998), trained with Spark.

Byte-level models need no word segmentation, so they work for any script. A model scores its own training corpus,
so scoring uses leave-one-out probabilities; otherwise gibberish would look as likely as anything else that occurs
once. Each n-gram is packed into a long, with the predicted byte in the most significant position.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.llm.corpus import KEY
from tellerwatch.llm.joins import join_lookup, stage
from tellerwatch.llm.tasks import map_partitions
from tellerwatch.llm.windows import MULTIPLIER, blocks, packed_windows

# Costs are negative log probabilities in fixed point (millionths), so sums do not depend on aggregation order.
COST_UNITS = 1_000_000
SCORE_FIELDS = "cost long, rare_grams array<long>, rare_times array<long>"

# Start and end sentinels. These bytes never occur in valid UTF-8.
_START, _END = b"\xff", b"\xfe"
_ALPHABET_SIZE = 256
_MAX_BUFFERED_NGRAMS = 1 << 22


def ngrams(text: bytes, order: int) -> Iterator[np.ndarray]:
    """Yield blocks of packed n-grams: one n-gram ending at each byte of `text`, plus one for the end sentinel."""
    for _, block in blocks(_START * (order - 1) + text + _END, order):
        yield packed_windows(block, order).view(np.int64)


class NgramCostIndex:
    """N-gram cost lookup backed by a sorted hash array. Hashes are uniform, so they are indexed by their high bits."""

    def __init__(
        self, order: int, models: np.ndarray, grams: np.ndarray, costs: np.ndarray
    ) -> None:
        self.order = order
        hashes = _hashes(models, grams)
        sort_indices = hashes.argsort()
        self._hashes = np.append(
            hashes[sort_indices], np.uint64(np.iinfo(np.uint64).max)
        )
        self._costs = np.append(costs[sort_indices], np.int32(0))
        self._slot_bits = len(self._hashes).bit_length() + 1

    def score(self, model: int, text: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        """Return a text's `SCORE_FIELDS`: the total cost of indexed n-grams, and the missing n-grams with counts."""
        cost, missing = 0, []
        for grams in ngrams(text, self.order):
            query_hashes = _hashes(model, grams)
            positions = self._search(query_hashes)
            found = self._hashes[positions] == query_hashes
            cost += int((self._costs[positions] * found).sum())
            missing.append(grams[~found])
        return cost, *np.unique(np.concatenate(missing), return_counts=True)

    def _search(self, query_hashes: np.ndarray) -> np.ndarray:
        positions = self._slots[
            (query_hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)
        ].astype(np.int64)
        pending = np.flatnonzero(self._hashes[positions] < query_hashes)
        while pending.size:
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < query_hashes[pending]]
        return positions

    @cached_property
    def _slots(self) -> np.ndarray:
        """Lookup table from each high-bit prefix to the index of the first hash with an equal or greater prefix."""
        hash_slots = (self._hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)
        return np.arange(len(hash_slots), dtype=np.int32).repeat(
            np.diff(hash_slots, prepend=-1)
        )


@dataclass(frozen=True)
class NgramModels:
    """A broadcast index of the most frequent n-grams (`resident`) and a DataFrame of the rest, if any (`rare`)."""

    resident: Broadcast[NgramCostIndex]
    rare: DataFrame | None

    def complete(self, scores: DataFrame) -> DataFrame:
        """Add the cost of rare n-grams to the `cost` column of `scores`, which must be staged and keyed."""
        partial_scores = scores.drop("rare_grams", "rare_times")
        if self.rare is None:
            return partial_scores
        counts = scores.select(
            KEY,
            "model",
            F.inline(F.arrays_zip("rare_grams", "rare_times")).alias("gram", "times"),
        )
        with_costs = join_lookup(counts, self.rare, ["model", "gram"]).distinct()
        rare_costs = with_costs.groupBy(KEY, "model").agg(
            F.sum(F.col("times") * F.col("cost")).alias("owed")
        )
        joined = join_lookup(partial_scores, rare_costs, [KEY, "model"], "left")
        return joined.withColumn("cost", F.col("cost") + F.zeroifnull("owed")).drop(
            "owed"
        )


def train(texts: DataFrame, order: int, max_broadcast_ngrams: int) -> NgramModels:
    """Train one model per value of the long column `model`, using every byte of `text` without pruning.

    At most `max_broadcast_ngrams` are collected and broadcast. The limit affects the query plan but not the scores.
    """
    if not 2 <= order <= 7:
        raise ValueError("n-grams have two to seven bytes")
    costs = stage(estimate_costs(count_ngrams(texts, order), order))
    freq_bucket = F.floor(F.log2("times"))
    capacity, cutoff = max_broadcast_ngrams, -1
    for bucket, size in sorted(
        costs.groupBy(freq_bucket).count().collect(), reverse=True
    ):
        capacity -= size
        if capacity < 0:
            cutoff = bucket
            break
    columns = ["model", "gram", "cost"]
    frequent = costs.where(freq_bucket > cutoff).select(*columns).toArrow()
    index_bc = texts.sparkSession.sparkContext.broadcast(
        NgramCostIndex(order, *map(np.asarray, frequent.columns))
    )
    return NgramModels(
        index_bc,
        costs.where(freq_bucket <= cutoff).select(*columns) if capacity < 0 else None,
    )


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count the occurrences (`times`) of each `gram` per `model`."""
    schema = "model long, grams array<long>, counts array<long>"
    partial_counts = map_partitions(
        texts.select("model", "text"), partial(_count_partition_ngrams, order), schema
    )
    exploded = partial_counts.select(
        "model", F.inline(F.arrays_zip("grams", "counts")).alias("gram", "times")
    )
    return stage(exploded.groupBy("model", "gram").agg(F.sum("times").alias("times")))


def estimate_costs(counts: DataFrame, order: int) -> DataFrame:
    """Add each n-gram's leave-one-out `cost` under the interpolated model to `counts`."""
    weights = stage(_interpolation_weights(stage(_adjusted_counts(counts, order))))
    uniform = F.lit(1 / _ALPHABET_SIZE)
    probs = _interpolate(
        weights.where(F.col("width") == 1).withColumns(
            {"shorter": uniform, "shorter_out": uniform}
        )
    )
    for width in range(2, order + 1):
        lower_order = probs.drop("times").toDF(
            "model", "suffix", "shorter", "shorter_out"
        )
        higher_order = weights.where(F.col("width") == width).withColumn(
            "suffix", F.shiftright("gram", 8)
        )
        probs = _interpolate(higher_order.join(lower_order, ["model", "suffix"]))
    return probs.select(
        "model",
        "gram",
        "times",
        F.rint(-F.log("left_out") * COST_UNITS).cast("int").alias("cost"),
    )


def _hashes(model: int | np.ndarray, grams: np.ndarray) -> np.ndarray:
    return (grams ^ model).view(np.uint64) * MULTIPLIER


def _count_partition_ngrams(
    order: int, partition: Iterator[tuple[int, bytes]]
) -> Iterator[tuple]:
    """Pre-aggregate n-gram counts in a fixed-size buffer, so Spark aggregates far fewer rows than one per byte."""
    buffers: dict[int, list[np.ndarray]] = defaultdict(list)

    def flush() -> Iterator[tuple]:
        while buffers:
            model, chunks = buffers.popitem()
            yield model, *np.unique(np.concatenate(chunks), return_counts=True)

    n_buffered = 0
    for model, text in partition:
        for grams in ngrams(text, order):
            buffers[model].append(grams)
            n_buffered += len(grams)
            if n_buffered >= _MAX_BUFFERED_NGRAMS:
                yield from flush()
                n_buffered = 0
    yield from flush()


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return counts for each `width`. Lower orders use continuation counts (distinct preceding bytes)."""
    suffixes = (
        F.struct(
            F.lit(width).alias("width"),
            F.shiftright("gram", 8 * (order - width)).alias("gram"),
        )
        for width in range(2, order + 1)
    )
    continuations = (
        counts.select("model", F.inline(F.array(*suffixes)))
        .distinct()
        .groupBy(
            "model",
            (F.col("width") - 1).alias("width"),
            F.shiftright("gram", 8).alias("gram"),
        )
        .agg(F.count("*").alias("times"))
    )
    return continuations.unionByName(counts.withColumn("width", F.lit(order)))


def _discounts(counts: DataFrame) -> DataFrame:
    """Estimate discounts for counts of 0, 1, 2 and 3+. Null or non-positive estimates fall back to half the count."""
    n = {k: F.count_if(F.col("times") == k) for k in range(1, 5)}
    ratio = F.try_divide(n[1], n[1] + 2 * n[2])
    estimates = {
        k: k - (k + 1) * ratio * F.try_divide(n[k + 1], n[k]) for k in (1, 2, 3)
    }
    discounts = (
        F.when(estimate > 0, estimate).otherwise(k / 2)
        for k, estimate in estimates.items()
    )
    return counts.groupBy("model", "width").agg(
        F.array(F.lit(0.0), *discounts).alias("discounts")
    )


def _interpolation_weights(counts: DataFrame) -> DataFrame:
    """Compute discounted probabilities (`own`), context `backoff` weights and their leave-one-out variants."""

    def discount(count: Column) -> Column:
        return F.get("discounts", F.least(count, F.lit(3)).cast("int"))

    # A context has at most 256 continuations, so window partitions stay small.
    window = Window.partitionBy("model", "width", "context")
    with_context = counts.withColumn(
        "context", F.expr("gram & (shiftleft(1L, 8 * (width - 1)) - 1)")
    )
    freq = F.col("times")
    loo_freq = F.col("times") - 1
    total = F.sum(freq).over(window)
    backoff_mass = sum(
        F.count_if(F.least(freq, F.lit(3)) == n).over(window) * F.get("discounts", n)
        for n in (1, 2, 3)
    )
    loo_backoff_mass = backoff_mass - discount(freq) + discount(loo_freq)
    return join_lookup(with_context, _discounts(counts), ["model", "width"]).select(
        *counts.columns,
        ((freq - discount(freq)) / total).alias("own"),
        (backoff_mass / total).alias("backoff"),
        F.zeroifnull(F.try_divide(loo_freq - discount(loo_freq), total - 1)).alias(
            "own_out"
        ),
        F.coalesce(F.try_divide(loo_backoff_mass, total - 1), F.lit(1.0)).alias(
            "backoff_out"
        ),
    )


def _interpolate(weights: DataFrame) -> DataFrame:
    """Interpolate with the lower-order model. Leaving out a singleton n-gram also decrements its suffix's count."""
    loo_suffix_prob = F.when(F.col("times") == 1, F.col("shorter_out")).otherwise(
        F.col("shorter")
    )
    return weights.select(
        "model",
        "gram",
        "times",
        (F.col("own") + F.col("backoff") * F.col("shorter")).alias("counted"),
        (F.col("own_out") + F.col("backoff_out") * loo_suffix_prob).alias("left_out"),
    )
