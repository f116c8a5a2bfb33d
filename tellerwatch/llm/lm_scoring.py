"""Document scoring with a `maxent` language model trained on the full corpus.

A text is tokenized into ASCII-lowercased words followed by one end token. Words are identified by a 64-bit hash.

1. Spark counts every word. The counts grow with the corpus, so they stay in a DataFrame; only the most frequent words
   are broadcast, and rare words are looked up with a join at scoring time.
2. Training hash-partitions the texts into a few shards and makes one update per shard. Tasks compute partial gradient
   sums, Spark aggregates them, and the new weights are broadcast. Apart from floating-point rounding, the model is
   therefore unaffected by partitioning or executor loss.
3. Scoring runs map-side, without shuffling the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.llm.corpus import text_or_empty
from tellerwatch.llm.joins import stage
from tellerwatch.llm.maxent import (
    BRANCHING_FACTOR,
    SMOOTHING,
    ClassTree,
    Lexicon,
    MaxentModel,
)
from tellerwatch.llm.tasks import map_batches, map_partitions, slice_batches
from tellerwatch.llm.word_tokens import Tokens, tokenise
from tellerwatch.operators.skew import salted_join
from tellerwatch.sources.scratch import scratch_folder, scratch_scope

_RANKS_PER_DOUBLING = 8
_TOKENS_PER_FLUSH = 1 << 21
_LEAST_TASK_TOKENS = 1 << 21
_MOST_TASK_TOKENS = 1 << 26
_MIN_ROW_BITS = 14
_BLOCK_ROWS = 1 << 10
_FETCHES = 4
_MAX_LOGIT = 30
_SCORED_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, log_shares double, rare array<long>"


@dataclass(frozen=True)
class MaxentSettings:
    """Training settings for the maxent model. The default `features` are a bigram, a trigram and a skip-bigram.

    Each feature has a weight table that, like a vocabulary, grows with the square root of the training token count, up
    to 2^`most_row_bits` rows. Up to `frequent_words` words are predicted individually. The counts of up to
    `resident_words` words are broadcast; this limit does not affect scores. Each epoch makes `updates` weight updates
    and reads every text once. `prior` is the precision of a Gaussian prior on each weight.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    most_row_bits: int = 17
    frequent_words: int = 4_096
    resident_words: int = 1 << 20
    updates: int = 6
    epochs: int = 1
    prior: float = 6.0

    def __post_init__(self) -> None:
        if not self.features or any(
            not distances or min(distances) < 1 for distances in self.features
        ):
            raise ValueError(
                "each feature needs the distances, from 1, of some preceding words"
            )
        if (
            self.resident_words < self.frequent_words
            or self.updates < 1
            or self.prior <= 0
        ):
            raise ValueError(
                "the frequent words must be resident, and updates and prior must be positive"
            )


@dataclass(frozen=True)
class TrainedModel:
    """A fitted `model`, the `rare_words` (word, count) outside its lexicon, and total and distinct token counts."""

    model: MaxentModel
    rare_words: DataFrame
    tokens: int
    different_tokens: int


def train_maxent(
    docs: DataFrame, settings: MaxentSettings = MaxentSettings()
) -> TrainedModel:
    """Train on the full text of every document, without deduplication. A null or empty text is a single end token.

    Empty input produces a model that maps every token to the single unknown word, which has probability 1.
    """
    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    partial_counts = map_batches(
        texts, _count_words, "word long, ending int, count long"
    )
    counts = stage(
        partial_counts.groupBy("word").agg(
            F.min("ending").alias("ending"), F.sum("count").alias("count")
        )
    )

    # Bucket words into log-scale frequency ranks, so the collected histogram has at most a few hundred rows.
    rank = F.floor(F.log2("count") * _RANKS_PER_DOUBLING)
    histogram = sorted(
        counts.groupBy(rank).agg(F.count("*"), F.sum("count")).collect(), reverse=True
    )
    is_resident = rank > _find_cutoff_rank(histogram, settings.resident_words)
    is_frequent = rank > _find_cutoff_rank(histogram, settings.frequent_words)
    suffix_masses = dict(
        counts.groupBy("ending").agg(F.sum(F.col("count") + SMOOTHING)).collect()
    )
    lexicon = _build_lexicon(
        counts.where(is_resident).withColumn("is_frequent", is_frequent), suffix_masses
    )
    pa.default_memory_pool().release_unused()

    vocab_size = sum(row[1] for row in histogram)
    n_tokens = sum(row[2] for row in histogram)
    return TrainedModel(
        _fit(texts, lexicon, n_tokens, settings),
        counts.where(~is_resident),
        n_tokens,
        vocab_size,
    )


def score_documents(docs: DataFrame, trained: TrainedModel) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens`, in-vocabulary count `n_known`, and log10 probability `score`.

    `base_score` is the score under a unigram model with add-0.5 smoothing and one unknown word. A null or empty text
    is a single end token, texts are never truncated, and duplicate input rows produce identical output rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(trained.model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_batch(broadcast_model.value, batch)
            for batch in slice_batches(batches)
        )

    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    # The generated row IDs are nondeterministic, so materialize them before anything is derived from them.
    scored = stage(
        map_batches(texts, score_batches, _SCORED_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_tokens = scored.select("row", F.explode("rare").alias("word"))
    matches = salted_join(
        rare_tokens, trained.rare_words.hint("merge"), ["word"], ["row"]
    ).groupBy("row")
    adjustments = matches.agg(
        F.count("*").alias("found"),
        F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
    )

    log_counts = F.col("log_counts") + F.zeroifnull("gain")
    log_total = math.log10(trained.tokens + SMOOTHING * (trained.different_tokens + 1))
    return scored.join(adjustments, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("found")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_shares")).alias("score"),
    )


def _tokens(batch: pa.RecordBatch) -> Tokens:
    return tokenise([text.lower() for text in batch["text"].to_pylist()])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts, flushing every few million tokens, so each word is shuffled only once per flush."""

    def aggregate_counts(buffer: list[Tokens]) -> pa.RecordBatch:
        hashes, suffixes, _ = map(np.concatenate, zip(*buffer, strict=True))
        order = hashes.argsort()
        hashes = hashes.take(order)
        run_starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        words = hashes[run_starts].view(np.int64)
        counts = np.diff(run_starts, append=len(hashes))
        return pa.record_batch(
            {"word": words, "ending": suffixes[order[run_starts]], "count": counts}
        )

    buffer = []
    for batch in slice_batches(batches):
        buffer.append(_tokens(batch))
        if sum(len(tokens.hashes) for tokens in buffer) >= _TOKENS_PER_FLUSH:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _build_lexicon(
    resident_words: DataFrame, suffix_masses: dict[int, float]
) -> Lexicon:
    words, *other_columns = (
        column.to_numpy() for column in resident_words.toArrow().columns
    )
    return Lexicon.build(words.view(np.uint64), *other_columns, suffix_masses)


def _find_cutoff_rank(histogram: list[tuple[int, int, int]], max_words: int) -> int:
    """Return the highest rank that does not fit within the `max_words` most frequent words, or -1 if all fit."""
    for rank, n_words, _ in histogram:
        if (max_words := max_words - n_words) < 0:
            return rank
    return -1


@scratch_scope()
def _fit(
    texts: DataFrame, lexicon: Lexicon, n_tokens: int, settings: MaxentSettings
) -> MaxentModel:
    spark = texts.sparkSession
    tree = ClassTree.build(lexicon.masses)
    row_bits = min(
        max(n_tokens.bit_length() // 2 + 3, _MIN_ROW_BITS), settings.most_row_bits
    )
    weights = np.zeros(
        (len(settings.features) << row_bits, BRANCHING_FACTOR), np.float32
    )
    precision = np.full_like(weights, settings.prior)

    folder = scratch_folder(spark, "shares")
    sharded = texts.withColumn(
        "share", F.pmod(F.xxhash64("text"), F.lit(settings.updates))
    )
    sharded.write.parquet(folder.path, mode="append", partitionBy="share")
    shards = [name for name in folder.names() if name.startswith("share=")]
    # Each task emits sums as large as the weight matrix, so it needs many more tokens than that to amortize the cost.
    max_tasks, min_tasks = (
        math.ceil(n_tokens / settings.updates / n)
        for n in (_LEAST_TASK_TOKENS, _MOST_TASK_TOKENS)
    )
    n_tasks = max(min(max_tasks, spark.sparkContext.defaultParallelism), min_tasks)

    structure = spark.sparkContext.broadcast((lexicon, tree, settings.features))
    for shard in shards * settings.epochs:
        shard_texts = (
            spark.read.schema(texts.schema)
            .parquet(folder.child(shard).path)
            .coalesce(n_tasks)
        )
        with scratch_scope():
            for start, sums in (
                _gradient_sums(shard_texts, structure, weights)
                .coalesce(_FETCHES)
                .toLocalIterator()
            ):
                block, counts = slice(start, start + _BLOCK_ROWS), np.frombuffer(
                    sums, np.float32
                )
                _update_weights(
                    weights[block],
                    precision[block],
                    counts.reshape(2, -1, BRANCHING_FACTOR),
                    len(settings.features),
                )
    structure.destroy()
    return MaxentModel(lexicon, tree, settings.features, weights)


def _gradient_sums(
    texts: DataFrame, structure: Broadcast, weights: np.ndarray
) -> DataFrame:
    """Aggregate observed and expected counts over `texts`, as `sums` per block of weight rows starting at `first`."""
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(weights)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = MaxentModel(*structure.value, broadcast_weights.value)
        observed = np.zeros(model.weights.shape, np.uint32)
        expected = np.zeros(model.weights.shape)
        for batch in slice_batches(batches):
            model.tally(_tokens(batch), observed, expected)
        for start in range(0, len(observed), _BLOCK_ROWS):
            sums = np.array(
                [
                    counts[start : start + _BLOCK_ROWS]
                    for counts in (observed, expected)
                ],
                np.float32,
            )
            yield pa.record_batch({"first": [start], "sums": [sums.tobytes()]})

    def merge_partial_sums(blocks: Iterator[tuple]) -> Iterator[tuple]:
        for start, group in groupby(blocks, itemgetter(0)):
            total = sum(
                np.frombuffer(sums, np.float32).astype(np.float64) for _, sums in group
            )
            yield start, total.astype(np.float32).tobytes()

    schema = "first long, sums binary"
    by_block = (
        map_batches(texts, compute_partial_sums, schema)
        .repartition("first")
        .sortWithinPartitions("first")
    )
    totals = stage(map_partitions(by_block, merge_partial_sums, schema))
    broadcast_weights.destroy()
    return totals


def _update_weights(
    weights: np.ndarray, precision: np.ndarray, sums: np.ndarray, n_features: int
) -> None:
    """Apply an in-place gradient step, scaled per weight by its curvature and accumulated `precision`.

    When the observed and expected counts are close, this is a diagonal Newton step. Otherwise, the logarithm keeps it
    as stable as iterative scaling. The step is damped because all of a token's features correct the same error.
    """
    (observed, expected), damping = sums, min(1.5 / n_features, 1)
    weights += damping * np.log(
        (observed + damping * precision) / (expected + damping * precision)
    )
    weights.clip(-_MAX_LOGIT / n_features, _MAX_LOGIT / n_features, out=weights)
    precision += np.minimum(observed, expected)


def _score_batch(model: MaxentModel, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Score a batch of documents, returning the two log-probability terms in separate columns.

    A word's probability is its smoothed count times its symbol's probability per unit mass. Words outside the lexicon
    are listed in `rare` and treated as unseen until their counts are joined in.
    """
    tokens = _tokens(batch)
    symbols, counts = model.lexicon.look_up(tokens)
    log_ratios = model.log10_symbols(tokens.hashes, symbols) - np.log10(
        model.lexicon.masses
    ).take(symbols)
    starts = tokens.lengths.cumsum() - tokens.lengths
    n_known = np.add.reduceat(counts > 0, starts, dtype=np.int64)
    rare_offsets = np.concatenate([[0], (tokens.lengths - n_known).cumsum()]).astype(
        np.int32
    )
    columns = {
        "doc_id": batch["doc_id"],
        "n_tokens": tokens.lengths,
        "n_known": n_known,
        "log_counts": np.add.reduceat(np.log10(counts + SMOOTHING), starts),
        "log_shares": np.add.reduceat(log_ratios, starts),
        "rare": pa.ListArray.from_arrays(
            rare_offsets, tokens.hashes[counts == 0].view(np.int64)
        ),
    }
    return pa.record_batch(columns)
