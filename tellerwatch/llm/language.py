"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2017). Spark draws a bounded,
stratified sample and extracts its subword features, and the model is fitted on the driver with stochastic gradient
descent (SGD). Its size is fixed by its settings, and it is broadcast to classify full texts without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.llm.corpus import text_or_empty
from tellerwatch.llm.joins import join_lookup, stage
from tellerwatch.llm.tasks import map_rows
from tellerwatch.llm.windows import MULTIPLIER, blocks, packed_windows
from tellerwatch.operators.picks import top_per_key

UNDETERMINED = "und"

_SPACE = ord(" ")
_NON_LETTER_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_WORD = re.compile(r"\S{1,64}")
_SUBWORD_BYTES = (2, 3, 4)
_SPARE_TEXTS = 50
_BATCH_SIZE = 32
_HOLDOUT_INTERVAL = 5
_EXCERPT_SIZES = (4, 8, 16, 32, 64, 256)
_TEMPERATURES = np.geomspace(0.1, 10, 25)
_HALF_EVIDENCE_GRID = (0, 4, 16, 64)
_MIN_CONFIDENCE = 0.51


@dataclass(frozen=True)
class LanguageSettings:
    """Sampling, training and calibration settings for language identification.

    The sample has at most `texts_per_language` distinct texts per language and `max_texts` in total. All subwords of
    each text are counted and hashed to 2^`bucket_bits` embeddings of size `dimensions`. Each epoch samples one short
    excerpt per text, and one extra epoch uses the full texts. The confidence threshold is chosen to reach
    `target_precision` on a 20% holdout set, evaluated on full texts and on excerpts of several lengths.
    """

    texts_per_language: int = 1_000
    max_texts: int = 50_000
    bucket_bits: int = 17
    dimensions: int = 16
    epochs: int = 8
    least_steps: int = 600
    learning_rate: float = 2.0
    target_precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. Logits are divided by `temperature`, and halved for a text of `half_evidence` subwords."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    half_evidence: int = 0
    least_confidence: float = _MIN_CONFIDENCE

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the most likely language, its calibrated probability, and whether that meets the threshold."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        total = np.zeros(self.embeddings.shape[1])
        count = 0
        for buckets in hash_subwords(text, len(self.embeddings).bit_length() - 1):
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        probabilities = self.probabilities(total / count, count)
        best = probabilities.argmax()
        return (
            self.languages[best],
            float(probabilities[best]),
            bool(probabilities[best] >= self.least_confidence),
        )

    def probabilities(self, means: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        """Return per-language probabilities given each text's mean embedding and subword count."""
        return _softmax(
            means
            @ self.weights
            * (counts / (counts + self.half_evidence) / self.temperature)
        )


class Example(NamedTuple):
    """Features of a sampled text: its hash `buckets`, their `counts`, and an `excerpt` of subwords for calibration.

    The excerpt is grouped by word, so a prefix resembles a real short text, whose subwords are highly correlated.
    """

    buckets: np.ndarray
    counts: np.ndarray
    excerpt: np.ndarray


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on the `text` and `lang` columns of a bounded sample that is independent of how `docs` is partitioned.

    Rows with a null `lang` or no letters are ignored, and duplicates count once. If there is no training data, the
    model has no languages and labels every text as undetermined.
    """
    labels, examples = _sample_examples(docs, settings)
    languages, targets = np.unique(labels, return_inverse=True)
    rng = np.random.default_rng(settings.seed)
    model = LanguageModel(
        tuple(languages),
        np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32),
        rng.normal(
            0, settings.dimensions**-0.5, (settings.dimensions, len(languages))
        ).astype(np.float32),
    )
    if not model.languages:
        return model
    index_in_language = np.arange(len(targets)) - targets.searchsorted(targets)
    is_holdout = index_in_language % _HOLDOUT_INTERVAL == _HOLDOUT_INTERVAL - 1
    _fit_sgd(
        model,
        list(compress(examples, ~is_holdout)),
        targets[~is_holdout],
        settings,
        rng,
    )
    if not is_holdout.any():
        return model
    return _calibrate(
        model,
        list(compress(examples, is_holdout)),
        targets[is_holdout],
        settings.target_precision,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its text, returning `doc_id`, `lang_pred`, `score` and `accepted`.

    Null texts and texts with no letters are undetermined with score 0. Ties are broken by language name, ascending.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_row(doc_id: int | None, text: str) -> Iterator[tuple]:
        yield doc_id, *broadcast_model.value.predict(text)

    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return map_rows(
        texts,
        predict_row,
        "doc_id long, lang_pred string, score double, accepted boolean",
    )


def hash_subwords(text: str, bucket_bits: int) -> Iterator[np.ndarray]:
    """Yield blocks of hash buckets for the byte n-grams (n = 2 to 4) of each lowercased, space-padded word."""
    normalized = b" " + text.lower().encode().translate(_NON_LETTER_TO_SPACE) + b" "
    for width in _SUBWORD_BYTES:
        for _, block in blocks(normalized, width):
            in_word = np.frombuffer(block, np.uint8) != _SPACE
            second = in_word[1 : len(block) - width + 2]
            penultimate = in_word[width - 2 : -1]
            is_subword = second | penultimate if width == 2 else second & penultimate
            hashes = packed_windows(block, width).compress(is_subword) * MULTIPLIER
            yield (hashes >> np.uint64(64 - bucket_bits)).view(np.int64)


def gradient_step(
    model: LanguageModel,
    buckets: Sequence[np.ndarray],
    freqs: Sequence[np.ndarray],
    targets: np.ndarray,
    lr: float,
) -> None:
    """Apply one in-place SGD step on the log loss, given each text's `buckets` and their relative frequencies."""
    embeddings = model.embeddings
    weights = model.weights
    means = np.array(
        [
            freq @ embeddings.take(ids, axis=0)
            for ids, freq in zip(buckets, freqs, strict=True)
        ]
    )
    errors = _softmax(means @ weights)
    errors[np.arange(len(targets)), targets] -= 1
    updates = (lr * errors @ weights.T).repeat(
        list(map(len, buckets)), axis=0
    ) * np.concatenate(freqs)[:, None]
    flat_indices = np.concatenate(buckets)[:, None] * embeddings.shape[1] + np.arange(
        embeddings.shape[1]
    )
    np.subtract.at(
        embeddings.ravel(),
        flat_indices.ravel(),
        updates.astype(embeddings.dtype).ravel(),
    )
    weights -= lr / len(targets) * means.T @ errors


def _sample_examples(
    docs: DataFrame, settings: LanguageSettings
) -> tuple[np.ndarray, list[Example]]:
    """Collect a stratified sample and return its labels and examples, sorted by language."""

    def extract_features(lang: str, text_hash: int, text: str) -> Iterator[tuple]:
        counts = np.zeros(1 << settings.bucket_bits, np.float32)
        for buckets in hash_subwords(text, settings.bucket_bits):
            unique_buckets, bucket_counts = np.unique(buckets, return_counts=True)
            counts[unique_buckets] += bucket_counts
        rng = np.random.default_rng(text_hash % (1 << 64))
        words = _WORD.findall(text)
        excerpt = []
        for i in rng.permutation(len(words)):
            excerpt += rng.permutation(
                np.concatenate(list(hash_subwords(words[i], settings.bucket_bits)))
            ).tolist()
            if len(excerpt) >= _EXCERPT_SIZES[-1]:
                break
        nonzero_buckets = np.flatnonzero(counts > 0).astype(np.int32)
        yield lang, text_hash, nonzero_buckets, counts[nonzero_buckets], excerpt[
            : _EXCERPT_SIZES[-1]
        ]

    labelled = docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        F.col("lang").cast("string"),
        F.xxhash64(F.lit(settings.seed), "text").alias("draw"),
        "text",
    )
    distinct_keys = stage(labelled.select("lang", "draw").distinct())
    # Hashes are uniform, so they approximate each text's rank. Prefilter on that to rank only likely candidates.
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    with_counts = join_lookup(
        distinct_keys, distinct_keys.groupBy("lang").count(), ["lang"]
    )
    candidates = with_counts.where(
        approx_rank <= 2 * settings.texts_per_language + _SPARE_TEXTS
    ).drop("count")
    ranked = top_per_key(
        candidates, ["lang"], [F.col("draw")], settings.texts_per_language, "place"
    )
    sampled = (
        ranked.orderBy("place", "draw", "lang").limit(settings.max_texts).drop("place")
    )
    texts = (
        join_lookup(labelled, sampled, ["lang", "draw"])
        .distinct()
        .withColumn("text", F.make_valid_utf8("text"))
    )
    schema = "lang string, draw long, buckets array<int>, counts array<float>, excerpt array<int>"
    table = (
        map_rows(texts, extract_features, schema)
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    columns = (
        [entry.values.to_numpy() for entry in table[name]] for name in Example._fields
    )
    return np.array(table["lang"].to_pylist(), object), list(map(Example, *columns))


def _fit_sgd(
    model: LanguageModel,
    examples: list[Example],
    targets: np.ndarray,
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> None:
    """Fit the model in place with SGD, interleaving full-text batches evenly among excerpt batches.

    Each excerpt is resampled from all of its text's subwords, so that the model also learns to classify short texts.
    """
    full_text_batches = np.array_split(
        rng.permutation(len(targets)), -(-len(targets) // _BATCH_SIZE)
    )
    n_steps = max(settings.least_steps, (settings.epochs + 1) * len(full_text_batches))
    full_text_schedule = {
        i * n_steps // len(full_text_batches): rows
        for i, rows in enumerate(full_text_batches)
    }
    cum_counts = [example.counts.cumsum(dtype=np.float64) for example in examples]
    for step, lr in enumerate(
        np.linspace(settings.learning_rate, 0, n_steps, endpoint=False).tolist()
    ):
        if (rows := full_text_schedule.get(step)) is not None:
            buckets = [examples[row].buckets for row in rows]
            freqs = [examples[row].counts / examples[row].counts.sum() for row in rows]
        else:
            rows, size = rng.integers(len(targets), size=_BATCH_SIZE), rng.choice(
                _EXCERPT_SIZES[1:-1]
            )
            samples = (
                cum_counts[row].searchsorted(rng.random(size) * cum_counts[row][-1])
                for row in rows
            )
            buckets = [
                examples[row].buckets[indices]
                for row, indices in zip(rows, samples, strict=True)
            ]
            freqs = np.full((_BATCH_SIZE, size), 1 / size, np.float32)
        gradient_step(model, buckets, freqs, targets[rows], lr)


def _calibrate(
    model: LanguageModel, examples: list[Example], targets: np.ndarray, precision: float
) -> LanguageModel:
    """Grid-search the logit scaling to minimize log loss on full texts and excerpts, then set the threshold."""
    excerpts = [
        example.excerpt[:size] for size in _EXCERPT_SIZES for example in examples
    ]
    texts = [
        *((excerpt, np.ones(len(excerpt))) for excerpt in excerpts),
        *(example[:2] for example in examples),
    ]
    n_subwords = np.array([counts.sum() for _, counts in texts])[:, None]
    means = (
        np.array(
            [counts @ model.embeddings[buckets] for buckets, counts in texts],
            np.float64,
        )
        / n_subwords
    )
    labels = np.tile(targets, len(_EXCERPT_SIZES) + 1)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(means, n_subwords)[np.arange(len(labels)), labels]
            + 1e-12
        ).mean()

    param_grid = product(_TEMPERATURES.tolist(), _HALF_EVIDENCE_GRID)
    best = min(
        (
            replace(model, temperature=temp, half_evidence=half)
            for temp, half in param_grid
        ),
        key=log_loss,
    )
    # Also check excerpts on their own: full texts are easy to classify and must not mask errors on excerpts.
    probabilities = best.probabilities(means, n_subwords)
    subsets = (slice(None), slice(len(excerpts)))
    threshold = max(
        _find_confidence_threshold(probabilities[subset], labels[subset], precision)
        for subset in subsets
    )
    return replace(best, least_confidence=threshold)


def _find_confidence_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold that reaches `precision`, floored at `_MIN_CONFIDENCE`, or infinity if none does."""
    order = np.argsort(-probabilities.max(axis=1), kind="stable")
    is_correct = (probabilities.argmax(axis=1) == labels)[order]
    valid_cutoffs = np.flatnonzero(
        is_correct.cumsum() >= precision * np.arange(1, len(labels) + 1)
    )
    return (
        max(float(probabilities[order[valid_cutoffs[-1]]].max()), _MIN_CONFIDENCE)
        if valid_cutoffs.size
        else np.inf
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
