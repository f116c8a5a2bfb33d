"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and Golay-code fuzzy hashing.

A fingerprint is split into `max_distance + 1` segments. For two fingerprints within that Hamming distance, some segment
is identical and is followed, cyclically, by two segments that differ in at most two bits in total, so the next 23 bits
decode to a common codeword. Pairing each segment with each nearby codeword's index therefore gives bucket keys such
that near duplicates always share one. At the default distance of two, a fingerprint has about 16 keys of 33 or 34 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tellerwatch.llm import golay
from tellerwatch.llm.corpus import KEY, KEY_FIELD, filter_documents, keyed_bytes
from tellerwatch.llm.joins import join_lookup, stage
from tellerwatch.llm.tasks import map_batches, map_rows
from tellerwatch.llm.windows import BLOCK_SIZE
from tellerwatch.operators.components import connected_components

_BITS = 64
_SEED = 42
# With more than five segments, the decoded bits would span more than two segments.
_MAX_HAMMING_DISTANCE = 4


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash: `shingle_words` words per shingle, and a Hamming distance threshold of `max_distance`.

    Buckets with more than `bucket_size` distinct fingerprints use a linear-time algorithm instead of a self-join.
    This generates 65 rows per fingerprint for distances up to two, but 65^2 for distances of three or four, where keys
    also shrink to 28 and 24 bits. Raise `bucket_size` to a few thousand for those distances.
    """

    shingle_words: int = 3
    max_distance: int = 2
    bucket_size: int = 32

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 1 <= self.max_distance <= _MAX_HAMMING_DISTANCE
        ):
            raise ValueError(
                f"shingles need a word, and the keys find distances of 1 to {_MAX_HAMMING_DISTANCE} bits"
            )


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Group documents into connected components of matching fingerprints, marking each group's lowest `doc_id` as kept.

    Returns one row per document with `doc_id`, `fingerprint` (a signed long), `component_id`, `group_size` and `kept`.
    Null or blank texts have a fingerprint of zero and are matched like any other. Null ids rank last. Exactly one row
    per group is `kept`, even if that row has exact duplicates.
    """
    return _flag_duplicates(docs, settings).select(
        f"{KEY}.doc_id", "fingerprint", "component_id", "group_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` marks as `kept`."""
    return filter_documents(docs, _flag_duplicates(docs, settings))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bitwise strict majority of its shingles' XXH64 hashes, after ASCII lowercasing."""
    words = text.lower().split()
    if not words:
        return 0
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxh64_intdigest,
            map(b" ".join, zip(*shifted_words, strict=False)),
            repeat(_SEED),
        ),
        "<u8",
    )
    bit_counts = sum(
        np.unpackbits(hashes[start : start + BLOCK_SIZE].view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
        for start in range(0, len(hashes), BLOCK_SIZE)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return verified edges (left, right) connecting all near duplicates. The `fingerprint` column must be unique."""
    add_keys = partial(_add_fuzzy_keys, settings.max_distance)
    keys = stage(
        map_batches(
            fingerprints.select("fingerprint"),
            add_keys,
            "fingerprint long, buckets array<long>",
        )
    )
    bucket_entries = keys.select(
        "fingerprint", F.explode(F.array_distinct("buckets")).alias("bucket")
    )
    shared_buckets = bucket_entries.groupBy("bucket").count().where(F.col("count") > 1)
    candidates = stage(join_lookup(bucket_entries, shared_buckets, ["bucket"]))
    is_oversized = F.col("count") > settings.bucket_size

    left, right = (
        candidates.where(~is_oversized).select(
            "bucket", F.col("fingerprint").alias(side)
        )
        for side in ("left", "right")
    )
    distance = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    matched_pairs = left.join(right, "bucket").where(
        (F.col("left") < F.col("right")) & (distance <= settings.max_distance)
    )
    oversized_members = candidates.where(is_oversized).select("fingerprint").distinct()
    return matched_pairs.select("left", "right").union(
        _link_oversized_buckets(oversized_members, settings.max_distance)
    )


def fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a row of bucket keys per unsigned fingerprint. Fingerprints within `max_distance` bits share a key."""
    boundaries = [
        _BITS * index // (max_distance + 1) for index in range(max_distance + 2)
    ]
    keys = []
    for index, (start, end) in enumerate(pairwise(boundaries)):
        segment = _bits(fingerprints, start, end - start) * len(boundaries) + index
        codewords = golay.nearby_codewords(
            _bits(fingerprints, end % _BITS, golay.WORD_BITS)
        )
        keys.append(segment[:, None] << golay.INDEX_BITS | codewords)
    return np.hstack(keys)


def _add_fuzzy_keys(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = fuzzy_keys(batch["fingerprint"].to_numpy().view(np.uint64), max_distance)
        offsets = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
        yield batch.append_column(
            "buckets", pa.ListArray.from_arrays(offsets, keys.ravel())
        )


def _bits(values: np.ndarray, start: int, count: int) -> np.ndarray:
    """Extract `count` bits starting at `start`, wrapping around to bit 0."""
    rotated = values >> np.uint64(start) | values << np.uint64(-start % _BITS)
    return (rotated & np.uint64((1 << count) - 1)).astype(np.int64)


def _link_oversized_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link near-duplicate fingerprints without pairwise comparison, which is too expensive for large groups.

    Uses a meet-in-the-middle search: each fingerprint generates variants with up to `max_distance // 2` bits flipped,
    and masks one more bit if the distance is odd. At most 65 fingerprints share a variant at a distance of two or
    three, and 2,081 at four. These are all within `max_distance` of each other, so each is linked to the smallest.
    """
    original = F.col("fingerprint")
    variant = F.col("place")
    bit_mask = F.col("step")
    bit_masks = F.lit(
        [0, *(1 << bit for bit in range(_BITS - 1)), -(1 << _BITS - 1)]
    ).cast("array<long>")
    variants = fingerprints.withColumn("place", original)
    partition_keys = [variant]
    for _ in range(max_distance // 2):
        variants = variants.withColumn("step", F.explode(bit_masks)).withColumn(
            "place", variant.bitwiseXOR(bit_mask)
        )
    if max_distance % 2:
        variants = variants.withColumn("step", F.explode(bit_masks))
        partition_keys = [bit_mask, variant.bitwiseOR(bit_mask)]
    edges = variants.select(
        F.min(original).over(Window.partitionBy(*partition_keys)).alias("left"),
        original.alias("right"),
    )
    return edges.where(F.col("left") != F.col("right"))


def _flag_duplicates(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    def compute_fingerprint(key: dict, text: bytes) -> Iterator[tuple]:
        yield key, fingerprint(text, settings.shingle_words)

    hashed_docs = map_rows(
        keyed_bytes(docs), compute_fingerprint, f"{KEY_FIELD}, fingerprint long"
    )
    fingerprints = stage(hashed_docs.withColumn("row", F.monotonically_increasing_id()))
    sort_key = F.struct(F.col(f"{KEY}.doc_id").isNull().alias("unnamed"), KEY, "row")
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("claim"), F.count("*").alias("copies")
        )
    )

    labels = connected_components(
        link_fingerprints(distinct_fingerprints, settings)
    ).withColumnRenamed("node", "fingerprint")
    members = stage(
        distinct_fingerprints.join(labels, "fingerprint", "left")
        .where(F.col("component").isNotNull() | (F.col("copies") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = members.groupBy("component").agg(
        F.min("claim").alias("winner"), F.sum("copies").alias("group_size")
    )
    group_lookup = join_lookup(
        members.select("component", "fingerprint"), groups, ["component"]
    ).drop("component")
    representative = F.coalesce("winner", sort_key)
    return join_lookup(fingerprints, group_lookup, ["fingerprint"], "left").withColumns(
        {
            "component_id": representative[KEY]["doc_id"],
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": representative["row"] == F.col("row"),
        }
    )
