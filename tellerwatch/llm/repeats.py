"""Exact substring deduplication using a suffix array sorted by Spark.

A full suffix array would be many times the size of the corpus, so this module builds a sparse one:

1. Each window of `min_length` bytes selects a content-defined *anchor*: the position of its minimizer, or *seed*, the
   shorter substring with the lowest hash. Identical windows select the same anchor, and adjacent ones usually do.
2. Suffixes start only at anchors. Those whose seed is unique in the corpus are filtered out.
3. The rest are extracted with their context as *sites*. Identical sites are deduplicated and counted.
4. Spark sorts the sites by seed and suffix, and `interval_tree` scans each seed's *bucket* for repeats.
5. To report full repeats, those that run past their context are extended through the texts with a doubling step size.

Hashes only determine which suffixes are compared. Repeats are always verified against the actual bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.llm.anchors import find_anchors
from tellerwatch.llm.corpus import KEY, KEY_FIELD, keyed_bytes
from tellerwatch.llm.interval_tree import (
    Repeat,
    Site,
    common_prefix,
    find_repeats,
    nested_intervals,
)
from tellerwatch.llm.joins import join_sparse, stage
from tellerwatch.llm.tasks import (
    map_batches,
    map_partitions,
    map_rows,
    rows_to_batches,
    slice_batches,
)
from tellerwatch.llm.windows import BLOCK_SIZE

_SITE_ID = ["bucket", "site"]
_SITE_CONTENT = ["context", "at", "first", "last", "clipped"]
_SITE_SCHEMA = pa.schema(
    {
        "number": pa.int32(),
        "offsets": pa.list_(pa.int32()),
        "bucket": pa.int64(),
        "context": pa.binary(),
        "at": pa.int32(),
        "first": pa.int32(),
        "last": pa.int32(),
        "clipped": pa.bool_(),
    }
)
_CONTINUATION_COLUMNS = ["behind", "ahead", "clipped"]
_MEMBERSHIP_SCHEMA = "site long, number int, low int, length int, occurrences long, complete boolean, runs_on boolean"
_GROUP_STAT_COLUMNS = ["repeat_starts", "largest_group"]
_SPLIT_FACTOR = 8


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for detecting repeated substrings of at least `min_length` bytes.

    Buckets with more than `bucket_sites` distinct sites are split. `seed_share` is the minimum seed length as a
    fraction of the window, and does not affect the results.
    """

    min_length: int = 400
    bucket_sites: int = 1024
    seed_share: float = 1 / 3

    def __post_init__(self) -> None:
        if (
            self.min_length < 2
            or self.bucket_sites < 1
            or not 0 < self.seed_share <= 0.5
        ):
            raise ValueError(
                "repeats have at least two bytes, buckets a site, and seeds a share of up to one half"
            )

    @property
    def choices(self) -> int:
        """Number of candidate seeds per window. More give fewer anchors, but shorter seeds that match by chance."""
        return min(
            1 << int(self.min_length * (1 - self.seed_share)).bit_length() - 1,
            BLOCK_SIZE,
        )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a text. Matches never cross document boundaries.
    Returns one row per document with `key`, `doc_id`, `n_bytes`, the merged `spans` that were removed (byte offsets,
    end exclusive), the `remaining` bytes, which may be split mid-character, and the statistics from
    `compute_repeat_coverage`. Nothing is removed from null, empty or short texts. Duplicate rows match each other,
    so their entire text is removed if it is long enough.
    """
    texts = keyed_bytes(docs)
    with_coverage = join_sparse(
        texts, compute_repeat_coverage(texts, settings), [KEY], "left"
    ).fillna(0, _GROUP_STAT_COLUMNS)
    schema = f"""
        {KEY_FIELD}, doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, remaining binary,
        repeat_starts long, largest_group long
    """
    return map_rows(
        with_coverage.select(KEY, "text", "pieces", *_GROUP_STAT_COLUMNS),
        _remove_spans,
        schema,
    )


def compute_repeat_coverage(
    texts: DataFrame, settings: RepeatSettings, across_documents: bool = False
) -> DataFrame:
    """Compute coverage statistics, in linear space, for each of the keyed `texts` that contains a maximal repeat.

    `pieces` holds possibly overlapping byte ranges that cover the occurrences, `repeat_starts` counts the offsets at
    which a repeat begins, and `largest_group` is the highest occurrence count of any repeat. If `across_documents` is
    set, repeats confined to a single text are excluded.
    """

    def summarize(repeats: Iterable[Repeat]) -> Iterator[tuple]:
        return _site_coverage(
            repeat
            for repeat in repeats
            if not across_documents or repeat.spans_documents
        )

    sites = _find_candidate_sites(texts, settings, lookahead=0)
    site_coverage = _scan_buckets(
        sites,
        settings,
        summarize,
        "bucket long, site long, low int, high int, starts int, occurrences long",
    )
    covered_sites = join_sparse(
        sites.select(KEY, *_SITE_ID, "offsets"), site_coverage, _SITE_ID
    )
    start = F.col("offset") + F.col("low")
    end = F.col("offset") + F.col("high")
    # Duplicate rows share a key, so collect into a set to avoid double-counting their starts.
    start_counts = F.collect_set(
        F.when(F.col("starts") > 0, F.struct("site", "offset", "starts"))
    )["starts"]
    # Ranges starting within `min_length` bytes overlap. Merge them first to keep the list short for periodic texts.
    return (
        covered_sites.withColumn("offset", F.explode("offsets"))
        .groupBy(KEY, F.floor(start / settings.min_length))
        .agg(
            F.array(F.min(start), F.max(end)).alias("piece"),
            F.aggregate(
                start_counts, F.lit(0), lambda total, count: total + count
            ).alias("starts"),
            F.max("occurrences").alias("occurrences"),
        )
        .groupBy(KEY)
        .agg(F.collect_list("piece"), F.sum("starts"), F.max("occurrences"))
        .toDF(KEY, "pieces", *_GROUP_STAT_COLUMNS)
    )


def merge_spans(pieces: Iterable[list[int]]) -> list[tuple[int, int]]:
    """Merge the overlapping or adjacent ranges in `pieces` into sorted, disjoint spans."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(pieces):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def find_maximal_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings(), lookahead: int = 0
) -> DataFrame:
    """Find all occurrences of every maximal repeat of at least `min_length` bytes.

    A repeat is maximal if it cannot be extended without losing an occurrence. Returns one row per occurrence with
    `repeat_id`, `length`, `occurrences`, `complete`, `doc_id` and `start`. Every repeat is fully extended, so
    `complete` is always true. The first pass compares up to `lookahead` extra bytes, which can save later passes
    without changing the groups.

    A run of n identical bytes contains a repeat of nearly every length and produces about n^2 / 2 rows;
    `compute_repeat_coverage` avoids enumerating them. Null, empty and short texts have no repeats, and each duplicate
    row counts as a separate occurrence.
    """
    texts = keyed_bytes(docs)
    sites = _find_candidate_sites(texts, settings, lookahead)
    pass_results = [
        _locate_occurrences(
            sites,
            _scan_buckets(
                sites, settings, _memberships, f"bucket long, {_MEMBERSHIP_SCHEMA}"
            ),
            "%016x-%d",
        )
    ]
    extension_length = settings.min_length + lookahead
    while not (pending := pass_results[-1].where("runs_on")).isEmpty():
        extension_length *= 2
        sites = _extract_continuations(texts, pending, extension_length)
        pass_results.append(
            _locate_occurrences(sites, _scan_continuations(sites), "%s-%d")
        )
    occurrences = reduce(DataFrame.unionByName, pass_results).where("complete")
    return occurrences.select(
        "repeat_id",
        "length",
        "occurrences",
        "complete",
        f"{KEY}.doc_id",
        F.explode("starts").alias("start"),
    )


def _locate_occurrences(
    sites: DataFrame, memberships: DataFrame, id_format: str
) -> DataFrame:
    """Stage one row per document, site and repeat, with the repeat's document offsets in `starts`."""
    repeat = F.struct(*memberships.drop(*_SITE_ID).columns)
    repeats_by_site = memberships.groupBy(*_SITE_ID).agg(
        F.collect_list(repeat).alias("repeats")
    )
    occurrences = join_sparse(
        sites.select(KEY, *_SITE_ID, "offsets"), repeats_by_site, _SITE_ID
    ).select("*", F.inline("repeats"))
    repeat_id = F.format_string(id_format, "bucket", "number").alias("repeat_id")
    starts = F.transform("offsets", lambda offset: offset + F.col("low")).alias(
        "starts"
    )
    return stage(
        occurrences.select(
            KEY, repeat_id, "length", "occurrences", "complete", "runs_on", starts
        )
    )


def _extract_continuations(
    texts: DataFrame, pending: DataFrame, extension_length: int
) -> DataFrame:
    """Extract the byte before and the `extension_length` bytes after each occurrence as sites, bucketed by repeat."""

    def extract(key: dict, text: bytes, pending_repeats: list[dict]) -> Iterator[tuple]:
        for repeat in pending_repeats:
            offsets = defaultdict(list)
            for start in repeat["starts"]:
                end = start + repeat["length"]
                offsets[
                    text[max(start - 1, 0) : start],
                    text[end : end + extension_length],
                    end + extension_length < len(text),
                ].append(start)
            repeat_fields = repeat["repeat_id"], repeat["length"], repeat["complete"]
            yield from (
                (key, starts, *repeat_fields, *site) for site, starts in offsets.items()
            )

    repeats = F.collect_set(
        F.struct("repeat_id", "length", "complete", "starts")
    ).alias("wanted")
    sites = map_rows(
        join_sparse(texts, pending.groupBy(KEY).agg(repeats), [KEY]),
        extract,
        f"{KEY_FIELD}, offsets array<int>, bucket string, known int, reported boolean, "
        "behind binary, ahead binary, clipped boolean",
    )
    return stage(sites.withColumn("site", F.xxhash64(*_CONTINUATION_COLUMNS)))


def _scan_continuations(sites: DataFrame) -> DataFrame:
    """Sort each repeat's distinct continuations and return their memberships in the extended repeats."""

    def scan_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for (bucket, prefix_length, already_reported), rows in groupby(
            partition, itemgetter(0, 1, 2)
        ):
            yield from (
                (bucket, *row)
                for row in _extend_memberships(
                    prefix_length, already_reported, (row[3:] for row in rows)
                )
            )

    grouped_sites = sites.groupBy(
        "bucket", "known", "reported", "site", *_CONTINUATION_COLUMNS
    )
    distinct_sites = grouped_sites.agg(F.sum(F.size("offsets")).alias("weight"))
    sorted_sites = distinct_sites.repartition("bucket").sortWithinPartitions(
        "bucket", "ahead", "site"
    )
    return map_partitions(
        sorted_sites, scan_partition, f"bucket string, {_MEMBERSHIP_SCHEMA}"
    )


def _extend_memberships(
    prefix_length: int, already_reported: bool, continuations: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield rows like `_memberships` for the `continuations` of a common prefix of `prefix_length` bytes.

    The prefix itself is skipped if it was `already_reported` as a repeat. Only adjacent continuations are compared,
    so the bytes of just two are held in memory at a time.
    """
    entries, lcp_lengths, previous = [], [], b""
    for site, preceding_byte, suffix, clipped, weight in continuations:
        for _ in range(min(weight, 2)):
            entries.append(
                (site, preceding_byte, len(suffix) if clipped else None, weight)
            )
            lcp_lengths.append(common_prefix(previous, suffix))
            previous = suffix
    for repeat_index, (extra_length, low, high) in enumerate(
        nested_intervals(lcp_lengths[1:])
    ):
        sites, preceding_bytes, clipped_at, weights = zip(
            *dict.fromkeys(entries[low:high]), strict=True
        )
        left_maximal = b"" in preceding_bytes or len(set(preceding_bytes)) > 1
        if left_maximal and (extra_length or not already_reported):
            extension_flags = [end == extra_length for end in clipped_at]
            repeat_fields = (
                repeat_index,
                0,
                prefix_length + extra_length,
                sum(weights),
                not all(extension_flags),
            )
            yield from (
                (site, *repeat_fields, needs_extension)
                for site, needs_extension in zip(sites, extension_flags, strict=True)
            )


def _find_candidate_sites(
    texts: DataFrame, settings: RepeatSettings, lookahead: int
) -> DataFrame:
    """Return each document's sites whose seed is not unique, with the document `offsets` of their contexts."""
    eligible_texts = texts.where(F.length("text") >= settings.min_length)
    seed_lists = stage(
        map_batches(
            eligible_texts,
            partial(_list_seeds, settings),
            f"{KEY_FIELD}, seeds array<long>",
        )
    )
    seeds = seed_lists.select(KEY, F.explode("seeds").alias("bucket"))
    repeated_seeds = (
        seeds.groupBy("bucket").count().where(F.col("count") > 1).select("bucket")
    )
    candidate_seeds = (
        join_sparse(seeds, repeated_seeds, ["bucket"])
        .groupBy(KEY)
        .agg(F.collect_set("bucket").alias("wanted"))
    )
    sites = map_batches(
        join_sparse(eligible_texts, candidate_seeds, [KEY]),
        partial(_extract_sites, settings, lookahead),
        f"{KEY_FIELD}, offsets array<int>, bucket long, context binary, at int, first int, last int, clipped boolean",
    )
    return _split_oversized_buckets(sites, settings)


def _list_seeds(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each text's seeds, keeping at most two copies of each since that is enough to detect a repeat."""
    for batch in slice_batches(batches):
        anchors = find_anchors(
            batch["text"].to_pylist(), settings.min_length, settings.choices
        )
        text_indices = anchors.text
        seeds = anchors.seed[np.lexsort((anchors.seed, anchors.text))]
        drop_indices = 2 + np.flatnonzero(
            (text_indices[2:] == text_indices[:-2]) & (seeds[2:] == seeds[:-2])
        )
        list_offsets = np.delete(text_indices, drop_indices).searchsorted(
            np.arange(batch.num_rows + 1)
        )
        yield pa.record_batch(
            {
                KEY: batch[KEY],
                "seeds": pa.ListArray.from_arrays(
                    list_offsets, np.delete(seeds, drop_indices)
                ),
            }
        )


def _extract_sites(
    settings: RepeatSettings, lookahead: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the sites for the candidate seeds in the `wanted` column.

    Filtering a whole batch at once is safe because a candidate seed is a candidate in every text that contains it.
    """
    for batch in slice_batches(batches):
        texts = batch["text"].to_pylist()
        anchors = find_anchors(texts, settings.min_length, settings.choices)
        anchors = anchors.where(
            np.asarray(pc.is_in(anchors.seed, batch["wanted"].flatten()))
        )
        offsets = defaultdict(list)
        for text_index, seed, anchor, first, last in zip(
            *map(memoryview, anchors), strict=True
        ):
            text = texts[text_index]
            start = max(first - 1, 0)
            end = last + settings.min_length + lookahead + 1
            site = (
                seed,
                text[start:end],
                anchor - start,
                first - start,
                last - start,
                end < len(text),
            )
            offsets[text_index, site].append(start)
        sites = (
            (text_index, starts, *site)
            for (text_index, site), starts in offsets.items()
        )
        for site_batch in rows_to_batches(sites, _SITE_SCHEMA):
            yield site_batch.set_column(0, KEY, batch[KEY].take(site_batch["number"]))


def _split_oversized_buckets(sites: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Stage `sites` and split buckets that have too many distinct sites, using progressively longer seeds.

    In the last iteration the seed is the whole window. Sites then differ in only two bytes, which bounds their count.
    """
    finalized_dfs = []
    stride = settings.choices
    while True:
        sites = stage(sites.withColumn("site", F.xxhash64(*_SITE_CONTENT)))
        bucket_sizes = sites.groupBy("bucket").agg(
            F.count_distinct("site").alias("crowd")
        )
        oversized_buckets = bucket_sizes.where(F.col("crowd") > settings.bucket_sites)
        if stride == 1 or not oversized_buckets.count():
            return reduce(DataFrame.unionByName, finalized_dfs, sites)
        flagged_sites = join_sparse(sites, oversized_buckets, ["bucket"], "left")
        finalized_dfs.append(flagged_sites.where(F.col("crowd").isNull()).drop("crowd"))
        stride = max(stride // _SPLIT_FACTOR, 1)
        sites = _split_sites(
            flagged_sites.where(F.col("crowd").isNotNull()), settings.min_length, stride
        )


def _split_sites(sites: DataFrame, window_size: int, stride: int) -> DataFrame:
    """Split each site into sites of up to `stride` windows, using the overlap of those windows as the new seed."""
    anchor = F.col("at")
    first = F.col("first")
    last = F.col("last")
    steps = F.sequence(
        *(F.floor((anchor - bound) / stride).cast("int") for bound in (last, first))
    )
    new_anchor = anchor - F.col("step") * stride
    new_first = F.greatest(first, new_anchor - stride + 1)
    new_last = F.least(last, new_anchor)
    start = F.greatest(new_first - 1, F.lit(0))
    end = new_last + window_size + 1
    return sites.withColumn("step", F.explode(steps)).select(
        KEY,
        F.transform("offsets", lambda offset: offset + start).alias("offsets"),
        F.xxhash64(
            "bucket",
            "step",
            F.substring("context", new_anchor + 1, window_size - stride + 1),
        ).alias("bucket"),
        F.substring("context", start + 1, end - start).alias("context"),
        (new_anchor - start).alias("at"),
        (new_first - start).alias("first"),
        (new_last - start).alias("last"),
        (F.col("clipped") | (end < F.length("context"))).alias("clipped"),
    )


def _scan_buckets(
    sites: DataFrame,
    settings: RepeatSettings,
    to_rows: Callable[[Iterable[Repeat]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Sort the distinct sites into a suffix array, find each bucket's repeats and convert them with `to_rows`."""

    def scan_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for bucket, rows in groupby(partition, itemgetter(0)):
            repeats = find_repeats(
                [Site(*row[1:]) for row in rows], settings.min_length
            )
            yield from ((bucket, *row) for row in to_rows(repeats))

    doc_hash = F.xxhash64(KEY)
    owner = F.when(F.min(doc_hash) == F.max(doc_hash), F.min(doc_hash)).alias("owner")
    distinct_sites = sites.groupBy(*_SITE_ID, *_SITE_CONTENT).agg(
        F.sum(F.size("offsets")).alias("weight"), owner
    )
    suffix_array = distinct_sites.repartition("bucket").sortWithinPartitions(
        "bucket", F.substr("context", F.col("at") + 1)
    )
    return map_partitions(
        suffix_array.select("bucket", *Site._fields), scan_partition, schema
    )


def _site_coverage(repeats: Iterable[Repeat]) -> Iterator[tuple]:
    """Return each site's covered context range, number of maximal repeat starts and highest occurrence count.

    The covered range is contiguous because every repeat contains the seed.
    """
    coverage: dict[int, tuple[int, int, int]] = {}
    starts = defaultdict(set)
    for repeat in repeats:
        occurrences = sum(site.weight for site in repeat.sites)
        is_maximal = repeat.left_maximal
        for site in repeat.sites:
            low, high, max_occurrences = coverage.get(site.site, (site.at, site.at, 0))
            start = site.at - repeat.before
            end = site.at + repeat.after
            coverage[site.site] = (
                min(low, start),
                max(high, end),
                max(max_occurrences, occurrences),
            )
            if is_maximal:
                starts[site.site].add(start)
    return (
        (site, low, high, len(starts[site]), max_occurrences)
        for site, (low, high, max_occurrences) in coverage.items()
    )


def _memberships(repeats: Iterable[Repeat]) -> Iterator[tuple]:
    for repeat_index, repeat in enumerate(
        repeat for repeat in repeats if repeat.left_maximal
    ):
        repeat_fields = (
            repeat.before + repeat.after,
            sum(site.weight for site in repeat.sites),
            repeat.right_maximal,
        )
        for site in repeat.sites:
            needs_extension = site.clipped and site.at + repeat.after == len(
                site.context
            )
            yield site.site, repeat_index, site.at - repeat.before, *repeat_fields, needs_extension


def _remove_spans(
    key: dict, text: bytes, pieces: list[list[int]] | None, *stats: int
) -> Iterator[tuple]:
    spans = merge_spans(pieces or ())
    gaps = zip(
        [0, *(end for _, end in spans)],
        [*(start for start, _ in spans), len(text)],
        strict=True,
    )
    yield key, key["doc_id"], len(text), spans, b"".join(
        text[start:end] for start, end in gaps
    ), *stats
