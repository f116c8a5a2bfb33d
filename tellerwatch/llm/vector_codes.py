"""Compress embeddings into short codes with product quantisation, using exact integer arithmetic.

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest centroid in its
codebook (Jegou, Douze and Schmid, "Product quantization for nearest neighbor search", 2011). Codebooks are trained on
all vectors with k-means (Lloyd's algorithm). Each iteration is one scan: tasks find the nearest centroids using
`grid_cells` and compute partial sums per cluster, and only those sums are shuffled. Because the sums are integers,
results are deterministic regardless of partitioning or task retries.

Input rows have a `vec_id` and an `embedding`. Rows are dropped if the embedding is null or has a null or non-finite
component. Every other row gets its own code, even if its id is null or duplicated. Extra columns may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerwatch.llm.grid_cells import CellCache
from tellerwatch.llm.tasks import map_batches

_CACHE_BYTES = 32 << 20
_VALUES_PER_BATCH = 1 << 17
_MAX_CODEBOOK_VALUES = 1 << 23


@dataclass(frozen=True)
class CodeSettings:
    """Settings for product quantisation with `parts` subvectors and up to `entries` centroids per codebook.

    Each component x is converted to the integer floor(`scale` * x).
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if self.parts < 1 or self.scale < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "parts and scale must be positive, and an entry's index must fit in a byte"
            )


@dataclass(frozen=True)
class Codebooks:
    """Fixed-point centroids in units of 1 / `scale`. `entries` is indexed by (subvector, centroid, dimension)."""

    entries: np.ndarray
    scale: int

    def cut(self, embeddings: pa.Array) -> np.ndarray:
        """Split embeddings into fixed-point subvectors, indexed by (subvector, row, dimension).

        Shorter embeddings are zero-padded and longer ones truncated. Components are clamped so that squared distances
        fit in 63 bits. With 64 dimensions and the default scale, the limit is about +/-30,000.
        """
        num_subvectors, _, subvector_dim = self.entries.shape
        lengths = embeddings.value_lengths().to_numpy()
        dim = num_subvectors * subvector_dim
        values = embeddings.flatten().to_numpy().astype(np.float64)
        if (lengths != dim).any():
            positions = np.arange(len(values)) - (lengths.cumsum() - lengths).repeat(
                lengths
            )
            truncated = values[positions < dim]
            values = np.zeros((len(lengths), dim))
            values[np.arange(dim) < lengths[:, None]] = truncated
        bound = math.isqrt((2**63 - 1) // max(dim, 1)) // 3
        fixed_point = np.floor(
            values.clip(-bound / self.scale, bound / self.scale) * self.scale
        ).astype(np.int64)
        return np.ascontiguousarray(
            fixed_point.reshape(len(lengths), num_subvectors, subvector_dim).swapaxes(
                0, 1
            )
        )

    def assign(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, ...]]:
        """Assign each subvector to its nearest centroid.

        Yields each slice of `batches` with its subvectors from `cut`, centroid indices and squared distances. The
        last two are indexed by (subvector, row).
        """
        caches = [
            CellCache(centroids, _CACHE_BYTES // len(self.entries))
            for centroids in self.entries
        ]
        rows_per_slice = max(_VALUES_PER_BATCH // max(self.entries[0].size, 1), 1)
        for batch in batches:
            for start in range(0, len(batch), rows_per_slice):
                batch_slice = batch.slice(start, rows_per_slice)
                subvectors = self.cut(batch_slice["embedding"])
                yield batch_slice, subvectors, *map(
                    np.stack,
                    zip(*map(CellCache.nearest, caches, subvectors), strict=True),
                )


def train_codebooks(
    vectors: DataFrame, settings: CodeSettings = CodeSettings()
) -> Codebooks:
    """Train codebooks on all `vectors` with k-means, using the vectors with the lowest ids as initial centroids.

    Null ids sort last, and ties are broken by embedding. Codebooks are smaller if there are fewer vectors than
    `entries`, and empty if the input is empty. Subvectors are sized to fit the longest embedding. Each iteration moves
    a centroid to the floor of its cluster's mean; centroids of empty clusters are left unchanged.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    subvector_dim = -(
        -(valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 0)
        // settings.parts
    )
    if settings.parts * settings.entries * subvector_dim > _MAX_CODEBOOK_VALUES:
        raise ValueError(
            f"codebooks for embeddings of {settings.parts * subvector_dim} components are too large to broadcast"
        )
    seed_rows = (
        valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(settings.entries)
        .collect()
    )
    codebooks = Codebooks(
        np.empty((settings.parts, 0, subvector_dim), np.int64), settings.scale
    )
    seeds = pa.array([row.embedding for row in seed_rows], pa.list_(pa.float64()))
    codebooks = replace(codebooks, entries=codebooks.cut(seeds))
    for _ in range(settings.rounds if seed_rows else 0):
        codebooks = _run_kmeans_iteration(codebooks, valid_vectors.select("embedding"))
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, **extra_columns: Column
) -> DataFrame:
    """Encode each vector, returning `vec_id`, `extra_columns`, `code` (one byte per subvector) and squared `error`.

    Returns no rows if the codebooks are empty.
    """
    valid_vectors = _filter_valid_vectors(
        vectors, *(column.alias(name) for name, column in extra_columns.items())
    )
    codebooks_bc = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, indices, distances in (
            codebooks_bc.value.assign(batches)
            if codebooks_bc.value.entries.shape[1]
            else ()
        ):
            code_buffer = pa.py_buffer(indices.T.astype(np.uint8).tobytes())
            codes = pa.Array.from_buffers(
                pa.binary(len(indices)), len(batch), [None, code_buffer]
            ).cast(pa.binary())
            encoded_batch = batch.drop_columns("embedding").append_column("code", codes)
            yield encoded_batch.append_column("error", pa.array(distances.sum(axis=0)))

    schema = (
        StructType(list(valid_vectors.drop("embedding").schema))
        .add("code", "binary")
        .add("error", "long")
    )
    return map_batches(valid_vectors, encode, schema)


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Reconstruct the approximate `embedding` for each `vec_id` from its `code`. Rows with a null code are dropped."""
    codebooks_bc = codes.sparkSession.sparkContext.broadcast(codebooks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = codebooks_bc.value.entries
        scale = codebooks_bc.value.scale
        for batch in batches:
            indices = np.frombuffer(
                b"".join(batch["code"].to_pylist()), np.uint8
            ).reshape(len(batch), len(centroids))
            values = centroids[np.arange(len(centroids)), indices] / scale
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * (
                len(centroids) * centroids.shape[2]
            )
            yield batch.select(["vec_id"]).append_column(
                "embedding", pa.ListArray.from_arrays(offsets, values.ravel())
            )

    non_null_codes = codes.select(F.col("vec_id").cast("long"), "code").dropna(
        subset="code"
    )
    return map_batches(non_null_codes, decode, "vec_id long, embedding array<double>")


def _filter_valid_vectors(vectors: DataFrame, *extra_columns: Column) -> DataFrame:
    """Drop rows whose embedding is null or contains a null, NaN or infinite value.

    Relies on two Spark behaviours: `array_contains` returns null if the array has a null and no match, and NaN sorts
    above infinity.
    """
    no_null_or_neg_inf = ~F.array_contains("embedding", F.lit(-math.inf).cast("float"))
    valid_vectors = vectors.where(
        no_null_or_neg_inf
        & F.coalesce(F.array_max("embedding") < math.inf, F.lit(True))
    )
    return valid_vectors.select(
        F.col("vec_id").cast("long"), *extra_columns, "embedding"
    )


def _run_kmeans_iteration(codebooks: Codebooks, embeddings: DataFrame) -> Codebooks:
    """Run one k-means iteration. For each cluster, tasks accumulate the component sums followed by the member count."""
    codebooks_bc = embeddings.sparkSession.sparkContext.broadcast(codebooks)
    num_subvectors, num_centroids, subvector_dim = codebooks.entries.shape
    shape = num_subvectors, num_centroids, subvector_dim + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(math.prod(shape), np.int64)
        for _, subvectors, indices, _ in codebooks_bc.value.assign(batches):
            offsets = (np.arange(num_subvectors)[:, None] * num_centroids + indices) * (
                subvector_dim + 1
            )
            np.add.at(
                totals,
                (offsets[..., None] + np.arange(subvector_dim)).ravel(),
                subvectors.ravel(),
            )
            np.add.at(totals, offsets.ravel() + subvector_dim, 1)
        yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})

    partial_sums = map_batches(
        embeddings, compute_partial_sums, "place long, total long"
    )
    totals = np.zeros(shape, object)
    for flat_index, total in (
        partial_sums.groupBy("place")
        .agg(F.sum(F.col("total").cast("decimal(28,0)")))
        .collect()
    ):
        totals.flat[flat_index] = int(total)
    codebooks_bc.destroy()
    sums = totals[..., :subvector_dim]
    counts = totals[..., subvector_dim:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return replace(codebooks, entries=means.astype(np.int64))
