"""Convert raw documents to training tokens: quality filtering, exact and near deduplication, mixing and tokenization.

Each stage takes a session, the previous stage's output, and the data directory. The first stage drops null and empty
texts, and the second drops duplicate rows. A null id, language or source is passed through like any other value, as
are extra columns of any name. Texts are never truncated. An empty input produces an empty result.

Running `python corpus_pipeline.py --data DATA --out OUT` checkpoints every stage's output and can be resumed.
With `--ordered` it also writes the tokens in training order.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.llm import exact, mixing, quality, queries, simhash
from tellerwatch.session import build_session
from tellerwatch.sources.files import HadoopPath, TemporaryFolder
from tellerwatch.sources.scratch import scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outside their language's perplexity range.

    Null and empty texts count as too short. A null language has its own range, and duplicate rows are kept or
    dropped together.
    """
    return quality.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Null and empty texts are treated as equal, null ids rank last, and duplicate rows are reduced to one.
    """
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash near-duplicates.

    Null texts and texts with no words share a fingerprint, null ids rank last, and duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=3, max_distance=2)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice produces two rows.

    Null texts and texts with no words are dropped, a null source is its own group, and duplicate rows are
    sampled together.
    """
    return mixing.mix_sources(docs).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ids and hashes of both the ids and the decoded text.

    A null or empty text has no tokens, and duplicate rows are preserved.
    """
    return queries.encode_and_decode(docs, queries.standard_vocabulary())


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet for the next stage to read."""
    docs = queries.read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage_fn in STAGES:
        stage_dir = scratch_folder(spark, name)
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.mode("append").parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def in_training_order(unmixed_docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Sort the last stage's `tokens` in training order, adding `source`, `epoch`, `block` and `position`.

    Stages only pass on document columns, so the seeded mixture is recomputed from `unmixed_docs`, the mixing stage's
    input. Those texts are unique and survive the encode/decode round trip, so the text hash works as a join key even
    when ids are null or duplicated. Ties on position are broken by source and then by that hash.
    """
    hash_col = "decoded_sha256"
    position_cols = ["epoch", "block", "position"]
    samples_df = mixing.mix_sources(unmixed_docs).select(
        F.sha2("document.text", 256).alias(hash_col), "document.source", *position_cols
    )
    joined_df = tokens.dropDuplicates([hash_col]).join(
        samples_df.hint("merge"), hash_col
    )
    return joined_df.select(*tokens.columns, "source", *position_cols).orderBy(
        "position", "source", hash_col
    )


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str, ordered: bool = False
) -> dict[str, DataFrame]:
    """Run the pipeline like `run`, checkpointing each stage by name in `output_dir`, and return all stage outputs.

    Each stage is committed atomically, so a rerun resumes an interrupted run. The output directory is tied to one
    `data_dir`, whose documents must not change between runs. `ordered` adds an output of that name, whose files
    contain the tokens sorted by `in_training_order` when read in file name order.
    """
    root = HadoopPath(spark, output_dir)
    input_marker = root.child("_input.txt")
    docs = queries.read_documents(spark, data_dir)
    results = {}
    if not input_marker.exists():
        input_marker.publish_text(data_dir)
    if input_marker.read_text() != data_dir:
        raise ValueError(
            f"{output_dir} holds the stages of {input_marker.read_text()}; choose another folder"
        )
    for name, stage_fn in STAGES:
        docs = results[name] = _load_or_compute_stage(
            spark, root, name, partial(stage_fn, spark, docs, data_dir)
        )
    if ordered:
        sort_tokens = partial(in_training_order, results["near_dedup"], docs)
        results["ordered"] = _load_or_compute_stage(spark, root, "ordered", sort_tokens)
    return results


def _load_or_compute_stage(
    spark: SparkSession, root: HadoopPath, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    output_dir = root.child(name)
    if not output_dir.exists():
        staging_dir = TemporaryFolder(spark, root.path, f"_{name}")
        try:
            with scratch_scope():
                compute().write.mode("append").parquet(staging_dir.path)
            staging_dir.move_to(output_dir)
        finally:
            staging_dir.remove()
    return spark.read.parquet(output_dir.path)


def main(argv: Sequence[str] | None = None) -> None:
    """Call `run_with_checkpoints` and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="the folder for the stages' results; name it again to resume",
    )
    parser.add_argument(
        "--ordered",
        action="store_true",
        help="also write the tokens in the order of the mixture",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, result in run_with_checkpoints(
        spark, args.data, args.out, args.ordered
    ).items():
        print(f"{name:<12}{result.count():>16,} rows")


if __name__ == "__main__":
    main()
