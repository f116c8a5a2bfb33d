"""Detect long passages that are duplicated across documents.

Word lengths vary, so a minimum word count cannot be expressed as a byte-length threshold. Each word is therefore
encoded as a fixed-width code, and `repeats` builds its suffix array over the codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tellerwatch.llm.corpus import KEY, KEY_FIELD, keyed_bytes
from tellerwatch.llm.joins import stage
from tellerwatch.llm.repeats import RepeatSettings, compute_repeat_coverage, merge_spans
from tellerwatch.llm.tasks import map_batches, map_rows, slice_batches
from tellerwatch.llm.word_tokens import tokenise
from tellerwatch.sources.scratch import scratch_folder, scratch_scope

_CODE_BYTES = 3

# Eight-word sequences rarely repeat by chance, so seeds can be short and anchors sparse.
_SEED_SHARE = 0.15


def find_shared_passages(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Find sequences of at least `min_words` words that also occur in another document, ignoring whitespace.

    Returns the `key` of each matching document, its maximal `passages` (word offsets, end exclusive) and their total
    word count (`shared_words`). Rows with the same id and text count as one document. Null, empty and short texts have
    no passages; long texts are searched in full. Words are compared by 21-bit hash, so there are no false negatives,
    but a collision extends about one passage in a million by an extra word.
    """
    output_dir = scratch_folder(docs.sparkSession, "passages")
    with scratch_scope():
        encoded = stage(
            map_batches(keyed_bytes(docs), _encode_words, f"{KEY_FIELD}, text binary")
        )
        settings = RepeatSettings(min_words * _CODE_BYTES, seed_share=_SEED_SHARE)
        coverage = compute_repeat_coverage(encoded, settings, across_documents=True)
        schema = f"{KEY_FIELD}, passages array<struct<start: int, end: int>>, shared_words long"
        stage(
            map_rows(coverage.select(KEY, "pieces"), _to_word_spans, schema)
        ).write.parquet(output_dir.path, mode="append")
    return docs.sparkSession.read.schema(schema).parquet(output_dir.path)


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode words as fixed-width codes. Only a code's first byte has its high bit set, which keeps matches aligned."""
    for batch in slice_batches(batches):
        hashes, _, lengths = tokenise(batch["text"].to_pylist())
        codes = (
            np.delete(hashes, lengths.cumsum() - 1)
            .view(np.uint8)
            .reshape(-1, 8)[:, :_CODE_BYTES]
            & 0x7F
        )
        codes[:, 0] |= 0x80
        texts = [
            doc_codes.tobytes()
            for doc_codes in np.split(codes, (lengths - 1).cumsum()[:-1])
        ]
        yield pa.record_batch({KEY: batch[KEY], "text": pa.array(texts, pa.binary())})


def _to_word_spans(key: dict, pieces: list[list[int]]) -> Iterator[tuple]:
    passages = [
        (-(-start // _CODE_BYTES), end // _CODE_BYTES)
        for start, end in merge_spans(pieces)
    ]
    yield key, passages, sum(end - start for start, end in passages)
