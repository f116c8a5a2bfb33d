"""BPE tokenization that encodes text shared between documents only once.

A rolling hash splits each text into content-defined chunks, so a passage produces the same chunks wherever it occurs.
Spark finds the chunks that are duplicated in the corpus, encodes each once, and joins the token ids back to every
occurrence. Chunk boundaries can fall inside words, so the text around each boundary is then re-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tellerwatch.llm.corpus import KEY, KEY_FIELD, keyed_bytes
from tellerwatch.llm.joins import join_sparse, stage
from tellerwatch.llm.tasks import map_rows
from tellerwatch.llm.vocabulary import Vocabulary
from tellerwatch.llm.windows import blocks, rolling_hashes
from tellerwatch.operators.picks import first_per_key

CHUNK_BYTES = 512

_HASHED_BYTES = 16
_MIN_CHUNK_DIVISOR = 8
_PACKED_ID = np.dtype("<u4")
_ASCII_SPACE = b" \t\r\n"
_LAST_CHARACTER = re.compile(rb"[^\x80-\xbf][\x80-\xbf]*\Z")


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize documents, producing the same ids as encoding each full text directly.

    Returns one row per document with `doc_id`, `n_tokens`, the reused token count `n_reused`, and `token_ids` packed as
    little-endian unsigned 32-bit integers. Null or empty text has no tokens, and invalid UTF-8 is replaced with U+FFFD.
    Duplicate rows share chunks like any other repeated text.

    `chunk_bytes` is the mean chunk size and only affects performance. `round_trip` adds a `decoded` text column in the
    same pass, which uses half as many Python workers as chaining `decode_documents`.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    texts = keyed_bytes(docs.select("doc_id", F.make_valid_utf8("text").alias("text")))

    def encode_document(
        doc_id: int | None, text: bytes, encoded_chunks: list[dict] | None
    ) -> Iterator[tuple]:
        vocab = broadcast_vocab.value
        chunks = (
            (chunk["start"], np.frombuffer(chunk["ids"], vocab.id_type))
            for chunk in encoded_chunks or ()
        )
        ids, reused_count = merge_encoded_chunks(vocab, text, chunks)
        yield doc_id, len(ids), reused_count, ids.astype(_PACKED_ID).tobytes(), (
            vocab.decode(ids) if round_trip else None
        )

    texts_with_chunks = join_sparse(
        texts, _encode_shared_chunks(texts, broadcast_vocab, chunk_bytes), [KEY], "left"
    )
    schema = (
        "doc_id long, n_tokens long, n_reused long, token_ids binary, decoded string"
    )
    encoded = map_rows(
        texts_with_chunks.select(f"{KEY}.doc_id", "text", "known"),
        encode_document,
        schema,
    )
    return encoded if round_trip else encoded.drop("decoded")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's packed `token_ids` and return `doc_id` and `text`. Null ids produce null text."""
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_document(
        doc_id: int | None, packed_ids: bytes | None
    ) -> Iterator[tuple]:
        yield doc_id, (
            None
            if packed_ids is None
            else broadcast_vocab.value.decode(np.frombuffer(packed_ids, _PACKED_ID))
        )

    return map_rows(
        encoded.select("doc_id", "token_ids"),
        decode_document,
        "doc_id long, text string",
    )


def split_into_chunks(text: bytes, chunk_bytes: int) -> list[tuple[int, int]]:
    """Return the (start, end) offsets of chunks long enough to be worth reusing, never splitting a UTF-8 character."""
    threshold = np.uint64(((1 << 64) - 1) // chunk_bytes)
    boundaries = [0]
    for offset, block in blocks(text, _HASHED_BYTES):
        candidates = (
            np.flatnonzero(rolling_hashes(block, _HASHED_BYTES) <= threshold) + offset
        )
        boundaries += [
            position
            for position in candidates.tolist()
            if text[position] & 0xC0 != 0x80
        ]
    chunks = pairwise([*boundaries, len(text)])
    return [
        (start, end)
        for start, end in chunks
        if end - start > chunk_bytes // _MIN_CHUNK_DIVISOR
    ]


def merge_encoded_chunks(
    vocabulary: Vocabulary, text: bytes, chunks: Iterable[tuple[int, np.ndarray]]
) -> tuple[np.ndarray, int]:
    """Return the token ids of `text` and the number reused from `chunks`, an ordered iterable of (start, ids) pairs.

    The text before each chunk is encoded with a growing prefix of the chunk until the new ids exactly match the
    chunk's ids for a whole word. The remaining ids are then reused up to the last word, which is re-encoded with the
    next boundary. A chunk that never matches is re-encoded in full with that boundary.
    """
    parts, cursor, reused_count = [], 0, 0
    for start, ids in chunks:
        token_ends = memoryview(start + vocabulary.lengths[ids].cumsum())
        inner_indices = range(1, len(ids))
        for word_start, word_end in pairwise(
            i for i in inner_indices if _is_word_end(text, token_ends[i - 1])
        ):
            reencoded = vocabulary.encode(text[cursor : token_ends[word_end - 1]])
            if (
                reencoded[word_start - word_end :].tolist()
                == ids[word_start:word_end].tolist()
            ):
                last_word_start = next(
                    i
                    for i in reversed(inner_indices)
                    if _is_word_end(text, token_ends[i - 1])
                )
                parts += [reencoded, ids[word_end:last_word_start]]
                cursor = token_ends[last_word_start - 1]
                reused_count = reused_count + last_word_start - word_end
                break
    return np.concatenate([*parts, vocabulary.encode(text[cursor:])]), reused_count


def _is_word_end(text: bytes, offset: int) -> bool:
    """Check whether `offset` points to ASCII whitespace that follows a non-whitespace character.

    No token spans such a boundary, and the two sides tokenize independently.
    """
    return (
        text[offset] in _ASCII_SPACE
        and not _LAST_CHARACTER.search(text, offset - 4, offset)[0].decode().isspace()
    )


def _encode_shared_chunks(
    texts: DataFrame, broadcast_vocab: Broadcast[Vocabulary], chunk_bytes: int
) -> DataFrame:
    """Encode each duplicated chunk once and return a sorted `known` array of (start, ids) per document that has any."""

    def hash_chunks(key: dict, text: bytes) -> Iterator[tuple]:
        yield key, [
            (xxh3_128_digest(text[start:end]), start, end)
            for start, end in split_into_chunks(text, chunk_bytes)
        ]

    def encode_chunks(text: bytes, doc_chunks: list[dict]) -> Iterator[tuple]:
        for chunk in doc_chunks:
            ids = broadcast_vocab.value.encode(text[chunk["start"] : chunk["end"]])
            yield chunk["chunk"], ids.astype(broadcast_vocab.value.id_type).tobytes()

    schema = f"{KEY_FIELD}, chunks array<struct<chunk: binary, start: int, end: int>>"
    chunks = stage(map_rows(texts, hash_chunks, schema)).select(KEY, F.inline("chunks"))
    duplicate_hashes = (
        chunks.groupBy("chunk").count().where(F.col("count") > 1).select("chunk")
    )
    shared_chunks = stage(join_sparse(chunks, duplicate_hashes, ["chunk"]).distinct())

    first_occurrences = first_per_key(shared_chunks, ["chunk"], [KEY, "start"])
    chunks_to_encode = first_occurrences.groupBy(KEY).agg(
        F.collect_list(F.struct("chunk", "start", "end")).alias("wanted")
    )
    source_docs = join_sparse(texts, chunks_to_encode, [KEY]).dropDuplicates([KEY])
    encodings = map_rows(
        source_docs.select("text", "wanted"), encode_chunks, "chunk binary, ids binary"
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("start", "ids"))).alias(
        "known"
    )
    return (
        join_sparse(shared_chunks, encodings, ["chunk"]).groupBy(KEY).agg(sorted_chunks)
    )
