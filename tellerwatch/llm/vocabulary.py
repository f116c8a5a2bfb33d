"""Byte-level BPE vocabulary loaded from a Hugging Face tokenizers file."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

# Byte-level pre-tokenization pattern. BPE merges are applied within each match.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
# Tokenizer files store printable bytes as Latin-1 characters and all other bytes as code points from U+0100 up.
_TO_LATIN_1 = {256 + index: byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)}


class Vocabulary:
    """Encodes text to token IDs and decodes it back. Added tokens in the text are encoded as their own IDs."""

    def __init__(self, definition: str) -> None:
        _check_supported(json.loads(definition))
        self._definition = definition

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a tokenizer file. Its content is serialized to executors, so only the driver needs the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __getstate__(self) -> dict[str, str]:
        return {"_definition": self._definition}

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token IDs."""
        try:
            return self._fast_encoder.encode_to_numpy(
                text.decode(), allowed_special="all", disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive spaces, so fall back to tokenizers.
            return np.array(
                self._slow_encoder.encode(text.decode(), add_special_tokens=False).ids,
                np.uint32,
            )

    def decode(self, ids: np.ndarray) -> str:
        """Decode `ids` to text, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        tokens = self._tokens.take(ids[ids < len(self._tokens)])
        return str(
            memoryview(tokens.buffers()[2])[: tokens.total_values_length],
            "utf-8",
            "replace",
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each token in bytes."""
        return np.array([len(token) for token in self._tokens.to_pylist()])

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token ID."""
        return np.min_scalar_type(len(self._tokens) - 1)

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        definition = json.loads(self._definition)
        by_id = {
            token_id: token
            for token, token_id in _build_mergeable_ranks(definition).items()
        }
        by_id |= {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        return pa.array(
            [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)],
            pa.binary(),
        )

    @cached_property
    def _fast_encoder(self) -> tiktoken.Encoding:
        definition = json.loads(self._definition)
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        return tiktoken.Encoding(
            "bytes",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=_build_mergeable_ranks(definition),
            special_tokens=added_tokens,
        )

    @cached_property
    def _slow_encoder(self) -> tokenizers.Tokenizer:
        encoder = tokenizers.Tokenizer.from_str(self._definition)
        encoder.no_truncation()
        encoder.no_padding()
        return encoder


def _build_mergeable_ranks(definition: dict) -> dict[bytes, int]:
    added_ids = {token["id"] for token in definition["added_tokens"]}
    vocab = definition["model"]["vocab"].items()
    return {
        token.translate(_TO_LATIN_1).encode("latin-1"): rank
        for token, rank in vocab
        if rank not in added_ids
    }


def _check_supported(definition: dict) -> None:
    """Reject unsupported tokenizers. Chunk reuse requires that tokenization never looks past a word's trailing space."""
    model = definition["model"]
    pre_tok = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or definition["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError("the tokenizer must be plain BPE without a normalizer")
    if (
        pre_tok.get("type") != "ByteLevel"
        or pre_tok["add_prefix_space"]
        or not pre_tok.get("use_regex", True)
    ):
        raise ValueError("the tokenizer must split at the byte level and add no space")
    for token in definition["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
        ):
            raise ValueError(
                f"the added token {token['content']!r} depends on the white space around it"
            )
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError("the ids must follow the order of the merges")
