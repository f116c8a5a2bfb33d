"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from hashlib import sha256
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import arrow_table, make_dataframe, rows_of

# Extra input columns whose names deliberately collide with columns computed by the operators.
CONFLICTING_COLUMNS = [
    "key",
    "kept",
    "count",
    "candidate",
    "document",
    "model",
    "block",
    "origin",
    "spans",
    "_salt",
    "a.b",
]
SCHEMA = ", ".join(
    [
        "doc_id bigint, text string, lang string, source string",
        *(f"`{n}` string" for n in CONFLICTING_COLUMNS),
    ]
)

SYLLABLES = {
    "en": ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "ing"],
    "de": ["sch", "ung", "ei", "ch", "ge", "ber", "keit", "zu", "ü", "ß", "lich", "pf"],
    "el": ["κα", "λο", "πε", "τι", "σου", "μα", "νη", "ρα", "δι", "φω", "γε", "ος"],
}

Row = dict[str, Any]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def perturb_text(text: str, seed: int, num_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


def document(doc_id: int | None, text: str | None, **overrides: Any) -> Row:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": "web",
        **dict.fromkeys(CONFLICTING_COLUMNS, "x"),
        **overrides,
    }


def make_documents(
    texts: Iterable[str | None], first_id: int = 0, **overrides: Any
) -> list[Row]:
    return [
        document(doc_id, text, **overrides)
        for doc_id, text in enumerate(texts, first_id)
    ]


def edge_case_rows() -> list[Row]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and conflicting ids."""
    return [
        dict.fromkeys(document(0, "")),
        document(None, generate_text(901, 120)),
        document(None, generate_text(902, 120)),
        document(9001, generate_text(901, 120)),
        document(9002, None),
        document(9003, ""),
        document(9004, " \t\n\v\f\r"),
        document(9005, generate_text(903, 120), lang=None, source=None),
        *[document(9006, generate_text(904, 120))] * 3,
        document(9006, generate_text(905, 120)),
        document(-9007, "É😀 \x00﻿ İ " + generate_text(906, 120)),
        document(2**62, generate_text(907, 30_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return make_dataframe(spark, SCHEMA, rows).coalesce(3)


def write_documents(data_dir: Path, rows: Iterable[Row]) -> str:
    pq.write_table(arrow_table(SCHEMA, rows), data_dir / "documents.parquet")
    return str(data_dir)


def text_of(row: Row) -> str:
    return row["text"] or ""


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(rows_of(df, *columns))
