"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random
import re
import struct
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickledger.llm.queries import TOKENIZER
from clickledger.llm.tokens import resolve_tokenizer_path

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion sh wh ly".split(),
    "de": "sch ung keit ein ver ge ber ch tz ä ö ü ß heit lich zu".split(),
    "ru": "по на ст ов ен ко ра ни то ть ый ая при раз же вы".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "two words",
    "1234 5678 !!!",
    "It's DON'T we'LL 'tis o'clock,'s rock'n'roll",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> end.<|endoftext|>",
    "é J̌ İstanbul ΟΔΥΣΣΕΥΣ ǅ ẞ Ÿÿ Þ× ́lead word≠",
    "no break wide\u0085next\x1cunit​zero﻿mark\x00null",
    "日本語のテキスト、句読点。\U0001f600\U0001f469‍\U0001f4bb ①②Ⅷ",
    "a" * 3000,
    "la " * 400,
    "same line\nsame line\n\n \nsame line\r\nother\n \n",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{lang} {seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows with the edge-case texts, a very long text, a duplicate row, an id with two texts, and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(-1, 30_000)], first_id))
    duplicate_row = (first_id - 1, generate_text(-2, 80))
    shared_id = first_id - 2
    rows += [
        duplicate_row,
        duplicate_row,
        (shared_id, generate_text(-3, 70)),
        (shared_id, generate_text(-4, 60)),
    ]
    return [*rows, (None, generate_text(-5, 90)), (None, None)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    fields = [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
    records = [dict(zip(("doc_id", "text", "lang"), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(fields))
    ).repartition(num_partitions)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's output or temporary columns, plus one with a dot in its name."""
    return df.select(
        "*",
        *[F.lit("mine").alias(name) for name in [*column_names.split(), "odd.name"]],
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


@cache
def library_tokenizer(name: str = TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = TOKENIZER) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)
