"""Encode full texts as token IDs, using a tokenizer file in the ``tokenizers`` library's JSON format.

IDs are packed as little-endian uint32 bytes, which are cheap to concatenate, slice, hash and store.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clickledger.llm.word_cache import WordCache, scatter_values

T = TypeVar("T")
Encoder = Callable[[Sequence[bytes | None]], list[bytes]]
IdFunction = Callable[[str], Sequence[int]]

ID_TYPE = np.dtype("<u4")

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# Preprocessing config of a tokenizer that drops whitespace, lowercases, and splits letters from trailing punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Plain words (Latin-1 letters, then optional ASCII punctuation) are preprocessed identically in every Unicode version.
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = r"^(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+[[:punct:]]*$"


@dataclass
class _LazyValue:
    build: Callable[[str], object]
    content: str

    @cached_property
    def built(self) -> object:
        return self.build(self.content)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_path: str, factory: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer file and return a getter that lazily applies ``factory`` to its contents inside a task.

    The file is read on the driver, so executors need no local copy; its size depends only on the vocabulary. A worker
    caches the result until it drops the broadcast, which happens when it runs a task that doesn't use it.
    """
    broadcast = spark.sparkContext.broadcast(
        _LazyValue(factory, Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    return lambda: broadcast.value.built


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, ID_TYPE)


def library_encoder(content: str) -> Encoder:
    """Build an encoder backed by the ``tokenizers`` library that does not add special tokens, truncate or pad."""
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    return make_text_encoder(
        json.loads(content),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        lambda symbols: [token.id for token in tokenize(symbols)],
    )


def make_text_encoder(
    config: dict, text_to_ids: IdFunction, word_to_ids: IdFunction
) -> Encoder:
    """Build an encoder that applies ``text_to_ids`` to a batch of UTF-8 texts, treating nulls as empty.

    If words are tokenized independently of context, texts are split with Arrow and each distinct word is encoded once.
    Plain words take a fast path through ``word_to_ids``, which expects one pre-tokenized word in byte-level symbols.
    """

    def encode_text(text: bytes | None) -> bytes:
        return pack_ids(text_to_ids((text or b"").decode(errors="replace")))

    def encode_word(word: bytes) -> bytes:
        return pack_ids(word_to_ids(word.decode("latin-1").translate(BYTE_SYMBOLS)))

    if not is_wordwise(config):
        return lambda texts: list(map(encode_text, texts))
    stem_cache = WordCache(encode_word)
    punct_cache = WordCache(encode_word)
    fallback_cache = WordCache(encode_text)

    def encode_distinct_words(words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            words.view(pa.binary()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        plain_words = words.filter(is_plain)
        stem_ids = stem_cache.ids_of(
            pc.utf8_lower(pc.ascii_rtrim(plain_words, string.punctuation))
        )
        plain_ids = pc.binary_join_element_wise(
            stem_ids,
            punct_cache.ids_of(pc.utf8_ltrim(plain_words, _LATIN_LETTERS)),
            b"",
        )
        ids = pa.concat_arrays(
            [fallback_cache.ids_of(words.filter(~is_plain)), plain_ids]
        )
        return scatter_values(ids, np.argsort(is_plain, kind="stable"))

    def encode_texts(texts: Sequence[bytes | None]) -> list[bytes]:
        words = pc.ascii_split_whitespace(
            pa.array([text or b"" for text in texts], pa.binary()).view(pa.string())
        )
        dict_encoded = words.flatten().dictionary_encode()
        ids = encode_distinct_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    return encode_texts


def is_wordwise(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same token IDs as encoding the full text."""
    return (
        (config.get("normalizer") or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )
