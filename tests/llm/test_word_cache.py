"""Tests for the word cache, using uncached encoding as the reference."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from clickledger.llm.word_cache import MAX_CACHED_WORD_LENGTH, WordCache


@pytest.mark.parametrize("max_bytes", [0, 500, 1 << 20])
def test_cache_respects_size_limit_without_changing_results(max_bytes):
    cache = WordCache(bytes.upper, max_bytes)
    rng = random.Random(0)
    for _ in range(600):
        words = [
            b"w%d" % rng.randrange(2000) * rng.randrange(3)
            for _ in range(rng.randrange(12))
        ]
        assert cache.ids_of(pa.array(words, pa.binary())).to_pylist() == [
            word.upper() for word in words
        ]
        assert cache.entries.nbytes <= max_bytes


def test_words_are_encoded_once_unless_too_long_to_cache():
    encoder_calls = []
    long_word = b"x" * (MAX_CACHED_WORD_LENGTH + 1)
    cache = WordCache(lambda word: encoder_calls.append(word) or word)
    for words in ([b"a", b"b", b"a", long_word], [long_word, b"c", b"b"]):
        assert cache.ids_of(pa.array(words)).to_pylist() == words
    assert encoder_calls == [b"a", b"b", long_word, long_word, b"c"]
