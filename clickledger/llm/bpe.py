"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is a valid BPE encoding if and only if every token and every adjacent pair re-encodes to itself
(Berglund and van der Merwe, 2023). The encoder therefore never applies merges. It picks the longest token at the
current position that is compatible with the previous token, and backtracks if there is none. Dead-end positions are
never revisited, which keeps the running time linear in the word length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from clickledger.llm.tasks import (
    SliceFunction,
    TextFunction,
    apply_slice_udf,
    apply_text_udf,
    with_struct_fields,
)
from clickledger.llm.tokens import (
    BYTE_SYMBOLS,
    broadcast_tokenizer,
    make_text_encoder,
    unpack_ids,
)
from clickledger.llm.word_cache import MAX_CACHED_WORD_LENGTH

# Per-worker cache capacities for token-pair compatibility checks and for the token ids of pre-tokenized pieces.
PAIR_CACHE_SIZE = 170_000
PIECE_CACHE_SIZE = 170_000

_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
# Code point offset used to match a word's last symbol and its end-of-word suffix as a single character.
_WORD_END_SHIFT = 0x200
_IDS_PER_STEP = 1 << 18


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full, adding ``token_ids`` (packed little-endian uint32) and ``n_tokens``.

    If ``decode`` is set, the same pass adds the round-tripped text as ``decoded``. Null or empty text yields no ids
    and decodes to an empty string. Rows are processed independently, without a shuffle, so duplicates get identical
    results. Existing output columns are overwritten and all others pass through. Empty input returns no rows.
    """
    load_codec = broadcast_tokenizer(docs.sparkSession, tokenizer_path, Codec)

    def make_encoder() -> SliceFunction:
        codec = load_codec()

        def encode(texts: list[bytes | None]) -> Iterator[tuple]:
            for packed in codec.encode(texts):
                ids = unpack_ids(packed)
                yield (
                    (packed, len(ids), codec.decode(ids))
                    if decode
                    else (packed, len(ids))
                )

        return encode

    schema = "token_ids binary, n_tokens long" + (", decoded string" if decode else "")
    return with_struct_fields(
        docs, apply_slice_udf(docs.sparkSession, "text", schema, make_encoder)
    )


def decode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column, keeping special tokens.

    Null or empty ``token_ids`` decode to an empty string. Out-of-vocabulary ids are skipped.
    """
    load_codec = broadcast_tokenizer(docs.sparkSession, tokenizer_path, Codec)

    def make_decoder() -> TextFunction:
        codec = load_codec()
        return lambda packed: (codec.decode(unpack_ids(packed or b"")),)

    return with_struct_fields(
        docs,
        apply_text_udf(docs.sparkSession, "token_ids", "decoded string", make_decoder),
    )


class BoundedCache(dict):
    """Memoization cache for ``compute``. Evicts the newest half when full, since frequent keys tend to appear early."""

    def __init__(self, compute: Callable, capacity: int) -> None:
        super().__init__()
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key: Sequence[Hashable]) -> object:
        value = self.compute(key)
        if len(key) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= self.capacity:
                while len(self) > self.capacity // 2:
                    self.popitem()
            self[key] = value
        return value


class BacktrackingEncoder:
    """BPE encoder for single words. Tokens are indexed internally by rank: base symbols first, then in merge order."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        suffix: str = "",
    ) -> None:
        self.suffix = suffix
        tokens = [token for token in vocabulary if token[1:] in ("", suffix)]
        patterns = [_as_word_end(token[0]) if token[1:] else token for token in tokens]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.symbols = len(tokens)
        self.halves: list[tuple[int, int]] = [
            (rank, rank) for rank in range(self.symbols)
        ]
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable tokens: a merge never applies if its two inputs can never be adjacent.
            if None not in pair and self._stay_apart(pair):
                ranks[left + right] = self.merged[pair] = len(tokens)
                tokens.append(left + right)
                patterns.append(patterns[pair[0]] + patterns[pair[1]])
                self.halves.append(pair)

        self.ids = [vocabulary[token] for token in tokens]
        self.lengths = [len(pattern) for pattern in patterns]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, pattern in enumerate(patterns):
            self.automaton.add_word(pattern, rank)
        self.automaton.make_automaton()
        self.shorter = [self._longest_proper_prefix(pattern) for pattern in patterns]
        # The full compatibility table is quadratic in the vocabulary size, so populate it lazily.
        self.compatible = BoundedCache(self._stay_apart, PAIR_CACHE_SIZE)

    def encode(self, word: str) -> list[int]:
        """Return the token ids that standard BPE, applying merges lowest rank first, would produce for ``word``."""
        if word and self.suffix:
            word = word[:-1] + _as_word_end(word[-1])
        lengths = self.lengths
        next_prefix = self.shorter
        compatible = self.compatible
        longest_match: list[int | None] = [None] * (len(word) + 1)
        for end_index, rank in self.automaton.iter(word):
            longest_match[end_index + 1 - lengths[rank]] = rank

        stack: list[int] = []
        dead_ends = bytearray(len(word) + 1)
        position, token = 0, longest_match[0]
        while position < len(word):
            if token is None:
                if not stack:
                    raise ValueError("The vocabulary lacks a symbol of the text.")
                dead_ends[position] = True
                position -= lengths[stack[-1]]
                token = next_prefix[stack.pop()]
            elif dead_ends[position + lengths[token]] or (
                stack and not compatible[stack[-1], token]
            ):
                token = next_prefix[token]
            else:
                stack.append(token)
                position += lengths[token]
                token = longest_match[position]
        return [self.ids[token] for token in stack]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Check that no merge across the pair's boundary takes priority, undoing both tokens' merges latest first."""
        left, right = pair
        rank_limit = len(self.halves)
        while self.merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < self.symbols:
                return True
            if left > right:
                rank_limit, left = left, self.halves[left][1]
            else:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                rank_limit = right + 1
                right = self.halves[right][0]
        return False

    def _longest_proper_prefix(self, pattern: str) -> int | None:
        prefixes = (pattern[:length] for length in range(len(pattern) - 1, 0, -1))
        return next(
            (
                self.automaton.get(prefix)
                for prefix in prefixes
                if prefix in self.automaton
            ),
            None,
        )


class OffsetTable:
    """Contiguous buffer of token bytes, with a start offset and length for each token id."""

    def __init__(self, token_bytes: Mapping[int, bytes]) -> None:
        pieces = [
            token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)
        ]
        self.buffer = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.array([len(piece) for piece in pieces])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, ids: np.ndarray) -> bytes:
        valid_ids = ids[ids < len(self.lengths)].astype(np.intp)
        return b"".join(
            self._gather(valid_ids[i : i + _IDS_PER_STEP])
            for i in range(0, len(valid_ids), _IDS_PER_STEP)
        )

    def _gather(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths.take(ids)
        ends = np.cumsum(lengths)
        offsets = np.repeat(self.starts.take(ids) - (ends - lengths), lengths)
        offsets += np.arange(ends[-1])
        return self.buffer.take(offsets).tobytes()


class Codec:
    """Encoder and decoder for a byte-level BPE tokenizer file, with or without an end-of-word suffix.

    Only normalization and pre-tokenization are delegated to the ``tokenizers`` library, so that both implementations
    use the same Unicode tables. Settings that this class cannot reproduce exactly raise ``ValueError``.
    """

    def __init__(self, content: str) -> None:
        config = json.loads(content)
        _check_supported(config)
        model = config["model"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.backtracker = BacktrackingEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        preprocessor = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self.normalizer = preprocessor.normalizer
        self.splitter = preprocessor.pre_tokenizer
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self.word_ids = BoundedCache(self.backtracker.encode, PIECE_CACHE_SIZE)
        self.encode = make_text_encoder(config, self._text_ids, self.backtracker.encode)

        self.spaced = config.get("decoder") is None
        vocabulary = model["vocab"] | self.added
        self.table = OffsetTable(
            {
                token_id: self._decoded_bytes(token)
                for token, token_id in vocabulary.items()
            }
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. If the tokenizer has no decoder, join the token strings with spaces."""
        joined = self.table.join(ids)
        return (joined[1:] if self.spaced else joined).decode(errors="replace")

    def _text_ids(self, text: str) -> list[int]:
        ids = []
        for segment in self.added_pattern.split(text):
            if segment in self.added:
                ids.append(self.added[segment])
            elif segment:
                normalized = (
                    self.normalizer.normalize_str(segment)
                    if self.normalizer is not None
                    else segment
                )
                for word, _ in self.splitter.pre_tokenize_str(normalized):
                    ids += self.word_ids[word]
        return ids

    def _decoded_bytes(self, token: str) -> bytes:
        if self.spaced:
            return f" {token}".encode()
        return (
            bytes(map(_SYMBOL_TO_BYTE.get, token))
            if all(char in _SYMBOL_TO_BYTE for char in token)
            else token.encode()
        )


def _as_word_end(symbol: str) -> str:
    return chr(ord(symbol) + _WORD_END_SHIFT)


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config.get("decoder") or {"type": "ByteLevel"}
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [
        name
        for name in ("single_word", "lstrip", "rstrip")
        if any(t[name] for t in config["added_tokens"])
    ]
    if config.get("normalizer") and any(
        token["normalized"] for token in config["added_tokens"]
    ):
        unsupported.append("normalized added tokens")
    if model.get("type") != "BPE" or "ByteLevel" not in json.dumps(
        config.get("pre_tokenizer")
    ):
        unsupported.append("a model other than byte-level BPE")
    if decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(
            f"This tokenizer is not supported: it uses {', '.join(unsupported)}."
        )
