"""Test the backtracking encoder and word cache against naive BPE merging and the tokenizers library."""

from __future__ import annotations

import hashlib
import json
import random
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm import queries
from clickledger.llm.bpe import (
    BacktrackingEncoder,
    Codec,
    BoundedCache,
    decode_documents,
    encode_documents,
)
from clickledger.llm.tokens import library_encoder, resolve_tokenizer_path, unpack_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    library_tokenizer,
    make_edge_case_rows,
    pack_token_ids,
    add_conflicting_columns,
)
from tests.support import physical_plan, collect_sorted_rows

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    " ",
    "\n",
    "'s",
    "'",
    ".",
    "<",
    "=",
    "The",
    "É",
    "́",
    "̸",
    "9",
    "aa",
    "<|endoftext|>",
]


@cache
def built(build, name: str):
    return build(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_bpe_merge(symbols: list[str], merges: list[tuple[str, str]]) -> list[str]:
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


def assert_matches_reference_tokenizer(text: str, name: str) -> None:
    ids = reference_token_ids(text, name)
    codec = built(Codec, name)
    assert (
        codec.encode([text.encode()])
        == built(library_encoder, name)([text.encode()])
        == [pack_token_ids(ids)]
    )
    assert codec.decode(unpack_ids(pack_token_ids(ids))) == library_tokenizer(
        name
    ).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("suffix", ["", "</w>"])
def test_backtracking_matches_reference_bpe_on_random_vocabularies(suffix):
    rng = random.Random(0)
    for _ in range(60):
        vocab, merges = list(dict.fromkeys(["a", "b", f"a{suffix}", f"b{suffix}"])), []
        while len(merges) < 25:
            left = rng.choice([token for token in vocab if not token.endswith(">")])
            right = rng.choice(vocab)
            if left + right not in vocab and len(left + right) < 12:
                merges.append((left, right))
                vocab.append(left + right)
        encoder = BacktrackingEncoder(
            {token: token_id for token_id, token in enumerate(vocab)}, merges, suffix
        )
        for _ in range(40):
            word = "".join(rng.choices("aab", k=rng.randint(1, 30)))
            expected = reference_bpe_merge([*word[:-1], word[-1] + suffix], merges)
            assert [vocab[token_id] for token_id in encoder.encode(word)] == expected


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_texts_match_reference_tokenizer(name):
    for text in EDGE_CASE_TEXTS[1:]:
        assert_matches_reference_tokenizer(text, name)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS)
        | st.text(max_size=4)
        | st.text(st.characters(max_codepoint=255))
    )
)
def test_arbitrary_text_matches_reference_tokenizer(name, parts):
    assert_matches_reference_tokenizer("".join(parts), name)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_batch_encoding_matches_per_text_encoding(name):
    latin1_suffix_text = " ".join(
        f"a{chr(code)} {chr(code)}. É{chr(code)}!" for code in range(256)
    )
    texts = [
        None if text is None else text.encode()
        for text in [*EDGE_CASE_TEXTS, latin1_suffix_text, *EDGE_CASE_TEXTS]
    ]
    # Synthetic input containing invalid UTF-8.
    texts.append(b"caf\xc3 \xff\xfe. fine\x80")
    expected = [
        pack_token_ids(
            reference_token_ids((text or b"").decode(errors="replace"), name)
        )
        for text in texts
    ]
    for encode in (built(Codec, name).encode, built(library_encoder, name)):
        assert encode(texts) == expected and encode([]) == []


def test_long_word_encoding_scales_linearly(monkeypatch):
    encoder = built(Codec, TOKENIZERS[0]).backtracker
    checked_pairs = []
    is_compatible = encoder.compatible.compute
    monkeypatch.setattr(
        encoder,
        "compatible",
        BoundedCache(lambda pair: checked_pairs.append(pair) or is_compatible(pair), 0),
    )
    encoder.encode("a" * 20_000 + "thereinstant" * 2_000)
    assert len(checked_pairs) < 5 * 44_000


def test_full_cache_returns_correct_results():
    word_cache = BoundedCache(bytes.upper, capacity=2)
    assert [word_cache[word] for word in (b"a", b"b", b"c", b"b", b"x" * 99)] == [
        b"A",
        b"B",
        b"C",
        b"B",
        b"X" * 99,
    ]
    assert set(word_cache) == {b"a", b"b"}


def test_rejects_unsupported_tokenizer_settings():
    config = json.loads(
        Path(resolve_tokenizer_path(TOKENIZERS[0])).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Codec(json.dumps(config))


def test_edge_case_rows_round_trip_and_preserve_other_columns(spark):
    name, rows = TOKENIZERS[1], make_edge_case_rows()
    docs = add_conflicting_columns(documents(spark, rows), "token_ids N_TOKENS decoded")
    result = decode_documents(
        encode_documents(docs, resolve_tokenizer_path(name)),
        resolve_tokenizer_path(name),
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        ids = reference_token_ids(row["text"], name)
        assert (row["token_ids"], row["n_tokens"], row["decoded"]) == (
            pack_token_ids(ids),
            len(ids),
            row["text"] or "",
        )
        assert row["odd.name"] == "mine"


def test_null_and_unknown_ids_decode_to_empty_string(spark):
    encoded_df = spark.createDataFrame(
        [(None,), (pack_token_ids([10**6]),)], "token_ids binary"
    )
    assert collect_sorted_rows(
        decode_documents(encoded_df, resolve_tokenizer_path(TOKENIZERS[1])), "decoded"
    ) == [("",), ("",)]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            documents(spark, []), resolve_tokenizer_path(TOKENIZERS[0])
        ).collect()
        == []
    )


def test_query_matches_reference_hashes_in_single_pass(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = reference_token_ids(text)
        decoded = library_tokenizer().decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(data).hexdigest()
                    for data in (pack_token_ids(ids), decoded)
                ),
            )
        )
    result = queries.token_round_trip(spark, sample_dir)
    assert collect_sorted_rows(result) == expected
    assert physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(result)
