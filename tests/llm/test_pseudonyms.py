"""Test that pseudonymization is format-preserving, consistent and reversible. All values and keys are synthetic."""

from __future__ import annotations

import datetime as dt
import ipaddress
import re
from collections import Counter

import pytest

from clickledger.llm import queries
from clickledger.llm.pseudonyms import (
    KEY_SETTING,
    Cipher,
    pseudonymize,
    pseudonymize_text,
    get_session_key,
)
from clickledger.session import clone_session
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

KEY = b"test key"

PII_SAMPLES = {
    "4111111111111111": "card",
    "5500 0000 0000 0004": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "123-45-6789": "ssn",
    "192.0.2.17": "ip",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "1984-02-29": "date",
    "31.12.1999": "date",
    "07/04/1976": "date",
    "25/12/2001": "date",
    "Jo.doe+7@mail.example.com": "email",
}
NON_PII_TEXT = "4111111111111112 DE88370400440532013000 666-45-6789 300.1.2.3 1.2.3.4.5 2023-02-30 v 2.0, 1999 a@b"


def replaced(text: str, key: bytes = KEY, reverse: bool = False) -> str:
    return pseudonymize_text(text.encode(), Cipher(key, reverse))[0].decode()


def format_mask(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + pos % 2))
        for pos, digit in enumerate(reversed(extract_digits(number)))
    )
    return sum(map(int, doubled)) % 10 == 0


@pytest.mark.parametrize("size", [2, 3, 10, 17, 1000])
def test_cipher_is_reversible_permutation_without_fixed_points(size):
    permuted = [Cipher(KEY).permute(number, size, "tweak") for number in range(size)]
    assert sorted(permuted) == list(range(size)) and all(
        value != number for number, value in enumerate(permuted)
    )
    assert [
        Cipher(KEY, reverse=True).permute(value, size, "tweak") for value in permuted
    ] == list(range(size))


@pytest.mark.parametrize("value", PII_SAMPLES)
def test_pseudonym_is_format_preserving_key_dependent_and_reversible(value):
    text = f"é\n({value}), twice: {value}."
    new_text, spans = pseudonymize_text(text.encode(), Cipher(KEY))
    first, second = (new_text[start:end].decode() for _, start, end in spans)
    assert {pii_type for pii_type, _, _ in spans} == {PII_SAMPLES[value]}
    assert value != first == second != replaced(value, b"another key") and format_mask(
        new_text.decode()
    ) == format_mask(text)
    assert replaced(new_text.decode(), reverse=True) == text


def test_pseudonyms_are_valid_for_their_pii_type():
    for key in (b"%d" % number for number in range(30)):
        assert passes_luhn(replaced("4111111111111111", key)) and passes_luhn(
            replaced("3782-822463-10005", key)
        )
        iban = replaced("GB82WEST12345698765432", key)
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
        assert ipaddress.ip_address(replaced("192.0.2.255", key)).version == 4
        assert 1900 <= dt.date.fromisoformat(replaced("1984-02-29", key)).year < 2100
        assert re.fullmatch(
            r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", replaced("123-45-6789", key)
        )


def test_pseudonyms_are_consistent_across_formats():
    assert extract_digits(replaced("4111 1111 1111 1111")) == replaced(
        "4111111111111111"
    )
    assert extract_digits(replaced("+1 (202) 555-0143")) == "1" + extract_digits(
        replaced("202-555-0143")
    )
    assert dt.date.fromisoformat(replaced("1976-07-04")).strftime(
        "%d.%m.%Y"
    ) == replaced("4.7.1976")


@pytest.mark.parametrize(
    "mailbox",
    ["andré", "josé.garcía", "łukasz", "иван.петров", "νίκη", "nguyễn", "zoe\u0308"],
)
@pytest.mark.parametrize(
    "domain", ["example.com", "müller.example", "пример.испытание"]
)
def test_non_ascii_mailbox_is_fully_replaced(mailbox, domain):
    address = f"{mailbox}@{domain}"
    new_text, spans = pseudonymize_text(address.encode(), Cipher(KEY))
    new_mailbox, _, new_domain = new_text.decode().partition("@")
    assert spans == [("email", 0, len(address.encode()))] and new_domain == domain
    assert not any(name[:3] in new_mailbox for name in mailbox.split("."))
    assert replaced(address.upper()) == new_text.decode().upper()
    assert replaced(new_text.decode(), reverse=True) == address


def test_preserves_bytes_adjacent_to_pii():
    assert (
        replaced("連絡先はjo@example.comです")
        == f"連絡先は{replaced('jo@example.com')}です"
    )
    new_text, spans = pseudonymize_text(b"\xff\xc3 192.0.2.17\x80", Cipher(KEY))
    assert new_text == b"\xff\xc3 %s\x80" % replaced(
        "192.0.2.17"
    ).encode() and spans == [("ip", 3, 13)]


def test_invalid_values_are_unchanged_and_adjacent_pii_is_detected():
    assert replaced(NON_PII_TEXT) == NON_PII_TEXT
    assert (
        replaced("2024 4111 1111 1111 1111")
        == f"2024 {replaced('4111 1111 1111 1111')}"
    )
    iban = "BE68 5390 0754 7034"
    assert replaced(f"{iban} 2024") == f"{replaced(iban)} 2024" != f"{iban} 2024"
    adjacent_values = [
        "+1 (202) 555-0143",
        "192.0.2.17",
        "4111111111111111",
        "1984-02-29",
    ]
    assert replaced(" ".join(adjacent_values)) == " ".join(
        map(replaced, adjacent_values)
    )


def test_edge_case_rows_are_unchanged_and_pseudonyms_match_across_documents(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "call 202-555-0143"),
        (2, f"{generate_text(0, 30_000)} 202-555-0143"),
    ]
    rows.append((3, "1" * 50_000 + "a.@" * 9000))
    docs = add_conflicting_columns(
        documents(spark, rows), "n_pseudonyms pseudonyms spans"
    )
    result = pseudonymize(docs, KEY)
    expected = [
        (
            doc_id,
            text and text.replace("202-555-0143", replaced("202-555-0143")),
            int(doc_id in (1, 2)),
            "mine",
        )
        for doc_id, text in rows
    ]
    assert Counter(
        collect_sorted_rows(result, "doc_id", "text", "n_pseudonyms", "spans")
    ) == Counter(expected)
    assert Counter(
        collect_sorted_rows(pseudonymize(result, KEY, reverse=True), "doc_id", "text")
    ) == Counter(rows)


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_warns_when_session_key_is_missing(spark):
    with pytest.warns(UserWarning, match=KEY_SETTING):
        get_session_key(spark)


def test_query_replaces_all_pii_and_preserves_other_text(
    spark, sample_dir, sample_texts
):
    result = queries.pseudonymous_texts(
        clone_session(spark, {KEY_SETTING: KEY.decode()}), sample_dir
    )
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    total_count = 0
    for doc_id, text, count in collect_sorted_rows(
        result, "doc_id", "text", "n_pseudonyms"
    ):
        values = pii_pattern.findall(sample_texts[doc_id])
        values = [
            value for value in values if not value.isdigit() or passes_luhn(value)
        ]
        assert count == len(values) and not any(value in text for value in values)
        assert replaced(text, reverse=True) == sample_texts[doc_id]
        total_count += count
    assert total_count > 20
