"""Format-preserving pseudonymization of PII in text.

Each value is mapped to its index among the valid values of the same format, and a keyed Feistel network permutes
those indices. A card number therefore maps to another Luhn-valid number, a date maps to another valid date, and the
text layout is preserved. The same value gets the same pseudonym in every document without a lookup table, and anyone
with the key can reverse the mapping.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
import string
import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.tasks import TextFunction, apply_text_udf, temp_column_name

# Spark redacts config values from its logs when the key contains "secret".
KEY_SETTING = "spark.clickledger.pseudonymSecret"
DEMO_KEY = b"a public key for trial runs only"

FEISTEL_ROUNDS = 10
FIRST_DATE = dt.date(1900, 1, 1)
LAST_DATE = dt.date(2099, 12, 31)

# Latin, Greek and Cyrillic only, so adjacent text in scripts without spaces is not matched as part of an email address.
_LETTER_BLOCKS = [
    (0x41, 0x7A),
    (0xC0, 0xFF),
    (0x100, 0x24F),
    (0x386, 0x3CE),
    (0x400, 0x4FF),
    (0x1E00, 0x1EFF),
]
_BLOCKS = [
    "".join(filter(str.isalpha, map(chr, range(first, last + 1))))
    for first, last in _LETTER_BLOCKS
]
_LETTERS = "".join(_BLOCKS)
_NAME_CHARS = rf"{_LETTERS}0-9\u0300-\u036f-"

# If multiple patterns match at the same position, the first takes precedence.
PII_PATTERNS = {
    "email": rf"[{_LETTERS}0-9][._%+{_NAME_CHARS}]{{0,63}}+@(?:[{_NAME_CHARS}]{{1,63}}\.){{1,8}}[{_LETTERS}]{{2,24}}",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d[A-Z0-9]{0,2})?)(?![A-Za-z0-9])",
    "card": r"(?:\d{13,19}|\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5}))(?![A-Za-z]{0,16}\d)",
    "ip": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "ssn": r"\d{3}-\d\d-\d{4}(?!\d)",
    "date": r"(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?!\d)",
    "phone": r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1(?:[ .-]?\d){10}"
    r"|\+[2-9](?:[ -]?\(?\d\)?){6,13}\d)(?!\d)",
}
_PII_CANDIDATE_REGEX = re.compile(
    "(?<![A-Za-z0-9])(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PII_PATTERNS.items())
    + ")",
    re.ASCII,
)
# Every PII pattern requires a digit or "@" and stays within one line, so lines with neither can be skipped.
_PREFILTER_PATTERN = "[0-9@]"
_PREFILTER_SEARCH = re.compile(_PREFILTER_PATTERN.encode()).search
# Uppercase and lowercase alphabets share the same order, so an email address maps consistently regardless of case.
_LOWERCASE_ALPHABETS = [
    "".join(
        char
        for char in block
        if char.upper() in set(block) - {char} and char.upper().lower() == char
    )
    for block in _BLOCKS
]
_ALPHABETS = [
    string.digits,
    *_LOWERCASE_ALPHABETS,
    *map(str.upper, _LOWERCASE_ALPHABETS),
]
_CHAR_TO_ALPHABET = {char: alphabet for alphabet in _ALPHABETS for char in alphabet}
# Country calling codes have one digit in zones 1 and 7, two digits if listed here, and otherwise three.
_COUNTRY_CODE = re.compile(
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)


@dataclass(frozen=True)
class Cipher:
    """Keyed permutations of ``range(size)``, one for each size and tweak."""

    key: bytes = field(repr=False)
    reverse: bool = False

    def permute(self, number: int, size: int, tweak: str) -> int:
        """Return the next number in the cycle defined by the Feistel network, so that no value maps to itself."""
        keyed_hash = hashlib.blake2b(
            f"{tweak}|{size}|".encode(), key=hashlib.blake2b(self.key).digest()
        )
        modulus = math.isqrt(size - 1) + 1

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(b"%d|%d" % (round_index, half))
            return int.from_bytes(state.digest())

        def encrypt(value: int) -> int:
            left, right = divmod(value, modulus)
            for round_index in range(FEISTEL_ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
            return left * modulus + right

        def decrypt(value: int) -> int:
            left, right = divmod(value, modulus)
            for round_index in reversed(range(FEISTEL_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
            return left * modulus + right

        def cycle_walk(permutation: Callable[[int], int], value: int) -> int:
            """Apply the permutation until the result is in range, since its square domain may exceed ``size``."""
            value = permutation(value)
            while value >= size:
                value = permutation(value)
            return value

        return cycle_walk(
            decrypt, (cycle_walk(encrypt, number) + (-1 if self.reverse else 1)) % size
        )

    def permute_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a tuple as a single mixed-radix number, keeping each field within its domain."""
        rank = 0
        for value, domain in zip(values, domains):
            rank = rank * len(domain) + domain.index(value)
        rank = self.permute(rank, math.prod(map(len, domains)), tweak)
        fields = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            fields.append(domain[index])
        return fields[::-1]

    def permute_characters(self, text: str, tweak: str) -> str:
        """Map digits to digits and cased letters to the same case and Unicode block. Other characters are unchanged."""
        alphabets = [_CHAR_TO_ALPHABET.get(char, char) for char in text]
        return "".join(self.permute_fields(text, alphabets, tweak))


def pseudonymize(docs: DataFrame, key: bytes, reverse: bool = False) -> DataFrame:
    """Replace PII in the full ``text`` of each row, and add ``n_pseudonyms`` and ``pseudonyms``.

    ``pseudonyms`` lists each replacement's ``kind`` and its ``start`` and ``end`` UTF-8 byte offsets in the output.
    Numbers and dates that fail validation are unchanged. ``reverse`` restores the original values, with days and
    months zero-padded to two digits.

    Null and empty texts pass through with no pseudonyms. Rows are processed independently, so duplicates get identical
    results and other columns are unconstrained. Existing output columns are overwritten. Empty input returns no rows.
    No shuffle is required, and only texts containing a digit or "@" are sent to Python workers.
    """
    if not key:
        raise ValueError("Pseudonyms need a key.")
    cipher = Cipher(key, reverse)

    def make_pseudonymizer() -> TextFunction:
        def replace_pii(text: bytes | None) -> tuple:
            new_text, spans = pseudonymize_text(text or b"", cipher)
            return new_text if spans else None, spans

        return replace_pii

    result_col = temp_column_name()
    schema = "text binary, spans array<struct<kind string, start long, end long>>"
    udf_result = apply_text_udf(
        docs.sparkSession,
        F.when(F.col("text").rlike(_PREFILTER_PATTERN), F.col("text")),
        schema,
        make_pseudonymizer,
    )
    text = F.coalesce(F.col(result_col)["text"].cast("string"), "text")
    spans = F.col(result_col)["spans"]
    output_cols = {"text": text, "n_pseudonyms": F.size(spans), "pseudonyms": spans}
    return (
        docs.withColumn(result_col, udf_result)
        .withColumns(output_cols)
        .drop(result_col)
    )


def get_session_key(spark: SparkSession) -> bytes:
    """Return the key from the session config, or warn and fall back to the public demo key."""
    secret = spark.conf.get(KEY_SETTING, None)
    if not secret:
        warnings.warn(
            f"Anyone can reverse these pseudonyms: set {KEY_SETTING} to a secret.",
            stacklevel=2,
        )
    return secret.encode() if secret else DEMO_KEY


def pseudonymize_text(
    text: bytes, cipher: Cipher
) -> tuple[bytes, list[tuple[str, int, int]]]:
    """Return the pseudonymized text, along with the kind and byte range of each replacement."""
    output, spans = bytearray(), []
    for line in text.splitlines(keepends=True):
        if not _PREFILTER_SEARCH(line):
            output += line
            continue
        for kind, segment in _pseudonymize_line(
            line.decode(errors="surrogateescape"), cipher
        ):
            start = len(output)
            output += segment.encode(errors="surrogateescape")
            if kind:
                spans.append((kind, start, len(output)))
    return bytes(output), spans


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to ``digits``."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two IBAN check digits."""
    number = "".join(
        str(int(char, 36)) for char in account.replace(" ", "") + country + "00"
    )
    return f"{98 - int(number) % 97:02d}"


def _pseudonymize_line(line: str, cipher: Cipher) -> Iterator[tuple[str | None, str]]:
    """Yield the output line as ``(kind, segment)`` pairs, where ``kind`` is None for unchanged text."""
    last_end = 0
    match = _PII_CANDIDATE_REGEX.search(line)
    while match:
        pseudonym = _PSEUDONYMIZERS[match.lastgroup](match[0], cipher)
        if pseudonym:
            yield None, line[last_end : match.start()]
            yield match.lastgroup, pseudonym
            last_end = match.end()
        # A valid value may start inside a rejected match, e.g. a card number that follows a year.
        match = _PII_CANDIDATE_REGEX.search(
            line, match.end() if pseudonym else match.start() + 1
        )
    yield None, line[last_end:]


def _pseudonymize_email(value: str, cipher: Cipher) -> str:
    """Pseudonymize the local part of an email address, preserving the domain."""
    local_part, _, domain = value.partition("@")
    return (
        f"{cipher.permute_characters(local_part, f'email {domain.lower()}')}@{domain}"
    )


def _pseudonymize_iban(value: str, cipher: Cipher) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if iban_check_digits(country, account) != check_digits:
        # Retry without the last group, which may be an unrelated word or number after the IBAN.
        prefix, separator, suffix = value.rpartition(" ")
        pseudonym = _pseudonymize_iban(prefix, cipher) if len(prefix) >= 18 else None
        return pseudonym and pseudonym + separator + suffix
    account = cipher.permute_characters(account, f"iban {country}")
    return country + iban_check_digits(country, account) + account


def _pseudonymize_card(value: str, cipher: Cipher) -> str | None:
    """Pseudonymize a card number, preserving the first digit (the major industry identifier)."""
    if luhn_check_digit(_extract_digits(value[:-1])) != value[-1]:
        return None
    payload = value[0] + cipher.permute_characters(value[1:-1], f"card {value[0]}")
    return payload + luhn_check_digit(_extract_digits(payload))


def _pseudonymize_ip(value: str, cipher: Cipher) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    parts = value.split(".")
    octets = [int(part) for part in parts]
    if max(octets) > 255:
        return None
    octet_ranges = (range(10), range(10, 100), range(100, 256))
    permuted = cipher.permute_fields(
        octets, [octet_ranges[len(str(octet)) - 1] for octet in octets], "ip"
    )
    return ".".join(str(octet).zfill(len(part)) for octet, part in zip(permuted, parts))


def _pseudonymize_ssn(value: str, cipher: Cipher) -> str | None:
    numbers = [int(part) for part in value.split("-")]
    valid_ranges = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
    if any(
        number not in valid_range for number, valid_range in zip(numbers, valid_ranges)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.permute_fields(numbers, valid_ranges, "ssn")
    )


def _pseudonymize_date(value: str, cipher: Cipher) -> str | None:
    """Pseudonymize a date. Ambiguous slash dates are parsed month-first; day-first ones remain unambiguous."""
    for date_format in ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"):
        try:
            date = dt.datetime.strptime(value, date_format).date()
        except ValueError:
            continue
        while FIRST_DATE <= date <= LAST_DATE:
            day_offset = cipher.permute(
                (date - FIRST_DATE).days, (LAST_DATE - FIRST_DATE).days + 1, "date"
            )
            date = FIRST_DATE + dt.timedelta(day_offset)
            if date_format != "%d/%m/%Y" or date.day > 12:
                return date.strftime(date_format)
    return None


def _pseudonymize_phone(value: str, cipher: Cipher) -> str:
    """Pseudonymize a phone number, preserving the country code. Numbers without one are treated as North American."""
    country_code = _COUNTRY_CODE.match(value)[0] if value.startswith("+") else ""
    return country_code + cipher.permute_characters(
        value.removeprefix(country_code), f"phone {country_code or '+1'}"
    )


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


_PSEUDONYMIZERS = {
    "email": _pseudonymize_email,
    "iban": _pseudonymize_iban,
    "card": _pseudonymize_card,
    "ip": _pseudonymize_ip,
    "ssn": _pseudonymize_ssn,
    "date": _pseudonymize_date,
    "phone": _pseudonymize_phone,
}
