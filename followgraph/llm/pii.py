"""Detect and redact PII: patterns find candidate spans, validators check them, and context words adjust the scores."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_ARROW_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)

CHARS_BEFORE, CHARS_AFTER = 40, 15
SUPPORT, DOUBT = 0.35, -0.2

# Words that suggest that a number identifies a thing, not a person.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

_LETTERS = re.compile(r"[^\W\d_]+")
_ANY_TRIGGER = re.compile(r"[0-9@:]")
_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Match each country's exact IBAN length to avoid consuming the next word. For unlisted countries, the match ends
# where the four-character groups end.
_IBAN = r"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{}|{})\b".format(
    "|".join(
        f"(?:{codes.replace(' ', '|')})..(?: ?[A-Z0-9]){{{size - 4}}}"
        for size, codes in IBAN_COUNTRIES.items()
    ),
    "....(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z]?[0-9]{1,3})?)",
)

Span = tuple[int, int]
Finding = tuple[str, int, int, float]


def _matches(pattern: re.Pattern, text: str) -> Iterator[Span]:
    return (match.span() for match in pattern.finditer(text))


def make_regex_finder(pattern: str) -> Callable[[str], Iterator[Span]]:
    """Return a function that yields the spans of the leftmost non-overlapping matches of ``pattern``."""
    return partial(_matches, re.compile(pattern))


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield ``mailbox@domain`` spans. Matching the domain first keeps the search linear on long runs of letters."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARS))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN."""
    compact = account.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _is_card(value: str) -> bool:
    return 14 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(value)) >> 120 > 0
    except ValueError:
        return False


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """The candidate finder, validator, base score and positive context words for one PII type."""

    kind: str
    propose: Callable[[str], Iterator[Span]]
    confirm: Callable[[str], bool]
    score: float
    support: str


_PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

# The first five base scores are high enough that negative context cannot push them below the default threshold.
RECOGNIZERS = (
    Recognizer(
        "email",
        _find_email_spans,
        bool,
        0.9,
        "contact correo courriel email mail mailto",
    ),
    Recognizer(
        "ip",
        make_regex_finder(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        _is_ipv4,
        0.75,
        "address client host ip server",
    ),
    Recognizer(
        "card",
        make_regex_finder(r"[0-9](?:[ -]?[0-9])+"),
        _is_card,
        0.8,
        "card carte credit karte tarjeta visa",
    ),
    Recognizer(
        "phone",
        make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.75,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        make_regex_finder(_IBAN),
        passes_mod97,
        0.8,
        "account bank compte cuenta iban konto",
    ),
    Recognizer(
        "ipv6",
        make_regex_finder(
            r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        "address client host ip ipv server",
    ),
    Recognizer(
        "ssn",
        make_regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.3,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        make_regex_finder(
            r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])"
        ),
        _is_phone,
        0.3,
        _PHONE_WORDS,
    ),
)


def _score_span(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = (
        f"{text[max(0, start - CHARS_BEFORE) : start]} {text[end : end + CHARS_AFTER]}"
    )
    words = set(_LETTERS.findall(context.lower()))
    boosted = not words.isdisjoint(recognizer.support.split())
    penalized = not words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
    return round(min(1.0, recognizer.score + SUPPORT * boosted + DOUBT * penalized), 6)


def _scan(
    text: str | None, recognizers: Sequence[Recognizer], threshold: float
) -> list[Finding]:
    if not text or not _ANY_TRIGGER.search(text):
        return []
    findings = (
        (recognizer.kind, start, end, score)
        for recognizer in recognizers
        for start, end in recognizer.propose(text)
        if recognizer.confirm(text[start:end])
        and (score := _score_span(recognizer, text, start, end)) >= threshold
    )
    return sorted(findings, key=lambda finding: finding[1])


def _redact(text: str | None, findings: Sequence[Finding]) -> str | None:
    if not findings:
        return text
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def personal_data_spans(
    text: Column | str,
    threshold: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return ``(kind, start, end, score)`` for each validated PII span that scores at least ``threshold``.

    Offsets are in code points, ``end`` is exclusive, and spans are sorted by start, then by recognizer order.
    Spans of different kinds may overlap. A candidate that fails validation is dropped without retrying its substrings.
    Texts are never truncated. Null or empty texts, and texts without a digit, ``@`` or colon, have no spans.
    """

    @F.arrow_udf(SPANS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan(text.as_py(), recognizers, threshold) for text in texts],
            pa.list_(_ARROW_SPAN),
        )

    return scan(F.make_valid_utf8(text))


def find_personal_data(
    documents: DataFrame,
    threshold: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``personal_data`` (see :func:`personal_data_spans`) and ``redacted_text``.

    Redaction replaces each span or group of overlapping spans with a tag such as ``<EMAIL>``; null text stays null.
    Rows are scanned independently, without a shuffle, so duplicate rows and null IDs need no special handling.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        findings = ([tuple(span.values()) for span in row] for row in spans.to_pylist())
        return pa.array(
            [
                _redact(text.as_py(), row)
                for text, row in zip(texts, findings, strict=True)
            ],
            pa.string(),
        )

    with_spans = documents.withColumn(
        "personal_data", personal_data_spans("text", threshold, recognizers)
    )
    return with_spans.withColumn(
        "redacted_text", redact(F.make_valid_utf8("text"), "personal_data")
    )
