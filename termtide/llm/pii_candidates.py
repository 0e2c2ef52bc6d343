"""Candidate span detection and feature extraction for the PII model."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# Strict patterns. They never retry within a run of characters, so matching takes linear time. To
# ensure this, the email pattern also matches runs without a domain, which are filtered out later.
_BASE_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT_PATTERN = r"(?:@| @ | ?[\[({](?:at|AT)[\])}] ?)"
_DOT_PATTERN = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?)"

# Loose patterns. Their matches can overlap, and most matches in real text are false positives.
_LOOSE_PATTERNS = [
    (
        "email",
        re.compile(
            rf"(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]+)*+"
        ),
    ),
    ("ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}+){3}")),
    (
        "ip",
        re.compile(
            r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}){2,7}(?<!:)(?!\w)"
        ),
    ),
    ("card", re.compile(r"[0-9](?<![0-9]{2})[0-9]{11,18}(?![0-9])")),
    (
        "card",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]{3}([ .-])[0-9]{4,6}(?:\1[0-9]{4,5}){1,2}"),
    ),
    ("phone", re.compile(r"[+(0-9](?<![0-9]{2})(?:[ ()./-]{0,3}[0-9]){6,}+")),
    (
        "phone",
        re.compile(
            r"(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"
        ),
    ),
    (
        "iban",
        re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"),
    ),
    (
        "ssn",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    ),
]

_HAS_AT = re.compile(r"[@\[({](?:(?<=@)|at|AT)")
_HAS_DIGIT = re.compile(r"[0-9]")

# English, German, French and Spanish keywords that indicate each PII kind, or a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write kontakt schreiben courriel écrivez correo contacto",
    "ip": "ip address host client login server adresse rechner connexion dirección servidor",
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
    "phone": "phone tel call mobile fax cell whatsapp telefon handy téléphone portable "
    "teléfono móvil",
    "iban": "iban account bank transfer konto überweisung compte virement cuenta banco",
    "ssn": "ssn social security taxpayer",
    "harmless": "order invoice isbn version build release tracking serial sku ticket ref total "
    "price date timestamp part model doi install "
    "bestellung rechnung commande facture pedido factura",
}
_CONTEXT_KEYWORD_SETS = [
    frozenset(words.split()) for words in CONTEXT_KEYWORDS.values()
]
_CONTEXT_CHARS = 40
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_DIGITS_PATTERN = re.compile(r"[0-9]+")
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?\b|\d\d?[./-]\d\d?[./-](?:19|20)\d\d$"
)
_TLD_PATTERN = re.compile(rf"{_DOT_PATTERN}[A-Za-z]{{2,}}$")


def find_base_spans(text: str) -> list[Span]:
    """Return each strict pattern's leftmost, non-overlapping matches that pass validation."""
    return [
        span
        for span in _iter_matches(text, _BASE_PATTERNS.items())
        if _passes_base_check(span.kind, text[span.start : span.end])
    ]


def find_candidate_spans(text: str) -> list[Span]:
    """Return the deduplicated matches of all loose patterns."""
    return list(dict.fromkeys(_iter_matches(text, _LOOSE_PATTERNS)))


def extract_span_features(text: str, span: Span) -> list[float]:
    """Extract a span's features: kind, format, checksum, adjacent characters and nearby keywords."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start].lower()
    after = text[span.end : span.end + _CONTEXT_CHARS].lower()
    groups = _DIGITS_PATTERN.findall(value) or [""]
    digits = "".join(groups)
    sizes = [len(group) for group in groups]
    words_before = _LETTERS_PATTERN.findall(before)
    words_after = _LETTERS_PATTERN.findall(after)
    kind_keywords = _CONTEXT_KEYWORD_SETS[KINDS.index(span.kind)]
    non_pii_keywords = _CONTEXT_KEYWORD_SETS[-1]
    other_keyword_sets = [
        keywords
        for keywords in _CONTEXT_KEYWORD_SETS[:-1]
        if keywords is not kind_keywords
    ]
    return [
        *[span.kind == kind for kind in KINDS],
        *(
            len(value),
            len(digits),
            len(sizes),
            sizes[0],
            sizes[-1],
            min(sizes),
            max(sizes),
        ),
        *[value.count(char) for char in " -./:(+[@"],
        int(digits[:1] or -1),
        len(set(digits)),
        _passes_checksum(span.kind, value, digits),
        _DATE_PATTERN.match(value) is not None,
        before[-1:].isalnum() or before[-1:] in ("-", "/", "#", "_", "."),
        after[:1].isalnum()
        or (after[:1] in ("-", "/", ".", ":", ",") and after[1:2].isalnum()),
        any(symbol in before[-3:] + after[:3] for symbol in "€£$"),
        *[
            _keyword_distance(keywords, words_before[::-1])
            for keywords in (kind_keywords, non_pii_keywords)
        ],
        *[
            _keyword_distance(keywords, words_after)
            for keywords in (kind_keywords, non_pii_keywords)
        ],
        min(
            _keyword_distance(keywords, words_before[::-1])
            for keywords in other_keyword_sets
        ),
    ]


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _iter_matches(text: str, patterns) -> Iterator[Span]:
    has_at = _HAS_AT.search(text)
    has_digit = _HAS_DIGIT.search(text)
    for kind, pattern in patterns:
        if has_at if kind == "email" else has_digit:
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))


def _passes_base_check(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = "".join(_DIGITS_PATTERN.findall(value))
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def _passes_checksum(kind: str, value: str, digits: str) -> bool:
    match kind:
        case "email":
            return _TLD_PATTERN.search(value) is not None
        case "ip":
            return _is_ip_address(value.replace("[.]", "."))
        case "card":
            return passes_luhn(digits)
        case "iban":
            return iban_remainder(value) == 1
        case "ssn":
            return (
                "001" <= digits[:3] < "900"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
    return 7 <= len(digits) <= 15


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _keyword_distance(keywords: frozenset[str], words: list[str]) -> int:
    return next((i for i, word in enumerate(words) if word in keywords), _CONTEXT_CHARS)
