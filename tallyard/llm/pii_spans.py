"""Find definite and candidate PII spans, and extract features for scoring the candidates."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "secret", "address", "name")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_CAPITALISED = "[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_STREET_SUFFIXES = "Street|St|Avenue|Ave|Road|Rd|Lane|Boulevard|Drive|Way"
_API_KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk_live_")
# Loose patterns as (kind, prefilter, pattern). The prefilter is a cheap regex that every match must
# contain, so texts that fail it can be skipped without missing a match.
_CANDIDATE_PATTERNS = [
    (kind, prefilter, re.compile(rf"(?<![^\W_])(?=({pattern})(?![^\W_]))"))
    for kind, prefilter, pattern in (
        (
            "email",
            r"at[\]) ]|@",
            rf"(?<![.+-])[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[A-Za-z][\w-]{{1,30}}){{1,4}}",
        ),
        ("ip", r"\d", r"(?<!:)[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        (
            "card",
            r"\d",
            r"\d{13,19}|\d{4}(?:[ .-]{1,3}\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5}",
        ),
        (
            "phone",
            r"\d",
            r"(?:\+?\d{1,3}[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        ),
        ("phone", r"\d", r"\+?\d{9,13}|(?:\+\d{1,3} |0)\d{1,4}(?:[ ./-]\d{2,8}){1,4}"),
        ("national_id", r"\d", r"\d{3}[ -]\d{2}[ -]\d{4}|\d{9}|\d{11}"),
        ("iban", r"\d", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?"),
        ("birth_date", r"\d", r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}"),
        (
            "secret",
            r"\d",
            r"(?<![_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{20,}={0,2}",
        ),
        ("secret", "[=:\"']", r"""(?:(?<=[="'])|(?<=[=:] ))\w[^\s"'<>&,;]{4,200}\w"""),
        (
            "secret",
            "|".join(_API_KEY_PREFIXES),
            rf"(?:{'|'.join(_API_KEY_PREFIXES)})\w{{16,200}}",
        ),
        (
            "address",
            r"\d",
            rf"\d{{1,5}}(?: {_CAPITALISED}){{1,3}} (?:{_STREET_SUFFIXES})",
        ),
        ("name", f" {_CAPITALISED}", rf"{_CAPITALISED} {_CAPITALISED}"),
    )
]

# Keywords that typically precede each kind of PII. The last entry indicates non-PII values.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write reach",
    "ip": "ip ipv6 host client address",
    "card": "card visa mastercard amex karte carte tarjeta",
    "phone": "phone tel call mobile fax telefon téléphone teléfono",
    "national_id": "ssn security passport pesel identity",
    "iban": "iban account bank transfer konto",
    "birth_date": "born birth birthday dob geboren naissance nacimiento",
    "secret": "key token secret password bearer apikey",
    "address": "lives address ship resident",
    "name": "mr mrs ms dr mme herr frau señor dear name",
    "harmless": """order invoice isbn version commit checksum sha md5 sku serial tracking ticket
        published updated total population mac time chapter visit""",
}
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_CONTEXT_CHARS = 48
_MAX_KEYWORD_DISTANCE = 9
_PUNCTUATION = " .-+(/:_@["


class Span(NamedTuple):
    """A PII kind and its half-open range of code points, ``[start, end)``."""

    kind: str
    start: int
    end: int


def sort_spans(spans) -> list:
    """Sort spans by start offset, then by kind in ``KINDS`` order."""
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield strict matches for emails, IPv4 addresses, and card and international phone numbers.

    Each kind is matched left to right, without overlaps. Matches that fail validation are dropped.
    """
    min_start = 0
    # Anchor on each "@" to avoid testing every word as a possible local part.
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, min_start)
    if not _DIGIT.search(text):
        return
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _DIGIT.findall(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 10 <= len(_DIGIT.findall(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> list[Span]:
    """Return all spans that match a loose PII pattern. Candidates may overlap."""
    prefilter_matches = {
        prefilter: re.search(prefilter, text)
        for prefilter in {entry[1] for entry in _CANDIDATE_PATTERNS}
    }
    candidates = {
        Span(kind, *match.span(1))
        for kind, prefilter, pattern in _CANDIDATE_PATTERNS
        if prefilter_matches[prefilter]
        for match in pattern.finditer(text)
    }
    return sorted(candidates)


def passes_luhn(digits) -> bool:
    """Return whether a sequence of digit characters has a valid Luhn check digit."""
    weighted_digits = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 remainder, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate's kind, format and surrounding context."""
    value = text[span.start : span.end]
    digits = _DIGIT.findall(value)
    groups = re.findall(r"[^\W_]+", value) or [""]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + 2]
    preceding_words = re.findall(r"[^\W_]+", left_context.lower())[::-1]

    def keyword_distance(kind):
        return next(
            (
                i
                for i, word in enumerate(preceding_words[:_MAX_KEYWORD_DISTANCE])
                if word in _CONTEXT_KEYWORD_SETS[kind]
            ),
            _MAX_KEYWORD_DISTANCE,
        )

    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(digits),
        sum(map(str.isupper, value)),
        sum(map(str.islower, value)),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        value.startswith("0"),
        value.startswith(_API_KEY_PREFIXES),
        *map(value.count, _PUNCTUATION),
        -sum(
            n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
        ),
        span.kind == "card" and passes_luhn(digits),
        span.kind == "iban" and iban_remainder(value) == 1,
        groups[0].lower() in _CONTEXT_KEYWORD_SETS[span.kind],
        keyword_distance(span.kind),
        keyword_distance("harmless"),
        min(keyword_distance(kind) for kind in KINDS if kind != span.kind),
        bool(re.search(r"[0-9][.,:/-]\Z|[+(]\Z", left_context[-2:])),
        bool(re.search(r"[0-9)] \Z", left_context[-2:])),
        left_context.endswith(('"', "'", "=")),
        bool(re.match("[.,:/-][0-9]", right_context)),
        bool(re.match(" [0-9]", right_context)),
    ]
