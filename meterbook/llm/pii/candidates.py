"""Rule-based PII detection, candidate span generation and feature extraction for the span model.

All patterns run in linear time, and none matches across lines.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

BASE_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (*BASE_PII_TYPES, "account", "secret")

CONTEXT_WORDS = 3

_CONTEXT_CHARACTERS = 48
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")

# Every span contains or closely follows one of these markers, so lines without them can be skipped.
_PREFILTER_PATTERN = re.compile(r"[0-9@:=\[(]")
_SPELLED_DOT = " dot "


class Span(NamedTuple):
    """A text range with its PII type. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    """Remove all characters except ASCII digits."""
    return _NON_DIGIT_PATTERN.sub("", value)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(value: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    compact = re.sub(r"[^0-9A-Za-z]", "", value)[:34]
    return (
        int(
            "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
            or 0
        )
        % 97
    )


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in re.findall(r"[0-9]+", value)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(value: str) -> bool:
    return (
        13 <= len(digits := extract_digits(value)) <= 19 and luhn_remainder(digits) == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


# The email pattern consumes a run of address characters even without an @, to avoid rescanning from each one.
_BASE_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"),
        lambda value: "@" in value,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

_AT_PATTERN = r"(?: ?@ ?| ?[\[(]at[\])] ?| at (?=[\w-]{1,63} dot ))"
_DOT_PATTERN = r"(?:\.| ?[\[(](?:dot|\.)[\])] ?| dot )"

# Tuned for recall: matches overlap and include many false positives. A capture group, if present, marks the span.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern, re.UNICODE if kind == "email" else re.ASCII))
    for kind, pattern in (
        (
            "email",
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT_PATTERN}[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]{{2,63}}+){{1,6}}",
        ),
        ("ip", rf"(?<![\w.])[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}(?!\w)"),
        ("ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"),
        ("card", r"(?<![\w+])[0-9](?:[ .-]?[0-9]){12,18}(?!\w)"),
        ("card", r"(?<![\w+])[0-9]{13,19}(?!\w)"),
        ("phone", r"(?<![\w+])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?!\w)"),
        (
            "phone",
            r"(?<![\w+])(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?[0-9]{3,4}[ -][0-9]{4}(?!\w)",
        ),
        (
            "account",
            r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        ),
        ("account", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
        ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"),
        ("secret", r"""\w["']? ?[:=] ?["']?([^\s"',;]{6,128}+)(?![^\s"',;])"""),
    )
]


def iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of each line that may contain a span."""
    if _PREFILTER_PATTERN.search(text) or _SPELLED_DOT in text:
        start = 0
        for line in text.split("\n"):
            if _PREFILTER_PATTERN.search(line) or _SPELLED_DOT in line:
                yield start, start + len(line)
            start += len(line) + 1


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the base spans of a text and its deduplicated candidate spans, which exclude the base spans.

    Base spans are the leftmost, non-overlapping matches of each base rule that pass the rule's validation.
    """
    lines = list(iter_candidate_lines(text))
    base_spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _BASE_RULES.items()
        for line in lines
        for match in pattern.finditer(text, *line)
        if is_valid(match[0])
    ]
    candidates = (
        Span(kind, *match.span(pattern.groups))
        for kind, pattern in _CANDIDATE_PATTERNS
        for line in lines
        for match in pattern.finditer(text, *line)
    )
    return base_spans, sorted(set(candidates) - set(base_spans))


def _character_class(character: str) -> int:
    predicates = (
        str.isspace,
        str.isalpha,
        str.isdigit,
        "\"'".__contains__,
        ".,;!?".__contains__,
    )
    return next(
        (
            index
            for index, predicate in enumerate(predicates)
            if predicate(character or " ")
        ),
        len(predicates),
    )


def features(text: str, span: Span, base_spans: Sequence[Span]) -> list[float]:
    """Extract features from a candidate's format and surroundings. See :func:`get_context_words` for nearby words."""
    value = text[span.start : span.end]
    before = text[max(span.start - 4, 0) : span.start]
    after = text[span.end : span.end + 2]
    char_counts = Counter(value)
    digits = extract_digits(value)
    token_lengths = [len(token) for token in re.findall(r"[^\W_]+", value)] or [0]

    def char_fraction(predicate: Callable[[str], bool]) -> float:
        return sum(
            count for character, count in char_counts.items() if predicate(character)
        ) / len(value)

    return [
        *(span.kind == kind for kind in PII_TYPES),
        len(value),
        len(digits),
        int(digits[:2] or -1),
        *map(
            char_fraction,
            (
                str.isdigit,
                str.islower,
                str.isupper,
                "0123456789abcdefABCDEF".__contains__,
            ),
        ),
        *(char_counts[separator] for separator in " .-:/(+@_"),
        -sum(count * math.log2(count / len(value)) for count in char_counts.values())
        / len(value),
        *(
            len(token_lengths),
            token_lengths[0],
            token_lengths[-1],
            min(token_lengths),
            max(token_lengths),
        ),
        *(_is_card(value), _is_ip(value), iban_remainder(value) == 1),
        *map(_character_class, (before[-1:], after[:1])),
        any(map(str.isdigit, before[-2:] + after)),
        any(separator in before for separator in ":="),
        len(base_spans) > 0,
    ]


def get_context_words(text: str, span: Span) -> list[str]:
    """Return up to ``CONTEXT_WORDS`` lowercased words preceding a candidate."""
    return _WORD_PATTERN.findall(
        text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].lower()
    )[-CONTEXT_WORDS:]
