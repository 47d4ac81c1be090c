"""Regex detection of fixed-format PII. Matches are leftmost and don't overlap within a kind."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KINDS = ("email", "ip", "card", "phone", "secret")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def luhn_sum(digits: list[int]) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    return 14 <= len(digits) <= 19 and luhn_sum(digits) == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


class _PatternRule(NamedTuple):
    """A regex ``pattern`` and a validator for its matches.

    If the pattern fails at the start of a ``run`` match, it fails at every position within it. Skipping the run keeps
    the search linear in texts with very long words or numbers.
    """

    pattern: str
    run: str
    is_valid: Callable[[str], bool]


_PATTERN_RULES = {
    "email": _PatternRule(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        r"[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": _PatternRule(r"[0-9]+(?:\.[0-9]+){3}", r"[0-9]+", _is_ip),
    "card": _PatternRule(r"[0-9](?:[ -]?[0-9])+", r"[0-9]", _is_card),
    "phone": _PatternRule(r"\+[0-9][ ().0-9-]+[0-9]", r"\+", _is_phone),
}


def _find_matches(kind: str, text: str) -> Iterator[Span]:
    rule = _PATTERN_RULES[kind]
    for match in re.finditer(f"({rule.pattern})|{rule.run}", text):
        if match[1] and rule.is_valid(match[1]):
            yield Span(kind, *match.span())


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return the matching spans of each text. A vectorised prefilter first selects the few texts with any match."""
    spans = [[] for _ in range(len(texts))]
    for kind, rule in _PATTERN_RULES.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
            spans[row] += _find_matches(kind, texts[row].as_py())
    return spans
