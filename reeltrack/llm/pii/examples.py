"""Labelled examples for bootstrapping a tagger: synthetic PII and hard negatives embedded in words from the corpus.

The templates cover formats the regex patterns miss: national phone numbers, IPv6 addresses, obfuscated email addresses,
keys and passwords. In a template, a percent sign followed by a ``_PLACEHOLDER_ALPHABETS`` key expands to a random
character from that alphabet.
"""

import random
import re
import string
from collections.abc import Sequence

from reeltrack.llm.pii.patterns import Span, luhn_sum

_PLACEHOLDER_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "k": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
}
# An optional length or length range precedes the alphabet key, as in "%4d" or "%3-8l".
_PLACEHOLDER = re.compile(r"%(\d*)-?(\d*)([a-z])")

_MAILBOXES = (
    "%3-9l",
    "%3-8l.%3-8l",
    "%3-8l.%2d",
    "%3-8l%1-4d",
    "%l_%4-8l",
    "%u%3-6l.%u%3-7l",
    "%4-7l+%3-5l",
)
_DOMAINS = (
    "%4-9l.com",
    "%4-9l.org",
    "%3-8l.%2l",
    "mail%d.%5-8l.com",
    "%3-6l-%3-6l.net",
    "%3-7l.co.%2l",
)
_PII_TEMPLATES = {
    "ip": (
        "2001:%3x:%4x:%4x:%1-4x:%4x:%3-4x:%4x",
        "fe80::%4x:%3-4x:%4x:%4x",
        "2a0%d:%4x:%2-4x::%1-4x",
    ),
    "phone": (
        *(
            "+1 (%n%2d) %3d-%4d",
            "+%2n %2-3d %3-4d %4d",
            "+%1-2n-%3d-%3d-%4d",
            "+%n%10d",
            "+%2n %d %2d %2d %2d %2d",
        ),
        *(
            "(%n%2d) %3d-%4d",
            "%n%2d-%3d-%4d",
            "%n%2d.%3d.%4d",
            "0%2-3n %3-4d %4d",
            "0%3n/%7d",
        ),
    ),
    "secret": ("AKIA%16k", "ghp_%36a", "sk-%24-40a", "xoxb-%11d-%24a", "AIza%35a"),
}
# These values count as secrets only when they appear in one of the assignments below.
_ASSIGNED_SECRETS = ("%16-40x", "%16-32a", "%4-7l%2-4d%2-5a")
_ASSIGNMENTS = (
    "password={}",
    "password: {}",
    'token = "{}"',
    "api_key={}",
    "secret: '{}'",
    "Bearer {}",
)

_HARD_NEGATIVE_TEMPLATES = (
    *(
        "%1-4d",
        "%1-2d",
        "%5-8d",
        "19%2d",
        "20%2d,",
        "%d.%d.",
        "%1-3d.%1-2d",
        "%d.%1-2d.%1-2d",
        "v%d.%d",
    ),
    *(
        "%1-3d,%3d,%3d",
        "20%2d-%2d-%2d",
        "%2d/%2d/20%2d",
        "%2d.%2d.19%2d",
        "%2d:%2d",
        "%2d:%2d:%2d",
        "19%2d-20%2d",
    ),
    *(
        "%1-3d-%2-3d",
        "(19%2d)",
        "$%1-3d.%2d",
        "%2d%",
        "+%1-2d",
        "-%1-3d",
        "#%2-5d",
        "[%1-2d]",
        "%1-2dth",
    ),
    *("%2-3u-%1-4d", "%1-2u%1-3d", "%3-7l%1-3d", "%2d %2d %1-3d"),
    *(
        "@%4-9l",
        "www.%4-9l.com",
        "https://%4-8l.org/%3-8l/%1-4d",
        "%3-8l.%3l",
        "%3-6l_%3-7l",
        "%l=%1-3d",
        "%2-14u",
    ),
    *(
        "%3-12u!!",
        "%u%3-7l%u%3-8l",
        '"%3-9l"',
        "(%3-9l)",
        "%3-9l:",
        "%3-6l-%3-8l",
        "%4-7l's",
        "%3-7l = %3-7l",
    ),
    *(
        "at",
        "password",
        "token",
        "|",
        "***",
        "###",
        "&&",
        "...",
        "</%1-4l>",
        "%3-8l?",
        "%3-8l;",
        "\u2014",
        "\u20ac%2d",
    ),
    *(
        "%l%1-5d %l%1-5d %l%1-5d",
        "%14-24l",
        "%25-70l",
        "\t",
        "\u4e2d\u6587\u3002",
        "\U0001f600",
    ),
)


def generate_synthetic_examples(
    words: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate short texts with labelled spans. ``words`` is PII-free running text for context, and may be empty."""
    rng = random.Random(seed)
    words = words or [_fill_template("%1-9l", rng) for _ in range(1000)]

    def sample_context() -> str:
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.choice([0, 1, 2, 3, 5, 8])])

    examples = []
    for _ in range(count):
        kind = (
            rng.choice(["email", "ip", "card", "phone", "secret"])
            if rng.random() < 0.45
            else None
        )
        wrapper, value = _generate_value(kind, rng)
        wrapper = rng.choices(["{}", "{}.", "{},", "({})", "<{}>"], [16, 2, 2, 1, 1])[
            0
        ].format(wrapper)
        prefix, suffix = wrapper.split("{}")
        prefix = f"{sample_context()} {prefix}".lstrip()
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        examples.append(
            (f"{prefix}{value}{suffix} {sample_context()}".rstrip(" "), spans)
        )
    return examples


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        min_len, max_len, alphabet = match.groups()
        return "".join(
            rng.choices(
                _PLACEHOLDER_ALPHABETS[alphabet],
                k=rng.randint(int(min_len or 1), int(max_len or min_len or 1)),
            )
        )

    return _PLACEHOLDER.sub(expand_placeholder, template)


def _generate_value(kind: str | None, rng: random.Random) -> tuple[str, str]:
    """Return a wrapper format string and a random value of ``kind``, or a hard negative if ``kind`` is None."""
    if kind == "email":
        mailbox, domain = (
            _fill_template(rng.choice(templates), rng)
            for templates in (_MAILBOXES, _DOMAINS)
        )
        at, dot = rng.choices(
            [("@", "."), (" [at] ", " [dot] "), ("(at)", "."), ("[at]", ".")],
            [9, 1, 1, 1],
        )[0]
        return "{}", mailbox + at + domain.replace(".", dot)
    if kind == "ip" and rng.random() < 0.7:
        return "{}", ".".join(
            str(rng.randrange(rng.choice([10, 256, 256, 256]))) for _ in range(4)
        )
    if kind == "card":
        digits = rng.choice(["4", "51", "37", "6011"]) + _fill_template("%15d", rng)
        digits = digits[: 14 if digits.startswith("37") else 15]
        card_number = digits + str(-luhn_sum([*map(int, digits), 0]) % 10)
        return "{}", rng.choice(["", "", " ", "-"]).join(
            re.findall(".{1,4}", card_number)
        )
    if kind == "secret" and rng.random() < 0.5:
        return rng.choice(_ASSIGNMENTS), _fill_template(
            rng.choice(_ASSIGNED_SECRETS), rng
        )
    if kind is None and rng.random() < 0.06:
        return "{}", rng.choice(string.ascii_lowercase + "-=_.* \u4e2d") * rng.randint(
            5, 120
        )
    return "{}", _fill_template(
        rng.choice(_PII_TEMPLATES[kind] if kind else _HARD_NEGATIVE_TEMPLATES), rng
    )
