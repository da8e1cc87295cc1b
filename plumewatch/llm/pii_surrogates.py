"""Synthetic PII and hard negatives for augmenting training passages.

Labelled corpora contain few spans, and rules only label the formats they already detect. All values
are randomly generated from templates, not taken from real people.
"""

from __future__ import annotations

import re
import string
from random import Random

# Alphabets for template placeholders: <d4> is four digits, <l3-9> is three to nine letters.
_ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase,
    "U": string.ascii_uppercase,
    "x": string.digits + "abcdef",
    "K": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
}
_PLACEHOLDER_PATTERN = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")

# Templates by PII kind. Those under None are hard negatives that only resemble PII.
_TEMPLATES = {
    "email": (
        "<l2-9>@<l3-8>.<l2-3>",
        "<l2-8>.<l3-8>@<l3-8>.<l2-3>",
        "<l2-9>.<d2>@<l4><d1>.<l4-8>.<l3>",
        "<l3-9> [at] <l3-8> [dot] <l2-3>",
        "<l3-9>[at]<l3-8>.<l2-3>",
        "<l3-9>(at)<l3-8>.<l2-3>",
    ),
    "ip": (
        "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
        "<x4>:<x3-4>:<x4>:<x1-4>:<x4>:<x2-4>:<x4>:<x4>",
        "<x4>:<x3-4>::<x4>:<x2-4>",
    ),
    "card": (
        "<d15-16>",
        "<d4> <d4> <d4> <d4>",
        "<d4>-<d4>-<d4>-<d4>",
        "<d4>.<d4>.<d4>.<d4>",
    ),
    "phone": (
        "+<d1> (<d3>) <d3>-<d4>",
        "+<d2> <d2-3> <d3-4> <d4>",
        "(<d3>) <d3>-<d4>",
        "<d3>-<d3>-<d4>",
        "0<d1> <d2> <d2> <d2> <d2>",
        "0<d2-3>/<d7>",
    ),
    "secret": ("<x18-40>", "<x40>", "<U4><K16>", "<l2-3>_<m24-36>"),
    None: (
        "<d1-7>",
        "<d4>-<d2>-<d2>",
        "<d4>-<d2>-<d2> <d2>:<d2>:<d2>",
        "<d2>.<d2>.<d4>",
        "<d1-2>/<d1-2>/<d4>",
        "<d4>-<d4>",
        "(<d4>)",
        "<d1-3> <d3> <d3>",
        "<d1-3>.<d3>.<d3>",
        "$<d1-3>,<d3>.<d2>",
        "+<d1-2>.<d1>%",
        "v<d1>.<d1-2>.<d1-2>",
        "<U2> <U2>-<U2> <d1>.<d1>.",
        "978-<d1>-<d3>-<d5>-<d1>",
        "@<l4-9>",
        "<U8-20>",
        "<U1><l4-8><U1><l4-8><d1-2>",
        "www.<l4-9>.<l2-3>/<l3-8>",
    ),
}
_KIND_CHOICES = (*_TEMPLATES, None, None)
_CONTEXTS = (
    *[(" ", " ")] * 4,
    (" ", ". "),
    (" ", ", "),
    (" ", "!! "),
    (": ", "\n"),
    ("\n", " "),
    ("=", " "),
    (' = "', '" '),
)


def generate_surrogate(rng: Random) -> list[tuple[str | None, str]]:
    """Generate a synthetic value to insert between two words.

    Returns (kind, text) pairs for the prefix, the value and the suffix.
    """

    def fill_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    kind = rng.choice(_KIND_CHOICES)
    prefix, suffix = rng.choice(_CONTEXTS)
    return [
        (None, prefix),
        (
            kind,
            _PLACEHOLDER_PATTERN.sub(fill_placeholder, rng.choice(_TEMPLATES[kind])),
        ),
        (None, suffix),
    ]
