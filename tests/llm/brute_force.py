"""Brute-force Python reference implementations of the exact operators."""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import combinations, compress, groupby
from pathlib import Path

import tiktoken

from plumewatch.llm.byte_bpe import SPLIT_PATTERN
from tests.llm.corpus import split_words

QUALITY_COUNTS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

Texts = Sequence[str | None]


def compute_quality_counts(text: str | None) -> tuple:
    """Compute the ``QUALITY_COUNTS`` metrics for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def remove_repeated_spans(texts: Texts, window: int) -> Iterator[tuple]:
    """Yield each text's index, total and removed byte counts, removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[pos : pos + window] for data in encoded for pos in range(len(data))
    )
    for doc_id, data in enumerate(encoded):
        keep_mask = [True] * len(data)
        for pos in range(len(data) - window + 1):
            if counts[data[pos : pos + window]] > 1:
                keep_mask[pos : pos + window] = [False] * window
        runs = [
            list(run)
            for keep, run in groupby(range(len(data)), keep_mask.__getitem__)
            if not keep
        ]
        spans = [[run[0], run[-1] + 1] for run in runs]
        yield doc_id, len(data), keep_mask.count(False), spans, bytes(
            compress(data, keep_mask)
        )


def shingle_set(text: str | None) -> set[tuple[bytes, ...]]:
    """Return the distinct five-word shingles of a text."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1)) if words
    }


def all_links(sets: Sequence[set]) -> Iterator[tuple[int, int, int]]:
    """Yield the indices and overlap of each pair of sets with Jaccard similarity >= 0.75."""
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= 75 * (len(sets[a]) + len(sets[b]) - overlap):
            yield a, b, overlap


def find_connected_components(texts: Texts) -> list[tuple[int, int, int]]:
    """Return each text's index, shingle count and the smallest index in its connected component."""
    sets, component_ids = list(map(shingle_set, texts)), list(range(len(texts)))
    for a, b, _ in all_links(sets):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]
    return list(zip(range(len(texts)), map(len, sets), component_ids))


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the matches of ``REFERENCE_PII_PATTERNS`` that pass validation for their PII type."""
    return [
        (pii_type, *match.span())
        for pii_type, pattern in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if _is_valid_match(pii_type, match[0])
    ]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a tiktoken rank file."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a tiktoken encoding from the given merge ranks."""
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _is_valid_match(pii_type: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return {
        "email": True,
        "ip": pii_type == "ip" and max(map(int, value.split("."))) <= 255,
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[pii_type]
