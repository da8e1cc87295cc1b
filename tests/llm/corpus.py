"""Synthetic test documents in pseudo-languages."""

from __future__ import annotations

import re
from random import Random

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at tion ing ly".split(),
    "de": "sch ung keit ber ge ver lich ein ach tz ü ö ß pf".split(),
    "es": "ción ado ue ñ ja ll rr mente os as co ta í ez".split(),
}
FUNCTION_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "und", "mit"],
    "es": ["el", "y", "por"],
}

VERY_LONG_TEXT = " ".join(f"w{i * i % 99991}" for i in range(40_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "two words",
    "12 34",
    "🌫 Ærø İ\0",
    VERY_LONG_TEXT,
]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "score threshold lang_pred report n_words kept row copies rate domain word bucket data spans "
    "version base size digest place component_id token_ids decoded vector node rank a.b"
).split()


def generate_text(rng: Random, num_words: int, lang: str = "en") -> str:
    """Generate text from a language's syllables and function words, with 12 words per line."""

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(FUNCTION_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)))

    return "".join(
        generate_word() + (".\n" if i % 12 == 11 else " ") for i in range(num_words)
    ).strip()


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
