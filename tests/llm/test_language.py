"""Tests for hyperdimensional language profiles: vector algebra, held-out accuracy and edge cases."""

import hashlib
from random import Random

import numpy as np
import pytest

from plumewatch.llm.language import sum_trigram_vectors, identify_language, fit_profiles
from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text

LANGS = list(SYLLABLES) * 100


@pytest.fixture(scope="module")
def profiles(documents):
    rng = Random(1)
    texts = [generate_text(rng, 40, lang) for lang in LANGS]
    return fit_profiles(
        documents([*texts, "abc", "123", None], langs=[*LANGS, None, "xx", "yy"])
    )


def test_trigram_sum_matches_rotated_and_bound_letter_vectors():
    def encode_letter(letter, rotations):
        bits = np.unpackbits(
            np.frombuffer(hashlib.shake_128(letter.encode()).digest(8), np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 8 * rotations)

    def sum_trigrams(*trigrams):
        return sum(
            encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
            for a, b, c in trigrams
        )

    sums, counts = sum_trigram_vectors(["Abø, a", "42", "ab"], np.array([0, 1, 0]), 64)
    assert sums.tolist() == [
        sum_trigrams(" ab", "abø", "bø ", " a ", " ab", "ab ").tolist(),
        [0] * 64,
    ]
    assert counts.tolist() == [6, 0]


def test_identifies_language_of_held_out_texts(documents, profiles, random):
    docs_df = documents(
        [generate_text(random, 15, lang) for lang in LANGS], langs=["de"] * len(LANGS)
    )
    rows = sorted(identify_language(docs_df, profiles).collect())
    assert profiles.languages == ["de", "en", "es"]
    assert [row.lang_pred for row in rows] == LANGS
    assert all(0.3 < row.score <= 1 for row in rows)


def test_prediction_uses_full_text(documents, profiles, random):
    text = generate_text(random, 3000, "en") + generate_text(random, 30_000, "es")
    assert collect_sorted_values(
        identify_language(documents([text]), profiles), "lang_pred"
    ) == ["es"]


def test_handles_edge_case_rows(documents, profiles):
    docs_df = documents(
        EDGE_CASE_TEXTS * 2, ids=[None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    rows = collect_sorted_rows(
        identify_language(docs_df, profiles, docs_df.columns),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert rows[::2] == rows[1::2]
    for text, (_, lang, score) in zip(EDGE_CASE_TEXTS, rows[::2], strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in SYLLABLES and 0 <= score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_breaks_ties_alphabetically(documents):
    docs_df = documents(["same words"] * 2, langs=["zz", "aa"])
    assert collect_sorted_values(
        identify_language(docs_df, fit_profiles(docs_df)), "lang_pred"
    ) == ["aa", "aa"]


def test_handles_empty_input(documents, profiles):
    assert identify_language(documents([]), profiles).collect() == []
    assert collect_sorted_rows(
        identify_language(documents(["words"]), fit_profiles(documents([])))
    ) == [(0, "und", 0)]
