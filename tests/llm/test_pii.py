"""Tests for PII rules, the tagger and redaction. All addresses, numbers and keys are synthetic."""

from itertools import permutations, product
from random import Random

import numpy as np
import pytest

from plumewatch.llm import lstm_crf
from plumewatch.llm.pii import find_personal_data, label_by_rules, redact, train_tagger
from plumewatch.llm.pii_rules import rule_spans
from plumewatch.llm.pii_tagger import (
    OVERLAP,
    WINDOW,
    extract_passages,
    merge_window_tags,
)
from tests.compare import collect_sorted_rows
from tests.llm.brute_force import REFERENCE_PII_PATTERNS, find_pii_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text

KEY = "9f3c07be51d24a68c0e1b7d5a3926f48e07c1b5d"
PII_MISSED_BY_RULES = [
    ("email", "maria [at] example [dot] org"),
    ("ip", "2001:0db8:85a3:41c7:9e02:8a2e:0370:7334"),
    ("phone", "(202) 555-0143"),
    ("secret", KEY),
]


@pytest.fixture(scope="module")
def tagger(documents):
    rng = Random(1)
    texts = [generate_text(rng, 80, lang) for lang in list(SYLLABLES) * 40]
    texts += [
        f"{generate_text(rng, 9)} ann.{n}@example.org {generate_text(rng, 9)}"
        for n in range(20)
    ]
    return train_tagger(label_by_rules(documents([*texts, None, ""])))


def test_rules_match_reference_patterns(random):
    parts = [
        *"..@@+- (_aé４",
        "0",
        "1.",
        "255.",
        "256",
        "0007",
        "4111",
        "1111 ",
        "b.c",
        "@d.e",
    ]
    seen_types = set()
    for text in ("".join(random.choices(parts, k=40)) for _ in range(5000)):
        expected = find_pii_spans(text)
        assert rule_spans(text) == expected
        seen_types.update(pii_type for pii_type, _, _ in expected)
    assert seen_types == set(REFERENCE_PII_PATTERNS)


def test_rules_take_linear_time_on_long_runs():
    assert (
        rule_spans("a" * 10**6 + " @ " + "1" * 10**6 + " +. " + "9" * 5000 + ".1.1.1")
        == []
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3, 20))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(product(range(3), repeat=5)))
    path_scores = emissions[range(5), paths].sum(axis=1).T + transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)
    assert np.array_equal(
        lstm_crf.viterbi(emissions, transitions).T, paths[path_scores.argmax(axis=1)]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = lstm_crf.init_weights(rng.normal(0, 3, (6, 3)), 4, 3, rng)
    weights = {name: array.astype(float) for name, array in initial_weights.items()}
    symbols = rng.integers(6, size=(9, 5))
    tags = rng.integers(3, size=(9, 5))
    for name, array in weights.items():
        loss_before, gradients = lstm_crf.loss_and_gradients(weights, symbols, tags)
        array += (delta := rng.normal(0, 1e-7, array.shape))
        loss_after, _ = lstm_crf.loss_and_gradients(weights, symbols, tags)
        assert loss_after - loss_before == pytest.approx(
            np.sum(gradients[name] * delta), rel=1e-3
        )


def test_overlapping_windows_merge_where_tags_agree():
    window_tags = np.zeros((2, WINDOW), np.uint8)
    window_tags[0, -OVERLAP - 20 : -OVERLAP + 40] = 1
    window_tags[1, :5] = 1
    assert (
        np.flatnonzero(merge_window_tags(window_tags)).tolist()
        == np.flatnonzero(window_tags[0]).tolist()
    )


def test_detects_full_span_across_window_boundaries(tagger, random):
    filler = generate_text(random, 400)
    texts = [f"{filler[:start]} {KEY} {filler[:50]}" for start in range(2 * WINDOW)]
    expected = [[("secret", start + 1, start + 41)] for start in range(2 * WINDOW)]
    assert tagger.spans(texts) == expected


def test_tagger_finds_pii_missed_by_rules_without_false_positives(
    documents, tagger, random
):
    values = [
        ("email", "bo@example.com"),
        ("card", "4111 1111 1111 1111"),
        *PII_MISSED_BY_RULES,
    ]
    texts = [f"🌫 Write to {value} and wait." for _, value in values]
    non_pii = [
        "2024-03-11",
        "version 3.1",
        "$1,250.00",
        "4111111111111112",
        "300.1.2.3",
        "@desk",
    ]
    texts += [
        f"{generate_text(random, 300, 'es')} {value} {generate_text(random, 9)}"
        for value in non_pii
    ]
    rows = sorted(find_personal_data(documents(texts), tagger).collect())
    expected = [[(pii_type, 11, 11 + len(value))] for pii_type, value in values] + [
        []
    ] * len(non_pii)
    assert [row.spans for row in rows] == expected
    assert [row.base_spans for row in rows] == expected[:2] + [[]] * (len(expected) - 2)


def test_adjacent_values_are_redacted_separately(documents, tagger):
    values = {
        "[PHONE]": "+1 (202) 555-0143",
        "[CARD]": "4111111111111111",
        "[IP]": "192.0.2.41",
    }
    pairs = list(permutations(values, 2))
    texts = [
        f"Ask at {values[first]} {values[second]} and wait." for first, second in pairs
    ]
    redacted = [f"Ask at {first} {second} and wait." for first, second in pairs]
    assert collect_sorted_rows(
        redact(documents(texts), tagger), "doc_id", "text"
    ) == list(enumerate(redacted))


def test_redaction_preserves_all_rows_and_columns(documents, tagger):
    text = f"{EDGE_CASE_TEXTS[-1]} mail bo@example.com or +4222222222222, with {KEY}"
    redacted = f"{EDGE_CASE_TEXTS[-1]} mail [EMAIL] or [PHONE], with [SECRET]"
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), 99, 99]
    docs_df = documents([*EDGE_CASE_TEXTS, text, text], ids)
    result_df = redact(docs_df, tagger)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        zip(ids, [*EDGE_CASE_TEXTS, redacted, redacted])
    )
    detections = collect_sorted_rows(
        find_personal_data(docs_df, tagger, docs_df.columns), "doc_id", "spans"
    )
    assert [len(spans) for _, spans in detections] == [0] * len(EDGE_CASE_TEXTS) + [
        4,
        4,
    ]


def test_handles_empty_input_and_rejects_invalid_labels(documents):
    untrained_tagger = train_tagger(label_by_rules(documents([])), steps=1)
    assert find_personal_data(documents([]), untrained_tagger).collect() == []
    with pytest.raises(ValueError, match="no span"):
        list(extract_passages("short", [("email", 2, 9)]))
