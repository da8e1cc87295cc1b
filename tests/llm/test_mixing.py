"""Tests that fitted sampling rates meet the token targets, including for multi-domain documents."""

from random import Random

import pytest

from plumewatch.llm.mixing import sample_mixture, fit_mixture
from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_words

LANGS = ["en"] * 200 + ["de"] * 60 + ["es"] * 40


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    monolingual = [generate_text(rng, rng.randint(20, 80), lang) for lang in LANGS]
    return monolingual + [
        f"{generate_text(rng, 5, 'en')} {generate_text(rng, 5, 'de')}"
        for _ in range(100)
    ]


@pytest.fixture(scope="module")
def labelled(frame):
    rows = [*list(enumerate(LANGS))[::2], (None, "en"), (1, None), (9999, "absent")]
    return frame("doc_id bigint, domain string", rows)


def test_expected_tokens_meet_targets(documents, texts, labelled, plan_of):
    weights = {"en": 2, "de": 2, "es": 1, "never seen": 5}
    docs_df = documents(texts)
    mixture = fit_mixture(docs_df, labelled, weights)
    rows = sorted(mixture.rates.collect())
    total_tokens = sum(len(split_words(text)) for text in texts)

    assert [row.domain for row in rows[: len(LANGS)]] == LANGS
    assert sum(0.05 < row.posteriors["de"] < 0.95 for row in rows) > 20
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    for domain in ("en", "de", "es"):
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in rows
        )
        assert expected_tokens == pytest.approx(
            total_tokens * weights[domain] / 5, rel=1e-3
        )
        assert expected_tokens == pytest.approx(mixture.expected_tokens[domain])

    sampled_df = sample_mixture(docs_df, mixture)
    assert sampled_df.columns == docs_df.columns
    assert collect_sorted_values(sampled_df, "doc_id") == [
        row.doc_id for row in rows for _ in range(row.copies)
    ]
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        total_tokens, rel=0.1
    )
    assert "Python" not in plan_of(sampled_df)


def test_infeasible_target_clamps_rates_to_bounds(documents, texts, labelled):
    mixture = fit_mixture(
        documents(texts[: len(LANGS)]), labelled, {"es": 1}, max_rate=2
    )
    rates = [rate for _, rate in collect_sorted_rows(mixture.rates, "doc_id", "rate")]
    assert rates == pytest.approx([2 * (lang == "es") for lang in LANGS], abs=1e-3)


def test_unlabelled_edge_case_rows_fall_back_to_uniform_rate(
    documents, labelled, caplog
):
    ids = [*range(len(EDGE_CASE_TEXTS)), None, 100, 100]
    docs_df = documents([*EDGE_CASE_TEXTS, "no id", "said twice", "said twice"], ids)
    mixture = fit_mixture(docs_df, labelled.limit(0), {"en": 1}, budget=2)
    token_counts = [
        (None, 2),
        *enumerate(len(split_words(text)) for text in EDGE_CASE_TEXTS),
        (100, 4),
    ]
    expected = [
        (doc_id, n_tokens, None, 2 * (n_tokens > 0))
        for doc_id, n_tokens in token_counts
    ]
    assert (
        collect_sorted_rows(mixture.rates, "doc_id", "n_tokens", "domain", "copies")
        == expected
    )
    sampled_ids = collect_sorted_values(sample_mixture(docs_df, mixture), "doc_id")
    assert (sampled_ids.count(None), sampled_ids.count(0), sampled_ids.count(100)) == (
        2,
        0,
        4,
    )
    assert "all rates are equal" in caplog.text


def test_handles_empty_input_and_rejects_negative_weights(documents, labelled):
    assert fit_mixture(documents([]), labelled, {"en": 1}).rates.collect() == []
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(documents([]), labelled, {"en": -1})
