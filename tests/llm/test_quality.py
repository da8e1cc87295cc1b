"""Test quality rules against a pure-Python reference. All low-quality texts are synthetic."""

import pytest

from plumewatch.llm.quality import Rule, assess, keep_good
from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.brute_force import QUALITY_COUNTS, compute_quality_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_words


def test_counts_match_brute_force(documents, random):
    parts = ["a", "b", "A", "🌫", "#<", " ", " ", " ", "\n", "\r\n", "\t", " ", "\u0085"]
    texts = [
        "".join(random.choices(parts, k=length)) for length in range(300)
    ] + EDGE_CASE_TEXTS
    texts += ["a a a", "a a a a", "go " * 30_000]
    expected = [
        (doc_id, *compute_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(assess(documents(texts)), "doc_id", *QUALITY_COUNTS)
        == expected
    )


def test_each_rule_rejects_only_violating_documents(documents, random):
    valid_text = generate_text(random, 120)
    invalid_text_by_rule = {
        "symbols_per_word": valid_text.replace("\n", " ###\n"),
        "capital_ratio": valid_text.upper(),
        "stop_word_ratio": " ".join(
            word for word in split_words(valid_text) if len(word) > 4
        ),
        "mean_word_length": f"{valid_text} {'x' * 2000}",
        "letter_ratio": valid_text
        + "".join(f" {number}" for number in range(10_000, 10_100)),
        "duplicate_line_ratio": valid_text + "\nhome" * 20,
        "bullet_line_ratio": "- " + valid_text.replace("\n", "\n- "),
        "ellipsis_line_ratio": valid_text.replace(".\n", "...\n"),
    }
    clean_texts = [generate_text(random, 80, lang) for lang in ("en", "de", "es")]
    report_df = assess(documents([*invalid_text_by_rule.values(), *clean_texts]))
    actual = collect_sorted_rows(report_df, "doc_id", "kept", "failed_rules")
    assert [row[1:] for row in actual] == [
        (False, [rule]) for rule in invalid_text_by_rule
    ] + [(True, [])] * 3


def test_rule_bounds_are_inclusive(documents):
    def make_text(distinct, repeated=0, symbols=0):
        return " ".join([*map(str, range(distinct)), *["x"] * repeated]) + "#" * symbols

    texts = [
        make_text(50),
        make_text(49),
        make_text(25, 25),
        make_text(25, 26),
        make_text(50, 0, 5),
        make_text(50, 0, 6),
    ]
    docs_df = documents(texts)
    rules = [Rule("symbols_per_word", highest=0.1)]
    assert collect_sorted_values(keep_good(docs_df, rules), "doc_id") == [0, 2, 4]
    assert collect_sorted_values(
        keep_good(docs_df, rules=[], stop_words=[]), "doc_id"
    ) == [0, 2, 4, 5]
    with pytest.raises(ValueError, match="unknown measure"):
        Rule("beauty")


def test_evaluates_rows_independently_and_preserves_columns(documents, random):
    docs_df = documents([generate_text(random, 60)] * 3 + [None], ids=[1, 1, None, 2])
    actual = collect_sorted_rows(assess(docs_df), "doc_id", "kept")
    assert actual == [(None, True), (1, True), (1, True), (2, False)]
    assert keep_good(docs_df).collect() == docs_df.dropna(subset="text").collect()
    assert assess(documents([])).collect() == []


def test_plan_splits_text_once_without_python_udf_or_shuffle(spark, plan_of):
    for transform in (assess, keep_good):
        plan = plan_of(
            transform(spark.range(9).selectExpr("id AS doc_id", "string(id) AS text"))
        )
        assert plan.count("regexp_extract_all") == 1
        assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
