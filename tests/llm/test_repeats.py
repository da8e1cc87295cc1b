"""Test induced suffix sorting and substring deduplication against brute-force references."""

from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from plumewatch.llm.induced_sort import build_permuted_lcp_array, build_suffix_array
from plumewatch.llm.repeats import remove_duplicate_substrings
from tests.compare import collect_sorted_rows
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text

COLUMNS = ("doc_id", "n_bytes", "n_removed", "spans", "kept")


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"])).map(b"".join)
)
@example(bytes(number.bit_count() % 2 for number in range(3000)))
@example(bytes(range(256)) * 3 + bytes(range(255, -1, -1)))
def test_suffix_and_lcp_arrays_match_brute_force(data):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in pairwise([len(data), *suffix_array])
    ]
    assert (
        build_permuted_lcp_array(text, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


@pytest.mark.parametrize(("window", "max_places"), [(200, 64), (200, 2), (21, 3)])
def test_substring_deduplication_matches_brute_force(
    documents, random, window, max_places
):
    original = generate_text(random, 300, "de")
    passage = generate_text(random, 60, "es")
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        *(replace_random_words(random, original, 3) for _ in range(8)),
    ]
    texts += [
        generate_text(random, 30) + passage + generate_text(random, 30)
        for _ in range(12)
    ]
    for length in (window - 1, window, window + 1):
        shared_text = generate_text(random, 100)[:length]
        texts += [
            f"1{shared_text}2",
            f"3{shared_text}4",
            "abc"[length - window] * length,
        ]
    unique_text = generate_text(random, 100)[:window]
    texts += [
        unique_text,
        unique_text[:11],
        unique_text[11:],
        "ab" * 3000,
        generate_text(random, 50) * 2,
        "é" * 150,
    ]
    result_df = remove_duplicate_substrings(
        documents(texts), window, max_places=max_places
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == list(
        remove_repeated_spans(texts, window)
    )


def test_removes_frequent_single_byte_runs_of_different_lengths(documents):
    texts = [f"{number}{'-' * (21 + number)}{number}" for number in range(12)]
    result_df = remove_duplicate_substrings(documents(texts), 21, max_places=3)
    assert collect_sorted_rows(result_df, *COLUMNS) == list(
        remove_repeated_spans(texts, 21)
    )


def test_rows_with_duplicate_or_null_ids_are_separate_documents(documents, random):
    first, second, third = (generate_text(random, 100)[:250] for _ in range(3))
    docs_df = documents([first, first, second, third, third], ids=[1, 1, 1, None, 2])
    result_df = remove_duplicate_substrings(docs_df, keep=docs_df.columns)
    assert collect_sorted_rows(result_df, "doc_id", "n_removed", "data") == [
        (doc_id, n_removed, "clash")
        for doc_id, n_removed in [(None, 250), (1, 0), (1, 250), (1, 250), (2, 250)]
    ]


def test_handles_empty_input_and_validates_min_bytes(documents):
    assert remove_duplicate_substrings(documents([])).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_substrings(documents([]), 7)
