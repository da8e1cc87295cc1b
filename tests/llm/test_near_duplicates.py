"""Tests for DivideSkip and the Jaccard join against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from plumewatch.llm import shingles
from plumewatch.llm.divide_skip import InvertedIndex, find_similar_pairs
from plumewatch.llm.near_duplicates import (
    JaccardJoin,
    drop_near_duplicates,
    find_components,
    find_links,
)
from plumewatch.llm.ragged import lengths_to_offsets
from tests.compare import collect_sorted_rows
from tests.llm.brute_force import all_links, find_connected_components, shingle_set
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    replace_random_words,
    generate_text,
)


def flatten_sets(sets):
    return np.concatenate([sorted(items) for items in sets]), lengths_to_offsets(
        list(map(len, sets))
    )


def test_search_finds_all_sets_meeting_overlap_threshold(random):
    sets = [{int(random.paretovariate(0.5)) % 60 for _ in range(40)} for _ in range(80)]
    index = InvertedIndex(*flatten_sets(sets))
    for query_id, query_set in enumerate(sets):
        candidate_mask = bytearray(
            i != query_id and random.random() < 0.8 for i in range(len(sets))
        )
        threshold = random.randint(1, len(query_set))
        overlaps = [
            (i, len(query_set & sets[i])) for i in range(len(sets)) if candidate_mask[i]
        ]
        expected = [pair for pair in overlaps if pair[1] >= threshold]
        assert list(index.search(query_id, threshold, candidate_mask)) == expected


def test_spanning_mode_emits_one_link_per_near_duplicate():
    sets = [{*range(100), 1000 + i} for i in range(300)]
    assert (
        len(
            list(
                find_similar_pairs(
                    *flatten_sets(sets), np.arange(300), 75, spanning=True
                )
            )
        )
        == 299
    )


@pytest.mark.parametrize("join", [JaccardJoin(), JaccardJoin(slice_documents=4)])
def test_components_match_brute_force(documents, random, join):
    def make_text(start, shingle_count):
        return " ".join(map(str, range(start, start + shingle_count + 4)))

    base_text = generate_text(random, 200)
    template = generate_text(random, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        " ",
        "TWO\twords",
        "two words more",
        "ærø",
        "Ærø",
        f"{VERY_LONG_TEXT} x",
    ]
    texts += [
        replace_random_words(random, base_text, random.randint(0, 7)) for _ in range(70)
    ]
    texts += [
        replace_random_words(random, template, random.randint(2, 4)) for _ in range(40)
    ]
    texts += [
        make_text(1000, 100),
        make_text(1000, 75),
        make_text(2000, 100),
        make_text(2000, 74),
    ]
    texts += [make_text(3000 + 10 * step, 70) for step in range(30)]
    texts += [generate_text(random, 60) for _ in range(20)] + ["la " * 5, "la " * 500]
    random.shuffle(texts)
    assert collect_sorted_rows(
        find_components(documents(texts), join)
    ) == find_connected_components(texts)


def test_finds_all_links_between_distinct_shingle_sets(documents, random):
    base_text = generate_text(random, 200)
    texts = [
        None,
        "",
        *(
            replace_random_words(random, base_text, random.randint(0, 5))
            for _ in range(60)
        ),
    ]
    sets = list(map(shingle_set, texts))
    canonical_ids = [
        sets.index(items) if items else doc_id for doc_id, items in enumerate(sets)
    ]
    membership_df, links_df = find_links(
        documents(texts), JaccardJoin(slice_documents=8)
    )
    assert collect_sorted_rows(membership_df) == list(enumerate(canonical_ids))
    assert collect_sorted_rows(links_df) == [
        link for link in all_links(sets) if set(link[:2]) <= set(canonical_ids)
    ]


def test_exclusive_shingle_counts_are_independent_of_bucketing(documents, random):
    docs_df = documents(
        [f"{generate_text(random, 50)} shared by every single one" for _ in range(30)]
    )
    single_bucket, multi_bucket = (
        collect_sorted_rows(shingles.count_exclusive_shingles(docs_df, 5, total))
        for total in (1, 10**9)
    )
    assert single_bucket == multi_bucket and all(
        10 < count <= 50 for _, count in single_bucket
    )


def test_deduplication_keeps_one_row_per_component(documents, random):
    long_text = generate_text(random, 200)
    short_text = generate_text(random, 50)
    rows = [
        (5, long_text),
        (5, long_text),
        (5, "a"),
        (7, replace_random_words(random, long_text, 1)),
        (None, short_text),
        (9, short_text),
    ]
    ids, texts = zip(*rows, (-1, None), (0, None))
    docs_df = documents(texts, ids)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (-1, None),
        (0, None),
        (5, long_text),
        (9, short_text),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(documents):
    assert find_components(documents([])).collect() == []
    with pytest.raises(ValueError, match="percent"):
        JaccardJoin(percent=0)
