"""Tests for the tree-reduction BPE tokenizer, using tiktoken as the reference."""

import sys
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest

from plumewatch.llm import byte_bpe
from plumewatch.llm.byte_bpe import (
    Vocabulary,
    decode_documents,
    encode_documents,
    round_trip,
)
from plumewatch.llm.tables import resolve_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.brute_force import build_tiktoken_encoding, read_ranks
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="module")
def ranks_path():
    return resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(ranks_path):
    return read_ranks(ranks_path)


def test_join_matches_tiktoken_for_any_split_point_and_ranks(random):
    for _ in range(60):
        merged = {
            bytes(random.choices(b"ab", k=random.randint(2, 5))) for _ in range(25)
        }
        tokens = [bytes([byte]) for byte in range(256)] + random.sample(
            sorted(merged), len(merged)
        )
        ranks = {token: rank for rank, token in enumerate(tokens)}
        vocabulary, data = Vocabulary(ranks), bytes(random.choices(b"aab", k=70))
        expected = tuple(
            tokens[rank]
            for rank in build_tiktoken_encoding(ranks).encode_ordinary(data.decode())
        )
        for split_pos in range(len(data) + 1):
            halves = vocabulary.tokens_of(data[:split_pos]), vocabulary.tokens_of(
                data[split_pos:]
            )
            assert vocabulary.join(*halves) == expected


def test_pretokenization_matches_tiktoken_for_all_assigned_characters():
    """The only merges join a character to its adjacent bytes, which exposes piece boundaries."""
    byte_tokens = [bytes([byte]) for byte in range(256)]
    tokens = byte_tokens + [
        prefix + byte for prefix in (b"a", b"1", b"\t") for byte in byte_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    chars = (
        c
        for c in map(chr, range(sys.maxunicode))
        if category(c) not in ("Cn", "Cs", "Co")
    )
    text = "".join(f"a{char}!1{char}!\t\t{char}!" for char in chars)
    ids = Vocabulary(ranks).encode(pa.array([text])).flatten()
    assert np.array_equal(ids, build_tiktoken_encoding(ranks).encode_ordinary(text))


def test_cache_eviction_between_batches_does_not_affect_results(
    random, ranks, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "_CACHED_PIECE_BYTES", 4000)
    vocabulary = Vocabulary(ranks)
    reference = build_tiktoken_encoding(ranks)
    for _ in range(20):
        texts = [generate_text(random, random.choice([0, 1, 5, 200])) for _ in range(3)]
        encoded = vocabulary.encode(pa.array(texts))
        assert encoded.to_pylist() == list(map(reference.encode_ordinary, texts))
        assert vocabulary.decode(encoded).to_pylist() == list(map(str.encode, texts))


def test_document_encoding_matches_tiktoken_and_round_trips(
    documents, random, ranks, ranks_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 20_001,
        " " * 5000,
        "it's 42!\r\n\r\n  <|endoftext|> 漢字 नमस्ते",
    ]
    texts += [generate_text(random, 200, lang) for lang in ("en", "de", "es")]
    texts += [
        "".join(filter(str.isalpha, generate_text(random, 4000, "de"))),
        "again",
        "again",
    ]
    ids = [None, *range(len(texts) - 3), 99, 99]
    docs_df = documents(texts, ids)
    reference = build_tiktoken_encoding(ranks)
    expected = [reference.encode_ordinary(text or "") for text in texts]
    text_bytes = [(text or "").encode() for text in texts]

    encoded_df = encode_documents(docs_df, ranks_path, docs_df.columns)
    decoded_df = decode_documents(encoded_df, ranks_path, encoded_df.columns)
    assert collect_sorted_rows(decoded_df, "doc_id", "token_ids", "decoded") == list(
        zip(ids, expected, text_bytes)
    )
    packed = [np.array(row, "<u4").tobytes() for row in expected]
    assert collect_sorted_rows(round_trip(docs_df, ranks_path)) == list(
        zip(ids, packed, text_bytes)
    )


def test_unknown_ids_decode_to_null(spark, ranks, ranks_path):
    rows = [
        (1, None),
        (2, [ranks[b"a"], None]),
        (3, [-1]),
        (4, [len(ranks)]),
        (5, [ranks[b"a"]]),
    ]
    encoded_df = spark.createDataFrame(
        rows, "doc_id int, token_ids array<int>"
    ).coalesce(1)
    expected = [(1, b""), (2, None), (3, None), (4, None), (5, b"a")]
    assert collect_sorted_rows(decode_documents(encoded_df, ranks_path)) == expected


def test_handles_empty_input(documents, ranks_path):
    assert round_trip(documents([]), ranks_path).collect() == []
