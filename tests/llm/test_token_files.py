"""Test Simple-8b packing, the token file format and parity with the reference tokenizer."""

import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumewatch.llm.simple8b import (
    IDS_PER_BLOCK,
    SELECTOR_COUNTS,
    SELECTOR_BIT_WIDTHS,
    pack,
)
from plumewatch.llm.tables import resolve_tokenizer_path
from plumewatch.llm.token_files import (
    Segment,
    read_segments,
    read_token_files,
    write_segment,
    write_token_files,
)
from plumewatch.llm.tokenizing import BatchTokenizer
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

END_TOKEN_ID = 2


@pytest.fixture(scope="module")
def word_tokenizer():
    return resolve_tokenizer_path("word_bpe_49k.json")


@settings(max_examples=100)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 600)), max_size=8),
    st.sampled_from([0, 4, 15, 33]),
    st.randoms(),
)
def test_pack_unpack_round_trips_any_slice(runs, escape_bits, random):
    rng = np.random.default_rng(0)
    ids = np.uint32(
        [i for bits, count in runs for i in rng.integers(2**bits, size=count)]
    )
    packed = pack(ids, escape_bits)
    start, stop = sorted(random.randint(0, len(ids)) for _ in range(2))
    assert packed.unpack().tolist() == ids.tolist()
    assert packed.unpack(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("selector", range(2, 15))
def test_each_selector_fills_one_word(selector):
    ids = np.full(
        SELECTOR_COUNTS[selector],
        2 ** int(SELECTOR_BIT_WIDTHS[selector]) - 2,
        np.uint32,
    )
    payload = 2 ** int(SELECTOR_COUNTS[selector] * SELECTOR_BIT_WIDTHS[selector]) - 1
    assert pack(ids, escape_bits=33).words.tolist() == [selector << 60 | payload]


def test_large_ids_are_escaped_and_blocks_are_word_aligned():
    packed = pack(np.uint32([20_000, 2**32 - 1, 0, 1]))
    assert packed.words.tolist() == [12 << 60 | 2 << 45 | 1 << 30 | 20_001]
    assert packed.escaped.tolist() == [2**32 - 1]
    assert pack(np.full(IDS_PER_BLOCK + 1, 20_000)).word_offsets.tolist() == [
        0,
        256,
        257,
    ]
    with pytest.raises(IndexError):
        packed.unpack(0, 5)


def test_rejects_corrupt_token_file():
    stream = io.BytesIO()
    write_segment(
        stream, Segment(np.array([7]), np.array([3]), pack(np.uint32([1, 70_000, 2])))
    )
    valid_bytes = stream.getvalue()
    segments = list(read_segments(io.BytesIO(valid_bytes * 2)))
    assert [segment.tokens.unpack().tolist() for segment in segments] == [
        [1, 70_000, 2]
    ] * 2
    for corrupt_bytes in (
        valid_bytes[:-1],
        valid_bytes[:10],
        valid_bytes[:-1] + b"\xff",
        b"PAR1" + valid_bytes[4:],
    ):
        with pytest.raises(ValueError, match="token file"):
            list(read_segments(io.BytesIO(corrupt_bytes)))


def test_encode_by_word_matches_reference_tokenizer(word_tokenizer, random):
    parts = [*"aBz.,'s 1é́ΣİØ🌫字\t\n  \x1c\0", "'ll", "<|endoftext|>", " word "]
    texts = ["".join(random.choices(parts, k=length % 25)) for length in range(3000)]
    reference_tokenizer = Tokenizer.from_file(word_tokenizer)
    ids, offsets = BatchTokenizer(reference_tokenizer.to_str()).encode_by_word(
        pa.array(texts)
    )
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_corpus_round_trips_in_doc_id_order(
    spark, documents, random, tmp_path, name, by_word
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(random, 30, "de") for _ in range(40))]
    rows = [
        *zip(random.sample(range(-500, 500), len(texts)), texts),
        *[(900, "b"), (900, "a")] * 2,
    ]
    output_dir = str(tmp_path / "tokens, [1] 100%")
    doc_ids, texts = zip(*rows, (None, "left out"))
    write_token_files(
        documents(texts, doc_ids),
        output_dir,
        resolve_tokenizer_path(name),
        END_TOKEN_ID,
        by_word=by_word,
    )
    (tmp_path / output_dir / "tokens-000000-of-a-lost-task.s8b").write_bytes(
        b"unfinished"
    )

    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    doc_ids, texts = zip(*sorted((doc_id, text or "") for doc_id, text in rows))
    encoded = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids + [END_TOKEN_ID]
        for text in texts
    ]
    offsets = list(accumulate(map(len, encoded), initial=0))
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == list(
        zip(doc_ids, offsets, encoded)
    )
    packed = [np.array(row, "<u4").tobytes() for row in encoded]
    assert collect_sorted_rows(
        read_token_files(spark, output_dir, packed=True)
    ) == list(zip(doc_ids, offsets, packed))


def test_empty_input_produces_empty_corpus(spark, documents, word_tokenizer, tmp_path):
    write_token_files(documents([]), str(tmp_path), word_tokenizer, END_TOKEN_ID)
    assert read_token_files(spark, str(tmp_path)).collect() == []
