"""Test the full-table queries and corpus pipeline. Email addresses and toxic words are synthetic."""

import hashlib
import zlib
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from plumewatch.llm import queries
from plumewatch.llm.tables import read_corpus_table, resolve_tokenizer_path
from plumewatch.storage.scratch import materialize
from tests.awkward_tables import make_arrow_table
from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    split_words,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN_DOC_COUNT = 300


def write_corpus(corpus_dir, texts, langs, labels):
    rows = [(n, text, langs[n], None, len(text or "")) for n, text in enumerate(texts)]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), corpus_dir / "documents.parquet"
    )
    labels_table = make_arrow_table("doc_id bigint, quality int, toxic int", labels)
    pq.write_table(labels_table, corpus_dir / "labels.parquet")
    return str(corpus_dir)


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


@pytest.fixture(scope="module")
def langs():
    return ["en", "en", "de", "es"] * 80


@pytest.fixture(scope="module")
def texts(langs):
    """Return valid texts (every fifth toxic, one with an email), then duplicates and low-quality texts."""
    random = Random(0)
    clean_texts = [
        generate_text(random, 100, langs[n]) + " blorg" * (n % 5 == 1)
        for n in range(CLEAN_DOC_COUNT)
    ]
    clean_texts[0] = f"ann@example.org {clean_texts[0]}"
    return [
        *clean_texts,
        clean_texts[2],
        replace_random_words(random, clean_texts[3], 1),
        clean_texts[4].upper(),
        "too short",
        "",
        None,
    ]


@pytest.fixture(scope="module")
def tables(tmp_path_factory, texts, langs):
    """Write the corpus with held-out labels inverted to detect label leakage."""
    labels = [
        (n, 1, int((n % 5 == 1) != (assign_fold(n, 3) == 1)))
        for n in range(CLEAN_DOC_COUNT)
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), texts, langs, labels)


def test_toxicity_training_excludes_held_out_labels(spark, tables, texts):
    rows = collect_sorted_rows(
        queries.toxicity_scores(spark, tables), "doc_id", "held_out", "predicted"
    )
    assert rows == [
        (n, assign_fold(n, 3) == 1, "blorg" in (text or ""))
        for n, text in enumerate(texts)
    ]


def test_language_id_training_excludes_held_out_rows(spark, tmp_path, texts, langs):
    masked_langs = [
        "hidden" if assign_fold(n, 4) == 2 else lang for n, lang in enumerate(langs)
    ]
    result_df = queries.language_id(
        spark, write_corpus(tmp_path, texts[:CLEAN_DOC_COUNT], masked_langs, [])
    )
    expected = [(n, assign_fold(n, 4) == 2, langs[n]) for n in range(CLEAN_DOC_COUNT)]
    assert collect_sorted_rows(result_df, "doc_id", "held_out", "lang_pred") == expected


def test_pii_query_returns_spans_and_digests(spark, tables, texts):
    first_row, *other_rows = collect_sorted_rows(queries.personal_data(spark, tables))
    assert first_row == (0, 1, 0, 0, 0, sha256("email:0:15"), "email:0:15")
    assert other_rows == [(n, 0, 0, 0, 0, sha256(""), "") for n in range(1, len(texts))]


def test_token_digests(spark, tables, texts):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    ids = np.array(
        reference_tokenizer.encode(texts[0], add_special_tokens=False).ids + [2], "<u4"
    )
    assert collect_sorted_rows(queries.packed_tokens(spark, tables))[0] == (
        0,
        0,
        len(ids),
        zlib.crc32(ids),
    )
    decoded_digests = collect_sorted_rows(
        queries.byte_bpe_round_trip(spark, tables), "doc_id", "decoded_sha256"
    )
    assert decoded_digests == list(enumerate(map(sha256, texts)))


def test_each_pipeline_stage_produces_expected_output(spark, tables, texts, langs):
    stage_dfs = [read_corpus_table(spark, tables, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], tables)))
    _, filtered_df, deduplicated_df, masked_df, mixed_df, encoded_df = stage_dfs

    assert collect_sorted_values(filtered_df, "doc_id") == list(
        range(CLEAN_DOC_COUNT + 2)
    )
    assert collect_sorted_values(deduplicated_df, "doc_id") == list(
        range(CLEAN_DOC_COUNT)
    )
    masked_texts = [
        text.replace("ann@example.org", "[EMAIL]") for text in texts[:CLEAN_DOC_COUNT]
    ]
    expected = [(n, text, len(text)) for n, text in enumerate(masked_texts)]
    assert collect_sorted_rows(masked_df, "doc_id", "text", "n_chars") == expected

    sampled_ids = collect_sorted_values(mixed_df, "doc_id")
    english_word_count = sum(
        len(split_words(masked_texts[n])) for n in sampled_ids if langs[n] == "en"
    )
    assert (
        len(sampled_ids)
        == len(set(sampled_ids))
        == pytest.approx(0.6 * CLEAN_DOC_COUNT, rel=0.15)
    )
    assert english_word_count == pytest.approx(
        100 * 0.6 * CLEAN_DOC_COUNT * 0.4 / 0.775, rel=0.15
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "decoded_sha256") == [
        (n, sha256(masked_texts[n])) for n in sampled_ids
    ]


@pytest.fixture
def odd_rows(random):
    """Return a row with a null ID, unlabeled edge-case texts and a duplicated valid row."""
    duplicate_text = generate_text(random, 60)
    null_id_text = generate_text(random, 60)
    return [
        (None, null_id_text),
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (2000, duplicate_text),
        (2000, duplicate_text),
    ]


@pytest.fixture
def after(spark, tables, documents, odd_rows):
    """Return a function that runs a stage on edge-case rows and checks name-colliding columns are preserved."""

    def run_stage(stage):
        ids, texts = zip(*odd_rows)
        docs_df = documents(texts, ids).withColumn("n_chars", lit(None).cast("long"))
        result_df = materialize(stage(spark, docs_df, tables))
        if stage is not corpus_pipeline.encode:
            assert result_df.dtypes == docs_df.dtypes
            assert {row[3:-1] for row in result_df.collect()} == {docs_df.first()[3:-1]}
        return result_df

    return run_stage


def test_quality_stage_handles_edge_cases(after):
    assert collect_sorted_rows(after(corpus_pipeline.filter_quality), "doc_id") == [
        (None,),
        (2000,),
        (2000,),
    ]


def test_deduplication_stage_handles_edge_cases(after, odd_rows):
    assert (
        collect_sorted_rows(after(corpus_pipeline.deduplicate), "doc_id", "text")
        == odd_rows[1:-1]
    )


def test_masking_stage_handles_edge_cases(after, odd_rows):
    expected = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in odd_rows
    ]
    masked_df = after(corpus_pipeline.mask_personal_data)
    assert collect_sorted_rows(masked_df, "doc_id", "text", "n_chars") == expected


def test_mixing_stage_handles_edge_cases(after, odd_rows, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "MIX_BUDGET", 1.0)
    rows_with_words = [(doc_id, text) for doc_id, text in odd_rows if split_words(text)]
    assert (
        collect_sorted_rows(after(corpus_pipeline.mix_domains), "doc_id", "text")
        == rows_with_words
    )


def test_encoding_stage_handles_edge_cases(after, odd_rows):
    expected = [(doc_id, sha256(text)) for doc_id, text in odd_rows]
    assert (
        collect_sorted_rows(after(corpus_pipeline.encode), "doc_id", "decoded_sha256")
        == expected
    )


def test_pipeline_returns_empty_result_when_all_rows_are_filtered_out(spark, tmp_path):
    tables = write_corpus(tmp_path, [None, "", "short"], [None] * 3, [])
    assert corpus_pipeline.run(spark, tables).collect() == []
