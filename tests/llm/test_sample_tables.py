"""Test full-table queries on the sample tables against brute-force references or held-out labels."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from plumewatch.llm import queries
from plumewatch.llm.tables import read_documents, resolve_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm import brute_force


def stored(tables_dir, table_name):
    return pd.read_parquet(f"{tables_dir}/{table_name}.parquet")


@pytest.fixture(scope="module")
def texts(sample_tables):
    docs_pdf = stored(sample_tables, "documents").sort_values("doc_id")
    assert docs_pdf.doc_id.tolist() == list(range(len(docs_pdf)))
    return docs_pdf.text.fillna("").tolist()


def test_small_file_is_partitioned_across_all_cores(spark, sample_tables):
    partition_ids_df = read_documents(spark, sample_tables).selectExpr(
        "spark_partition_id()"
    )
    assert partition_ids_df.distinct().count() == spark.sparkContext.defaultParallelism


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark, larger_tables):
    predictions_pdf = (
        queries.toxicity_scores(spark, larger_tables).where("held_out").toPandas()
    )
    labeled_pdf = predictions_pdf.merge(stored(larger_tables, "labels"))
    assert labeled_pdf.predicted[labeled_pdf.toxic == 1].mean() >= 0.8
    assert labeled_pdf.predicted[labeled_pdf.toxic == 0].mean() <= 0.02


def test_language_id_accuracy_on_held_out_set(spark, larger_tables):
    predictions_pdf = (
        queries.language_id(spark, larger_tables).where("held_out").toPandas()
    )
    labeled_pdf = predictions_pdf.merge(stored(larger_tables, "documents"))
    assert (labeled_pdf.lang_pred == labeled_pdf.lang).mean() >= 0.95


def test_expected_token_shares_match_domain_weights(spark, larger_tables):
    rates_df = queries.domain_mixing(spark, larger_tables).selectExpr(
        "rate * n_tokens AS drawn",
        "explode(from_json(posteriors, 'map<string, double>'))",
    )
    tokens_by_domain = dict(
        rates_df.selectExpr("key", "drawn * value AS tokens")
        .groupBy("key")
        .sum()
        .collect()
    )
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.01)


def test_quality_counts_match_brute_force(spark, sample_tables, texts):
    report_df = queries.quality_rules(spark, sample_tables)
    expected = [
        (n, *brute_force.compute_quality_counts(text)) for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(report_df, "doc_id", *brute_force.QUALITY_COUNTS)
        == expected
    )


def test_nearest_neighbours_recall(spark, sample_tables):
    vectors = np.stack(
        stored(sample_tables, "embeddings").sort_values("vec_id").embedding
    )
    scores = np.einsum("qd,vd->qv", vectors, vectors, dtype=float)
    np.fill_diagonal(scores, -np.inf)
    exact_neighbours = np.argsort(-scores, kind="stable")[:, :20]
    actual = collect_sorted_rows(queries.nearest_neighbours(spark, sample_tables))
    expected_keys = [
        (query_id, rank)
        for query_id in range(0, len(vectors), 20)
        for rank in range(1, 21)
    ]
    assert [row[:2] for row in actual] == expected_keys
    assert (
        np.mean(
            [vec_id in exact_neighbours[query_id] for query_id, _, vec_id, _ in actual]
        )
        >= 0.9
    )


def test_substring_deduplication_matches_brute_force(spark, sample_tables, texts):
    expected = [
        (*counts, len(spans), sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in brute_force.remove_repeated_spans(
            texts, 200
        )
    ]
    assert collect_sorted_rows(queries.suffix_dedup(spark, sample_tables)) == expected


def test_near_duplicate_clusters_match_brute_force(spark, sample_tables, texts):
    assert collect_sorted_rows(
        queries.jaccard_join(spark, sample_tables)
    ) == brute_force.find_connected_components(texts)


def test_pii_spans_include_all_base_rule_matches(spark, sample_tables, texts):
    rows = sorted(queries.personal_data(spark, sample_tables).collect())
    for row, text in zip(rows, texts, strict=True):
        base_spans = [
            ":".join(map(str, span)) for span in brute_force.find_pii_spans(text)
        ]
        assert sum(row[1:5]) == len(base_spans) and set(base_spans) <= set(
            row.spans.split(",")
        )
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()


def test_packed_tokens_match_reference_tokenizer(spark, sample_tables, texts):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    ids = [
        np.uint32(reference_tokenizer.encode(text, add_special_tokens=False).ids + [2])
        for text in texts
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = list(zip(range(len(ids)), offsets, map(len, ids), map(zlib.crc32, ids)))
    assert collect_sorted_rows(queries.packed_tokens(spark, sample_tables)) == expected


def test_byte_bpe_ids_match_tiktoken(spark, sample_tables, texts):
    reference_tokenizer = brute_force.build_tiktoken_encoding(
        brute_force.read_ranks(resolve_tokenizer_path(queries.BYTE_RANKS_FILE))
    )
    encoded = [np.uint32(reference_tokenizer.encode_ordinary(text)) for text in texts]
    assert collect_sorted_rows(queries.byte_bpe_round_trip(spark, sample_tables)) == [
        (n, len(ids), sha256(ids).hexdigest(), sha256(texts[n].encode()).hexdigest())
        for n, ids in enumerate(encoded)
    ]
