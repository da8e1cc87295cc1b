"""Test graph-based approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from plumewatch.llm import vector_search
from plumewatch.llm.nn_descent import NNDescentConfig
from plumewatch.llm.parcels import get_block_id
from plumewatch.llm.vector_search import build_index, measure_recall, search
from tests.compare import collect_sorted_rows
from tests.llm.corpus import CLASHING_COLUMNS


@pytest.fixture
def embeddings(spark):
    def make_embeddings_df(ids, vectors):
        embedding_array = pa.array(vectors, pa.list_(pa.float32()))
        columns = {"vec_id": pa.array(ids, "int64"), "embedding": embedding_array}
        clashing_cols = (lit("clash").alias(name) for name in CLASHING_COLUMNS)
        return spark.createDataFrame(pa.table(columns)).select("*", *clashing_cols)

    return make_embeddings_df


def test_recall_with_varying_norms_and_duplicate_vectors(embeddings, monkeypatch):
    monkeypatch.setattr(vector_search, "_BLOCK_NUMBERS", 8000)
    monkeypatch.setattr(vector_search, "_BLOCK_QUERIES", 40)
    rng = np.random.default_rng(0)
    vectors = np.float32(rng.normal(size=(1220, 12)) * rng.uniform(0.5, 2, (1220, 1)))
    vectors[:1200:3] = vectors[0]
    query_ids = [*range(0, 1200, 20), *range(1200, 1220)]
    index = build_index(
        embeddings(range(1200), list(vectors[:1200])),
        descent=NNDescentConfig(degree=16),
    )
    queries_df = embeddings(query_ids, list(vectors[query_ids]))
    result_df = search(index, queries_df, k=10, beam=40)
    actual = collect_sorted_rows(result_df)

    scores = np.einsum("qd,vd->qv", vectors.astype(float), vectors[:1200].astype(float))
    np.fill_diagonal(scores, -np.inf)
    exact_neighbours = np.argsort(-scores, kind="stable")[:, :10]
    assert [row[:2] for row in actual] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(scores[q, v], rel=1e-12) for q, _, v, score in actual
    )
    hits = np.array(
        [vec_id in exact_neighbours[query_id] for query_id, _, vec_id, _ in actual]
    )
    assert hits.mean() >= 0.95
    recall = measure_recall(
        index, queries_df, result_df.filter(col("rank") % 2 == 1), k=10
    )
    assert recall == pytest.approx(hits[::2].mean() / 2)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(embeddings):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [(-5, [1, 0]), (1, [2, 1]), (2, [2, -1]), (3, [2]), (4, [1, 0])]
    rows += [(1, [2, 1]), (1, [1, 9])]
    rows += [(5, [-1, 0]), (None, [9, 9]), *enumerate(invalid_vectors, start=10)]
    embeddings_df = embeddings(*zip(*rows))
    result_df = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id = -5 OR vec_id >= 10")
    )
    assert collect_sorted_rows(result_df) == [
        (-5, rank, rank, s) for rank, s in enumerate([2, 2, 2, 1, -1], 1)
    ]


@pytest.mark.parametrize("count", [0, 1])
def test_returns_no_results_when_index_has_no_other_vectors(embeddings, count):
    index = build_index(embeddings([0][:count], [[1.0]][:count]))
    queries_df = embeddings([0], [[1.0]])
    result_df = search(index, queries_df)
    assert (
        result_df.collect() == [] and measure_recall(index, queries_df, result_df) == 1
    )
    with pytest.raises(ValueError, match="k must be"):
        search(index, embeddings([], []), k=21)


def test_block_ids_match_between_spark_and_numpy(frame):
    ids = [-(2**63), -7, 0, 20, 2**31 - 2, 2**63 - 1]
    blocks_df = frame("id bigint", zip(ids)).withColumn(
        "block", get_block_id(col("id"), 13)
    )
    assert collect_sorted_rows(blocks_df) == list(
        zip(ids, get_block_id(np.array(ids), 13))
    )
