"""Approximate nearest neighbour search using greedy beam search over an NN-descent graph.

The index stays distributed and is never broadcast. All queries are processed together: each step
joins their frontier nodes to the graph, scores those nodes' neighbours in the blocks that store
the vectors, and keeps each query's top candidates as its beam.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_repeat,
    arrays_zip,
    avg,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    forall,
    ifnull,
    inline,
    lit,
    row_number,
    size,
    zeroifnull,
)

from plumewatch.llm.batches import Batches, map_batches
from plumewatch.llm.nn_descent import (
    NEIGHBOUR_LISTS_SCHEMA,
    NNDescentConfig,
    Edges,
    build_graph,
    cogroup_blocks,
    to_matrix,
    merge_candidates,
    with_block,
)
from plumewatch.llm.parcels import get_block_id
from plumewatch.llm.ragged import from_lists, run_offsets, to_lists
from plumewatch.llm.training import hash_sample
from plumewatch.storage.scratch import materialize, materialize_step

_ENTRY_NODES = 8
_BLOCK_NUMBERS = 1 << 17
_BLOCK_QUERIES = 96


@dataclass(frozen=True)
class VectorIndex:
    """Deduplicated vectors and their neighbour graph, stored as scratch tables.

    ``nodes`` has the columns ``node``, ``vector`` and ``vec_ids``, which lists up to ``max_k + 1``
    of the smallest ids that share the vector.
    """

    nodes: DataFrame
    graph: DataFrame
    dimensions: int
    blocks: int
    max_k: int


def build_index(
    embeddings: DataFrame, max_k: int = 20, descent: NNDescentConfig = NNDescentConfig()
) -> VectorIndex:
    """Build an index from ``vec_id`` and ``embedding`` for searches of up to ``max_k`` results.

    Identical vectors are deduplicated into one node. Rows are dropped if the id is null or the
    vector is null, empty, all zeros or has a null or non-finite component. Shorter vectors are
    zero-padded. For duplicate ids, the lexicographically largest vector is kept. Other columns
    are ignored, and empty input produces an index that returns no results.
    """
    valid_vectors = materialize(_filter_valid_vectors(embeddings))
    dimensions = valid_vectors.agg(F.max(size("vector"))).first()[0] or 1
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = materialize(
        valid_vectors.withColumn("vector", _pad_or_truncate_vector(dimensions))
        .withColumn("place", duplicate_rank)
        .filter(col("place") <= max_k + 1)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), collect_list("vec_id").alias("vec_ids"))
    )
    node_count = nodes.count()
    blocks = max(
        1, math.ceil(node_count * max(dimensions, 2 * descent.degree) / _BLOCK_NUMBERS)
    )
    run_nn_descent = partial(build_graph, nodes, node_count, blocks, descent)
    graph = materialize_step(nodes.sparkSession, run_nn_descent)
    return VectorIndex(nodes, graph, dimensions, blocks, max_k)


def search(
    index: VectorIndex, queries: DataFrame, k: int = 20, beam: int = 300
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product for each row of ``queries``.

    Queries use the same schema and validation rules as the indexed table. A query never matches
    its own id. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and a double-precision
    ``score``, with ties broken by the smaller id. A query converges when expanding its ``beam``
    best nodes leaves the top-ranked ones unchanged. The default beam width suits vectors with
    almost no structure; a narrower beam trades recall for speed.
    """
    if not 0 < k <= index.max_k or beam <= k:
        raise ValueError(f"k must be from 1 to {index.max_k}, and beam greater than k")
    candidates = materialize_step(
        queries.sparkSession, partial(_beam_search, index, queries, k + 1, beam)
    )
    return _rank_top_k(index, candidates, k)


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int = 20,
    max_queries: int = 500,
) -> float:
    """Compute recall@k for the ``results`` of :func:`search`, to help tune the beam width.

    Up to ``max_queries`` sampled queries are compared with every indexed vector in a single pass.
    Recall is 1 if there are no true neighbours.
    """
    query_vectors = _filter_valid_vectors(queries).withColumn(
        "vector", _pad_or_truncate_vector(index.dimensions)
    )
    if not len(sample := hash_sample(query_vectors, max_queries).toArrow()):
        return 1.0

    def find_top_nodes_per_batch(batches: Batches) -> Batches:
        for nodes in (batch.sort_by("node") for batch in batches):
            scores = to_matrix(sample["vector"]) @ to_matrix(nodes["vector"]).T
            top_indices = np.argsort(-scores, kind="stable")[:, : k + 1]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(sample["vec_id"], top_indices.shape[1]),
                    "node": nodes["node"].take(top_indices.ravel()),
                    "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                }
            )

    nodes = index.nodes.drop("vec_ids")
    exact_candidates = map_batches(
        nodes, find_top_nodes_per_batch, "query_id bigint, node bigint, score double"
    )
    hits = results.select("query_id", "vec_id", lit(1.0).alias("hit"))
    comparison = _rank_top_k(index, exact_candidates, k).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return comparison.agg(ifnull(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _rank_top_k(index: VectorIndex, candidates: DataFrame, k: int) -> DataFrame:
    """Expand scored nodes to vector ids and keep each query's top ``k``, excluding self-matches."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates.join(index.nodes, "node")
        .withColumn("vec_id", explode("vec_ids"))
        .filter(col("vec_id") != col("query_id"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    return (
        embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))
        .dropna()
        .filter(forall("vector", lambda x: F.abs(x) < math.inf))
        .filter(exists("vector", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _pad_or_truncate_vector(dimensions: int) -> Column:
    zeros = array_repeat(lit(0).cast("float"), dimensions - size("vector"))
    return F.slice(concat("vector", zeros), 1, dimensions)


def _beam_search(
    index: VectorIndex, queries: DataFrame, wanted: int, beam: int
) -> DataFrame:
    """Return each query's top ``wanted`` nodes. In the search state, ``node`` is the query id."""
    states = [materialize(_start(index, queries))]
    while active_count := (
        active_queries := states[-1].filter(size("frontier") > 0)
    ).count():
        blocks = math.ceil(active_count / _BLOCK_QUERIES)
        states.append(
            materialize(_run_search_step(index, active_queries, blocks, wanted, beam))
        )
    converged = reduce(DataFrame.unionByName, states).filter(size("frontier") == 0)
    top_neighbours = F.slice(arrays_zip("neighbours", "scores"), 1, wanted)
    return converged.select("node", inline(top_neighbours)).toDF(
        "query_id", "node", "score"
    )


def _start(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Initialize each query's frontier with the entry nodes and its exact vector match, if any."""
    entry_nodes = [
        row.node
        for row in hash_sample(index.nodes.select("node"), _ENTRY_NODES).collect()
    ]
    frontier = array_append(lit(entry_nodes).cast("array<bigint>"), col("node"))
    query_vectors = _filter_valid_vectors(queries).withColumn(
        "vector", _pad_or_truncate_vector(index.dimensions)
    )
    return query_vectors.join(index.nodes, "vector", "left").select(
        col("vec_id").alias("node"),
        array().cast("array<bigint>").alias("neighbours"),
        array().cast("array<double>").alias("scores"),
        col("vector").cast("array<double>"),
        array_compact(frontier).alias("frontier"),
    )


def _run_search_step(
    index: VectorIndex, active_queries: DataFrame, blocks: int, wanted: int, beam: int
) -> DataFrame:
    frontier_nodes = active_queries.select("node", explode("frontier").alias("centre"))
    queries = with_block(active_queries, blocks)
    requests = cogroup_blocks(
        queries,
        with_block(frontier_nodes.join(index.graph, "centre"), blocks),
        blocks,
        partial(_build_block_requests, index.blocks, beam),
        "block int, node bigint, vector array<double>, worst double, members array<bigint>",
    )
    index_nodes = with_block(index.nodes.drop("vec_ids"), index.blocks)
    scored = with_block(
        cogroup_blocks(
            requests,
            index_nodes,
            index.blocks,
            _score_candidates,
            NEIGHBOUR_LISTS_SCHEMA,
        ),
        blocks,
    )
    schema = f"{NEIGHBOUR_LISTS_SCHEMA}, vector array<double>, frontier array<bigint>"
    return cogroup_blocks(
        queries, scored, blocks, partial(_update_beams, wanted, beam), schema
    )


def _build_block_requests(
    blocks: int, beam: int, queries: pa.Table, explored: pa.Table
) -> pa.Table:
    """Build one scoring request per query and block containing neighbours of its frontier."""
    queries = queries.sort_by("node")
    min_scores = [
        s[-1] if len(s) == beam else -math.inf for s in queries["scores"].to_pylist()
    ]
    candidate_ids, offsets = from_lists(explored["members"])
    query_indices = np.searchsorted(queries["node"], explored["node"]).repeat(
        np.diff(offsets)
    )
    request_keys = query_indices * blocks + get_block_id(candidate_ids, blocks)
    order = np.lexsort((candidate_ids, request_keys))
    order = order[run_offsets(request_keys[order], candidate_ids[order])[:-1]]
    request_offsets = run_offsets(request_keys[order])
    request_query_indices, block_ids = np.divmod(
        request_keys[order[request_offsets[:-1]]], blocks
    )
    return pa.table(
        {
            "block": block_ids.astype(np.int32),
            "node": queries["node"].take(request_query_indices),
            "vector": queries["vector"].take(request_query_indices),
            "worst": np.take(min_scores, request_query_indices),
            "members": to_lists(candidate_ids[order], request_offsets),
        }
    )


def _score_candidates(requests: pa.Table, nodes: pa.Table) -> pa.Table:
    """Score one block's requested nodes and keep those that meet their query's beam cutoff."""
    requests = requests.sort_by("node")
    candidate_ids, offsets = from_lists(requests["members"])
    scores = np.empty(len(candidate_ids))
    if len(requests):
        nodes = nodes.sort_by("node")
        vectors = to_matrix(nodes["vector"])
        row_indices = np.searchsorted(nodes["node"], candidate_ids)
        for query, (start, end) in zip(
            to_matrix(requests["vector"]), pairwise(offsets), strict=True
        ):
            scores[start:end] = (vectors[row_indices[start:end]] * query).sum(axis=1)
    query_ids, min_scores = (
        np.repeat(requests[name], np.diff(offsets)) for name in ("node", "worst")
    )
    return pa.table(
        Edges(query_ids, candidate_ids, scores).lists(
            np.flatnonzero(scores >= min_scores)
        )
    )


def _update_beams(
    wanted: int, beam: int, queries: pa.Table, scored: pa.Table
) -> pa.Table:
    """Merge scored nodes into each query's beam.

    The new nodes form the next frontier only if at least one ranks in the top ``2 * wanted``.
    """
    merged, is_new = merge_candidates(queries, Edges.of(scored), beam)
    nodes, offsets = from_lists(merged["neighbours"])
    top_n = 2 * wanted
    frontier = [
        nodes[start:end][is_new[start:end] & is_new[start:end][:top_n].any()]
        for start, end in pairwise(offsets)
    ]
    return pa.table({**merged, "frontier": frontier})
