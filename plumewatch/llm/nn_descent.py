"""Approximate k-nearest-neighbour graph construction with NN-descent, using inner product scores.

Based on Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic
similarity measures" (2011). A neighbour's neighbour is likely to be a neighbour, so each iteration
joins vectors to every neighbourhood, scores its members pairwise, and keeps each node's top k.

Nodes are hash-partitioned into fixed-size blocks. Each vector is shuffled once to each block that
needs it, and a task holds at most one block's neighbourhoods in memory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    row_number,
    sort_array,
)

from plumewatch.llm.batches import prepare_workers
from plumewatch.llm.columns import hash_bucket
from plumewatch.llm.parcels import PACKED_BLOCKS_SCHEMA, get_block_id, pack, unpack
from plumewatch.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_lists,
)
from plumewatch.sizing import task_count
from plumewatch.storage.scratch import materialize

NEIGHBOUR_LISTS_SCHEMA = "node bigint, neighbours array<bigint>, scores array<double>"

_NEIGHBOURHOODS_PER_MATMUL = 64


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent parameters.

    Each node keeps ``degree`` neighbours and receives ``offers`` candidates per neighbourhood.
    Iteration stops when the fraction of edges replaced falls below ``settled``, or after
    ``max_passes`` iterations.
    """

    degree: int = 32
    offers: int = 5
    settled: float = 0.25
    max_passes: int = 20


class Edges(NamedTuple):
    """Scored, directed edges from source nodes (``owners``) to target nodes (``others``)."""

    owners: np.ndarray
    others: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, adjacency: pa.Table) -> Edges:
        """Build edges from a table with ``node``, ``neighbours`` and ``scores`` columns."""
        targets, offsets = from_lists(adjacency["neighbours"])
        sources = np.repeat(adjacency["node"], np.diff(offsets))
        return cls(sources, targets, from_lists(adjacency["scores"])[0])

    def best(self, count: int) -> np.ndarray:
        """Return the indices of the top ``count`` distinct edges for each source node.

        Results are ordered by source, then by descending score. Duplicate edges keep their first
        occurrence, and ties are broken by the smaller target id.
        """
        order = np.lexsort((self.others, self.owners))
        order = order[run_offsets(self.owners[order], self.others[order])[:-1]]
        order = order[np.lexsort((-self.scores[order], self.owners[order]))]
        offsets = run_offsets(self.owners[order])
        return order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), count))]

    def lists(
        self, indices: np.ndarray, nodes: np.ndarray | None = None
    ) -> dict[str, pa.Array]:
        """Convert the edges at ``indices``, which must be ordered by source, to adjacency lists.

        Returns one row per source node, or one per entry of ``nodes`` if given.
        """
        sources = self.owners[indices]
        nodes = sources[run_offsets(sources)[:-1]] if nodes is None else nodes
        offsets = np.append(sources.searchsorted(nodes), len(sources))
        return {
            "node": pa.array(nodes),
            "neighbours": to_lists(self.others[indices], offsets),
            "scores": to_lists(self.scores[indices], offsets),
        }


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return from_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def with_block(df: DataFrame, blocks: int, node_col: str = "node") -> DataFrame:
    """Add a ``block`` column with the block id of each row's node."""
    return df.withColumn("block", get_block_id(col(node_col), blocks).cast("int"))


def cogroup_blocks(
    left: DataFrame,
    right: DataFrame,
    blocks: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``block`` and apply ``func`` to each pair of groups."""
    # Fresh column ids avoid ambiguous references when both sides derive from the same DataFrame.
    right_grouped = _group_by_block(right.toDF(*right.columns), blocks)
    return (
        _group_by_block(left, blocks).cogroup(right_grouped).applyInArrow(func, schema)
    )


def merge_candidates(
    adjacency: pa.Table, offers: Edges, count: int
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Merge candidate edges into the adjacency lists, keeping the top ``count`` per node.

    Returns the merged lists with each node's vector, and a mask of which retained edges are new.
    """
    adjacency = adjacency.sort_by("node")
    existing = Edges.of(adjacency)
    edges = Edges(*map(np.concatenate, zip(existing, offers, strict=True)))
    top_k = edges.best(count)
    merged = edges.lists(top_k, np.asarray(adjacency["node"])) | {
        "vector": adjacency["vector"]
    }
    return merged, top_k >= len(existing.owners)


def build_graph(
    nodes: DataFrame, count: int, blocks: int, descent: NNDescentConfig
) -> DataFrame:
    """Build the k-NN graph for ``count`` rows of ``node`` and ``vector``.

    Returns one row per neighbourhood, with its ``centre`` node and its ``members``.
    """
    graph = nodes.select(
        "node",
        "vector",
        F.array().cast("array<bigint>").alias("neighbours"),
        F.array().cast("array<double>").alias("scores"),
    )
    groups = _assign_random_groups(nodes, max(1, count // descent.degree))
    graph = materialize(
        _refine_graph(graph, groups, blocks, descent.degree, descent.degree)
    )
    for _ in range(descent.max_passes):
        neighbourhoods = _build_neighbourhoods(graph, descent.degree)
        graph = materialize(
            _refine_graph(graph, neighbourhoods, blocks, descent.degree, descent.offers)
        )
        if (
            graph.agg(avg("replaced")).first()[0] or 0
        ) < descent.settled * descent.degree:
            break
    return _build_neighbourhoods(graph, descent.degree)


def _assign_random_groups(nodes: DataFrame, n_groups: int) -> DataFrame:
    """Hash each node into two groups, so that the overlap connects the initial random graph."""
    centres = F.array(
        *(2 * hash_bucket(n_groups, "node", lit(salt)) + salt for salt in (0, 1))
    )
    assigned = nodes.select("node", explode(centres).alias("centre"))
    return assigned.groupBy("centre").agg(
        sort_array(collect_list("node")).alias("members")
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Group each node with its neighbours and its top ``degree`` reverse neighbours.

    Spark also applies the window limit before the shuffle, which avoids skew from hub nodes.
    """
    edges = graph.select("node", inline(arrays_zip("neighbours", "scores")))
    rank = row_number().over(
        Window.partitionBy("neighbours").orderBy(desc("scores"), "node")
    )
    reverse = edges.withColumn("place", rank).filter(col("place") <= degree)
    forward = graph.select("node", array_append("neighbours", col("node")))
    return (
        forward.union(reverse.groupBy("neighbours").agg(collect_list("node")))
        .toDF("centre", "members")
        .groupBy("centre")
        .agg(
            sort_array(array_distinct(flatten(collect_list("members")))).alias(
                "members"
            )
        )
    )


def _refine_graph(
    graph: DataFrame, neighbourhoods: DataFrame, blocks: int, degree: int, offers: int
) -> DataFrame:
    """Run one NN-descent iteration: score pairs within each neighbourhood and update the graph."""
    assigned = materialize(with_block(neighbourhoods, blocks, "centre"))
    nodes = with_block(graph, blocks)
    requests = _group_by_block(assigned, blocks).applyInArrow(
        lambda b: _request_vectors(blocks, b), PACKED_BLOCKS_SCHEMA
    )
    min_score = coalesce(get("scores", degree - 1), lit(-np.inf)).alias("worst")
    node_vectors = nodes.select("block", "node", "vector", min_score)
    replies = cogroup_blocks(
        requests, node_vectors, blocks, _serve_vector_requests, PACKED_BLOCKS_SCHEMA
    )
    candidate_fn = partial(_generate_candidates, blocks, degree, offers)
    candidates = cogroup_blocks(
        assigned, replies, blocks, candidate_fn, PACKED_BLOCKS_SCHEMA
    )
    schema = f"{NEIGHBOUR_LISTS_SCHEMA}, vector {dict(graph.dtypes)['vector']}, replaced bigint"
    return cogroup_blocks(
        nodes, candidates, blocks, partial(_keep_top_neighbours, degree), schema
    )


def _group_by_block(df: DataFrame, blocks: int) -> GroupedData:
    """Group by ``block`` with an explicit partition count.

    Blocks are compute-heavy for their size, so Spark must not coalesce the partitions.
    """
    prepare_workers(df.sparkSession)
    n_partitions = min(blocks, task_count(df.sparkSession))
    return df.repartition(n_partitions, "block").groupBy("block")


def _request_vectors(blocks: int, neighbourhoods: pa.Table) -> pa.Table:
    """Build vector requests for one block's neighbourhood members, keyed by each member's block."""
    members = np.unique(from_lists(neighbourhoods["members"])[0])
    requester = pa.repeat(neighbourhoods["block"][0], len(members))
    return pack(
        pa.table({"node": members, "asker": requester}), get_block_id(members, blocks)
    )


def _serve_vector_requests(requests: pa.Table, nodes: pa.Table) -> pa.Table:
    requested = unpack(requests["parcel"])
    nodes = nodes.drop_columns("block").sort_by("node")
    replies = nodes.take(np.searchsorted(nodes["node"], requested["node"]))
    return pack(replies, np.asarray(requested["asker"]))


def _generate_candidates(
    blocks: int, degree: int, offers: int, neighbourhoods: pa.Table, replies: pa.Table
) -> pa.Table:
    """Score pairs within each neighbourhood and return each member's top candidate edges.

    Candidates that score below the member's current worst neighbour are dropped.
    """
    nodes = unpack(replies["parcel"]).sort_by("node")
    ids = np.asarray(nodes["node"])
    min_scores = np.asarray(nodes["worst"])
    vectors = to_matrix(nodes["vector"])
    member_ids, offsets = from_lists(neighbourhoods["members"])
    sizes = np.diff(offsets)
    is_member = np.arange(sizes.max()) < sizes[:, None]
    members = np.zeros(is_member.shape, int)
    members[is_member] = ids.searchsorted(member_ids)

    candidates = []
    kth = max(0, members.shape[1] - offers)
    for start in range(0, len(members), _NEIGHBOURHOODS_PER_MATMUL):
        rows, mask = (
            array[start:][:_NEIGHBOURHOODS_PER_MATMUL] for array in (members, is_member)
        )
        is_pair = (
            mask[:, :, None] & mask[:, None, :] & ~np.eye(rows.shape[1], dtype=bool)
        )
        batch_vectors = vectors[rows]
        scores = np.where(is_pair, batch_vectors @ batch_vectors.mT, -np.inf)
        thresholds = np.maximum(min_scores[rows], np.partition(scores, kth)[:, :, kth])
        group, src, dst = np.nonzero(is_pair & (scores >= thresholds[:, :, None]))
        candidates.append(
            (ids[rows[group, src]], ids[rows[group, dst]], scores[group, src, dst])
        )
    edges = Edges(*map(np.concatenate, zip(*candidates, strict=True)))
    top_k = edges.best(degree)
    return pack(
        pa.table(edges._asdict()).take(top_k), get_block_id(edges.owners[top_k], blocks)
    )


def _keep_top_neighbours(degree: int, nodes: pa.Table, offered: pa.Table) -> pa.Table:
    candidates = (
        unpack(offered["parcel"]).columns if len(offered) else Edges.of(nodes[:0])
    )
    merged, is_new = merge_candidates(nodes, Edges(*candidates), degree)
    n_replaced = np.diff(lengths_to_offsets(is_new)[merged["neighbours"].offsets])
    return pa.table({**merged, "replaced": n_replaced})
