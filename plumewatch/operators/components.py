"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, xxhash64

from plumewatch.sizing import min_slice_rows
from plumewatch.storage.scratch import materialize


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the id of the connected component containing each row's ``node``.

    ``edges`` has the columns ``a`` and ``b``. Each iteration splits the edges into partitions of
    bounded size, contracts the nodes connected within each partition, and keeps the edges that
    still join distinct nodes. Representatives are chosen with a new hash seed each time, so that
    even a long chain shrinks by a constant factor per iteration.
    """
    mappings: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges))
    while edge_count := edges.count():
        num_partitions = math.ceil(edge_count / min_slice_rows(edges.sparkSession))
        mappings.append(
            materialize(
                _find_representatives(edges, num_partitions, seed=len(mappings))
            )
        )
        if num_partitions == 1:
            break
        edges = materialize(
            _normalize_edges(
                _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            )
        )

    labelled_df = nodes.withColumn("component", F.col("node"))
    if not mappings:
        return labelled_df
    # Composing the mappings in reverse order keeps all but the final joins small.
    representatives = mappings.pop()
    for mapping in reversed(mappings):
        representatives = _relabel(mapping, "leader", representatives)
    return _relabel(labelled_df, "component", representatives)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    lookup_df = representatives.select(
        F.col("member").alias(column), F.col("leader").alias("_new")
    )
    # Force a sort-merge join: ids compress so well that Spark would keep building large broadcasts.
    joined_df = df.join(lookup_df.hint("merge"), column, "left")
    return joined_df.withColumn(column, coalesce("_new", column)).select(*df.columns)


def _find_representatives(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Map every node that has an edge to a representative node in the same component."""

    # Nested, so that it is pickled by value and executors do not need to import this package.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        table = pa.Table.from_batches(batch_list)
        endpoints = np.concatenate([table["a"], table["b"]])
        ranks = np.concatenate([table["a_rank"], table["b_rank"]])
        ids, first_index, inverse = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks[first_index], kind="stable")
        ids = ids[rank_order]
        src, dst = np.argsort(rank_order)[inverse].reshape(2, -1)

        root = np.arange(len(ids))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        members = np.unique(src)
        yield pa.record_batch({"member": ids[members], "leader": ids[root[members]]})

    symmetric_edges = edges.unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return (
        symmetric_edges.withColumns(
            {f"{col}_rank": xxhash64(col, lit(seed)) for col in "ab"}
        )
        # Range partitioning co-locates a node's edges but splits high-degree nodes across tasks.
        .repartitionByRange(num_partitions, "a_rank", "b_rank")
        .mapInArrow(contract_partition, "member bigint, leader bigint")
        .groupBy("member")
        .agg(F.min("leader").alias("leader"))
    )
