"""An exact Jaccard self-join on word shingles, returning connected components or pairs.

Spark reduces the corpus to bounded-size *tiles* such that every similar pair shares at least one,
and each tile is searched with DivideSkip. No step introduces false negatives:

1. Identical sets are deduplicated, and sets with too many exclusive shingles are pruned.
2. The most typical document containing a shared shingle is its leader. Each document joins the
   leader groups of enough of its rarest shingles to guarantee that similar documents share a group.
3. Groups too large for one tile are split into slices that are searched independently. This
   connects most of a near-duplicate group in linear time.
4. Members outside a group's largest component are compared against all of its slices.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from plumewatch.llm.batches import Batches, map_batches, map_column, rebatch_by_group
from plumewatch.llm.columns import hash_bucket, hint_shuffle_hash, named, sanitized_text
from plumewatch.llm.divide_skip import find_similar_pairs
from plumewatch.llm.ragged import from_lists, run_offsets, to_lists
from plumewatch.llm.shingles import count_exclusive_shingles, build_shingle_sets
from plumewatch.operators.components import with_component
from plumewatch.storage.scratch import materialize, materialize_step

_TILE_KEY = ["leader", "block", "slice"]
_TIE_BREAK_BUCKETS = 1 << 50


@dataclass(frozen=True)
class JaccardJoin:
    """Settings to link texts whose ``words``-word shingle sets are at least ``percent``% similar.

    A slice holds about ``slice_documents`` documents, or fewer if their total shingle count exceeds
    ``slice_shingles``. Neither limit affects the result.
    """

    words: int = 5
    percent: int = 75
    slice_documents: int = 256
    slice_shingles: int = 256_000

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive and percent from 1 to 100")


def find_components(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's minimum id.

    Links are followed transitively. Shingles are compared by 64-bit hash. A text that is null or
    has no words has no shingles or links; a text shorter than the shingle size is one shingle. For
    duplicate ids, the row with the most shingles is used, and rows with a null id are dropped.
    Other columns are ignored.
    """
    return materialize_step(docs.sparkSession, partial(_compute_components, docs, join))


def find_links(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> tuple[DataFrame, DataFrame]:
    """Return the ``doc_id`` to ``class_id`` mapping and the links between classes.

    ``class_id`` is the minimum id with an identical shingle set. Links have ``a`` < ``b`` and the
    ``overlap`` of their sets. Rows are handled as in :func:`find_components`, which is much cheaper
    when there are many near-duplicates, and therefore many links.
    """
    summaries, classes, sets, members, groups = _prepare_candidates(docs, join)
    membership = summaries.join(
        classes.select("digest", _node_column()), "digest", "left"
    )
    links = _find_tile_links(
        sets, _build_all_pairs_tiles(members, groups), join.percent, spanning=False
    )
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return (
        membership.select("doc_id", coalesce("node", "doc_id").alias("class_id")),
        links.select(*endpoints, "overlap").distinct(),
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each component, preserving all columns.

    If several rows have that id, keep the one whose text sorts last.
    """
    representatives = find_components(docs, join).filter(
        col("doc_id") == col("component_id")
    )
    representative_docs = docs.join(
        hint_shuffle_hash(representatives), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    row = struct(*map(named, docs.columns)).alias("row")
    return (
        representative_docs.select(row, row_number.alias("place"))
        .filter(col("place") == 1)
        .select("row.*")
    )


def _prepare_candidates(docs: DataFrame, join: JaccardJoin) -> tuple[DataFrame, ...]:
    """Build the document summaries, classes of identical sets, candidate sets, members and groups."""
    spark = docs.sparkSession
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("version"),
        sanitized_text().alias("text"),
    )
    summaries = materialize(_summarize(texts, join.words))
    classes = materialize(
        summaries.filter(col("size") > 0)
        .groupBy("digest")
        .agg(F.min(struct("doc_id", "version", "size", "rows")).alias("first"))
        .select("digest", "first.*")
    )
    sets = materialize_step(
        spark, partial(_filter_candidate_sets, texts, classes, join)
    )
    members = materialize_step(spark, partial(_members, sets, join))
    groups = materialize(
        members.groupBy("leader")
        .agg(ceil(F.sum("fill")).alias("slices"), F.count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    return summaries, classes, sets, members, groups


def _compute_components(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    summaries, classes, sets, members, groups = _prepare_candidates(docs, join)
    links = _find_tile_links(sets, _build_slice_tiles(members, groups), join.percent)
    if not (large_groups := groups.filter(col("slices") > 1)).isEmpty():
        member_components = with_component(
            members.join(large_groups, "leader").select("*", _node_column()), links
        )
        links = links.unionByName(
            _find_tile_links(
                sets, _build_outlier_tiles(materialize(member_components)), join.percent
            )
        )

    class_components = materialize(
        with_component(classes.select("digest", _node_column()), links)
    )
    min_ids = materialize(
        class_components.groupBy("component").agg(F.min("node").alias("least"))
    )
    return summaries.join(
        class_components.join(min_ids, "component"), "digest", "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("least", "doc_id").alias("component_id"),
    )


def _summarize(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return each id's shingle set ``size`` and ``digest``, text ``version`` and ``rows`` count."""

    def summarize_batch(batch: pa.Array) -> list:
        shingles, offsets = build_shingle_sets(batch, shingle_size)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets)
        ]
        return [np.diff(offsets), digests]

    schema = "size bigint, digest binary"
    return (
        map_column(texts, col("text"), summarize_batch, schema, ["doc_id", "version"])
        .groupBy("doc_id")
        .agg(
            F.max(struct("size", "digest", "version")).alias("set"),
            F.count("*").alias("rows"),
        )
        .select("doc_id", "set.*", "rows")
    )


def _filter_candidate_sets(
    texts: DataFrame, classes: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return distinct sets with enough shared shingles to link. Lower ``oddness`` is more typical."""
    total_shingles = classes.agg(F.sum("size")).first()[0] or 0
    counts = materialize(count_exclusive_shingles(texts, join.words, total_shingles))
    # For a duplicate id, the count may come from a different row's text.
    exclusive_count = coalesce(when(col("rows") == 1, col("n_private")), lit(0))
    exclusivity_score = floor(1000 * exclusive_count / col("size")) * _TIE_BREAK_BUCKETS
    candidates = materialize(
        classes.join(counts, "doc_id", "left")
        .filter(100 * exclusive_count <= (100 - join.percent) * col("size"))
        .withColumn(
            "oddness", exclusivity_score + hash_bucket(_TIE_BREAK_BUCKETS, "doc_id")
        )
        .select("doc_id", "version", "size", "oddness")
    )
    return map_column(
        texts.join(hint_shuffle_hash(candidates), ["doc_id", "version"]).dropDuplicates(
            ["doc_id", "version"]
        ),
        col("text"),
        lambda batch: [to_lists(*build_shingle_sets(batch, join.words))],
        "shingles array<bigint>",
        ["doc_id", "size", "oddness"],
    )


def _members(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the members of each ``leader``'s group and the fraction of a slice each one fills.

    Shingles are ordered by posting list length, then by leader. ``remaining`` counts the shingles
    from a pair's first common shingle onward, which is an upper bound on the pair's overlap.
    """
    postings = sets.select(
        "doc_id", "size", "oddness", explode("shingles").alias("shingle")
    )
    shingle_stats = materialize(
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("length"),
            min_by("doc_id", "oddness").alias("leader"),
            F.min("size").alias("smallest"),
        )
        .filter(col("length") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("length"), desc("leader")
    )
    size = col("size")
    remaining = col("remaining")
    threshold_pct = join.percent
    slice_fraction = greatest(size / join.slice_shingles, lit(1 / join.slice_documents))
    return (
        postings.join(shingle_stats, "shingle")
        .groupBy("doc_id", "size", "length", "leader")
        .agg(F.count("*").alias("shingles"), F.min("smallest").alias("smallest"))
        .withColumn("remaining", F.sum("shingles").over(frequency_window))
        .filter(100 * remaining >= threshold_pct * size)
        .filter(
            (100 + threshold_pct) * remaining
            >= threshold_pct * (size + col("smallest"))
        )
        .select("leader", "doc_id", least(slice_fraction, lit(0.5)).alias("fill"))
        .distinct()
    )


def _build_all_pairs_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build a tile per slice of each group, and one per slice pair for cross-slice matches only."""
    own_slice = hash_bucket(col("slices"), "doc_id")
    other_slice = col("other")
    paired = members.join(groups, "leader").withColumn(
        "other", _explode_range(col("slices"))
    )
    return paired.select(
        "leader",
        least(own_slice, other_slice).alias("block"),
        greatest(own_slice, other_slice).alias("slice"),
        "doc_id",
        when(own_slice == other_slice, col("doc_id"))
        .otherwise(own_slice)
        .alias("component"),
    )


def _build_slice_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build one tile per small group. Slice large groups twice, with the leader in every slice."""
    is_large = col("slices") > 1
    salt = _explode_range(when(is_large, 2).otherwise(1))
    assignments = members.join(groups, "leader").withColumn("block", salt)
    assignments = assignments.withColumn(
        "slice", hash_bucket(col("slices"), "doc_id", "block")
    )
    leaders = groups.filter(is_large).withColumn("block", salt)
    leaders = leaders.withColumn("slice", _explode_range(col("slices")))
    tiles = assignments.select(*_TILE_KEY, "doc_id").union(
        leaders.select(*_TILE_KEY, "leader")
    )
    return tiles.withColumn("component", col("doc_id"))


def _build_outlier_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of members outside their group's largest component with every slice."""
    component_sizes = members.groupBy("leader", "component").agg(
        F.sum("fill").alias("fill")
    )
    disconnected_groups = materialize(
        component_sizes.groupBy("leader")
        .agg(
            max_by("component", "fill").alias("largest"),
            ceil(F.sum("fill") - F.max("fill")).alias("blocks"),
        )
        .filter(col("blocks") > 0)
    )
    members = members.join(disconnected_groups, "leader")
    all_members = members.withColumn("slice", hash_bucket(col("slices"), "doc_id"))
    all_members = all_members.withColumn("block", _explode_range(col("blocks")))
    outliers = members.filter(col("component") != col("largest"))
    outliers = outliers.withColumn("block", hash_bucket(col("blocks"), "doc_id"))
    outliers = outliers.withColumn("slice", _explode_range(col("slices")))
    return all_members.unionByName(outliers).select(*_TILE_KEY, "doc_id", "component")


def _find_tile_links(
    sets: DataFrame, tiles: DataFrame, threshold_pct: int, spanning: bool = True
) -> DataFrame:
    """Find all links within each tile or, if ``spanning``, just enough to preserve connectivity."""

    def search_tiles(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, *_TILE_KEY):
            shingles, offsets = from_lists(batch["shingles"])
            components = np.asarray(batch["component"])
            pairs = []
            for start, stop in pairwise(
                run_offsets(*(np.asarray(batch[k]) for k in _TILE_KEY))
            ):
                tile_offsets = offsets[start : stop + 1]
                tile = (
                    shingles[tile_offsets[0] : tile_offsets[-1]],
                    tile_offsets - tile_offsets[0],
                    components[start:stop],
                )
                tile_pairs = find_similar_pairs(*tile, threshold_pct, spanning)
                pairs += [
                    (start + a, start + b, overlap) for a, b, overlap in tile_pairs
                ]
            a, b, overlaps = np.array(pairs, np.int64).reshape(-1, 3).T
            doc_ids = np.asarray(batch["doc_id"])
            yield pa.record_batch(
                {"a": doc_ids[a], "b": doc_ids[b], "overlap": overlaps}
            )

    partitioned_tiles = (
        hint_shuffle_hash(tiles).join(sets, "doc_id").repartition(*_TILE_KEY)
    )
    sorted_tiles = partitioned_tiles.sortWithinPartitions(*_TILE_KEY, "oddness")
    return materialize(
        map_batches(sorted_tiles, search_tiles, "a bigint, b bigint, overlap bigint")
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), count - 1))


def _node_column() -> Column:
    return col("doc_id").alias("node")
