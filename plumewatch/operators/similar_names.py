"""Fuzzy-match names to the closest known name within two edits, without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    floor,
    levenshtein,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from plumewatch.storage.scratch import materialize

MAX_EDITS = 2
# More segments make blocking keys more selective, at the cost of more keys per name.
SEGMENTS = 12
# A Unicode noncharacter that separates the two masked segments.
SEGMENT_SEPARATOR = "\uffff"


def find_closest_within_two_edits(
    names: DataFrame, known_names: DataFrame
) -> DataFrame:
    """Return each ``name``'s best ``known_name`` match, by lowest ``edit_distance`` then ``label``.

    A known name is split into ``SEGMENTS`` segments, of which two edits affect at most two. Its
    blocking keys are the text left after masking each pair of segments. The probe side builds the
    same keys for every way the masked segments may have grown or shrunk by a character. An
    equi-join on the keys therefore misses no match, and the key count is independent of name length.
    """
    distance = levenshtein("name", "known_name", MAX_EDITS)
    return (
        generate_candidate_pairs(names, known_names)
        .withColumn("edit_distance", distance)
        .filter(col("edit_distance") >= 0)
        .groupBy("name")
        .agg(F.min(struct("edit_distance", "label")).alias("best"))
        .select("name", "best.*")
    )


def generate_candidate_pairs(names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Generate candidate pairs that include each name's closest match.

    The number of candidates per name does not grow with ``known_names``. Names that differ only in
    a number share a blocking key. Such hot keys are subdivided by patterns of the masked text with
    up to two wildcards; two strings share a pattern if and only if they are within that many edits.
    All known names with the same pattern are equally good matches, so only the lowest label is kept.
    """
    zero_delta = lit(0)
    index = _with_masked_segment_pairs(known_names).select(
        "label",
        "known_name",
        *_build_blocking_key(col("known_name"), zero_delta, zero_delta),
    )
    probes = (
        _with_masked_segment_pairs(names)
        .withColumn("first_growth", explode(lit([-1, 0, 1])))
        .withColumn("second_growth", explode(lit([-1, 0, 1])))
        .select(
            "name",
            *_build_blocking_key(
                col("name"), col("first_growth"), col("second_growth")
            ),
        )
    )
    pattern_count = 2 * (F.max(F.length("blanked")) + 2) ** 2
    key_stats = index.groupBy("key").agg(
        (count("*") > pattern_count).alias("is_crowded")
    )
    hot_keys = materialize(key_stats.filter("is_crowded"))
    regular_pairs = probes.join(index.join(hot_keys, "key", "left_anti"), "key")

    pattern_keys = ["key", "pattern"]
    best_per_pattern = (
        _with_wildcard_patterns(index.join(hot_keys, "key", "left_semi"))
        .groupBy(pattern_keys)
        .agg(F.min(struct("label", "known_name")).alias("lowest"))
    )
    hot_key_pairs = _with_wildcard_patterns(
        probes.join(hot_keys, "key", "left_semi")
    ).join(best_per_pattern, pattern_keys)
    return regular_pairs.select("name", "label", "known_name").union(
        hot_key_pairs.select("name", "lowest.*")
    )


def _with_wildcard_patterns(df: DataFrame) -> DataFrame:
    """Explode into one hashed ``pattern`` per placement of two wildcards.

    Odd positions are characters, even positions are gaps, and -1 means the wildcard is unused.
    """
    masked_text = col("blanked")
    first_pos = col("one")
    second_pos = col("other")
    max_pos = 2 * F.length(masked_text)

    def substring_between(left_pos: Column, right_pos: Column) -> Column:
        start = ((left_pos + 1) / 2).cast("int")
        stop = (right_pos / 2).cast("int")
        return substring(masked_text, start + 1, stop - start)

    substrings = (
        substring_between(lit(0), first_pos),
        substring_between(first_pos, second_pos),
        substring_between(second_pos, max_pos),
    )
    return (
        df.withColumn("one", explode(sequence(lit(-1), max_pos)))
        .withColumn("other", explode(sequence(first_pos, max_pos)))
        .withColumn("pattern", xxhash64(first_pos < 0, second_pos < 0, *substrings))
    )


def _with_masked_segment_pairs(df: DataFrame) -> DataFrame:
    last_segment = lit(SEGMENTS - 1)
    return df.withColumn(
        "first", explode(sequence(lit(0), last_segment - 1))
    ).withColumn("second", explode(sequence(col("first") + 1, last_segment)))


def _build_blocking_key(
    name: Column, first_delta: Column, second_delta: Column
) -> tuple[Column, Column]:
    """Return ``key``, a hash of the unmasked text, and ``blanked``, the masked text.

    The deltas are the changes in length of the two masked segments.
    """
    first, second = col("first"), col("second")
    original_length = F.length(name) - first_delta - second_delta

    def segment_offset(segment: Column) -> Column:
        return floor(segment * original_length / SEGMENTS).cast("int")

    def extract_segments(
        start: Column, end: Column, shift: Column, length_delta: Column | int = 0
    ) -> Column:
        length = segment_offset(end) - segment_offset(start) + length_delta
        return substring(name, segment_offset(start) + shift + 1, length)

    key = xxhash64(
        original_length,
        first,
        second,
        extract_segments(lit(0), first, lit(0)),
        extract_segments(first + 1, second, first_delta),
        extract_segments(second + 1, lit(SEGMENTS), first_delta + second_delta),
    )
    masked_text = concat(
        extract_segments(first, first + 1, lit(0), first_delta),
        when(
            segment_offset(second) > segment_offset(first + 1), SEGMENT_SEPARATOR
        ).otherwise(""),
        extract_segments(second, second + 1, first_delta, second_delta),
    )
    return key.alias("key"), masked_text.alias("blanked")
