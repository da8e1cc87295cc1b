"""Running aggregates are exact regardless of how a series is sliced, and slices stay small."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from plumewatch.analytics.lookups import join_nearest_observations
from plumewatch.operators.series import (
    Series,
    agg_preceding,
    agg_following,
    series_row_number,
    agg_cumulative,
)
from plumewatch.sizing import SLICE_ROWS_SETTING, SORT_ROWS_SETTING
from tests.compare import max_partition_size, collect_sorted_rows
from tests.inputs import make_reading

SCHEMA = "key string, time bigint, id bigint, value bigint"


@pytest.fixture(scope="module")
def skewed_rows():
    """Generate skewed rows: a third have a hot key, a third a null key, and half share a time."""
    rng = random.Random(0)
    return [
        (
            rng.choice(["busy", None, f"quiet {rng.randrange(80)}"]),
            rng.choice([0, 0, None, rng.randrange(-50, 50)]),
            row_id,
            rng.choice([None, rng.randrange(-1000, 1000)]),
        )
        for row_id in rng.sample(range(3000), 3000)
    ]


def compute_expected_rows(rows, keyed):
    groups = defaultdict(list)
    for key, _, row_id, value in sorted(
        rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])
    ):
        groups[key if keyed else None].append((row_id, value))
    for group in groups.values():
        for index, (row_id, value) in enumerate(group):
            preceding = [v for _, v in group[:index] if v is not None]
            following = [v for _, v in group[index + 1 :] if v is not None]
            total = (
                sum(preceding) + (value or 0)
                if preceding or value is not None
                else None
            )
            yield row_id, index + 1, max(preceding, default=None), total, min(
                following, default=None
            )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("slice_rows", [1, 10_000])
def test_running_aggregates_match_brute_force(
    frame, configure, skewed_rows, keys, slice_rows
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    df = frame(SCHEMA, skewed_rows)
    value_col = col("value")
    series = Series(df, keys, ["time", "id"])
    aggregates = {
        "place": series_row_number(),
        "highest": agg_preceding(F.max, value_col),
        "total": agg_cumulative(F.sum, value_col),
        "lowest": agg_following(F.min, value_col),
    }
    assert series.has_cuts == (slice_rows == 1 or not keys)
    result = collect_sorted_rows(series.running(df, **aggregates), "id", *aggregates)
    assert result == sorted(compute_expected_rows(skewed_rows, keyed=bool(keys)))


def test_skewed_keys_and_times_are_split_into_small_slices(
    frame, small_slices, skewed_rows
):
    df = frame(SCHEMA, skewed_rows)
    series = Series(df, ["key"], ["time", "id"])
    sizes_df = series.sliced(df).groupBy("key", series.slice_column).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 0.06 * len(skewed_rows)


def test_precomputed_sizes_produce_same_slices(frame, small_slices, skewed_rows):
    df = frame(SCHEMA, skewed_rows)
    sizes_df = df.groupBy("key", "time").agg(count("*").alias("row_count"))
    baseline, precomputed = (
        Series(df, ["key"], ["time", "id"], sizes=sizes) for sizes in (None, sizes_df)
    )
    slices = [
        collect_sorted_rows(series.sliced(df), "id", series.slice_column)
        for series in (baseline, precomputed)
    ]
    assert (
        precomputed.has_cuts
        and precomputed.row_count == len(skewed_rows)
        and slices[0] == slices[1]
    )


def test_row_numbers_are_correct_with_1000_slice_boundaries_per_key(
    frame, configure, skewed_rows
):
    configure(SLICE_ROWS_SETTING, 1)
    configure("spark.sql.shuffle.partitions", 1000)
    df = frame(SCHEMA, skewed_rows)
    numbered_df = Series(df, ["key"], ["time", "id"]).running(
        df, place=series_row_number()
    )
    expected = [row[:2] for row in compute_expected_rows(skewed_rows, keyed=True)]
    assert collect_sorted_rows(
        numbered_df.filter("place > 0"), "id", "place"
    ) == sorted(expected)


@pytest.mark.parametrize("slice_rows", [1, 10_000])
def test_sorted_output_is_in_key_order(frame, configure, skewed_rows, slice_rows):
    configure(SLICE_ROWS_SETTING, slice_rows)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = frame(SCHEMA, skewed_rows).fillna({"key": ""})
    series = Series(df, ["key"], ["time", "id"], sorted_output=True)
    numbered_rows = (
        series.running(df, place=series_row_number()).select("key", "place").collect()
    )
    assert numbered_rows == sorted(numbered_rows)


@pytest.mark.parametrize("sorted_output", [False, True])
def test_sort_partitions_stay_small_with_low_shuffle_partition_setting(
    frame, configure, small_slices, skewed_rows, sorted_output
):
    configure("spark.sql.shuffle.partitions", 1)
    configure(SORT_ROWS_SETTING, 150)
    df = frame(SCHEMA, skewed_rows)
    numbered_df = Series(df, ["key"], ["time", "id"], sorted_output).running(
        df, place=series_row_number()
    )
    assert max_partition_size(numbered_df) < 500
    expected = [row[:2] for row in compute_expected_rows(skewed_rows, keyed=True)]
    assert collect_sorted_rows(numbered_df, "id", "place") == sorted(expected)


def test_nearest_observation_join_keeps_partitions_small(
    frame, configure, small_slices
):
    configure("spark.sql.shuffle.partitions", 1)
    configure(SORT_ROWS_SETTING, 200)
    readings_df = frame(
        "readings", [make_reading(n, 60.0, 10 * n) for n in range(2000)]
    )
    observations_df = frame(
        "observations", [("Quay", n, 10 * n + 4) for n in range(2000)]
    )
    joined_df = join_nearest_observations(readings_df, observations_df)
    assert max_partition_size(joined_df) < 400
    assert collect_sorted_rows(joined_df, "reading_id", "observed_co") == [
        (n, n) for n in range(2000)
    ]
