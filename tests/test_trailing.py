"""Trailing windows stay exact and keep partitions small as a table grows."""

import pytest

from plumewatch.analytics.exposure import compute_rolling_mean
from plumewatch.functions.times import HOUR_MS
from plumewatch.sizing import SORT_ROWS_SETTING
from tests.compare import max_partition_size, collect_sorted_rows
from tests.inputs import make_reading


@pytest.mark.parametrize("dense_rows", [0, 1000])
def test_rolling_mean_keeps_partitions_small_with_many_stations(
    frame, configure, small_slices, dense_rows
):
    configure("spark.sql.shuffle.partitions", 1)
    configure(SORT_ROWS_SETTING, 150)
    hourly_readings = [
        make_reading(n, 60.0, n % 10 * HOUR_MS, station=f"Site {n // 10}")
        for n in range(2000)
    ]
    dense_readings = [make_reading(2000 + n, 60.0, n) for n in range(dense_rows)]
    means_df = compute_rolling_mean(frame("readings", hourly_readings + dense_readings))
    assert max_partition_size(means_df) < 400
    expected_counts = [min(n % 10 + 1, 8) for n in range(2000)] + [
        n + 1 for n in range(dense_rows)
    ]
    assert collect_sorted_rows(means_df, "reading_id", "window_count") == list(
        enumerate(expected_counts)
    )
