"""Filter predicates for readings. Null and NaN values never match."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, when

from plumewatch.functions.times import is_valid_event_time
from plumewatch.thresholds import FULL_SCALE_CO


def co_below(threshold: float | Column) -> Column:
    """Check that CO is strictly below the threshold."""
    return col("co") < threshold


def co_above(threshold: float | Column) -> Column:
    """Check that CO is strictly above the threshold, excluding NaN, which Spark sorts highest."""
    return (col("co") > threshold) & ~isnan("co")


def is_finite(value: Column) -> Column:
    """Check that a value is finite, using a range to allow Parquet predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def has_station() -> Column:
    """Check that the station name is non-empty, which excludes default records."""
    return col("station") != ""


def is_measurement() -> Column:
    """Check that the reading has a finite CO value and a valid event time."""
    return is_finite(col("co")) & is_valid_event_time(col("ts_ms"))


def is_usable() -> Column:
    """Check that the reading is a valid measurement with a station name."""
    return has_station() & is_measurement()


def is_on_scale() -> Column:
    """Check that the reading is usable and within instrument range, as model training requires."""
    return is_usable() & col("co").between(0, FULL_SCALE_CO)


def unusable_reason() -> Column:
    """Return the reason code for the first failed check, or null if the reading is usable."""

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return (
        when(is_false_or_null(has_station()), "no_station")
        .when(is_false_or_null(is_finite(col("co"))), "bad_co")
        .when(is_false_or_null(is_valid_event_time(col("ts_ms"))), "bad_time")
    )
