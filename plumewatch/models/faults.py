"""Detect sensor faults per day with a logistic regression trained on inspection labels.

Each feature measures one failure mode and is 0 on a healthy day: stuck values, dropouts to zero,
excess noise, and upward drift relative to the sensor's own history.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
)

from plumewatch.functions.conditions import is_measurement
from plumewatch.functions.times import utc_date, utc_hour_of_day
from plumewatch.models.linear import linear_score
from plumewatch.operators.series import Series, agg_preceding, agg_following
from plumewatch.storage.scratch import materialize
from plumewatch.thresholds import FULL_SCALE_CO

SENSOR_DAY_KEYS = ["sensor_id", "day"]
EVENING_HOUR = 18
# Upper bound on the RMS second difference of log CO expected from natural variation.
NORMAL_ROUGHNESS = 0.35
RIDGE_PENALTY = 0.01


def score_inspections(
    readings: DataFrame, inspections: DataFrame, since: date
) -> DataFrame:
    """Train on inspections before ``since`` and return the later ones with a ``fault_score``.

    If the training data lacks either class, the score falls back to equal feature weights.
    """
    examples = materialize(
        inspections.withColumn("day", col("inspected_on")).join(
            build_fault_features(readings), SENSOR_DAY_KEYS
        )
    )
    is_training = col("inspected_on") < since
    training_data = examples.filter(is_training & isnotnull("faulty")).select(
        array_to_vector("symptoms").alias("features"),
        col("faulty").cast("double").alias("label"),
    )
    log_odds = aggregate("symptoms", lit(-1.0), lambda acc, x: acc + x)
    if training_data.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(training_data)
        log_odds = linear_score(model, col("symptoms"))
    score = 1 / (1 + exp(-log_odds))
    return examples.filter(~is_training).select(
        *inspections.columns, score.alias("fault_score")
    )


def build_fault_features(readings: DataFrame) -> DataFrame:
    """Build the ``symptoms`` feature array per sensor and day from readings up to that day."""
    co = col("co")
    prev_co = col("before.co")
    next_co = col("after.co")
    valid_co = when(co.between(0, FULL_SCALE_CO), co)
    reading_struct = when(co.isNotNull(), struct("ts_ms", "reading_id", "co"))
    measurements = readings.filter(is_measurement()).withColumns(
        {"day": utc_date(col("ts_ms")), "co": valid_co}
    )
    with_neighbours = Series(
        measurements, SENSOR_DAY_KEYS, ["ts_ms", "reading_id"]
    ).running(
        measurements,
        before=agg_preceding(F.max, reading_struct),
        after=agg_following(F.min, reading_struct),
    )

    def log_transform(value: Column) -> Column:
        return when(value > 0, log1p(value))

    second_diff = (
        log_transform(prev_co) - 2 * log_transform(co) + log_transform(next_co)
    )
    is_evening = utc_hour_of_day(col("ts_ms")) >= EVENING_HOUR
    daily_stats = with_neighbours.groupBy(*SENSOR_DAY_KEYS).agg(
        avg(((co == prev_co) & (co == next_co)).cast("int")).alias("stuck_share"),
        avg((co == 0).cast("int")).alias("zero_share"),
        sqrt(avg(second_diff * second_diff)).alias("roughness"),
        avg(log_transform(co)).alias("mean_level"),
        F.min(when(is_evening, log_transform(co))).alias("evening_floor"),
    )
    history_window = (
        Window.partitionBy("sensor_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    features = (
        sqrt("stuck_share"),
        sqrt("zero_share"),
        log(col("roughness") / NORMAL_ROUGHNESS),
        col("mean_level") - avg("mean_level").over(history_window),
        col("evening_floor") - avg("evening_floor").over(history_window),
    )
    clamped_features = (greatest(feature, lit(0.0)) for feature in features)
    return daily_stats.select(
        *SENSOR_DAY_KEYS, array(*clamped_features).alias("symptoms")
    )
