"""Forecast each station's mean CO for the next hour, to warn before it exceeds the threshold.

A single linear model covers all stations. It is fitted on log-transformed values, so that low-CO
and high-CO stations share coefficients. Every feature uses only hours before the predicted hour.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
    zeroifnull,
)

from plumewatch.errors import logger
from plumewatch.functions.conditions import is_on_scale
from plumewatch.functions.times import (
    HOUR_MS,
    midnight_ms,
    period_start,
    utc_hour_of_day,
)
from plumewatch.models.linear import linear_score
from plumewatch.storage.scratch import materialize
from plumewatch.thresholds import FULL_SCALE_CO, HIGH_CO

# Added before the log transform, so that changes between values near 0 do not dominate the fit.
LOG_OFFSET = 10
RIDGE_PENALTY = 1e-4


def forecast_next_hour(
    readings: DataFrame, since: date, threshold: float = HIGH_CO
) -> DataFrame:
    """Train on hours before ``since`` and forecast each later hour whose previous hour has data.

    If CO never changes in the training data, log a warning and predict the previous hour's value.
    """
    hourly_df = materialize(_build_hourly_features(readings))
    is_train = col("hour_ms") < midnight_ms(since)
    train_df = hourly_df.filter(is_train).select(
        array_to_vector("features").alias("features"), "label"
    )
    if train_df.filter(col("label") != 0).isEmpty():
        logger.warning(
            "There is nothing to learn from before %s; repeating the last hour.", since
        )
        log_delta = lit(0.0)
    else:
        model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(train_df)
        log_delta = linear_score(model, col("features"))
    forecast = exp(col("previous") + log_delta) - LOG_OFFSET
    predicted_co = greatest(least(forecast, lit(float(FULL_SCALE_CO))), lit(0.0))
    return hourly_df.filter(~is_train).select(
        "station",
        "hour_ms",
        "actual_co",
        predicted_co.alias("predicted_co"),
        (predicted_co > threshold).alias("warn"),
    )


def _log_transform(co: Column) -> Column:
    return log(co + LOG_OFFSET)


def _build_hourly_features(readings: DataFrame) -> DataFrame:
    """Build lagged ``features`` and a ``label`` holding the hour-over-hour change in log CO.

    The windows run over hourly aggregates, so even the busiest station has only one row per hour.
    """
    station_window = Window.partitionBy("station").orderBy("hour_ms")
    history_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    same_hour_window = history_window.partitionBy(
        "station", utc_hour_of_day(col("hour_ms"))
    )
    num_days = count("level").over(same_hour_window)
    # Hour-of-day offset from the historical mean, shrunk toward 0 when there are few days of data.
    seasonality = (F.sum("level").over(same_hour_window) - num_days * col("usual")) / (
        num_days + 1
    )

    def lag(column: str, offset: int = 1) -> Column:
        return F.lag(column, offset).over(station_window)

    features = array(
        lag("closing_level") - lag("level"),
        zeroifnull(lag("level") - lag("level", 2)),
        col("usual") - lag("level"),
        "cycle",
        lag("cycle"),
    )
    return (
        readings.filter(is_on_scale())
        .groupBy("station", period_start(col("ts_ms"), HOUR_MS).alias("hour_ms"))
        .agg(
            avg("co").alias("actual_co"),
            _log_transform(avg("co")).alias("level"),
            _log_transform(F.max(struct("ts_ms", "reading_id", "co"))["co"]).alias(
                "closing_level"
            ),
        )
        .withColumn("usual", avg("level").over(history_window))
        .withColumn("cycle", zeroifnull(seasonality))
        .select(
            "station",
            "hour_ms",
            "actual_co",
            lag("hour_ms").alias("previous_ms"),
            lag("level").alias("previous"),
            (col("level") - lag("level")).alias("label"),
            features.alias("features"),
        )
        .filter(col("previous_ms") == col("hour_ms") - HOUR_MS)
    )
