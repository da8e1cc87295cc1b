"""Fit each sensor's gain and offset against its station's reference analyser."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_intercept, regr_slope, sqrt

from plumewatch.functions.conditions import is_on_scale
from plumewatch.functions.times import HOUR_MS, period_index
from plumewatch.operators.feeds import observations_as_events

# The range of a sensor's hourly means must exceed this for a slope to be estimated.
MIN_RANGE = 0.001


def calibrate(
    readings: DataFrame, observations: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Regress the analyser's hourly means on each sensor's and return the OLS fit and its RMSE."""
    hour = period_index(col("ts_ms"), HOUR_MS).alias("hour")
    sensor_keys = ["sensor_id", "station"]
    sensor_means = (
        readings.filter(is_on_scale())
        .groupBy(*sensor_keys, hour)
        .agg(avg("co").alias("x"))
    )
    reference_means = (
        observations_as_events(observations)
        .filter(is_on_scale())
        .groupBy("station", hour)
        .agg(avg("co").alias("y"))
    )
    # Compute residuals directly: deriving the error from variances loses precision on close fits.
    sensor_window = Window.partitionBy(*sensor_keys)
    coefficients = {
        "slope": regr_slope("y", "x").over(sensor_window),
        "intercept": regr_intercept("y", "x").over(sensor_window),
    }
    residual = col("y") - (col("slope") * col("x") + col("intercept"))
    return (
        sensor_means.join(reference_means, ["station", "hour"])
        .withColumns(coefficients)
        .groupBy(*sensor_keys, *coefficients)
        .agg(
            count("*").alias("hour_count"),
            sqrt(avg(residual * residual)).alias("rmse"),
            (F.max("x") - F.min("x")).alias("x_range"),
        )
        .filter((col("hour_count") >= min_hours) & (col("x_range") > MIN_RANGE))
        .select(*sensor_keys, "hour_count", *coefficients, "rmse")
    )
