"""Text exports of analyser observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from plumewatch.functions.messages import (
    OBSERVATION_TEMPLATE,
    POLLUTION_ALERT_TEMPLATE,
    render,
    to_single_line,
)
from plumewatch.operators.feeds import observations_as_events
from plumewatch.operators.parsing import replace_malformed_with_default
from plumewatch.operators.patterns import low_co, build_text_alerts
from plumewatch.thresholds import LOW_CO_FILES


def format_observations(observations: DataFrame) -> DataFrame:
    """Return each observation with its rendered text. Rows with a null get the default record."""
    is_incomplete = isnull("station") | isnull("co") | isnull("ts_ms")
    return replace_malformed_with_default(
        observations_as_events(observations), is_incomplete
    ).select(
        col("station").alias("station_id"),
        col("co").alias("carbon_monoxide"),
        col("ts_ms").alias("time_interval"),
        render(OBSERVATION_TEMPLATE).alias("rendered"),
    )


def build_observation_alerts(
    observations: DataFrame, threshold: float = LOW_CO_FILES
) -> DataFrame:
    """Build a one-line alert per low-CO observation with a non-null (possibly empty) station."""
    events = observations_as_events(observations).filter(isnotnull("station"))
    alerts = build_text_alerts(
        low_co(threshold).match(events), POLLUTION_ALERT_TEMPLATE
    )
    return alerts.withColumn("alert", to_single_line(col("alert")))
