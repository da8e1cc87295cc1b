"""Queries for threshold filtering, pattern matching and alert generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumewatch.analytics.exports import build_observation_alerts, format_observations
from plumewatch.functions.conditions import co_above, co_below, is_usable
from plumewatch.functions.messages import (
    HIGH_CO_ALERT_TEMPLATE,
    LOW_CO_ALERT_TEMPLATE,
    POLLUTION_ALERT_TEMPLATE,
    render,
)
from plumewatch.operators import patterns
from plumewatch.operators.feeds import observations_as_events
from plumewatch.operators.patterns import (
    high_co,
    low_co,
    stage_event,
    build_text_alerts,
    build_typed_alerts,
)
from plumewatch.operators.rules import build_notifications
from plumewatch.plans import sql
from plumewatch.sources.tables import read_table, read_tables, stream_table
from plumewatch.storage.scratch import create_scratch_folder
from plumewatch.storage.sinks import reconcile_alerts, write_alerts
from plumewatch.streaming import processing_time
from plumewatch.thresholds import (
    HIGH_CO,
    LOW_CO,
    LOW_CO_FILES,
    LOW_CO_FOLDERS,
    LOW_CO_TREE,
)

_EVENT = "{'station': station, 'co': co, 'ts_ms': ts_ms}"
_ANALYSER_EVENTS = """(SELECT station_id AS station, carbon_monoxide AS co, time_interval AS ts_ms
    FROM observations)"""


def _read_analyser_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return observations_as_events(read_table(spark, sf_dir, "observations"))


def filter_below(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings with CO below 55."""
    return read_table(spark, sf_dir, "readings").filter(co_below(LOW_CO))


FILTER_BELOW_SQL = "SELECT * FROM readings WHERE co < 55 AND NOT isnan(co)"


def filter_above(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings with CO above 50, excluding NaN."""
    return read_table(spark, sf_dir, "readings").filter(co_above(HIGH_CO))


FILTER_ABOVE_SQL = "SELECT * FROM readings WHERE co > 50 AND NOT isnan(co)"


def filter_valid_station(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings with CO above 50 and a non-empty station."""
    return read_table(spark, sf_dir, "readings").filter(high_co(HIGH_CO).condition)


FILTER_VALID_STATION_SQL = f"{FILTER_ABOVE_SQL} AND station <> ''"


def pattern_single_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match readings with CO below 55, returning each match with its array of stage events."""
    matches = low_co(LOW_CO).match(
        read_table(spark, sf_dir, "readings"), keep=["reading_id"]
    )
    return matches.withColumn("first_co", stage_event()["co"])


PATTERN_SINGLE_STAGE_SQL = f"""
SELECT reading_id, 'first' AS stage_name, [{_EVENT}] AS stage_events, co AS first_co
FROM ({FILTER_BELOW_SQL})
"""


def match_keyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match analyser events with CO below 100, keyed by station."""
    return low_co(LOW_CO_FILES).match(
        _read_analyser_events(spark, sf_dir), keep=["station"]
    )


MATCH_KEYED_SQL = f"""
SELECT station, 'first' AS stage_name, [{_EVENT}] AS stage_events
FROM {_ANALYSER_EVENTS} WHERE co < 100
"""


def match_global(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match all readings with CO below 200 after dropping the station column."""
    events = read_table(spark, sf_dir, "readings").drop("station")
    return low_co(LOW_CO_TREE).match(events, keep=["reading_id"])


MATCH_GLOBAL_SQL = """
SELECT reading_id, 'first' AS stage_name, [{'co': co, 'ts_ms': ts_ms}] AS stage_events
FROM readings WHERE co < 200 AND NOT isnan(co)
"""


def match_event_access(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the first event of each high-CO match into columns."""
    matches = high_co(HIGH_CO).match(
        read_table(spark, sf_dir, "readings"), keep=["reading_id"]
    )
    return matches.withColumn("event", stage_event(0)).select(
        "reading_id", "stage_name", "event.*"
    )


MATCH_EVENT_ACCESS_SQL = f"""
SELECT reading_id, 'start' AS stage_name, station, co, ts_ms FROM ({FILTER_VALID_STATION_SQL})
"""


def select_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exactly one alert per keyed match, with null text if the station is null."""
    alert = render(POLLUTION_ALERT_TEMPLATE, co=stage_event()["co"])
    return patterns.select_matches(match_keyed(spark, sf_dir), alert=alert)


SELECT_MATCHES_SQL = f"""
SELECT station, 'Pollution Alert: ' || station || ', carbon: ' || co AS alert
FROM {_ANALYSER_EVENTS} WHERE co < 100
"""


def process_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one notification per rule match for each of the rule's channels."""
    return build_notifications(*read_tables(spark, sf_dir, "readings", "alert_rules"))


PROCESS_MATCHES_SQL = f"""
SELECT DISTINCT reading_id, rule_id, channel, stage_name, station, co
FROM {sql.USABLE_READINGS} JOIN (SELECT *, unnest(channels) AS channel FROM alert_rules)
    ON {sql.RULE_MATCHES} AND channel IS NOT NULL
"""


def typed_alert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a typed alert per analyser event with CO below 120, using the CO value as its ID."""
    return build_typed_alerts(
        low_co(LOW_CO_FOLDERS).match(_read_analyser_events(spark, sf_dir))
    )


TYPED_ALERT_SQL = f"""
SELECT station, ts_ms, co::BIGINT AS alert_id FROM {_ANALYSER_EVENTS} WHERE co < 120
"""


def format_alert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format an alert for each usable reading with CO below 55, using six decimal places."""
    readings = read_table(spark, sf_dir, "readings").filter(is_usable())
    return build_text_alerts(
        low_co(LOW_CO).match(readings, keep=["reading_id"]), LOW_CO_ALERT_TEMPLATE
    )


FORMAT_ALERT_SQL = f"""
SELECT reading_id, station, co, ts_ms,
    printf('Low CO Alert: %f, Station Name: %s', co, station) AS alert
FROM {sql.USABLE_READINGS} WHERE co < 55
"""


def concat_alert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the alert text for each analyser event with CO above 50."""
    return build_text_alerts(
        high_co(HIGH_CO).match(_read_analyser_events(spark, sf_dir)),
        HIGH_CO_ALERT_TEMPLATE,
    )


CONCAT_ALERT_SQL = f"""
SELECT *, 'Station alert - CO: ' || co || ', Name: ' || station AS alert
FROM {_ANALYSER_EVENTS} WHERE co > 50 AND station <> ''
"""


def render_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each observation as a string."""
    return format_observations(read_table(spark, sf_dir, "observations"))


RENDER_RECORD_SQL = """
SELECT *, 'Observation{id =' || station_id || ', carbonmonoxide=''' || carbon_monoxide
    || ''', time interval=' || time_interval || '}' AS rendered
FROM (
    SELECT * FROM observations WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT '', 0, 0 FROM observations
    WHERE station_id IS NULL OR carbon_monoxide IS NULL OR time_interval IS NULL)
"""


def sink_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write analyser alerts to the text and table sinks and reconcile the counts per message."""
    alerts = build_observation_alerts(read_table(spark, sf_dir, "observations"))
    return reconcile_alerts(write_alerts(alerts, create_scratch_folder(spark)))


SINK_ALERTS_SQL = rf"""
SELECT regexp_replace(alert, '[\r\n]', ' ', 'g') AS alert,
    count(*) AS text_copies, count(*) AS table_copies
FROM ({SELECT_MATCHES_SQL}) WHERE station IS NOT NULL GROUP BY 1
"""


def match_processing_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match streamed readings with CO below 120 in processing time, ignoring event time."""
    output_dir = create_scratch_folder(spark)
    readings = stream_table(spark, sf_dir, "readings")
    query = processing_time.start_matching(
        readings, low_co(LOW_CO_FOLDERS), output_dir, ["reading_id"]
    )
    query.awaitTermination()
    return spark.read.parquet(output_dir)


MATCH_PROCESSING_TIME_SQL = """
SELECT reading_id, station, co, ts_ms FROM readings WHERE co < 120 AND NOT isnan(co)
"""


def match_many_streams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the same high-CO pattern to the sensor and analyser streams as separate queries."""
    output_dir = create_scratch_folder(spark)
    streams = {
        "sensor": stream_table(spark, sf_dir, "readings"),
        "analyser": observations_as_events(stream_table(spark, sf_dir, "observations")),
    }
    for query in processing_time.start_many(
        streams, high_co(HIGH_CO), output_dir
    ).values():
        query.awaitTermination()
    return processing_time.read_matches(spark, output_dir, list(streams))


MATCH_MANY_STREAMS_SQL = f"""
SELECT 'sensor' AS origin, station, co, ts_ms FROM ({FILTER_VALID_STATION_SQL})
UNION ALL
SELECT 'analyser', * FROM {_ANALYSER_EVENTS} WHERE co > 50 AND station <> ''
"""
