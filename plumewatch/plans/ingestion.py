"""Ingestion queries that parse raw text into typed readings, tag them and union the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, lit, nullif, posexplode, when

from plumewatch.functions import fields
from plumewatch.functions.conditions import is_finite
from plumewatch.operators import parsing
from plumewatch.operators.feeds import (
    union_instrument_events,
    tag_feeds,
    union_all,
    filter_by_layout,
)
from plumewatch.operators.lines import explode_lines, number_lines
from plumewatch.operators.parsing import LAYOUTS, is_malformed, parse_lines
from plumewatch.plans import sql
from plumewatch.sources.tables import read_table, read_tables

_READING = ("feed_id", "byte_offset", "station", "co", "ts_ms")


def _read_tagged_feed_lines(
    spark: SparkSession, sf_dir: str, layout: str | None = None
) -> DataFrame:
    feeds, lines = read_tables(spark, sf_dir, "feeds", "feed_lines")
    return tag_feeds(lines, filter_by_layout(feeds, layout))


def scan_text_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each dropped file into numbered lines. Use ``read_lines`` for a real folder."""
    lines = explode_lines(read_table(spark, sf_dir, "dropped_files"))
    return lines.select("drop_id", "line_no", "raw_line")


SCAN_TEXT_ONCE_SQL = (
    f"SELECT drop_id, line_no, raw_line FROM {sql.explode_file_lines('dropped_files')}"
)


def arrival_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number the lines of each file in byte offset order."""
    lines = number_lines(read_table(spark, sf_dir, "feed_lines"))
    return lines.select("file_id", "byte_offset", "line_no", "raw_line")


ARRIVAL_ORDER_SQL = """
SELECT file_id, byte_offset,
    row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) AS line_no, raw_line
FROM feed_lines
"""


def tag_station(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag each line with its feed's station, keeping only feeds with a known layout."""
    return _read_tagged_feed_lines(spark, sf_dir).select(
        "feed_id", "byte_offset", "station", "raw_line"
    )


TAG_STATION_SQL = (
    f"SELECT feed_id, byte_offset, station, raw_line FROM {sql.FEED_LINES}"
)


def split_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each line into zero-indexed fields, dropping trailing empty fields."""
    trimmed_line = nullif(fields.strip_trailing_delimiters(col("raw_line")), lit(""))
    return read_table(spark, sf_dir, "feed_lines").select(
        "file_id",
        "byte_offset",
        posexplode(fields.split_fields(trimmed_line)).alias("field_no", "field_text"),
    )


SPLIT_FIELDS_SQL = """
SELECT file_id, byte_offset, (generate_subscripts(fields, 1) - 1)::INT AS field_no,
    unnest(fields) AS field_text
FROM (SELECT *, string_split(nullif(rtrim(raw_line, ','), ''), ',') AS fields FROM feed_lines)
"""


def cast_integers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each field as a 32-bit and a 64-bit integer, returning null on failure."""
    field_text = col("field_text")
    return split_fields(spark, sf_dir).withColumns(
        {
            "as_int": fields.parse_integer(field_text, "int"),
            "as_bigint": fields.parse_integer(field_text),
        }
    )


CAST_INTEGERS_SQL = f"""
SELECT *, {sql.parse_integer("field_text", "INT")} AS as_int, {sql.parse_integer("field_text")} AS as_bigint
FROM ({SPLIT_FIELDS_SQL})
"""


def cast_doubles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each field as a double, returning null on failure."""
    as_double = fields.parse_decimal(col("field_text"))
    return split_fields(spark, sf_dir).withColumn("as_double", as_double)


CAST_DOUBLES_SQL = (
    f"SELECT *, {sql.parse_double('field_text')} AS as_double FROM ({SPLIT_FIELDS_SQL})"
)


def parse_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each line using its feed's layout, recording any failure in ``error_kind``."""
    return parse_lines(_read_tagged_feed_lines(spark, sf_dir)).select(
        *_READING, "error_kind"
    )


PARSE_READINGS_SQL = f"""
SELECT feed_id, byte_offset, station, if(is_valid, co, NULL) AS co,
    if(is_valid, ts_ms, NULL) AS ts_ms,
    CASE WHEN {sql.IS_SHORT} THEN 'too_few_fields' WHEN t.co IS NULL THEN 'bad_co'
        WHEN t.ts_ms IS NULL THEN 'bad_time' END AS error_kind
FROM {sql.typed_feed_lines()} t
"""


def parse_decimal_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse feed lines with CO as a double and classify each as finite, NaN, infinite or bad."""
    is_finite_co = is_finite(col("co"))
    value_kind = (
        when(is_malformed(), "bad")
        .when(is_finite_co, "finite")
        .when(isnan("co"), "nan")
        .otherwise("infinite")
    )
    return parse_lines(_read_tagged_feed_lines(spark, sf_dir), co_type="double").select(
        "feed_id",
        "byte_offset",
        value_kind.alias("value_kind"),
        when(is_finite_co, col("co")).alias("co"),
        "ts_ms",
    )


PARSE_DECIMAL_READINGS_SQL = f"""
SELECT feed_id, byte_offset,
    CASE WHEN NOT is_valid THEN 'bad' WHEN isnan(t.co) THEN 'nan'
        WHEN isinf(t.co) THEN 'infinite' ELSE 'finite' END AS value_kind,
    if(is_valid AND isfinite(co), co, NULL) AS co, if(is_valid, ts_ms, NULL) AS ts_ms
FROM {sql.typed_feed_lines("DOUBLE")} t
"""


def scrub_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove stray markers and whitespace, then parse and return the lines that changed."""
    lines = _read_tagged_feed_lines(spark, sf_dir)
    cleaned_lines = parsing.recover_by_scrubbing(
        lines, fields.STRAY_MARKER_OR_SPACE_PATTERN
    )
    return cleaned_lines.select("feed_id", "byte_offset", "clean_line", "co", "ts_ms")


_CLEAN_LINE = r"regexp_replace(raw_line, '//s|[ \t\n\v\f\r]', '', 'g')"
SCRUB_LINES_SQL = f"""
SELECT feed_id, byte_offset, {_CLEAN_LINE} AS clean_line, if(is_valid, co, NULL) AS co,
    if(is_valid, ts_ms, NULL) AS ts_ms
FROM {sql.typed_feed_lines(line=_CLEAN_LINE)} WHERE clean_line <> raw_line
"""


def drop_malformed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings from all feeds, dropping malformed lines."""
    return parsing.drop_malformed(parse_readings(spark, sf_dir))


DROP_MALFORMED_SQL = (
    f"SELECT {', '.join(_READING)} FROM {sql.typed_feed_lines()} WHERE is_valid"
)


def default_malformed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings from all feeds, replacing malformed lines with the default record."""
    return parsing.replace_malformed_with_default(parse_readings(spark, sf_dir)).select(
        *_READING
    )


DEFAULT_MALFORMED_SQL = f"""
SELECT feed_id, byte_offset, if(is_valid, station, '') AS station, if(is_valid, co, 0) AS co,
    if(is_valid, ts_ms, 0) AS ts_ms
FROM {sql.typed_feed_lines()}
"""


def union_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the events from the CO-first and time-first feeds, keeping duplicates."""
    parsed_by_layout = (
        parse_lines(_read_tagged_feed_lines(spark, sf_dir, name), layout)
        for name, layout in LAYOUTS.items()
    )
    return parsing.drop_malformed(union_all(*parsed_by_layout)).select(
        "station", "co", "ts_ms"
    )


UNION_FEEDS_SQL = (
    f"SELECT station, co, ts_ms FROM {sql.typed_feed_lines()} WHERE is_valid"
)


def connect_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union complete sensor and analyser events into a common schema, keeping duplicates."""
    return union_instrument_events(
        *read_tables(spark, sf_dir, "readings", "observations")
    )


CONNECT_FEEDS_SQL = """
SELECT 'sensor' AS origin, station, co, ts_ms FROM readings
WHERE station <> '' AND isfinite(co) AND ts_ms IS NOT NULL
UNION ALL
SELECT 'analyser', station_id, carbon_monoxide, time_interval FROM observations
WHERE station_id <> '' AND carbon_monoxide IS NOT NULL AND time_interval IS NOT NULL
"""
