"""Rule match reports: counts per station and day, and mergeable daily summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
    struct,
    when,
)

from plumewatch.functions.conditions import is_usable
from plumewatch.functions.times import explode_day_and_all, utc_date
from plumewatch.operators.rules import RuleSet, matches_rule
from plumewatch.storage.output import OutputFolder

RULE_DAYS_TABLE = "rule_days"
# 2^14 buckets estimate a count with a standard error of 0.8 percent, in at most 16 KB.
HLL_LG_CONFIG_K = 14


def _join_bands_to_rules(
    readings: DataFrame, rules: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Pre-aggregate by station, day and threshold band to limit fan-out, then join to the rules."""
    rule_set = RuleSet(rules)
    bands = (
        readings.filter(is_usable())
        .withColumns({"event_date": utc_date(col("ts_ms")), "band": rule_set.band()})
        .groupBy("station", "event_date", "band")
        .agg(count("*").alias("readings"), F.min("co").alias("co"), *extra_aggs)
    )
    return rule_set.beside(bands)


def count_daily_matches(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return counts, the worst CO and its earliest timestamp per matched rule, station and day."""

    def min_reading_by(sort_key: Column) -> Column:
        return F.min(struct(sort_key.alias("rank"), "ts_ms", "co"))

    extremes = (
        min_reading_by(col("co")).alias("lowest"),
        min_reading_by(-col("co")).alias("highest"),
    )
    worst_reading = when(col("comparison") == "<", col("lowest")).otherwise(
        col("highest")
    )
    return (
        _join_bands_to_rules(readings, rules, *extremes)
        .groupBy("rule_id", "station", "event_date")
        .agg(
            F.sum(when(matches_rule(), col("readings"))).alias("match_count"),
            F.sum("readings").alias("reading_count"),
            min_by(worst_reading["co"], worst_reading["rank"]).alias("worst_co"),
            min_by(worst_reading["ts_ms"], worst_reading["rank"]).alias("worst_ts_ms"),
        )
        .filter(col("match_count") > 0)
    )


def store_daily_sketches(
    readings: DataFrame, rules: DataFrame, out: str
) -> OutputFolder:
    """Store the match count and a HyperLogLog sketch of the stations per rule and day.

    Days in the input are overwritten, so pass all of their readings. Other days are preserved.
    """
    summaries = (
        _join_bands_to_rules(readings, rules)
        .filter(matches_rule())
        .groupBy("rule_id", "event_date")
        .agg(
            F.sum("readings").alias("match_count"),
            hll_sketch_agg("station", HLL_LG_CONFIG_K).alias("stations"),
        )
    )
    output = OutputFolder(readings.sparkSession, out)
    if output.has_table(RULE_DAYS_TABLE):
        input_dates = readings.filter(is_usable()).select(
            utc_date(col("ts_ms")).alias("event_date")
        )
        unchanged_summaries = output.read(RULE_DAYS_TABLE).join(
            input_dates.distinct(), "event_date", "left_anti"
        )
        summaries = summaries.unionByName(unchanged_summaries)
    with output.commit() as commit:
        commit.replace(RULE_DAYS_TABLE, summaries)
    return output


def estimate_alerting_stations(
    output: OutputFolder, first: date = date(1970, 1, 1), last: date = date.max
) -> DataFrame:
    """Count matches and estimate distinct stations per rule, daily and for 'all' days in range."""
    return (
        output.read(RULE_DAYS_TABLE)
        .filter(col("event_date").between(first, last))
        .withColumn("period_name", explode_day_and_all(col("event_date")))
        .groupBy("rule_id", "period_name")
        .agg(
            F.sum("match_count").alias("match_count"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("station_estimate"),
        )
    )
