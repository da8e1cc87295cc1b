"""Alert summaries: area rollups, daily station rankings and samples for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    ifnull,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from plumewatch.functions.conditions import co_above, co_below, is_usable
from plumewatch.functions.times import explode_day_and_all, utc_date, utc_hour_of_day
from plumewatch.thresholds import HIGH_CO, LOW_CO


def roll_up_by_area(
    readings: DataFrame,
    stations: DataFrame,
    low_threshold: float = LOW_CO,
    high_threshold: float = HIGH_CO,
) -> DataFrame:
    """Count readings and alerts by station, district and network, per day and for 'all' days.

    Readings are pre-aggregated to daily counts before the shuffle. With one row per station and
    period, a plain count then gives the number of distinct stations.
    """
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("reading_count", "low_alerts", "high_alerts")
    ]
    areas = {"station": col("station"), "district": col("district"), "network": lit("")}
    area_structs = (
        struct(lit(kind).alias("area_kind"), ifnull(name, lit("")).alias("area"))
        for kind, name in areas.items()
    )
    return (
        readings.filter(is_usable())
        .groupBy("station", utc_date(col("ts_ms")).alias("day"))
        .agg(
            count("*").alias("reading_count"),
            count_if(co_below(low_threshold)).alias("low_alerts"),
            count_if(co_above(high_threshold)).alias("high_alerts"),
        )
        .withColumn("period_name", explode_day_and_all(col("day")))
        .groupBy("station", "period_name")
        .agg(*sum_exprs)
        .join(stations, "station", "left")
        .select("*", inline(array(*area_structs)))
        .groupBy("area_kind", "area", "period_name")
        .agg(*sum_exprs, count_if(col("high_alerts") > 0).alias("high_stations"))
    )


def rank_top_stations(
    readings: DataFrame, threshold: float = HIGH_CO, top_n: int = 10
) -> DataFrame:
    """Return each day's top stations by clock hours with high CO, then by peak CO, then by name."""
    hour_bit = call_function("shiftleft", lit(1), utc_hour_of_day(col("ts_ms")))
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("alert_hours"), desc("peak_co"), "station"
    )
    # Spark pushes the rank_no limit down to each task, so no single task sorts a whole day.
    return (
        readings.filter(is_usable() & co_above(threshold))
        .groupBy(utc_date(col("ts_ms")).alias("event_date"), "station")
        .agg(
            bit_count(bit_or(hour_bit)).alias("alert_hours"),
            F.max("co").alias("peak_co"),
        )
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("event_date", "rank_no", "station", "alert_hours", "peak_co")
    )


def sample_alerts_for_review(
    readings: DataFrame,
    threshold: float = HIGH_CO,
    sample_size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` high-CO alerts per station.

    Sampling uses a hash of ``reading_id``, so it is deterministic regardless of partitioning. Each
    task shuffles only its first ``sample_size`` rows per station.
    """
    alerts = readings.filter(is_usable() & co_above(threshold))
    sample_window = Window.partitionBy("station").orderBy("ticket", "reading_id")
    alert_counts = alerts.groupBy("station").agg(count("*").alias("station_alerts"))
    return (
        alerts.withColumn("ticket", xxhash64(lit(seed), "reading_id"))
        .withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= sample_size)
        .join(alert_counts, "station")
        .select("reading_id", "station", "ts_ms", "co", "station_alerts")
    )
