"""Check physical plans for the properties needed to scale to large tables."""

import pytest

from plumewatch.plans import audits, event_time, ingestion, jobs, matching, reports


@pytest.fixture
def plan_of(spark, awkward_tables, capsys):
    def explain(query):
        query(spark, awkward_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        ingestion.scan_text_once,
        ingestion.connect_feeds,
        matching.match_keyed,
        matching.pattern_single_stage,
        matching.process_matches,
        matching.render_record,
    ],
)
def test_matching_requires_no_exchange(plan_of, query):
    assert "Exchange" not in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [
        audits.frequent_reject_shapes,
        audits.station_name_repair,
        event_time.alert_release_delay,
        event_time.lateness_sweep,
        event_time.merged_watermark,
        jobs.feed_line_counts,
        reports.nearest_observation,
        reports.neighbour_confirmed_alerts,
        reports.rolling_eight_hour_mean,
        reports.rule_set_daily_counts,
        reports.threshold_sweep,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, small_slices, query):
    plan = plan_of(query)
    for operator in ("CartesianProduct", "NestedLoop", "EvalPython", "InPandas"):
        assert operator not in plan


@pytest.mark.parametrize(
    "query", [event_time.merged_watermark, event_time.alert_release_delay]
)
def test_chained_running_totals_do_not_multiply_scans(plan_of, small_slices, query):
    assert plan_of(query).count("readings.parquet") <= 4


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(reports.top_alerting_stations)
    assert (
        "GreaterThan(co,50.0)" in plan
        and "LessThanOrEqual(ts_ms,4000000000000)" in plan
    )
    assert "ReadSchema: struct<station:string,co:double,ts_ms:bigint>" in plan


@pytest.mark.parametrize(
    "query", [reports.top_alerting_stations, reports.alert_review_sample]
)
def test_top_n_applies_partial_limit_before_shuffle(plan_of, query):
    assert "WindowGroupLimit" in plan_of(query) and ", Partial" in plan_of(query)


def test_filter_on_parsed_values_does_not_reparse(plan_of):
    assert plan_of(ingestion.drop_malformed).count("split(") == 1


def test_unbounded_feeds_table_has_no_broadcast_hint(plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in plan_of(ingestion.parse_readings)
