"""Test that staged patterns sort only relevant events and detect late readings in one shuffle."""

import random
import re

from plumewatch.operators.sequences import StagedPattern, rising_co_pattern
from plumewatch.operators.watermarks import with_station_watermark
from plumewatch.streaming.station_order import EVENT_SCHEMA
from tests.compare import collect_sorted_rows
from tests.inputs import make_reading


def test_event_pruning_reduces_input_without_changing_results(frame, monkeypatch):
    rng = random.Random(0)
    co_levels = rng.choices([10.0, 60.0, 150.0, 250.0], weights=[8, 50, 40, 2], k=4000)
    rows = [
        (n, f"Site {n % 10}", rng.randrange(1000), co) for n, co in enumerate(co_levels)
    ]
    events = frame(EVENT_SCHEMA, rows)
    pattern = rising_co_pattern(within_ms=10)
    assert pattern.within_reach(events).count() < len(rows) / 4
    attempts = collect_sorted_rows(pattern.attempts(events))
    assert {is_match for *_, is_match in attempts} == {True, False}

    monkeypatch.setattr(StagedPattern, "within_reach", lambda _, all_events: all_events)
    assert attempts == collect_sorted_rows(pattern.attempts(events))


def test_station_watermark_shuffles_readings_once(frame, capsys):
    sensor_timestamps = [(1, 50), (2, 30), (1, 40), (1, 20), (2, 30)]
    readings = [
        make_reading(n, 60.0, ts_ms, sensor_id)
        for n, (sensor_id, ts_ms) in enumerate(sensor_timestamps)
    ]
    watermarked_df = with_station_watermark(frame("readings", readings))
    watermarked_df.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*reading_id", capsys.readouterr().out))
        == 1
    )
    assert collect_sorted_rows(
        watermarked_df.filter("is_late"), "reading_id", "slowest_sensor_id"
    ) == [(3, 2)]
